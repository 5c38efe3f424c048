"""Keyed tables and the stores built on them: every way of merging gives what a full build gives."""

import datetime as dt
import random

import pytest

from spokehouse.operators import merge
from spokehouse.plans import silver as S
from spokehouse.plans.incremental import CustomerStore, ProductStore
from spokehouse.sources.schemas import BRONZE_SCHEMAS


def _products(spark, rows):
    """Made-up versions: id, key, year of the start (None: no start)."""
    rows = [(i, key, f"name {key}", 1.0, "R", y and dt.datetime(y, 7, 1), None) for i, key, y in rows]
    return spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_prd_info"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_products_match_a_full_build_after_every_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(merge, "BUCKET_ROWS", 8)  # so that buckets split
    rng = random.Random(2)
    keys = [f"CO-RF-P{i}" for i in range(9)] + [None]
    rows = [(rng.choice([*range(40), None]), rng.choice(keys), rng.choice([*range(2001, 2015), None])) for _ in range(120)]
    # Version 900 moves to another key, after which its old key has no version left.
    batches = [rows[:50], [(900, "CO-RF-OLD", 2001)], [(900, "CO-RF-P1", 2002)], rows[50:], rows[50:70]]
    store, seen = ProductStore(spark, scratch_dir), []
    for batch in batches:
        store.upsert(_products(spark, batch))
        seen += batch
        assert _rows(store.silver()) == _rows(S.silver_products(_products(spark, seen)))
    assert store.products._version()[1]["buckets"] > 1


def test_a_merge_that_stops_midway_can_run_again(spark, scratch_dir, monkeypatch):
    store = ProductStore(spark, scratch_dir)
    store.build(_products(spark, [(1, "CO-RF-A", 2001), (2, "CO-RF-A", 2003), (3, "CO-RF-B", 2002)]))
    batch = _products(spark, [(2, "CO-RF-B", 2004)])
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(store.records, "change", lambda *_: 1 / 0)
        store.upsert(batch)
    store.upsert(batch)
    ends = {r["product_id"]: r["end_date"] for r in store.silver().collect()}
    assert ends == {1: None, 3: dt.date(2004, 6, 30), 2: None}


def test_customers_from_an_empty_base(spark, scratch_dir):
    schema = BRONZE_SCHEMAS["crm_cust_info"]
    row = lambda i, name, day: (i, f"CR{i}", name, "Lee", "M", "F", day)  # made-up customers
    store = CustomerStore(spark, scratch_dir)
    store.build(spark.createDataFrame([], schema))
    assert store.silver().count() == 0
    batch = spark.createDataFrame([row(1, "Ann", dt.date(2012, 1, 1)), row(1, "Bo", None), row(2, "Cy", None), row(None, "Di", None)], schema)
    old_reader = store.silver()
    for _ in range(2):
        store.upsert(batch)
        assert _rows(store.silver().select("id", "firstname")) == [(1, "Bo"), (2, "Cy")]
    store.upsert(spark.createDataFrame([], schema))
    assert old_reader.count() == 0 and store.silver().count() == 2
