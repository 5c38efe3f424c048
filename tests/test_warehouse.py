"""Silver from loaded files, named tables, guarded builds and publication."""

import datetime as dt
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse import jobs
from spokehouse.operators.changes import row_changes
from spokehouse.plans.layers import RepeatedKeys, WarehouseBuild
from spokehouse.plans.silver import SILVER_TABLES
from spokehouse.sources.schemas import BRONZE_TABLES
from spokehouse.sources.warehouse import WAREHOUSE_CONF, Warehouse


@pytest.fixture()
def fresh(spark, scratch_dir):
    """A warehouse of the test's own."""
    spark.conf.set(WAREHOUSE_CONF, scratch_dir)
    yield scratch_dir
    spark.conf.unset(WAREHOUSE_CONF)


def test_row_changes_count_copies(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, "x"), (None, None), (2, " y"), (3, "z"), (3, "z")], schema)
    after = spark.createDataFrame([(1, "x")] * 3 + [(None, None), (2, "y"), (3, "z")], schema)
    assert tuple(row_changes(before, after).first()) == (5, 6, 3, 2)
    assert tuple(row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_silver_takes_in_loaded_files(spark, fresh, sf001):
    as_of = dt.date(2020, 1, 1)
    build = WarehouseBuild(spark, sf001, as_of)
    jobs.bronze_load(spark, sf001)  # files loaded earlier count as soon as silver is refreshed
    first = {r["model"]: r for r in jobs.refresh_from_landing(spark, sf001, as_of).collect()}
    assert set(first) == set(SILVER_TABLES)
    loaded = {t: build.loader().table(t).count() for t in BRONZE_TABLES}
    assert sum(loaded.values()) > 0 and sum(r["added"] for r in first.values()) > 0
    assert (first["crm_sales_details"]["added"], first["crm_sales_details"]["removed"]) == (loaded["crm_sales_details"], 0)
    for name, row in first.items():
        before, after = Counter(map(tuple, build.silver_model(name).collect())), Counter(map(tuple, build.wh.read("silver", name).collect()))
        expected = (before.total(), after.total(), (after - before).total(), (before - after).total())
        assert tuple(row)[1:] == expected, name
    again = jobs.refresh_from_landing(spark, sf001, as_of).collect()
    assert all((r["added"], r["removed"], r["rows_before"]) == (0, 0, first[r["model"]]["rows_after"]) for r in again)


def _size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_tables_are_found_by_name_and_keep_one_version(spark, fresh, sf0001):
    rows = {tuple(r) for r in jobs.warehouse_catalog(spark, sf0001).collect()}
    size = _size(f"{fresh}/spokehouse/named")
    assert len({r[:2] for r in rows}) == 16
    assert ("silver", "crm_product_info", 7, "start_date", "date") in {r[:5] for r in rows}
    facts = spark.sql("SELECT count(*), count_if(product_key IS NULL) FROM gold.fact_sales").first()
    assert ("gold", "fact_sales", 2, "product_key", "bigint", *facts) in rows
    assert {tuple(r) for r in jobs.warehouse_catalog(spark, sf0001).collect()} == rows
    assert abs(_size(f"{fresh}/spokehouse/named") - size) < 0.1 * size
    assert spark.sql("SHOW TABLES IN silver").count() == 6


def test_guarded_build_fails_with_its_report(spark, fresh, sf0001):
    build = WarehouseBuild(spark, sf0001)
    with pytest.raises(RepeatedKeys) as failure:
        build.build_guarded()
    repeated = {r["model"]: r["repeated_keys"] for r in failure.value.report.collect()}
    assert len(repeated) == 5 and max(repeated.values()) > 0
    assert set(build.wh.current("silver")) == {model for model, n in repeated.items() if n == 0}
    assert build.build_guarded(["crm_cust_info"]).first()["repeated_keys"] == 0


def test_reports_leave_published_tables_alone(spark, fresh, sf0001):
    assert jobs.sales_by_country(spark, sf0001).count() > 0
    wh = Warehouse.for_source(spark, sf0001)
    assert wh.current("silver") == wh.current("gold") == {}


def test_no_publication_is_lost(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: wh.publish(f"layer{i % 2}", {f"t{i}": f"path{i}"}), range(24)))
    assert {**wh.current("layer0"), **wh.current("layer1")}.keys() == {f"t{i}" for i in range(24)}
