"""Files that landed again in a newer version, against a plain-Python reading."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

import landing_reference as ref
from spokehouse import jobs
from spokehouse.plans.ingest import ArrivalLoader
from spokehouse.sources.schemas import ARRIVAL_SCHEMA, BRONZE_SCHEMAS, LEDGER_SCHEMA
from test_records import T0, _expected, _read

PARSERS = {"int": lambda v: int(Decimal(v)), "bigint": lambda v: int(Decimal(v)), "double": float, "date": pd.Timestamp, "timestamp_ntz": pd.Timestamp, "string": str}


def _typed(arrival):
    """The bronze rows of a file that loads, as tuples."""
    header, *rows = _read(arrival["content"])
    header = [h.lower() for h in header]
    out = []
    for row in rows:
        raw = dict(zip(header, row))
        fields = BRONZE_SCHEMAS[ref.route(arrival["file_name"])].fields
        out.append(tuple(None if raw.get(f.name, "") in ref.NA_TOKENS else PARSERS[f.dataType.simpleString()](raw[f.name]) for f in fields))
    return Counter(out)


def _corrections(arrivals):
    good = {}
    for a in sorted(arrivals, key=lambda a: a["arrival_no"]):
        if _expected([a], set())[a["arrival_no"]][1] == "loaded":
            good.setdefault(a["file_name"], []).append(a)
    out = {}
    for name, versions in good.items():
        old, new = versions[0], max(versions, key=lambda a: (a["modified_at"], a["arrival_no"]))
        before, after = _typed(old), _typed(new)
        out[name] = (ref.route(name), old["arrival_no"], new["arrival_no"], before.total(), after.total(), (before - after).total(), (after - before).total())
    return out


def _found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_of_the_landing_folder(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    arrivals = [r.asDict() for r in spark.read.parquet(f"{source}/landing_arrivals.parquet").collect()]
    expected = _corrections(arrivals)
    assert any(removed and added for *_, removed, added in expected.values())
    assert _found(jobs.reload_corrected_files(spark, source)) == expected
    assert _found(jobs.reload_corrected_files(spark, source)) == expected


def test_bronze_holds_the_newest_version_of_each_file(spark, scratch_dir, monkeypatch):
    day = lambda n: T0 + dt.timedelta(days=n)
    # Made-up files: one corrected twice, one whose newer version can't be loaded, one that lands again in an older version.
    landed = [
        (1, "e", "LOC_A101_1.csv", day(1), "cid,cntry\na,DE\na,DE\nb,US"), (2, "e", "LOC_A101_2.csv", day(1), "cid,cntry\na,DE"),
        (3, "e", "LOC_A101_3.csv", day(5), "cid,cntry\nz,FR"), (4, "e", "LOC_A101_1.csv", day(2), "CNTRY,CID\nDE,a\nGB,b"),
        (5, "e", "LOC_A101_2.csv", day(2), "cid,cntry,extra\na,FR,1"), (6, "e", "LOC_A101_3.csv", day(4), "cid,cntry\nold,FR"),
        (7, "e", "LOC_A101_1.csv", day(2), "cid,cntry\nc,\n")]
    table = spark.createDataFrame(landed, ARRIVAL_SCHEMA)
    loader = ArrivalLoader(spark, scratch_dir)
    rows = lambda: sorted(map(tuple, loader.table("erp_loc_a101").collect()), key=str)
    first = [("a", "DE"), ("a", "DE"), ("a", "DE"), ("b", "US"), ("z", "FR")]

    loader.load_arrivals(table.where("arrival_no <= 4"), spark.createDataFrame([], LEDGER_SCHEMA))
    assert rows() == first
    # A run that stops before it ends changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr("spokehouse.plans.ingest.storage.write_json_new", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loader.replace_corrected(table.where("arrival_no <= 4"))
    assert rows() == first
    loader.replace_corrected(table.where("arrival_no <= 4"))
    assert rows() == [("a", "DE"), ("a", "DE"), ("b", "GB"), ("z", "FR")]
    for _ in range(2):
        loader.load_arrivals(table, spark.createDataFrame([], LEDGER_SCHEMA))
        loader.replace_corrected(table)
        assert rows() == [("a", "DE"), ("c", None), ("z", "FR")]
        assert _found(loader.corrections())["LOC_A101_1.csv"] == ("erp_loc_a101", 1, 7, 3, 1, 3, 1)


@pytest.mark.parametrize("value", ["X" * 64, "3000000000"])
def test_values_of_failed_files_do_not_stop_the_load(spark, scratch_dir, value):
    # Made-up files: the second one holds a value that its quantity can't be.
    landed = [(1, "c", "sales_details_1.csv", T0, "sls_ord_num,sls_quantity,sls_sales\nA,1,2.5"),
              (2, "c", "sales_details_2.csv", T0, f"sls_ord_num,sls_quantity,sls_sales\nB,{value},{value}")]
    arrivals = spark.createDataFrame(landed, ARRIVAL_SCHEMA)
    loader = ArrivalLoader(spark, scratch_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too many to be sent to every task
    try:
        report = loader.load_arrivals(arrivals, spark.createDataFrame([], LEDGER_SCHEMA))
        assert {r["arrival_no"]: r["status"] for r in report.collect()} == {1: "loaded", 2: "failed"}
        loader.replace_corrected(arrivals)
        assert [(r["sls_ord_num"], r["sls_quantity"], r["sls_sales"]) for r in loader.table("crm_sales_details").collect()] == [("A", 1, 2.5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
