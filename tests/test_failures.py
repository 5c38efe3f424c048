"""Failing builds leave the published tables as they were."""

import pytest

from spokehouse import jobs
from spokehouse.plans.layers import WarehouseBuild


def test_refresh_with_fanout_keeps_gold_and_records_why(spark, sf001):
    b = WarehouseBuild(spark, sf001)
    b.build_gold()
    before = b.wh.current("gold")
    # These tables repeat ERP keys, so the customer join multiplies sales lines.
    report = b.refresh(gate=False)
    assert {r["model"] for r in report.collect()} >= {"crm_cust_info", "fact_sales"}
    assert b.wh.current("gold") == before
    assert not b.last_refresh()["gold_published"]
    assert "fact_sales has" in b.last_refresh()["reasons"][0]


def test_refresh_that_stops_on_an_error_leaves_all_tables(spark, sf001, monkeypatch):
    b = WarehouseBuild(spark, sf001)
    b.build_gold()
    before = b.wh.current("silver"), b.wh.current("gold")
    monkeypatch.setattr(b, "gold_report", lambda gold: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        b.refresh()
    assert (b.wh.current("silver"), b.wh.current("gold")) == before


def test_unique_key_gate_publishes_only_clean_tables(spark, sf001):
    b = WarehouseBuild(spark, sf001)
    b.build_silver()
    before = b.wh.current("silver")
    report = {r["model"]: r["repeated_keys"] for r in jobs.unique_key_gate(spark, sf001).collect()}
    after = b.wh.current("silver")
    for model, repeated in report.items():
        if repeated > 0:
            assert after[model] == before[model]
        else:
            assert after[model]["path"] != before[model]["path"]


def test_impossible_date_fails_the_build_and_publishes_nothing(spark, tmp_path, sf001):
    import os

    import pyarrow.parquet as pq

    src = tmp_path / "source"
    src.mkdir()
    for name in os.listdir(sf001):
        if name.endswith(".parquet") and name != "crm_sales_details.parquet":
            os.symlink(os.path.join(sf001, name), src / name)
    sales = pq.read_table(os.path.join(sf001, "crm_sales_details.parquet")).to_pandas()
    # A made-up impossible order date for the test.
    sales.loc[0, "sls_order_dt"] = 20130230
    sales.to_parquet(src / "crm_sales_details.parquet", index=False)
    b = WarehouseBuild(spark, str(src))
    with pytest.raises(Exception, match="not a calendar date"):
        b.build_silver()
    assert b.wh.current("silver") == {}
