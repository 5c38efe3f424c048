"""Physical plans keep the properties that make the jobs scale."""

import os
import re

import pytest

from spokehouse import jobs
from spokehouse.plans import audits as A
from spokehouse.plans import dashboard as D
from spokehouse.plans import gold as G
from spokehouse.plans import reports as R
from spokehouse.plans import silver as S
from spokehouse.plans.layers import WarehouseBuild
from spokehouse.sources import landing
from spokehouse.sources.bronze import read_bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, sf001):
    return WarehouseBuild(spark, sf001)


def test_newest_record_is_limited_before_the_shuffle(build):
    plan = _plan(build.silver_model("crm_cust_info"))
    # The tree prints parents before children: the final limit sits above the
    # exchange on the key, the partial limit below it, inside each map task.
    final, exchange, partial = (plan.index("row_number(), 1, Final"), plan.index("Exchange hashpartitioning(cst_id"),
                                plan.index("row_number(), 1, Partial"))
    assert final < exchange < partial
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_fact_needs_no_join_for_date_keys(build):
    gold, silver = build.gold(), build.silver()
    plan = _plan(G.fact_sales(silver["crm_sales_details"], gold["dim_customers"], gold["dim_products"]))
    assert plan.count("Join") == 2
    assert "dim_dates" not in plan


def test_reports_read_only_needed_columns(build):
    plan = _plan(R.sales_summary(build.gold()))
    assert "ReadSchema: struct<order_number:string,customer_key:string,sales_amount:double,quantity:int>" in plan


def test_silver_sales_is_one_narrow_stage(build):
    plan = _plan(build.silver_model("crm_sales_details"))
    assert "Join" not in plan and "Aggregate" not in plan and "Window" not in plan


@pytest.mark.parametrize("name, layer, tables", [
    ("shipping_delay_stats", "report_silver", {"crm_sales_details"}), ("calendar_gaps", "report_gold", {"dim_dates"}),
    ("dim_customers", "report_silver", {"crm_cust_info", "erp_customer_info", "erp_customer_locations"})])
def test_only_the_tables_that_are_read_are_built(spark, sf0001, scratch_dir, name, layer, tables):
    source = f"{scratch_dir}/source"
    os.symlink(sf0001, source)
    getattr(jobs, name)(spark, source)
    assert WarehouseBuild(spark, source).wh.current(layer).keys() == tables


def test_sales_cleaning_is_small_enough_to_be_compiled(spark, sf0001, capsys):
    S.silver_sales(read_bronze(spark, sf0001, "crm_sales_details")).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_sales_lines_are_not_sorted_to_find_their_cost(build):
    silver = build.silver()
    plan = _plan(A.sales_with_historical_cost(silver["crm_sales_details"], silver["crm_product_info"]))
    assert "SortMergeJoin [product_key" not in plan and "ShuffledHashJoin [product_key" in plan


def test_tables_are_written_well_compressed(build):
    assert all(".zstd.parquet" in name for name in build.silver()["crm_sales_details"].inputFiles())


def test_lines_of_a_file_are_not_gathered_to_meet_its_header(spark, monkeypatch):
    # A made-up file.
    lines = spark.createDataFrame([("f", "LOC_A101_1.csv", i, line) for i, line in enumerate(["cid,cntry", '"a,b",DE', "c,NA"], 1)],
                                  "folder string, file_name string, line_no int, line string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = landing.data_lines(lines, ["folder", "file_name"])
        assert "SortMergeJoin" not in _plan(found) and "BroadcastHashJoin" in _plan(found)
        assert sorted(r["values"] for r in found.collect()) == [["a,b", "DE"], ["c", None]]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dashboard_counts_values_by_their_cells_first(spark):
    # Made-up sales: 50 orders in one cell, one order in two.
    rows = [(f"o{i}", 2013, "DE", "30-34", "Bikes") for i in range(50)] + [("x", 2013, "DE", "30-34", "Bikes"), ("x", 2014, "DE", "30-34", None)]
    sales = spark.createDataFrame(rows, "order_number string, order_year int, country string, age_band string, category string")
    found = D._count(sales, "order_number", "orders")
    assert "functions=[sum(n" in _plan(found)
    counts = {tuple(r["g"]): r["orders"] for r in found.collect()}
    assert counts[(False,) * 4 + (None,) * 4] == 51 and counts[(True, False, False, False, 2014, None, None, None)] == 1
