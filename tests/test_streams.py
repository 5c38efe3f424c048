"""Streaming jobs: the final result equals the batch result, whatever the batches."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from spokehouse import jobs
from spokehouse.sources.schemas import ARRIVAL_SCHEMA, LEDGER_SCHEMA
from spokehouse.streaming import jobs as streams

STREAMS = ["stream_silver_sales", "fact_sales_stream", "sales_stream_dedup", "sales_stream_monthly_revenue",
           "customer_stream_upsert"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(streams, name)(spark, sf001), sf001, name)


@pytest.fixture(scope="module")
def split_source(spark, sf001, tmp_path_factory):
    """A copy of the sf0.01 tables with sales and customers split into many files, shuffled."""
    out = str(tmp_path_factory.mktemp("split-source"))
    for t in ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        df = spark.read.parquet(os.path.join(sf001, f"{t}.parquet"))
        if t == "crm_cust_info":
            df = df.orderBy(F.rand(7)).repartition(6)
        else:
            df = df.coalesce(1)
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    sales = spark.read.parquet(os.path.join(sf001, "crm_sales_details.parquet"))
    sales.orderBy(F.rand(3)).repartition(5).write.parquet(os.path.join(out, "crm_sales_details.parquet"))
    return out


@pytest.mark.parametrize("name", ["stream_silver_sales", "sales_stream_dedup", "sales_stream_monthly_revenue"])
def test_stream_starts_anew_when_a_file_is_replaced(spark, sf0001, scratch_dir, name):
    sales = pq.read_table(os.path.join(sf0001, "crm_sales_details.parquet"))
    runs = []
    for rows in (sales.slice(0, 100), sales):
        pq.write_table(rows, os.path.join(scratch_dir, "crm_sales_details.parquet"))
        runs.append(_multiset(getattr(streams, name)(spark, scratch_dir)))
    assert runs[0] != runs[1]
    assert runs[1] == _multiset(getattr(streams, name)(spark, sf0001))


def test_stream_goes_on_when_a_file_is_added(spark, sf0001, scratch_dir):
    sales = spark.read.parquet(os.path.join(sf0001, "crm_sales_details.parquet"))
    table = os.path.join(scratch_dir, "crm_sales_details.parquet")
    files = []
    for _ in range(2):
        sales.limit(100).coalesce(1).write.mode("append").parquet(table)
        result = streams.stream_silver_sales(spark, scratch_dir)
        files.append(set(result.inputFiles()))
    assert result.count() == 200 and files[0] < files[1]


def _multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", STREAMS)
def test_stream_is_independent_of_batches_and_restarts(spark, split_source, name):
    run = getattr(streams, name)
    first = _multiset(run(spark, split_source, max_files=1))
    again = _multiset(run(spark, split_source, max_files=1))
    assert first == again
    batch_model = {
        "stream_silver_sales": jobs.silver_sales, "fact_sales_stream": jobs.fact_sales,
        "customer_stream_upsert": jobs.silver_customers,
    }
    if name in batch_model:
        assert first == _multiset(batch_model[name](spark, split_source))
    elif name == "sales_stream_dedup":
        bronze = spark.read.parquet(os.path.join(split_source, "crm_sales_details.parquet")).distinct()
        assert len(first) == bronze.count()


def test_late_files_load_beside_one_that_fails(spark, scratch_dir):
    day = dt.datetime(2013, 1, 1)
    # Made-up files: the price of the first one isn't a number.
    landed = [(1, "c", "sales_details_1.csv", day, f"sls_ord_num,sls_price\nA,{'X' * 64}"), (2, "c", "sales_details_2.csv", day, "sls_ord_num,sls_price\nB,2.5")]
    spark.createDataFrame(landed, ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/landing_arrivals.parquet")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{scratch_dir}/processed_files.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = streams.stream_late_landing_files(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r["arrival_no"]: (r["status"], r["rows_loaded"]) for r in report} == {1: ("failed", 0), 2: ("loaded", 1)}
