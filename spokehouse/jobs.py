"""Job entry points: each takes a Spark session and a source folder.

A source folder holds the bronze extracts (and the landing lines and file
ledger) as Parquet datasets named ``<table>.parquet``. Model jobs rebuild
and publish their tables in the warehouse and return the published table;
report jobs read the published gold of the same source snapshot, building
it first when it is missing or stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans import analytics as AN
from spokehouse.plans import audits as A
from spokehouse.plans import dashboard as D
from spokehouse.plans import gold as G
from spokehouse.plans import recommendations as P
from spokehouse.plans import reports as R
from spokehouse.plans.extracts import build_from_extracts
from spokehouse.plans.ingest import ArrivalLoader, BronzeLoader
from spokehouse.plans.catalog import describe, named_tables
from spokehouse.plans.layers import RepeatedKeys, WarehouseBuild
from spokehouse.sources import landing as L
from spokehouse.sources.bronze import conform, read_landing, read_ledger, table_path
from spokehouse.sources.schemas import ARRIVAL_SCHEMA, BRONZE_TABLES, LEDGER_SCHEMA
from spokehouse.sources.warehouse import new_run_id


def _build(spark: SparkSession, source_dir: str, as_of=None) -> WarehouseBuild:
    return WarehouseBuild(spark, source_dir, as_of=as_of)


def _publish_one(b: WarehouseBuild, layer: str, name: str, df: DataFrame) -> DataFrame:
    run_id = new_run_id()
    path, out = b.wh.stage_and_read(layer, name, df, run_id)
    b.publish(layer, {name: path}, run_id)
    return out


# -- silver models ----------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest CRM record per customer id, trimmed names, decoded codes."""
    b = _build(spark, source_dir)
    return _publish_one(b, "silver", "crm_cust_info", b.silver_model("crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest row per product version with key split and validity ranges."""
    b = _build(spark, source_dir)
    return _publish_one(b, "silver", "crm_product_info", b.silver_model("crm_product_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices."""
    b = _build(spark, source_dir)
    return _publish_one(b, "silver", "crm_sales_details", b.silver_model("crm_sales_details"))


def silver_erp_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """ERP demographics with cleaned keys, bounded birth dates and gender."""
    b = _build(spark, source_dir, as_of)
    return _publish_one(b, "silver", "erp_customer_info", b.silver_model("erp_customer_info"))


def silver_erp_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with dash-free keys and standardized countries."""
    b = _build(spark, source_dir)
    return _publish_one(b, "silver", "erp_customer_locations", b.silver_model("erp_customer_locations"))


def silver_erp_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ERP product catalogue, unchanged."""
    b = _build(spark, source_dir)
    return _publish_one(b, "silver", "erp_px_cat", b.silver_model("erp_px_cat"))


# -- gold models ------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    s = b.silver(G.GOLD_SOURCES["dim_customers"])
    df = G.dim_customers(s["crm_cust_info"], s["erp_customer_info"], s["erp_customer_locations"])
    return _publish_one(b, "gold", "dim_customers", df)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    s = b.silver(G.GOLD_SOURCES["dim_products"])
    return _publish_one(b, "gold", "dim_products", G.dim_products(s["crm_product_info"], s["erp_px_cat"]))


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return _publish_one(b, "gold", "dim_dates", G.dim_dates(b.silver(["crm_sales_details"])["crm_sales_details"]))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the fact, with the dimensions of the same source snapshot."""
    return _build(spark, source_dir).build_fact()


def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six silver tables together; report their row counts."""
    frames = _build(spark, source_dir).build_silver()
    return _row_counts(spark, frames)


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four gold tables together; report their row counts."""
    frames = _build(spark, source_dir).build_gold()
    return _row_counts(spark, frames)


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("model"), "rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, source_dir: str, gate: bool = True) -> DataFrame:
    """The whole rebuild with checks between the layers; returns the check report."""
    return _build(spark, source_dir).refresh(gate=gate)


def quality_report_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return b.silver_report(b.silver())


def quality_report_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return b.gold_report(b.gold())


def unique_key_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the build that unique keys guard; report repeated keys whether it fails or not."""
    try:
        return _build(spark, source_dir).build_guarded()
    except RepeatedKeys as failure:
        return failure.report


def refresh_from_landing(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Load the new landing files into bronze, rebuild silver from it, and report what changed in each silver table."""
    return _build(spark, source_dir, as_of).refresh_from_landing()


def warehouse_catalog(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Publish bronze, silver and gold as named tables, and describe them column by column as read back."""
    tables = named_tables(_build(spark, source_dir, as_of))
    return describe(spark, tables)


# -- reports over published gold ------------------------------------------

def _gold(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return _build(spark, source_dir).gold()


def _silver(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return _build(spark, source_dir).silver(names)


def sales_summary(spark: SparkSession, source_dir: str, first_year: int | None = None,
                  last_year: int | None = None) -> DataFrame:
    """Revenue, buying customers, revenue per customer, orders and units."""
    return R.sales_summary(_gold(spark, source_dir), first_year, last_year)


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_country(_gold(spark, source_dir))


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_country_year(_gold(spark, source_dir))


def sales_by_age_band(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.sales_by_age_band(_gold(spark, source_dir), as_of)


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_by_category(_gold(spark, source_dir))


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_trend(_gold(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return R.product_performance(_gold(spark, source_dir), n)


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_behavior(_gold(spark, source_dir))


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_360(_gold(spark, source_dir))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_yoy_growth(_gold(spark, source_dir))


def cumulative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cumulative_revenue(_gold(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    return R.top_customers(_gold(spark, source_dir), n)


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.new_vs_returning_customers(_gold(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_cohort_retention(_gold(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.customer_rfm_scores(_gold(spark, source_dir), as_of)


def product_pairs_in_orders(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    return R.product_pairs_in_orders(_gold(spark, source_dir), min_orders)


def product_recommendations(spark: SparkSession, source_dir: str, n: int = 5, min_customers: int = 5) -> DataFrame:
    """For each customer, products they lack that buyers of their products also bought."""
    return P.product_recommendations(_gold(spark, source_dir), n, min_customers)


def age_band_by_country(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return R.age_band_by_country(_gold(spark, source_dir), as_of)


def gender_mix_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.gender_mix_by_category(_gold(spark, source_dir))


def product_line_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_line_mix_by_year(_gold(spark, source_dir))


def subcategory_rank_within_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.subcategory_rank_within_category(_gold(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_active_customers(_gold(spark, source_dir))


def dashboard_cube(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales by order year, country, age band and category, with all subtotals."""
    return D.dashboard_cube(_gold(spark, source_dir), as_of)


def sales_summary_by_year_range(spark: SparkSession, source_dir: str, first_year: int = 2010, last_year: int = 2014) -> DataFrame:
    """The headline figures of a range of order years."""
    return D.sales_summary_by_year_range(_gold(spark, source_dir), first_year, last_year)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What leads from the source system's sales total to reported revenue, per order year."""
    b = _build(spark, source_dir)
    return D.revenue_reconciliation(b.bronze.table("crm_sales_details"), b.gold())


# -- audits -----------------------------------------------------------------

def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved fact keys per key column; a warning, never a failure."""
    return A.check_foreign_keys(_gold(spark, source_dir))


def unmatched_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.unmatched_category_ids(_silver(spark, source_dir, "crm_product_info", "erp_px_cat"))


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.calendar_gaps(_build(spark, source_dir).gold(["dim_dates"])["dim_dates"])


def sales_with_historical_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir, "crm_sales_details", "crm_product_info")
    return A.sales_with_historical_cost(s["crm_sales_details"], s["crm_product_info"])


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_cost_history(_silver(spark, source_dir, "crm_product_info")["crm_product_info"])


def shipping_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.shipping_delay_stats(_silver(spark, source_dir, "crm_sales_details")["crm_sales_details"])


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_summary(_silver(spark, source_dir, "crm_sales_details")["crm_sales_details"])


def fact_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.fact_fanout_check(b.silver(), b.gold())


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_repair_audit(_build(spark, source_dir).bronze.crm_sales_details)


def check_trimmed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.check_trimmed_names(_silver(spark, source_dir, "crm_cust_info")["crm_cust_info"])


def customer_source_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_source_match(_silver(spark, source_dir, *G.GOLD_SOURCES["dim_customers"]))


def orphan_erp_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.orphan_erp_records(_silver(spark, source_dir, *G.GOLD_SOURCES["dim_customers"]))


def duplicate_bronze_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per bronze table."""
    b = _build(spark, source_dir).bronze
    return A.duplicate_bronze_rows({t: b.table(t) for t in BRONZE_TABLES})


def bronze_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bronze column: rows, NULLs, distinct values and text shape."""
    b = _build(spark, source_dir).bronze
    return A.bronze_profile({t: b.table(t) for t in BRONZE_TABLES})


# -- landing folder and bronze load ---------------------------------------

def _landing(spark: SparkSession, source_dir: str):
    return read_landing(spark, source_dir), read_ledger(spark, source_dir)


def pending_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files the next bronze load would read, with routing and line counts."""
    lines, ledger = _landing(spark, source_dir)
    return L.pending_landing_files(lines, ledger)


def landing_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing file's header against the bronze schema of its target table."""
    lines, _ = _landing(spark, source_dir)
    return L.header_check(lines)


def bronze_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine every landing field its bronze column cannot store."""
    b = _build(spark, source_dir)
    lines, _ = _landing(spark, source_dir)
    return _publish_one(b, "quarantine", "bronze_type_violations", L.type_violations(lines))


def ledger_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger names recorded more than once or matching no landing file."""
    lines, ledger = _landing(spark, source_dir)
    names = lines.select("file_name").distinct().withColumn("_in", F.lit(True))
    counts = ledger.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("times_recorded"))
    out = counts.join(names, "file_name", "left").select(
        "file_name", "times_recorded", F.col("_in").isNotNull().alias("in_landing"))
    return out.where((F.col("times_recorded") > 1) | ~F.col("in_landing"))


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landing files not yet in the ledger into the bronze tables, once each."""
    b = _build(spark, source_dir)
    lines, ledger = _landing(spark, source_dir)
    return b.loader().load(lines, ledger)


def reload_corrected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed files, replace those that landed again in a newer version, and count each one's changed rows."""
    arrivals = conform(spark.read.parquet(table_path(source_dir, "landing_arrivals")), ARRIVAL_SCHEMA)
    loader = ArrivalLoader(spark, _build(spark, source_dir).wh.path("corrected_load"))
    loader.load_arrivals(arrivals, spark.createDataFrame([], LEDGER_SCHEMA))
    loader.replace_corrected(arrivals)
    return loader.corrections()


def warehouse_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole warehouse from the full CSV extracts in ``folder``; returns the customer profiles."""
    return R.customer_360(build_from_extracts(spark, folder))


# -- analytics at scale -------------------------------------------------------

def approx_buyers_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per country and order month, exact revenue."""
    return AN.approx_buyers_by_country_month(_gold(spark, source_dir))


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value."""
    return AN.order_value_quantiles(_silver(spark, source_dir, "crm_sales_details")["crm_sales_details"])


def approx_top_products(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The products on the most sales lines, with line counts."""
    return AN.approx_top_products(_silver(spark, source_dir, "crm_sales_details")["crm_sales_details"], n)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM ids that are one person, as connected components of shared keys and names."""
    return AN.customer_identity_clusters(_silver(spark, source_dir, "crm_cust_info", "erp_customer_info"))


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Behavioural customer segments by k-means."""
    return AN.customer_segments(_gold(spark, source_dir), k=k)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Revenue forecast per country for the months after the last order."""
    return AN.monthly_revenue_forecast(_gold(spark, source_dir), horizon)


def bronze_load_folder(spark: SparkSession, landing_dir: str, bronze_root: str,
                       ledger: DataFrame | None = None) -> DataFrame:
    """Load the CSV files under ``landing_dir`` into bronze tables under ``bronze_root``.

    The same exactly-once load as :func:`bronze_load`, reading the landing
    folders themselves; ``ledger`` names files loaded by an earlier system.
    """
    known = ledger if ledger is not None else spark.createDataFrame([], "file_name string")
    lines = L.records(L.read_landing_folder(spark, landing_dir)).checkpoint(eager=True)
    return BronzeLoader(spark, bronze_root).load(lines, known)
