"""Audits of the layers: key resolution, fan-out, repairs, sources and history.

These explain what the cleansing and the joins did to the data, so that a
failing check can be traced to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.cleanse import is_blank, is_padded, money_sum
from spokehouse.operators.intervals import least_valid
from spokehouse.operators.joins import in_parts
from spokehouse.operators.quality import union_all
from spokehouse.plans import silver as S
from spokehouse.sources.schemas import BRONZE_SCHEMAS


def check_foreign_keys(gold: dict) -> DataFrame:
    """Fact rows whose key is NULL or absent from its dimension; warns, never fails."""
    fact = gold["fact_sales"]
    rows = fact.agg(F.count(F.lit(1)).alias("rows"))
    cust_keys = gold["dim_customers"].select(F.col("customer_key").alias("_k")).distinct()
    prod_keys = gold["dim_products"].select(F.col("product_key").alias("_k")).distinct()
    date_keys = gold["dim_dates"].select(F.col("date_key").alias("_k"))
    checks = [("customer_key", cust_keys), ("product_key", prod_keys), ("key_order_date", date_keys),
              ("key_ship_date", date_keys), ("key_due_date", date_keys)]
    parts = []
    for col, keys in checks:
        missing = fact.select(col).join(keys, F.col(col) == F.col("_k"), "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("unresolved")).select(
            F.lit(col).alias("column_name"), "unresolved"))
    return union_all(parts).join(F.broadcast(rows), how="inner").select("column_name", "unresolved", "rows")


def unmatched_category_ids(silver: dict) -> DataFrame:
    """Category codes of current products missing from the ERP catalogue."""
    current = silver["crm_product_info"].where(F.col("end_date").isNull())
    ids = silver["erp_px_cat"].select(F.col("id").alias("_id"))
    missing = current.join(ids, F.col("category_id") == F.col("_id"), "left_anti")
    return missing.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("prd_key_id").alias("product_numbers"))


def calendar_gaps(dim_dates: DataFrame) -> DataFrame:
    """Runs of days missing between the first and last date of the date dimension.

    The date dimension holds one row per distinct calendar day, so its size
    is bounded by the calendar span rather than by the data volume; the
    ordered window over it is cheap at any scale.
    """
    w = Window.orderBy("date_value")
    nxt = dim_dates.select("date_value", F.lead("date_value").over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "date_value") > 1)
    return gaps.select(
        F.date_add("date_value", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date_value") - 1).cast("int").alias("days"),
    )


def sales_with_historical_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line priced at the product version valid on its order date.

    Of several valid versions, the one with the smallest id counts. Versions
    are looked up once for each product number and date, so the lookup
    doesn't grow with the lines of a day, and it can't multiply them. Lines
    are not sorted to find their version, which would take memory for each.
    """
    dates = sales.select(F.col("product_key").alias("key"), F.col("order_date").alias("date"))
    versions = products.withColumnsRenamed({"prd_key_id": "key", "start_date": "start", "end_date": "end"})
    version = F.struct(F.col("product_id").isNull().alias("unnamed"), "product_id", "product_cost")
    valid = least_valid(dates, versions, version).select(
        F.col("key").alias("product_key"), F.col("date").alias("order_date"), F.col("value").alias("_v"))
    cost = F.col("_v.product_cost")
    return sales.join(valid.hint("shuffle_hash"), ["product_key", "order_date"], "left").select(
        "order_number", "product_key", "order_date", "sales_amount", "quantity",
        F.col("_v.product_id").alias("product_id"), cost.alias("cost"),
        (F.col("sales_amount") - F.col("quantity") * cost).alias("margin"),
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Versions per product number and the cost move from first to latest version."""
    order = F.struct(F.col("start_date").isNull().alias("_late"), "start_date", "product_id", "product_cost")
    agg = products.groupBy("prd_key_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("end_date").isNull()).alias("current_versions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_latest"),
    )
    first, latest = F.col("_first.product_cost"), F.col("_latest.product_cost")
    return agg.select(
        "prd_key_id", "versions", "current_versions",
        F.col("_first.start_date").alias("first_start"), F.col("_latest.start_date").alias("latest_start"),
        first.alias("first_cost"), latest.alias("latest_cost"),
        F.when(first == 0, F.lit(None).cast("double")).otherwise((latest - first) / first).alias("cost_change"),
    )


def shipping_delay_stats(sales: DataFrame) -> DataFrame:
    """Shipping delay per order month: average days, late and early shipments."""
    dated = sales.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ship_date").alias("dated_lines"),
        F.avg(F.datediff("ship_date", "order_date")).alias("avg_ship_days"),
        F.count_if(F.col("ship_date") > F.col("due_date")).alias("late_lines"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("early_lines"),
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, units, amount, customer and dates."""
    return sales.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("sales_amount").alias("amount"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
    )


def fact_fanout_check(silver: dict, gold: dict) -> DataFrame:
    """Explain extra fact rows by repeated customer or product dimension rows."""
    sales = silver["crm_sales_details"]
    multi_c = gold["dim_customers"].groupBy("customer_id").count().where(F.col("count") > 1) \
        .select(F.col("customer_id").alias("_c"))
    multi_p = gold["dim_products"].groupBy("product_number").count().where(F.col("count") > 1) \
        .select(F.col("product_number").alias("_p"))
    silver_rows = sales.agg(F.count(F.lit(1)).alias("silver_rows"))
    fact_rows = gold["fact_sales"].agg(F.count(F.lit(1)).alias("fact_rows"))
    cm = sales.join(multi_c, F.col("customer_id") == F.col("_c"), "left_semi").agg(
        F.count(F.lit(1)).alias("customer_multiplied"))
    pm = sales.join(multi_p, F.col("product_key") == F.col("_p"), "left_semi").agg(
        F.count(F.lit(1)).alias("product_multiplied"))
    one = silver_rows.join(fact_rows, how="inner").join(cm, how="inner").join(pm, how="inner")
    return one.select("silver_rows", "fact_rows", "customer_multiplied", "product_multiplied",
                      (F.col("fact_rows") - F.col("silver_rows")).alias("extra_rows"))


REPAIR_RULES = (
    "amount_recomputed", "amount_null", "price_derived", "price_null",
    "order_date_null", "ship_date_null", "due_date_null", "ship_before_order",
)


def sales_repair_audit(crm_sales_details: DataFrame, strict: bool = True) -> DataFrame:
    """How many sales lines each cleaning rule changes or leaves NULL.

    The raw and the cleaned columns come from one projection of the bronze
    table and are counted in one aggregate pass.
    """
    df = crm_sales_details.select(
        F.col("sls_sales").alias("_raw_sales"), F.col("sls_price").alias("_raw_price"),
        *S.silver_sales_columns(strict))
    conditions = {
        "amount_recomputed": F.col("_raw_sales").isNull() | ~F.col("sales_amount").eqNullSafe(F.col("_raw_sales")),
        "amount_null": F.col("sales_amount").isNull(),
        "price_derived": F.col("_raw_price").isNull() | (F.col("_raw_price") <= 0),
        "price_null": F.col("unit_price").isNull(),
        "order_date_null": F.col("order_date").isNull(),
        "ship_date_null": F.col("ship_date").isNull(),
        "due_date_null": F.col("due_date").isNull(),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
    }
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("rows")) for name in REPAIR_RULES
    ])).alias("r")).select("r.*")


def check_trimmed_names(customers: DataFrame) -> DataFrame:
    """Names that still begin or end with white space after cleaning."""
    agg = customers.agg(*[
        x for c in ("firstname", "lastname")
        for x in (F.count_if(is_padded(c)).alias(f"{c}_u"), F.count_if(F.col(c).isNull()).alias(f"{c}_n"))
    ])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_u").cast("long").alias("untrimmed"),
                 F.col(f"{c}_n").cast("long").alias("nulls"))
        for c in ("firstname", "lastname")
    ])).alias("r")).select("r.*")


def customer_source_match(silver: dict) -> DataFrame:
    """Per CRM customer: how many ERP demographic and location rows match its key."""
    demo = silver["erp_customer_info"].groupBy(F.col("cid").alias("_d")).agg(F.count(F.lit(1)).alias("_dn"))
    loc = silver["erp_customer_locations"].groupBy(F.col("cid").alias("_l")).agg(F.count(F.lit(1)).alias("_ln"))
    c = silver["crm_cust_info"].select("id", "customer_key")
    joined = c.join(demo, F.col("customer_key") == F.col("_d"), "left").join(
        loc, F.col("customer_key") == F.col("_l"), "left")
    return joined.select("id", "customer_key",
                         F.coalesce("_dn", F.lit(0)).cast("long").alias("demographic_rows"),
                         F.coalesce("_ln", F.lit(0)).cast("long").alias("location_rows"))


def orphan_erp_records(silver: dict) -> DataFrame:
    """Cleaned ERP keys matching no CRM customer, per ERP source."""
    keys = silver["crm_cust_info"].select(F.col("customer_key").alias("_k")).distinct()
    parts = []
    for source, table in (("demographics", "erp_customer_info"), ("locations", "erp_customer_locations")):
        orphans = silver[table].select("cid").join(keys, F.col("cid") == F.col("_k"), "left_anti")
        parts.append(orphans.groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(source).alias("source"), "cid", "rows"))
    return union_all(parts)


def duplicate_bronze_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per bronze table (NULL equal to NULL)."""
    parts = []
    for name, df in tables.items():
        groups = in_parts(df, df.count(), df.columns, combine=False).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_groups"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "repeated_groups"))
    return union_all(parts)


def bronze_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per bronze column: rows, NULLs, exact distinct values and text shape.

    Per table, one aggregate pass computes the counts and text measures of
    all columns; distinct values come from unpivoting (column, value) pairs
    and grouping them, which combines map-side and spreads over all tasks
    instead of one distinct aggregate per column.
    """
    parts = []
    for name, df in tables.items():
        schema = BRONZE_SCHEMAS[name]
        text_cols = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
            if f.name in text_cols:
                aggs += [
                    F.count_if(is_blank(c)).alias(f"{f.name}__blanks"),
                    F.count_if(~is_blank(c) & is_padded(c)).alias(f"{f.name}__padded"),
                    F.min(F.length(c)).alias(f"{f.name}__minlen"),
                    F.max(F.length(c)).alias(f"{f.name}__maxlen"),
                ]
        one = df.agg(*aggs)
        rows = []
        for f in schema.fields:
            text = f.name in text_cols
            rows.append(F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"{f.name}__nulls").cast("long").alias("nulls"),
                (F.col(f"{f.name}__blanks") if text else F.lit(None)).cast("long").alias("blanks"),
                (F.col(f"{f.name}__padded") if text else F.lit(None)).cast("long").alias("padded"),
                (F.col(f"{f.name}__minlen") if text else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"{f.name}__maxlen") if text else F.lit(None)).cast("int").alias("max_length"),
            ))
        measures = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("_col"), F.col(f.name).cast("string").alias("_val"))
            for f in schema.fields
        ])).alias("p")).select("p.*").where(F.col("_val").isNotNull())
        distinct = pairs.distinct().groupBy("_col").agg(F.count(F.lit(1)).alias("distinct_values"))
        joined = measures.join(distinct, F.col("column_name") == F.col("_col"), "left").select(
            F.lit(name).alias("table_name"), "column_name", "rows", "nulls",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            "blanks", "padded", "min_length", "max_length")
        parts.append(joined)
    return union_all(parts)
