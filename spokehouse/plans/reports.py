"""Reports over the gold star schema: revenue, customers, products and time.

Every report is a function of the gold tables (a dict with ``fact_sales``,
``dim_customers``, ``dim_products`` and ``dim_dates``). Aggregations combine
map-side before their shuffle; windows run only over aggregated results
whose size is bounded by the number of groups (countries, months,
categories), never over the fact itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.calendar import age_band, as_of_date
from spokehouse.functions.cleanse import money_sum
from spokehouse.operators.joins import smallest_per_key
from spokehouse.operators.windows import dense_keys

Gold = dict


def _div(a, b):
    """a / b, NULL when b is NULL or 0."""
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(a / b)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (grand totals) to every row.

    ``totals`` is a global aggregate, so it has exactly one row; it is
    broadcast, and the fact side is neither shuffled nor multiplied.
    """
    return df.join(F.broadcast(totals), how="inner")


def customer_attributes(gold: Gold, cols: list[str]) -> DataFrame:
    """Per non-NULL customer_key: each attribute's smallest non-NULL value."""
    return smallest_per_key(gold["dim_customers"], "customer_key", cols)


def with_order_date(gold: Gold, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows with order_date, year and month looked up from the date dimension."""
    fact = gold["fact_sales"] if fact is None else fact
    dates = gold["dim_dates"].select(
        F.col("date_key").alias("_od_key"), F.col("date_value").alias("order_date"), "year", "month")
    return fact.join(dates, F.col("key_order_date") == F.col("_od_key"), "left").drop("_od_key")


def with_country(gold: Gold, fact: DataFrame) -> DataFrame:
    """Fact rows with the customer's smallest non-NULL country (NULL when none)."""
    attrs = customer_attributes(gold, ["country"]).withColumnRenamed("customer_key", "_ck")
    return fact.join(attrs, F.col("customer_key") == F.col("_ck"), "left").drop("_ck")


def with_product(gold: Gold, fact: DataFrame, cols: list[str], how: str = "left") -> DataFrame:
    """Fact rows with product attributes by surrogate key (unique in the dimension)."""
    prod = gold["dim_products"].select(F.col("product_key").alias("_pk"), *cols)
    return fact.join(prod, F.col("product_key") == F.col("_pk"), how).drop("_pk")


def sales_summary(gold: Gold, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Revenue, buying customers, revenue per customer, orders and units."""
    fact = gold["fact_sales"]
    if first_year is not None or last_year is not None:
        fact = with_order_date(gold).where(F.col("year").isNotNull())
        if first_year is not None:
            fact = fact.where(F.col("year") >= first_year)
        if last_year is not None:
            fact = fact.where(F.col("year") <= last_year)
    out = fact.agg(
        F.coalesce(money_sum("sales_amount"), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
    )
    return out.select(
        "revenue", "customers", _div(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        "orders", "units",
    )


def per_customer(fact: DataFrame, keys: list[str], **sums: str) -> DataFrame:
    """Sum measures per customer_key (and ``keys``) before joining customer attributes.

    Spark does not move aggregations below joins, so summing first is
    written out: the aggregate combines map-side and the join that follows
    moves one row per customer and group instead of every sales line.
    """
    return fact.groupBy("customer_key", *keys).agg(*[(money_sum(c) if c == "sales_amount" else F.sum(c)).alias(name) for name, c in sums.items()])


def sales_by_country(gold: Gold) -> DataFrame:
    """The headline measures per customer country, ranked by revenue."""
    spend = per_customer(gold["fact_sales"], [], revenue="sales_amount")
    agg = with_country(gold, spend).groupBy("country").agg(
        money_sum("revenue").alias("revenue"),
        F.count("customer_key").alias("customers"),
    )
    return agg.select(
        "country", "revenue", "customers",
        _div(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("rank"),
    )


def sales_by_country_year(gold: Gold) -> DataFrame:
    orders = per_customer(with_order_date(gold), ["year", "order_number"], revenue="sales_amount")
    return with_country(gold, orders).groupBy("country", "year").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
    )


def customer_bands(gold: Gold, as_of=None) -> DataFrame:
    """Per customer_key: the age band of its smallest birth date at ``as_of``."""
    attrs = customer_attributes(gold, ["birth_date"])
    return attrs.select("customer_key", age_band("birth_date", as_of_date(as_of)).alias("age_band"))


def sales_by_age_band(gold: Gold, as_of=None) -> DataFrame:
    """Customers, share of customers and revenue per five-year age band."""
    bands = customer_bands(gold, as_of)
    people = bands.groupBy("age_band").agg(F.count(F.lit(1)).alias("customers")) \
        .withColumnRenamed("age_band", "_band_p")
    total = bands.agg(F.count(F.lit(1)).alias("_total"))
    spend = per_customer(gold["fact_sales"], [], revenue="sales_amount")
    revenue = (
        spend.join(bands.withColumnRenamed("customer_key", "_ck"), F.col("customer_key") == F.col("_ck"), "left")
        .groupBy(F.col("age_band").alias("_band_r")).agg(money_sum("revenue").alias("revenue"))
    )
    joined = people.join(revenue, F.col("_band_p").eqNullSafe(F.col("_band_r")), "full").select(
        F.coalesce(F.col("_band_p"), F.col("_band_r")).alias("age_band"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.col("revenue"),
    )
    return attach_totals(joined, total).select(
        "age_band", "customers", _div(F.col("customers"), F.col("_total")).alias("share"), "revenue")


def sales_by_category(gold: Gold) -> DataFrame:
    """Revenue, units and share per category and subcategory, with subtotals."""
    fact = with_product(gold, gold["fact_sales"], ["category", "subcategory"])
    rolled = fact.rollup("category", "subcategory").agg(
        money_sum("sales_amount").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    total = rolled.where(F.col("_gid") == 3).select(F.col("revenue").alias("_total"))
    return attach_totals(rolled, total).select(
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        "category", "subcategory", "revenue", "units",
        _div(F.col("revenue"), F.col("_total")).alias("share"),
    )


def sales_trend(gold: Gold) -> DataFrame:
    """Monthly revenue, orders and units with the change from the previous month."""
    agg = with_order_date(gold).groupBy("year", "month").agg(
        money_sum("sales_amount").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
    )
    dated = agg.where(F.col("year").isNotNull())
    w = Window.orderBy("year", "month")
    with_change = dated.withColumn("revenue_change", F.col("revenue") - F.lag("revenue").over(w))
    undated = agg.where(F.col("year").isNull()).withColumn("revenue_change", F.lit(None).cast("double"))
    return with_change.unionByName(undated)


def product_performance(gold: Gold, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue, with units and margin over current cost."""
    per_product = gold["fact_sales"].where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        money_sum("sales_amount").alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    top = per_product.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc()).limit(n)
    prod = gold["dim_products"].select(F.col("product_key").alias("_pk"), "product_number", "product_name", "cost")
    joined = top.join(prod, F.col("product_key") == F.col("_pk"), "left")
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    return joined.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_key", "product_number", "product_name",
        "revenue", "units", (F.col("revenue") - F.col("units") * F.col("cost")).alias("margin"),
    )


def _customer_sales(gold: Gold) -> DataFrame:
    """Per customer_key: orders, spend, units and first and last order date."""
    fact = with_order_date(gold).where(F.col("customer_key").isNotNull())
    return fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        money_sum("sales_amount").alias("spend"),
        F.sum("quantity").cast("long").alias("units"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.lit(True).alias("_has_sales"),
    )


def _zero_without_sales(c: str, dtype: str) -> F.Column:
    return F.when(F.col("_has_sales").isNull(), F.lit(0).cast(dtype)).otherwise(F.col(c)).alias(c)


def customer_behavior(gold: Gold) -> DataFrame:
    """Per customer: orders, spend, units and first and last order dates, with demographics."""
    attrs = customer_attributes(gold, ["country", "gender", "birth_date"])
    joined = attrs.join(_customer_sales(gold), "customer_key", "left")
    return joined.select(
        "customer_key", "country", "gender", "birth_date",
        _zero_without_sales("orders", "long"), _zero_without_sales("spend", "double"),
        _zero_without_sales("units", "long"), "first_order_date", "last_order_date",
    )


def customer_360(gold: Gold) -> DataFrame:
    """One profile row per customer with totals, last order and favourite category."""
    attrs = customer_attributes(
        gold, ["first_name", "last_name", "gender", "marital_status", "birth_date", "country"])
    fav = with_product(gold, gold["fact_sales"].where(F.col("customer_key").isNotNull()), ["category"]) \
        .where(F.col("category").isNotNull()) \
        .groupBy("customer_key", "category").agg(money_sum("sales_amount").alias("_rev"))
    w = Window.partitionBy("customer_key").orderBy(F.col("_rev").desc_nulls_last(), F.col("category").asc())
    fav = fav.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select("customer_key", F.col("category").alias("favourite_category"))
    joined = attrs.join(_customer_sales(gold), "customer_key", "left").join(fav, "customer_key", "left")
    return joined.select(
        "customer_key", "first_name", "last_name", "gender", "marital_status", "birth_date", "country",
        _zero_without_sales("orders", "long"), _zero_without_sales("spend", "double"),
        "last_order_date", "favourite_category",
    )


def category_yoy_growth(gold: Gold) -> DataFrame:
    """Revenue per category and order year with growth over the previous year."""
    fact = with_product(gold, with_order_date(gold).where(F.col("order_date").isNotNull()), ["category"])
    agg = fact.groupBy("category", "year").agg(money_sum("sales_amount").alias("revenue"))
    prior = agg.select(F.col("category").alias("_c"), (F.col("year") + 1).alias("_y"),
                       F.col("revenue").alias("prior_revenue"))
    joined = agg.join(prior, agg["category"].eqNullSafe(prior["_c"]) & (agg["year"] == prior["_y"]), "left")
    return joined.select(
        "category", "year", "revenue", "prior_revenue",
        _div(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")).alias("growth"),
    )


def cumulative_revenue(gold: Gold) -> DataFrame:
    """Daily revenue and its running total by order date."""
    daily = with_order_date(gold).where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        money_sum("sales_amount").alias("revenue"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_date", "revenue", money_sum("revenue", w).alias("running_revenue"))


def top_customers(gold: Gold, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest spend, with orders and country."""
    per = gold["fact_sales"].where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        money_sum("sales_amount").alias("spend"), F.count_distinct("order_number").alias("orders"))
    order = [F.col("spend").desc_nulls_last(), F.col("customer_key").asc()]
    top = per.orderBy(*order).limit(n)
    attrs = customer_attributes(gold, ["country"])
    joined = top.join(attrs, "customer_key", "left")
    return joined.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "customer_key", "country", "spend", "orders")


def _customer_months(gold: Gold) -> DataFrame:
    """Per (customer, order month): revenue, with the customer's first order date."""
    fact = with_order_date(gold).where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per_month = fact.groupBy("customer_key", "year", "month").agg(
        money_sum("sales_amount").alias("revenue"), F.min("order_date").alias("_month_first"))
    first = per_month.groupBy("customer_key").agg(F.min("_month_first").alias("first_order"))
    return per_month.join(first, "customer_key")


def new_vs_returning_customers(gold: Gold) -> DataFrame:
    cm = _customer_months(gold).withColumn(
        "_new", (F.year("first_order") == F.col("year")) & (F.month("first_order") == F.col("month")))
    return cm.groupBy("year", "month").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        money_sum(F.when(F.col("_new"), F.col("revenue"))).alias("new_revenue"),
        money_sum(F.when(~F.col("_new"), F.col("revenue"))).alias("returning_revenue"),
    )


def customer_cohort_retention(gold: Gold) -> DataFrame:
    cm = _customer_months(gold).withColumn("cohort", F.trunc("first_order", "month"))
    cm = cm.withColumn(
        "months_since",
        ((F.col("year") - F.year("cohort")) * 12 + F.col("month") - F.month("cohort")).cast("int"))
    active = cm.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = cm.where(F.col("months_since") == 0).groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def customer_rfm_scores(gold: Gold, as_of=None) -> DataFrame:
    """Recency, frequency and monetary values per customer, scored 1-5 by quintile.

    Each score is a position in a total order of all customers; positions
    come from range-partitioned numbering, not a single-partition sort.
    """
    fact = with_order_date(gold).where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = fact.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(money_sum("sales_amount"), F.lit(0.0)).alias("monetary"),
    )
    if as_of is None:
        per = attach_totals(per, per.agg(F.date_add(F.max("_last"), 1).alias("_ref")))
    else:
        per = per.withColumn("_ref", as_of_date(as_of))
    per = per.withColumn("recency_days", F.datediff("_ref", "_last").cast("int")).drop("_ref", "_last").checkpoint(eager=True)
    per = attach_totals(per, per.agg(F.count(F.lit(1)).alias("_n")))

    def score(df, order, name):
        keyed = dense_keys(df, order + [F.col("customer_key").asc()], f"_{name}_pos")
        return keyed.withColumn(name, (1 + F.floor(5 * (F.col(f"_{name}_pos") - 1) / F.col("_n"))).cast("int")) \
            .drop(f"_{name}_pos")

    per = score(per, [F.col("recency_days").desc()], "r_score")
    per = score(per, [F.col("frequency").asc()], "f_score")
    per = score(per, [F.col("monetary").asc()], "m_score")
    return per.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def product_pairs_in_orders(gold: Gold, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A pair can only be frequent when both products are, so infrequent
    products are removed before the self-join on order number. The join
    pairs the distinct products of each order; adaptive execution splits an
    order whose rows crowd one partition across several tasks.
    """
    lines = gold["fact_sales"].where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull()) \
        .select("order_number", "product_key").distinct()
    orders_total = lines.agg(F.count_distinct("order_number").alias("_orders"))
    per_product = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n"))
    frequent = per_product.where(F.col("_n") >= min_orders)
    kept = lines.join(frequent.select("product_key"), "product_key", "left_semi")
    a = kept.select("order_number", F.col("product_key").alias("product_a"))
    b = kept.select(F.col("order_number").alias("_ob"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (F.col("order_number") == F.col("_ob")) & (F.col("product_a") < F.col("product_b")))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .where(F.col("orders_together") >= min_orders)
    na = per_product.select(F.col("product_key").alias("_ka"), F.col("_n").alias("_na"))
    nb = per_product.select(F.col("product_key").alias("_kb"), F.col("_n").alias("_nb"))
    return counted.join(na, F.col("product_a") == F.col("_ka")).join(nb, F.col("product_b") == F.col("_kb")) \
        .transform(lambda df: attach_totals(df, orders_total)).select(
            "product_a", "product_b", "orders_together",
            (F.col("orders_together") / F.col("_orders")).alias("support"),
            (F.col("orders_together") / F.col("_na")).alias("confidence_a_to_b"),
            (F.col("orders_together") / F.col("_nb")).alias("confidence_b_to_a"),
        )


def age_band_by_country(gold: Gold, as_of=None) -> DataFrame:
    attrs = customer_attributes(gold, ["country", "birth_date"]) \
        .withColumn("age_band", age_band("birth_date", as_of_date(as_of)))
    agg = attrs.groupBy("country", "age_band").agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("country", "age_band", "customers",
                      (F.col("customers") / F.sum("customers").over(Window.partitionBy("country"))).alias("share"))


def gender_mix_by_category(gold: Gold) -> DataFrame:
    fact = with_product(gold, gold["fact_sales"], ["category"])
    spend = per_customer(fact, ["category"], revenue="sales_amount", units="quantity")
    genders = customer_attributes(gold, ["gender"]).withColumnRenamed("customer_key", "_ck")
    spend = spend.join(genders, F.col("customer_key") == F.col("_ck"), "left")
    agg = spend.groupBy("category", "gender").agg(
        money_sum("revenue").alias("revenue"), F.sum("units").cast("long").alias("units"))
    return agg.select("category", "gender", "revenue", "units",
                      _div(F.col("revenue"), money_sum("revenue", Window.partitionBy("category"))).alias("share"))


def product_line_mix_by_year(gold: Gold) -> DataFrame:
    fact = with_product(gold, with_order_date(gold), ["product_line"])
    agg = fact.groupBy("year", "product_line").agg(money_sum("sales_amount").alias("revenue"))
    return agg.select("year", "product_line", "revenue",
                      _div(F.col("revenue"), money_sum("revenue", Window.partitionBy("year"))).alias("share"))


def subcategory_rank_within_category(gold: Gold) -> DataFrame:
    fact = with_product(gold, gold["fact_sales"], ["category", "subcategory"], how="inner")
    agg = fact.groupBy("category", "subcategory").agg(money_sum("sales_amount").alias("revenue"))
    w = Window.partitionBy("category")
    return agg.select(
        "category", "subcategory", "revenue",
        _div(F.col("revenue"), money_sum("revenue", w)).alias("share"),
        F.rank().over(w.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("rank"),
    )


def monthly_active_customers(gold: Gold) -> DataFrame:
    fact = with_order_date(gold).where(F.col("order_date").isNotNull())
    return fact.groupBy("year", "month").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
