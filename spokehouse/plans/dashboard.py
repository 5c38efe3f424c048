"""Tables behind the dashboards: all subtotals at once, and why revenue differs from the source system's."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.calendar import age_band, as_of_date
from spokehouse.functions.cleanse import money_sum
from spokehouse.plans.reports import Gold, customer_attributes, sales_summary, with_order_date, with_product
from spokehouse.plans.silver import silver_sales_columns

ATTRIBUTES = {"by_year": "order_year", "by_country": "country", "by_age_band": "age_band", "by_category": "category"}


def _subtotals(cell) -> Column:
    """The sixteen groups that a cell (a struct of all attributes) belongs to."""
    groups = []
    for chosen in product([True, False], repeat=len(ATTRIBUTES)):
        flags = [F.lit(by).alias(flag) for flag, by in zip(ATTRIBUTES, chosen)]
        groups.append(F.struct(*flags, *[F.when(F.lit(by), cell[a]).alias(a) for a, by in zip(ATTRIBUTES.values(), chosen)]))
    return F.array(*groups)


def _count(sales: DataFrame, what: str, name: str) -> DataFrame:
    """The exact number of distinct values of ``what`` in each group.

    All cells in which one value occurs come together once, and no more of
    them than there are cells. Most values occur in the same few sets of cells,
    so values are counted by set first, and each set then adds its count to
    every group that it touches.
    """
    cells = sales.where(F.col(what).isNotNull()).groupBy(what).agg(F.collect_set(F.struct(*ATTRIBUTES.values())).alias("cells"))
    sets = cells.groupBy(F.sort_array("cells").alias("cells")).agg(F.count("*").alias("n"))
    groups = F.array_distinct(F.flatten(F.transform("cells", _subtotals)))
    return sets.select(F.explode(groups).alias("g"), "n").groupBy("g").agg(F.sum("n").alias(name))


def dashboard_cube(gold: Gold, as_of=None) -> DataFrame:
    """Sales figures for every combination of order year, country, age band and category, with all subtotals.

    The flags ``by_year`` and so on tell a subtotal from an unknown attribute,
    which is NULL, too. The fact is read once: its lines are summed by order,
    customer, year and category first.
    """
    lines = with_product(gold, with_order_date(gold), ["category"])
    sums = lines.groupBy("customer_key", "order_number", F.col("year").alias("order_year"), "category").agg(
        money_sum("sales_amount").alias("revenue"), F.sum("quantity").alias("units"))
    people = customer_attributes(gold, ["country", "birth_date"]).select(
        F.col("customer_key").alias("_ck"), "country", age_band("birth_date", as_of_date(as_of)).alias("age_band"))
    sales = sums.join(people, F.col("customer_key") == F.col("_ck"), "left").drop("_ck").checkpoint(eager=True)
    cells = sales.groupBy(*ATTRIBUTES.values()).agg(money_sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    cells = cells.select(F.explode(_subtotals(F.struct(*ATTRIBUTES.values()))).alias("g"), "revenue", "units")
    figures = cells.groupBy("g").agg(
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"))
    for what, name in (("order_number", "orders"), ("customer_key", "customers")):
        figures = figures.join(_count(sales, what, name).withColumnRenamed("g", "_g"), F.col("g").eqNullSafe(F.col("_g")), "left").drop("_g")
        figures = figures.withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    per_customer = F.when(F.col("customers") > 0, F.col("revenue") / F.col("customers")).alias("revenue_per_customer")
    return figures.select("g.*", "revenue", "units", "orders", "customers", per_customer)


def sales_summary_by_year_range(gold: Gold, first_year: int = 2010, last_year: int = 2014) -> DataFrame:
    """The headline figures of the order years from ``first_year`` to ``last_year``; lines without an order date never count."""
    figures = sales_summary(gold, first_year, last_year)
    years = [F.lit(first_year).cast("int").alias("first_year"), F.lit(last_year).cast("int").alias("last_year")]
    return figures.select(*years, "revenue", "customers", "revenue_per_customer", "orders", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def revenue_reconciliation(crm_sales_details: DataFrame, gold: Gold) -> DataFrame:
    """Per order year, what leads from the source system's total to the revenue that reports show.

    Equal source lines are counted first. Each then learns how many customers
    and products of the dimensions match it, so that no row is multiplied.
    """
    columns = crm_sales_details.columns
    lines = crm_sales_details.groupBy(*columns).agg(F.count("*").alias("_n"))
    silver = F.struct(*silver_sales_columns())
    lines = lines.select("_n", F.col("sls_sales").alias("_source"), silver.alias("s")).select("_n", "_source", "s.*")
    for dimension, key, own in (("dim_customers", "customer_id", "customer_id"), ("dim_products", "product_number", "product_key")):
        matches = gold[dimension].groupBy(F.col(key).alias("_key")).agg(F.count("*").alias(f"_{dimension}"))
        lines = lines.join(matches, F.col(own) == F.col("_key"), "left").drop("_key")
    copies = reduce(Column.__mul__, [F.coalesce(f"_{d}", F.lit(1)) for d in ("dim_customers", "dim_products")])
    n, source, amount = F.col("_n"), F.coalesce("_source", F.lit(0.0)), F.coalesce("sales_amount", F.lit(0.0))
    parts = {
        "source_amount": n * source,
        "repair_change": n * (amount - source),
        "fanout_change": n * amount * (copies - 1),
        "reported_revenue": n * amount * copies,
        "repeated_amount": (n - 1) * amount * copies,
    }
    return lines.groupBy(F.year("order_date").alias("order_year")).agg(*[F.sum(value).alias(name) for name, value in parts.items()])
