"""Gold models: the star schema of customers, products, dates and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.calendar import calendar_attributes, date_key
from spokehouse.functions.cleanse import prefer_source
from spokehouse.operators.windows import dense_keys

GOLD_TABLES = ("dim_customers", "dim_products", "dim_dates", "fact_sales")
# The silver tables that each gold table is made of.
GOLD_SOURCES = {
    "dim_customers": ("crm_cust_info", "erp_customer_info", "erp_customer_locations"),
    "dim_products": ("crm_product_info", "erp_px_cat"),
    "dim_dates": ("crm_sales_details",),
    "fact_sales": ("crm_sales_details",),
}

FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "key_order_date", "key_ship_date",
    "key_due_date", "sales_amount", "quantity", "unit_price",
)


def dim_customers(customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, fallback gender and country.

    Two left joins on the CRM business key. Several ERP matches give one row
    per combination, as the joins define.
    """
    c = customers.alias("c")
    e = erp_customers.select(F.col("cid").alias("e_cid"), F.col("bdate").alias("e_bdate"), F.col("gender").alias("e_gender"))
    loc = erp_locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    joined = c.join(e, F.col("c.customer_key") == F.col("e_cid"), "left").join(
        loc, F.col("c.customer_key") == F.col("l_cid"), "left"
    )
    return joined.select(
        F.col("c.id").alias("customer_id"),
        F.col("c.customer_key").alias("customer_key"),
        F.col("c.firstname").alias("first_name"),
        F.col("c.lastname").alias("last_name"),
        prefer_source(F.col("c.gender"), F.col("e_gender")).alias("gender"),
        F.col("c.marital_status").alias("marital_status"),
        F.col("e_bdate").alias("birth_date"),
        F.col("l_cntry").alias("country"),
    )


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with catalogue attributes, before numbering."""
    cat = categories.select(
        F.col("id").alias("k_id"), F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"), F.col("maintenance"),
    )
    return (
        products.where(F.col("end_date").isNull())
        .join(cat, F.col("category_id") == F.col("k_id"), "left")
        .select(
            "product_id", F.col("prd_key_id").alias("product_number"), "product_name", "category_id",
            "category", "subcategory", "product_line", F.col("product_cost").alias("cost"),
            "start_date", "maintenance",
        )
    )


def product_key_order():
    """Start date, product number, version id, then catalogue attributes; NULL last."""
    cols = ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")
    return [F.col(c).asc_nulls_last() for c in cols]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions numbered 1..N by start date and product number."""
    keyed = dense_keys(current_products(products, categories), product_key_order(), "product_key")
    return keyed.select(
        "product_key", "product_id", "product_number", "product_name", "category_id", "category",
        "subcategory", "product_line", "cost", "start_date", "maintenance",
    )


def dim_dates(sales: DataFrame) -> DataFrame:
    """Every distinct observed order, ship or due date with its key and attributes.

    One scan of the sales lines; the three dates are unpivoted and
    deduplicated with a map-side partial aggregate, so the shuffle carries at
    most one row per distinct date per task.
    """
    dates = (
        sales.select(F.explode(F.array("order_date", "ship_date", "due_date")).alias("date_value"))
        .where(F.col("date_value").isNotNull())
        .distinct()
    )
    return dates.select("date_value", date_key("date_value").alias("date_key"), *calendar_attributes("date_value"))


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Every sales line with customer, current-product and date keys.

    Customer and product keys come from left joins on the dimensions. When
    ``dates`` is None the date keys are computed as the MD5 of the date
    itself: this equals the lookup whenever the date dimension was built from
    the same sales lines (every non-NULL date is in it exactly once), and
    saves three joins over the largest table.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key"))
    prod = products.select(F.col("product_number").alias("_pnum"), F.col("product_key"))
    s = sales.withColumnRenamed("product_key", "_sales_product")
    joined = s.join(cust, F.col("customer_id") == F.col("_cid"), "left").join(
        prod, F.col("_sales_product") == F.col("_pnum"), "left"
    )
    if dates is None:
        keys = [date_key(c).alias(f"key_{c}") for c in ("order_date", "ship_date", "due_date")]
    else:
        d = dates.select("date_value", "date_key")
        for c in ("order_date", "ship_date", "due_date"):
            joined = joined.join(
                d.select(F.col("date_value").alias(f"_dv_{c}"), F.col("date_key").alias(f"key_{c}")),
                F.col(c) == F.col(f"_dv_{c}"), "left",
            )
        keys = [F.col(f"key_{c}") for c in ("order_date", "ship_date", "due_date")]
    return joined.select(
        "order_number", "product_key", "customer_key", *keys, "sales_amount", "quantity", "unit_price",
    )
