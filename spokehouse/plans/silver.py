"""Silver models: each cleans one bronze table into its silver form.

Models are pure functions from DataFrames to a DataFrame; reading and
publishing happen in :mod:`spokehouse.plans.layers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import cleanse as C
from spokehouse.functions.calendar import as_of_date
from spokehouse.operators.windows import end_before_next, latest_per_key

# Silver table names of the models, in build order.
SILVER_TABLES = (
    "crm_cust_info",
    "crm_product_info",
    "crm_sales_details",
    "erp_customer_info",
    "erp_customer_locations",
    "erp_px_cat",
)

CUSTOMER_TIES = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
PRODUCT_TIES = ("prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def customer_order(date_col: str = "cst_create_date", ties=CUSTOMER_TIES):
    """Newest first, a NULL date counting as newest; ties smallest first, NULL first."""
    return [F.col(date_col).desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ties]


def latest_customer_records(crm_cust_info: DataFrame) -> DataFrame:
    """The newest bronze record per non-NULL customer id."""
    return latest_per_key(crm_cust_info, "cst_id", customer_order())


def clean_customer_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("cst_id").cast("long").alias("id"),
        F.col("cst_key").alias("customer_key"),
        C.trim_spaces("cst_firstname").alias("firstname"),
        C.trim_spaces("cst_lastname").alias("lastname"),
        C.decode_marital("cst_marital_status").alias("marital_status"),
        C.decode_crm_gender("cst_gndr").alias("gender"),
        F.col("cst_create_date"),
    )


def silver_customers(crm_cust_info: DataFrame) -> DataFrame:
    """Newest record per customer id, NULL ids dropped, names trimmed, codes decoded."""
    return clean_customer_columns(latest_customer_records(crm_cust_info))


def product_order():
    return [F.col("prd_start_dt").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in PRODUCT_TIES]


def latest_product_records(crm_prd_info: DataFrame) -> DataFrame:
    return latest_per_key(crm_prd_info, "prd_id", product_order())


def clean_product_columns(df: DataFrame) -> DataFrame:
    """Product columns before validity ranges; keeps the full key for them."""
    return df.select(
        F.col("prd_id").cast("long").alias("product_id"),
        C.category_id("prd_key").alias("category_id"),
        C.product_number("prd_key").alias("prd_key_id"),
        F.col("prd_nm").alias("product_name"),
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).alias("product_cost"),
        C.decode_product_line("prd_line").alias("product_line"),
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_key").alias("_prd_key"),
    )


def with_validity(df: DataFrame) -> DataFrame:
    """Add end_date per full product key from the next version's start."""
    return end_before_next(df, "_prd_key", "start_date", "product_id", "end_date").drop("_prd_key")


def silver_products(crm_prd_info: DataFrame) -> DataFrame:
    """Newest row per version id, key split, line decoded, cost defaulted, validity derived."""
    return with_validity(clean_product_columns(latest_product_records(crm_prd_info)))


def silver_sales_columns(strict: bool = True) -> list:
    """The silver sales columns as expressions over one bronze sales row."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        F.col("sls_cust_id").cast("long").alias("customer_id"),
        C.parse_int_date("sls_order_dt", strict).alias("order_date"),
        C.parse_int_date("sls_ship_dt", strict).alias("ship_date"),
        C.parse_int_date("sls_due_dt", strict).alias("due_date"),
        C.repair_sales_amount(s, q, p).cast("double").alias("sales_amount"),
        F.col(q).alias("quantity"),
        C.derive_unit_price(s, q, p).cast("double").alias("unit_price"),
    ]


def silver_sales(crm_sales_details: DataFrame, strict: bool = True) -> DataFrame:
    """Row-by-row cleaning of sales lines; no row is dropped or deduplicated.

    A single projection: no shuffle, one pass over the input.
    """
    return crm_sales_details.select(*silver_sales_columns(strict))


def silver_erp_customers(erp_cust_az12: DataFrame, as_of=None) -> DataFrame:
    """Strip the NAS key prefix, null impossible birth dates, decode gender."""
    return erp_cust_az12.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.bound_date("bdate", C.EARLIEST_BIRTH_DATE, as_of_date(as_of)).alias("bdate"),
        C.decode_erp_gender("gen").alias("gender"),
    )


def silver_erp_locations(erp_loc_a101: DataFrame) -> DataFrame:
    """Remove dashes from keys and standardize country codes."""
    return erp_loc_a101.select(
        C.remove_char("cid", "-").alias("cid"),
        C.standardize_country("cntry").alias("cntry"),
    )


def silver_erp_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    """The catalogue unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance")
