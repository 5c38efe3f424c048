"""Typed schemas of the bronze layer and the routing of landing files to them.

Bronze tables hold the CRM and ERP extracts as they arrive: every column is
nullable, no table has a key, and text is limited in length.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze tables, their columns in schema order and their types.
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prd_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.DoubleType()),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.DoubleType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.DoubleType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("cntry", T.StringType()),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

# Maximum text length of bronze text columns; columns not listed take 50.
TEXT_LENGTH_DEFAULT = 50
TEXT_LENGTH = {"gen": 12, "maintenance": 10}

# Landing file name prefix (the part before the last '_') -> bronze table.
ROUTES = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

# Whole CSV fields read as NULL.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The ledger of landing file names already loaded.
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])

LANDING_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Whole landing files in the order of their arrival.
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("arrival_no", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])


def text_limit(column: str) -> int:
    return TEXT_LENGTH.get(column, TEXT_LENGTH_DEFAULT)
