"""The declared column checks of the silver and gold tables."""

from __future__ import annotations

from spokehouse.operators.quality import Check, accepted, not_null, unique

# Accepted labels of the decoded columns.
MARITAL_VALUES = ("Single", "Married", "N/A")
GENDER_VALUES = ("Male", "Female", "N/A")
PRODUCT_LINE_VALUES = ("Mountain", "Road", "Touring", "Other Sales", "N/A")
ERP_GENDER_VALUES = ("Female", "Male", "N/A")

SILVER_CHECKS: dict[str, list[Check]] = {
    "crm_cust_info": [
        *not_null("id", "firstname", "lastname", "customer_key", "marital_status", "gender"),
        *unique("id"),
        accepted("marital_status", *MARITAL_VALUES),
        accepted("gender", *GENDER_VALUES),
    ],
    "crm_product_info": [
        *not_null("product_id", "category_id", "product_name", "product_cost", "product_line", "start_date"),
        *unique("product_id"),
        accepted("product_line", *PRODUCT_LINE_VALUES),
    ],
    "crm_sales_details": [
        *not_null("order_number", "product_key", "customer_id", "sales_amount", "quantity", "unit_price"),
    ],
    "erp_customer_info": [
        *not_null("cid", "gender"),
        *unique("cid"),
        accepted("gender", *ERP_GENDER_VALUES),
    ],
    "erp_customer_locations": [
        *not_null("cid", "cntry"),
        *unique("cid"),
    ],
    "erp_px_cat": [
        *not_null("id"),
    ],
}

GOLD_CHECKS: dict[str, list[Check]] = {
    "dim_customers": [*not_null("customer_id", "customer_key"), *unique("customer_id")],
    "dim_products": [*not_null("product_id", "product_number"), *unique("product_id")],
    "dim_dates": [*not_null("date_key", "date_value"), *unique("date_key", "date_value")],
    "fact_sales": [*not_null("order_number")],
}

# Unique keys of the silver tables, enforced before publishing.
SILVER_KEYS = {
    "crm_cust_info": "id",
    "crm_product_info": "product_id",
    "erp_customer_info": "cid",
    "erp_customer_locations": "cid",
    "erp_px_cat": "id",
}
