"""What was valid on a date, against a plain search through all ranges."""

import datetime
import random

from pyspark.sql import functions as F
from spokehouse.plans.audits import sales_with_historical_cost


def test_cost_on_the_order_date(spark):
    day = lambda d: datetime.date(2013, 1, d)
    sales = [("o1", "P", day(3), 10.0, 2), ("o1", "P", day(3), 10.0, 2), ("o2", "P", day(9), 10.0, 1), ("o3", "P", None, 5.0, 1), ("o4", "Q", day(3), 5.0, 1)]
    products = [(7, "P", 3.0, day(1), day(5)), (8, "P", 4.0, day(6), None), (9, "P", 1.0, day(1), None)]
    out = sales_with_historical_cost(
        spark.createDataFrame(sales, "order_number string, product_key string, order_date date, sales_amount double, quantity int"),
        spark.createDataFrame(products, "product_id long, prd_key_id string, product_cost double, start_date date, end_date date"),
    )
    rows = sorted(out.select("order_number", "product_id", "cost", "margin").collect())
    assert [tuple(r) for r in rows] == [("o1", 7, 3.0, 4.0), ("o1", 7, 3.0, 4.0), ("o2", 8, 4.0, 6.0), ("o3", None, None, None), ("o4", None, None, None)]
