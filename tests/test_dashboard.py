"""Dashboard tables and validity ranges on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.windows import end_before_next
from spokehouse.plans import dashboard
from spokehouse.sources.schemas import BRONZE_SCHEMAS


@pytest.fixture(scope="module")
def gold(spark):
    """Made-up sales: Ann (Germany, 30) in two years, Bo (no country, 52), and a line without customer, date and product."""
    day = lambda y: dt.date(y, 5, 1)
    fact = [("o1", 1, "A", "k12", 10.0, 1), ("o1", 2, "A", "k12", 5.0, 2), ("o2", 1, "A", "k13", 20.0, 1),
            ("o3", 2, "B", "k13", 7.0, 1), ("o3", 2, "B", "k13", None, None), (None, None, None, None, 3.0, 1)]
    return {
        "fact_sales": spark.createDataFrame(fact, "order_number string, product_key long, customer_key string, key_order_date string, sales_amount double, quantity int"),
        "dim_dates": spark.createDataFrame([("k12", day(2012), 2012, 5), ("k13", day(2013), 2013, 5)], "date_key string, date_value date, year int, month int"),
        "dim_products": spark.createDataFrame([(1, "p1", "Bikes"), (2, "p2", "Caps")], "product_key long, product_number string, category string"),
        "dim_customers": spark.createDataFrame(
            [(11, "A", "Germany", dt.date(1990, 1, 1)), (11, "A", None, None), (12, "B", None, dt.date(1968, 1, 1))],
            "customer_id long, customer_key string, country string, birth_date date"),
    }


def test_cube_figures(gold):
    rows = {tuple(r)[:8]: tuple(r)[8:] for r in dashboard.dashboard_cube(gold, dt.date(2020, 6, 1)).collect()}
    none = (None,) * 4
    assert rows[(False,) * 4 + none] == (45.0, 6, 3, 2, 22.5)
    assert rows[(True, False, False, False, 2012, None, None, None)] == (15.0, 3, 1, 1, 15.0)
    assert rows[(True, False, False, False, None, None, None, None)] == (3.0, 1, 0, 0, None)
    assert rows[(False, True, False, False, *none)] == (10.0, 2, 1, 1, 10.0)
    assert rows[(False, False, True, True, None, None, "30-34", "Caps")] == (5.0, 2, 1, 1, 5.0)
    assert rows[(True, True, True, True, 2013, None, "50-54", "Caps")] == (7.0, 1, 1, 1, 7.0)
    for flags in {key[:4] for key in rows}:
        assert sum(v[0] for k, v in rows.items() if k[:4] == flags) == 45.0
    assert len({key[:4] for key in rows}) == 16


def test_figures_of_year_ranges(gold):
    figures = lambda *years: tuple(dashboard.sales_summary_by_year_range(gold, *years).first())
    assert figures() == (2010, 2014, 42.0, 2, 21.0, 3, 5)
    assert figures(2013, 2013) == (2013, 2013, 27.0, 2, 13.5, 2, 2)
    assert figures(2014, 2012) == (2014, 2012, 0.0, 0, None, 0, 0)


def test_reconciled_revenue(spark, gold):
    # Customer 11 has two rows in the dimension; the second line repeats the first, the third one's amount is repaired.
    line = ("o1", "p1", 11, 20120501, None, None, 10.0, 1, 10.0)
    lines = [line, line, ("o2", "p9", 12, 20130501, None, None, -4.0, 1, 4.0), ("o3", None, None, 0, None, None, None, None, None)]
    got = dashboard.revenue_reconciliation(spark.createDataFrame(lines, BRONZE_SCHEMAS["crm_sales_details"]), gold)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (2012, 20.0, 0.0, 20.0, 40.0, 20.0), (2013, -4.0, 8.0, 0.0, 4.0, 0.0), (None, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_a_key_with_most_versions_spreads_over_tasks(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("k"), F.col("id") % 70)).when(F.col("id") % 10 < 9, "hot").alias("key"),
        F.when(F.col("id") % 97 > 0, F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 7919 % 3001).cast("int"))).alias("start"), "id")
    got = end_before_next(rows, "key", "start", "id", "end")
    versions, expected = {}, {}
    for r in rows.collect():
        versions.setdefault(r["key"], []).append((r["start"] or dt.date.max, r["id"]))
    for found in versions.values():
        found.sort()
        for (_, i), (following, _) in zip(found, [*found[1:], (dt.date.max, None)]):
            expected[i] = None if following == dt.date.max else following - dt.timedelta(1)
    assert {r["id"]: r["end"] for r in got.collect()} == expected
    assert got.where("key = 'hot'").select(F.spark_partition_id()).distinct().count() > 3
