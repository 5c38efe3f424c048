"""Sums of money don't depend on the order of rows."""

from spokehouse.functions.cleanse import money_sum


def test_equal_sums_are_equal_in_any_order(spark):
    amounts = [0.1, 0.2, 0.3, 1e9, 4.99]
    rows = [("a", x) for x in amounts] + [("b", x) for x in reversed(amounts)] + [("c", None)]
    found = spark.createDataFrame(rows, "k string, x double").coalesce(1).groupBy("k").agg(money_sum("x").alias("x")).collect()
    sums = {r["k"]: r["x"] for r in found}
    assert sums == {"a": 1000000005.59, "b": 1000000005.59, "c": None}
