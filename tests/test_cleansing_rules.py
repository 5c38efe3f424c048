"""Edge cases of the cleansing rules, windows, keys and checks on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.functions import cleanse as C
from spokehouse.functions.calendar import age_band, calendar_attributes, completed_years, date_key
from spokehouse.operators.quality import accepted, key_repeats, not_null, run_checks, unique
from spokehouse.operators.windows import dense_keys
from spokehouse.plans import gold as G
from spokehouse.plans import silver as S
from spokehouse.sources.schemas import BRONZE_SCHEMAS

D = dt.date

REPAIRS = [
    # sales, quantity, price -> sales_amount, unit_price
    (20.0, 2, 10.0, 20.0, 10.0),
    (None, 2, 10.0, 20.0, 10.0),
    (-20.0, 2, 10.0, 20.0, 10.0),
    (25.0, 2, 10.0, 20.0, 10.0),
    (20.0, 2, None, 20.0, 10.0),
    (20.0, 2, -10.0, 20.0, 10.0),
    (30.0, 2, -10.0, 20.0, 15.0),
    (20.0, 2, 0.0, 0.0, 10.0),
    (-20.0, 2, -10.0, 20.0, -10.0),
    (None, 2, -10.0, 20.0, None),
    (None, 2, None, None, None),
    (20.0, 0, None, 20.0, None),
    (20.0, -2, 10.0, 20.0, 10.0),
    (20.0, None, 10.0, 20.0, 10.0),
]


def test_measure_repair(spark):
    rows = [(s, q, p) for s, q, p, _, _ in REPAIRS]
    df = spark.createDataFrame(rows, "sls_sales double, sls_quantity int, sls_price double")
    got = df.select(C.repair_sales_amount("sls_sales", "sls_quantity", "sls_price"),
                    C.derive_unit_price("sls_sales", "sls_quantity", "sls_price")).collect()
    assert [tuple(r) for r in got] == [(a, u) for _, _, _, a, u in REPAIRS]


def _one(spark, value, dtype, expr):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("c", dtype)]))
    return df.select(expr).collect()[0][0]


@pytest.mark.parametrize("raw,out", [(" s ", "Single"), ("M", "Married"), ("Single", "N/A"), ("", "N/A"), (None, "N/A")])
def test_marital(spark, raw, out):
    assert _one(spark, raw, T.StringType(), C.decode_marital("c")) == out


@pytest.mark.parametrize("raw,out", [(" f", "Female"), ("Female", "N/A"), (None, "N/A"), ("m ", "Male")])
def test_crm_gender(spark, raw, out):
    assert _one(spark, raw, T.StringType(), C.decode_crm_gender("c")) == out


@pytest.mark.parametrize("raw,out", [(" male ", "Male"), ("F", "Female"), ("X", "N/A"), (None, "N/A"), ("FEMALE", "Female")])
def test_erp_gender(spark, raw, out):
    assert _one(spark, raw, T.StringType(), C.decode_erp_gender("c")) == out


@pytest.mark.parametrize("raw,out", [("S ", "Other Sales"), ("r", "Road"), (None, "N/A"), ("T", "Touring")])
def test_product_line(spark, raw, out):
    assert _one(spark, raw, T.StringType(), C.decode_product_line("c")) == out


@pytest.mark.parametrize("raw,out", [(" DE", "Germany"), ("USA ", "United States"), ("  ", "n/a"), (None, "n/a"),
                                     ("de", "de"), (" Peru", " Peru"), ("US", "United States")])
def test_country(spark, raw, out):
    assert _one(spark, raw, T.StringType(), C.standardize_country("c")) == out


def test_key_split_and_prefixes(spark):
    assert _one(spark, "AA-BB-CC-01", T.StringType(), C.category_id("c")) == "AA_BB"
    assert _one(spark, "AA-BB-CC-01", T.StringType(), C.product_number("c")) == "CC-01"
    assert _one(spark, "AA-B", T.StringType(), C.category_id("c")) == "AA_B"
    assert _one(spark, "AA-B", T.StringType(), C.product_number("c")) == ""
    assert _one(spark, "NASCU1", T.StringType(), C.strip_prefix("c", "NAS")) == "CU1"
    assert _one(spark, "NASNAS1", T.StringType(), C.strip_prefix("c", "NAS")) == "NAS1"
    assert _one(spark, "nasCU1", T.StringType(), C.strip_prefix("c", "NAS")) == "nasCU1"
    assert _one(spark, "CU-0-1", T.StringType(), C.remove_char("c", "-")) == "CU01"


@pytest.mark.parametrize("raw,out", [(20240229, D(2024, 2, 29)), (0, None), (20240, None), (None, None),
                                     (19991231, D(1999, 12, 31)), (123456789, None), (20000301, D(2000, 3, 1))])
def test_int_dates(spark, raw, out):
    assert _one(spark, raw, T.IntegerType(), C.parse_int_date("c")) == out


@pytest.mark.parametrize("raw", [20230230, 20231301, 20230000, 19000229])
def test_impossible_int_date_fails_or_nulls(spark, raw):
    with pytest.raises(Exception, match="not a calendar date"):
        _one(spark, raw, T.IntegerType(), C.parse_int_date("c"))
    assert _one(spark, raw, T.IntegerType(), C.parse_int_date("c", strict=False)) is None


def test_int_dates_agree_with_text_parsing_over_a_range(spark):
    days = spark.range(0, 2_900_000, 37).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    ints = days.select("d", F.date_format("d", "yyyyMMdd").cast("int").alias("c"))
    bad = ints.where(~C.parse_int_date("c").eqNullSafe(F.col("d"))).count()
    assert bad == 0


def test_birth_date_bounds(spark):
    as_of = F.lit("2020-06-01").cast("date")
    for value, out in [(D(1924, 12, 31), D(1924, 12, 31)), (D(2020, 6, 1), D(2020, 6, 1)),
                       (D(1924, 12, 30), None), (D(2020, 6, 2), None)]:
        assert _one(spark, value, T.DateType(), C.bound_date("c", C.EARLIEST_BIRTH_DATE, as_of)) == out


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "N/A"]


def test_date_key_and_calendar(spark):
    df = spark.createDataFrame([(D(2013, 7, 1),)], "d date")
    row = df.select(date_key("d"), *calendar_attributes("d")).collect()[0]
    assert tuple(row) == ("348f48807f500aeac729fb17d9bc97f1", 2013, 7, 1, 3, "Monday", "July")


def test_age_on_leap_birthdays(spark):
    df = spark.createDataFrame([(D(2000, 2, 29),)], "b date")
    got = df.select(completed_years("b", F.lit("2023-02-28").cast("date")),
                    completed_years("b", F.lit("2023-03-01").cast("date")),
                    age_band("b", F.lit("2023-03-01").cast("date"))).collect()[0]
    assert tuple(got) == (22, 23, "20-24")


def _bronze(spark, name, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMAS[name])


def test_newest_customer_record_wins_and_null_date_is_newest(spark):
    rows = [
        (1, "CR1", "Old", "A", "S", "M", D(2020, 1, 1)),
        (1, "CR1", "New", "A", "S", "M", D(2021, 1, 1)),
        (2, "CR2", "Dated", "B", "M", "F", D(2021, 1, 1)),
        (2, "CR2", "Undated", "B", "M", "F", None),
        (None, "CR3", "NoId", "C", "M", "F", D(2021, 1, 1)),
        (4, "CR4b", " Tie ", "D", "M", "F", D(2021, 1, 1)),
        (4, "CR4a", "Tie", "D", "M", "F", D(2021, 1, 1)),
    ]
    out = {r["id"]: (r["firstname"], r["customer_key"]) for r in S.silver_customers(_bronze(spark, "crm_cust_info", rows)).collect()}
    assert out == {1: ("New", "CR1"), 2: ("Undated", "CR2"), 4: ("Tie", "CR4a")}


def _products(spark, rows):
    full = [(i, k, "n", 1.0, "R", s, None) for i, k, s in rows]
    return S.silver_products(_bronze(spark, "crm_prd_info", full))


def test_validity_ranges(spark):

    def ts(year):
        return dt.datetime(year, 7, 1)

    out = {r["product_id"]: r["end_date"] for r in _products(spark, [
        (1, "CO-RF-P1", ts(2011)), (2, "CO-RF-P1", ts(2012)), (3, "CO-RF-P1", ts(2013)),
        (4, "CO-RF-P2", ts(2011)), (5, "CO-RF-P2", None),
        (6, "CO-RF-P3", ts(2011)), (7, "CO-RF-P3", ts(2011)),
    ]).collect()}
    assert out == {1: D(2012, 6, 30), 2: D(2013, 6, 30), 3: None, 4: None, 5: None, 6: D(2011, 6, 30), 7: None}


def test_dense_product_keys(spark):
    prods = spark.createDataFrame([
        (1, "CO-RF-A", D(2012, 1, 1)), (2, "CO-RF-B", D(2011, 1, 1)), (3, "CO-RF-A", D(2011, 1, 1))],
        "product_id long, prd_key_id string, start_date date").select(
        "product_id", F.lit("CO_RF").alias("category_id"), "prd_key_id", F.lit("n").alias("product_name"),
        F.lit(1.0).alias("product_cost"), F.lit("Road").alias("product_line"), "start_date",
        F.lit(None).cast("date").alias("end_date"))
    cats = spark.createDataFrame([("CO_RF", "Components", "Frames", "No")], "id string, cat string, subcat string, maintenance string")
    keys = {r["product_id"]: r["product_key"] for r in G.dim_products(prods, cats).collect()}
    assert keys == {3: 1, 2: 2, 1: 3}


def test_dense_keys_are_gapless_over_many_ranges(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    keyed = dense_keys(df, [F.col("v")], "k", partitions=7)
    rows = keyed.collect()
    assert sorted(r["k"] for r in rows) == list(range(1, 5001))
    assert all(r["k"] == r["v"] + 1 for r in rows)


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v int")
    got = {(r["column_name"], r["check"]): r["failures"]
           for r in run_checks("m", df, [*not_null("v"), *unique("v")]).collect()}
    assert got == {("v", "not_null"): 2, ("v", "unique"): 1}
    g = spark.createDataFrame([("Male",), ("X",), ("X",), (None,)], "g string")
    assert run_checks("m", g, [accepted("g", "Male", "Female")]).collect()[0]["failures"] == 1


def test_prefix_removal_makes_keys_collide(spark):
    erp = _bronze(spark, "erp_cust_az12", [("NASCU1", None, "M"), ("CU1", None, "F")])
    rep = key_repeats("erp_customer_info", S.silver_erp_customers(erp), "cid").collect()[0]
    assert (rep["repeated_keys"], rep["extra_rows"]) == (1, 1)


def test_fact_keeps_unmatched_rows(spark):
    sales = S.silver_sales(_bronze(spark, "crm_sales_details", [("SO1", "PR-X", 99, None, 20130701, 0, 10.0, 1, 10.0)]))
    cust = spark.createDataFrame([], "customer_id long, customer_key string")
    prod = spark.createDataFrame([], "product_number string, product_key long")
    row = G.fact_sales(sales, cust, prod).collect()[0]
    assert (row["customer_key"], row["product_key"], row["key_order_date"], row["key_due_date"]) == (None, None, None, None)
    assert row["key_ship_date"] == "348f48807f500aeac729fb17d9bc97f1"


def test_derived_date_keys_equal_the_lookup(spark, sf001):
    from spokehouse.plans.layers import WarehouseBuild

    b = WarehouseBuild(spark, sf001)
    gold, silver = b.gold(), b.silver()
    looked_up = G.fact_sales(silver["crm_sales_details"], gold["dim_customers"], gold["dim_products"], gold["dim_dates"])
    assert looked_up.exceptAll(gold["fact_sales"]).count() == 0
    assert gold["fact_sales"].exceptAll(looked_up).count() == 0


@pytest.mark.parametrize("raw,padded,blank", [
    ("\tAnn", True, False), ("Ann ", True, False), ("　Ann", True, False), ("A n", False, False),
    ("", False, True), (" \t ", True, True), ("Ann", False, False), ("​Ann", False, False),
])
def test_white_space_rules(spark, raw, padded, blank):
    df = spark.createDataFrame([(raw,)], "c string")
    assert tuple(df.select(C.is_padded("c"), C.is_blank("c")).collect()[0]) == (padded, blank)
