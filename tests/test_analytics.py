"""Sketch-based reports against exact counts, identity clusters against union-find."""

import math
import os

import pytest

from oracle import duck
from spokehouse import jobs
from spokehouse.plans.reference_sql import reference_sql


def test_buyer_estimates_within_five_percent(spark, sf001):
    got = {(r["country"], r["year"], r["month"]): (r["customers_estimate"], r["revenue"])
           for r in jobs.approx_buyers_by_country_month(spark, sf001).collect()}
    exact = _exact_buyers(sf001)
    assert set(got) == set(exact)
    for k, (est, rev) in got.items():
        n, r = exact[k]
        assert abs(est - n) <= 0.05 * n
        assert math.isclose(rev or 0.0, r or 0.0, rel_tol=1e-9, abs_tol=1e-6)


def _exact_buyers(source):
    sql = reference_sql("sales_by_country_year").replace(
        "SELECT a.country, f.year, sum(f.sales_amount) AS revenue, count(DISTINCT f.customer_key) AS customers,\n"
        "       count(DISTINCT f.order_number) AS orders\nFROM fact_dated f LEFT JOIN customer_attributes a ON a.customer_key = f.customer_key\nGROUP BY a.country, f.year",
        "SELECT a.country, f.year, f.month, count(DISTINCT f.customer_key) AS customers, sum(f.sales_amount) AS revenue\n"
        "FROM fact_dated f LEFT JOIN customer_attributes a ON a.customer_key = f.customer_key\n"
        "WHERE f.customer_key IS NOT NULL GROUP BY a.country, f.year, f.month")
    return {(c, y, m): (n, r) for c, y, m, n, r in duck(source).execute(sql).fetchall()}


def test_order_value_quantiles_within_rank_error(spark, sf001):
    got = {r["p"]: (r["order_value"], r["orders"]) for r in jobs.order_value_quantiles(spark, sf001).collect()}
    values = sorted(v for (v,) in duck(sf001).execute(
        f"WITH s AS ({reference_sql('silver_sales')}) SELECT sum(sales_amount) FROM s GROUP BY order_number "
        "HAVING sum(sales_amount) IS NOT NULL").fetchall())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for p, (v, orders) in got.items():
        assert orders == n
        target = math.ceil(p * n)
        exact = values[target - 1]
        rank = sum(1 for x in values if x <= v)
        assert abs(rank - target) <= 0.01 * n or abs(v - exact) <= 0.01 * abs(exact)


def test_top_products_are_exact(spark, sf001):
    from oracle import assert_same_rows

    assert_same_rows(jobs.approx_top_products(spark, sf001), sf001, "approx_top_products")


def _union_find_clusters(source):
    con = duck(source)
    people = con.execute(
        f"WITH silver_customers AS ({reference_sql('silver_customers')}), "
        f"silver_erp_customers AS ({reference_sql('silver_erp_customers')}), "
        "b AS (SELECT cid, min(bdate) AS birth FROM silver_erp_customers GROUP BY cid) "
        "SELECT c.id, c.customer_key, c.firstname, c.lastname, b.birth FROM silver_customers c "
        "LEFT JOIN b ON b.cid = c.customer_key").fetchall()
    parent = {p[0]: p[0] for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ws = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                   0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    groups = {}
    for pid, key, first, last, birth in people:
        if key is not None:
            groups.setdefault(("k", key), []).append(pid)
        if first is not None and last is not None and birth is not None:
            groups.setdefault(("n", first.strip(ws).lower(), last.strip(ws).lower(), birth), []).append(pid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {pid: find(pid) for pid in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {pid: (min(p for p in parent if roots[p] == r), sizes[r]) for pid, r in roots.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.customer_identity_clusters(spark, source).collect()}
    assert got == _union_find_clusters(source)


def test_segments_cover_every_customer(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    rows = seg.collect()
    keys = duck(sf001).execute(
        f"WITH silver_customers AS ({reference_sql('silver_customers')}) SELECT count(DISTINCT customer_key) FROM silver_customers"
    ).fetchall()[0][0]
    assert len(rows) == len({r["customer_key"] for r in rows}) == keys
    assert {r["segment"] for r in rows} <= set(range(4))
    assert len({r["segment"] for r in rows}) > 1


def test_forecast_follows_last_month(spark, sf001):
    fc = jobs.monthly_revenue_forecast(spark, sf001).collect()
    last = duck(sf001).execute(
        f"WITH silver_sales AS ({reference_sql('silver_sales')}) SELECT max(order_date) FROM silver_sales").fetchall()[0][0]
    first_month = (last.year * 12 + last.month - 1) + 1
    assert fc
    assert min(r["year"] * 12 + r["month"] - 1 for r in fc) == first_month
    assert all(r["forecast_revenue"] >= 0 for r in fc)
    assert sorted({r["months_ahead"] for r in fc}) == list(range(1, 7))
