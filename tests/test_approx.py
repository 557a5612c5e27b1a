"""Approximate summaries stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.text import text_key
from orderlens.plans.sales import summary_of_sales_by_year
from orderlens.sources import open_tables


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.month: r.customers_estimate for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    h = open_tables(spark, sf001).order_headers.filter("customer_id is not null and order_date is not null")
    exact = {r.m: r.n for r in h.groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("m")).agg(
        F.countDistinct(text_key("customer_id")).alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, q, answer):
    n = len(values)
    lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
    return answer in values[lo - 1:hi]


def test_order_value_quantiles_within_rank_error(spark, sf001):
    db = open_tables(spark, sf001)
    s = summary_of_sales_by_year(db).filter("subtotal is not null").select(
        F.year("shipped_date").alias("y"), F.col("subtotal").cast("double").alias("v")).collect()
    by_year = {}
    for r in s:
        by_year.setdefault(r.y, []).append(r.v)
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        values = sorted(by_year[r.year])
        assert r.orders == len(values)
        for q, a in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, a)


def test_heavy_hitters_bounds(spark, sf001):
    lines = open_tables(spark, sf001).order_details.filter("quantity > 0")
    units = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, sf001).collect()}
    assert all(p in got for p, u in units.items() if u >= 0.01 * total)
    assert all(units[p] >= 0.005 * total and abs(e - units[p]) <= 0.001 * total for p, e in got.items())


def test_ship_days_percentiles_within_rank_error(spark, sf001):
    days = {}
    for r in open_tables(spark, sf001).order_headers.select("ship_via", "order_date", "shipped_date").dropna().collect():
        days.setdefault(r.ship_via, []).append((r.shipped_date - r.order_date).total_seconds() / 86_400)
    rows = jobs.approx_ship_days_percentiles(spark, sf001).collect()
    assert {r.ship_via: r.rows for r in rows} == {s: len(d) for s, d in days.items()}
    for r in rows:
        values = sorted(days[r.ship_via])
        for q, a in ((0.5, r.p50), (0.9, r.p90)):
            n = len(values)
            near = values[max(0, math.floor((q - 0.01) * n) - 1):math.ceil((q + 0.01) * n)]
            assert near[0] - 1e-9 <= a <= near[-1] + 1e-9
