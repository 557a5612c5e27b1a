"""Approximate summaries for dashboards over the full order history.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna sketches (``percentile_approx``): both are mergeable
aggregates, so every mapper builds a partial sketch and only sketches cross
the shuffle. Their error settings are chosen well inside the stated bounds
(1% relative standard error for distinct counts, 1/10,000 rank error for
quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import days_between
from orderlens.functions.text import text_key
from orderlens.plans.sales import summary_of_sales_by_year

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(db) -> DataFrame:
    """Per order month: exact order rows and an estimate of distinct customers."""
    return (
        db.order_headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct(text_key("customer_id"), DISTINCT_RSD).cast("double").alias("customers_estimate"),
        )
    )


def approx_order_value_quantiles(db) -> DataFrame:
    """Median, 90th and 99th percentile of shipped order subtotals per ship year."""
    s = summary_of_sales_by_year(db).filter(F.col("subtotal").isNotNull())
    q = F.percentile_approx(F.col("subtotal").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        s.groupBy(F.year("shipped_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("year", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_ship_days_percentiles(db) -> DataFrame:
    """Median and 90th percentile of days from order to shipment, per shipper id."""
    h = db.order_headers.filter(
        F.col("ship_via").isNotNull() & F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    )
    days = days_between(F.col("shipped_date"), F.col("order_date"))
    q = F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        h.groupBy("ship_via")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("ship_via", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_products(db, share: float = 0.01) -> DataFrame:
    """Products whose units are at least ``share`` of all units ordered.

    Units per product are an exact grouped sum with map-side partial sums (one
    row per product and mapper crosses the shuffle), which is cheaper than a
    sketch at this cardinality and carries no error; the total is a scalar
    subquery over the per-product sums.
    """
    units = (
        db.order_details.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    )
    total = units.agg(F.sum("units").alias("t")).scalar()
    return units.filter(F.col("units") >= F.lit(share) * total).select(
        "product_id", F.col("units").cast("double").alias("units_estimate")
    )
