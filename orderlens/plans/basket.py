"""Products bought together: pair counts over the distinct products of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_product_pairs(db, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs on at least ``min_orders`` orders, with each product's support.

    A pair can reach ``min_orders`` only if both products do, so products below
    the threshold are pruned before pairing (the a-priori rule). The pairs are
    then formed by a self join on order id with ``product_a < product_b`` as the
    join condition, and counted with map-side partial counts.
    """
    baskets = db.order_details.select("order_id", "product_id").filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.filter(F.col("support") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, (a["order_id"] == b["order_id"]) & (a["product_a"] < b["product_b"]))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "orders", "support_a", "support_b"
    )


# Reference SQL (DuckDB) for the report above, used by the tests.

BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS support FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       min(sa.support) AS support_a, min(sb.support) AS support_b
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id
GROUP BY x.product_id, y.product_id HAVING count(*) >= 5
"""
