"""Results do not depend on the session time zone or on the number of partitions."""

from compare import multiset_diff, rows_of_spark
from orderlens import jobs

REPORTS = [
    "conform_order_headers", "product_sales_for_year", "days_between_orders", "unshipped_backlog",
    "running_daily_sales", "approx_distinct_customers_by_month", "sales_rollup",
]


def _rows(spark, folder):
    return {name: rows_of_spark(getattr(jobs, name)(spark, folder)) for name in REPORTS}


def test_time_zone_and_partitions_do_not_matter(spark, sf001):
    base = _rows(spark, sf001)
    saved = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved[0])
        spark.conf.set("spark.sql.shuffle.partitions", saved[1])
    for name in REPORTS:
        extra, missing = multiset_diff(base[name], other[name])
        assert not extra and not missing, name


def test_laws_between_reports(spark, sf001):
    from decimal import Decimal

    from orderlens.plans import orders, sales
    from orderlens.sources import open_tables

    db = open_tables(spark, sf001)
    def total(df, c):
        return sum((r[c] or Decimal(0)) for r in df.collect())

    assert total(sales.category_sales_for_year(db), "category_sales") == total(
        sales.product_sales_for_year(db), "product_sales")
    assert total(sales.yearly_sales_totals(db), "sales") == total(sales.summary_of_sales_by_year(db), "subtotal")
    rollup = sales.sales_rollup(db).collect()
    grand = [r.sales for r in rollup if r.level == 0][0]
    for level in (1, 2, 3):
        assert sum(r.sales for r in rollup if r.level == level) == grand
    # For orders whose every line matches exactly one product row, the priced
    # lines add up to the order subtotal.
    from pyspark.sql import functions as F

    single = db.products.groupBy("product_id").count().filter("count = 1").select("product_id", F.lit(1).alias("ok"))
    clean = (
        db.order_details.join(single, "product_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("ok").alias("m"))
        .filter("n = m")
        .select("order_id")
    )
    ext = orders.order_details_extended(db).groupBy("order_id").agg(F.sum("extended_price").alias("s"))
    sub = orders.order_subtotals(db)
    joined = clean.join(ext, "order_id").join(sub, "order_id")
    assert joined.count() > 0
    assert joined.filter(~F.col("s").eqNullSafe(F.col("subtotal"))).count() == 0
