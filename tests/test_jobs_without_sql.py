"""Jobs without reference SQL, checked against a batch computation or a law."""

import os

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.money import MONEY
from orderlens.plans import loading, views
from orderlens.plans.common import priced_lines
from orderlens.sources import open_tables


def test_assign_product_ids_job(spark, sf001):
    products = open_tables(spark, sf001).products
    top = products.agg(F.max("product_id")).first()[0]
    new = products.filter("product_id is null").count()
    got = jobs.assign_product_ids(spark, sf001)
    assert got.count() == products.count()
    ids = sorted(r.product_id for r in got.filter(F.col("product_id") > top).collect())
    assert ids == list(range(top + 1, top + new + 1))
    assert got.drop("product_id").exceptAll(products.drop("product_id")).count() == 0


def test_report_views_count_their_reports(spark, sf001):
    counts = {r.view_name: r.row_count for r in jobs.register_report_views(spark, sf001).collect()}
    assert set(counts) == set(views.REPORT_VIEWS)
    for name in views.REPORT_VIEWS:
        report, view = getattr(jobs, name)(spark, sf001), spark.table(name)
        assert counts[name] == report.count() and view.dtypes == report.dtypes, name
        assert view.exceptAll(report).count() == 0, name
    assert spark.sql("SELECT count(*) FROM category_sales_for_year").first()[0] == counts["category_sales_for_year"]


def test_stream_daily_sales_equals_batch(spark, sf001):
    db = open_tables(spark, sf001)
    headers = db.order_headers.filter("order_date is not null").select("order_id", F.to_date("order_date").alias("d"))
    want = (
        priced_lines(db.order_details, "order_id").join(headers, "order_id")
        .groupBy(F.col("d").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY).alias("sales"))
    )
    got = jobs.stream_daily_sales(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_line_validation_equals_batch_rules(spark, sf001):
    db = open_tables(spark, sf001)
    want = loading.check_batch(db.order_details, "order_details",
                               {"products": db.products.filter("product_id is not null")}, key_rule=False)
    want = want.filter(F.size("rules") > 0)
    got = jobs.stream_line_validation(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_order_load_equals_bulk_load(spark, sf001):
    got = jobs.stream_order_load(spark, sf001)
    want = jobs.load_order_headers(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
