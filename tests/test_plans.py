"""Plan shape: no Python UDFs or Cartesian products, and date ranges pushed to the scan."""

import inspect

import pytest

from orderlens import jobs

SKIP = {"apply_line_defaults"}
BATCH_JOBS = [
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "orderlens.jobs" and not n.startswith("_") and not n.startswith("stream")
    and not n.startswith("load") and n not in SKIP
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_ship_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.product_sales_for_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(shipped_date), GreaterThanOrEqual(shipped_date" in plan


def test_hot_keys_are_split_across_tasks(spark, sf001):
    """A customer with a large share of orders and a product on a tenth of all
    lines: with sort-merge joins, adaptive execution splits their partitions."""
    from orderlens.plans import orders
    from orderlens.sources import open_tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        db = open_tables(spark, sf001)
        db = db.with_tables(order_headers=db.order_headers.repartition(50),
                            order_details=db.order_details.repartition(50))
        for df in (orders.orders_qry(db), orders.order_details_extended(db)):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
