"""Stock planning: sharing stock among open orders, and forecasting demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import sum_before

#: Months whose mean is a product's forecast.
FORECAST_MONTHS = 12


def allocate_stock_to_backlog(db) -> DataFrame:
    """Stock shared among the orders still to be shipped, oldest order first.

    An order is open if none of its header rows has a ship date. Each of its
    products gets what stock is left after all older orders; ``complete`` orders
    can ship whole. Orders without a date come last, and equal dates are served
    by order id. A product on very many open orders is summed by many tasks.
    """
    open_orders = (
        db.order_headers.groupBy("order_id")
        .agg(F.max("shipped_date").alias("_shipped"), F.min("order_date").alias("_date"))
        .filter(F.col("_shipped").isNull())
        .select("order_id", F.coalesce("_date", F.lit("9999-12-31").cast("timestamp_ntz")).alias("_date"))
    )
    demand = (
        db.order_details.filter(F.col("quantity") > 0)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("ordered"))
        .join(open_orders, "order_id")
    )
    stock = db.products.groupBy("product_id").agg(
        F.sum(F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0))).cast("bigint").alias("_stock")
    )
    left = F.coalesce("_stock", F.lit(0)) - F.col("_before")
    return (
        sum_before(demand, "product_id", ["_date", "order_id"], "ordered", "_before")
        .join(stock, "product_id", "left")
        .withColumn("allocated", F.greatest(F.least("ordered", left), F.lit(0)).cast("bigint"))
        .withColumn("short", F.col("ordered") - F.col("allocated"))
        .withColumn("complete", F.max("short").over(Window.partitionBy("order_id")) == 0)
        .select("order_id", "product_id", "ordered", "allocated", "short", "complete")
    )


def propose_purchase_orders(db) -> DataFrame:
    """What to buy from each supplier so that open orders can ship and stock returns to its reorder level.

    Products that are still sold are proposed with the units that are missing once
    the backlog is served. ``order_cost`` adds up what is known of a supplier's
    costs. Backlog is summed per product before products are looked up.
    """
    none = F.lit(0)
    count = lambda c: F.greatest(F.coalesce(c, none), none).cast("bigint")
    open_orders = db.order_headers.groupBy("order_id").agg(F.max("shipped_date").alias("_shipped")).filter(F.col("_shipped").isNull())
    backlog = (db.order_details.filter(F.col("quantity") > 0).join(open_orders, "order_id")
               .groupBy("product_id").agg(F.sum("quantity").alias("_backlog")))
    sold = db.products.filter(F.col("product_id").isNotNull() & ~F.col("discontinued"))
    suppliers = db.suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"), F.lit(True).alias("_known"))
    missing = (
        sold.join(backlog, "product_id", "left").join(suppliers, "supplier_id", "left")
        .join(db.product_costs.select("product_id", "cost_price"), "product_id", "left")
        .withColumn("backlog", F.coalesce("_backlog", none).cast("bigint"))
        .withColumn("available", count("units_in_stock") + count("units_on_order"))
        .withColumn("units", F.col("backlog") + count("reorder_level") - F.col("available"))
        .filter(F.col("units") > 0)
        .select(F.when(F.col("_known"), F.col("supplier_id")).alias("supplier_id"), "supplier_name", "product_id", "backlog", "available", "units",
                (F.col("units").cast("decimal(18,0)") * F.col("cost_price")).cast("decimal(29,4)").alias("cost"))
    )
    totals = missing.groupBy(F.col("supplier_id").alias("_of")).agg(F.sum("cost").cast("decimal(29,4)").alias("order_cost"))
    return missing.join(totals, F.col("supplier_id").eqNullSafe(F.col("_of"))).drop("_of")


def product_demand_forecast(db, month: dt.date) -> DataFrame:
    """Units of each product that will be ordered in ``month``, from orders dated before it.

    The forecast is the mean of the twelve months before, where months without
    an order count as none; ``last_units`` and ``actual_units`` of the month
    before and the month itself show how far it can be trusted. Lines with a
    quantity outside 1 to 32767 are taken for mistakes.
    """
    first = F.lit(dt.date(month.year, month.month, 1))
    begin = F.add_months(first, -FORECAST_MONTHS)
    dates = db.order_headers.groupBy("order_id").agg(F.min("order_date").alias("_date"))
    ahead = F.months_between(F.trunc("_date", "month"), first).cast("int").alias("_ahead")
    wanted = dates.filter((F.col("_date") >= begin) & (F.col("_date") < F.add_months(first, 1))).select("order_id", ahead)
    units = F.col("quantity")
    per_product = (
        db.order_details.filter(units.between(1, 32767))
        .join(wanted, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(F.col("_ahead") == -1, units)).alias("_last"),
            F.sum(F.when(F.col("_ahead") == 0, units)).alias("_actual"),
            F.sum(F.when(F.col("_ahead") < 0, units)).alias("_past"),
        )
    )
    ids = db.products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return ids.join(per_product, "product_id", "left").select(
        "product_id",
        first.alias("month"),
        F.coalesce("_last", F.lit(0)).cast("bigint").alias("last_units"),
        F.coalesce("_actual", F.lit(0)).cast("bigint").alias("actual_units"),
        (F.coalesce("_past", F.lit(0)) / FORECAST_MONTHS).cast("double").alias("forecast_units"),
    )


# Reference SQL (DuckDB) for the allocation and the purchases, used by the tests.

PROPOSE_PURCHASE_ORDERS_SQL = """
WITH h AS (SELECT order_id FROM order_headers GROUP BY order_id HAVING count(shipped_date) = 0),
b AS (SELECT product_id, sum(quantity) AS n FROM order_details WHERE quantity > 0 AND order_id IN (SELECT order_id FROM h) GROUP BY product_id),
p AS (SELECT p.product_id, s.supplier_id, s.company_name, CAST(coalesce(b.n, 0) AS BIGINT) AS backlog, greatest(coalesce(reorder_level, 0), 0) AS level,
             CAST(greatest(coalesce(units_in_stock, 0), 0) + greatest(coalesce(units_on_order, 0), 0) AS BIGINT) AS available, c.cost_price
      FROM products p LEFT JOIN b ON b.product_id = p.product_id LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
      LEFT JOIN product_costs c ON c.product_id = p.product_id WHERE p.product_id IS NOT NULL AND NOT discontinued),
u AS (SELECT *, CAST(backlog + level - available AS BIGINT) AS units FROM p WHERE backlog + level > available)
SELECT supplier_id, company_name AS supplier_name, product_id, backlog, available, units, CAST(units * cost_price AS DECIMAL(29,4)) AS cost,
       CAST(sum(units * cost_price) OVER (PARTITION BY supplier_id) AS DECIMAL(29,4)) AS order_cost FROM u
"""

ALLOCATE_STOCK_TO_BACKLOG_SQL = """
WITH h AS (SELECT order_id, min(order_date) AS day FROM order_headers GROUP BY order_id HAVING count(shipped_date) = 0),
n AS (SELECT d.order_id, d.product_id, h.day, sum(d.quantity) AS ordered FROM order_details d JOIN h ON h.order_id = d.order_id
      WHERE d.quantity > 0 GROUP BY d.order_id, d.product_id, h.day),
s AS (SELECT product_id, sum(greatest(coalesce(units_in_stock, 0), 0)) AS stock FROM products GROUP BY product_id),
b AS (SELECT n.*, coalesce(s.stock, 0) - (sum(ordered) OVER (PARTITION BY n.product_id ORDER BY day NULLS LAST, order_id)
             - ordered) AS room FROM n LEFT JOIN s ON s.product_id = n.product_id),
a AS (SELECT order_id, product_id, ordered, greatest(least(ordered, room), 0) AS allocated FROM b)
SELECT order_id, product_id, CAST(ordered AS BIGINT) AS ordered, CAST(allocated AS BIGINT) AS allocated,
       CAST(ordered - allocated AS BIGINT) AS short,
       max(ordered - allocated) OVER (PARTITION BY order_id) = 0 AS complete FROM a
"""
