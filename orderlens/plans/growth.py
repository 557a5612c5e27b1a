"""What changed between years, and how the backlog grew from day to day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import in_year
from orderlens.functions.money import MONEY
from orderlens.plans.common import AMOUNT, header_copies, line_amount_sql, order_subtotals_frame, priced_lines, weighted, year_range_sql


def explain_sales_change(db, before: int = 1997, after: int = 1998) -> DataFrame:
    """Each product's change in sales between two ship years, split into what units and what prices did.

    The volume effect is what the change in units would have brought at the first
    year's average price, the price effect is the rest. A product without units in
    one of the years has entered or left the range, and all of its change is that.
    """
    shipped = reduce(DataFrame.unionByName, [
        db.order_headers.filter(in_year("shipped_date", y)).select("order_id", F.lit(y).alias("_year")) for y in (before, after)])
    lines = priced_lines(db.order_details, "order_id", "product_id", "quantity").filter(F.col(AMOUNT).isNotNull())
    units = F.col("quantity") * F.col("copies")
    sums = [F.coalesce(F.sum(F.when(F.col("_year") == y, value)), F.lit(0)).cast(kind).alias(f"{name}_{y}")
            for y in (before, after) for name, value, kind in (("sales", weighted(AMOUNT), MONEY), ("_units", units, "decimal(18,0)"))]
    per_product = lines.join(header_copies(shipped, "_year"), "order_id").groupBy("product_id").agg(*sums)
    old, new = F.col(f"_units_{before}"), F.col(f"_units_{after}")
    both = (old > 0) & (new > 0)
    # In ten-thousandths, so that the quotient is rounded once.
    parts = (new - old) * (F.col(f"sales_{before}") * 10_000).cast("decimal(19,0)")
    rounded = F.call_function("div", 2 * F.abs(parts) + old, 2 * old) * F.signum(parts).cast("int")
    change = (F.col(f"sales_{after}") - F.col(f"sales_{before}")).cast(MONEY)
    volume = F.when(both, (rounded.cast("decimal(19,0)") / 10_000)).otherwise(0).cast(MONEY)
    return per_product.select("product_id", f"sales_{before}", f"sales_{after}", change.alias("change"), volume.alias("volume_effect"), both.alias("_both")).select(
        "product_id", f"sales_{before}", f"sales_{after}", "change", "volume_effect",
        F.when(F.col("_both"), F.col("change") - F.col("volume_effect")).otherwise(0).cast(MONEY).alias("price_effect"),
        F.when(F.col("_both"), 0).otherwise(F.col("change")).cast(MONEY).alias("range_effect"))


def open_orders_by_day(db) -> DataFrame:
    """Orders placed and not yet shipped, by number and value, on every day on which one opens or ships.

    An order counts from its first order date until the day before its first ship
    date. Each order adds itself on one day and takes itself off on another, so
    only sums per day are carried forward: their number is bounded by the calendar.
    """
    spans = db.order_headers.groupBy("order_id").agg(
        F.to_date(F.min("order_date")).alias("_first"), F.to_date(F.min("shipped_date")).alias("_ship")
    ).filter(F.col("_first").isNotNull() & (F.col("_ship").isNull() | (F.col("_ship") > F.col("_first"))))
    value = F.coalesce("subtotal", F.lit(0)).cast("decimal(29,4)")
    moves = F.array(F.struct(F.col("_first").alias("day"), F.lit(1).alias("by")), F.struct(F.col("_ship").alias("day"), F.lit(-1).alias("by")))
    days = (
        spans.join(order_subtotals_frame(db.order_details), "order_id", "left")
        .select(value.alias("_value"), F.explode(moves).alias("_move")).filter(F.col("_move.day").isNotNull())
        .groupBy(F.col("_move.day").alias("day"))
        .agg(F.sum(F.when(F.col("_move.by") > 0, 1).otherwise(0)).alias("opened"), F.sum(F.when(F.col("_move.by") < 0, 1).otherwise(0)).alias("closed"),
             F.sum(F.when(F.col("_move.by") > 0, F.col("_value")).otherwise(-F.col("_value"))).alias("_more"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"),
                       F.sum("_more").over(so_far).cast("decimal(29,4)").alias("open_value"))


# Reference SQL (DuckDB) for the reports above, used by the tests.

EXPLAIN_SALES_CHANGE_SQL = f"""
WITH l AS (SELECT order_id, product_id, quantity, {line_amount_sql()} AS amount FROM order_details),
y AS (SELECT order_id, 1997 AS year FROM order_headers WHERE {year_range_sql("shipped_date", 1997)}
      UNION ALL SELECT order_id, 1998 FROM order_headers WHERE {year_range_sql("shipped_date", 1998)}),
s AS (SELECT product_id,
        CAST(coalesce(sum(amount) FILTER (year = 1997), 0) AS DECIMAL(19,4)) AS a, CAST(coalesce(sum(amount) FILTER (year = 1998), 0) AS DECIMAL(19,4)) AS b,
        CAST(coalesce(sum(quantity) FILTER (year = 1997), 0) AS HUGEINT) AS u, CAST(coalesce(sum(quantity) FILTER (year = 1998), 0) AS HUGEINT) AS v
      FROM l JOIN y USING (order_id) WHERE amount IS NOT NULL GROUP BY product_id),
n AS (SELECT *, (v - u) * CAST(a * 10000 AS HUGEINT) AS parts, u > 0 AND v > 0 AS known FROM s),
e AS (SELECT *, CASE WHEN known THEN CAST(CAST(sign(parts) * ((2 * abs(parts) + u) // (2 * u)) AS DECIMAL(23,0)) / 10000 AS DECIMAL(19,4)) ELSE 0 END AS volume FROM n)
SELECT product_id, a AS sales_1997, b AS sales_1998, CAST(b - a AS DECIMAL(19,4)) AS change, CAST(volume AS DECIMAL(19,4)) AS volume_effect,
       CAST(CASE WHEN known THEN b - a - volume ELSE 0 END AS DECIMAL(19,4)) AS price_effect,
       CAST(CASE WHEN known THEN 0 ELSE b - a END AS DECIMAL(19,4)) AS range_effect FROM e
"""

OPEN_ORDERS_BY_DAY_SQL = f"""
WITH h AS (SELECT order_id, CAST(min(order_date) AS DATE) AS first, CAST(min(shipped_date) AS DATE) AS ship FROM order_headers GROUP BY order_id),
o AS (SELECT h.*, coalesce((SELECT sum({line_amount_sql("d.")}) FROM order_details d WHERE d.order_id = h.order_id), 0) AS amount
      FROM h WHERE first IS NOT NULL AND (ship IS NULL OR ship > first)),
days AS (SELECT first AS day FROM o UNION SELECT ship FROM o WHERE ship IS NOT NULL)
SELECT day, count(*) FILTER (first = day) AS opened, count(*) FILTER (ship = day) AS closed,
       count(*) FILTER (ship IS NULL OR ship > day) AS open_orders,
       CAST(coalesce(sum(amount) FILTER (ship IS NULL OR ship > day), 0) AS DECIMAL(29,4)) AS open_value
FROM days JOIN o ON first <= day GROUP BY day
"""
