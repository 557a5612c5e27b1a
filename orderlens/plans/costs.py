"""Reports that need the warehouse's purchase prices and packed weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY
from orderlens.plans.common import AMOUNT, header_copies, line_amount_sql, priced_lines, weighted


def order_line_margin(db) -> DataFrame:
    """Sales less purchase cost per product and ship month.

    A line is costed if its amount and its product's cost price are known;
    other lines are counted as ``uncosted`` and left out of the sums. Since a
    product has one cost price, lines are summed per product and month before
    prices are looked up.
    """
    shipped = db.order_headers.filter(F.col("shipped_date").isNotNull())
    copies = header_copies(shipped.select("order_id", F.trunc("shipped_date", "month").alias("month")), "month")
    priced = F.col(AMOUNT).isNotNull()
    per_month = (
        priced_lines(db.order_details, "order_id", "product_id", "quantity")
        .join(copies, "order_id")
        .groupBy("product_id", "month")
        .agg(
            F.sum("copies").alias("_all"),
            F.sum(F.when(priced, F.col("copies"))).alias("_priced"),
            F.sum(weighted(AMOUNT)).alias("_sales"),
            F.sum(F.when(priced, F.col("quantity") * F.col("copies"))).alias("_units"),
        )
    )
    costs = db.product_costs.groupBy("product_id").agg(F.max("cost_price").alias("cost_price"))
    known = F.col("cost_price").isNotNull() & F.col("_priced").isNotNull()
    return (
        per_month.join(costs, "product_id", "left")
        .select(
            "product_id",
            "month",
            F.when(known, F.col("_priced")).otherwise(0).cast("bigint").alias("lines"),
            "_all",
            F.when(known, F.col("_sales")).cast(MONEY).alias("sales"),
            F.when(known, F.col("_units").cast("decimal(19,0)") * F.col("cost_price")).cast(MONEY).alias("cost"),
        )
        .select(
            "product_id",
            "month",
            "lines",
            (F.col("_all") - F.col("lines")).cast("bigint").alias("uncosted"),
            "sales",
            "cost",
            (F.col("sales") - F.col("cost")).cast(MONEY).alias("margin"),
            F.when(F.col("sales") != 0, (F.col("sales") - F.col("cost")).cast("double") / F.col("sales").cast("double"))
            .alias("margin_rate"),
        )
    )


def shipper_cost_per_kg(db) -> DataFrame:
    """Freight per kilogram carried, for each shipper.

    An order's weight is known if all its lines have a quantity and a product
    with a known weight, and their sum is above zero. Orders without a known
    weight or freight are counted as ``unweighed`` and left out of the sums.
    """
    weights = db.product_costs.groupBy("product_id").agg(F.max("unit_weight").alias("unit_weight"))
    line = F.col("quantity") * F.col("unit_weight")
    orders = (
        db.order_details.select("order_id", "product_id", "quantity")
        .join(weights, "product_id", "left")
        .groupBy("order_id")
        .agg(F.sum(line).alias("_sum"), F.count(line).alias("_known"), F.count(F.lit(1)).alias("_lines"))
        .filter((F.col("_known") == F.col("_lines")) & (F.col("_sum") > 0))
        .select("order_id", F.col("_sum").alias("_weight"))
    )
    weighed = F.col("freight").isNotNull() & F.col("_weight").isNotNull()
    per_shipper = (
        db.order_headers.filter(F.col("ship_via").isNotNull())
        .select("order_id", "ship_via", "freight")
        .join(orders, "order_id", "left")
        .groupBy(F.col("ship_via").alias("shipper_id"))
        .agg(
            F.count_if(weighed).alias("weighed"),
            F.count_if(~weighed).alias("unweighed"),
            F.sum(F.when(weighed, F.col("freight"))).cast(MONEY).alias("freight"),
            F.sum(F.when(weighed, F.col("_weight"))).cast(MONEY).alias("weight_kg"),
        )
    )
    names = db.shippers.groupBy("shipper_id").agg(F.min("company_name").alias("shipper_name"))
    return per_shipper.join(names, "shipper_id").select(
        "shipper_id", "shipper_name", "weighed", "unweighed", "freight", "weight_kg",
        (F.col("freight").cast("double") / F.col("weight_kg").cast("double")).alias("cost_per_kg"),
    )


# Reference SQL (DuckDB) for the reports above, used by the tests.

ORDER_LINE_MARGIN_SQL = f"""
WITH l AS (
    SELECT d.product_id, CAST(date_trunc('month', o.shipped_date) AS DATE) AS month, {line_amount_sql('d.')} AS amount,
           d.quantity * c.cost_price AS cost
    FROM order_details d JOIN order_headers o ON o.order_id = d.order_id
    LEFT JOIN product_costs c ON c.product_id = d.product_id
    WHERE o.shipped_date IS NOT NULL),
s AS (
    SELECT product_id, month, count(amount + cost) AS lines, count(*) - count(amount + cost) AS uncosted,
           sum(amount) FILTER (cost IS NOT NULL) AS sales, sum(cost) FILTER (amount IS NOT NULL) AS cost
    FROM l GROUP BY product_id, month)
SELECT product_id, month, lines, uncosted, sales, cost, sales - cost AS margin,
       CASE WHEN sales <> 0 THEN CAST(sales - cost AS DOUBLE) / CAST(sales AS DOUBLE) END AS margin_rate
FROM s
"""

SHIPPER_COST_PER_KG_SQL = """
WITH w AS (
    SELECT d.order_id, sum(d.quantity * c.unit_weight) AS weight
    FROM order_details d LEFT JOIN product_costs c ON c.product_id = d.product_id
    GROUP BY d.order_id HAVING count(*) = count(d.quantity * c.unit_weight) AND sum(d.quantity * c.unit_weight) > 0),
h AS (
    SELECT s.shipper_id, s.company_name, o.freight, w.weight, o.freight IS NOT NULL AND w.weight IS NOT NULL AS weighed
    FROM order_headers o JOIN shippers s ON s.shipper_id = o.ship_via LEFT JOIN w ON w.order_id = o.order_id)
SELECT shipper_id, company_name AS shipper_name, count(*) FILTER (weighed) AS weighed,
       count(*) FILTER (NOT weighed) AS unweighed, sum(freight) FILTER (weighed) AS freight,
       sum(weight) FILTER (weighed) AS weight_kg,
       CAST(sum(freight) FILTER (weighed) AS DOUBLE) / CAST(sum(weight) FILTER (weighed) AS DOUBLE) AS cost_per_kg
FROM h GROUP BY shipper_id, company_name
"""
