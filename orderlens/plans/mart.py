"""A sales mart: one clean fact table of order lines with its dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.money import line_amount
from orderlens.plans.loading import load_tables
from orderlens.sources import store

DIMENSIONS = ("customers", "employees", "shippers", "products", "categories", "suppliers")
FACTS = "sales"


def build_sales_mart(db, target: str) -> DataFrame:
    """Load the raw feeds and write the mart under ``target``; returns its fact table ``sales``.

    A row per accepted order line, with its order's days and parties, its
    product's category and supplier, and its amount. Products that got their id
    in this load have no lines, whatever ids the lines name. Every build replaces
    all tables; the facts come last. ``read_mart`` reads them as they stand.
    """
    build = store.new_build()
    loads = load_tables(db, f"{target}/loads/{build}", (*DIMENSIONS, "order_headers", "order_details"))
    for name in DIMENSIONS:
        store.write_batch(loads[name].accepted, store.stored_path(target, name), build)
    given = db.products.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    products = loads["products"].accepted.join(given, "product_id", "left_semi").select("product_id", "category_id", "supplier_id")
    orders = loads["order_headers"].accepted.select(
        "order_id",
        F.to_date("order_date").alias("order_day"),
        F.to_date("shipped_date").alias("ship_day"),
        "customer_id",
        "employee_id",
        F.col("ship_via").alias("shipper_id"),
    )
    quantity = F.col("quantity").cast("int")
    lines = loads["order_details"].accepted.select(
        "order_id", "product_id", quantity.alias("quantity"), line_amount(F.col("unit_price"), quantity, F.col("discount")).alias("amount"))
    facts = lines.join(products, "product_id").join(orders, "order_id").select(
        "order_id", "product_id", "order_day", "ship_day", "customer_id", "employee_id", "shipper_id", "category_id", "supplier_id",
        "quantity", "amount")
    store.write_batch(facts, store.stored_path(target, FACTS), build)
    return read_mart(db.spark, target, FACTS, facts.schema)


def read_mart(spark: SparkSession, target: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table of the mart as its last build left it."""
    return store.read_newest(spark, store.stored_path(target, name), schema=schema)
