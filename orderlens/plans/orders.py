"""Order-level reports: subtotals, priced lines, orders with customers, invoices,
and the per-customer and per-order lookups.

All take a ``Tables`` (``db``) and return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import (
    MONEY,
    discount_percent,
    line_amount,
    receipt_amount,
    round_price,
)
from orderlens.functions.text import cut, key_equals, text_key
from orderlens.operators.integrity import measured_broadcast
from orderlens.plans.common import SUBTOTALS_CTE_SQL, key_sql, line_amount_sql, order_subtotals_frame

ORDER_COLUMNS = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
    "ship_via", "freight", "ship_name", "ship_address", "ship_city", "ship_region",
    "ship_postal_code", "ship_country",
]


def order_subtotals(db) -> DataFrame:
    """Subtotal of each order id in the lines: its line amounts summed, freight excluded.

    Each line is rounded before the sum; an order without lines has no row;
    ids without a header are kept.
    """
    return order_subtotals_frame(db.order_details)


def order_details_extended(db) -> DataFrame:
    """Each line with its product's name and the line amount at the line's price."""
    od = db.order_details
    products = db.products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name")
    return od.join(products, "product_id").select(
        "order_id",
        "product_id",
        "product_name",
        "unit_price",
        "quantity",
        "discount",
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("extended_price"),
    )


def _customers_by_key(db, *cols: str) -> DataFrame:
    return db.customers.select(text_key("customer_id").alias("_ckey"), *cols).filter(F.col("_ckey").isNotNull())


def orders_qry(db) -> DataFrame:
    """Each order with its customer's company name and address; unknown customers drop."""
    orders = db.order_headers.withColumn("_ckey", text_key("customer_id"))
    customers = _customers_by_key(db, "company_name", "address", "city", "region", "postal_code", "country")
    return orders.join(customers, "_ckey").select(
        *ORDER_COLUMNS, "company_name", "address", "city", "region", "postal_code", "country"
    )


INVOICE_COLUMNS = [
    "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country",
    "customer_id", "customer_name", "address", "city", "region", "postal_code", "country",
    "salesperson", "order_id", "order_date", "required_date", "shipped_date", "shipper_name",
    "product_id", "product_name", "unit_price", "quantity", "discount", "extended_price", "freight",
]


def invoice_headers(db) -> DataFrame:
    """Order headers with their customer, salesperson and shipper (inner joins).

    A null or unknown customer, employee or shipper drops the order. These
    joins run on the header table, which is smaller than the lines.
    """
    h = db.order_headers.withColumn("_ckey", text_key("customer_id"))
    c = db.customers.select(
        text_key("customer_id").alias("_ckey"),
        F.col("company_name").alias("customer_name"),
        "address", "city", "region", "postal_code", "country",
    ).filter(F.col("_ckey").isNotNull())
    e = db.employees.select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("salesperson"),
    ).filter(F.col("employee_id").isNotNull())
    s = db.shippers.select(F.col("shipper_id").alias("ship_via"), F.col("company_name").alias("shipper_name")).filter(
        F.col("ship_via").isNotNull()
    )
    return (
        h.join(c, "_ckey")
        .join(e, "employee_id")
        .join(s, "ship_via")
        .select(
            "order_id", "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code",
            "ship_country", "customer_id", "customer_name", "address", "city", "region", "postal_code",
            "country", "salesperson", "order_date", "required_date", "shipped_date", "shipper_name", "freight",
        )
    )


def invoice_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to products, while they are narrow, and then to ``invoice_headers``."""
    p = products.select("product_id", "product_name").filter(F.col("product_id").isNotNull())
    return _priced_invoice(lines.join(p, "product_id").join(headers, "order_id")).select(*INVOICE_COLUMNS)


def _priced_invoice(joined: DataFrame) -> DataFrame:
    return joined.withColumn("extended_price", line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")))


def invoice_lines_or_waiting(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """``invoice_lines`` and, once each, the lines that lack a header or product: ``complete`` is false on these.

    Further columns of ``lines`` are kept. One pass does both, so every line is
    shuffled once. Names of a repeated product id are gathered first, as a line
    that lacks its header must not be doubled by them.
    """
    names = F.collect_list(F.struct("product_name")).alias("_names")
    p = measured_broadcast(products.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(names))
    h = headers.select(F.col("order_id").alias("_order"), *[c for c in headers.columns if c != "order_id"])
    joined = lines.join(p, "product_id", "left").join(h, (F.col("order_id") == F.col("_order")) & F.col("_names").isNotNull(), "left")
    complete = F.col("_order").isNotNull()
    joined = joined.withColumn("complete", complete).withColumn("_name", F.explode_outer(F.when(complete, F.col("_names"))))
    kept = [c for c in lines.columns if c not in INVOICE_COLUMNS]
    return _priced_invoice(joined.withColumn("product_name", F.col("_name.product_name"))).select(*INVOICE_COLUMNS, "complete", *kept)


def invoices(db, lines: DataFrame | None = None) -> DataFrame:
    """One invoice line per order line with ship-to data, customer, salesperson,
    shipper, product and line amount; freight repeats on every line.

    ``lines`` may replace the stored lines (e.g. by a stream).
    """
    lines = db.order_details if lines is None else lines
    return invoice_lines(lines, invoice_headers(db), db.products)


def invoice_totals(db) -> DataFrame:
    """Amount due per order header row with lines: subtotal plus freight."""
    sub = order_subtotals(db)
    return (
        db.order_headers.select("order_id", "freight")
        .join(sub, "order_id")
        .select("order_id", "subtotal", "freight", (F.col("subtotal") + F.col("freight")).cast(MONEY).alias("total"))
    )


def cust_orders_orders(db, customer_id: str | None) -> DataFrame:
    """One customer's orders with their dates, by ascending order id, unshipped included.

    The argument is cut to the declared five characters and compared ignoring
    case and trailing blanks; null selects nothing.
    """
    return (
        db.order_headers.filter(key_equals("customer_id", cut(customer_id, 5)))
        .select("order_id", "order_date", "required_date", "shipped_date")
        .orderBy("order_id")
    )


def _receipt_columns():
    return [
        "product_name",
        round_price(F.col("unit_price")).alias("unit_price"),
        F.col("quantity").cast("int").alias("quantity"),
        discount_percent(F.col("discount")).alias("discount"),
        receipt_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("extended_price"),
    ]


def cust_orders_detail(db, order_id: int | None) -> DataFrame:
    """One order's lines as printed on a receipt: price in cents, discount as a
    whole percent, amount by the receipt formula (which reads the original discount)."""
    lines = db.order_details.filter(F.col("order_id") == F.lit(order_id).cast("bigint"))
    products = db.products.select("product_id", "product_name").filter(F.col("product_id").isNotNull())
    return lines.join(products, "product_id").select(*_receipt_columns())


def order_receipts_all(db) -> DataFrame:
    """Receipt lines of every order at once, the bulk form of ``cust_orders_detail``."""
    products = db.products.select("product_id", "product_name").filter(F.col("product_id").isNotNull())
    return db.order_details.join(products, "product_id").select("order_id", *_receipt_columns())


# Reference SQL (DuckDB) for the reports above, used by the tests.

ORDER_SUBTOTALS_SQL = f"""
SELECT order_id, CAST(sum({line_amount_sql()}) AS DECIMAL(19,4)) AS subtotal
FROM order_details GROUP BY order_id
"""

ORDER_DETAILS_EXTENDED_SQL = f"""
SELECT d.order_id, d.product_id, p.product_name, d.unit_price, d.quantity, d.discount,
       {line_amount_sql('d.')} AS extended_price
FROM order_details d JOIN products p ON p.product_id = d.product_id
"""

ORDERS_QRY_SQL = f"""
SELECT o.order_id, o.customer_id, o.employee_id, o.order_date, o.required_date, o.shipped_date, o.ship_via,
       o.freight, o.ship_name, o.ship_address, o.ship_city, o.ship_region, o.ship_postal_code, o.ship_country,
       c.company_name, c.address, c.city, c.region, c.postal_code, c.country
FROM order_headers o JOIN customers c ON {key_sql('o.customer_id')} = {key_sql('c.customer_id')}
"""

INVOICES_SQL = f"""
SELECT o.ship_name, o.ship_address, o.ship_city, o.ship_region, o.ship_postal_code, o.ship_country,
       o.customer_id, c.company_name AS customer_name, c.address, c.city, c.region, c.postal_code, c.country,
       e.first_name || ' ' || e.last_name AS salesperson,
       o.order_id, o.order_date, o.required_date, o.shipped_date, s.company_name AS shipper_name,
       d.product_id, p.product_name, d.unit_price, d.quantity, d.discount,
       {line_amount_sql('d.')} AS extended_price, o.freight
FROM order_details d
JOIN order_headers o ON o.order_id = d.order_id
JOIN customers c ON {key_sql('o.customer_id')} = {key_sql('c.customer_id')}
JOIN employees e ON e.employee_id = o.employee_id
JOIN shippers s ON s.shipper_id = o.ship_via
JOIN products p ON p.product_id = d.product_id
"""

INVOICE_TOTALS_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT o.order_id, s.subtotal, o.freight, CAST(s.subtotal + o.freight AS DECIMAL(19,4)) AS total
FROM order_headers o JOIN sub s ON s.order_id = o.order_id
"""

CUST_ORDERS_ORDERS_SQL = f"""
SELECT order_id, order_date, required_date, shipped_date FROM order_headers
WHERE {key_sql('customer_id')} = 'AAGKF' ORDER BY order_id
"""

_RECEIPT_COLUMNS_SQL = """p.product_name, CAST(round(d.unit_price, 2) AS DECIMAL(19,4)) AS unit_price,
       CAST(d.quantity AS INTEGER) AS quantity,
       CAST(trunc(CAST(d.discount * CAST(100 AS FLOAT) AS FLOAT)) AS INTEGER) AS discount,
       CAST(round(CAST(CAST(CAST(CAST(d.quantity AS FLOAT) * (CAST(1 AS FLOAT) - d.discount) AS FLOAT)
            * CAST(d.unit_price AS FLOAT) AS FLOAT) AS DECIMAL(19,4)), 2) AS DECIMAL(19,4)) AS extended_price"""

CUST_ORDERS_DETAIL_SQL = f"""
SELECT {_RECEIPT_COLUMNS_SQL}
FROM order_details d JOIN products p ON p.product_id = d.product_id WHERE d.order_id = 1
"""

ORDER_RECEIPTS_ALL_SQL = f"""
SELECT d.order_id, {_RECEIPT_COLUMNS_SQL}
FROM order_details d JOIN products p ON p.product_id = d.product_id
"""
