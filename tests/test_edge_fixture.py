"""Reports on the hand-made edge tables, against answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from edge_tables import edge_tables
from orderlens.functions.dates import guard_year
from orderlens.plans import customers, orders, products, sales


@pytest.fixture(scope="module")
def db(spark):
    return edge_tables(spark)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_order_subtotals(db):
    got = as_map(orders.order_subtotals(db), "order_id", "subtotal")
    assert got == {1: Decimal("2500.0000"), 2: Decimal("183.4300"), 3: Decimal("40.0000"),
                   4: Decimal("14.1000"), 5: Decimal("2500.0100")}


def test_order_details_extended(db):
    rows = orders.order_details_extended(db).collect()
    assert len(rows) == 7
    assert sorted(r.extended_price for r in rows if r.order_id == 2) == [Decimal("19.8000"), Decimal("163.6300")]


def test_orders_qry_and_invoices(db):
    assert sorted(r.order_id for r in orders.orders_qry(db).collect()) == [1, 2, 4, 5, 6]
    inv = orders.invoices(db).collect()
    assert len(inv) == 5 and {r.order_id for r in inv} == {1, 2, 5}
    assert {r.salesperson for r in inv if r.order_id == 1} == {"Kim Lee"}


def test_product_lists(db):
    assert sorted(r.product_id for r in products.current_product_list(db).collect()) == [1, 2, 4]
    assert sorted(r.product_id for r in products.alphabetical_list_of_products(db).collect()) == [1, 2]
    assert [r.product_name for r in products.products_above_average_price(db).collect()] == ["Primer"]
    top = products.ten_most_expensive_products(db).collect()
    assert [r.ten_most_expensive_products for r in top] == ["Primer", "HAMMER", "Hammer"]


def test_contacts_by_city(db):
    rows = customers.customer_and_suppliers_by_city(db).collect()
    assert len(rows) == 3
    assert sorted(r.relationship for r in rows) == ["Customers", "Customers", "Suppliers"]


def test_product_and_category_sales_for_year(db):
    got = {(r.category_name.upper().strip(), r.product_name.upper()): r.product_sales
           for r in sales.product_sales_for_year(db).collect()}
    assert got == {("TOOLS", "HAMMER"): Decimal("2540.0000"), ("PAINT", "PRIMER"): Decimal("2500.0000")}
    cats = {r.category_name.upper().strip(): r.category_sales for r in sales.category_sales_for_year(db).collect()}
    assert cats == {"TOOLS": Decimal("2540.0000"), "PAINT": Decimal("2500.0000")}


def test_sales_by_category_keeps_ids_apart(db):
    got = {(r.category_id, r.product_name): r.product_sales for r in sales.sales_by_category(db).collect()}
    assert got == {(1, "Hammer"): Decimal("163.6300"), (2, "HAMMER"): Decimal("59.8000"),
                   (3, "Primer"): Decimal("2514.1000")}


def test_quarterly_orders_has_null_row(db):
    rows = customers.quarterly_orders(db).collect()
    ids = sorted((r.customer_id or "") for r in rows)
    assert ids == ["", "AAAAA", "BBBBB"]
    assert any(all(v is None for v in r) for r in rows)


def test_threshold_is_strict(db):
    assert [r.order_id for r in sales.sales_totals_by_amount(db).collect()] == [5]


def test_summaries(db):
    a = sorted(r.order_id for r in sales.summary_of_sales_by_quarter(db).collect())
    b = sorted(r.order_id for r in sales.summary_of_sales_by_year(db).collect())
    assert a == b == [1, 2, 3, 5]


def test_parameterised_reports(db):
    hist = customers.cust_order_hist(db, "aaaaa").collect()
    assert [(r.product_name.upper(), r.total) for r in hist] == [("HAMMER", 126)]
    assert [r.order_id for r in orders.cust_orders_orders(db, "AAAAAZ").collect()] == [1, 2]
    detail = orders.cust_orders_detail(db, 4).collect()
    assert [tuple(r) for r in detail] == [("Primer", Decimal("30.0000"), 1, 52, Decimal("14.1000"))]
    begin, end = dt.datetime(1997, 1, 1), dt.datetime(1997, 12, 31)
    assert sorted(r.order_id for r in sales.employee_sales_by_country(db, begin, end).collect()) == [1, 3, 5]
    by_year = sales.sales_by_year(db, begin, end).collect()
    assert sorted(r.order_id for r in by_year) == [1, 3, 5] and {r.year for r in by_year} == {"1997"}
    cps = sales.category_product_sales(db, "paint", "1997").collect()
    assert [tuple(r) for r in cps] == [("Primer", Decimal("2514.1000"))]


def test_null_arguments_give_no_rows(db):
    assert customers.cust_order_hist(db, None).count() == 0
    assert orders.cust_orders_orders(db, None).count() == 0
    assert sales.category_product_sales(db, None, "1997").count() == 0
    assert sales.category_product_sales(db, "paint", None).count() == 0
    assert sales.sales_by_year(db, None, dt.datetime(1997, 12, 31)).count() == 0


def test_year_guard():
    assert guard_year("1996") == "1996"
    assert guard_year("2005") == "1998"
    assert guard_year(None) is None


def test_utf16_length_rule(spark):
    from pyspark.sql import functions as F

    from orderlens.functions.text import longer_than

    # Made-up strings: ASCII, accented, and characters outside the basic plane.
    rows = [("abcde",), ("abcdef",), ("éééée",), ("ab\U0001F600c",), ("ab\U0001F600cd",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.x for r in df.select(longer_than(F.col("s"), 5).alias("x")).collect()]
    assert got == [False, True, False, False, True, None]


def test_key_lookup_bound_keeps_every_spelling(spark):
    from pyspark.sql import functions as F

    from orderlens.functions.text import key_equals

    # Made-up ids: case variants, trailing and leading blanks, and letters that
    # upper-case to ASCII (dotless i, long s).
    rows = [("IAGKS",), ("iagks",), ("IaGkS  ",), (" IAGKS",), ("ıagkſ",), ("IAGKT",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    want = sorted(r.c for r in df.filter(F.upper(F.rtrim("c")) == "IAGKS").collect())
    got = sorted(r.c for r in df.filter(key_equals("c", "iagks ")).collect())
    assert got == want and "IaGkS  " in got and "ıagkſ" in got and " IAGKS" not in got
    assert df.filter(key_equals("c", None)).count() == 0
    plan = df.filter(key_equals("c", "IAGKS"))._jdf.queryExecution().optimizedPlan().toString()
    assert ">= IAGKS" in plan
