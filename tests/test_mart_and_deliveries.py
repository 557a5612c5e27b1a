"""The sales mart, nested order documents, deliveries and the forecast on small made-up rows."""

import datetime as dt
import json
import os
from decimal import Decimal

from edge_tables import edge_tables
from orderlens import jobs
from orderlens.operators.hierarchy import management_chain, management_span
from orderlens.plans import documents, loading, mart, stock
from orderlens.sources import open_tables, store
from orderlens.sources.schema import SPECS
from orderlens.sources.tables import Tables


def test_mart_has_one_row_per_line_and_dimension_rows_for_all(spark, sf001, scratch):
    db = open_tables(spark, sf001)
    facts = mart.build_sales_mart(db, scratch)
    n = facts.count()
    given = db.products.select("product_id").distinct()
    (build,) = os.listdir(f"{scratch}/loads")
    assert n == store.read_stored(spark, f"{scratch}/loads/{build}", "order_details").join(given, "product_id", "left_semi").count() > 0
    assert facts.select("order_id", "product_id").distinct().count() == n
    for name, key, column in [("customers", "customer_id", "customer_id"), ("employees", "employee_id", "employee_id"),
                              ("shippers", "shipper_id", "shipper_id"), ("products", "product_id", "product_id"),
                              ("categories", "category_id", "category_id"), ("suppliers", "supplier_id", "supplier_id")]:
        rows = mart.read_mart(spark, scratch, name)
        assert rows.select(key).distinct().count() == rows.count()
        assert facts.filter(f"{column} IS NOT NULL").join(rows.withColumnRenamed(key, column), column, "left_anti").count() == 0
    assert mart.build_sales_mart(db, scratch).count() == n


def test_documents_get_ids_once(spark, scratch):
    stored = edge_tables(spark).order_headers
    store.write_batch(stored, f"{scratch}/order_headers")
    texts = [
        {"reference": 70, "customer_id": "AAAAA", "lines": [{"product_id": 1, "unit_price": 2.5, "quantity": 4}, {"product_id": 2}]},
        {"reference": 71, "freight": 3.25, "lines": []},
        {"reference": 70},
    ]
    frame = spark.createDataFrame([(json.dumps(t),) for t in texts], "document string").repartition(3)
    for _ in range(2):
        rows = documents.import_order_documents(spark, frame, scratch, "a").collect()
        assert sorted(r.order_id for r in rows) == [7, 8, 9]
        assert sorted(((r.reference, r.freight, r.lines, r.units, r.subtotal) for r in rows), key=str) == [
            (70, Decimal("0.0000"), 0, None, None), (70, Decimal("0.0000"), 2, 5, Decimal("10.0000")), (71, Decimal("3.2500"), 0, None, None)]
        assert store.read_stored(spark, scratch, "order_headers").count() == stored.count() + 3
        full = next(r.order_id for r in rows if r.lines)
        assert {r.order_id for r in store.read_stored(spark, scratch, "order_details").collect()} == {full}
    more = documents.import_order_documents(spark, frame, scratch, "b").collect()
    assert sorted(r.order_id for r in more) == [10, 11, 12]


def test_second_delivery(spark, scratch):
    db = edge_tables(spark)
    loading.load_tables(db, scratch, ("order_details",))

    def rows(name, *values):
        spec = SPECS[name]
        return spark.createDataFrame([tuple(v.get(c) for c in spec.column_names) for v in values], spec.schema)

    second = db.with_tables(
        products=rows("products", {"product_name": "New", "discontinued": False}, {"product_name": None, "discontinued": False}),
        order_headers=rows("order_headers", {"order_id": 6}, {"order_id": 7, "customer_id": "AAAAA"}, {"order_id": 8, "customer_id": "QQQQQ"}),
        order_details=rows("order_details", *[{"order_id": o, "product_id": p, "unit_price": Decimal(1), "quantity": 1}
                                              for o, p in ((7, 1), (7, 5), (8, 1), (1, 1))]).drop("discount"),
    )
    want = [("order_details", "1|1", ("stored",)), ("order_details", "7|5", ("product",)), ("order_details", "8|1", ("order",)),
            ("order_headers", "6", ("stored",)), ("order_headers", "8", ("customer",)), ("products", "", ("not_null",))]
    for _ in range(2):
        rejected = loading.load_delivery(second, scratch, "second", ("order_details", "products", "order_headers"))
        assert sorted((r.table_name, r.row_key, tuple(r.rules)) for r in rejected.collect()) == want
        assert [r.discount for r in store.read_stored(spark, scratch, "order_details").filter("order_id = 7").collect()] == [0.0]
        assert [r.product_id > 4 for r in store.read_stored(spark, scratch, "products").filter("product_name = 'New'").collect()] == [True]


def test_appended_rows_are_stored_without_another_copy(spark, scratch, monkeypatch):
    """Only keys and references that break a rule go to the checkpoint folder, not the whole batch."""
    db = edge_tables(spark)
    loading.load_tables(db, scratch, ("order_headers",))
    copied, checkpoint = [], type(db.order_headers).checkpoint

    def noted(frame, *args, **named):
        copied.append(frame.columns)
        return checkpoint(frame, *args, **named)

    monkeypatch.setattr(type(db.order_headers), "checkpoint", noted)
    more = db.order_headers.filter("order_id = 1").unionByName(db.order_headers.filter("order_id = 2").selectExpr("* EXCEPT (order_id)", "90L AS order_id"))
    rejected = loading.append_rows(db, "order_headers", more, scratch, "more")
    assert [(r.order_id, r.rules) for r in rejected.collect()] == [(1, ["stored"])]
    assert store.read_stored(spark, scratch, "order_headers").filter("order_id = 90").count() == 1
    assert copied and not any("rules" in columns for columns in copied)


def test_forecast_uses_the_past_and_beats_last_month(spark, sf001):
    db, month = open_tables(spark, sf001), dt.date(1998, 12, 1)
    rows = stock.product_demand_forecast(db, month).collect()
    miss = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert miss <= 0.9 * sum(abs(r.last_units - r.actual_units) for r in rows)
    past = db.with_tables(order_headers=db.order_headers.filter("order_date < '1998-12-01'"))
    assert {r.product_id: r.forecast_units for r in stock.product_demand_forecast(past, month).collect()} == {
        r.product_id: r.forecast_units for r in rows}


def test_long_chains_and_cycles(spark):
    links = [(1, None)] + [(i, i - 1) for i in range(2, 301)] + [(1000 + i, 1000 + (i + 1) % 300) for i in range(300)] + [(2000, 1000)]
    rows = [(i, "L", "F") + (None,) * 13 + (m,) + (None,) for i, m in links]
    db = Tables(spark, None, {"employees": spark.createDataFrame(rows, SPECS["employees"].schema)})
    chain = {r.employee_id: (r.status, r.depth, r.top_manager_id) for r in management_chain(db).collect()}
    assert all(chain[i] == ("top", i - 1, 1) for i in range(1, 301)) and all(chain[i][0] == "cycle" for i in (*range(1000, 1300), 2000))
    span = {r.employee_id: r.total for r in management_span(db).collect()}
    assert all(span[i] == 300 - i for i in range(1, 301)) and all(span[1000 + i] == 300 for i in range(300)) and span[2000] == 0


def test_jobs_have_their_reports_descriptions():
    assert jobs.order_line_margin.__doc__.startswith("Sales less purchase cost")
