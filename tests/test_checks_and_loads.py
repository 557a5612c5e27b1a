"""Checks and loads on dirty batches. The rows below are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_tables import edge_tables
from orderlens.operators import integrity
from orderlens.operators.defaults import apply_defaults
from orderlens.operators.identity import assign_identity
from orderlens.plans import feed, loading
from orderlens.sources import open_tables, store
from orderlens.sources.conform import conform_order_details, conform_order_headers, conform_table
from orderlens.sources.schema import LOAD_ORDER, SPECS


def _with(spark, db, **rows):
    frames = {n: spark.createDataFrame(v, SPECS[n].schema) for n, v in rows.items()}
    return db.with_tables(**frames)


def _headers(*rows):
    cols = SPECS["order_headers"].column_names
    return [tuple(r.get(c) for c in cols) for r in rows]


def test_conform_normalises_keys_and_order(spark):
    raw = spark.createDataFrame(
        [("  x", 7, "aaaaa ")], "ship_name string, order_id bigint, customer_id string"
    )
    full = apply_defaults(raw, "order_headers", narrow=False)
    out = conform_order_headers(full).collect()[0]
    assert list(out.asDict()) == SPECS["order_headers"].column_names
    assert out.customer_id == "AAAAA" and out.ship_name == "  x" and out.freight == Decimal("0.0000")


def test_defaults_fill_only_omitted_columns(spark):
    lines = spark.createDataFrame([(1, 2, None)], "order_id bigint, product_id bigint, unit_price decimal(19,4)")
    row = apply_defaults(lines, "order_details").collect()[0]
    assert row.quantity == 1 and row.discount == 0.0 and row.unit_price is None
    headers = spark.createDataFrame([(1, None)], "order_id bigint, freight decimal(19,4)")
    assert apply_defaults(headers, "order_headers").collect()[0].freight is None


def test_narrowing_out_of_range_quantity(spark):
    lines = spark.createDataFrame([(1, 1, Decimal(1), 40000, 0.0), (1, 2, Decimal(1), 5, 1.5)],
                                  SPECS["order_details"].schema)
    got = sorted((r.product_id, r.quantity) for r in conform_order_details(lines).collect())
    assert got == [(1, None), (2, 5)]


def test_identity_continues_after_largest_id(spark):
    rows = [(None, "a"), (None, "b"), (5, "c"), (None, "d"), (2, "e")]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "id bigint, name string").repartition(parts)
        got = sorted(r.id for r in assign_identity(df, "id").collect())
        assert got == [2, 5, 6, 7, 8]
    existing = spark.createDataFrame([(9,)], "id bigint")
    df = spark.createDataFrame(rows, "id bigint, name string")
    assert sorted(r.id for r in assign_identity(df, "id", existing).collect()) == [2, 5, 10, 11, 12]


def test_dirty_rows_are_reported(spark):
    db = edge_tables(spark)
    db = _with(
        spark, db,
        customers=[("AAAAA", "Acme", None, None, None, "Sixteen chars ab", None, None, None, None, None),
                   ("aaaaa", "Acme2", None, None, None, None, None, None, None, None, None)],
        order_headers=_headers({"order_id": 1, "customer_id": "ZZZZZ"}, {"order_id": 2, "customer_id": None}),
        order_details=[(1, 1, Decimal(1), 40000, 1.5), (1, 1, Decimal(1), 2, 0.0)],
        products=[(1, None, None, None, None, None, None, None, None, False)],
        employees=[(1,) + (None,) * 15 + (99,) + (None,),
                   (2, "A", "B") + (None,) * 13 + (3,) + (None,),
                   (3, "C", "D") + (None,) * 13 + (2,) + (None,)],
    )
    nulls = {(r.table_name, r.column_name) for r in integrity.check_not_null(db).collect()}
    assert ("products", "product_name") in nulls
    domains = {(r.table_name, r.column_name, r.rule) for r in integrity.check_domains(db).collect()}
    assert ("customers", "city", "length") in domains
    assert ("order_details", "quantity", "range") in domains
    assert not any(c == "discount" for _, c, _ in domains)
    keys = {(r.table_name, r.row_key, r.copies) for r in integrity.check_primary_keys(db).collect()}
    assert ("customers", "AAAAA", 2) in keys and ("order_details", "1|1", 2) in keys
    fks = [(r.table_name, r.column_name, r.value) for r in integrity.check_foreign_keys(db).collect()
           if r.table_name == "order_headers"]
    assert fks == [("order_headers", "customer_id", "ZZZZZ")]
    managers = [(r.employee_id, r.reports_to) for r in integrity.check_manager_references(db).collect()]
    assert managers == [(1, 99)]


def test_rejected_order_rejects_its_lines(spark, scratch):
    db = edge_tables(spark)
    db = _with(spark, db, order_headers=_headers(
        {"order_id": 1, "customer_id": "AAAAA", "employee_id": 1, "ship_via": 1},
        {"order_id": 2, "customer_id": "AAAAA", "employee_id": 77, "ship_via": 1},
    ), order_details=[(1, 1, Decimal(1), 1, 0.0), (2, 1, Decimal(1), 1, 0.0)])
    rejected = loading.load_order_details(db, scratch).collect()
    assert [(r.order_id, r.rules) for r in rejected] == [(2, ["order"])]


def test_employee_load_drops_whole_chain(spark, scratch):
    db = edge_tables(spark)
    def e(i, m, last="L"):
        return (i, last, "F") + (None,) * 13 + (m,) + (None,)

    db = _with(spark, db, employees=[e(1, None), e(2, 1), e(3, 2, None), e(4, 3), e(5, 4), e(6, 7), e(7, 6)])
    got = {r.employee_id: r.rules for r in loading.load_employees(db, scratch).collect()}
    assert got == {3: ["not_null"], 4: ["manager"], 5: ["manager"]}


def test_load_all_tables_laws(spark, odd, scratch):
    db = open_tables(spark, odd)
    rejected = loading.load_all_tables(db, scratch)
    rejected_counts = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    for name in LOAD_ORDER:
        stored = store.read_stored(spark, scratch, name).count()
        assert stored + rejected_counts.get(name, 0) == db[name].count(), name
    # Stored tables break no rule when checked against each other.
    stored_db = open_tables(spark, odd).with_tables(**{
        n: store.read_stored(spark, scratch, n).select(
            *[F.col(c.name).cast(c.dtype) for c in SPECS[n].columns]) for n in LOAD_ORDER
    })
    for name in LOAD_ORDER:
        parents = {p.parent: stored_db[p.parent] for p in loading.PARENTS.get(name, [])}
        checked = loading.check_batch(stored_db[name], name, parents)
        assert checked.filter(F.size("rules") > 0).count() == 0, name
    assert integrity.check_manager_references(stored_db).count() == 0
    # New products were stored with fresh ids after the largest raw id.
    products = stored_db.products
    assert products.filter("product_id is null").count() == 0
    assert products.select("product_id").distinct().count() == products.count()
    top = db.products.agg(F.max("product_id")).first()[0]
    new_rows = db.products.filter("product_id is null").count()
    new_ids = {r.product_id for r in products.filter(F.col("product_id") > top).collect()}
    assert new_ids <= set(range(top + 1, top + 1 + new_rows))


def test_resumed_load_equals_one_run(spark, odd, scratch):
    db = open_tables(spark, odd)
    one = f"{scratch}/one"
    loading.load_all_tables(db, one)
    two = f"{scratch}/two"
    loading.load_tables(db, two, LOAD_ORDER[:4])
    loading.load_all_tables(db, two)
    for name in LOAD_ORDER:
        a = store.read_stored(spark, one, name)
        b = store.read_stored(spark, two, name)
        if name == "products":
            a, b = a.drop("product_id"), b.drop("product_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_appended_orders_reach_the_stored_table(spark, scratch):
    """A batch is read back with the stored orders, a replay changes nothing, and no id is stored twice."""
    db = edge_tables(spark)
    parents = {p: loading.load_tables(db, scratch, (p,))[p].accepted for p in ("customers", "employees", "shippers")}
    loading.load_table(db, "order_headers", scratch, parents, batch=db.order_headers.filter(F.col("order_id") <= 3))
    batch = db.order_headers.filter(F.col("order_id") >= 3)
    for _ in range(2):
        rejected = {r.order_id: r.rules for r in loading.incremental_order_load(db, batch, scratch, "b1").collect()}
        assert rejected == {3: ["stored"]}
        assert sorted(r.order_id for r in store.read_stored(spark, scratch, "order_headers").collect()) == [1, 2, 3, 4, 5, 6]
    new = batch.limit(1).withColumn("order_id", F.lit(None).cast("bigint"))
    again = loading.incremental_order_load(db, batch.unionByName(new), scratch, "b2")
    assert {tuple(r.rules) for r in again.collect()} == {("stored",)}
    assert sorted(r.order_id for r in store.read_stored(spark, scratch, "order_headers").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_appended_staff_may_report_to_stored_staff(spark, scratch):
    def e(i, m):
        return (i, "L", "F") + (None,) * 13 + (m,) + (None,)

    schema = SPECS["employees"].schema
    db = edge_tables(spark).with_tables(employees=spark.createDataFrame([e(1, None), e(2, 1)], schema))
    loading.load_employees(db, scratch)
    batch = spark.createDataFrame([e(3, 2), e(4, 3), e(5, 99), e(6, 5), e(2, 1)], schema)
    rejected = loading.append_rows(db, "employees", batch, scratch, "b1")
    assert {r.employee_id: r.rules for r in rejected.collect()} == {5: ["manager"], 6: ["manager"], 2: ["stored"]}
    assert {r.employee_id for r in store.read_stored(spark, scratch, "employees").collect()} == {1, 2, 3, 4}


def test_defaults_leave_present_columns_alone(spark):
    lines = spark.createDataFrame([(1, 2, 40000), (1, 3, None)], "order_id long, product_id long, quantity int")
    filled = apply_defaults(lines, "order_details")
    assert [r.quantity for r in filled.collect()] == [40000, None]
    assert [r.quantity for r in apply_defaults(lines.drop("quantity"), "order_details").collect()] == [1, 1]
    assert apply_defaults(filled, "order_details").schema == filled.schema


def test_the_last_revision_wins(spark, scratch):
    """The later revision has an earlier ship date and a lower freight than the one before."""
    def order(day, freight):
        return (1, "AAAAA", 1, None, None, dt.datetime(1997, 8, day), 1, Decimal(freight)) + (None,) * 6

    schema = SPECS["order_headers"].schema
    for n, row in enumerate([order(3, 5), order(11, 9), order(2, 4)]):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{scratch}/feed/{n}")
    feeds = spark.read.schema(schema).parquet(*[f"{scratch}/feed/{n}" for n in range(3)])
    assert [r.shipped_date.day for r in feed.latest_per_order(feed.with_arrival(feeds)).collect()] == [2]
    store.write_batch(spark.createDataFrame([order(20, 20)], schema), f"{scratch}/order_headers")
    assert [r.shipped_date.day for r in feed.current_orders(spark, scratch).collect()] == [20]
    first = feed.with_arrival(spark.read.schema(schema).parquet(f"{scratch}/feed/1"))
    assert [r.shipped_date.day for r in feed.upsert_orders(spark, first, scratch, "a").collect()] == [11]
    for _ in range(2):
        assert [r.shipped_date.day for r in feed.upsert_orders(spark, feed.with_arrival(feeds), scratch, "b").collect()] == [2]


@pytest.mark.parametrize("when", [dt.datetime(1997, 12, 31)])
def test_noon_on_last_day_is_outside_year(spark, when):
    db = edge_tables(spark)
    from orderlens.functions.dates import in_year
    rows = db.order_headers.filter(in_year("shipped_date", 1997)).collect()
    assert 2 not in [r.order_id for r in rows] and 5 in [r.order_id for r in rows]


def test_references_compare_ignoring_case_and_blanks(spark):
    batch = spark.createDataFrame(
        [("aaaaa ", "New"), ("ZZZZZ", "Other"), ("zzzzz", "Again")] + [(None, "x")],
        "customer_id string, company_name string",
    )
    stored = spark.createDataFrame([("AAAAA",), (None,)], "id string")
    bad = integrity.orphans(batch, "customer_id", stored, "id", True)
    assert sorted(r.company_name for r in bad.collect()) == ["Again", "Other"]

    def e(i, m):
        return (i, "L", "F") + (None,) * 13 + (m,) + (None,)

    staff = spark.createDataFrame([e(5, 1), e(6, 5), e(7, 99)], SPECS["employees"].schema)
    stored_staff = spark.createDataFrame([e(1, None)], SPECS["employees"].schema)
    known = staff.unionByName(stored_staff)
    assert [r.employee_id for r in integrity.orphans(staff, "reports_to", known, "employee_id", False).collect()] == [7]
    assert sorted(r.employee_id for r in integrity.orphans(staff, "reports_to", staff, "employee_id", False).collect()) == [5, 7]


def test_identity_in_a_given_order(spark):
    rows = [(None, "c"), (None, "a"), (7, "z"), (None, "b")]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(3)
    got = {r.name: r.id for r in assign_identity(df, "id", order_by=[F.col("name")]).collect()}
    assert got == {"a": 8, "b": 9, "c": 10, "z": 7}
