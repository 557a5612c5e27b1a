"""Streaming jobs over a folder the test fills with files, batch by batch."""

import contextlib
import io
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from edge_tables import edge_tables
from orderlens import jobs
from orderlens.plans import orders
from orderlens.sources import open_tables, store
from orderlens.streaming import jobs as streams


def _split(folder, table, target, parts):
    t = pq.read_table(f"{folder}/{table}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{target}/part-{i:03d}.parquet")


def test_stream_subtotals_equal_batch_and_restart_counts_nothing_twice(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    _split(sf001, "order_details", staged, 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    # First run sees half of the files and stops; the rest arrive later.
    for i in (0, 1):
        os.link(f"{staged}/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    lines = streams.read_stream(spark, src, "order_details", files_per_batch=1)
    streams.stream_order_subtotals(lines, f"{scratch}/out", f"{scratch}/ck")
    for i in (2, 3):
        os.link(f"{staged}/part-{i:03d}.parquet", f"{src}/part-{i:03d}.parquet")
    for _ in range(2):
        again = streams.read_stream(spark, src, "order_details", files_per_batch=1)
        streams.stream_order_subtotals(again, f"{scratch}/out", f"{scratch}/ck")
    got = streams.current_order_subtotals(spark, f"{scratch}/out")
    want = orders.order_subtotals(open_tables(spark, sf001))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_invoice_lines_equal_invoices(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split(sf001, "order_details", src, 3)
    db = open_tables(spark, sf001)
    streams.stream_invoice_lines(db, streams.read_stream(spark, src, "order_details", 1), f"{scratch}/out",
                                 f"{scratch}/ck")
    got = streams.current_invoice_lines(spark, f"{scratch}/out")
    want = orders.invoices(db)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lines_wait_for_headers_that_arrive_later(spark, sf001, scratch):
    os.makedirs(f"{scratch}/db")
    for name in ("customers", "employees", "shippers", "products"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/db/{name}.parquet")
    headers = pq.read_table(f"{sf001}/order_headers.parquet")
    even = pc.equal(pc.bit_wise_and(pc.fill_null(headers["order_id"], 0), 1), 0)
    os.makedirs(f"{scratch}/headers")
    pq.write_table(headers.filter(even), f"{scratch}/headers/part-000.parquet")
    pq.write_table(headers.filter(pc.invert(even)), f"{scratch}/headers/part-001.parquet")
    _split(sf001, "order_details", f"{scratch}/lines", 2)
    db = open_tables(spark, f"{scratch}/db")
    for folder in ("db/order_headers.parquet", "src"):
        os.makedirs(f"{scratch}/{folder}")
    for part in ("part-000.parquet", "part-001.parquet"):
        os.link(f"{scratch}/headers/{part}", f"{scratch}/db/order_headers.parquet/{part}")
        os.link(f"{scratch}/lines/{part}", f"{scratch}/src/{part}")
        if part == "part-000.parquet":
            assert db.order_headers.count() > 0
        lines = streams.read_stream(spark, f"{scratch}/src", "order_details", 1)
        streams.stream_invoice_lines(db, lines, f"{scratch}/invoices", f"{scratch}/ck1")
        streams.stream_daily_sales(db, lines, f"{scratch}/daily", f"{scratch}/ck2")
    got, want = streams.current_invoice_lines(spark, f"{scratch}/invoices"), orders.invoices(open_tables(spark, sf001))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got, want = streams.current_daily_sales(spark, f"{scratch}/daily"), jobs.stream_daily_sales(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_invoice_lines_wait_once_and_are_written_unsorted(spark, scratch, monkeypatch):
    """Repeated headers and products double invoice lines, but not the lines that wait for the other one."""
    full = edge_tables(spark)
    headers, products = (full[t].unionByName(full[t]) for t in ("order_headers", "products"))
    without = full.with_tables(order_headers=headers.filter("order_id <> 1"), products=products.filter("product_id <> 2"))
    plans, write = [], store.write_batch

    def noted(rows, *args):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            rows.explain()
        plans.append(plan.getvalue())
        write(rows, *args)

    monkeypatch.setattr(store, "write_batch", noted)
    full.order_details.coalesce(1).write.parquet(f"{scratch}/src")
    for db in (without, full.with_tables(order_headers=headers, products=products)):
        lines = streams.read_stream(spark, f"{scratch}/src", "order_details")
        streams.stream_invoice_lines(db, lines, f"{scratch}/out", f"{scratch}/ck")
        full.order_details.limit(1).write.mode("append").parquet(f"{scratch}/src")
    got = streams.current_invoice_lines(spark, f"{scratch}/out")
    want = orders.invoices(db, full.order_details.unionByName(full.order_details.limit(1)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Spark sorts a union by batch before it writes.
    assert len(plans) == 2 and all("Join" in p.split("Union")[0] for p in plans)


def test_stream_daily_sales_and_validation(spark, sf001):
    daily = jobs.stream_daily_sales(spark, sf001)
    assert daily.count() > 0
    bad = jobs.stream_line_validation(spark, sf001).collect()
    assert all(r.rules for r in bad)
