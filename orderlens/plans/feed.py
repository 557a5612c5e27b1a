"""The raw order feed: one current row per order, and merging revisions into
a stored order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.orders import ORDER_COLUMNS
from orderlens.sources import store
from orderlens.sources.schema import SPECS

#: Revised rows are kept beside the stored orders.
REVISIONS = "order_revisions"
ARRIVAL = "struct<file_modification_time: timestamp, file_name: string, row_index: bigint>"


def with_arrival(headers: DataFrame) -> DataFrame:
    """Rows read from files with ``_arrival``, which orders them by file time, file name and place in the file."""
    place = [F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_name", "row_index")]
    return headers.select(*ORDER_COLUMNS, F.struct(*place).alias("_arrival"))


def latest_per_order(headers: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per order id: the one that arrived last, by ``_arrival``, which is dropped unless ``keep_arrival``.

    A ``max_by`` aggregate with map-side partial aggregation: an order resent
    many times is reduced on every mapper before the shuffle.
    """
    columns = [c for c in [*ORDER_COLUMNS, "_arrival"] if c != "order_id" and (keep_arrival or c != "_arrival")]
    row = F.struct(*columns)
    return (
        headers.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(row, "_arrival").alias("_r"))
        .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in columns])
    )


def dedupe_order_feed(db) -> DataFrame:
    """The raw order feed reduced to one current row per order id."""
    return latest_per_order(with_arrival(db.order_headers))


def upsert_orders(spark: SparkSession, revisions: DataFrame, target: str, batch_id: str) -> DataFrame:
    """Merge revised headers (with ``_arrival``) into the stored orders in ``target``; returns the orders as they stand then.

    Only the revisions are written, beside the stored rows, so merging a few of
    them doesn't rewrite the table. A batch that is merged again changes nothing.
    """
    store.write_batch(latest_per_order(revisions, keep_arrival=True), store.stored_path(target, REVISIONS), batch_id)
    return current_orders(spark, target)


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The stored orders in ``target``, each as its last revision has it, whatever either says."""
    stored = store.read_stored(spark, target, "order_headers").select(*ORDER_COLUMNS)
    revised = store.read_table(spark, store.stored_path(target, REVISIONS), f"{SPECS['order_headers'].ddl}, _arrival {ARRIVAL}")
    latest = latest_per_order(revised)
    return stored.join(latest.select("order_id"), "order_id", "left_anti").select(*ORDER_COLUMNS).unionByName(latest)
