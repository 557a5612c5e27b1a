"""Structured Streaming jobs over order lines and order headers arriving as files.

Each job reads a folder of Parquet files as a stream with the declared schema
and checkpoints its progress, so a restart after a stop resumes from the last
committed micro-batch. ``foreachBatch`` writes a partition named by the batch: a
replayed batch finds its partition in place and writes nothing, so no row is
written twice.

Running totals are kept in tables that hold the current result after every
batch. A batch adds its own sums to the last totals and writes only those groups
that it changed, so its work doesn't grow with the history. The result doesn't
depend on how rows were split into batches or in which order they arrived.

Lines whose order header hasn't arrived are written once, as waiting. The batch
that finds their header takes them from there and notes their orders as found.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.money import MONEY
from orderlens.plans.common import AMOUNT, header_copies, priced_lines, weighted
from orderlens.plans.loading import check_batch, rejected_view
from orderlens.plans.orders import INVOICE_COLUMNS, invoice_headers, invoice_lines_or_waiting
from orderlens.sources import store
from orderlens.sources.conform import conform_table
from orderlens.sources.schema import SPECS


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of raw Parquet files of ``table`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SPECS[table].file_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _build(batch_id: int) -> str:
    """The id of a micro-batch, with zeros in front: later ones come later in the order of text."""
    return f"{batch_id:012d}"


# -- order subtotals ---------------------------------------------------------

SUBTOTALS = "order_id bigint, order_range bigint, subtotal decimal(38,4)"


def stream_order_subtotals(lines: DataFrame, target: str, checkpoint: str, once: bool = True,
                           orders_per_range: int = 10_000_000) -> StreamingQuery:
    """Keep order subtotals current while lines arrive.

    The table is divided by ranges of ``orders_per_range`` order ids. A batch
    adds its lines' amounts to the subtotals of the ranges that it touches.
    """
    table = f"{target.rstrip('/')}/subtotals"
    number = F.coalesce(F.floor(F.col("order_id") / orders_per_range), F.lit(-1)).cast("bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        added = priced_lines(batch, "order_id").groupBy("order_id").agg(F.sum(AMOUNT).alias("subtotal")).withColumn("order_range", number)
        added = added.persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in added.select("order_range").distinct().collect()]
        before = store.read_newest(batch.sparkSession, table, "order_range", _build(batch_id), SUBTOTALS)
        total = (before.where(F.col("order_range").isin(touched)).unionByName(added)
                 .groupBy("order_id", "order_range").agg(F.sum("subtotal").cast("decimal(38,4)").alias("subtotal")))
        store.write_batch(total, table, _build(batch_id), by="order_range")
        added.unpersist()

    return _run(lines.writeStream.foreachBatch(write), checkpoint, once)


def current_order_subtotals(spark: SparkSession, target: str) -> DataFrame:
    """Subtotals over everything that has arrived."""
    found = store.read_newest(spark, f"{target.rstrip('/')}/subtotals", "order_range", schema=SUBTOTALS)
    return found.select("order_id", F.col("subtotal").cast(MONEY))


# -- daily sales -------------------------------------------------------------

#: What a batch brings: sums of a day, sums of an order that waits for its header, or an order that waited and is found.
CHANGES = "order_day date, order_id bigint, lines bigint, sales decimal(38,4)"
DAILY = "order_day date, lines bigint, sales decimal(38,4)"


def stream_daily_sales(db, lines: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Sales per order day as lines arrive, each line joined to its stored header rows.

    Every batch reads the headers anew, adds up what it joins and writes the
    table of all days with that added. Lines whose order has no dated header yet
    wait, summed per order. Late lines for old days simply add to those days.
    """
    changes, daily = (f"{target.rstrip('/')}/{name}" for name in ("changes", "daily"))

    def write(batch: DataFrame, batch_id: int) -> None:
        build = _build(batch_id)
        if not store.has_batch(db.spark, changes, build):
            headers = db.anew().order_headers.filter(F.col("order_date").isNotNull())
            days = header_copies(headers.select("order_id", F.to_date("order_date").alias("order_day")), "order_day")
            arrived = (priced_lines(batch, "order_id").filter(F.col("order_id").isNotNull())
                       .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(AMOUNT).alias("sales")))
            waited = _pending(store.read_batches(db.spark, changes, CHANGES).filter(F.col("order_id").isNotNull()),
                              F.col("lines").isNotNull(), ["order_id"]).select(*arrived.columns)
            joined = arrived.unionByName(waited).join(days, "order_id").groupBy("order_day").agg(
                F.sum(F.col("lines") * F.col("copies")).alias("lines"), F.sum(weighted("sales")).alias("sales"))
            new = joined.unionByName(arrived.join(days, "order_id", "left_anti"), allowMissingColumns=True).unionByName(
                waited.join(days, "order_id", "left_semi").select("order_id").distinct(), allowMissingColumns=True)
            store.write_batch(new.select(*_cast(CHANGES)), changes, build)
        added = store.read_batch(db.spark, changes, build, CHANGES).filter(F.col("order_day").isNotNull())
        before = store.read_newest(db.spark, daily, before=build, schema=DAILY)
        total = before.unionByName(added.select(*before.columns)).groupBy("order_day").agg(
            F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
        store.write_batch(total.select(*_cast(DAILY)), daily, build)

    return _run(lines.writeStream.foreachBatch(write), checkpoint, once)


def _cast(columns: str) -> list[Column]:
    return [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(columns).fields]


def _pending(rows: DataFrame, waits: Column, key: list[str]) -> DataFrame:
    """Rows that wait (``waits``) and whose ``key`` no later batch has noted as found (the other rows)."""
    found = rows.filter(~waits).groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max(store.BATCH).alias("_found"))
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    return rows.filter(waits).join(found, reduce(and_, same, F.col("_found") > F.col(store.BATCH)), "left_anti")


def current_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """Sales per day over all lines that have found their headers."""
    found = store.read_newest(spark, f"{target.rstrip('/')}/daily", schema=DAILY)
    return found.select("order_day", "lines", F.col("sales").cast(MONEY))


# -- invoice lines -----------------------------------------------------------

def stream_invoice_lines(db, lines: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Invoice lines appended to ``output`` as order lines arrive; ``current_invoice_lines`` reads them.

    Every batch reads the stored tables anew and joins the headers (customer,
    salesperson, shipper) once, to the lines that arrived and those that wait.
    Lines without an invoice header or product wait in the column ``waiting`` of
    the batch they came with. The batch that can join them names their order and
    product in ``found`` of their invoice lines.
    """
    key = ["order_id", "product_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(db.spark, output, _build(batch_id)):
            return
        now = db.anew()
        line, pair = batch.schema.simpleString(), "struct<order_id: bigint, product_id: bigint>"
        before = store.read_batches(db.spark, output, f"waiting {line}, found {pair}").filter("waiting IS NOT NULL OR found IS NOT NULL")
        before = before.select("waiting", store.BATCH, *[F.coalesce(f"waiting.{k}", f"found.{k}").alias(k) for k in key])
        waited = _pending(before, F.col("waiting").isNotNull(), key).select("waiting.*", F.struct(*key).alias("found"))
        arrived = batch.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        arrived = arrived.withColumn("found", F.lit(None).cast(pair))
        rows = invoice_lines_or_waiting(arrived.unionByName(waited), invoice_headers(now), now.products)
        rows = rows.filter(F.col("complete") | F.col("found").isNull())
        rows = rows.withColumn("waiting", F.when(~F.col("complete"), F.struct(*batch.columns)))
        # A union of invoice and waiting lines would have Spark sort all of them by batch before it writes.
        store.write_batch(rows.select(*[F.when(F.col("complete"), F.col(c)).alias(c) for c in INVOICE_COLUMNS], "waiting", "found"),
                          output, _build(batch_id))

    return _run(lines.writeStream.foreachBatch(write), checkpoint, once)


def current_invoice_lines(spark: SparkSession, output: str) -> DataFrame:
    """The invoice lines of all order lines that have found their headers and products."""
    return store.read_table(spark, output).filter("waiting IS NULL AND order_id IS NOT NULL").drop("waiting", "found")


# -- line validation ---------------------------------------------------------

def stream_line_validation(lines: DataFrame, products: DataFrame, target: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    """Validate lines as they arrive: good lines are appended to the stored line
    table, lines with row-level faults (null values, quantity out of range,
    unknown product) to the quarantine. Key repeats are not checked, since
    copies may arrive in later batches."""
    good_path = store.stored_path(target, "order_details")
    bad_path = store.quarantine_path(target, "order_details")
    known = products.filter(F.col("product_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_batch(batch, "order_details", {"products": known}, key_rule=False)
        checked = checked.persist()
        store.write_batch(conform_table(checked.filter(F.size("rules") == 0), "order_details", narrow=True), good_path, batch_id)
        store.write_batch(checked.filter(F.size("rules") > 0), bad_path, batch_id)
        checked.unpersist()

    return _run(lines.writeStream.foreachBatch(write), checkpoint, once)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    return store.read_rejected(spark, target, "order_details")


# -- order header load -------------------------------------------------------

def stream_order_load(headers: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Land order headers as they arrive (one folder per batch; a replayed batch
    is not landed twice). The stored and rejected orders are derived from all
    landed rows by ``current_order_load``, so a copy of an id arriving in a later
    batch rejects every copy, including those that arrived earlier."""
    landing = f"{target.rstrip('/')}/landing"

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, landing, batch_id)

    return _run(headers.writeStream.foreachBatch(write), checkpoint, once)


def current_order_load(spark: SparkSession, target: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) order headers over everything landed so far, by the
    rules of the bulk order header load against the given accepted parents."""
    landed = store.read_table(spark, f"{target.rstrip('/')}/landing", SPECS["order_headers"].schema)
    checked = check_batch(landed, "order_headers", parents)
    accepted = conform_table(checked.filter(F.size("rules") == 0), "order_headers", narrow=True)
    return accepted, rejected_view(checked, "order_headers")


def publish_order_load(spark: SparkSession, target: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Store the current accepted and rejected order headers of a streamed load
    in place of those published before; returns the rejected rows as stored. Run
    it after a stream run (or on a schedule): ``published_orders`` reads what the
    last run accepted."""
    accepted, rejected = current_order_load(spark, target, parents)
    build = store.new_build()
    store.write_batch(rejected, store.quarantine_path(target, "order_headers"), build)
    store.write_batch(accepted.sortWithinPartitions("order_id"), store.stored_path(target, "order_headers"), build)
    return store.read_rejected(spark, target, "order_headers", build).select(*rejected.columns)


def published_orders(spark: SparkSession, target: str) -> DataFrame:
    """The accepted order headers of a streamed load as last published."""
    return store.read_newest(spark, store.stored_path(target, "order_headers"), schema=SPECS["order_headers"].stored_schema)
