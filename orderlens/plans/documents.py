"""Orders that arrive as nested JSON documents, one per order, without ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import MONEY, line_amount
from orderlens.operators.identity import assign_identity
from orderlens.sources import store
from orderlens.sources.schema import SPECS

HEADERS, LINES = SPECS["order_headers"], SPECS["order_details"]
#: Numbered documents are kept beside the tables made of them.
DOCUMENTS = "order_documents"
LINE_FIELDS = [c for c in LINES.columns if c.name != "order_id"]
SCHEMA = T.StructType(
    [T.StructField("reference", T.LongType())]
    + [T.StructField(c.name, c.dtype) for c in HEADERS.columns if c.name != "order_id"]
    + [T.StructField("lines", T.ArrayType(T.StructType([T.StructField(c.name, c.dtype) for c in LINE_FIELDS])))]
)


def _filled(value: Column, column) -> Column:
    """A field of a document, or the column's declared default where the document leaves it out."""
    return value if column.default is None else F.coalesce(value, F.lit(column.default).cast(column.dtype))


def parsed(documents: DataFrame) -> DataFrame:
    """The JSON texts in ``document`` as nested rows, with declared defaults for fields left out."""
    found = documents.select(F.from_json("document", SCHEMA).alias("_d")).select("_d.*")
    headers = [_filled(F.col(c.name), c).alias(c.name) for c in HEADERS.columns if c.name != "order_id"]
    line = F.transform(F.coalesce("lines", F.array()), lambda x: F.struct(*[_filled(x[c.name], c).alias(c.name) for c in LINE_FIELDS]))
    return found.select("reference", *headers, line.alias("lines"))


def import_order_documents(spark, documents: DataFrame, target: str, batch_id: str) -> DataFrame:
    """Number new orders and append them to the stored order headers and lines in ``target``.

    ``documents`` has a JSON text ``document`` per order: the header's fields
    without ``order_id``, the sender's ``reference`` and a list ``lines``. New
    ids follow the largest one stored. The numbered documents are stored first
    and the tables are filled from them, so a batch that is run again, also
    after a stop in between, gives out no other ids and appends nothing twice.
    Lines are stored as they come, with raw column types.

    Returns per document its new ``order_id``, ``reference``, ``freight``, number
    of ``lines``, ``units`` and ``subtotal``.
    """
    numbered, headers = store.stored_path(target, DOCUMENTS), store.stored_path(target, HEADERS.name)
    if not store.has_batch(spark, numbered, batch_id):
        used = store.read_stored(spark, target, HEADERS.name).select("order_id")
        used = used.unionByName(store.read_table(spark, numbered, "order_id bigint").select("order_id"))
        new = parsed(documents).withColumn("order_id", F.lit(None).cast("bigint"))
        store.write_batch(assign_identity(new, "order_id", used), numbered, batch_id)
    orders = store.read_batch(spark, numbered, batch_id, T.StructType([*SCHEMA.fields, T.StructField("order_id", T.LongType())]))
    store.write_batch(orders.select(*HEADERS.column_names), headers, batch_id)
    lines = orders.select("order_id", F.explode("lines").alias("_line")).select("order_id", "_line.*")
    store.write_batch(lines.select(*LINES.column_names), store.stored_path(target, LINES.name), batch_id)
    amounts = F.transform("lines", lambda x: line_amount(x["unit_price"], x["quantity"], x["discount"]))
    some = F.size("lines") > 0
    total = "decimal(38,4)"
    return orders.select(
        "order_id",
        "reference",
        "freight",
        F.size("lines").cast("bigint").alias("lines"),
        F.when(some, F.aggregate("lines", F.lit(0).cast("bigint"), lambda s, x: s + x["quantity"])).alias("units"),
        F.when(some, F.aggregate(amounts, F.lit(0).cast(total), lambda s, x: (s + x).cast(total))).cast(MONEY).alias("subtotal"),
    )
