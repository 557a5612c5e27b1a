"""Stored tables: plain Parquet folders, partitioned by the batch that wrote the rows.

``spark.read.parquet(table)`` reads all of a table. Batches are written with
Spark's dynamic partition overwrite: files are written aside, and the batch's
partition is moved into place once it is whole. So readers never meet half a
batch, and a write that stopped partway leaves nothing that they see. A batch
that is in place is complete. It isn't written again, so a replay changes
nothing, and nothing that an earlier run stored is ever removed.

Some tables are replaced rather than added to. Their batches hold the whole
table, or whole groups of it, and ``read_newest`` takes the last one of each.
Whoever owns the storage can remove older ones.

Run folders for jobs that need scratch space are made under the session's
``spark.checkpoint.dir``, the shared folder the cluster names for this.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schema import SPECS

QUARANTINE = "quarantine"
BATCH = "batch"
LOAD = "load"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files in ``path``, with batches as text; None if there are none."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    fields = [T.StructField(BATCH, T.StringType()) if f.name == BATCH else f for f in found.schema.fields]
    return found if fields == found.schema.fields else spark.read.schema(T.StructType(fields)).parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: str | int = LOAD, by: str | None = None) -> None:
    """Add ``df`` to ``table`` as batch ``batch_id``, unless that batch is there already.

    ``by`` names a column with groups of rows that get partitions of their own;
    of these, a replay adds the missing ones. A batch without rows leaves no
    partition.
    """
    held = _read(df.sparkSession, f"{table}/{BATCH}={batch_id}")
    if held is not None and by:
        df = df.where(~F.col(by).isin([r[0] for r in held.select(by).distinct().collect()]))
    if held is None or by:
        (df.withColumn(BATCH, F.lit(str(batch_id))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH, *([by] if by else [])).parquet(table))


def has_batch(spark: SparkSession, table: str, batch_id: str | int = LOAD) -> bool:
    return _read(spark, f"{table}/{BATCH}={batch_id}") is not None


def read_batch(spark: SparkSession, table: str, batch_id: str | int = LOAD, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of one batch. Without any, an empty table of ``schema``."""
    return _found(spark, f"{table}/{BATCH}={batch_id}", schema)


def read_table(spark: SparkSession, table: str, schema: T.StructType | str | None = None, but: str | int | None = None) -> DataFrame:
    """All rows of ``table``, or all but those of the batch ``but``. Without any, an empty table of ``schema``."""
    rows = _found(spark, table, schema)
    if but is not None and BATCH in rows.columns:
        rows = rows.where(F.col(BATCH) != str(but))
    return rows.drop(BATCH)


def _found(spark: SparkSession, path: str, schema: T.StructType | str | None) -> DataFrame:
    rows = _read(spark, path)
    if rows is None and schema is None:
        raise FileNotFoundError(f"nothing is stored in {path}")
    return spark.createDataFrame([], schema) if rows is None else rows


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """All rows of ``table`` with their ``batch``; without any, an empty table of ``schema``."""
    rows = _read(spark, table)
    return spark.createDataFrame([], schema).withColumn(BATCH, F.lit("")) if rows is None else rows


def read_newest(spark: SparkSession, table: str, by: str | None = None, before: str | None = None,
                schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of the last batch (in the order of text) of ``table``, or of the last batch of each group ``by``.

    With ``before`` only batches before that one count. Only the files of the
    batches taken are read.
    """
    rows = _found(spark, table, schema)
    if BATCH not in rows.columns:
        return rows
    rows = rows if before is None else rows.where(F.col(BATCH) < before)
    if by is None:
        last = rows.agg(F.max(BATCH)).first()[0]
        return rows.where(F.col(BATCH) == F.lit(last)).drop(BATCH)
    place = F.concat_ws("/", by, BATCH)
    last = rows.groupBy(by).agg(F.max(BATCH).alias(BATCH)).select(place).collect()
    return rows.where(place.isin([r[0] for r in last])).drop(BATCH)


def new_build() -> str:
    """An id for a batch that replaces all earlier ones: later ones come later in the order of text."""
    return f"{time.time_ns() // 1000:017d}"


def stored_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def quarantine_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{QUARANTINE}/{name}"


def read_stored(spark: SparkSession, target: str, name: str, but: str | int | None = None) -> DataFrame:
    """A stored (accepted) table in declared types."""
    return read_table(spark, stored_path(target, name), SPECS[name].stored_schema, but)


def read_rejected(spark: SparkSession, target: str, name: str, batch_id: str | int | None = None) -> DataFrame:
    """The rejected rows of a table, of one batch or of all, with the rules that they break."""
    path, schema = quarantine_path(target, name), T.StructType([*SPECS[name].schema.fields, T.StructField("rules", T.ArrayType(T.StringType()))])
    return read_table(spark, path, schema) if batch_id is None else read_batch(spark, path, batch_id, schema)


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``), made the
    context's checkpoint directory so ``DataFrame.checkpoint`` writes there."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir`` for one run."""
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/orderlens/{purpose}-{uuid.uuid4().hex[:12]}"
