"""Global ranking and numbering without funnelling rows through one task.

``Window.orderBy(...)`` with no partition moves every row to a single task.
Here rows are range-partitioned on the sort key instead (so equal keys share a
partition and partitions are ordered), numbered within each partition, and
shifted by the number of rows in all earlier partitions. The per-partition
counts are one row per partition: their size is bounded by the partition
count, not by the data, so broadcasting them is safe.

The range-partitioned data is checkpointed first: range boundaries are sampled,
and a recomputation could otherwise draw different boundaries for the counts
than for the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_COLUMN = "_part"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(PARTITION_COLUMN, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def partition_offsets(ranged: DataFrame) -> DataFrame:
    """Per partition number: the number of rows in all earlier partitions.

    One row per partition, so it is broadcast; the running sum is a window over
    that small table only.
    """
    counts = ranged.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PARTITION_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(counts.select(PARTITION_COLUMN, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1 + number of rows strictly ahead in ``order`` (ties share a rank)."""
    ranged = _ranged(df, order, partitions)
    local = F.rank().over(Window.partitionBy(PARTITION_COLUMN).orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(partition_offsets(ranged), PARTITION_COLUMN)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop(PARTITION_COLUMN, "_local", "_offset")
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order`` (ties broken arbitrarily), as bigint."""
    ranged = _ranged(df, order, partitions)
    local = F.row_number().over(Window.partitionBy(PARTITION_COLUMN).orderBy(*order))
    return (
        ranged.withColumn("_local", local)
        .join(partition_offsets(ranged), PARTITION_COLUMN)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop(PARTITION_COLUMN, "_local", "_offset")
    )


def sum_before(df: DataFrame, group: str, order: list[str], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier in ``order``.

    ``order`` must tell the rows of a group apart. A group of any size spreads
    over the range partitions; each adds what earlier partitions hold of it.
    """
    ranged = _ranged(df, [F.col(group), *map(F.col, order)], partitions)
    earlier = Window.partitionBy(PARTITION_COLUMN, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(F.col(PARTITION_COLUMN).alias("_of"), F.col(group).alias("_group")).agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    held = parts.withColumn("_held", F.sum("_sum").over(ahead)).filter(F.col("_held").isNotNull()).drop("_sum")
    same = (F.col(PARTITION_COLUMN) == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return (
        ranged.withColumn("_local", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .join(held, same, "left")
        .withColumn(name, F.col("_local") + F.coalesce("_held", F.lit(0)))
        .drop(PARTITION_COLUMN, "_local", "_of", "_group", "_held")
    )
