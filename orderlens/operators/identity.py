"""Identity numbering for new rows, in bulk and without a single-task step.

Rows without an id get ``M+1 .. M+k``, where ``M`` is the largest id present
(or already stored). Each partition numbers its own new rows and is shifted by
the number of new rows in all earlier partitions; the per-partition counts are
one row per partition, so broadcasting them is bounded by the partition count.
The new rows are checkpointed before they are counted and numbered, so a
recomputation cannot change which partition a row is in between the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import PARTITION_COLUMN, global_row_number, partition_offsets


def assign_identity(df: DataFrame, id_col: str, existing: DataFrame | None = None,
                    order_by: list[Column] | None = None) -> DataFrame:
    """All rows of ``df``; those with a null ``id_col`` receive fresh ids.

    Fresh ids follow the largest id in ``df`` and in ``existing`` (a stored
    table with the same id column), each used exactly once. With ``order_by``
    new rows are numbered in that order (range-partitioned numbering);
    otherwise which new row gets which id is not specified. The set of ids
    does not depend on partitioning.
    """
    known = df.filter(F.col(id_col).isNotNull())
    new = df.filter(F.col(id_col).isNull())
    ids = known.select(id_col)
    if existing is not None:
        ids = ids.unionByName(existing.select(id_col))
    top = ids.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_m")).scalar()

    if order_by:
        ranked = global_row_number(new, order_by, "_rn")
        return known.unionByName(
            ranked.withColumn(id_col, (top + F.col("_rn")).cast("bigint")).select(*df.columns)
        )
    staged = new.withColumn(PARTITION_COLUMN, F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    staged = staged.checkpoint(eager=True)
    local = F.row_number().over(Window.partitionBy(PARTITION_COLUMN).orderBy("_seq"))
    numbered = (
        staged.withColumn("_local", local)
        .join(partition_offsets(staged), PARTITION_COLUMN)
        .withColumn(id_col, (top + F.col("_offset") + F.col("_local")).cast("bigint"))
        .select(*df.columns)
    )
    return known.unionByName(numbered)


def assign_product_ids(db) -> DataFrame:
    """Products without an id receive distinct ids following the largest present id."""
    return assign_identity(db.products, "product_id")
