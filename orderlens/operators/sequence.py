"""The previous row of each row within a group, for groups of any size.

A plain ``lag`` over ``Window.partitionBy(group)`` sorts and buffers a whole
group in one task; a customer with a third of all orders would make that one
task do a third of the work. Groups holding more than ``hot_share`` of all
rows are therefore split further by a bucket column that follows the sort
order (e.g. the calendar day of the sort date): ``lag`` runs within (group,
bucket), and the first row of each bucket takes the last row of the group's
previous non-empty bucket, found from a small table of one row per (group,
bucket). All other groups use a plain per-group window.

The hot groups are found with a grouped count; there can be at most
``1 / hot_share`` of them, so the table naming them is broadcast with a
proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _lagged(df: DataFrame, partition: list[str], order: list[str], carry: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry], F.row_number().over(w).alias("_pos"))


def with_previous(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str],
    prefix: str = "prev_",
    hot_share: float = 0.001,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the row just
    before this one in ``order`` within ``group`` (null for the first row).

    ``bucket`` must be non-decreasing along ``order`` within a group.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_t")).scalar()
    hot = counts.filter(F.col("_n") > F.lit(hot_share) * total).select(*group, F.lit(True).alias("_hot"))
    tagged = df.join(F.broadcast(hot), group, "left")
    out_cols = [*df.columns, *[F.col(f"_lag_{c}").alias(prefix + c) for c in carry]]

    plain = _lagged(tagged.filter(F.col("_hot").isNull()).drop("_hot"), group, order, carry).select(*out_cols)

    split = tagged.filter(F.col("_hot").isNotNull()).drop("_hot").withColumn("_bucket", bucket)
    lagged = _lagged(split, [*group, "_bucket"], order, carry)
    last = split.groupBy(*group, "_bucket").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    carried = last.select(
        *group, "_bucket", F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket")).alias("_prev_last")
    )
    stitched = lagged.join(carried, [*group, "_bucket"], "left").select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
            for c in carry
        ],
    )
    return plain.unionByName(stitched)
