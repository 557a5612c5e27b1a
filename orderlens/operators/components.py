"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import checkpoint_base


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node that it is linked to, for every node in ``links`` (columns ``a`` and ``b``).

    In each round a node takes the smallest ``first`` among its neighbours and
    then that node's own, so long chains shrink by half or more.
    """
    checkpoint_base(links.sparkSession)
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy("node").agg(F.least("node", F.min("other")).alias("first")).checkpoint()
    while True:
        around = both.join(groups.select(F.col("node").alias("other"), "first"), "other").groupBy("node").agg(F.min("first").alias("_near"))
        lower = groups.join(around, "node").select("node", F.col("first").alias("_was"), F.least("first", "_near").alias("_low"))
        own = groups.select(F.col("node").alias("_low"), F.col("first").alias("_next"))
        moved = lower.join(own, "_low").select("node", F.least("_low", "_next").alias("first"), "_was").checkpoint()
        groups = moved.select("node", "first")
        if moved.filter("first <> _was").isEmpty():
            return groups
