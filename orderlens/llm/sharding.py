"""A uniform shuffle into shards of exact size, through a drawn communication matrix.

How many rows each input partition sends to each shard follows a multivariate
hypergeometric law when all rows are shuffled uniformly. These counts are drawn
first; then every partition permutes its rows and deals them out by its counts,
and every shard permutes what it received. The result is a uniform permutation
of all rows. A shard of any size is permuted by many tasks: its rows are spread
by ranges of their random keys.
"""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from .columnar import stored, without


def communication(partitions: list[int], shards: list[int], seed: int) -> list[np.ndarray]:
    """How many rows each partition sends to each shard, drawn as a uniform shuffle would."""
    rng, room, rows = np.random.default_rng(seed), np.array(shards, np.int64), []
    for size in partitions:
        sent, left, rest = np.zeros(len(room), np.int64), size, int(room.sum())
        for j, free in enumerate(room.tolist()):
            rest -= free
            sent[j] = hypergeometric(rng, free, rest, left)
            left -= int(sent[j])
        room -= sent
        rows.append(sent)
    return rows


def log_factorial_ratio(a: int, b: int) -> float:
    """log(a! / b!), exact to rounding for numbers of any size, as the large terms cancel before they are rounded."""
    if min(a, b) < 1000:
        return lgamma(a + 1) - lgamma(b + 1)
    return (a - b) * (log(b) - 1) + (a + 0.5) * log1p((a - b) / b) + 1 / (12 * a) - 1 / (12 * b)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` of all, for pools of any size.

    Two binomial counts with equal chances follow this law once their sum is
    ``drawn``. So the count of the smaller kind is drawn, and kept with the chance
    (relative to the highest) that the larger kind's count is the rest.
    """
    total, few, many = good + bad, min(good, bad), max(good, bad)
    if drawn == total or not few or not drawn:
        return min(good, drawn)
    share = drawn / total
    top = min(many, int((many + 1) * share))
    while True:
        found = int(rng.binomial(few, share))
        rest = drawn - found
        if 0 <= rest <= many:
            odds = (log_factorial_ratio(top, rest) + log_factorial_ratio(many - top, many - rest)
                    + (rest - top) * (log(drawn) - log(total - drawn)))
            if log(1 - rng.random()) <= odds:
                return found if good <= bad else rest


def even(total: int, parts: int) -> list[int]:
    """``total`` dealt to ``parts`` as evenly as can be."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def order(seed: int, step: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(step), "_part", "_place")


def shuffled(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in it); shard sizes are at most one apart.

    Columns of ``rows`` named as these are replaced. Repeated rows and nulls are
    rows like any other, and an empty table stays empty.
    """
    rows = without(rows, "shard", "slot", "_part", "_place", "_rank", "_ends", "_settle", "_number")
    placed = stored(rows.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()))
    counts = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    sizes = even(sum(n for _, n in counts), shards)
    sent = communication([n for _, n in counts], sizes, seed)
    plan = rows.sparkSession.createDataFrame(
        [(part, np.cumsum(row).tolist()) for (part, _), row in zip(counts, sent)], "_part int, _ends array<long>")
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(order(seed, "deal"), "_place")) - 1
    dealt = placed.withColumn("_rank", rank).join(plan, "_part").select(
        *rows.columns, F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))).alias("shard"),
        order(seed, "settle").alias("_settle"), "_place")
    settled = global_row_number(dealt, [F.col("shard"), F.col("_settle"), F.col("_place")], "_number")
    begins = F.array(*[F.lit(sum(sizes[:i])).cast("long") for i in range(shards)])
    return settled.select(*rows.columns, "shard", (F.col("_number") - 1 - F.get(begins, F.col("shard"))).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.lit("rows").alias("law"))
    return shuffled(docs).withColumn("grown_shard", F.lit(None).cast("int"))
