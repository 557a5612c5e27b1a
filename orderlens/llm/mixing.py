"""Mixing sources to target weights by weighted random sampling.

Each source gets a budget of words in proportion to its weight, at most a set
number of times its size. Whole epochs of a source come first. What is left of
the budget is filled in the order of exponential keys scaled by the documents'
quality weights (Efraimidis and Spirakis), the smallest first: a running sum
over the sorted keys ends where the budget does. Keys are hashes of the rows,
so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.integrity import measured_broadcast
from ..operators.ranking import global_row_number
from .columnar import stored, without

WORD = r"[^\x20\x09-\x0D]+"
#: Keys are binned so that only the bin in which a budget ends has to be sorted.
BINS = 4096


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, total: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source_size`` and ``target`` per ``source``, from the total size of each.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total`` times all sizes. A target stops at ``most`` times its source's
    size; the excess goes to the others by weight. Sources ordered by size per
    weight reach their stop one after the other, so running sums tell which do.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = total * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = rest / F.sum("_weight").over(after)
    stops = F.col("_level") * F.col("_weight") >= most * F.col("source_size")
    open_level = F.max(F.when(~stops, F.col("_level"))).over(every)
    return (sizes.withColumn("_weight", weight).withColumn("_level", level).withColumn("_open", open_level)
            .withColumn("target", F.when(stops, most * F.col("source_size"))
                        .otherwise(F.col("_open") * F.col("_weight")).cast("double"))
            .drop("_weight", "_level", "_open"))


def keyed(docs: DataFrame, quality: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` in words and the sampling key ``_key``.

    ``quality`` holds ``doc_id`` and ``quality`` (0 to 1); a good document's key
    is scaled as if it were up to four times as likely to come early as a bad
    one, and documents without a mark lie between.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed), "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    docs = without(docs, "size", "_key", "_quality").withColumn("size", words(F.col("text"))).withColumn("_key", -F.log(uniform))
    if quality is not None:
        marks = quality.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_doc")).agg(F.avg("quality").alias("_quality"))
        docs = docs.join(measured_broadcast(marks), F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    else:
        docs = docs.withColumn("_quality", F.lit(None).cast("double"))
    weight = F.pow(F.lit(4.0), F.coalesce("_quality", F.lit(0.5)))
    return docs.withColumn("_key", F.col("_key") / weight).drop("_quality")


def budgets(sized: DataFrame, total: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Per source what the mix takes: ``_epochs`` whole copies, all keys below ``_cutoff`` once more, and of those at it ``_rest`` words.

    ``sized`` has ``source``, ``size`` and ``_key`` and is read several times.
    """
    place = F.floor(BINS * (1 - F.exp(-F.col("_key") / 2))).cast("int")
    binned = sized.withColumn("_bin", F.least(place, F.lit(BINS - 1)))
    sums = stored(binned.groupBy("source", "_bin").agg(F.sum("size").alias("_sum")))
    plan = targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), total, most, weights)
    whole, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    plan = stored(plan.withColumn("_left", whole % size).withColumn("_epochs", ((whole - F.col("_left")) / size).cast("long")))
    so_far = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sums.withColumn("_before", F.coalesce(F.sum("_sum").over(so_far), F.lit(0)))
            .join(plan.select(F.col("source").alias("_of"), "_left"), F.col("source").eqNullSafe(F.col("_of")))
            .where("_before <= _left AND _left < _before + _sum")
            .select("_of", F.col("_bin").alias("_end"), "_before", "_left"))
    inside = (binned.join(measured_broadcast(ends), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_end")))
              .groupBy("_of", "_key", "_left", "_before").agg(F.sum("size").alias("_sum")))
    running = Window.partitionBy("_of").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (inside.withColumn("_done", F.col("_before") + F.coalesce(F.sum("_sum").over(running), F.lit(0)))
           .where("_done <= _left AND _left < _done + _sum")
           .select("_of", F.col("_key").alias("_cutoff"), (F.col("_left") - F.col("_done")).alias("_rest")))
    return plan.join(cut, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of", "_left")


def mix(sized: DataFrame, plan: DataFrame | None = None, **shares) -> DataFrame:
    """``sized`` with ``source_size``, ``target``, ``taken`` words and whole ``_copies`` of each document.

    ``plan`` holds the ``budgets``, if they are known already. The document at
    which a budget ends gives only the words still needed; it counts as a copy if
    that is at least half of it. Repeated rows share a key: where a budget ends
    among them, they are numbered, and only as many give their words as it takes.
    """
    plan = measured_broadcast((budgets(sized, **shares) if plan is None else plan).withColumnRenamed("source", "_of"))
    joined = without(sized, "source_size", "target", "taken", "_copies").join(plan, F.col("source").eqNullSafe(F.col("_of")))
    last = F.coalesce(F.col("_key") == F.col("_cutoff"), F.lit(False))
    tied = global_row_number(joined.where(last), [F.col("source")], "_number")
    firsts = measured_broadcast(tied.groupBy(F.col("source").alias("_source")).agg(F.min("_number").alias("_first")))
    ahead = (F.col("_number") - F.col("_first")) * F.col("size")
    tied = (tied.join(firsts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_more", F.least(F.greatest(F.col("_rest") - ahead, F.lit(0)), F.col("size"))).drop("_number", "_source", "_first"))
    others = joined.where(~last).withColumn("_more", F.when(F.col("_key") < F.col("_cutoff"), F.col("size")).otherwise(0))
    again = F.when((F.col("_key") < F.col("_cutoff")) | (F.col("_more") > 0) & (2 * F.col("_more") >= F.col("size")), 1).otherwise(0)
    return (others.unionByName(tied).withColumn("taken", F.col("_epochs") * F.col("size") + F.col("_more"))
            .withColumn("_copies", (F.col("_epochs") + again).cast("int"))
            .drop("_of", "_epochs", "_cutoff", "_rest", "_more"))


def document_marks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").cast("double"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    sized = stored(keyed(docs, document_marks(spark, folder)).drop("text"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
