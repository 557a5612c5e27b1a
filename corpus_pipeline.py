"""A corpus prepared for training, stage by stage.

Documents without a recognisable language are dropped, then those that fail the
quality rules, then all but one of each group of near-duplicates. The rest is
mixed to its sources' target weights and packed into token sequences. Each
stage works on everything that the one before it kept.

Null and empty texts have no language and go first. A null ``source`` is a source
like any other, null ids and repeated rows are documents of their own, further
columns are passed on, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language, mixing, near_duplicates, packing, quality
from orderlens.llm.columnar import stored
from orderlens.sources.store import run_folder

#: The smallest share of a text's words that its language must have.
CERTAIN = 0.3


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose main language is recognised; texts that mix languages stay."""
    found = language.predict(docs, language.learn(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= CERTAIN)).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules and come from hosts whose documents mostly do."""
    rates = quality.host_rates(quality.measure(docs, ["source"]))
    return quality.judge(quality.measure(docs, docs.columns), rates).where("kept").select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints link up."""
    return near_duplicates.distinct_documents(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    marked = mixing.keyed(docs, mixing.document_marks(spark, folder))
    mixed = mixing.mix(marked, mixing.budgets(stored(marked.select("source", "size", "_key"))))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language id", language_id),
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicate_removal),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents in ``folder``; each result is stored and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
