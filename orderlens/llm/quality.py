"""Quality rules for texts, and for the hosts that they come from.

A text fails the base rules if it has few words or repeats itself, and it also
fails if symbols are strewn among its words. A host whose texts mostly fail is
given up as a whole. Rates of small hosts are
uncertain, so each is shrunk towards the rate of all hosts by a beta prior,
which is fitted to the hosts' own rates (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import measured_broadcast
from .columnar import by_bytes, extended, stored, with_columns, without

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside a window of ``width`` words that the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    number: dict[tuple, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in windows), np.int64, len(windows))
    again = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(width):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def counted(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for a UTF-8 text. Words are split at ASCII white space only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    raw = np.frombuffer(text, np.uint8)
    characters = int(((raw & 0xC0) != 0x80).sum()) - sum(map(text.count, (SPACES[i:i + 1] for i in range(len(SPACES)))))
    symbols = sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS)))))
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated_words(words)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the counts of the whole ``text`` (null: as if empty) and ``base_failed``."""
    docs = without(docs, *COUNTS, "base_failed", "kept")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "_text"):
            found = np.array([counted(t or b"") for t in batch["_text"].to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield with_columns(batch, keep, {c: pa.array(found[:, i]) for i, c in enumerate(COUNTS)})

    read = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    schema = extended(docs.select(*keep).schema, ", ".join(f"{c} long" for c in COUNTS))
    return read.mapInArrow(measured, schema).withColumn("base_failed", failed_base())


def failed_base(least_words: int = 50, most_repeated: int = 50) -> Column:
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def failed(most_symbols: int = 20) -> Column:
    """Whether a measured text fails by itself: the base rules, or more than ``most_symbols`` symbols per 100 words.

    Prose with prices and percentages stays below that.
    """
    return F.col("base_failed") | (100 * F.col("n_symbols") > most_symbols * F.col("n_words"))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host its number of documents, of failures, and the shrunk failure rate ``rate``.

    The prior's mean is the mean rate of the hosts and its strength follows
    from how much more the rates differ than chance explains. Documents without
    a host form a host of their own.
    """
    hosts = stored(measured.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(failed().cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    mean = mean or 0.0
    noise = mean * (1 - mean)
    between = min(max((spread or 0.0) - noise * (chance or 0.0), 1e-4 * noise), 0.5 * noise)
    strength = noise / between - 1 if between > 0 else 1.0
    return hosts.withColumn("rate", (F.col("failures") + strength * mean) / (F.col("documents") + strength))


def judge(measured: DataFrame, rates: DataFrame, most_failures: float = 0.5, host: str = "source") -> DataFrame:
    """``measured`` with ``kept``: false for documents that fail themselves or whose host's rate is above ``most_failures``."""
    bad = rates.where(F.col("rate") > most_failures).select("_host", F.lit(True).alias("_bad"))
    joined = measured.join(measured_broadcast(bad), F.col(host).eqNullSafe(F.col("_host")), "left")
    return joined.withColumn("kept", ~failed() & F.col("_bad").isNull()).drop("_host", "_bad")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    measured = stored(measure(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "source"]))
    return judge(measured, host_rates(measured)).select("doc_id", *COUNTS, "base_failed", "kept")
