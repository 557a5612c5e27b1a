"""Near-duplicate documents by SimHash fingerprints, found through anchor points.

Fingerprints that differ in few bits must differ in at most half as many bits
in one of their two 32-bit halves. Anchors are the words of a covering code of
32 bits: the perfect Hamming code of 31 bits with one free bit. Every half lies
within one bit of its nearest anchor (the covering radius). Each half is sent
to all anchors within the radius plus the half's own threshold, so the nearest
anchor of one fingerprint also receives every other that may be close enough;
fingerprints are compared only there. Equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import measured_broadcast
from .columnar import by_bytes, extended, stored, with_columns, without

SEED = 42
#: Bit positions (counted from 1) whose parity gives each bit of the Hamming code's syndrome.
PARITY_MASKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]


def simhash(text: bytes, width: int = 3) -> int:
    """The fingerprint of a UTF-8 text: each bit's majority over the hashes of its ``width``-word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-1].tolist()][:max(1, len(words) - width + 1)]
    stops = (ends - 1)[min(width, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begins, stops)), ">u8", len(begins))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], width: int = 3) -> DataFrame:
    """Columns ``keep`` with ``fingerprint``, a long of the 64 bits. Texts without a word, and null ones, have 0."""
    docs = without(docs, "fingerprint")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "_text"):
            found = np.array([simhash(t or b"", width) for t in batch["_text"].to_pylist()], np.uint64).view(np.int64)
            yield with_columns(batch, keep, {"fingerprint": pa.array(found)})

    read = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    return read.mapInArrow(hashed, extended(docs.select(*keep).schema, "fingerprint long"))


def nearest_anchor(half: Column) -> Column:
    """The code word within one bit of ``half``; the 32nd bit is free."""
    wrong = syndrome(half)
    return F.when(wrong == 0, half).otherwise(half.bitwiseXOR(bit(wrong)))


def syndrome(half: Column) -> Column:
    """The position (from 1) of the bit in which ``half`` differs from its code word; 0 for a code word."""
    checks = [F.bit_count(half.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)) * (1 << k) for k, m in enumerate(PARITY_MASKS)]
    return sum(checks[1:], checks[0])


def bit(position: Column) -> Column:
    """A long with only the bit at ``position`` (counted from 1) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))


def anchors_in_reach(half: Column) -> Column:
    """All code words within two bits of ``half``: the covering radius of one and a threshold of one."""
    wrong = syndrome(half)
    near = nearest_anchor(half)
    first = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i.bitwiseXOR(wrong) > i)
    far = F.transform(first, lambda i: half.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(wrong))))
    return F.concat(F.array(near, near.bitwiseXOR(F.lit(1 << 31))), far)


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``fingerprint``) at most ``distance`` bits apart."""
    if not 0 <= distance <= 3:
        raise ValueError("the anchors cover distances up to 3 bits")
    low, high = F.lit(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    both = F.array(F.col("fingerprint").bitwiseAND(low), high)
    halves = prints.select("fingerprint", F.posexplode(both).alias("_side", "_half"))
    side = F.col("_side").cast("long") * (1 << 32)
    home = halves.select(F.col("fingerprint").alias("a"), (nearest_anchor(F.col("_half")) + side).alias("_anchor"))
    reach = (halves.select("fingerprint", side.alias("_of"), F.explode(anchors_in_reach(F.col("_half"))).alias("_near"))
             .select(F.col("fingerprint").alias("b"), (F.col("_near") + F.col("_of")).alias("_anchor")))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return home.join(reach, (home["_anchor"] == reach["_anchor"]) & close).select("a", "b").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """``node`` and ``label``, equal for all nodes that ``pairs`` connect.

    Every round takes the smallest label among neighbours and then follows
    labels to their own label, so long chains shorten by half or more.
    """
    edges = stored(pairs.select(F.col("a").alias("node"), F.col("b").alias("other"))
                   .union(pairs.select("b", "a")))
    labels = stored(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")))
    while True:
        around = (edges.join(labels.select(F.col("node").alias("other"), "label"), "other")
                  .groupBy("node").agg(F.min("label").alias("_near")))
        lower = labels.join(around, "node").select(
            "node", F.least("label", "_near").alias("_low"), F.col("label").alias("_was"))
        ahead = labels.select(F.col("node").alias("_low"), F.col("label").alias("_next"))
        moved = stored(lower.join(ahead, "_low").select("node", F.least("_low", "_next").alias("label"), "_was"))
        labels = moved.select("node", "label")
        if moved.where("label <> _was").isEmpty():
            return labels


def components(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable through links.

    ``prints`` has a row per document. Null ids count only where a group has no other.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")))
    labels = connected(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    smallest = labels.join(distinct, "fingerprint").groupBy("label").agg(F.min("_first").alias("_smallest"))
    linked = labels.join(smallest, "label").select("fingerprint", "_smallest")
    return distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("_smallest", "_first").alias("component_id"))


def distinct_documents(docs: DataFrame, distance: int = 3, width: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates: that with the smallest ``doc_id``.

    Of repeated rows with that id one stays. Rows are stored with their numbers,
    as a second read of ``docs`` may split and number them differently.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    prints = stored(fingerprints(rows, ["doc_id", "_row"], width))
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_best")
    firsts = (prints.groupBy("fingerprint").agg(best).join(components(prints, distance), "fingerprint")
              .groupBy("component_id").agg(F.min("_best")["_row"].alias("_row")))
    others = measured_broadcast(prints.select("_row").join(firsts, "_row", "left_anti"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    prints = stored(fingerprints(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"]))
    return prints.join(components(prints), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
