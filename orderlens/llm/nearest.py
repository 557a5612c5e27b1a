"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers. A block of the index keeps, for each bit
of these, a bitmap over its rows and attributes: a slice. A query's scores are
the slices added up with the query's components as weights, from the most
significant slice downward. After each slice, the sums so far and what the rest
can add bound every score. Rows that can't be among the best are out. Once few are
left, the remaining slices are added for these alone, down to exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .columnar import stored

BLOCK = "_ids binary, _rows binary, _low long, _bits int, _width int, _slices binary"


def sliced(values: np.ndarray) -> tuple[int, int, bytes]:
    """The smallest value, the number of slices and the slices, most significant first, of a matrix of integers."""
    low = int(values.min(initial=0))
    above = (values - low).astype(np.uint64)
    bits = int(above.max(initial=0)).bit_length()
    return low, bits, b"".join(np.packbits((above >> np.uint64(j)).astype(np.uint8) & 1).tobytes() for j in reversed(range(bits)))


def unsliced(slices: bytes, bits: int, rows: int, width: int) -> np.ndarray:
    """Bitmaps by slice, row and attribute."""
    each = -(-rows * width // 8)
    packed = np.frombuffer(slices, np.uint8).reshape(bits, each) if bits else np.zeros((0, each), np.uint8)
    return np.unpackbits(packed, axis=1, count=rows * width).reshape(bits, rows, width)


def best(queries: np.ndarray, own: np.ndarray, bitmaps: np.ndarray, low: int, ids: np.ndarray, k: int,
         few: float = 1 / 16) -> tuple[np.ndarray, ...]:
    """Query numbers, row numbers and scores of each query's ``k`` best rows of a block, ties to smaller ids.

    ``own`` marks pairs of a query and its own row, which don't count. Slices
    are added for all rows until a share of ``few`` is left.
    """
    bits, rows, width = bitmaps.shape
    slack = np.abs(queries).sum(1)
    kind = np.float32 if slack.max(initial=0) * 2.0 ** (bits + 1) < 2 ** 24 else np.float64
    weights, score, done = queries.astype(kind), np.zeros((len(queries), rows), kind), 0
    score[own] = -np.inf
    least = np.full((len(queries), 1), np.finfo(kind).min)
    # The k-th best of some rows is never above the k-th best of all.
    some = score[:, :16 * k]
    while done < bits and (not done or (some >= least).mean() > few):
        # The bounds are too wide to leave out rows before the last three slices, so those above are added together.
        more = 1 if done else max(1, bits - 3)
        score *= 2 ** more
        score += weights @ np.einsum("i,ijk->kj", 2.0 ** np.arange(more)[::-1], bitmaps[done:done + more]).astype(kind)
        done += more
        if some.shape[1] > k:
            kth = np.partition(some, -k, axis=1)[:, -k]
            least = np.maximum(kth - slack * (1 - 0.5 ** (bits - done)), np.finfo(kind).min).astype(kind)[:, None]
    number, row = np.nonzero(score >= least)
    found = score[number, row].astype(np.int64)
    for left, bitmap in zip(range(bits - done, 0, -1), bitmaps[done:]):
        number, row, found = still_in(number, row, found, k, slack * (1 - 0.5 ** left))
        found *= 2
        for part in range(0, len(row), 65536):
            here = slice(part, part + 65536)
            found[here] += np.einsum("ij,ij->i", queries[number[here]], bitmap[row[here]].astype(np.int64))
    order = np.lexsort((ids[row], -found, number))
    number, row, found = number[order], row[order], found[order]
    first = np.arange(len(number)) - np.searchsorted(number, number) < k
    return number[first], row[first], found[first] + low * queries.sum(1)[number[first]]


def still_in(number: np.ndarray, row: np.ndarray, found: np.ndarray, k: int, slack: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pairs whose score may still reach the ``k``-th best of their query; the slices left add or take less than ``slack``."""
    order = np.lexsort((-found, number))
    last = np.searchsorted(number[order], np.arange(len(slack))) + k - 1
    full = last < np.searchsorted(number[order], np.arange(len(slack)), side="right")
    kth = np.full(len(slack), np.iinfo(np.int64).min // 2)
    kth[full] = found[order][last[full]]
    kept = found >= (kth - slack)[number]
    return number[kept], row[kept], found[kept]


def index(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of up to ``block_rows`` vectors of one width, from ``_row``, ``vec_id`` and the integers ``_values``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def made(width: int) -> pa.RecordBatch:
            ids, rows, values = zip(*held.pop(width))
            low, bits, slices = sliced(np.array(values, np.int64).reshape(len(ids), width))
            row = {"_ids": np.array(ids, np.int64).tobytes(), "_rows": np.array(rows, np.int64).tobytes(), "_low": low, "_bits": bits,
                   "_width": width, "_slices": slices}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("_ids", pa.binary()), ("_rows", pa.binary()), ("_low", pa.int64()), ("_bits", pa.int32()), ("_width", pa.int32()), ("_slices", pa.binary())]))

        for batch in batches:
            for vec_id, row, values in zip(batch["vec_id"].to_pylist(), batch["_row"].to_pylist(), batch["_values"]):
                numbers = values.values.to_numpy()
                held.setdefault(len(numbers), []).append((vec_id, row, numbers))
                if len(held[len(numbers)]) == block_rows:
                    yield made(len(numbers))
        for width in list(held):
            yield made(width)

    return vectors.select("vec_id", "_row", "_values").mapInArrow(blocks, BLOCK)


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64, block_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each row where ``is_query`` holds.

    Vectors (``vec_id``, ``embedding``) that are null, hold a null or a number
    that isn't finite, or have no id take no part. Only vectors of one width
    are compared. A repeated row is a candidate for its copies, and a repeated
    query is answered each time. Queries meet all rows block by block: groups of
    query blocks are sent to lanes of index blocks. Both grow in number with the
    root of the blocks, so what is sent grows slower than the pairs compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    # Stored with their numbers, as a second read may split and number the rows differently.
    numbered = stored(vectors.select("vec_id", "embedding", is_query.alias("_asks"), F.monotonically_increasing_id().alias("_row"))
                      .where(finite & F.col("vec_id").isNotNull()))
    rows = numbered.select("vec_id", "_row", "_asks", values.alias("_values"))
    asked = stored(index(rows.where("_asks"), block_rows))
    groups = max(1, isqrt(asked.count()))
    spread = 4 * (1 + isqrt(numbered.count() // block_rows))
    grouped = asked.withColumn("_group", F.pmod(F.hash("_rows"), F.lit(groups)))
    questions = grouped.select("_group", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_lane"),
                                *[F.col(c).alias(f"q{c}") for c in asked.columns])
    lanes = index(rows, block_rows).withColumn("_lane", F.pmod(F.hash("_rows"), F.lit(spread)))
    spread_out = lanes.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if b["_width"] != b["q_width"]:
                    continue
                ids, rows, asks, places = (np.frombuffer(b[c], np.int64) for c in ("_ids", "_rows", "q_ids", "q_rows"))
                of_query = unsliced(b["q_slices"], b["q_bits"], len(asks), b["q_width"])
                powers = 1 << np.arange(b["q_bits"])[::-1]
                queries = np.tensordot(powers, of_query.astype(np.int64), 1) + b["q_low"] if b["q_bits"] else np.full(of_query.shape[1:], b["q_low"])
                _, at, own = np.intersect1d(places, rows, return_indices=True)
                found = best(queries, (at, own), unsliced(b["_slices"], b["_bits"], len(ids), b["_width"]), b["_low"], ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (places[found[0]], asks[found[0]], ids[found[1]], found[2])],
                                                 ["_row", "query_id", "vec_id", "score"])

    hits = spread_out.join(questions, ["_group", "_lane"]).mapInArrow(search, "_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("_row").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows with the highest inner product for every twentieth vector."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
