"""Packing token sequences of documents into training sequences of equal length.

Documents are cut into full-length pieces and a rest. Which rests share a
sequence is a cutting-stock problem: a linear program over patterns (how many
pieces of each length class one sequence holds), whose columns are generated
by a knapsack that prices length classes with the program's dual values. Only
the histogram of length classes reaches the driver. The rounded patterns are
then handed out: pieces are ranked within their length class, and a pattern
takes a range of ranks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .columnar import REMEMBERED, by_bytes, stored, word_bytes, word_codes

END_ID = 1
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def spaced(texts: pa.Array) -> pa.Array:
    """Texts with the same ids but fewer distinct words: line ends and the ends of words become spaces."""
    lower = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
    return pc.replace_substring_regex(lower, r"(\pL)([!-/:-@\[-`{-~])", r"\1 \2")


class WordIds:
    """Ids of words of a tokenizer that ignores case, white space and what letters stand before punctuation."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cuts = f"({'|'.join(map(re.escape, self.special))})" if self.special else None

    def remember(self, words: list[str]) -> None:
        """Learn the ids of ``words``, which hold no space, as bytes."""
        plain = self.tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
        if len(plain) != len(words):
            plain = [self.tokenizer.normalizer.normalize_str(w) for w in words]
        split, model = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model
        for word, text in zip(words, plain):
            parts = [text] if text.isascii() and text.isalpha() else [p for p, _ in split(text)]
            self.known[word] = array("I", [t.id for part in parts for t in model.tokenize(part)]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids begin (and the last one's end), and all ids in a row.

        Texts are cut at the tokenizer's special tokens, which have ids of their own.
        """
        if not self.cuts or not pc.any(pc.match_substring_regex(texts, self.cuts)).as_py():
            return self.plain(texts)
        parts = [re.split(self.cuts, t or "") for t in texts.to_pylist()]
        every = [p for t in parts for p in t]
        special = np.array([self.special.get(p, -1) for p in every])
        at = np.flatnonzero(special >= 0)
        bounds, ids = self.plain(pa.array(["" if s >= 0 else p for s, p in zip(special.tolist(), every)], pa.string()))
        ids = np.insert(ids, bounds[at], special[at].astype(ids.dtype))
        bounds = bounds + np.concatenate([[0], np.cumsum(special >= 0)])
        return bounds[np.cumsum([0, *map(len, parts)])], ids

    def plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without special tokens."""
        starts, codes, words = word_codes(spaced(texts), lambda x: pc.split_pattern(x, " "))
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        if new := [w for w in words if w not in self.known]:
            self.remember(new)
            self.held += word_bytes(new)
        ids = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = np.frombuffer(b"".join(ids), np.uint32)
        lengths = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        return ends[starts], table[np.arange(ends[-1]) + np.repeat(shift, lengths)]


def cut(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Each document's ids and its end mark, cut into pieces of ``capacity`` ids and a rest.

    A null or empty text is its end mark alone. Repeated rows are documents of their own.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        mark = np.array([END_ID], "<u4").tobytes()
        for batch in by_bytes(batches, "text"):
            bounds, ids = words.encode(batch["text"])
            ids = ids.astype("<u4")
            rows = []
            for doc, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                total = end - begin + 1
                for start in range(0, total, capacity):
                    size = min(capacity, total - start)
                    crc = zlib.crc32(ids[begin + start:min(end, begin + start + size)].tobytes())
                    rows.append((doc, start, size, zlib.crc32(mark, crc) if start + size == total else crc, total))
            doc, *others = (np.array(c, np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), *map(pa.array, others)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def knapsack(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items of sizes 1, 2, ... that fits, by dynamic programming: its value and counts."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        gains = values[:room] + best[room - 1::-1][:room]
        k = int(gains.argmax())
        best[room], last[room] = (gains[k], k + 1) if gains[k] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(len(values), int), capacity
    while room:
        counts[last[room] - 1] += last[room] > 0
        room -= last[room] or 1
    return float(best[capacity]), counts


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A matrix product without the linear algebra library, whose threads can hang beside a started JVM."""
    return np.einsum("ij,jk->ik", a, b)


def patterns(demand: np.ndarray, gap: float = 3e-3, most: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are held.

    ``demand[i]`` pieces have size ``i + 1``, the capacity is ``len(demand)``.
    Columns are added until the program is within ``gap``, or one sequence, of
    its lower bound, the value of the demand at prices that no pattern exceeds.
    Prices are first held near the best so far, which keeps them from swinging.
    Demands are raised by a little, each differently, so that no step stays in
    place.
    What is left by rounding down is packed largest first.
    """
    capacity = len(demand)
    rows = np.flatnonzero(demand)
    if not len(rows):
        return []
    fits = capacity // (rows + 1)
    columns = np.diag(fits).astype(float)
    inverse = np.diag(1.0 / fits)
    asked = demand[rows] + np.random.default_rng(0).uniform(0.01, 0.1, len(rows))
    used, bound, steady = inverse @ asked, 0.0, inverse.sum(0)
    for k in range(1, most):
        prices = inverse.sum(0)
        for tried in (0.8 * steady + 0.2 * prices, prices):
            values = np.zeros(capacity)
            values[rows] = np.maximum(tried, 0)
            worth, counts = knapsack(values, capacity)
            column = counts[rows].astype(float)
            if values[rows] @ asked > bound * worth:
                bound, steady = values[rows] @ asked / worth, values[rows] / worth
            if prices @ column > 1 + 1e-9:
                break
        else:
            break
        if used.sum() <= max((1 + gap) * bound, bound + 1):
            break
        change = np.einsum("ij,j->i", inverse, column)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = column
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        if k % 500:
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
        else:
            inverse = 2 * inverse - product(product(inverse, columns), inverse)
            used = np.maximum(np.einsum("ij,j->i", inverse, asked), 0)
    left = demand[rows].astype(np.int64)
    found = []
    for column, times in zip(columns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        inside = column > 0
        times = min(int(times), int((left[inside] // column[inside]).min()))
        if times > 0:
            left -= times * column
            found.append((column, times))
    while left.any():
        room, column = capacity, np.zeros_like(left)
        for i in range(len(rows) - 1, -1, -1):
            column[i] = min(left[i], room // (rows[i] + 1))
            room -= column[i] * (rows[i] + 1)
        inside = column > 0
        times = int((left[inside] // column[inside]).min())
        left -= times * column
        found.append((column, times))
    return [(np.bincount(rows, column, capacity).astype(np.int64), times) for column, times in found]


def pack(pieces: DataFrame, capacity: int = 2048, classes: int = 256, salts: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in it, in sequences of at most ``capacity``.

    A piece of full length is a sequence by itself. The lengths of the others
    count as rounded up to ``classes`` sizes. Pieces are ranked within
    a class in ``salts`` independent groups, whose counts are then added up, so
    that a length shared by very many documents doesn't meet in one task.
    """
    unit = -(-capacity // classes)
    spark = pieces.sparkSession
    every = stored(pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
                   .withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), salts)))
    salted = every.where(F.col("length") < capacity)
    counts = salted.groupBy("_class", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    demand = np.zeros(-(-capacity // unit), np.int64)
    for r in counts.groupBy("_class").agg(F.sum("_n").alias("n")).collect():
        demand[r["_class"] - 1] = r["n"]
    ranges, sequence, taken = [], 0, np.zeros_like(demand)
    for column, times in patterns(demand):
        for i in np.flatnonzero(column).tolist():
            ranges.append((i + 1, int(taken[i]), int(taken[i] + times * column[i]), int(column[i]), sequence))
        taken += times * column
        sequence += times
    plan = spark.createDataFrame(ranges, "_class int, _from long, _to long, _each long, _first long")
    within = Window.partitionBy("_class", "_salt").orderBy("doc_id", "start", "ids_crc32")
    before = Window.partitionBy("_class").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_class", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (salted.withColumn("_row", F.row_number().over(within) - 1).join(offsets, ["_class", "_salt"])
              .withColumn("_rank", F.col("_before") + F.col("_row")))
    placed = ranked.join(F.broadcast(plan), "_class").where("_rank >= _from AND _rank < _to").withColumn(
        "sequence_id", F.expr("_first + (_rank - _from) DIV _each"))
    ahead = (Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    shared = placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
    return shared.union(every.where(F.col("length") >= capacity).select(
        *pieces.columns, F.monotonically_increasing_id() + sequence, F.lit(0).cast("long")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their places; the tokenizer's path defaults to one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut(docs, path, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
