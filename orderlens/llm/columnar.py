"""Helpers shared by the operators of this package: Arrow batches, words, stored steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.store import checkpoint_base

BATCH_BYTES = 2 << 20
#: Bytes of words that a task remembers; beyond that its memory starts anew, which changes no result.
REMEMBERED = 24 << 20


def word_bytes(words: list[str]) -> int:
    """About what ``words`` take as keys of a dictionary."""
    return sum(map(len, words)) + 150 * len(words)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder: computed once, safe from lost executors."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def file_row() -> Column:
    """The place of a row read from a Parquet file: its file and number in it, the same however Spark splits the files."""
    return F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add (names compare ignoring case)."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def extended(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the columns of the DDL string ``more``."""
    return StructType(schema.fields + StructType.fromDDL(more).fields)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``: one long text may exceed it alone.

    After the last one, memory that Arrow holds for reuse is given back, as the worker may serve other tasks next.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def with_columns(batch: pa.RecordBatch, keep: list[str], more: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch[c] for c in keep] + list(more.values()), keep + list(more))


def word_codes(texts: pa.Array, split=pc.utf8_split_whitespace) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where each text's words begin (and the last one's end), each word's number, and the distinct words."""
    lists = split(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return starts.astype(np.int64), words.indices.to_numpy(zero_copy_only=False), words.dictionary.to_pylist()
