"""Whitening of embedding vectors: their strongest components, scaled to equal variance.

The components are eigenvectors of the vectors' covariance matrix, which is
never formed. A small block of directions is improved instead: a Chebyshev
polynomial of the covariance damps what belongs to the weaker part of the
spectrum, the block is made orthonormal, and the Rayleigh-Ritz step turns it
towards the eigenvectors. Each multiplication by the covariance is one
distributed pass over the centred vectors. Rounds end when the residuals show
that the eigenvectors are as exact as double precision allows.

Vectors are compared as integers (a fixed number of steps per unit), so equal
ones count once and sums over any number of them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columnar import stored

#: Added to every integer component.
SHIFT = 1_000_000
#: Vectors in one block of the stored fit list, and partitions whose sums the driver adds up itself.
BLOCK_ROWS, DIRECT = 20_000, 64


def integers(embedding: Column, scale: int = 64) -> Column:
    """The components in steps of one ``scale``-th, as longs."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("long") + SHIFT)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(vectors: DataFrame, parts: int) -> DataFrame:
    """The distinct ``_x`` of ``vectors``, stored as matrices of up to ``BLOCK_ROWS`` rows."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch["_x"].slice(start, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([rows.tobytes()], pa.binary())], ["_rows", "_block"])

    return stored(vectors.select("_x").distinct().coalesce(parts).mapInArrow(blocks, "_rows long, _block binary"))


def summed(blocks: DataFrame, each: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """The sum of ``each`` over all blocks. Every partition sends one array, and beyond ``DIRECT`` of them tasks add them up first."""

    def added(batches: Iterator[pa.RecordBatch], make: Callable[[pa.RecordBatch, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(batch.num_rows):
                part = make(batch, i)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["_sum"])

    def block(batch: pa.RecordBatch, i: int) -> np.ndarray:
        return each(np.frombuffer(batch["_block"][i].as_py(), np.int64).reshape(batch["_rows"][i].as_py(), -1))

    sums = blocks.mapInArrow(lambda b: added(b, block), "_sum binary")
    parts = blocks.rdd.getNumPartitions()
    if parts > DIRECT:
        sums = sums.repartition(max(DIRECT, parts // 1000)).mapInArrow(
            lambda b: added(b, lambda batch, i: np.frombuffer(batch["_sum"][i].as_py(), kind)), "_sum binary")
    found = [np.frombuffer(r["_sum"], kind) for r in sums.collect()]
    return sum(found[1:], found[0]) if found else None


def orthonormal(block: np.ndarray) -> np.ndarray:
    """The Q of a QR decomposition: each column less its part along the earlier ones, taken off twice, at unit length.

    A column without a part of its own gives way to a random one.
    """
    rng, found = np.random.default_rng(1), np.zeros((block.shape[0], 0))
    for column in block.T:
        size = np.sqrt((column ** 2).sum())
        while True:
            for _ in range(2):
                column = column - (found * (found * column[:, None]).sum(0)).sum(1)
            left = np.sqrt((column ** 2).sum())
            if left > 1e-13 * size and left > 0:
                break
            column, size = rng.standard_normal(len(column)), 1.0
        column = column / left
        found = np.hstack([found, (column - (found * (found * column[:, None]).sum(0)).sum(1))[:, None]])
    return found


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A matrix product without the linear algebra library, whose threads can hang beside a started JVM."""
    return np.einsum("ij,jk->ik", a, b)


def filtered(times: Callable, block: np.ndarray, image: np.ndarray, cut: float, top: float, degree: int) -> np.ndarray:
    """``block`` under a Chebyshev polynomial of the covariance that stays small from 0 to ``cut`` and is one at ``top``.

    ``times`` multiplies by the covariance; ``image`` is that product for ``block``.
    """
    half = cut / 2
    first = step = half / (top - half)
    before, now = block, (image - half * block) * (first / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - step)
        before, now = now, 2 * after / half * (times(now) - half * now) - step * after * before
        step = after
    return now


def eigenvectors(times: Callable, width: int, k: int, degree: int = 8, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the matrix that ``times`` multiplies by, falling, and their unit vectors.

    Ends once no residual is above the rounding of a pass, or once they stop
    shrinking below a ten-billionth of the largest eigenvalue.
    """
    size = min(width, max(2 * k, k + 8))
    block = orthonormal(np.random.default_rng(0).standard_normal((width, size)))
    worst = np.inf
    for _ in range(rounds):
        image = times(block)
        values, turn = np.linalg.eigh(product(block.T, image) / 2 + product(image.T, block) / 2)
        turn = turn[:, ::-1]
        values, block, image = values[::-1], product(block, turn), product(image, turn)
        top = max(values[0], 0.0)
        before, worst = worst, np.sqrt(((image - block * values) ** 2).sum(0))[:k].max()
        if worst <= 1e-15 * top or size == width or worst <= 1e-10 * top and worst > before / 2:
            return values[:k], orthonormal(block[:, :k])
        block = orthonormal(filtered(times, block, image, max(values[-1], 1e-12 * top), top, degree))
    raise ArithmeticError(f"components still off by {worst / top:.0e} after {rounds} rounds")


@dataclass
class Whitening:
    """What the fit list gives: its size and sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less its mean. Whole parts are taken off as integers, so nothing is lost to rounding."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The exact sum of (n * x - sums) ** 2 of each row; null where it doesn't fit a long."""
        off = self.n * x - self.sums
        fits = (off.astype(float) ** 2).sum(1) < 9.2e18
        return pa.array((np.where(fits[:, None], off, 0) ** 2).sum(1), pa.int64(), mask=~fits)


def fit(vectors: DataFrame, k: int = 16) -> Whitening | None:
    """The whitening of the distinct ``_x`` in ``vectors`` (lists of longs of one length); None if there are none.

    Components without variance are left out.
    """
    blocks = packed(vectors, 1 + vectors.count() // BLOCK_ROWS)
    totals = summed(blocks, lambda x: np.append(x.sum(0), len(x)), np.int64)
    if totals is None:
        return None
    found = Whitening(int(totals[-1]), totals[:-1], *[np.zeros(0)] * 3, 0.0)
    width = len(found.sums)

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            return (centred.T @ (centred @ block)).ravel()

        return summed(blocks, part, np.float64).reshape(block.shape) / found.n

    trace = summed(blocks, lambda x: np.array([(found.centred(x) ** 2).sum()]), np.float64)[0] / found.n
    if trace > 0:
        values, directions = eigenvectors(times, width, min(k, width))
        some = values > 1e-12 * trace
        found.values, found.vectors = values[some], directions[:, some]
        scaled = found.vectors / np.sqrt(found.values)
        found.identity_error = float(np.abs(product(scaled.T, times(scaled)) - np.eye(some.sum())).max())
        found.explained = found.values / trace
    return found


def whitened(vectors: DataFrame, k: int = 16, scale: int = 64, key: str = "vec_id") -> DataFrame:
    """A row per vector and component: ``key``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors that are null or empty, or hold a null or a number that isn't
    finite, have no rows. If lengths differ, only those of the most frequent
    length take part (of equally frequent ones the longest). Repeated vectors
    count once in the fit and each has its own rows. Vectors that are all equal
    have no components, so nothing comes back.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.select(F.col(key), "embedding").where(finite & (F.size("embedding") > 0))
    widths = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    rows = whole.where(F.size("embedding") == (widths[0]["width"] if widths else 0)).select(
        F.col(key), integers(F.col("embedding"), scale).alias("_x"))
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, k) if widths else None
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(model.values)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x, rows = matrix(part["_x"]), np.repeat(np.arange(part.num_rows), many)
                values = model.centred(x) @ model.vectors / np.sqrt(model.values)
                yield pa.RecordBatch.from_arrays(
                    [part[key].take(pa.array(rows)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), part.num_rows)),
                     pa.array(np.full(len(rows), model.n)), model.deviation(x).take(pa.array(rows)), pa.array(values.ravel()),
                     pa.array(np.tile(model.explained, part.num_rows)), pa.array(np.full(len(rows), model.identity_error))],
                    [c.split()[0] for c in schema.split(", ")])

    return rows.select(F.col(key).cast("long"), "_x").mapInArrow(projected, schema)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every vector, whitened."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
