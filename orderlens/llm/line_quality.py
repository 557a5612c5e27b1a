"""Quality of a text, by a linear-chain conditional random field over its lines.

Every line with a word is measured (capitals, symbols, digits, repeated words,
length), and the measures of the lines before and after it count as well. The
field labels lines good or bad: each level of a measure has a learned weight,
and so has each pair of neighbouring labels. The forward-backward pass gives
every line a chance of being good. Their mean, weighted by the lines' lengths,
is turned into the document's score by a logistic curve.

Labels mark whole documents, so a training document hands its label to each of
its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columnar import by_bytes, extended, with_columns, without, word_codes

#: Upper ends of the levels of each measure of a line; the last level has none.
LEVELS = {
    "capitals per character": (0.02, 0.05, 0.1, 0.2, 0.4),
    "symbols per word": (0.01, 0.05, 0.15, 0.3, 0.6, 0.9),
    "digits per character": (0.02, 0.1, 0.3),
    "distinct words per word": (0.2, 0.4, 0.6, 0.8),
    "words like the one before, per word": (0.05, 0.2, 0.4),
    "words": (1.5, 3.5, 7.5, 15.5, 50.5),
}
#: A level more for a neighbour that isn't there.
SIZES = [len(ends) + 2 for ends in LEVELS.values()]
#: Where the weights of each measure begin, for a line itself, the one before it and the one after.
PLACES = np.cumsum([0] + SIZES * 3)
SYMBOL = r"[^\pL\pM\pN\s.,;:'\"()?-]"


def measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of lines with a word in each text, and of each such line the levels of its measures and its length."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pc.utf8_trim_whitespace(lists.flatten())
    size = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    some = size > 0
    before = np.concatenate([[0], np.cumsum(some)])
    counts = np.diff(before[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
    lines, size = lines.filter(pa.array(some)), size[some].astype(float)
    if not len(lines):
        return counts, np.zeros((0, len(LEVELS)), int), size
    starts, codes, words = word_codes(lines)
    number = np.diff(starts)
    line = np.repeat(np.arange(len(lines)), number)
    distinct = np.bincount(np.unique(line * len(words) + codes) // len(words), minlength=len(lines))
    again = np.bincount(line[1:][(codes[1:] == codes[:-1]) & (line[1:] == line[:-1])], minlength=len(lines))
    capitals, symbols, digits = (
        pc.count_substring_regex(lines, p).to_numpy(zero_copy_only=False) for p in (r"\p{Lu}", SYMBOL, r"\pN"))
    values = [capitals / size, symbols / number, digits / size, distinct / number, again / number, number]
    levels = [np.searchsorted(ends, v) for ends, v in zip(LEVELS.values(), values)]
    return counts, np.stack(levels, 1), size


def active(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Numbers of the weights that count for each line: its own levels and those of its neighbours in the text."""
    none = np.array(SIZES) - 1
    ends = np.cumsum(counts)
    before, after = np.roll(levels, 1, 0), np.roll(levels, -1, 0)
    some = counts > 0
    before[(ends - counts)[some]] = none
    after[ends[some] - 1] = none
    return np.hstack([levels, before, after]) + PLACES[:-1]


def chances(odds: np.ndarray, counts: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once: each line's chance of being good, and summed chances of label pairs.

    ``odds`` are the log-odds of the lines by themselves, text after text, and
    ``move`` holds factors of pairs of labels (bad, good). Lines are laid out
    step by step, texts in order of falling length, so that those still
    running are always the first.
    """
    order = np.argsort(-counts, kind="stable")
    rank = np.argsort(order)
    steps = int(counts.max(initial=0))
    running = np.searchsorted(-counts[order], -np.arange(steps), side="left")
    at = np.concatenate([[0], np.cumsum(running)])
    step = np.arange(len(odds)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = at[step] + np.repeat(rank, counts)
    good = np.empty(len(odds))
    good[place] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    factors = np.stack([1 - good, good])
    ahead, pairs = np.empty_like(factors), np.zeros((2, 2))
    for t in range(steps):
        here = slice(at[t], at[t + 1])
        state = factors[:, here]
        if t:
            last = ahead[:, at[t - 1]:at[t - 1] + running[t]]
            state = state * np.stack([move[0, y] * last[0] + move[1, y] * last[1] for y in (0, 1)])
        ahead[:, here] = state / state.sum(0)
    both, back = np.empty_like(factors), np.ones((2, len(counts)))
    for t in range(steps - 1, -1, -1):
        n, here = running[t], slice(at[t], at[t + 1])
        joint = ahead[:, here] * back[:, :n]
        both[:, here] = joint / joint.sum(0)
        after = factors[:, here] * back[:, :n]
        if t:
            joint = ahead[:, None, at[t - 1]:at[t - 1] + n] * move[:, :, None] * after
            pairs += (joint / joint.sum((0, 1))).sum(2)
        after = np.stack([move[y, 0] * after[0] + move[y, 1] * after[1] for y in (0, 1)])
        back[:, :n] = after / after.sum(0)
    return both[1][place], pairs


@dataclass
class QualityModel:
    """Weights of the field, and the curve from a text's mean chance to its score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def means(self, counts: np.ndarray, levels: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Each text's mean chance of its lines to be good, weighted by their lengths; 0 for a text without words."""
        good, _ = chances(self.weights[active(levels, counts)].sum(1), counts, np.exp(self.moves))
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(text, size, len(counts))
        return np.bincount(text, size * good, len(counts)) / np.maximum(total, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        counts, levels, size = measured(texts)
        score = 1 / (1 + np.exp(-np.clip(self.slope * self.means(counts, levels, size) + self.shift, -30, 30)))
        return np.where(counts > 0, score, 0.0)


def adam(theta: list[np.ndarray], slopes, rounds: int, rate: float) -> list[np.ndarray]:
    """``theta`` after ``rounds`` steps uphill along ``slopes(theta)``, each parameter at its own pace."""
    mean, spread = [np.zeros_like(x) for x in theta], [np.zeros_like(x) for x in theta]
    for k in range(1, rounds + 1):
        for i, slope in enumerate(slopes(theta)):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
            theta[i] = theta[i] + rate * mean[i] / (1 - 0.9 ** k) / (np.sqrt(spread[i] / (1 - 0.99 ** k)) + 1e-9)
    return theta


def fit(counts: np.ndarray, levels: np.ndarray, size: np.ndarray, quality: np.ndarray, rounds: int = 150,
        ridge: float = 1e-4) -> QualityModel:
    """Learn from texts with ``counts`` lines each, the lines' ``levels`` and ``size``, and the texts' ``quality`` (0 or 1)."""
    label = np.repeat(quality, counts)
    used = active(levels, counts)
    inner = np.ones(len(label), bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    held = np.bincount(2 * label[inner] + label[inner], minlength=4).reshape(2, 2)

    def uphill(theta: list[np.ndarray]) -> list[np.ndarray]:
        weights, moves = theta
        good, pairs = chances(weights[used].sum(1), counts, np.exp(moves))
        by_weight = np.bincount(used.ravel(), np.repeat(label - good, used.shape[1]), len(weights))
        return [by_weight / len(label) - ridge * weights, (held - pairs) / len(label) - ridge * moves]

    model = QualityModel(*adam([np.zeros(PLACES[-1]), np.zeros((2, 2))], uphill, rounds, 0.1))
    mean = model.means(counts, levels, size)

    def better(theta: list[np.ndarray]) -> list[np.ndarray]:
        miss = quality - 1 / (1 + np.exp(-np.clip(theta[0] * mean + theta[1], -30, 30)))
        return [(miss * mean).mean() - ridge * theta[0], miss.mean() - ridge * theta[1]]

    model.slope, model.shift = map(float, adam([np.zeros(()), np.zeros(())], better, 1000, 0.1))
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, texts: int = 1000, lines: int = 200) -> QualityModel | None:
    """A model from documents whose ``quality`` is in ``labels`` and that aren't held out; None unless there are both kinds.

    Of each kind about ``texts`` documents, drawn by a hash of their id, give up
    to ``lines`` lines in a row, measured where they are stored: this bounds
    what the driver holds. An id's labels are averaged, and of its rows one
    counts.
    """
    marks = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy(
        F.col("doc_id").alias("_doc")).agg((F.avg("quality") >= 0.5).cast("int").alias("_quality"))
    found = dict(marks.groupBy("_quality").count().collect())
    if len(found) < 2:
        return None
    draw = F.pmod(F.xxhash64("_doc", F.lit("quality")), F.lit(1_000_000))
    share = F.when(F.col("_quality") == 1, F.lit(1e6 * texts / found[1])).otherwise(F.lit(1e6 * texts / found[0]))
    drawn = docs.select("doc_id", "text").join(F.broadcast(marks.where(draw < share)), F.col("doc_id") == F.col("_doc"))

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            counts, levels, size = measured(batch["text"])
            rows = np.hstack([levels, size[:, None]])
            begins = np.cumsum(counts) - counts
            first = begins + batch["_doc"].to_numpy() % np.maximum(1, counts - lines + 1)
            taken = [rows[a:min(a + lines, b + n)].ravel() for a, b, n in zip(first, begins, counts)]
            yield with_columns(batch, ["_doc", "_quality"], {"_lines": pa.array(taken, pa.list_(pa.float64()))})

    sample = drawn.select("_doc", "_quality", "text").mapInArrow(measures, "_doc long, _quality int, _lines array<double>")
    rows = sorted(sample.groupBy("_doc").agg(F.min(F.struct("_quality", "_lines")).alias("_row")).select("_doc", "_row.*").collect())
    rows = [r for r in rows if r["_lines"]]
    if len({r["_quality"] for r in rows}) < 2:
        return None
    held = [np.array(r["_lines"]).reshape(-1, len(LEVELS) + 1) for r in rows]
    every = np.concatenate(held)
    return fit(np.array([len(h) for h in held]), every[:, :-1].astype(int), every[:, -1], np.array([r["_quality"] for r in rows]))


def rate(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None, least: float = 0.3) -> DataFrame:
    """Columns ``keep`` (all, if None) with ``score`` of the whole ``text`` and ``predicted``, 1 from a score of ``least``.

    A null text and one without a word score 0; without a model every text
    scores 0.5. Repeated rows are scored each for itself. Columns of ``docs``
    named as the new ones are replaced.
    """
    docs = without(docs, "score", "predicted")
    keep = docs.columns if keep is None else keep

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield with_columns(batch, keep, {"score": pa.array(model.score(batch["text"]))})

    if model is None:
        found = docs.select(*keep, F.lit(0.5).alias("score"))
    else:
        read = docs.select(*dict.fromkeys([*keep, "text"]))
        found = read.mapInArrow(scored, extended(docs.select(*keep).schema, "score double"))
    return found.withColumn("predicted", (F.col("score") >= least).cast("int"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return rate(docs, model, keep=["doc_id"]).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
