"""Language of a text, by a linear-chain conditional random field over its words.

A word's features are its prefixes and suffixes of up to three letters, its
letter pairs and triples, and the word itself where the training sample holds
it often enough (the lexicon). Each feature has a learned weight per language,
and each pair of languages a learned transition weight. The forward-backward
pass labels every word with language probabilities, so a text that switches
between languages is told apart word by word; the text's language is the one
with the largest expected share of its words.

Training texts carry one language each. To learn transitions, the training
sequences are spliced from runs of words of texts in different languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columnar import BATCH_BYTES, REMEMBERED, by_bytes, extended, with_columns, without, word_bytes, word_codes

UNKNOWN = "und"


def features(word: str) -> list[str]:
    """Names of the features of a word of lower-case letters."""
    names = ["=" + word]
    names += ["^" + word[:n] for n in (1, 2, 3)] + [word[-n:] + "$" for n in (1, 2, 3)]
    names += [word[i:i + n] for n in (2, 3) for i in range(len(word) - n + 1)]
    return names


def letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case with only letters and white space left."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\s]+", "")


@dataclass
class LanguageModel:
    """Weights of the field: one row per feature, one column per language."""

    languages: list[str]
    index: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _held: int = field(default=0, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_known": {}, "_held": 0, "_scores": None}

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores per word of lower-case letters, and whether it has any."""
        if self._scores is None or self._held > REMEMBERED:
            self._known, self._held, self._scores = {}, 0, np.zeros((0, len(self.languages)), np.float32)
        new = [w for w in words if w not in self._known]
        if new:
            self._held += word_bytes(new)
            rows, ends, size = [], [], len(self._known)
            for w in new:
                self._known[w] = size
                size += 1
                rows += [i for f in features(w) if (i := self.index.get(f)) is not None] if w else [-1]
                ends.append(len(rows))
            self._scores = np.concatenate([self._scores, self._summed(np.array(rows, np.int64), np.array(ends))])
        scores = self._scores[[self._known[w] for w in words]]
        return np.nan_to_num(scores), ~np.isnan(scores[:, 0]) if len(words) else np.zeros(0, bool)

    def _summed(self, rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word the sum of its features' weights; not a number for words without letters."""
        table = np.vstack([self.weights, np.full(len(self.languages), np.nan)])
        total = np.vstack([np.zeros(len(self.languages)), np.zeros((len(ends), len(self.languages)))])
        lengths = np.diff(ends, prepend=0)
        some = lengths > 0
        if some.any():
            total[1:][some] = np.add.reduceat(table[rows], (ends - lengths)[some], axis=0)
        return total[1:].astype(np.float32)

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        starts, codes, words = word_codes(letters(texts))
        scores, lettered = self.word_scores(words)
        used = lettered[codes] if len(codes) else np.zeros(0, bool)
        before = np.concatenate([[0], np.cumsum(used)])
        starts = before[starts]
        lengths = np.diff(starts)
        emit = np.ascontiguousarray(np.exp(scores - scores.max(1, keepdims=True, initial=-1e30)).T)
        emit = np.maximum(emit, 1e-15)
        shares = posterior_sums(codes[used], emit, starts[:-1], lengths, np.exp(self.transitions), np.exp(self.start))
        shares = shares / np.maximum(lengths, 1)[:, None]
        best = shares.argmax(1) if len(shares) else np.zeros(0, int)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, lengths)]
        return names, np.clip(np.where(lengths > 0, shares.max(1, initial=0), 0.0), 0, 1).astype(float)


def posterior_sums(codes: np.ndarray, emit: np.ndarray, starts: np.ndarray, lengths: np.ndarray, move: np.ndarray,
                   start: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once: each one's summed label probabilities.

    ``codes`` holds the words of all sequences in a row, ``emit`` a column of
    label factors per kind of word. Words are laid out step by step, sequences
    in order of falling length, so the ones still running are always the first.
    """
    size, steps = len(start), int(lengths.max(initial=0))
    sums = np.zeros((size, len(lengths)))
    order = np.argsort(-lengths, kind="stable")
    rank = np.argsort(order)
    running = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    at = np.concatenate([[0], np.cumsum(running)])
    step = np.arange(len(codes)) - np.repeat(starts, lengths)
    laid = np.empty_like(codes)
    laid[at[step] + np.repeat(rank, lengths)] = codes
    factors = emit[:, laid]
    forward = np.empty_like(factors)
    move = move.astype(emit.dtype)
    state = np.repeat(start.astype(emit.dtype)[:, None], len(lengths), 1)
    for t in range(steps):
        n, here = running[t], slice(at[t], at[t + 1])
        state = factors[:, here] * (move.T @ state[:, :n] if t else state[:, :n])
        state /= state.sum(0)
        forward[:, here] = state
    back = np.ones((size, len(lengths)), emit.dtype)
    for t in range(steps - 1, -1, -1):
        n, here = running[t], slice(at[t], at[t + 1])
        both = forward[:, here] * back[:, :n]
        both /= both.sum(0)
        sums[:, :n] += both
        after = move @ (factors[:, here] * back[:, :n])
        after /= after.sum(0)
        back[:, :n] = after
    return sums.T[rank]


def spliced(samples: dict[str, list[list[str]]], length: int, run: int, seed: int) -> tuple[list[list[str]], np.ndarray]:
    """Sequences of ``length`` words made of runs of about ``run`` words in random languages, and their labels."""
    rng = np.random.default_rng(seed)
    names = sorted(samples)
    pools = [[w for text in samples[n] for w in text] for n in names]
    used = [0] * len(names)
    words, labels = [], []
    while any(u < len(p) for u, p in zip(used, pools)):
        k = int(rng.choice([i for i, (u, p) in enumerate(zip(used, pools)) if u < len(p)]))
        taken = pools[k][used[k]:used[k] + 1 + int(rng.exponential(run))]
        used[k] += len(taken)
        words += taken
        labels += [k] * len(taken)
    whole = max(1, len(words) // length) * length
    short = max(0, whole - len(words))
    words, labels = (words + words[:1] * short)[:whole], (labels + labels[:1] * short)[:whole]
    return [words[i:i + length] for i in range(0, whole, length)], np.array(labels).reshape(-1, length)


def fit(samples: dict[str, list[list[str]]], min_count: int = 3, rounds: int = 40, length: int = 100, run: int = 40,
        rate: float = 0.1, ridge: float = 1e-6, seed: int = 7) -> LanguageModel:
    """Learn the field from words (lower-case letters) of texts per language, by gradient ascent on its likelihood."""
    languages = sorted(samples)
    size = len(languages)
    sequences, gold = spliced(samples, length, run, seed)
    kinds = {w: i for i, w in enumerate(sorted({w for s in sequences for w in s}))}
    codes = np.array([[kinds[w] for w in s] for s in sequences])
    held = [features(w) for w in kinds]
    often = np.bincount(codes.ravel(), minlength=len(kinds))
    count: Counter = Counter()
    for names, n in zip(held, often):
        for f in names:
            count[f] += int(n)
    index = {f: i for i, f in enumerate(sorted(f for f, n in count.items() if n >= min_count))}
    rows = [[index[f] for f in names if f in index] for names in held]
    of_word = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.array([i for r in rows for i in r], dtype=np.int64)
    shapes = [(len(index), size), (size, size), (size,)]
    theta = [np.zeros(s) for s in shapes]
    mean, spread = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    truth = np.eye(size)[gold]
    starts, lengths = np.arange(len(gold)) * length, np.full(len(gold), length)
    for k in range(1, rounds + 1):
        weights, moves, start = theta
        scores = np.stack([np.bincount(of_word, weights[flat, j], len(kinds)) for j in range(size)], 1)
        emit = np.exp(scores - scores.max(1, keepdims=True))[codes]
        marginal, pairs = expected(emit, np.exp(moves), np.exp(start))
        miss = (truth - marginal).reshape(-1, size)
        by_word = np.stack([np.bincount(codes.ravel(), miss[:, j], len(kinds)) for j in range(size)], 1)
        slopes = [
            np.stack([np.bincount(flat, by_word[of_word, j], len(index)) for j in range(size)], 1),
            np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - pairs,
            (truth[:, 0] - marginal[:, 0]).sum(0),
        ]
        for i, slope in enumerate(slopes):
            slope = slope / codes.size - ridge * theta[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
            theta[i] += rate * (mean[i] / (1 - 0.9 ** k)) / (np.sqrt(spread[i] / (1 - 0.99 ** k)) + 1e-9)
    return LanguageModel(languages, index, theta[0], theta[1], theta[2])


def expected(emit: np.ndarray, move: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and summed probabilities of neighbouring label pairs."""
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    pairs = np.zeros_like(move)
    for t in range(emit.shape[1]):
        ahead[:, t] = emit[:, t] * (np.einsum("ni,ij->nj", ahead[:, t - 1], move) if t else start)
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    for t in range(emit.shape[1] - 2, -1, -1):
        after = emit[:, t + 1] * behind[:, t + 1]
        behind[:, t] = np.einsum("nj,ij->ni", after, move)
        joint = np.einsum("ni,ij,nj->nij", ahead[:, t], move, after)
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        behind[:, t] /= behind[:, t].sum(1, keepdims=True)
    marginal = ahead * behind
    return marginal / marginal.sum(2, keepdims=True), pairs


def held_out(doc_id) -> F.Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, texts: int = 300, words: int = 100) -> LanguageModel | None:
    """A model from the labelled documents that are not held out; None if there are none.

    Per language about ``texts`` documents, drawn by a hash of their id, give up
    to ``words`` consecutive words each, from a place drawn by the same hash.
    Of rows with one id one counts. This bounds what the driver holds.
    Everything else about a prediction covers whole texts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
                       & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(1_000_000 * min(1.0, texts / n))).otherwise(share)
    parts = F.split("text", r"\s+")
    begin = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size(parts) - words))
    drawn = F.array_join(F.slice(parts, begin.cast("int"), words), " ").alias("words")
    rows = sorted(known.where(draw < share).select("doc_id", "lang", drawn).groupBy("doc_id").agg(
        F.min(F.struct("lang", "words")).alias("_first")).select("_first.*").collect())
    samples: dict[str, list[list[str]]] = {}
    for row, text in zip(rows, letters(pa.array([r["words"] for r in rows], pa.string())).to_pylist()):
        if text.strip():
            samples.setdefault(row["lang"], []).append(text.split())
    return fit(samples) if samples else None


def predict(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all, if None) with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``und`` with score 0 for a null text, one without a letter, or without a
    model. Columns of ``docs`` named as the new ones are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    keep = docs.columns if keep is None else keep
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts of a batch are labelled side by side, so large batches share the steps of their longest texts.
        for batch in by_bytes(batches, "text", 4 * BATCH_BYTES):
            names, scores = model.label(batch["text"])
            yield with_columns(batch, keep, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    read = docs.select(*dict.fromkeys([*keep, "text"]))
    return read.mapInArrow(label, extended(docs.select(*keep).schema, "lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict(docs, learn(docs), keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
