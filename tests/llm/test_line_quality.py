"""Quality scores by lines: the field against all its paths, held-out accuracy, odd rows.

All texts are made up for these tests.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import line_quality

DOCS = "doc_id long, text string, score string, _quality int"


def text(rng, good):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
    lines = [" ".join(words[i:i + 12]) for i in range(0, len(words), 12)]
    if not good:
        spoiled = rng.choice([lambda x: x.upper() + "!!", lambda x: x.replace(" ", " | "), lambda x: " ".join(x.split()[:1] * 12)])
        lines = lines[:1] + [spoiled(x) for x in lines[1:]]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def marked(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 3 > 0), "x", 1) for i in range(400)]
    odd = [(1000, None, "x", 1), (1001, "", "x", 1), (1002, " \n \t\n", "x", 1), (None, rows[1][1], "x", 1), (1003, "word " * 40000, "x", 1),
           (1004, "a\n" * 20000, "x", 1), rows[1], rows[1]]
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(7, None), (None, 1), (8, 1), (5000, 0)]
    return (spark.createDataFrame(rows + odd, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int"))


def test_chances_equal_all_paths():
    rng = np.random.default_rng(0)
    odds, counts, move = rng.normal(size=6), np.array([4, 0, 2]), rng.random((2, 2)) + 0.1
    found, pairs = line_quality.chances(odds, counts, move)
    want_pairs = np.zeros((2, 2))
    for begin, n in ((0, 4), (4, 2)):
        weights = {}
        for path in product((0, 1), repeat=n):
            weights[path] = np.prod([np.exp(odds[begin + t] * y) for t, y in enumerate(path)]) * np.prod(
                [move[a, b] for a, b in zip(path, path[1:])])
        total = sum(weights.values())
        for t in range(n):
            assert found[begin + t] == pytest.approx(sum(w for p, w in weights.items() if p[t]) / total)
        for p, w in weights.items():
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += w / total
    assert pairs == pytest.approx(want_pairs)


def test_measures_of_lines():
    counts, levels, size = line_quality.measured(pa.array(["ABC DEF!!\n\n  a a a a b \n", None, "  ", "x1 y2"]))
    assert counts.tolist() == [2, 0, 0, 1] and size.tolist() == [9, 9, 5]
    plain = dict(zip(line_quality.LEVELS, levels.T.tolist()))
    assert plain["capitals per character"] == [5, 0, 0] and plain["symbols per word"] == [6, 0, 0]
    assert plain["distinct words per word"] == [4, 1, 4] and plain["words like the one before, per word"] == [0, 3, 0]
    around = line_quality.active(levels, counts)
    assert (around[0, 6:12] == around[2, 6:12]).all() and (around[1, 12:] == around[2, 12:]).all()


def test_held_out_documents_get_their_label(marked):
    docs, labels = marked
    found = line_quality.rate(docs, line_quality.learn(docs, labels))
    assert found.columns == ["doc_id", "text", "_quality", "score", "predicted"] and found.count() == docs.count()
    unseen = found.where(line_quality.held_out(F.col("doc_id")) & (F.col("doc_id") < 400)).collect()
    assert len(unseen) > 50 and sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)
    odd = {r.doc_id: r for r in found.where("doc_id >= 1000 OR doc_id IS NULL").collect()}
    assert [odd[i].score for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert odd[None].predicted == 1 and odd[1003].predicted == 0 and 0 <= odd[1004].score <= 1


def test_nothing_to_learn_from(spark, marked):
    docs, labels = marked
    assert line_quality.learn(docs, labels.where("quality = 1")) is None
    assert line_quality.learn(docs.limit(0), labels) is None
    assert {(r.score, r.predicted) for r in line_quality.rate(docs, None).collect()} == {(0.5, 1)}
    assert line_quality.rate(docs.limit(0), line_quality.learn(docs, labels)).count() == 0


def test_given_documents_follow_their_labels(spark, sf001):
    rows = line_quality.rated_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows) > 0
