"""The trie of conversations against a plain one built in memory. All turns are made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from orderlens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_trie(turns, conversations=()):
    """Rows of the trie as sorted tuples, from (conv_id, turn, role, text)."""
    held = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in conversations:
        held.setdefault(conv, [])
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, rows in held.items():
        path = tuple((role, text) for _, _, role, text in sorted(rows))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        saved[path] = (len(members[path]) - 1) * own + sum(saved[c] for c in below)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def rows(found):
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(9)
    made = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {rng.randint(0, 2)} of  {t}") for c in range(300) for t in range(rng.randint(1, 6))]
    made += [(c, t, "user", f"same {t}") for c in range(1000, 1100) for t in range(3)]
    made += [(400, None, None, None), (400, 2, "user", None), (400, 2, None, "tie"), (401, None, "", ""), (None, 1, "user", "no conversation"),
             (402, 0, "us", "er:x"), (403, 0, "user", ":x"), made[0], made[0], (-5, 1, "user", "same 0")]
    return made + [(500, t, "user", f"long {t}") for t in range(3000)]


@pytest.mark.parametrize("shared", [None, 5, 10 ** 9])
def test_trie_equals_a_plain_one(spark, turns, shared):
    frame = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS).repartition(5)
    more = spark.createDataFrame([(700,), (701,), (500,), (None,)], "conv_id long")
    found = rows(prefix_trie.prefix_trie(frame, more, shared))
    assert found == plain_trie(turns, [700, 701])


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert rows(prefix_trie.prefix_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id long"))) == plain_trie([], [2, 3])


def test_slots_are_minimal_and_tell_strangers():
    found = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    slots = prefix_trie.Slots(found[:4000])
    assert sorted(slots.find(found[:4000]).tolist()) == list(range(4000))
    assert (slots.find(found[4000:]) == -1).all()
    with pytest.raises(ValueError):
        prefix_trie.Slots(found[[0, 1, 0]])
