"""A trie of conversations: which beginnings they share, and how many words that saves.

A node is a distinct sequence of first turns, known by a digest that is chained
from turn to turn. The nodes of a shard get slots through a minimal perfect
hash: as many slots as nodes, none taken twice. Each slot keeps its node's
digest, so that a look-up can tell whether it found the right one. Counts are
scattered into flat arrays by slot, and sums over subtrees run through the array
of parent slots, from the deepest nodes to the shallowest.

Shards hold whole subtrees. Beginnings that very many conversations share would
make a subtree too large, so these nodes form the top of the trie: a small
table of its own, which is added up last, from the sums of the subtrees below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columnar import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of a digest that are kept.
WIDTH = 16
ROOT = bytes(WIDTH)
STEPS = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"
NODES = ("node binary, parent binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, "
         "n_leaves long, saved_tokens long")
#: Seeds of the hash functions of a table's levels.
SEEDS = np.random.default_rng(3).integers(1, 1 << 63, 200, dtype=np.uint64) | np.uint64(1)


def keys(column: pa.Array) -> np.ndarray:
    """Digests as rows of two unsigned 64-bit numbers; nulls as zeros."""
    raw = b"".join(x or ROOT for x in column.to_pylist())
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


class Slots:
    """A minimal perfect hash of distinct keys.

    On every level each key left hashes to a place in a bitmap a little larger
    than their number. Keys alone at their place stay there and the others go on
    to the next level. A key's slot is the number of places taken before its own.
    """

    def __init__(self, found: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.begins = [0]
        left = found
        while len(left):
            if len(self.levels) == len(SEEDS):
                raise ValueError("keys are repeated")
            place = self.place(left, len(self.levels), size := 2 * len(left))
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.begins.append(self.begins[-1] + int(alone.sum()))
            left = left[~alone[place]]
        self.held = np.zeros((len(found), 2), np.uint64)
        self.held[self.unchecked(found)] = found

    @staticmethod
    def place(found: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (found[:, 0] ^ SEEDS[level]) * SEEDS[-1 - level] + found[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(29)) * SEEDS[level]
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def unchecked(self, found: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(found), -1), np.arange(len(found))
        for level, (ranks, begin) in enumerate(zip(self.levels, self.begins)):
            rank = ranks[self.place(found[left], level, len(ranks))]
            slots[left[rank >= 0]] = begin + rank[rank >= 0]
            left = left[rank < 0]
        return slots

    def find(self, found: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for one that the table doesn't hold."""
        slots = self.unchecked(found)
        right = slots >= 0
        right[right] = (self.held[slots[right]] == found[right]).all(1)
        return np.where(right, slots, -1)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the digest of each turn's role and text, and the text's words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.unhex(F.sha2(content, 256)).alias("digest"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("words"))


def steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes on each conversation's way from the root to its end, stored: ``STEPS``.

    ``conversations`` has the ``conv_id`` of all of them, also of those without
    turns. Turns are chained one after the other in the order of a sort, so a
    conversation of any length takes little memory.
    """
    marks = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"),
        F.lit(0).cast("long").alias("words"))
    ordered = turn_digests(turns).unionByName(marks).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("digest").isNotNull(), "turn", "digest")

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def made(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in STEPS.split(", ")])

        for batch in batches:
            for conv, digest, words in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "words"))):
                if not held or held[-1][0] != conv:
                    held.append((conv, 0, ROOT, None, 0, True))
                if digest is not None:
                    _, depth, node, parent, before, _ = held[-1]
                    held[-1] = (conv, depth, node, parent, before, False)
                    held.append((conv, depth + 1, hashlib.sha256(node + digest).digest()[:WIDTH], node, words, True))
            if len(held) > 1:
                yield made(held[:-1])
                held = held[-1:]
        if held:
            yield made(held)

    return stored(ordered.select("conv_id", "digest", "words").mapInArrow(chained, STEPS))


def ends(walked: DataFrame) -> DataFrame:
    """Per ``node`` where conversations end, ``ends_sha256`` of their ids in rising order with commas between.

    The ids pass through the hash one by one: memory stays small however many
    conversations are the same.
    """
    ordered = walked.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        for batch in batches:
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if node != last:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["_end", "ends_sha256"])
                done = []
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["_end", "ends_sha256"])

    return ordered.mapInArrow(hashed, "_end binary, ends_sha256 string")


def subtrees(nodes: pa.Table) -> pa.Table:
    """The sums over the subtree of every node of a shard: ``NODES``.

    ``nodes`` has a row per node, with what is known of children outside the
    shard in ``n_children``, ``n_leaves`` and ``saved_tokens``. A parent outside
    the shard leaves ``parent_conv_id`` null.
    """
    node = keys(nodes["node"])
    slots = Slots(node)
    slot, size = slots.find(node), len(node)
    first, members, depth, children, leaves, saved = (np.empty(size, np.int64) for _ in range(6))
    for array, name in ((first, "conv_id"), (members, "n_convs"), (depth, "depth"), (children, "n_children"), (leaves, "n_leaves"),
                        (saved, "saved_tokens")):
        array[slot] = nodes[name].to_numpy()
    up = np.empty(size, np.int64)
    up[slot] = np.where(nodes["depth"].to_numpy() > 0, slots.find(keys(nodes["parent"])), -1)
    children += np.bincount(up[up >= 0], minlength=size)
    saved[slot] += (nodes["n_convs"].to_numpy() - 1) * nodes["words"].to_numpy()
    leaves[children == 0] = 1
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        inside = level[up[level] >= 0]
        np.add.at(leaves, up[inside], leaves[inside])
        np.add.at(saved, up[inside], saved[inside])
    above = np.where(up >= 0, first[up], 0)
    return pa.table({
        "node": nodes["node"], "parent": nodes["parent"], "depth": nodes["depth"], "conv_id": nodes["conv_id"], "n_convs": nodes["n_convs"],
        "parent_conv_id": pa.array(above[slot], mask=up[slot] < 0), "n_children": children[slot], "n_leaves": leaves[slot],
        "saved_tokens": saved[slot]})


def counted(walked: DataFrame, *by: str) -> DataFrame:
    """A row per node of ``walked``: its members, the smallest of them, and no children yet."""
    none = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    return walked.groupBy(*by, "node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).select("*", *none)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shared: int | None = None, shard_rows: int = 250_000) -> DataFrame:
    """A row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation with this beginning, ``depth`` its
    number of turns, ``parent_conv_id`` the ``conv_id`` of the beginning one turn
    shorter, ``n_convs`` how many begin so, ``n_children`` and ``n_leaves`` count
    the next nodes and the ends of the subtree, ``saved_tokens`` adds up the words
    of its turns that needn't be read again, and ``ends_sha256`` is the hash of
    the ids of those that end here.

    ``conversations`` names further ones (``conv_id``), which may have no turns.
    A null role or text is empty. Turns of equal number, null ones first, are
    ordered by content, and repeated rows are turns of their own. Rows without a
    ``conv_id`` take no part. No conversations give no rows.

    More than ``shared`` conversations with one beginning put it in the top
    table, which keeps that to a million nodes.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    walked = steps(turns, ids.distinct())
    total = walked.count()
    shared = max(100, total // 1_000_000) if shared is None else shared
    top = stored(counted(walked).where((F.col("n_convs") > shared) | (F.col("depth") == 0)))
    common = np.sort(keys(top.select("node").toArrow()["node"])[:, 0])
    shards = max(64, total // shard_rows)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first node of a conversation that isn't common names the subtree of all that follow.
        conv, unit = None, None
        for batch in batches:
            node = keys(batch["node"])[:, 0]
            near = np.minimum(np.searchsorted(common, node), len(common) - 1)
            inside = common[near] == node
            units = []
            for own, c, is_top in zip(node.tolist(), batch["conv_id"].to_pylist(), inside.tolist()):
                if c != conv:
                    conv, unit = c, None
                unit = None if is_top else own if unit is None else unit
                units.append(None if unit is None else unit % shards)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units, pa.int64())], [*batch.schema.names, "_shard"])

    below = (walked.sortWithinPartitions("conv_id", "depth").mapInArrow(placed, f"{STEPS}, _shard long")
             .where("_shard IS NOT NULL").repartition("_shard"))
    light = stored(counted(below, "_shard").groupBy("_shard").applyInArrow(subtrees, NODES))
    sums = light.where("parent_conv_id IS NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
    started = top.join(sums, "node", "left").select(
        F.lit(0).alias("_shard"), "node", "parent", "depth", "words", "conv_id", "n_convs", *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (
            ("_children", "n_children"), ("_leaves", "n_leaves"), ("_saved", "saved_tokens"))])
    heads = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    hung = light.join(heads, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).drop("_above")
    nodes = hung.unionByName(started.groupBy("_shard").applyInArrow(subtrees, NODES))
    found = nodes.join(ends(walked), F.col("node") == F.col("_end"), "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
