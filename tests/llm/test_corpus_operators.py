"""Corpus operators on small rows, each against a plain version or a round trip.

The texts are made up for these tests; many are odd on purpose.
"""

import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from importlib.resources import files
from itertools import product
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import (
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    nearest,
    packing,
    quality,
    sharding,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, _row string, fingerprint int"
WORDS = {"en": "the of and with that for this from".split(), "de": "der die und mit das für nicht auch".split()}


def documents(spark, rows):
    """Documents with the given id, text, language and source, and columns whose names clash with results."""
    return spark.createDataFrame([(*r, None, "x", "y", "z", 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    rows = []
    for i in range(120):
        lang = rng.choice(["en", "de"])
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randint(55, 90))), lang, rng.choice(["a", "b", "é"])))
    rows += [(200, None, None, None), (201, "", "en", "a"), (202, " \n\t ", None, "b"), (203, "12 !! 34", None, None)]
    rows += [(None, "no id here", "en", None), (204, "x " * 30000, "en", "a"), (7, rows[7][1], rows[7][2], rows[7][3])]
    return rows + [(300 + i, *rows[3][1:]) for i in range(40)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return documents(spark, odd_rows).cache()


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    emit, move, start = rng.random((3, 5)), rng.random((3, 3)), rng.random(3)
    codes, lengths = np.array([0, 4, 2, 1, 3, 3]), np.array([4, 0, 2])
    found = language.posterior_sums(codes, emit, np.array([0, 4, 4]), lengths, move, start)
    for i, words in enumerate(([0, 4, 2, 1], [], [3, 3])):
        total, want = 0.0, np.zeros(3)
        for path in product(range(3), repeat=len(words)):
            weight = np.prod([emit[y, w] for y, w in zip(path, words)]) * (start[path[0]] if path else 1)
            weight *= np.prod([move[a, b] for a, b in zip(path, path[1:])])
            total += weight
            want += weight * np.bincount(path, minlength=3) if path else 0
        assert np.allclose(found[i], want / total)


def test_language_of_unseen_texts(spark, odd, odd_rows):
    model = language.learn(odd)
    found = {r["doc_id"]: r for r in language.predict(odd, model).collect()}
    assert language.predict(odd, model).count() == len(odd_rows)
    assert all(found[i]["lang_pred"] == odd_rows[i][2] and 0.5 < found[i]["score"] <= 1 for i in range(120))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (200, 201, 202, 203))
    half = " ".join(WORDS["en"] * 5 + WORDS["de"] * 3)
    assert model.label(pa.array([half]))[0] == ["en"]
    nothing = odd.where("false")
    assert language.learn(nothing) is None and language.predict(nothing, None).count() == 0
    assert language.predict(odd, None).where("lang_pred <> 'und'").count() == 0


def test_held_out_rule(spark):
    rows = spark.range(50).select("id", language.held_out(F.col("id")).alias("held")).collect()
    assert all(r["held"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)


def test_packing_is_a_round_trip(spark, odd, odd_rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd_rows = [*odd_rows, (500, "one <|endoftext|> two<|startoftext|>", "en", "a"), (501, "<|endoftext|>" * 2100, None, None)]
    odd = documents(spark, odd_rows)
    rows = packing.pack_documents(odd, path).collect()
    want = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((doc_id, s, min(2048, len(ids) - s), zlib.crc32(ids[s:s + 2048].tobytes()), len(ids)) for s in range(0, len(ids), 2048))
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in sequences.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 2048
    assert packing.pack_documents(odd.where("false"), path).count() == 0


def test_ids_of_odd_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["it's WE'LL 'sab re're.).", "a\tb\r\n  c", "É. éx İ", "<|endoftext|> x_y ５ 日本 ß", "", "a\x0bb c ..,",
             "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext|", "<|endoftext|>"]
    bounds, ids = packing.WordIds(path).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_patterns_hold_all_pieces_with_little_room_left():
    rng = np.random.default_rng(3)
    for demand in (rng.integers(0, 50, 64), np.eye(64, dtype=int)[40] * 9, np.zeros(64, int)):
        found = packing.patterns(demand)
        assert (sum((a * n for a, n in found), np.zeros(64, int)) == demand).all()
        assert all((a * np.arange(1, 65)).sum() <= 64 for a, _ in found)
    full = packing.patterns(rng.integers(50, 99, 64))
    assert sum((a * np.arange(1, 65)).sum() * n for a, n in full) > 0.98 * 64 * sum(n for _, n in full)


def test_quality_counts():
    text = "a b c x\na b c x\n\n \na b # $ é"
    assert quality.counted(text.encode()) == (13, 13, 2, 1, 10)
    assert quality.counted(b"") == (0, 0, 0, 0, 0)
    words = re.findall("[^\x20\x09-\x0D]+", "one\x85two \x1cthree\x0bfour five")
    assert quality.counted("one\x85two \x1cthree\x0bfour five".encode())[:2] == (len(words), sum(map(len, words)))


def test_hosts_are_judged_by_shrunk_rates(spark):
    """Good, bad and tiny hosts: one failure is no reason to give up a host with one document."""
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "en", "good") for i in range(100)]
    rows += [(100 + i, "short" if i % 10 else good, "en", "bad") for i in range(100)]
    rows += [(200 + i, good if i % 10 else "short", "en", f"h{i % 20}") for i in range(200)]
    rows += [(900, "short", "en", "tiny"), (901, good, "en", None), (902, None, None, None)]
    measured = quality.measure(documents(spark, rows), ["doc_id", "source"])
    rates = quality.host_rates(measured)
    found = {r["doc_id"]: r for r in quality.judge(measured, rates).collect()}
    assert len(found) == len(rows)
    assert found[1]["kept"] and found[901]["kept"] and not found[0]["kept"] and not found[902]["kept"]
    assert not found[100]["kept"] and not found[110]["kept"]
    tiny = rates.where("_host = 'tiny'").first()["rate"]
    assert 0.1 < tiny < 1
    empty = quality.measure(documents(spark, rows).where("false"), ["doc_id", "source"])
    assert quality.judge(empty, quality.host_rates(empty)).count() == 0


def test_symbol_junk_fails_with_its_host(spark):
    """The junk is made up for this test."""
    words = [f"w{i}" for i in range(60)]
    junk = ["&&& ".join(words), " | ".join(words)]
    priced = " ".join(words) + " $5 and 3 % of R&D"
    rows = [(i, junk[i % 2] if i % 10 else priced, "en", "junk") for i in range(100)]
    rows += [(100 + i, priced if i % 10 else junk[0], "en", "good") for i in range(100)]
    measured = quality.measure(documents(spark, rows), ["doc_id", "source"])
    found = quality.judge(measured, quality.host_rates(measured)).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == {100 + i for i in range(100) if i % 10}


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_rows):
    for text in ["", None, "One", "one TWO", "Ä B c", "a b c d e"] + [r[1] for r in odd_rows[:20]]:
        assert near_duplicates.simhash((text or "").encode()) == plain_simhash(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(1)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 5)}
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for distance in (0, 2, 3):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {tuple(r) for r in near_duplicates.links(frame, distance).collect()} == want
    with pytest.raises(ValueError):
        near_duplicates.links(frame, 4)


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 103), (100, 103)]
    random.Random(2).shuffle(chain)
    found = {r["node"]: r["label"] for r in near_duplicates.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_one_document_of_each_group_stays(spark, odd, odd_rows):
    kept = near_duplicates.distinct_documents(odd)
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == odd.columns and max(ids.values()) == 1
    assert 3 in ids and not any(300 + i in ids for i in range(40)) and 7 in ids
    assert near_duplicates.distinct_documents(odd.where("false")).count() == 0


@pytest.fixture()
def split_anew(spark):
    """Makes later reads of files split them one by one instead of together."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield lambda: spark.conf.set(name, str(1 << 30))
    spark.conf.set(name, before)


def test_duplicates_go_when_files_are_split_anew(spark, scratch, split_anew):
    texts = [" ".join(f"w{i % 50}x{j}" for j in range(20)) for i in range(100)]
    documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)]).repartition(16).write.parquet(f"{scratch}/docs")
    kept = near_duplicates.distinct_documents(spark.read.parquet(f"{scratch}/docs"))
    split_anew()
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(50))


def test_shards_are_even_and_mixed(spark, odd, odd_rows):
    rows = sharding.shuffled(odd, shards=5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(odd_rows) and Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled(odd.where("false"), shards=5).count() == 0


def test_communication_matrix():
    """Row and column sums hold, and the mean is that of a uniform shuffle."""
    draws = [np.array(sharding.communication([30, 0, 10], [20, 15, 5], seed)) for seed in range(400)]
    assert all((d.sum(1) == [30, 0, 10]).all() and (d.sum(0) == [20, 15, 5]).all() for d in draws)
    assert abs(np.mean([d[2, 0] for d in draws]) - 5) < 0.3


def test_hypergeometric_draws():
    """Counts follow the law for small pools, and its mean and variance for any size."""
    rng = np.random.default_rng(1)
    for good, bad, drawn in ((7, 5, 6), (1, 9, 3), (30, 3, 20), (3000, 5000, 4000), (3 * 10 ** 12, 10 ** 13, 5 * 10 ** 11)):
        found = np.array([sharding.hypergeometric(rng, good, bad, drawn) for _ in range(10_000)])
        total = good + bad
        mean = drawn * good / total
        variance = mean * bad / total * (total - drawn) / (total - 1)
        assert abs(found.mean() - mean) < 0.05 * variance ** 0.5 and abs(found.var() / variance - 1) < 0.1
        if total < 50:
            law = [comb(good, k) * comb(bad, drawn - k) / comb(total, drawn) for k in range(drawn + 1)]
            assert np.abs(np.bincount(found, minlength=drawn + 1) / len(found) - law).max() < 0.02
    assert [sharding.hypergeometric(rng, *x) for x in ((0, 5, 3), (5, 0, 3), (5, 4, 0), (5, 4, 9))] == [0, 3, 0, 5]


def test_sizes_and_checksums_of_sharded_documents(spark, odd, odd_rows, scratch):
    odd.write.parquet(f"{scratch}/documents.parquet")
    found = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in sharding.sharded_documents(spark, scratch).collect())
    raw = [(r[0], (r[1] or "").encode()) for r in odd_rows]
    assert found == Counter((doc, len(text) + 1, zlib.crc32(text)) for doc, text in raw)


def test_mix_meets_targets(spark, odd, odd_rows):
    sized = mixing.keyed(odd).drop("text").cache()
    rows = mixing.mix(sized).collect()
    assert len(rows) == len(odd_rows)
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert size == Counter({s: sum(len(re.findall("[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows if r[3] == s) for s in size})
    want = plain_targets(size)
    assert all(abs(target[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 2 for s in size)
    again = Counter((r["doc_id"], r["taken"]) for r in mixing.mix(mixing.keyed(odd.repartition(7)).drop("text")).collect())
    assert again == Counter((r["doc_id"], r["taken"]) for r in rows)
    assert mixing.mix(mixing.keyed(odd.where("false"))).count() == 0


def plain_targets(size):
    names = sorted((s for s in size if s is not None)) + [None] * (None in size)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(size.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * size[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * size[s] for s in over}
        left -= sum(2 * size[s] for s in over)
        free -= over


def test_repeated_rows_meet_their_target(spark):
    """A budget that ends among a thousand equal rows takes words from as many as it needs."""
    rows = [(1, "three words here", "en", "a")] * 1000 + [(2, "w " * 600, "en", "b")]
    mixed = mixing.mix(mixing.keyed(documents(spark, rows))).where("source = 'a'").collect()
    target = mixed[0]["target"]
    assert len(mixed) == 1000 and abs(sum(r["taken"] for r in mixed) - target) <= 1
    assert abs(3 * sum(r["_copies"] for r in mixed) - target) <= 3 and {r["_copies"] for r in mixed} <= {1, 2}


def test_better_documents_come_first(spark):
    rows = [(i, "w " * 10, "en", "a") for i in range(400)] + [(1000, "w " * 4000, "en", "b")]
    marks = spark.createDataFrame([(i, float(i % 2)) for i in range(400)], "doc_id long, quality double")
    mixed = mixing.mix(mixing.keyed(documents(spark, rows), marks), total=0.6).where("source = 'a' AND taken > 0").collect()
    rates = Counter(r["doc_id"] % 2 for r in mixing.mix(mixing.keyed(documents(spark, rows), marks), total=0.35, weights=(1, 5)).where(
        "source = 'a' AND taken > 0").collect())
    assert len(mixed) and rates[1] > 1.5 * rates[0]


def test_licences(spark):
    mit = "MIT  License\n\nCopyright (c) 2019 A. Nobody\n\n" + licenses.TEXTS["MIT"].upper().replace("SUBLICENSE", "sublicence")
    rows = [(1, mit, None, None), (2, "Text.\nreleased under the  MIT licence\nmore", None, None), (3, None, None, None), (4, "", None, None),
            (5, "We talk about the MIT License here.", None, None), (6, "Licensed under CC BY-NC 4.0.", None, None)]
    found = {(r["doc_id"], r["scope"], r["line"], r["license_id"])
             for r in licenses.scan(documents(spark, rows), licenses.known_digests(spark)).collect()}
    assert found == {(1, "text", None, "MIT"), (2, "line", 2, "MIT"), (6, "text", None, "CC-BY-NC-4.0")}


def test_licence_scan_equals_plain_version(spark):
    """Texts made up of parts of licences, whole ones and other words, against a search for every known text in every document."""
    known = licenses.known_digests(spark)
    rows = sorted(known.select("license_id", "known", "titled", "whole", "digest").collect())
    rng = random.Random(6)
    short = [r for r in rows if len(r["known"]) < 3000]
    texts = []
    for _ in range(150):
        parts = [rng.choice(short)["known"] for _ in range(rng.randint(0, 3))]
        parts = [" ".join(p.split()[:rng.choice([5, 12, 9999, 9999])]) for p in parts] + rng.choices(["some", "other words", "license"], k=rng.randint(0, 2))
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "s "]).join(parts))
    want = Counter()
    for i, text in enumerate(texts):
        plain = " ".join(text.split())
        alone = [r for r in rows if plain in (r["known"], r["titled"])]
        inside = [r for r in rows if r["whole"] and f" {r['known']} " in f" {plain} "]
        want.update((i, "text" if alone else "part", None, r["digest"]) for r in alone or inside)
        lines = text.split("\n") if "\n" in text else []
        want.update((i, "line", n, r["digest"]) for n, line in enumerate(lines, 1) for r in rows if r["known"] == " ".join(line.split()))
    docs = documents(spark, [(i, text, None, None) for i, text in enumerate(texts)])
    found = licenses.scan(docs, known)
    assert Counter((r["doc_id"], r["scope"], r["line"], r["digest"]) for r in found.collect()) == want
    assert len({scope for _, scope, *_ in want}) == 3
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    assert licenses.scan(docs.where("false"), known).count() == 0


def test_whole_licences_are_found_alone_and_in_documents(spark):
    """The holders' names are made up for this test."""
    texts = {name: (files("orderlens.llm") / "license_texts" / f"{name}.txt").read_text() for name in licenses.FILES}
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("the copyright holder", "Some Lab").replace("THE COPYRIGHT HOLDERS", "SOME LAB").replace("\n3.", "\n*")
    texts |= {"BSD-2-Clause": licenses.TEXTS["BSD-2-Clause"], "MIT": licenses.TEXTS["MIT"],
              "BSD-3-Clause": "Copyright (c) 2001 Some Lab\nAll rights reserved.\n\n" + bsd}
    narrow = {name: "\n\n".join(textwrap.fill(p, 50) for p in text.split("\n\n")) for name, text in texts.items()}
    rows = [(name, text, None, None) for name, text in texts.items()]
    rows += [(f"in {name}", f"A program.\n\n{text}\n\nThe end.", None, None) for name, text in narrow.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    found = {(r["doc_id"], r["scope"], r["license_id"]) for r in licenses.scan(docs, licenses.known_digests(spark)).collect()}
    # The appendix of Apache-2.0 holds its notice, which fills a line here.
    assert found == {(name, "text", name) for name in texts} | {(f"in {name}", "part", name) for name in texts} | {
        ("in Apache-2.0", "line", "Apache-2.0")}


def test_archives_are_a_round_trip(spark, scratch):
    pages = [(1, "http://a/é x", "<p>ä</p>"), (5, None, "<p>ä</p>"), (3, "http://b", "<p>ä</p>"), (4, "http://c\r\nX: 1", None), (2, "", ""),
             (9, "http://d", "\r\n\r\n<b>" * 9000), (None, "http://e", "alone"), (5, None, "<p>ä</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).cache()
    warc.write_archives(warc.revisits(frame), f"{scratch}/archives")
    rows = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert len(rows) == len(pages) and all(r["problem"] is None for r in rows)
    held = {r["record_id"]: r["payload"] for r in rows if r["record_type"] == "response"}
    back = Counter((r["record_id"].split(":")[2], held[r["refers_to"] or r["record_id"]].decode()) for r in rows)
    assert back == Counter((str(p or ""), html or "") for p, _, html in pages)
    assert {r["refers_to"].split(":")[2] for r in rows if r["refers_to"]} == {"5", "4"}
    assert all(r["payload_digest"] == warc.sha1_base32(held[r["refers_to"] or r["record_id"]]) for r in rows)


def test_small_archives_hold_all_records(spark, scratch, split_anew):
    """Pages stored in several files give many small archives, also when the files are split anew; clashing names don't matter."""
    rows = [(i % 90, f"http://a/{i}", f"<p>page {i % 70}</p>" * 50, "clash", "clash") for i in range(200)]
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string, refers_to string").repartition(16).write.parquet(
        f"{scratch}/pages.parquet")
    records = warc.revisits(spark.read.parquet(f"{scratch}/pages.parquet"), warc.file_row())
    split_anew()
    warc.write_archives(records, f"{scratch}/archives", most_bytes=500)
    assert spark.read.format("binaryFile").load(f"{scratch}/archives").select("path").count() >= 2
    found = warc.read_archives(spark, f"{scratch}/archives").collect()
    held = {r["record_id"]: r["payload"].decode() for r in found if r["record_type"] == "response"}
    assert len(held) == 70 and Counter(held[r["refers_to"] or r["record_id"]] for r in found) == Counter(r[2] for r in rows)
    last = {html: max(r[0] for r in rows if r[2] == html) for _, _, html, *_ in rows}
    assert all(int(name.split(":")[2]) == last[html] for name, html in held.items())


def test_a_full_archive_leaves_the_rest_to_the_next():
    records = [bytes([i]) * 100 + os.urandom(400) for i in range(50)]
    left = iter(records)
    read = []
    while made := b"".join(f + warc.FILLER + b"\n" for f in warc.archive(left, most_bytes=3000, learn_bytes=1000)):
        read.append(list(warc.frames(made)))
    assert sum(read, []) == records and 5 < len(read) < 20


def test_no_pages_give_no_archives(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).count() == 0
    assert extraction.page_texts(spark, scratch).count() == 0


def test_damaged_records_are_named():
    """Records that are damaged on purpose."""
    good = warc.record("urn:1", "http://a", b"some payload " * 20, None, "1970-01-01T00:00:00Z")
    damaged = [good.replace(b"some payload", b"same payload", 1), good[:-5], b"nonsense", good.replace(b"WARC-Type", b"WARC-Tape")]
    made = b"".join(f + warc.FILLER + b"\n" for f in warc.archive(iter([good, *damaged])))
    problems = [warc.parse(raw)["problem"] for raw in warc.frames(made)]
    assert problems == [None, "payload digest", "length", "header", "header"]
    assert [warc.parse(raw)["problem"] for raw in warc.frames(made[:-40])][-1] == "frame"


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(0, 0.2, (300, 8)).round(1)
    values[50:90] = values[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1004, [float("inf")] * 8), (None, [0.5] * 8), (1005, [0.5, 0.5])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3).cache()
    found = defaultdict(list)
    for r in nearest.top_k(frame, F.col("vec_id") % 20 == 0, k=7, block_rows=64).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(values.astype(np.float32).astype(float) * 64).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        assert found[q] == [(i, scores[i]) for i in sorted(set(range(300)) - {q}, key=lambda i: (-scores[i], i))[:7]]
    assert set(found) == set(range(0, 300, 20))
    assert nearest.top_k(frame.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_slices_leave_out_no_row():
    """Blocks large enough for rows to go after some slices, with many ties, against all scores."""
    rng = np.random.default_rng(8)
    for size, spread in ((3000, 30), (3000, 1), (40, 9)):
        values, queries = rng.normal(0, spread, (size, 24)).round().astype(int), rng.normal(0, 30, (50, 24)).round().astype(int)
        low, bits, slices = nearest.sliced(values)
        ids, own = rng.permutation(size), (np.arange(30), np.arange(30))
        number, row, score = nearest.best(queries, own, nearest.unsliced(slices, bits, size, 24), low, ids, 20)
        every = queries @ values.T
        for q in range(50):
            others = [r for r in range(size) if q >= 30 or r != q]
            want = sorted(others, key=lambda r: (-every[q, r], ids[r]))[:20]
            assert row[number == q].tolist() == want and score[number == q].tolist() == every[q, want].tolist()


def test_no_query_finds_itself_when_files_are_split_anew(spark, scratch, split_anew):
    rows = [(i, [float(i == j) for j in range(40)]) for i in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(16).write.parquet(f"{scratch}/vectors")
    hits = nearest.top_k(spark.read.parquet(f"{scratch}/vectors"), F.lit(True), k=39)
    split_anew()
    found = defaultdict(set)
    for r in hits.collect():
        found[r["query_id"]].add(r["vec_id"])
    assert found == {i: set(range(40)) - {i} for i in range(40)}


PAGE = """<!DOCTYPE html><html><head><title>T of the page</title><script>x="</p>"</script></head><body><nav><a href="/">Home page</a></nav>
<div class="ad">Buy this now</div><{0}><h1>Title &amp; more</h1><p><b>First  text</b> is
here.<br><p>Second one&nbsp;of them with words.</p><aside>Not this</aside><p>Les.</p><div class="comments">I disagree with all</div></{0}>
<footer>&copy; someone</footer></body></html>"""


def test_main_text(spark):
    weights = extraction.fit([PAGE.format("article")] * 3)
    want = "Title & more\n\nFirst text is here.\n\nSecond one of them with words.\n\nLes."
    assert extraction.main_text(PAGE.format("article"), weights) == want
    cut = PAGE.format("article").split("Les.")[0]
    assert extraction.main_text(cut, weights) == want.removesuffix("\n\nLes.")
    rows = [(1, "u", PAGE.format("article"), "clash"), (2, None, None, None), (3, "u", "", None), (4, "u", "<p", None), (None, "u", "a < b", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extraction.extract(pages, extraction.learn(pages), ["page_id", "url"]).collect()}
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0), None: ("a < b", 5)}


def test_text_inside_misleading_elements_stays():
    weights = extraction.fit([PAGE.format("article")] * 3)
    body = "<p>Some words of a text that goes on for a while.</p>"
    text = "Some words of a text that goes on for a while."
    menu = "<nav><a>Home page</a></nav>"
    pages = {
        f"<body>{menu}<div class='layout has-sidebar'>{body}</div></body>": text,
        f"<body>{menu}<div class='sidebar'>{body}</div></body>": text,
        f"<body><form>{menu}<article>{body}</article></form></body>": text,
        f"<body><form>{menu}{body}</form></body>": text,
        f"<article>{body}<h2 id='related-work'>Related work</h2><h2 id='related'>More</h2>{body}</article>": f"{text}\n\nRelated work\n\nMore\n\n{text}",
        f"<body><div><nav><a>Home page</a></div>{body}</body>": text,
        f"<body><nav><a>Home page</a>{body}</body>": f"Home page\n\n{text}",
        f"<article>{body}<p class=ad>Buy this<p>Last words.</article>": f"{text}\n\nLast words.",
        f"<article>{body}<ul><li>One</li><li>Two of them</li></ul></article>": f"{text}\n\nOne\n\nTwo of them",
        f"<article>{body}</article><div class='comments'>{body * 3}</div>": text,
    }
    assert {page: extraction.main_text(page, weights) for page in pages} == pages


def test_usual_names_and_missing_ends():
    """Pages made up for this test: what stands beside the text has a prefixed name, or the head doesn't end."""
    weights = extraction.fit([PAGE.format("article")] * 3)
    text = "Some words of a text that goes on for a while."
    for name in ("site-header", "site-footer", "cookie-notice", "reader-comments", "post-comments", "page_footer"):
        page = f"<body><p>{text}</p><div class='{name}'>Not a part of it at all</div><p>{text}</p></body>"
        assert extraction.main_text(page, weights) == f"{text}\n\n{text}"
    for head in ("<head><title>A title</title>", "<head><meta charset=utf-8><title>A title</title><body>", "<title>A title</title>"):
        assert extraction.main_text(f"<html>{head}<p>{text}</p></html>", weights) == text


def test_labelled_pages_teach_what_stands_beside_articles():
    """``zone-7`` is no usual name: only the labelled pages tell that it is no part of the text."""
    text = "Some words of a text that goes on for a while."
    labelled = f"<body><div class='zone-7'><p>{text}</p></div><article><p class='lead'>{text}</p><ul><li>One</li></ul></article></body>"
    weights = extraction.fit([labelled] * 3)
    assert weights.beside == {".zone-7"}
    page = f"<body><div class='zone-7'>Something else here</div><div><p class='lead'>{text}</p><div class='zone-7'>More</div><p>{text}</p></div></body>"
    assert extraction.main_text(page, weights) == f"{text}\n\n{text}"
    assert extraction.main_text(page, extraction.fit([])) != f"{text}\n\n{text}"
