"""Near-duplicate documents and vectors, leaks and links, each against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, embeddings, simhash, tables


def groups(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_connected_components(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    pairs += [(500, n) for n in range(501, 560)] + [(7, 7)] + pairs[:5]
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    found = {r.node: r.component_id for r in tables.connected_components(links, "a", "b").collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    expected = groups({n for p in pairs for n in p}, pairs)
    assert found == {n: expected[n] for n in linked}
    assert tables.connected_components(links.limit(0), "a", "b").count() == 0


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma", "ÉTÉ", "delta", "été", "x", "a-rather-long-word-" * 3, "omega"]
    texts = [None, "", " \t", "one", "one two", "ONE two", *(" ".join(rng.choices(words, k=rng.randint(3, 80))) for _ in range(60))]
    texts += [t.replace("alpha", "Alpha", 1) for t in texts[10:20]] + [f"{texts[20 + i]} x" for i in range(20)] + ["a\x0bb\x1cc  d\re" * 50]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash_by_hand(t) for t in texts]
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == groups(range(len(texts)), close)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_search_finds_every_pair_within_three_bits(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(700)]
    for p in prints[:600]:
        changed = p
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = sorted(set(prints))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "first_id long, fp long")
    found = {tuple(sorted(r)) for r in simhash.near_pairs(table).collect()}
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3}


def test_a_fingerprint_has_few_search_keys(spark):
    prints = spark.range(2000).select(F.xxhash64("id").alias("fp"))
    keys = F.size(simhash.search_keys(F.col("fp"), False)) + F.size(simhash.search_keys(F.col("fp"), True))
    assert prints.agg(F.avg(keys)).first()[0] < 65


@pytest.fixture
def no_broadcasts(spark):
    """Any broadcast of more than a few bytes fails, while Spark would choose one for every join of small tables."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "16b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_near_duplicates_are_not_gathered_in_the_driver(spark, no_broadcasts):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["red", "green", "blue", "grey"], k=60)) for _ in range(40)]
    texts += [f"{t} x" for t in texts[:20]] + texts[:10]
    docs = tables.written(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "texts")
    prints = [simhash_by_hand(t) for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = groups(range(len(texts)), close)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == expected
    assert {r.doc_id for r in simhash.one_of_each_group(docs).collect()} == set(expected.values())


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 64))
    near = base[:150] + rng.standard_normal((150, 64)) * 0.12 * np.linspace(0.5, 2.5, 150)[:, None]
    rows = [*base, *near, *base[:5], *(base[5:8] * 2)]
    values = [[float(np.float32(x)) for x in v] for v in rows]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0], []]
    data = [(i, v, 1) for i, v in enumerate([*values, *odd])]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>, vector int")).collect()}
    assert len(found) == len(data)
    exact = np.array(values)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    links = np.argwhere(np.tril(exact @ exact.T >= 0.95, -1))
    degree = np.bincount(links.ravel(), minlength=len(values))
    counted = np.array([found[i].n_links for i in range(len(values))])
    assert (counted <= degree).all()
    assert counted.sum() >= 0.95 * degree.sum() > 0
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(values), len(data)))
    assert found[450].component_id == 0 and found[0].n_links >= 1
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [64, 40, 7])
def test_each_pair_of_close_codes_is_found_once(spark, bits):
    # a large group of near copies, which meet in several bands, and codes that have little in common
    rng = random.Random(8)
    common = [rng.getrandbits(bits) for _ in range(2)]
    codes = [[c ^ sum({1 << rng.randrange(bits) for _ in range(rng.randint(0, 6))}) for c in common] for _ in range(60)]
    codes += [[rng.getrandbits(bits) for _ in range(2)] for _ in range(60)] + codes[:5]
    rng.shuffle(codes)
    signed = [[c - 2**64 if c >= 2**63 else c for c in pair] for pair in codes]
    coded = spark.createDataFrame(list(enumerate(signed)), "first_id long, code array<long>")
    expected = []
    for a in range(len(codes)):
        for b in range(a + 1, len(codes)):
            apart = [x ^ y for x, y in zip(codes[a], codes[b], strict=True)]
            shared = any((x >> low & 0xFFFF).bit_count() <= 1 for x in apart for low in range(0, bits, 16))
            if shared and sum(x.bit_count() for x in apart) <= 20:
                expected.append((a, b))
    assert sorted(map(tuple, embeddings.close_codes(coded, bits, 20).collect())) == expected


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(9)
    parts = [rng.standard_normal((n, size)) for n, size in ((60, 64), (20, 96), (1, 7))]
    # ids repeat between lengths, and each vector has a copy and a near copy
    data = [(3 * i + k, (v * (1 + 0.001 * (k == 2) * np.arange(len(v)))).tolist()) for part in parts for i, v in enumerate(part) for k in range(3)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, embeddings.near_duplicates(vectors).select("vec_id", "n_links", "component_id").collect()))
    assert found == sorted((i, 2, i - i % 3) for i, _ in data)


@pytest.fixture(scope="module")
def passages():
    """Made-up prose to plant and to hide in."""
    rng = random.Random(4)
    syllables = ["ta", "ren", "mo", "shi", "ka", "lu", "ver", "ost", "in", "é"]
    def text(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    return [text(30) for _ in range(6)], [text(rng.randint(20, 400)) for _ in range(60)]


def test_leaks(spark, passages):
    items, clean = passages
    rng = random.Random(6)
    planted = []
    for i, item in enumerate(items):
        edited = list(item)
        for at in (30, 90):
            edited[at] = "#" if edited[at] == " " else "z"
        planted += [(i, f"{clean[i]}. {item.upper()}! {clean[i + 9]}"), (i, "".join(edited)), (i, f"{item[40:]}\n{clean[i]}")]
    rng.shuffle(planted)
    texts = [*clean, *(t for _, t in planted), None, "", items[0][:30]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short"), (None, "x" * 99)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(clean) + k, item) for k, (item, _) in enumerate(planted)}
    for row in found:
        part = texts[row.doc_id][row.start : row.start + row.length]
        assert len(part) >= 64 and part == part.strip()
    assert {r.item_id for r in decontaminate.skipped_items(benchmark).collect()} == {90, 91}
    kept = {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {r.doc_id for r in found}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_of_items_without_an_id(spark, passages):
    items, clean = passages
    docs = spark.createDataFrame([(0, f"{clean[0]} {items[0]} {clean[1]} {items[1]}"), (1, clean[2]), (2, items[2])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, items[0]), (7, items[1]), (None, items[2])], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, None), (0, 7), (2, None)} and len(found) == 3
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()] == [1]


def test_a_long_benchmark_takes_several_passes(spark, passages, monkeypatch):
    items, clean = passages
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 200)
    docs = spark.createDataFrame([(i, f"{clean[i]} {item}") for i, item in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(6)}
    assert decontaminate.without_leaks(docs, benchmark).where(F.lit(True)).count() == 0
