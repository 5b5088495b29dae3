"""Duplicate search against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from episodic.llm import embeddings, exact, simhash
from episodic.operators.components import connected_components

DOCS = "doc_id long, text string, kept string"  # the last name clashes with a result column


def groups(n, pairs):
    """Smallest reachable position of every position."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def odd_texts():
    rng = random.Random(5)
    words = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa"]
    long = " ".join(rng.choice(words) for _ in range(400))
    texts = ["", None, " \t\n", "a", "A", "a b c", "long " * 20_000, long, long + " end", long.replace("alpha", "alpha ", 3)]
    texts += [long[:1000] + rng.choice(words) + long[1000:] for _ in range(12)]
    return texts + ["same text"] * 30 + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_groups_equal_brute_force(spark, docs):
    texts = [t or "" for t in odd_texts()]
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t) for t in texts]
    found = {r.doc_id: r for r in exact.copy_groups(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j]), j))
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == i)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in found.items() if r.kept)


def test_a_group_that_fills_many_partitions_is_one_group(spark):
    rows = [(i, "copy of one text" if i % 3 else f"text {i}", None) for i in range(3000)] + [(7, "copy of one text", None)]
    many = spark.createDataFrame(rows, DOCS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact.copy_groups(many).filter("keep_id = 1").collect()
        kept = exact.without_copies(many).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 2001 and {r.group_size for r in found} == {2001}
    assert sum(r.kept for r in found) == 1  # though the rows repeat an identifier
    assert kept == 1001


def test_fingerprints_follow_the_definition(spark):
    text = "One two  THREE four\tfive Äpfel one two three four"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    majority = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == majority
    assert simhash.fingerprint("two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_near_duplicates_equal_brute_force(spark, docs):
    prints = [simhash.fingerprint(t, 4) for t in odd_texts()]
    linked = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert [found[i].component_id for i in range(len(prints))] == groups(len(prints), linked)
    assert [int(found[i].fingerprint, 16) for i in range(len(prints))] == prints
    kept = simhash.without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns and kept.count() == len(set(groups(len(prints), linked)))


@pytest.mark.parametrize("chunk", [16_384, 40])
def test_links_between_dense_fingerprints_are_not_lost(spark, monkeypatch, chunk):
    """Chains of fingerprints a few bits apart, also where groups are cut into chunks."""
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(400):
        new = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            new ^= 1 << bit
        prints.append(new)
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.linked_fingerprints(rows, 4).collect()]
    at = {p: i for i, p in enumerate(prints)}
    expected = groups(len(prints), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    assert groups(len(prints), [(at[a], at[b]) for a, b in links]) == expected


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, x) for x in range(101, 200)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = groups(401, links)
    assert found == {n: root[n] for pair in links for n in pair if pair[0] != pair[1]} | {n: root[n] for n in found}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [4096, 50])
def test_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "_FEW", 64)
    rng = np.random.RandomState(2)
    centres = rng.randn(30, 16)
    near = centres[rng.randint(0, 30, 250)] + 0.25 * rng.randn(250, 16)
    rows = [[float(x) for x in v] for v in [*near, *(near[:5] * 1e-30), *(near[5:9] * 1e30)]] + [[float(x) for x in near[0]]] * 20
    usable = len(rows)
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    unit = np.array([np.array(v) / max(map(abs, v)) for v in rows[:usable]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = groups(len(rows), [*zip(*np.nonzero(linked)), (len(rows) - 1, len(rows) - 2)])
    assert len(found) == len(rows)
    for i in range(len(rows)):
        links = int(linked[i].sum()) if i < usable else int(i >= len(rows) - 2)
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, root[i], root[i] == i), i


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact.copy_groups(docs).count() == exact.without_copies(docs).count() == 0
    assert simhash.near_duplicates(docs, 4, 4).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_rows_without_identifier(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", None), (3, "a", None), (None, "b", None)], DOCS)
    found = exact.copy_groups(docs).orderBy(F.desc("group_size"), F.col("doc_id").desc_nulls_last()).collect()
    assert [(r.doc_id, r.keep_id, r.kept) for r in found[:1]] == [(3, 3, True)]
    assert exact.without_copies(docs).count() == 2
    assert simhash.without_near_duplicates(docs, 4, 4).count() == 4
