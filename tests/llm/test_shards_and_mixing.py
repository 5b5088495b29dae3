"""Sharding and mixing against their laws, on small rows made up for the tests."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from episodic.llm import mixing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        text = "word " * rng.randint(0, 60)
        rows.append((i, text, rng.choice(["en", "en", "de", None]), "hot" if i % 3 else f"s{i % 7}", len(text), "x"))
    rows += [(2000 + i, "one text copied often", "en", "hot", 21, "x") for i in range(500)]
    return rows + [(3000, None, None, None, None, None), (3001, "é" * 3000, "fr", "s1", 3000, "x"), (1, "repeated", "en", "s1", 8, "x"), (1, "repeated", "en", "s1", 8, "x")]


@pytest.mark.parametrize("shards", [16, 5, 1])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, rows, shards):
    placed = sharding.kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards, ["lang", "n_chars", "source"]).collect()
    assert len(placed) == len(rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == sorted((x[0], len((x[1] or "").encode()) + 1, zlib.crc32((x[1] or "").encode())) for x in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(shards))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    mean, largest = sum(sizes.values()) / shards, max(r.size for r in placed)
    assert all(abs(x - mean) <= largest + 0.05 * mean for x in sizes.values())


def test_slots_stay_gapless_when_a_shard_is_numbered_in_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(sharding, "_NUMBERED", 20)
    placed = sharding.kd_tree_shards(spark.createDataFrame(rows, SCHEMA), 4, ["lang"])
    assert placed.groupBy("shard").agg((F.max("slot") + 1 - F.count_distinct("slot")).alias("gap"), (F.count("*") - F.count_distinct("slot")).alias("twice")).filter("gap <> 0 or twice <> 0").count() == 0


def test_shards_of_an_empty_table(spark):
    assert sharding.kd_tree_shards(spark.createDataFrame([], SCHEMA), 16, ["lang"]).count() == 0


def share(budget, groups):
    """Water-filling of a budget over (most, weight) groups, by bisection."""
    low, high = 0.0, 1e12
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(m, middle * w) for m, w in groups) < budget else (low, middle)
    return [min(m, high * w) for m, w in groups]


def test_budgets_go_to_siblings_before_ancestors(spark):
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 30.0, ("b", "y"): 5.0, ("c", "x"): 500.0}
    weights = {("a",): 2.0, ("a", "x"): 3.0}
    table = spark.createDataFrame([(*k, v, v) for k, v in supply.items()], "p string, q string, tokens double, most double")
    found = {(r.p, r.q): r.budget for r in mixing.budgets(table, ["p", "q"], 300.0, weights).collect()}
    tops = dict(zip("abc", share(300.0, [(110.0, 2.0), (35.0, 1.0), (500.0, 1.0)]), strict=True))
    expected = {}
    for top, budget in tops.items():
        leaves = [k for k in supply if k[0] == top]
        expected |= dict(zip(leaves, share(budget, [(supply[k], weights.get(k, 1.0)) for k in leaves]), strict=True))
    assert found == pytest.approx(expected, rel=1e-6)
    assert found[("a", "x")] == pytest.approx(10.0)  # a small source gives all it has


@pytest.mark.parametrize(("portion", "epochs"), [(0.3, 1), (1.0, 1), (1.5, 3)])
def test_mixture_meets_its_budget(spark, rows, portion, epochs):
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, portion, {("en",): 2.0}, epochs=epochs, seed=3)
    assert mixed.columns == [*docs.columns, "epoch"]
    found = [tuple(r) for r in mixed.collect()]
    tokens = lambda part: sum(len((r[1] or "").split()) for r in part)
    leaves = len({(r[2], r[3]) for r in rows})
    assert abs(tokens(found) - portion * tokens(rows)) <= 30 * leaves + 1
    assert max(r[-1] for r in found) < epochs
    if portion == 1.0:
        assert sum(1 for r in found if r[1]) == sum(1 for r in rows if r[1])
    again = mixing.mix(docs.repartition(7), levels, portion, {("en",): 2.0}, epochs=epochs, seed=3)
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in again.collect())


def test_mixture_of_an_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA), {"lang": F.col("lang")}, 0.5).count() == 0


def test_mixing_keeps_or_replaces_a_column_named_epoch(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", "jurassic") for i in range(20)], "doc_id long, text string, lang string, epoch string")
    mix = lambda **kw: mixing.mix(docs, {"lang": F.col("lang")}, 1.0, seed=1, **kw)
    assert {r.epoch for r in mix(epoch_col=None).collect()} == {"jurassic"}
    assert {r.epoch for r in mix().collect()} == {0}
