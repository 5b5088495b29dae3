"""Merkle manifest, web archives and spelling variants against plain Python.

All texts and pages are made up for the tests."""

import glob
import hashlib
import io
import os
import random
import struct

import pytest
import zstandard

from episodic.llm import merkle, spelling, warc

DOC = "doc_id long, lang string, text string, name string, size long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level):
    """(root, for each leaf its siblings with their side) by the definition."""
    ways, level, places = [[] for _ in level], list(level), list(range(len(level)))
    while len(level) > 1:
        for way, place in zip(ways, places):
            way.append((level[place ^ 1], place % 2) if (place ^ 1) < len(level) else None)
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], ways


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_against_the_definition(spark, monkeypatch, levels):
    """Three steps of stored nodes, or a single one; clashing column names; nulls."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    docs = [(i, [None, "en", "de", "ü"][i % 7 % 4], None if i == 5 else "x" * (i % 3), "n", i) for i in range(43)]
    columns = ("doc_id", "text", "size")
    leaf = lambda d: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d[0], d[2], d[4])])
    manifest = merkle.build_manifest(spark.createDataFrame(docs, DOC), columns)
    changed = [(*d[:4], d[4] + (d[0] == 8)) for d in docs if d[0] != 9]
    found = {r.doc_id: r for r in merkle.verify(manifest, spark.createDataFrame(changed, DOC)).collect()}
    groups = sorted({d[1] for d in docs}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(d) for d in docs if d[1] == g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    for group, (subroot, ways), top in zip(groups, trees, tops):
        for d, way in zip([d for d in docs if d[1] == group], ways):
            r = found.pop(d[0])
            assert (r.leaf, r.subroot, r.root) == (leaf(d), subroot, root)
            assert r.proof_sha256 == sha(*[s[0] for s in way + top if s])
            assert r.verified == (d[0] not in (8, 9)) and (r.folded_root == root) == r.verified
    assert not found


def test_manifest_of_no_or_repeated_documents(spark):
    empty = spark.createDataFrame([], DOC)
    manifest = merkle.build_manifest(empty, ("doc_id", "text"))
    assert manifest.root is None and merkle.verify(manifest, empty).count() == 0
    twice = spark.createDataFrame([(1, "en", "a", "", 1), (1, "en", "a", "", 1), (None, "en", None, "", 1)], DOC)
    assert [r.verified for r in merkle.verify(merkle.build_manifest(twice, ("doc_id", "text")), twice).collect()] == [True] * 3


def test_archives_round_trip(spark, scratch_dir):
    rng = random.Random(3)
    body = lambda n: "<html><body>" + "".join(rng.choice(["<p>red ", "<p>grün ", "<div>\r\n\r\n", "P*M\x18 "]) for _ in range(n))
    shared = body(600)
    pages = [(i, f"http://example.org/{i}", body(rng.randrange(1, 400))) for i in range(150)]
    pages += [(200, "http://example.org/a b", shared), (201, None, shared), (202, "x", shared), (203, "x", None), (204, "x", ""), (None, "x", "short")]
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder, "2026-05-04T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, folder, payloads=True).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        r, payload = found["" if page_id is None else str(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (200, 201)
        assert (r.record_type, r.refers_to, bytes(r.payload)) == (("revisit", "202", b"") if revisit else ("response", None, payload))
    # Each file is a Zstandard stream that any reader can open with the dictionary in its first frame.
    for name in glob.glob(os.path.join(folder, "part-*")):
        data = open(name, "rb").read()
        magic, size = struct.unpack("<II", data[:8])
        assert magic == warc.DICTIONARY_MAGIC and size > 0
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        records = reader.stream_reader(io.BytesIO(data[8 + size :]), read_across_frames=True).read()
        assert records.startswith(b"WARC/1.1\r\n")


def test_archives_of_nothing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2026-05-04T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_against_all_pairs(spark):
    rng = random.Random(4)
    stems = ["letter", "lettre", "zürich", "abcdefgh", "aaaaaa", "aaaaaaa"]
    words = {}
    for _ in range(150):
        word = list(rng.choice(stems))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "e", "t", "ü", "x"])
        words["".join(word)] = rng.choice([1, 4, 5, 6, 25, 26, 130, 700])
    texts = [(f"{w.upper() if w.isascii() else w}, " * n,) for w, n in words.items()] + [(None,), ("",), ("日本 Ж short",)]
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(texts, "text string")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    form = {}
    for w, n in kept.items():
        most = min((o for o in kept if near(w, o)), key=lambda o: (-kept[o], o), default=None)
        form[w] = most if most and kept[most] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert found == {w: (form[w], root(w), n, sum(near(w, o) for o in kept), kept.get(form[w])) for w, n in kept.items()}
    assert any(form.values()) and any(root(w) != form[w] for w in kept if form[w])


def test_variants_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_signatures_are_never_broadcast(spark):
    words = spark.createDataFrame([("letter",), ("lettre",)], "word string")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
