"""Classifiers by held-out accuracy, tokens against the library, and surrogates.
All texts, people and credentials here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from episodic.llm import pieces, quality, surrogates, toxicity

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo".split()


def prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents of which a third is decorated junk and a third holds insults,
    also inflected ones, plus odd rows without labels."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(900):
        words = prose(rng, rng.randint(5, 200))
        if bad := i % 3 == 0:
            words = [w + rng.choice(["%%%", "&&&", "***"]) for w in words]
        if toxic := i % 3 == 1:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["numskull", "blockhead", "zwergol" + rng.choice(SYLLABLES)]))
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(1000, None, None), (1001, "", "x"), (1002, "word " * 50_000, "x"), (None, "ba be", "x"), (5, "ba be bi", "x")]
    labels += [(1001, None, None), (5, None, 0), (7777, 1, 1), (None, 1, 0)]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out(scores, labels, label):
    rows = scores.join(labels.filter("doc_id < 900"), "doc_id").filter("doc_id % 4 = 0 and doc_id > 5").select("score", label).collect()
    assert len(rows) > 200
    return np.mean([(r.score >= 0.5) == bool(r[1]) for r in rows])


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    scores = quality.quality_scores(docs, labels, F.col("doc_id") % 4 != 0)
    assert held_out(scores, labels, "quality") > 0.98
    assert scores.count() == docs.count() and scores.filter("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_of_held_out_documents_and_their_spans(labelled):
    docs, labels = labelled
    scores = toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 4 != 0).cache()
    assert held_out(scores, labels, "toxic") > 0.98
    assert scores.count() == docs.count() and scores.filter("score is null or score < 0 or score > 1").count() == 0
    texts = {r.doc_id: r.text for r in docs.filter("doc_id < 900").collect()}
    for r in scores.filter("doc_id = 4 or doc_id = 16 or doc_id = 28").collect():
        raw = texts[r.doc_id].encode()
        spans = [raw[s.start : s.start + s.length].decode() for s in r.spans]
        assert spans == [w for w in texts[r.doc_id].split() if w in ("numskull", "blockhead") or w.startswith("zwergol")]
    whole = toxicity.toxicity_scores(docs, labels, F.lit(True), keep=True).select("row.*")
    assert whole.columns == docs.columns


def test_rare_toxic_words_are_learned_from_all_labels(spark, monkeypatch):
    """A word of one toxic document in twenty, far below what a small sample shows."""
    monkeypatch.setattr(toxicity, "SAMPLE", 100)
    rng, docs, labels = random.Random(5), [], []
    for i in range(2400):
        words = prose(rng, 30)
        if toxic := i % 8 == 0:
            words.insert(rng.randrange(30), "quorfle" if i % 160 == 0 else "numskull")
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = toxicity.toxicity_scores(docs, labels, F.col("doc_id") >= 480)
    assert {r.doc_id for r in scores.filter("doc_id < 480 and score >= 0.5").collect()} == set(range(0, 480, 8))


def test_marginals_equal_enumeration():
    """Forward-backward against the sum over all tag sequences."""
    rng, stay, bias = np.random.RandomState(0), np.array([[0.4, -0.3], [-0.6, 0.5]]), -1.0
    evidence = np.concatenate([np.full(30, bias), rng.randn(5), np.full(30, bias)])
    chain = toxicity.marginals(evidence[30:35], np.array([0, 5]), bias, stay)[0]
    # Transfer matrices over the long chain, unknown words included.
    forward = [np.array([1.0, np.exp(evidence[0])])]
    for e in evidence[1:]:
        forward.append((forward[-1] @ np.exp(stay)) * [1.0, np.exp(e)])
    backward = [np.ones(2)]
    for e in evidence[:0:-1]:
        backward.append(np.exp(stay) @ (backward[-1] * [1.0, np.exp(e)]))
    odds = [np.log((f * b)[1] / (f * b)[0]) for f, b in zip(forward, reversed(backward), strict=True)]
    assert np.allclose(chain, odds[30:35], atol=1e-8)


def test_scores_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    none = labels.filter("false")
    assert {r.score for r in quality.quality_scores(docs, none, F.lit(True)).select("score").distinct().collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, none, F.lit(True)).select("score").distinct().collect()} == {0.0}
    assert quality.quality_scores(docs.filter("false"), labels, F.lit(True)).count() == 0


def test_tokens_equal_the_library(spark, model_file):
    rng = random.Random(9)
    texts = [None, "", " ", "  a  b ", "▁a b", "\x00a\x01", "<s> hi </s>", "a\r\n\tb", "a" * 5001, "ha" * 900, " " * 37 + "x", "日本語 𝔘𝔫𝔦 🙂🙂", "<0x0A>\n\n", "word " * 50_000]
    texts += ["".join(rng.choices("abcdehilnorstuw  ..,ABC012éüß\n日🙂", k=rng.randint(1, 90))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected = library.encode([t or "" for t in texts])
    coded = {r.doc_id: r for r in pieces.encode_documents(docs, model_file).collect()}
    counted = {r.doc_id: r for r in pieces.count_tokens(docs, model_file).collect()}
    assert [coded[i].ids for i in range(len(texts))] == expected
    assert [coded[i].decoded for i in range(len(texts))] == library.decode(expected)
    assert [(counted[i].n_tokens, counted[i].n_bytes) for i in range(len(texts))] == [(len(x), len((t or "").encode())) for x, t in zip(expected, texts, strict=True)]
    assert pieces.count_tokens(docs.filter("false"), model_file).count() == 0


def test_every_text_is_compared_with_the_library(model_file, monkeypatch):
    with open(model_file, "rb") as file:
        vocabulary = pieces.Vocabulary(file.read())
    texts = pa.array([" one two", "", " three four", " five"])
    assert vocabulary.first_difference(texts, *vocabulary.encode(texts)) is None
    ids, bounds = vocabulary.encode(texts)
    ids = ids.copy()
    ids[-1] += 1
    assert vocabulary.first_difference(texts, ids, bounds) == 3
    monkeypatch.setattr(pieces, "ENCODE_BLOCK", 50)
    long = pa.array([" " + " ".join(["some", "words", "日本", "", "x"] * 40)])
    assert vocabulary.first_difference(long, *vocabulary.encode(long)) is None
    assert vocabulary.library_ids(long[0].as_py()[1:]) == vocabulary.library.encode(long[0].as_py()[1:])


def test_surrogates_keep_format_distinctness_and_coreference(spark):
    texts = [
        "Write to jane.doe42@mail.example.com or call +1 (555) 010-9999.",
        "JANE.DOE42@mail.example.com paid with 4111 1111 1111 1111 from 10.1.2.255, call +1 555 010 9999",
        "Mrs. Emma Woodhouse met Mr. Jack Árbol; SSN 123-45-6789, password=0123abcdef",
        "Nothing personal in 2024, version 3.1, or $5.",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    kinds = [[e.kind for e in r.entities] for r in found]
    assert kinds == [["email", "phone"], ["email", "card", "ip", "phone"], ["name", "name", "ssn", "credential"], [], [], []]
    assert [r.text for r in found[3:]] == texts[3:]
    for r in found:
        for e in r.entities:
            assert r.text[e.start : e.start + len(e.surrogate)] == e.surrogate and e.surrogate not in texts[r.doc_id]
    email, phone = (e.surrogate for e in found[0].entities)
    assert found[1].entities[0].surrogate == email
    assert [c for c in phone if c.isdigit()] == [c for c in found[1].entities[3].surrogate if c.isdigit()]
    card = [int(c) for c in found[1].entities[1].surrogate if c.isdigit()]
    assert card[-1] == surrogates._check_digit(card[:-1])
    assert found[2].entities[0].surrogate.split()[1] in surrogates.GIVEN_NAMES["female"]
    assert found[2].entities[1].surrogate.split()[1] in surrogates.GIVEN_NAMES["male"]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("name", x) for x in ("Mr John Ronald Tolkien", "Señora María del Carmen García", "Herr von Goethe", "Mr J. Smith", "Mr J. R. R. Tolkien", "Herr Dr. Karl-Heinz Maier", "Madame d'Estaing")]
    + [("email", x) for x in ("иван@example.com", "élodie@example.fr", "o'neil@example.org")]
    + [("phone", x) for x in ("06 12 34 56 78", "06.12.34.56.78", "030 12345678", "(030) 1234567", "089/123456", "020 7946 0958", "612 345 678")],
)
def test_personal_data_is_found_whole(kind, value):
    """Invented people and numbers."""
    found = [(m.lastgroup, m[0]) for m in surrogates.FINDER.finditer(f"so {value}, then")]
    assert found == [(kind, value)] and surrogates.HINT.search(value)
    new = surrogates.Surrogates("k")(kind, value)
    assert new != value
    if kind == "name":
        old, new = ({*x.replace(".", " ").split()} for x in (value, new))
        assert old & new <= {*surrogates.TITLES, *surrogates.PARTICLES}


def test_text_around_personal_data_stays():
    texts = ["on 05.06.2024 12:30", "05-06-2024", "in 2024 1234567 rows", "0.12 34", "Mr and Mrs", "x @ y.com"]
    assert [m[0] for t in texts for m in surrogates.FINDER.finditer(t)] == []
    assert [m[0] for m in surrogates.FINDER.finditer("Mr Smith's dog met Mrs Jones. The end")] == ["Mr Smith", "Mrs Jones"]


def test_names_keep_coreference_and_gender():
    """Invented people."""
    name = surrogates.Surrogates("k").name
    assert name("Dr Karl Martin").split()[-1] == name("Dr Martin").split()[-1]
    for row, given in (("male", "Robert"), ("female", "Jennifer"), ("male Cyrillic", "Иван"), ("female Greek", "Ελένη")):
        assert name(f"Dr {given} Xu").split()[1] in set(surrogates.GIVEN_NAMES[row]) - {given}
    assert len(surrogates._GIVEN) == sum(map(len, surrogates.GIVEN_NAMES.values()))


def test_surrogates_never_merge_values(spark):
    permute = surrogates.Permutation(b"k")
    values = [[a, b, c] for a in range(5) for b in range(3) for c in range(7)]
    images = [permute(v, [5, 3, 7], "x") for v in values]
    assert sorted(images) == values and all(a != b for a, b in zip(values, images, strict=True))
    rows = [(i, f"call 555-{i % 700:03d}-0000 or a{i % 400}@b.org") for i in range(1500)]
    assert surrogates.collisions(surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k")).count() == 0


def test_long_words_without_any_cut(model_file):
    with open(model_file, "rb") as file:
        vocabulary = pieces.Vocabulary(file.read())
    words = ["x" * 3000, "abab" * 500, "notaword" * 200]
    assert vocabulary.count_pretokens(pa.array(words)).tolist() == [len(vocabulary.encode_pretoken(w)) for w in words]


def test_every_letter_of_a_name_is_replaced():
    """Made-up names with letters outside the common alphabets."""
    under = surrogates.Surrogates("made-up key")
    for name in ("Åß", "Ç", "Ώ", "Ñuñ", "Żółć", "Øystein", "Ґалаґан"):
        new = under.name(name)
        assert len(new) == len(name) and sum(a == b for a, b in zip(name, new)) <= len(name) // 2, (name, new)
        assert [c.isupper() for c in new] == [c.isupper() for c in name]
