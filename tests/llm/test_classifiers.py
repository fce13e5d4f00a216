"""Language, toxicity and quality: exact parts against brute force, models by held-out accuracy."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from nerforge.llm.languages import identify_languages, learn_languages
from nerforge.llm.quality import learn_quality, score_quality
from nerforge.llm.samples import labelled_sample
from nerforge.llm.toxicity import compile_terms, find_terms, learn_toxicity, score_toxicity

# Word lists made up for the tests.
WORDS = {"aa": ["tobe", "walk", "with", "thorn", "shall"], "bb": ["être", "çavoi", "leaux", "queoir", "ment"],
         "cc": ["слово", "дело", "время", "дом", "река"]}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_languages_on_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    filters = learn_languages(spark.createDataFrame([*rows[:90], (None, None, "aa"), (None, "1 2", "zz"), (7, "walk", None)],
                                                    "doc_id long, text string, lang string"))
    assert sorted(filters.names) == ["aa", "bb", "cc"]
    odd = [(900, None, None), (901, "", None), (902, "12 !?", None), (903, "a", None), (904, text("bb") * 3000, "bb"), (904, None, "bb")]
    docs = spark.createDataFrame([*rows[90:], *odd], "doc_id long, text string, score string")
    got = [(r["doc_id"], r["lang_pred"], r["score"]) for r in identify_languages(docs, filters).collect()]
    assert [(i, lang) for i, lang, _ in got[:30]] == [(i, lang) for i, _, lang in rows[90:]]
    assert [lang for _, lang, _ in got[30:33]] == ["und"] * 3 and got[33][1] in filters.names
    assert (got[34][1], got[35][1]) == ("bb", "und") and all(0 <= score <= 1 for *_, score in got)
    assert identify_languages(docs.limit(0), filters).count() == 0


def test_languages_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first()["lang_pred"] == "und"


def test_term_automaton_finds_what_edit_distances_say():
    terms, rng = ["trash", "clown", "worthless", "réeux", "mad", "abab", "ababab"], random.Random(2)
    texts = [None, "", "mad", "!", "x" * 5000]
    for _ in range(300):
        words = []
        for word in rng.choices([*terms, "crown", "the"], k=rng.randrange(12)):
            at = rng.randrange(len(word))
            words.append(rng.choice([word, word[:at] + word[at + 1:], word[:at] + rng.choice("aé9Z") + word[at + rng.randrange(2):]]))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    expected = []
    for i, text in enumerate(texts):
        for match in re.finditer(r"[^\W_]+", text or ""):
            word = match[0].lower()
            near = [d for t in terms if len(word) < 99 and (d := edit_distance(word, t)) <= (len(t) >= 5)]
            if near and word != "crown":
                expected.append((i, match.start(), len(word), min(near)))
    hits = find_terms(pa.array(texts), compile_terms(terms, ["crown"]))
    assert list(zip(*(hits[k].tolist() for k in ("text", "start", "length", "edits")), strict=True)) == expected


def test_quoted_terms_are_told_apart():
    hits = find_terms(pa.array(['she wrote “you clown” to me', 'you clown', '"x" ' + "word " * 30 + 'clown']), compile_terms(["clown"]))
    assert hits["quoted"].tolist() == [True, False, False]


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: bad ones shout and hold one of two invented insults."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        words = [rng.choice("alder birch cedar elm fir hazel larch maple oak pine".split()) for _ in range(25)]
        if bad:
            words[rng.randrange(25)] = rng.choice(["grumbletoad", "snotweasel"])
            words = [w.upper() + "!!" if rng.random() < 0.6 else w for w in words]
        rows.append((i, " ".join(words), int(bad)))
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
            spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, None)], "doc_id long, bad int"))


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_models_on_held_out_labels(spark, labelled, kind):
    docs, labels = labelled
    sample = labelled_sample(docs, labels.filter("doc_id < 400"), "bad", most=150)
    assert sample.groupBy("label").count().filter("count > 150").count() == 0
    learn, score = {"toxicity": (learn_toxicity, score_toxicity), "quality": (learn_quality, score_quality)}[kind]
    model = learn(sample)
    held_out = score(docs, model).join(labels, "doc_id").filter("doc_id >= 400")
    assert held_out.filter("(score >= 0.5) = (bad = 1)").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "!" * 9, None), (3, "pine " * 100000, None)], "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in score(odd, model).collect())
    assert score(odd.limit(0), model).count() == 0


def test_a_misspelled_insult_is_found(spark, labelled):
    docs, labels = labelled
    model = learn_toxicity(labelled_sample(docs, labels, "bad", most=300), terms=["grumbletoad", "snotweasel"])
    texts = spark.createDataFrame([(1, "you snotweesel"), (2, "you birch")], "doc_id long, text string")
    hits = {r["doc_id"]: [(h["start"], h["edits"]) for h in r["hits"]] for r in score_toxicity(texts, model).collect()}
    assert hits == {1: [(4, 1)], 2: []}


def test_models_without_labels(spark, labelled):
    docs, labels = labelled
    sample = labelled_sample(docs, labels.limit(0), "bad", most=10)
    assert {r["score"] for r in score_toxicity(docs, learn_toxicity(sample)).collect()} == {0.5}
    assert {r["score"] for r in score_quality(docs, learn_quality(sample)).collect()} == {0.5}
