"""Toxicity: exact nearest neighbours, held-out accuracy and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from starmart.llm import toxicity
from starmart.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_index_finds_the_exact_neighbours():
    rng = random.Random(3)
    names = [f"t{i}" for i in range(40)]
    counts = [Counter(rng.choices(names, k=rng.randrange(1, 12))) for _ in range(700)]
    index = toxicity.Index({t: i for i, t in enumerate(names)}, np.linspace(0.5, 3, 40), np.zeros(700), list(range(700)))
    index.build(counts)
    dense = np.zeros((700, 40))
    for row, c in zip(dense, counts):
        term, weight = index.vector(c)
        row[term] = weight
    for i in range(0, 700, 23):
        nearest, cosines = index.nearest(counts[i], but=i)
        exact = dense @ dense[i]
        exact[i] = -1
        assert np.allclose(cosines, np.sort(exact)[::-1][: len(cosines)])
        assert np.allclose(exact[nearest], cosines)


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out()))
    rows = toxicity.score(docs, model).join(labels, "doc_id").where(toxicity.held_out()).collect()
    right = [(r["score"] >= 0.5) == (r["toxic"] == 1) for r in rows]
    assert len(rows) > 50 and np.mean(right) > 0.93
    clean = [r["score"] < 0.5 for r in rows if r["toxic"] == 0]
    assert np.mean(clean) > 0.97


def test_odd_texts(spark):
    """Insults here are made up for the test."""
    texts = [f"you are a stupid fool number {i}" if i % 2 else f"have a lovely day number {i}" for i in range(60)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(texts + ODD_TEXTS) and scores[1] > 0.9 and scores[0] < 0.1 and scores[60] < 0.1
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns


def made_up(rng: random.Random, words: list[str], insults: list[str]) -> str:
    """A made-up text of 58 words and two insults, if there are any."""
    text = rng.choices(words, k=58) + (rng.choices(insults, k=2) if insults else [])
    return " ".join(rng.sample(text, k=len(text)))


def test_rare_insults_of_a_minority_language(spark):
    """Few toxic examples have the second language's own insults, which are made up for the test."""
    rng = random.Random(5)
    many, few = [f"word{i}" for i in range(200)], [f"{i}wort" for i in range(200)]
    kinds = [(many, ["stupid", "fool"])] * 200 + [(many, [])] * 200 + [(few, ["dumm", "depp"])] * 30 + [(few, [])] * 30
    texts = [made_up(rng, *kind) for kind in kinds]
    labels = spark.createDataFrame([(i, int(bool(insults))) for i, (_, insults) in enumerate(kinds)], "doc_id long, toxic int")
    asked = [(few, ["dumm", "depp"])] * 20 + [(few, [])] * 20
    docs = documents(spark, texts + [made_up(rng, *kind) for kind in asked])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    found = [scores[len(texts) + i] >= 0.5 for i in range(40)]
    assert np.mean(found[:20]) > 0.85 and np.mean(found[20:]) < 0.15


def test_few_labels(spark):
    """Ten toxic examples are enough; the insults are made up for the test."""
    rng = random.Random(6)
    words = [f"word{i}" for i in range(200)]
    kinds = [["stupid", "fool", "idiot", "loser"]] * 10 + [[]] * 58 + [["stupid", "fool", "idiot", "loser"]] * 10 + [[]] * 10
    docs = documents(spark, [made_up(rng, words, insults) for insults in kinds])
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(68)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert np.mean([scores[i] >= 0.5 for i in range(68, 78)]) > 0.85
    assert np.mean([scores[i] >= 0.5 for i in range(78, 88)]) < 0.15


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()] == [0, 0]
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), none)).count() == 0
