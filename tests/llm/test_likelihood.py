"""Text likelihoods: counts against plain counting, the network against its definition."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import likelihood
from starmart.llm.recurrent import Scorer, Shape, Trainer, initial
from tests.llm.rows import ODD_TEXTS, documents


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split() + [b""]


def test_base_scores_and_probabilities(spark, monkeypatch):
    rng = random.Random(2)  # texts made up for the test
    texts = [" ".join(rng.choice(["one", "Two", "three", "four", f"n{rng.randrange(200)}"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = documents(spark, texts + ODD_TEXTS)
    training = docs.where(F.col("doc_id") % 3 > 0)
    counts = Counter(w for r in training.collect() for w in tokens(r["text"]))
    total, distinct = sum(counts.values()), len(counts)
    for common in (10, 1000):  # with and without tokens looked up in the join
        monkeypatch.setattr(likelihood, "COMMON", common)
        rows = likelihood.log_likelihoods(docs, training).collect()
        assert len(rows) == len(texts) + len(ODD_TEXTS)
        for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), texts + ODD_TEXTS):
            words = tokens(text)
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    assert likelihood.log_likelihoods(docs.limit(0), training.limit(0)).count() == 0
    unseen = likelihood.log_likelihoods(docs, training.limit(0))
    assert unseen.where("abs(base_score) > 1e-9 OR n_known > 0 OR isnan(score)").count() == 0


def test_words_follow_what_they_are_seen_to_follow(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "ROUND_SHARE", 4)  # the few made-up texts are all used once
    rng = random.Random(4)  # texts made up for the test: each word settles the next one
    texts = []
    for _ in range(3000):
        start = rng.randrange(20)
        texts.append(" ".join(f"w{(start * 3**i) % 20}" for i in range(150)))
    rows = likelihood.log_likelihoods(documents(spark, texts), documents(spark, texts[:2700]).coalesce(1))
    better = rows.where("doc_id >= 2700").agg(F.sum("score"), F.sum("base_score")).first()
    assert better[0] > 0.8 * better[1]


def test_network_learns_from_every_training_text(spark, monkeypatch):
    learnt = []

    def learn(docs, model):
        learnt.extend(row["doc_id"] for row in docs.collect())
        return model.parameters

    monkeypatch.setattr(likelihood, "_learnt", learn)
    docs = documents(spark, ["some words"] * 200)  # texts made up for the test
    likelihood.fit(docs, likelihood.token_counts(docs))
    assert sorted(learnt) == sorted(row["doc_id"] for row in docs.collect())


def test_network_scores_sum_to_one():
    shape = Shape(7)
    scorer = Scorer(shape, initial(shape, np.arange(1, 8)))
    pairs = np.array([[a, b] for a in range(7) for b in range(7)])
    scores = scorer.score(pairs.ravel(), np.full(len(pairs), 2), first=0)
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)
    # A text's score doesn't depend on its neighbours.
    mixed = scorer.score(np.array([3, 1, 1, 4, 2, 6]), np.array([1, 4, 1]), first=0)
    assert mixed[1] == pytest.approx(scorer.score(np.array([1, 1, 4, 2]), np.array([4]), first=0)[0], abs=1e-4)


def test_slopes_follow_the_loss():
    shape, rng = Shape(11), np.random.default_rng(1)
    flat = initial(shape, np.ones(11)).astype(np.float64)
    words, sizes = rng.integers(0, 11, 17), np.array([9, 5, 3])
    trainer = Trainer(shape, flat)
    trainer._update = lambda: None
    trainer.learn(words, sizes, first=0)
    for place in rng.integers(0, shape.size, 60):
        more, less = flat.copy(), flat.copy()
        more[place] += 1e-5
        less[place] -= 1e-5
        change = Scorer(shape, more).score(words, sizes, 0).sum() - Scorer(shape, less).score(words, sizes, 0).sum()
        assert trainer.slope[place] == pytest.approx(-change / 2e-5 / len(words), abs=1e-4)


def test_windows_stay_full_beside_a_long_text():
    sizes = np.array([9000, *[20] * 4000])  # texts made up for the test
    words, shape = np.random.default_rng(1).integers(1, 7, sizes.sum()), Shape(7)
    trainer, learnt = Trainer(shape, initial(shape, np.ones(7))), []
    window = trainer._window
    trainer._window = lambda given, target, inside, *more: learnt.append(target[inside]) or window(given, target, inside, *more)
    trainer.learn(words, sizes, first=0)
    assert (np.bincount(np.concatenate(learnt)) == np.bincount(words)).all()
    assert trainer.updates < 1.2 * len(words) / max(len(x) for x in learnt)
