"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import periods
from starmart.llm.words import Numbers, numbered
from tests.llm.rows import ODD_TEXTS, documents


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with its smallest period, by comparing all lags."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(6))
def test_same_runs_as_all_lags(seed):
    rng = random.Random(seed)  # texts made up for the test
    texts = []
    for _ in range(80):
        text = []
        while rng.random() < 0.8:
            unit = [rng.choice(b"abc"[: rng.randrange(1, 4)]) for _ in range(rng.choice([1, 2, 3, 7, 9, 16, 17, 33, 60]))]
            text += (unit * rng.randrange(1, 8))[: rng.randrange(1, 400)]
        texts.append([bytes([c]) for c in text])
    found = periods.periodic_runs(*numbered(texts, Numbers()))
    for i, text in enumerate(texts):
        assert [tuple(r) for r in found[found[:, 0] == i][:, 1:].tolist()] == plain_runs(text)


def test_rows_and_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "say it " * 9 + "once", "x y " * 200_000]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in periods.with_periodic_runs(docs.union(docs)).collect()}
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == b" ".join(w for w, k in zip(words, kept) if k).decode()
    assert rows[len(texts) - 1]["collapsed"] == "x y" and rows[len(texts) - 2]["collapsed"] == "say it once"
    digests = periods.run_digests(docs)
    assert digests.count() == len(texts) and digests.where("doc_id = 1 AND start IS NULL AND n_runs = 0").count() == 1
    assert tuple(digests.where(f"doc_id = {len(texts) - 2}").first())[1:6] == (1, 0, 18, 2, 9000)
    assert periods.run_digests(docs.limit(0)).count() == 0
