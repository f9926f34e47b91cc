"""Source mixing against a plain water-filling computation."""

from __future__ import annotations

import random

import pytest

from starmart.llm import mixing
from tests.llm.rows import documents


def budgets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing what is left among open sources until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)  # texts made up for the test
    texts = [rng.choice([None, "", "  \n"]) if i % 17 == 0 else "w " * rng.randrange(1, 60) for i in range(900)]
    sources = [rng.choice(["b", "a", "a", "a", "é", "Z", None, "rare"]) if i else "" for i in range(900)]
    return documents(spark, texts, sources)


@pytest.mark.parametrize("range_rows", [50_000, 40])
def test_every_source_meets_its_budget(docs, range_rows, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 900
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert target == pytest.approx(budgets(sizes))
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], abs=1)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_mixed_rows_hold_the_words_taken(docs):
    twice = docs.union(docs.where("doc_id < 5"))
    expected = {}
    for r in mixing.mix_sources(twice).where("taken > 0").collect():
        expected[r["doc_id"]] = expected.get(r["doc_id"], 0) + r["taken"]
    found = {}
    mixed = mixing.mixed_documents(twice)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        found[r["doc_id"]] = found.get(r["doc_id"], 0) + len(r["text"].split())
        assert r["n_chars"] == len(r["text"])
    assert found == expected


def test_empty_table_and_texts(spark):
    assert mixing.mix_sources(documents(spark, ["a"]).limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
    assert mixing.mixed_documents(documents(spark, [None, ""])).count() == 0
