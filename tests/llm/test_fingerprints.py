"""Document fingerprints: successors, edits and resistance to shifts."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, documents


def prose(seed: int, n: int = 400) -> str:
    """Random words, made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_every_document_meets_its_successor(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        texts = [*ODD_TEXTS, *map(prose, range(30))]
        rows = {r["doc_id"]: r for r in fingerprints.edit_fingerprints(documents(spark, texts).repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, other = text or "", texts[i - 1] or ""
        changed = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        row = rows[i]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        own, new, following = (fingerprints.chunk_sets([t.encode()])[0] for t in (text, changed, other))
        assert row["fingerprint"] == fingerprints.fingerprint(own) and fingerprints.parse(row["fingerprint"]) == own
        assert row["edited_fingerprint"] == fingerprints.fingerprint(new)
        assert row["near_edited"] == fingerprints.containment(own, new)
        assert row["near_next"] == fingerprints.containment(own, following)
    assert rows[len(texts) - 1]["near_edited"] == pytest.approx(0.5, abs=0.1)
    assert rows[len(texts) - 1]["near_next"] < 0.05


def test_chunks_cover_the_text_and_resist_shifts():
    text = prose(1, 2000).encode()
    own, shifted = fingerprints.chunk_sets([text, b"a few new words first " + text])
    assert sum(own.values()) == len(text)
    assert fingerprints.containment(own, shifted) > 0.98
    assert max(own.values()) <= fingerprints.MAX_CHUNK


def test_repeated_rows_and_tables_without_rows(spark):
    docs = documents(spark, [prose(1), None])
    rows = fingerprints.edit_fingerprints(docs.union(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 0, 1, 1]
    assert fingerprints.edit_fingerprints(docs.limit(0)).count() == 0
    (alone,) = fingerprints.edit_fingerprints(docs.limit(1)).collect()
    assert alone["near_next"] == 1
