"""Repeated byte strings against a plain search, and the suffix array against sorting."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import substrings
from starmart.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh", bytes(range(256))])
def test_suffix_array_is_sorted(letters):
    rng = random.Random(len(letters))
    for size in (0, 1, 2, 60, 700):
        text = bytes(rng.choices(letters, k=size)) + b"xyz" * (size // 9) + b"a" * (size // 7)
        order = substrings.suffix_array(np.frombuffer(text, np.uint8))
        assert sorted(order.tolist()) == list(range(len(text)))
        prefixes = [text[i : i + substrings.LENGTH] for i in order]
        assert prefixes == sorted(prefixes)


def check(docs, **options):
    texts = sorted((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect())
    rows = {r["doc_id"]: r for r in substrings.remove_repeated_bytes(docs, **options).collect()}
    assert len(rows) == len(texts)
    seen: set[bytes] = set()
    for doc_id, text in texts:
        windows = [text[i : i + 50] for i in range(len(text) - 49)]
        removed = np.zeros(len(text) + 1, bool)
        for i, w in enumerate(windows):
            if w in seen:
                removed[i : i + 50] = True
        seen.update(windows)
        kept = bytes(b for b, gone in zip(text, removed) if not gone)
        spans = sum(1 for i in range(len(text)) if removed[i] and (i == 0 or not removed[i - 1]))
        expected = (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())
        r = rows[doc_id]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == expected, doc_id


@pytest.mark.parametrize("block_bytes", [2 << 20, 3000])
def test_same_bytes_as_plain_search(spark, block_bytes):
    rng = random.Random(5)  # passages made up for the test
    passages = ["".join(rng.choices("abcdefgh ", k=rng.choice([20, 49, 50, 51, 120, 300]))) for _ in range(12)]
    texts = ["".join(rng.choice([*passages, "é", "x" * 80, str(rng.random())]) for _ in range(rng.randrange(0, 9))) for _ in range(80)]
    check(documents(spark, [*ODD_TEXTS, *texts]), block_bytes=block_bytes)


def test_stored_documents(spark, sf001):
    check(read_table(spark, sf001, "documents"), block_bytes=300_000)


def test_equal_ids_and_no_rows(spark):
    docs = documents(spark, ["long text " * 20, None])
    assert [r["n_removed"] for r in substrings.remove_repeated_bytes(docs.union(docs)).collect()] == [0, 0, 0, 0]
    assert substrings.remove_repeated_bytes(docs.limit(0)).count() == 0
