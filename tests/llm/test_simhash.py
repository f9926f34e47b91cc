"""SimHash components against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash
from starmart.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    """Smallest reachable id by flooding over all pairs."""
    label = {i: i for i in prints}
    changed = True
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    while changed:
        changed = False
        for a, b in close:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(prints)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert int(r["fingerprint"], 16) == prints[r["doc_id"]] and len(r["fingerprint"]) == 16
        assert r["component_id"] == expected[r["doc_id"]]
    return expected


def test_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    expected = check(docs)
    kept = simhash.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_stored_documents(spark, sf001):
    check(read_table(spark, sf001, "documents"))


@pytest.mark.parametrize("cell_rows", [16_384, 50])
def test_links_join_what_all_pairs_join(spark, cell_rows, monkeypatch):
    """Fingerprints made up for the test: chains of small changes around a few centres."""
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(values)[:3]:
        at = centre
        for _ in range(150):
            at ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 5)))
            at &= 2**64 - 1
            values.add(at)
    prints = dict(enumerate(values))
    signed = [(i, int(np.uint64(v).astype(np.int64))) for i, v in prints.items()]
    found = simhash.components(simhash.links(spark.createDataFrame(signed, "node long, fingerprint long")))
    label = {i: i for i in prints} | {r["node"]: r["component"] for r in found.collect()}
    assert label == plain_components(prints)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
