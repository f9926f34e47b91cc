"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from starmart.llm import collocations
from tests.llm.rows import ODD_TEXTS, documents


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total = Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                own.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        hidden = {
            longer[i : i + n]
            for longer, f in found.items() for n in range(2, len(longer)) for i in range(len(longer) - n + 1)
            if f >= found[longer[i : i + n]]
        }
        ranked = []
        for phrase, a in found.items():
            if phrase not in hidden:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                left, right = min(cuts, key=lambda c: 1000 * a * total[lang] // (c[0] * c[1]))
                ranked.append((-(1000 * a * total[lang] // (left * right)), -a, " ".join(phrase).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top]):
            result.append((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_same_as_plain_counts(spark):
    rng = random.Random(5)  # texts made up for the test
    choices = ["New York", "new york city", "a", "b", "c.", "d,", "é", "Ünder", "x\ny", "the end of time", "\x1c", "of"]
    texts = [" ".join(rng.choice(choices) for _ in range(rng.randrange(60))) for _ in range(300)] + ODD_TEXTS
    docs = documents(spark, texts)
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    for least, top in ((5, 40), (30, 1000)):
        assert sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect()) == plain(rows, least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(40), 50), rng.integers(100, 10**9, 20_000), np.full(5000, 7)])
    rng.shuffle(keys)
    for capacity in (2 * len(keys) // 50, 10):  # also with far more mass than expected
        parts = []
        for part in np.array_split(keys, 9):
            summary = collocations.Summary(capacity, 50)
            for some in np.array_split(part, 5):
                summary.merge(some, np.ones(len(some), np.int64))
            parts.append(summary)
        whole = collocations.Summary(capacity, 50)
        for some in np.array_split(keys, 45):
            whole.merge(some, np.ones(len(some), np.int64))
        assert set(range(40)) <= set(whole.survivors().tolist())
        assert whole.error < 50 and all(p.error < 50 for p in parts)
