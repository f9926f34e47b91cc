"""Quality statistics against plain counting, and outliers that the groups reject."""

from __future__ import annotations

import random
import re
from collections import Counter

from starmart.llm import quality
from starmart.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def plain(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = plain(texts[r["doc_id"]])
        assert {k: r[k] for k in expected} == expected
        assert not (r["base_failed"] and r["kept"])
    return rows


def test_odd_texts(spark):
    docs = documents(spark, [*ODD_TEXTS, "a b c a b c\nx\nx\n\n \n \nx y # | a b c d", "#$ <> &&&\t%"])
    check(docs.union(docs))
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    rows = check(read_table(spark, sf001, "documents"))
    good = [r["kept"] for r in rows if not r["base_failed"]]
    assert sum(good) > 0.7 * len(good)


def test_each_statistic_rejects_on_its_own(spark):
    """Made-up texts without symbols, repeated lines or repeated words, and one outlier for each."""
    rng = random.Random(6)

    def words(n=200, low=3, high=8):
        return ["".join(rng.choices("abcdefgh", k=rng.randrange(low, high))) for _ in range(n)]

    plain_texts = ["\n".join(" ".join(words(20)) for _ in range(10)) for _ in range(300)]
    base = words()
    odd = [
        " ".join(words(200, 10, 25)), " ".join(w + "#$" for w in base), " ".join(base) + "\nabc" * 60,
        " ".join(base[:152] + base[104:152]),
    ]
    docs = documents(spark, plain_texts + odd).withColumn("lang", quality.F.lit("xx"))
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert sum(rows[i]["kept"] for i in range(300)) >= 299
    assert [rows[300 + i]["kept"] or rows[300 + i]["base_failed"] for i in range(4)] == [False] * 4


def test_outliers_go_and_ordinary_documents_stay(spark):
    """Texts are made up: two groups with different word lengths, some full of symbols."""
    rng = random.Random(4)

    def words(low, high, extra=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(low, high))) + extra for _ in range(200))

    texts = [words(3, 8) if i % 2 else words(10, 20) for i in range(200)]
    texts += [words(3, 8, "$$$"), words(10, 20), words(60, 70)]
    sources = ["a" if i % 2 else None for i in range(200)] + ["a", "a", "a"]
    docs = documents(spark, texts, sources).withColumn("lang", quality.F.lit("xx"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).collect()}
    assert all(kept[i] for i in range(200))
    assert not any(kept[i] for i in (200, 201, 202))
