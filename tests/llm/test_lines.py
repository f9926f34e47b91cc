"""Line dedup against a plain search for repeated runs."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.llm import lines
from tests.llm.rows import ODD_TEXTS, documents


def plain_removed(texts: list[str | None], min_words: int) -> set[tuple[int, int]]:
    """Lines in runs of at least ``min_words`` words that start earlier too."""
    docs = [
        [(i, x) for i, x in enumerate((t or "").split("\n")) if x.split()] if t is not None else [] for t in texts
    ]
    seen, removed = set(), set()
    for d, doc in enumerate(docs):
        for a in range(len(doc)):
            for b in range(a + 1, len(doc) + 1):
                run = tuple(x for _, x in doc[a:b])
                if sum(len(x.split()) for x in run) >= min_words and run in seen:
                    removed |= {(d, i) for i, _ in doc[a:b]}
            # Runs starting here count as earlier for all later starts.
            for b in range(a + 1, len(doc) + 1):
                seen.add(tuple(x for _, x in doc[a:b]))
    return removed


@pytest.mark.parametrize("min_words", [1, 5, 8])
def test_same_lines_as_plain_search(spark, min_words):
    rng = random.Random(min_words)  # texts made up for the test
    choices = ["a", "b", "c d", "e f g", "", "  ", "h i j k l m", "n o p q r s t u v"]
    texts = ["\n".join(rng.choice(choices) for _ in range(rng.randrange(0, 9))) for _ in range(60)]
    texts += [None, texts[5], "a\n" * 12 + "b", "a\n" * 12]
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["line_no"]) for r in lines.repeated_lines(docs, min_words).collect()}
    assert found == plain_removed(texts, min_words)
    kept = {r["doc_id"]: r for r in lines.without_repeated_lines(docs, min_words).collect()}
    for d, text in enumerate(texts):
        rest = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (d, i) not in found)
        assert kept[d]["text"] == rest and kept[d]["n_chars"] == (None if rest is None else len(rest))


def test_odd_texts_and_columns(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = lines.without_repeated_lines(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == 2 * len(ODD_TEXTS)
    assert {r["text"] for r in kept.where(f"doc_id = {len(ODD_TEXTS) - 1}").collect()} == {""}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_only_changed_texts_leave_spark(spark, monkeypatch):
    passed = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        passed.add(int(texts.notna().sum()))
        return texts

    monkeypatch.setattr(lines, "_without", rest)
    texts = ["one two three four five six", "nothing like it", None, "one two three four five six"]  # made up for the test
    kept = lines.without_repeated_lines(documents(spark, texts)).collect()
    assert [r["text"] for r in sorted(kept, key=lambda r: r["doc_id"])] == texts and passed.value == 1
