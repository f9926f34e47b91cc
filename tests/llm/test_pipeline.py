"""The corpus pipeline stage by stage: what each one drops, changes and keeps."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.tables import stored
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents that go in and the rows that each stage returns; all texts, insults included, are made up."""
    rng = random.Random(9)

    language = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def words(n: int) -> list[str]:
        return rng.choices(language, k=n)

    texts = [" ".join(words(30) + (["stupid", "fool", "idiot"] if i < 40 else [])) for i in range(100)]
    passage = "\n".join(" ".join(words(8)) for _ in range(6))
    texts += ["\n".join([" ".join(words(20)), passage, " ".join(words(20))]) for _ in range(3)]  # 100 to 102
    copied = words(400)
    texts += [" ".join(copied), " ".join(copied), " ".join([*copied[:-1], "other"])]  # 103 to 105
    texts += [None, ""]
    docs = documents(spark, texts, ["web" if i % 2 else None for i in range(len(texts))])
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 40)) for i in range(100) if i % 5]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    rows = {"documents": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "bpe":
            assert result.columns == docs.columns
        docs = stored(result, f"test-{name}")
        rows[name] = docs.collect()
    return rows


def test_toxic_documents_go(stages):
    left = {r["doc_id"] for r in stages["toxicity"]}
    assert left == set(range(40, 108))


def test_later_copies_of_lines_go_and_all_else_stays(stages):
    before, after = ({r["doc_id"]: r["text"] for r in stages[name]} for name in ("toxicity", "line_dedup"))
    assert before.keys() == after.keys() and after[100] == before[100]
    for i in (101, 102):
        first, *_, last = before[i].split("\n")
        assert after[i] == f"{first}\n{last}"
    assert after[104] == "" and all(after[i] == before[i] for i in before if i < 100)


def test_one_document_of_each_group_stays(stages):
    before, after = ({r["doc_id"] for r in stages[name]} for name in ("line_dedup", "near_dedup"))
    assert after < before and {103} <= after and 105 not in after
    assert {i for i in before if i < 103} <= after and len(after & {104, 106, 107}) == 1  # without a word


def test_the_mix_repeats_whole_documents_at_most_twice(stages):
    before, after = ({r["doc_id"]: r for r in stages["near_dedup"]}, stages["source_mix"])
    counts = Counter(r["doc_id"] for r in after)
    assert after and max(counts.values()) <= 2
    assert all(before[r["doc_id"]]["text"].startswith(r["text"]) for r in after)
    cut = [r for r in after if before[r["doc_id"]] != r]
    assert len(cut) <= 2  # where the budget of a source ends inside a document


def test_token_ids_decode_to_the_texts(stages):
    texts = Counter((r["doc_id"], r["text"] or "") for r in stages["source_mix"])
    assert Counter((r["doc_id"], r["text"]) for r in stages["bpe"]) == texts
