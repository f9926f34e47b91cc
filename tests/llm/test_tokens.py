"""BPE encoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, token_files
from starmart.llm.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def check_round_trip(docs, library):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = bpe.round_trip_digests(docs, bpe.default_vocabulary()).collect()
    assert len(found) == docs.count()
    for row in found:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids), texts[row["doc_id"]][:80]
        assert row["ids_sha256"] == digest(",".join(map(str, ids)))
        assert row["decoded_sha256"] == digest(library.decode(ids, skip_special_tokens=False))


def test_same_ids_and_texts_as_the_library(spark, library):
    check_round_trip(documents(spark, ODD_TEXTS), library)


def test_same_ids_on_stored_documents(spark, library, sf001):
    check_round_trip(read_table(spark, os.path.join(os.path.dirname(sf001), "sf0.001"), "documents"), library)


def test_a_full_cache_starts_afresh(library):
    model = bpe.Bpe(open(bpe.default_vocabulary(), encoding="utf-8").read())
    small = bpe.PieceEncoder(model.encode_pieces, model.special, max_pieces=3)
    for text in ("one two three four", "four five six", "one two"):
        ids, counts = small.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids == ids[: counts[0]].tolist()


def check_files(spark, docs, library, path, monkeypatch=None):
    token_files.write_tokens(docs, path, bpe.default_vocabulary())
    rows = token_files.token_digests(token_files.read_tokens(spark, path)).orderBy("start").collect()
    texts = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    start = 0
    assert len(rows) == len(texts)
    for row, (doc_id, text) in zip(rows, texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_read_back_in_document_order(spark, library, tmp_path):
    docs = documents(spark, ODD_TEXTS * 3).repartition(5)
    check_files(spark, docs, library, str(tmp_path / "tokens"))


def test_token_files_with_a_row_limit_for_files(spark, library, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    try:
        check_files(spark, documents(spark, ODD_TEXTS * 3), library, str(tmp_path / "tokens"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_token_files_of_repeated_and_no_documents(spark, library, tmp_path):
    docs = documents(spark, ["b", "a b", None])
    check_files(spark, docs.union(docs), library, str(tmp_path / "twice"))
    check_files(spark, docs.limit(0), library, str(tmp_path / "none"))


def test_empty_table_has_no_tokens(spark):
    assert bpe.round_trip_digests(documents(spark, ["a"]).limit(0), bpe.default_vocabulary()).count() == 0
