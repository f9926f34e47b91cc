"""Token ids of a corpus as ORC files that readers can split and prune.

Documents are range-partitioned and sorted by id, so each file covers one id
range.  ORC stores the ids with integer run-length encoding in stripes that
tasks read in parallel; row indexes and Bloom filters on ``doc_id`` let a
reader skip stripes without the documents it looks for.  Each row carries the
number of ids before it in its file, which makes any document addressable.

Rows: a null or empty text has only the end id; rows that share a doc_id stand
together, ordered by text; a null doc_id comes first; an empty table gives
readable files without rows; other columns, whatever their names, are ignored.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.bpe import default_vocabulary, shipped
from starmart.llm.tables import ragged_ranges, read_table, text_slices
from starmart.llm.token_cache import PieceEncoder
from starmart.session import scratch_path

END_ID = 0
# The character that stands for a space in byte-level vocabularies.
SPACE = "\u0120"
WORDS_AT_ONCE = 256


@functools.lru_cache(maxsize=2)
def _encoder(file_name: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(file_name))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def ids_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        found = [np.array(x.ids, np.int32) for x in encoded]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(x) for x in found], np.int64)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words after a space have the same ids side by side in one text, which
        # takes fewer calls; the ids that begin with a space tell them apart.
        word = np.array([p[0] == " " and len(p.strip()) == len(p) - 1 > 0 for p in pieces], bool)
        words = [p for p, flag in zip(pieces, word) if flag]
        joined, _ = ids_of(["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
        others, other_lengths = ids_of([p for p, flag in zip(pieces, word) if not flag])
        starts, lengths = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        starts[word] = np.flatnonzero(opens_word[joined])
        lengths[word] = np.diff(np.append(starts[word], len(joined)))
        starts[~word] = len(joined) + np.cumsum(other_lengths) - other_lengths
        lengths[~word] = other_lengths
        return np.concatenate([joined, others])[ragged_ranges(starts, lengths)], lengths

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return PieceEncoder(encode, special)


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, stripe_mb: int = 64
) -> None:
    """Write ``doc_id, file_offset, n_tokens, ids`` of every document as ORC under ``path``.

    ``end_id`` closes each document.
    """
    name = shipped(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(name), 0
        for batch in text_slices(batches):
            ids, counts = encoder.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            ends = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(written + ends[:-1]),
                    pa.array(counts),
                    pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids)),
                ],
                ["doc_id", "file_offset", "n_tokens", "ids"],
            )
            written += int(ends[-1])

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, f"doc_id {kind}, file_offset long, n_tokens long, ids array<int>")
        .write.option("compression", "zstd")
        .option("maxRecordsPerFile", 0)  # offsets count within a task, which writes one file
        .option("orc.stripe.size", stripe_mb << 20)
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The written rows with ``start``, the number of ids before the document in the whole corpus."""
    schema = f"doc_id {id_type}, file_offset long, n_tokens long, ids array<int>"
    rows = spark.read.schema(schema).orc(path).withColumn("file", F.col("_metadata.file_path"))
    # One row per file, so the ordered window and the broadcast stay small.
    files = rows.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens")
    )
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = files.select(
        "file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start")
    )
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "n_tokens", "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document its place in the corpus and the CRC-32 of its ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
            ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()) * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, and describe each document as read back from them."""
    docs = read_table(spark, root, "documents")
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, default_vocabulary())
    return token_digests(read_tokens(spark, path, docs.schema["doc_id"].dataType.simpleString()))
