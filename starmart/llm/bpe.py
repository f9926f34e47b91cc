"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round looks up the rank
of every adjacent pair by binary search over the sorted pair keys, merges each
word's lowest-ranked pairs at once, and drops the words that are done.

Rows: a null or empty text has no ids and decodes to the empty text; repeated
rows are encoded alike; an empty table gives an empty result; other columns,
whatever their names, are ignored.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import ragged_ranges, read_table, text_slices
from starmart.llm.token_cache import PieceEncoder

# How byte-level tokenizers split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from U+0100 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Bpe:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        vocab: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters], np.int64)
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        to_byte = {c: b for b, c in enumerate(characters)}
        spelled = [b""] * self.width
        for token, i in vocab.items():
            spelled[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_sizes = np.array([len(s) for s in spelled], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.words = regex.compile(WORDS)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, flat, and the number of each word's ids."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.rank[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(
                np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner)))
            )
            active = lowest < NO_RANK
            done.append((owner[~active], symbols[~active]))
            chosen = np.flatnonzero((rank == lowest) & active)
            # Of overlapping pairs ("aaa"), every other one merges, from the left.
            run = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            in_run = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            chosen = chosen[in_run % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            active[chosen + 1] = False
            symbols, owner = symbols[active], owner[active]
        if not done:
            return np.zeros(0, np.int32), sizes
        owners = np.concatenate([o for o, _ in done])
        order = np.argsort(owners, kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype(np.int32)
        return ids, np.bincount(owners, minlength=len(words))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of text pieces, flat, and the number of each piece's ids."""
        numbers: dict[str, int] = {}
        words, counts = [], []
        for piece in pieces:
            found = [] if piece in self.special else self.words.findall(piece)
            words += [numbers.setdefault(w, len(numbers)) for w in found]
            counts.append(len(found) if piece not in self.special else -1)
        flat, sizes = self.merge([w.encode() for w in numbers])
        starts = np.cumsum(sizes) - sizes
        word = np.array(words, np.int64)
        count = np.array(counts, np.int64)
        ids = flat[ragged_ranges(starts[word], sizes[word])]
        cuts = np.concatenate([[0], np.cumsum(sizes[word])])
        ends = np.concatenate([[0], np.cumsum(np.maximum(count, 0))])
        lengths = np.diff(cuts[ends])
        for i in np.flatnonzero(count < 0)[::-1]:
            ids = np.insert(ids, cuts[ends[i]], self.special[pieces[i]])
            lengths[i] = 1
        return ids, lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids; ``counts`` has each run's length."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[ragged_ranges(self.token_starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def _on_worker(file_name: str) -> tuple[Bpe, PieceEncoder]:
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        bpe = Bpe(file.read())
    return bpe, PieceEncoder(bpe.encode_pieces, bpe.special)


def shipped(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; its name there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the token ids of each whole ``text``."""
    name = shipped(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _on_worker(name)[1]
        for batch in text_slices(batches):
            ids, counts = encoder.encode(batch.column("text").to_pylist())
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids))],
                ["doc_id", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encode`` with the ``text`` that their ids spell."""
    name = shipped(tokens.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _on_worker(name)[0]
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lists = batch.column("ids")
                counts = np.diff(lists.offsets.to_numpy())
                texts = bpe.decode(lists.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                    ["doc_id", "ids", "text"],
                )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, text string"
    )


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests to compare against other tokenizers."""
    return round_trip_digests(read_table(spark, root, "documents"), default_vocabulary())
