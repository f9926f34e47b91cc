"""Removing long byte strings that earlier documents already hold, with suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller doc_id goes.  To find such strings without moving the
whole corpus for each of its suffixes, windows of ``LENGTH`` bytes are grouped
by the smallest hash of the short strings they contain: equal windows have equal
keys.  Documents are worked on in blocks, and three exchanges connect them:

1. each block tells the groups which keys it has, and learns which of them
   other blocks have too;
2. it sends the distinct stretches of text under shared keys, each with the
   smallest doc_id it has there;
3. each group builds the suffix array of its stretches and answers with one bit
   per window: whether an earlier document holds it.

Suffix arrays are built by two-stage sorting: only suffixes smaller than their
successors are sorted directly; the others follow by scanning the array one
first byte at a time.  Comparing neighbours' common prefixes then finds equal
windows.

Rows: a null text counts as empty; texts shorter than ``LENGTH`` bytes lose
nothing; equal doc_ids are not earlier than each other, and a null doc_id is
earlier than all; an empty table gives an empty result; other columns, whatever
their names, are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import ragged_ranges, read_table

LENGTH = 50
SEED = 16  # bytes of the short strings whose smallest hash is a window's key
BLOCK_BYTES = 2 << 20
MESSAGE = "block long, bucket long, stage int, payload binary"


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    value = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        value[:-step] = value[:-step] << np.uint64(8 * step) | value[step:]
    return value[: len(data)]


def window_keys(data: np.ndarray) -> np.ndarray:
    """For each full window of the data, the smallest hash of the short strings in it."""
    value = eight_bytes(data)
    hashes = value[: -SEED + 1] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= value[8 : len(value) - SEED + 9] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    width, span = LENGTH - SEED + 1, 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    return np.minimum(hashes[: len(data) - LENGTH + 1], hashes[width - span :])


def _sorted_directly(positions: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Positions ordered by the bytes from there on, to a depth of at least ``LENGTH``."""
    positions = positions[np.argsort(value[positions], kind="stable")]
    key = value[positions]
    first = np.append(True, key[1:] != key[:-1])
    for depth in range(8, LENGTH, 8):
        alone = first & np.append(first[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        group = np.cumsum(first)[tied]
        key = value[np.minimum(positions[tied] + depth, len(value) - 1)]
        order = np.lexsort((key, group))
        positions[tied] = positions[tied][order]
        key = key[order]
        first[tied[1:]] |= key[1:] != key[:-1]
    return positions


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffixes in order by their first ``LENGTH`` bytes at least, by two-stage sorting.

    Suffixes starting with one byte stand together, those larger than their
    successors first.  Taking the array byte by byte, each suffix whose
    predecessor is such a larger one puts it next in its place.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    # A run of equal bytes is decided by what follows it; the end counts as smallest.
    rises = np.append(data[:-1].astype(np.int16) - data[1:], 1)
    decided = np.where(rises != 0, np.arange(size), size)
    smaller = rises[np.minimum.accumulate(decided[::-1])[::-1]] < 0
    value = eight_bytes(np.concatenate([data, np.zeros(LENGTH, np.uint8)]))
    direct = _sorted_directly(np.flatnonzero(smaller), value)
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([size - 1]))
    done = []
    for byte in range(256):
        newest = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        scanned = [newest]
        while len(newest):  # predecessors within a run of this byte
            newest = newest[newest > 0] - 1
            newest = newest[data[newest] == byte]
            scanned.append(newest)
        scanned.append(direct[cuts[byte] : cuts[byte + 1]])
        here = np.concatenate(scanned)
        done.append(here)
        before = here[here > 0] - 1
        before = before[~smaller[before] & (data[before] != byte)]
        before = before[np.argsort(data[before], kind="stable")]
        values, starts = np.unique(data[before], return_index=True)
        for following, part in zip(values, np.split(before, starts[1:])):
            waiting[following].append(part)
    return np.concatenate(done)


def lowest_owners(stretches: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each window of the stretches, in order, the smallest owner of a stretch that holds it."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches], np.int64)
    starts = np.cumsum(sizes) - sizes
    windows = ragged_ranges(starts, sizes - LENGTH + 1)
    owner = np.full(len(data), -1, np.int64)
    owner[windows] = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    order = suffix_array(data)
    order = order[owner[order] >= 0]
    value = eight_bytes(data)
    common = np.ones(len(order) - 1, bool)  # a common prefix of LENGTH bytes with the one before
    for depth in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        key = value[order + depth]
        common &= key[1:] == key[:-1]
    groups = np.flatnonzero(np.append(True, ~common))
    own = owners[owner[order]]
    lowest = np.empty(len(data), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.append(groups, len(order))))
    return lowest[windows]


class Block:
    """The texts of a block of documents, laid end to end, and their windows' keys."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("place")
        self.ids = table["doc_id"].combine_chunks()
        self.place = table["place"].to_numpy()
        self.texts = [(t or "").encode() for t in table["text"].to_pylist()]
        self.raw = b"".join(self.texts)
        self.data = np.frombuffer(self.raw, np.uint8)
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.ends = self.starts + sizes
        keys = window_keys(self.data) if len(self.data) >= LENGTH else np.zeros(0, np.uint64)
        # Stretches: windows of one document that follow each other and share their key.
        inside = ragged_ranges(self.starts, np.maximum(sizes - LENGTH + 1, 0))
        doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
        key = keys[inside]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))) if len(key) else np.zeros(0, np.int64)
        self.first, self.key, self.doc = inside[new], key[new], doc[new]
        self.count = np.diff(np.append(new, len(key)))

    def keys(self) -> np.ndarray:
        """The distinct keys."""
        return np.unique(self.key)

    def stretches(self, elsewhere: np.ndarray) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
        """Distinct stretches that may occur in other documents, numbered in order of appearance.

        ``elsewhere`` are the keys that other blocks have.  Also returns which
        stretches of the block those are, and their numbers.
        """
        by_key = np.lexsort((self.doc, self.key))
        key, doc = self.key[by_key], self.doc[by_key]
        shared = np.unique(key[1:][(key[1:] == key[:-1]) & (doc[1:] != doc[:-1])])
        chosen = np.flatnonzero(np.isin(self.key, np.concatenate([shared, elsewhere])))
        numbers: dict[bytes, int] = {}
        first, last = self.first[chosen].tolist(), (self.first + self.count + LENGTH - 1)[chosen].tolist()
        number = [numbers.setdefault(self.raw[a:b], len(numbers)) for a, b in zip(first, last)]
        return numbers, chosen, np.array(number, np.int64)

    def lowest(self, chosen: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
        """The smallest document of each distinct stretch."""
        lowest = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(lowest, number, self.place[self.doc[chosen]])
        return lowest


def _messages(block: list, bucket: list, stage: int, payload: list[bytes]) -> pa.Table:
    return pa.table({
        "block": pa.array(block, pa.int64()), "bucket": pa.array(bucket, pa.int64()),
        "stage": pa.array([stage] * len(payload), pa.int32()), "payload": pa.array(payload, pa.binary()),
    })


def _packed(data: bytes) -> bytes:
    return np.int64(len(data)).tobytes() + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int(np.frombuffer(data, np.int64, 1)[0]), "zstd", asbytes=True)


def _by_bucket(key: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Positions of the keys of each bucket."""
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, starts = np.unique(bucket[order], return_index=True)
    return list(zip(values.tolist(), np.split(order, starts[1:]))) if len(order) else []


def _elsewhere(messages: pa.Table) -> np.ndarray:
    found = [np.frombuffer(p, np.uint64) for s, p in zip(messages["stage"].to_pylist(), messages["payload"].to_pylist()) if s == 1]
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _stretch_keys(block: Block, chosen: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    key = np.zeros(size, np.uint64)
    key[number] = block.key[chosen]
    return key


def _steps(buckets: int) -> tuple[Callable, Callable, Callable, Callable, Callable]:
    """The functions that blocks and groups run between the exchanges."""

    def announce(docs: pa.Table) -> pa.Table:
        keys, number = Block(docs).keys(), docs["block"][0].as_py()
        parts = _by_bucket(keys, buckets)
        return _messages([number] * len(parts), [b for b, _ in parts], 0, [keys[at].tobytes() for _, at in parts])

    def match(messages: pa.Table) -> pa.Table:
        keys = [np.frombuffer(p, np.uint64) for p in messages["payload"].to_pylist()]
        every = np.concatenate(keys)
        _, place, counts = np.unique(every, return_inverse=True, return_counts=True)
        shared = counts[place] > 1
        ends = np.cumsum([len(k) for k in keys])
        found = [every[e - len(k) : e][shared[e - len(k) : e]].tobytes() for k, e in zip(keys, ends)]
        return _messages(messages["block"].to_pylist(), messages["bucket"].to_pylist(), 1, found)

    def send(docs: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(docs):
            return _messages([], [], 2, [])
        block = Block(docs)
        numbers, chosen, number = block.stretches(_elsewhere(messages))
        texts, lowest = list(numbers), block.lowest(chosen, number, len(numbers))
        parts = _by_bucket(_stretch_keys(block, chosen, number, len(numbers)), buckets)
        payload = []
        for _, at in parts:
            own = [texts[i] for i in at]
            sizes = np.array([len(x) for x in own], np.int64)
            payload.append(_packed(b"".join([np.int64(len(own)).tobytes(), sizes.tobytes(), lowest[at].tobytes(), *own])))
        return _messages([docs["block"][0].as_py()] * len(parts), [b for b, _ in parts], 2, payload)

    def compare(messages: pa.Table) -> pa.Table:
        # Most stretches come from several blocks: each distinct one is sorted once.
        numbers: dict[bytes, int] = {}
        number, owners = [], []
        for payload in map(_unpacked, messages["payload"].to_pylist()):
            count = int(np.frombuffer(payload, np.int64, 1)[0])
            sizes = np.frombuffer(payload, np.int64, count, 8)
            owners.append(np.frombuffer(payload, np.int64, count, 8 + 8 * count))
            ends = np.cumsum(sizes) + 8 + 16 * count
            found = [numbers.setdefault(payload[b - n : b], len(numbers)) for b, n in zip(ends.tolist(), sizes.tolist())]
            number.append(np.array(found, np.int64))
        first = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(first, np.concatenate(number), np.concatenate(owners))
        stretches = list(numbers)
        lowest = lowest_owners(stretches, first)
        windows = np.array([len(s) - LENGTH + 1 for s in stretches], np.int64)
        starts = np.cumsum(windows) - windows
        bits = [
            np.packbits(lowest[ragged_ranges(starts[n], windows[n])] < np.repeat(own, windows[n])).tobytes()
            for n, own in zip(number, owners)
        ]
        return _messages(messages["block"].to_pylist(), messages["bucket"].to_pylist(), 3, bits)

    def cut(docs: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block(docs)
        numbers, chosen, number = block.stretches(_elsewhere(messages))
        lowest = block.lowest(chosen, number, len(numbers))
        windows = np.array([len(x) - LENGTH + 1 for x in numbers], np.int64)
        starts = np.cumsum(windows) - windows
        earlier = np.zeros(int(windows.sum()), bool)
        answers = {b: p for s, b, p in zip(*(messages[c].to_pylist() for c in ("stage", "bucket", "payload"))) if s == 3}
        for bucket, at in _by_bucket(_stretch_keys(block, chosen, number, len(numbers)), buckets):
            places = ragged_ranges(starts[at], windows[at])
            earlier[places] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(places))
        # A copy in a later document of the block goes whole, the first one where others are earlier.
        count = block.count[chosen]
        at = ragged_ranges(block.first[chosen], count)
        gone = earlier[ragged_ranges(starts[number], count)]
        gone |= np.repeat(block.place[block.doc[chosen]] > lowest[number], count)
        change = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(change, at[gone], 1)
        np.add.at(change, at[gone] + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        rows = []
        for text, a, b in zip(block.texts, block.starts, block.ends):
            mask = removed[a:b]
            rest = np.frombuffer(text, np.uint8)[~mask].tobytes() if mask.any() else text
            spans = int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1))
            rows.append((b - a, int(mask.sum()), spans, rest))
        columns = list(zip(*rows))
        return pa.table({
            "doc_id": block.ids, "n_bytes": pa.array(columns[0], pa.int64()), "n_removed": pa.array(columns[1], pa.int64()),
            "n_spans": pa.array(columns[2], pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in columns[3]]),
        })

    return announce, match, send, compare, cut


def remove_repeated_bytes(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    ``n_spans`` counts the removed runs, and the digest covers what is left.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    announce, match, send, compare, cut = _steps(blocks // 4 + 1)
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"), "text",
    )
    # The texts are exchanged once: all three uses group the same rows by the same column.
    texts = rows.groupBy("block")
    shared = texts.applyInArrow(announce, MESSAGE).groupBy("bucket").applyInArrow(match, MESSAGE)
    sent = texts.cogroup(shared.groupBy("block")).applyInArrow(send, MESSAGE)
    answers = sent.groupBy("bucket").applyInArrow(compare, MESSAGE)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(shared.union(answers).groupBy("block")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without the 50-byte strings of earlier ones."""
    return remove_repeated_bytes(read_table(spark, root, "documents"))
