"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint bit is set if more than half of the document's shingle hashes
have it.  Fingerprints within ``radius`` bits agree in at least two of
``radius + 2`` parts, so only fingerprints that share two parts, a band, are
compared.  A comparison takes 64 fingerprints at once: their bits are stored as
vertical planes, carry-save counters add up the differing bits of all 64 in a few
word operations, and a block is abandoned once all its distances exceed the radius.

Rows: a null text counts as empty; texts without words have fingerprint zero
and link like any other; equal texts share a fingerprint and a component; rows
with a null doc_id get a component like others but never name one unless they
are alone; an empty table gives an empty result; other columns, whatever their
names, are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import ragged_ranges, read_table, stored, text_slices

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
# Most fingerprints of one band value that a single task compares with each other.
CELL_ROWS = 16_384
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hashed(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes[j, b]``: bit j of the 64 values of block b, the first value in the lowest bit.

    The last block is filled up with copies of the last value.
    """
    padded = np.pad(values, (0, -len(values) % 64), mode="edge")
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def within_radius(
    values: np.ndarray, planes: np.ndarray, query: np.ndarray, block: np.ndarray, radius: int
) -> np.ndarray:
    """For pairs of a query value and a block: which of the block's 64 values are that close.

    ``count`` holds the distances of all 64 values as bit-sliced numbers.  The
    differing bits of a plane are added by half adders; a carry beyond the last
    counter, or a count above the radius at the end, puts a value out of reach.
    """
    digits = radius.bit_length()
    hits = np.zeros(len(query), np.uint64)
    pair = np.arange(len(query))
    count = [np.zeros(len(query), np.uint64) for _ in range(digits)]
    over = np.zeros(len(query), np.uint64)
    for j in range(64):
        asked = (values[query] >> np.uint64(j)) & np.uint64(1)
        carry = planes[j, block] ^ (np.uint64(0) - asked)
        for digit in count:
            both = digit & carry
            digit ^= carry
            carry = both
        over |= carry
        if j % 8 == 7:
            alive = over != ALL
            pair, query, block, over = pair[alive], query[alive], block[alive], over[alive]
            count = [digit[alive] for digit in count]
    above, equal = np.zeros_like(over), np.full_like(over, ALL)
    for i in reversed(range(digits)):
        if radius >> i & 1:
            equal &= count[i]
        else:
            above |= equal & count[i]
            equal &= ~count[i]
    hits[pair] = ~(over | above)
    return hits


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` with the components of the edges ``a[i], b[i]`` joined under their lowest member."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def linked(values: np.ndarray, cells: np.ndarray, radius: int) -> np.ndarray:
    """For each value the position of a value it is linked to, directly or over others, in its cell.

    ``cells`` numbers the groups to compare and is sorted.
    """
    planes = bit_planes(values)
    ends = np.searchsorted(cells, cells, side="right")
    at = np.arange(len(values))
    first, last = at // 64, (ends - 1) // 64
    parent = at.copy()
    counts = last - first + 1
    steps = np.cumsum(counts) // (1 << 16)
    for step in range(int(steps[-1]) + 1):
        chosen = np.flatnonzero(steps == step)
        query = np.repeat(chosen, counts[chosen])
        block = ragged_ranges(first[chosen], counts[chosen])
        hits = within_radius(values, planes, query, block, radius)
        found = np.flatnonzero(hits)
        lanes = np.unpackbits(hits[found].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(lanes)
        other = np.minimum(block[found[row]] * 64 + lane, len(values) - 1)
        parent = _roots(parent, query[found[row]], other)
    return parent


def band_masks(radius: int) -> list[int]:
    """Bit masks, as signed longs; fingerprints within ``radius`` bits agree under at least one.

    Of ``radius + 2`` parts, differing bits leave two untouched.  A mask of two
    parts covers about 25 bits at a radius of 3, so that few unlike fingerprints meet.
    """
    parts = radius + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a, b`` between the ``node`` values of ``prints`` (``node, fingerprint``, all distinct).

    They join exactly the nodes that chains of fingerprints within ``radius``
    bits join, without listing every close pair.  A band value with more than
    ``CELL_ROWS`` fingerprints is dealt into groups, and every two groups are
    compared in a task of their own.
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(mask).alias("value"))
        for i, mask in enumerate(band_masks(radius))
    ])
    rows = prints.select("node", "fingerprint", F.inline(keys))
    crowded = (
        rows.groupBy("band", "value").count().where(F.col("count") > CELL_ROWS)
        .select("band", "value", F.ceil(F.col("count") * 2 / CELL_ROWS).cast("int").alias("groups"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("groups")).cast("int")
    cells = (
        rows.join(crowded, ["band", "value"], "left")
        .withColumn("groups", F.coalesce("groups", F.lit(1)))
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .select("band", "value", F.least("own", "with").alias("g"), F.greatest("own", "with").alias("h"), "node", "fingerprint")
    )

    def compare(table: pa.Table) -> pa.RecordBatch:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        parts = [table[c].to_numpy() for c in ("band", "value", "g", "h")]
        new = np.zeros(len(values), bool)
        for part in parts:
            new[1:] |= part[1:] != part[:-1]
        parent = linked(values, np.cumsum(new), radius)
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        nodes = table["node"].combine_chunks()
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(parent[moved]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by cell: compare up to the last complete cell, keep the rest.
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]) if kept else table
            if not len(table):
                continue
            unfinished = np.ones(len(table), bool)
            for c in ("band", "value", "g", "h"):
                column = table[c].to_numpy()
                unfinished &= column == column[-1]
            start = len(table) - int(unfinished.sum())
            if start:
                yield compare(table.slice(0, start))
            kept = table.slice(start)
        if kept:
            yield compare(kept)

    kind = prints.schema["node"].dataType.simpleString()
    return (
        cells.repartition("band", "value", "g", "h").sortWithinPartitions("band", "value", "g", "h")
        .mapInArrow(run, f"a {kind}, b {kind}").distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest doc_id that chains of fingerprints within
    ``radius`` bits reach.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = components(links(nodes.where("node IS NOT NULL"), radius))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document, that with the smallest doc_id, of each component.

    Rows without a doc_id can't be named by a component and stay.
    """
    dropped = (
        near_duplicates(docs, **options).where("doc_id != component_id")
        .select(F.col("doc_id").alias("dropped_id"))
    )
    rows = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    same_id = Window.partitionBy(rows["doc_id"]).orderBy(F.lit(1))
    return (
        rows.select(F.struct("*").alias("doc"), F.row_number().over(same_id).alias("copy"))
        .where("copy = 1 OR doc.doc_id IS NULL").select("doc.*")
    )


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
