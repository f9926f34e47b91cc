"""Document fingerprints from content-defined chunks.

A gear hash of the last 16 bytes decides where a text is cut, so an insertion
moves only the cuts next to it.  Chunk sizes are normalised: up to the normal
size a cut needs a rarer hash than beyond it.  The fingerprint lists the
distinct chunks' digests and lengths; how much of one text lies in another is
the length of the chunks they share.

Rows: a null or empty text has an empty fingerprint, contained only in another
empty one; equal texts have equal fingerprints; a document's successor is the
one with the next smaller doc_id (null last, rows that share an id in text
order), and the last one's successor is the first; an empty table gives an
empty result; other columns, whatever their names, are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starmart.llm.tables import read_table, text_slices

WINDOW = 16
MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 16, 48, 192
# Hash bits that must be zero for a cut: rare before the normal size, common after it.
RARE, COMMON = np.uint32(0xFC000000), np.uint32(0xF0000000)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
DIGEST, LENGTH = 12, 3  # hex digits of a chunk's digest and length in a fingerprint


def gear_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Gear hashes after every byte of all texts, and where each text starts.

    The texts are laid out with gaps, so no hash reaches into the text before.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + WINDOW) - sizes
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + gap.join(texts), np.uint8)
    hashes = GEAR[data]
    for start in np.append(starts, len(data) + WINDOW) - WINDOW:
        hashes[start : start + WINDOW] = 0
    span = 1
    while span < WINDOW:
        hashes[span:] += hashes[:-span] << np.uint32(span)
        span *= 2
    return hashes, starts


def chunks(text: bytes, cuts: list[int], rare: list[bool]) -> dict[str, int]:
    """Distinct chunks of a text as digests and lengths; ``cuts`` are the ends that hashes allow."""
    found: dict[str, int] = {}
    start, size = 0, len(text)
    for cut, is_rare in zip([*cuts, size], [*rare, True]):
        while cut - start > MAX_CHUNK:
            piece = text[start : start + MAX_CHUNK]
            found[xxhash.xxh64_hexdigest(piece)[:DIGEST]] = len(piece)
            start += MAX_CHUNK
        length = cut - start
        if cut == size or length >= (MIN_CHUNK if is_rare else NORMAL_CHUNK):
            if length:
                found[xxhash.xxh64_hexdigest(text[start:cut])[:DIGEST]] = length
            start = cut
    return found


def chunk_sets(texts: list[bytes]) -> list[dict[str, int]]:
    """The distinct chunks of every text."""
    hashes, starts = gear_hashes(texts)
    ends = np.flatnonzero((hashes & COMMON) == 0)
    rare = (hashes[ends] & RARE) == 0
    found = []
    for text, start in zip(texts, starts.tolist()):
        a, b = np.searchsorted(ends, [start + MIN_CHUNK - 1, start + len(text)])
        found.append(chunks(text, (ends[a:b] - start + 1).tolist(), rare[a:b].tolist()))
    return found


def fingerprint(found: dict[str, int]) -> str:
    """Digests and lengths of the chunks in one string of fixed-width entries."""
    return "".join([f"{digest}{length:0{LENGTH}x}" for digest, length in found.items()])


def containment(part: dict[str, int], whole: dict[str, int]) -> float:
    """Share of the length of ``part``'s chunks that ``whole`` has too."""
    if not part:
        return float(not whole)
    return sum(n for digest, n in part.items() if digest in whole) / sum(part.values())


def parse(text: str) -> dict[str, int]:
    """The chunks that a fingerprint lists."""
    step = DIGEST + LENGTH
    return {text[i : i + DIGEST]: int(text[i + DIGEST : i + step], 16) for i in range(0, len(text), step)}


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows ``part, context, doc_id, text`` in which every document is followed by its successor.

    Documents are dealt into id ranges and sorted downwards within them.  Each
    range ends with a ``context`` copy of the first document of the next range,
    so the texts move once and only one per range is doubled.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(2**63)
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"), "text")
    shares = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(rows.approxQuantile("place", shares, 0.2 / parts) if shares else [], float))

    @F.pandas_udf(IntegerType())
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(float), side="left").astype(np.int32))

    # One row per range reaches the driver.
    tops = sorted(rows.groupBy(part_of("place").alias("part")).agg(F.max("place")).collect())
    follows = {}
    for (part, _), (_, top) in zip(tops, [tops[-1], *tops[:-1]] if tops else []):
        follows.setdefault(top, []).append(part)
    context = spark.createDataFrame(list(follows.items()), "place long, parts array<int>")
    copies = F.concat(
        F.array(F.struct(part_of("place").alias("part"), F.lit(False).alias("context"))),
        F.coalesce(F.transform("parts", lambda p: F.struct(p.alias("part"), F.lit(True).alias("context"))), F.array()),
    )
    return (
        rows.join(F.broadcast(context), "place", "left")
        .select(F.inline(copies), "place", "doc_id", "text")
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", "context", F.desc("place"), F.desc_nulls_last("text"))
        .select("part", "context", "doc_id", "text")
    )


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how much they and the successor share."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Lists of (doc_id, text, the successor's text), a few MB of text each."""
        last = None
        for batch in text_slices(batches, max_bytes=2 << 20):
            found = []
            for part, context, doc_id, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                if last is not None and last[0] == part and not last[1]:
                    found.append((last[2], last[3], text or ""))
                last = (part, context, doc_id, text or "")
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None
        for found in pairs(batches):
            if not found:
                continue
            texts = [t.encode() for _, t, _ in found]
            changed = [edited(t, other).encode() for _, t, other in found]
            sets, changed_sets = chunk_sets(texts), chunk_sets(changed)
            # A successor is usually the next text of the list.
            after = [*texts[1:], None]
            following = [
                s if other.encode() == t else chunk_sets([other.encode()])[0]
                for (_, _, other), t, s in zip(found, after, [*sets[1:], {}])
            ]
            ids = pa.array([i for i, _, _ in found])
            id_type = id_type or ids.type
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([len(t) for _, t, _ in found], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in changed]),
                    pa.array([fingerprint(s) for s in sets]),
                    pa.array([fingerprint(s) for s in changed_sets]),
                    pa.array([containment(a, b) for a, b in zip(sets, changed_sets)], pa.float64()),
                    pa.array([containment(a, b) for a, b in zip(sets, following)], pa.float64()),
                ],
                names,
            )

    return with_successors(docs).mapInArrow(
        run,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, tested on half-replaced texts and on unrelated ones."""
    return edit_fingerprints(read_table(spark, root, "documents"))
