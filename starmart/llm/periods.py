"""Periodic runs of words, found with minimizers at several scales.

A run is a stretch of words that repeats itself with some period, at least
four times and six words long.  For periods up to eight words, each lag is
compared directly.  A longer period is found at the scale of the next power of
two, K: the hashes of K words in a row take one value per place in the period,
so the least hash of each window of K places recurs exactly one period later.
Two minimizers in a row with equal hashes are therefore a seed, and comparing
the words themselves extends it to the whole run.  Each scale only looks at
texts long enough for its periods, and no text is compared with another.

Rows: a null or empty text has no words and no runs, and its collapsed text is
empty; repeated rows give equal results; an empty table gives an empty result;
other columns, whatever their names, are ignored.  A text is held by one task
as a whole, with about ten times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import text_slices
from starmart.llm.words import Numbers, numbered, utf8

MIN_REPEATS = 4
MIN_WORDS = 6
# Periods up to this many words are found by comparing every lag.
DIRECT_LAGS = 8

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair."""
    both = (left * _ODD[0]) ^ (right + _ODD[1])
    both = (both ^ (both >> np.uint64(31))) * _ODD[1]
    return both ^ (both >> np.uint64(29))


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on (of fewer at the end)."""
    blocks = np.full(-(-len(values) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some window of ``width`` places, ties included."""
    least = _window_least(hashes, width)
    # The greatest of the minima of all windows that hold a place.
    reached = ~_window_least(~np.concatenate([np.zeros(width - 1, np.uint64), least]), width)
    return np.flatnonzero(reached[: len(hashes)] == hashes)


def _stretches(same: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of true values of at least ``shortest``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return starts[lengths >= shortest], lengths[lengths >= shortest]


def _equal_steps(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, in direction ``step``, hold the same word as ``lag`` places later."""
    steps, size = 0, 64
    while True:
        if step > 0:
            size = min(size, len(words) - lag - at - steps)
            part = slice(at + steps, at + steps + size)
            same = words[part] == words[part.start + lag : part.stop + lag]
        else:
            size = min(size, at - steps + 1)
            part = slice(at - steps - size + 1, at - steps + 1)
            same = (words[part] == words[part.start + lag : part.stop + lag])[::-1]
        if size <= 0:
            return steps
        if not same.all():
            return steps + int(same.argmin())
        steps, size = steps + size, 2 * size


def _long_periods(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with a period above ``DIRECT_LAGS`` as start, length and period."""
    places, hashes, scale = np.arange(len(words)), _mixed(words.view(np.uint64), words.view(np.uint64)), 1
    while len(words):
        hashes = _mixed(hashes, np.roll(hashes, -scale))
        scale *= 2
        if scale <= DIRECT_LAGS:
            continue
        # The shortest period of this scale is one above half of it.
        fits = sizes >= MIN_REPEATS * (scale // 2 + 1)
        kept = np.repeat(fits, sizes + 1)
        words, places, hashes, sizes = words[kept], places[kept], hashes[kept], sizes[fits]
        if not len(words):
            return
        chosen = _minimizers(hashes, scale)
        periods = np.diff(chosen)
        seeds = (hashes[chosen[:-1]] == hashes[chosen[1:]]) & (periods > scale // 2) & (periods <= scale)
        reached: dict[int, int] = {}
        for at, period in zip(chosen[:-1][seeds].tolist(), periods[seeds].tolist()):
            if at < reached.get(period, 0):
                continue
            before, after = _equal_steps(words, at - 1, period, -1), _equal_steps(words, at, period, 1)
            reached[period] = at + after
            if before + after >= (MIN_REPEATS - 1) * period:
                yield int(places[at - before]), before + after + period, period


def periodic_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of text number, start, length and smallest period, in this order, for all runs.

    ``words`` are the word numbers of all texts in one array, ``sizes`` how
    many each text has.
    """
    # Every text ends in a number of its own, so no run reaches the next text.
    ends = np.cumsum(sizes + 1)
    inside = np.ones(int(ends[-1]) if len(ends) else 0, bool)
    inside[ends - 1] = False
    apart = np.empty(len(inside), np.int64)
    apart[inside], apart[~inside] = words, -1 - np.arange(len(sizes))
    found = [np.array(list(_long_periods(apart, sizes)), np.int64).reshape(-1, 3)]
    for lag in range(1, min(DIRECT_LAGS, len(apart) - 1) + 1):
        starts, lengths = _stretches(apart[:-lag] == apart[lag:], max(MIN_WORDS, MIN_REPEATS * lag) - lag)
        found.append(np.stack([starts, lengths + lag, np.full(len(starts), lag)], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also repeats with the multiples of its period; the smallest comes first.
    first = np.ones(len(runs), bool)
    first[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes - 1)[text]
    return np.column_stack([text, runs])


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside of runs and in the first period of each, joined by one space."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change) == 0).tolist()))


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists start, length and period in words, by start, then period.
    ``collapsed`` is the text with one period of each run, its words joined by
    one space.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text.split() for text in utf8(batch.column("text"))]
            words, sizes = numbered(texts, Numbers())
            runs = periodic_runs(words, sizes)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            columns = [pa.array(runs[:, i]) for i in (1, 2, 3)]
            lists = pa.ListArray.from_arrays(
                pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(run_type))
            )
            shorter = [_collapsed(text, runs[a:b, 1:]) for text, a, b in zip(texts, cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, pa.array(shorter, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The most repeats win, then the smallest start and period.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"),
    )))
    best = with_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    return best.select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
