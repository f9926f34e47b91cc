"""Phrases whose words occur together far more often than apart.

All phrases of up to five words are counted in four passes over the texts:

1. Words are counted.  A phrase can only be frequent if all its words are.
2. Pairs of frequent words are dealt by hash, and each partition merges them
   into one Misra-Gries summary.  Its capacity exceeds the partition's mass
   divided by the threshold, so every frequent pair survives in bounded memory,
   however many rare ones there are.
3. So are phrases of three to five words whose pairs all survived.
4. Only survivors are counted again, exactly and by their words.

Tasks look survivors up in a bitmap of fixed size.  A phrase that only shares
the bit of a frequent one costs a row and is dropped by its exact count.

Rows: null or empty texts have no words; a null language is ``und``; repeated
rows count each time; an empty table gives an empty result; other columns,
whatever their names, are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored, text_slices
from starmart.llm.words import Numbers, numbered, utf8

MIN_COUNT = 100
LONGEST = 5
PHRASES_PER_LANGUAGE = 2000
# Counters that one summary needs at most in memory.
MAX_COUNTERS = 1 << 20
# Phrases are told apart by so many bits of their hashes until they are counted exactly.
KEY_BITS = 40
# The bitmap of survivors has 2^FILTER_BITS bits (16 MB).
FILTER_BITS = 27
# Words that a task keeps with their numbers, and phrases that it adds up before passing them on.
MAX_WORDS_KEPT = 300_000
PORTION = 1 << 21
MAX_PHRASES_KEPT = 500_000

# A phrase never crosses one of these characters; this byte, never part of UTF-8, stands for all of them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = b"\xff"
_TABLE = bytes.maketrans(PIECE_ENDS + bytes(range(65, 91)), _END * len(PIECE_ENDS) + bytes(range(97, 123)))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _hash(text: str | bytes) -> int:
    """The hash that Spark's ``xxhash64`` gives a string, unsigned."""
    return xxhash.xxh64_intdigest(text, seed=42)


class _Words:
    """Numbers of words and their hashes, the same in every task; number 0 ends a piece."""

    def __init__(self) -> None:
        self.start_afresh()

    def start_afresh(self) -> None:
        self.numbers = Numbers({_END: 0})
        self.hashes = np.zeros(1, np.uint64)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Word numbers of all texts, the number of the language at each place, and the languages."""
        if len(self.numbers) > MAX_WORDS_KEPT:
            self.start_afresh()
        texts = [t.translate(_TABLE).replace(_END, b" \xff ").split() + [_END] for t in utf8(batch.column("text"))]
        words, sizes = numbered(texts, self.numbers)
        new = [_hash(w) for w in list(self.numbers)[len(self.hashes) :]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        languages = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
        return words, np.repeat(languages.indices.to_numpy(), sizes), languages.dictionary

    def phrases(self, words: np.ndarray, language: np.ndarray, languages: pa.Array) -> Iterator[np.ndarray]:
        """For 1, 2, ... words, the hash of the phrase from each place on; only right within a piece."""
        seeds = np.array([_hash(x) for x in languages.to_pylist()], np.uint64)
        own = self.hashes[words]
        hashes = own ^ seeds[language] if len(seeds) else own
        yield hashes
        for more in range(1, LONGEST):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * _ODD[0] + own[more:] * _ODD[1]
            yield hashes ^ (hashes >> np.uint64(32))


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and their summed counts (1 each without ``counts``)."""
    if counts is None:
        return np.unique(hashes, return_counts=True)
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def _added_up(slices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes of several slices at once, as columns ``gram`` and ``n``."""
    waiting, size = [], 0
    for hashes in chain(slices, [None]):
        if hashes is not None:
            waiting.append(_counted((hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64)))
            size += len(waiting[-1][0])
        if waiting and (hashes is None or size >= PORTION):
            keys, counts = _counted(*map(np.concatenate, zip(*waiting)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["gram", "n"])
            waiting, size = [], 0


class Summary:
    """A Misra-Gries summary: counts too low by at most ``error``, which stays below ``threshold``."""

    def __init__(self, capacity: int, threshold: int) -> None:
        self.capacity, self.threshold, self.error = capacity, threshold, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts, then lower all of them so far that at most ``capacity`` keys remain."""
        self.keys, self.counts = _counted(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) <= self.capacity:
            return
        less = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
        if self.error + less < self.threshold:
            self.error += less
            left = self.counts > less
            self.keys, self.counts = self.keys[left], self.counts[left] - less
        else:  # more mass than the capacity was meant for
            self.capacity *= 2

    def survivors(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.error >= self.threshold]


def _bitmap(found: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in column ``gram``, of fixed size."""
    places = found.select(F.shiftright("gram", KEY_BITS - FILTER_BITS).alias("place"))
    words = places.select(F.expr("int(place >> 6)").alias("word"), F.expr("1L << int(place & 63)").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2^(FILTER_BITS - 6) rows
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _rows(languages: pa.Array, language: np.ndarray, texts: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    """Columns ``lang, phrase, n``, with languages by number."""
    phrases = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([languages.take(pa.array(language)), phrases, pa.array(n)], ["lang", "phrase", "n"])


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each word occurs in its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in text_slices(batches):
            words, language, languages = known.read(batch)
            spelt = list(known.numbers)
            pairs, n = np.unique((language.astype(np.int64) << 32 | words)[words > 0], return_counts=True)
            yield _rows(languages, pairs >> 32, [spelt[w] for w in (pairs & 0xFFFFFFFF).tolist()], n)

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _survivors(docs: DataFrame, frequent: np.ndarray, longer: bool, mass: int, min_count: int) -> DataFrame:
    """``gram``: hashes of the phrases that may be frequent, ``mass`` of them at most with repeats.

    These are pairs of words marked in ``frequent``, or the ``longer`` phrases of marked pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()

        def found() -> Iterator[np.ndarray]:
            for batch in text_slices(batches):
                words, *language = known.read(batch)
                phrases = known.phrases(words, *language)
                single = (words > 0) & _marked(next(phrases), shared.value)
                hashes, linked = next(phrases), single[:-1] & single[1:]
                if not longer:
                    yield hashes[linked]
                    continue
                whole = linked = linked & _marked(hashes, shared.value)
                for more, hashes in enumerate(phrases, 1):
                    whole = whole[:-1] & linked[more:]
                    yield hashes[whole]

        yield from _added_up(found())

    counters = 2 * mass // min_count + 1
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-counters // MAX_COUNTERS))
    capacity = max(-(-counters // partitions), 1000)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = Summary(capacity, min_count), [], 0
        for batch in batches:
            waiting.append((batch.column("gram").to_numpy(), batch.column("n").to_numpy()))
            size += batch.num_rows
            if size >= 2 * summary.capacity:
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors())], ["gram"])

    return docs.mapInArrow(deal, "gram long, n long").repartition(partitions, "gram").mapInArrow(summarise, "gram long")


def _exact_counts(docs: DataFrame, survivors: np.ndarray) -> DataFrame:
    """``lang, phrase, n`` of all marked phrases of two and more words."""
    shared = docs.sparkSession.sparkContext.broadcast(survivors)

    def found(known: _Words, batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, bytes], int]]:
        """Each language and phrase of one slice and how often it occurs."""
        words, language, languages = known.read(batch)
        spelt, names = list(known.numbers), languages.to_pylist()
        place, number, texts = np.arange(len(words)), language.astype(np.int64), [(x, b"") for x in names]
        # Phrases get numbers: that of the phrase without its last word and that word name a longer one.
        for more, hashes in enumerate(known.phrases(words, language, languages)):
            fits = place + more < len(words)
            place, number = place[fits], number[fits]
            last = words[place + more]
            fits = (last > 0) & _marked(hashes[place], shared.value)
            place = place[fits]
            pairs, number, n = np.unique(number[fits] << 32 | last[fits], return_inverse=True, return_counts=True)
            before = [texts[i] for i in (pairs >> 32).tolist()]
            added = [spelt[w] for w in (pairs & 0xFFFFFFFF).tolist()]
            texts = [(x, text + b" " + w if more else w) for (x, text), w in zip(before, added)]
            if more:
                yield from zip(texts, n.tolist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _Words(), Counter()
        for batch in chain(text_slices(batches), [None]):
            if batch is not None:
                for phrase, n in found(known, batch):
                    counts[phrase] += n
            if batch is None or len(counts) > MAX_PHRASES_KEPT:
                names = pa.array([x for x, _ in counts], pa.string())
                yield _rows(names, np.arange(len(counts)), [text for _, text in counts], np.array(list(counts.values()), np.int64))
                counts.clear()

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of every phrase of one to five words that occurs ``min_count`` times in a language.

    The second table, ``lang, n``, counts all words of each language.
    """
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"))
    words = stored(_word_counts(docs), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") >= min_count)
    key = F.shiftrightunsigned(F.xxhash64("phrase").bitwiseXOR(F.xxhash64("lang")), 64 - KEY_BITS)
    bits = _bitmap(frequent.select(key.alias("gram")))
    for longer, lengths in ((False, 1), (True, LONGEST - 2)):
        bits = bits | _bitmap(_survivors(docs, bits, longer, lengths * n_words, min_count))
    return frequent.union(stored(_exact_counts(docs, bits).where(F.col("n") >= min_count), "phrase-counts")), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to five words.

    The score tells how many times more often the phrase occurs than its parts
    would meet by chance, in thousandths, at the cut where this is least.
    Phrases that only occur within one longer phrase are left out.
    """
    parts, totals = phrase_counts(docs, min_count)
    parts = parts.withColumnRenamed("n", "a")
    phrases = parts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    # A shorter phrase is as frequent as a longer one around it only if this holds for one more word already.
    inner = phrases.where("size > 2").select(
        "lang", F.explode(F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)"))).alias("inner"), "a"
    ).select("lang", F.array_join("inner", " ").alias("phrase"), "a").distinct()
    alone = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = alone.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("first"),
        F.expr("array_join(slice(words, cut + 1, size), ' ')").alias("rest"),
    )
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        # Products of decimals with 19 digits each are exact.
        .withColumn("score", F.expr("(1000 * a)::decimal(19) * n::decimal(19) div (l::decimal(19) * r::decimal(19))"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of all documents."""
    return collocations(read_table(spark, root, "documents"))
