"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

A bounded sample of labelled texts is indexed by all its terms; a term is a
word or its first four letters, which covers inflected forms.  A term weighs
more the rarer it is in the whole corpus and the further its share of toxic
examples lies above chance, but none is left out, so rare insults and small
samples count too.  Rare terms have postings.  For terms of many examples the
index also keeps the largest weight in each block of examples, so blocks that
can't reach the nearest neighbours found so far are never opened, and the
result is still exact.  Neighbours vote by their similarity, and the votes are
calibrated on the examples themselves, each judged by the others.

Rows: a null or empty text, like any without a known term, has no neighbours
and gets the lowest calibrated score; labels that are null or belong to no
document are ignored; without labelled examples of both kinds the score is the
share of toxic labels (0 without any); an empty table gives an empty result;
other columns, whatever their names, are ignored or, where documents are
returned, untouched.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.llm.tables import ragged_ranges, read_table, text_slices
from starmart.llm.words import Numbers, numbered

# Labelled texts in the index: at most so many, half of them toxic.
MAX_EXAMPLES = 4000
# Weight of a term that toxic examples hold no more often than chance would give.
PLAIN_WEIGHT = 0.1
NEIGHBOURS = 20
CLEAN_VOTE = 0.3
# Share of the examples above which a term's weights are stored for all of them.
COMMON = 0.05
# Texts compared with the examples at once, and examples that are skipped together.
BLOCK = 256
EXAMPLES_PER_BLOCK = 128
MAX_WORDS_KEPT = 300_000
# Bytes of text whose words a task holds at once.
SLICE = 1 << 20
STEM = 4


def word_terms(word: str) -> tuple[str, ...]:
    """The terms of a lower-case word: itself without punctuation, and its stem (marked by ``*``)."""
    word = word.strip(string.punctuation)
    return (word, word[:STEM] + "*") if word else ()


def terms(text: str | None) -> Counter[str]:
    """Counts of a text's lower-case words and word stems."""
    found: Counter[str] = Counter()
    for word, n in Counter((text or "").lower().split()).items():
        for term in word_terms(word):
            found[term] += n
    return found


class Reader:
    """Reads texts as numbers of known terms, looking each distinct word up once."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        self.vocabulary = vocabulary
        self.start_afresh()

    def start_afresh(self) -> None:
        self.numbers, self.known = Numbers(), np.zeros((0, 2), np.int64)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term number and count of all known terms, in this order."""
        if len(self.numbers) > MAX_WORDS_KEPT:
            self.start_afresh()
        words, sizes = numbered([(text or "").lower().split() for text in texts], self.numbers)
        new = [
            [self.vocabulary.get(term, -1) for term in word_terms(word)] or [-1, -1]
            for word in islice(self.numbers, len(self.known), None)
        ]
        self.known = np.concatenate([self.known, np.array(new, np.int64).reshape(-1, 2)])
        found = self.known[words]
        keys = np.repeat(np.arange(len(texts)), sizes)[:, None] * len(self.vocabulary) + found
        keys, n = np.unique(keys[found >= 0], return_counts=True)
        return *np.divmod(keys, max(len(self.vocabulary), 1)), n


def unit(term: np.ndarray, n: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms that occur ``n`` times and their weights in a vector of unit length."""
    weight = (1 + np.log(n)) * weights
    return term, weight / max(np.linalg.norm(weight), 1e-12)


@dataclass
class Index:
    """The examples' weighted term vectors of unit length, by term and block of examples.

    Similar examples share a block.  Terms of many examples are rows of the
    matrix ``common``, numbered by ``common_row``, and ``most`` holds their
    largest weight in each block; the others have postings.
    """

    vocabulary: dict[str, int]
    term_weights: np.ndarray
    toxic: np.ndarray
    example_ids: list
    order: np.ndarray = field(init=False)
    common_row: np.ndarray = field(init=False)
    common: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)
    pointers: np.ndarray = field(init=False)
    examples: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)

    def build(self, counts: list[Counter[str]]) -> None:
        """Take in the examples."""
        self.take([self.vector(c) for c in counts])

    def take(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Take in the examples' vectors."""
        term = np.concatenate([t for t, _ in vectors])
        example = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        weight = np.concatenate([w for _, w in vectors]).astype(np.float32)
        frequent = np.bincount(term, minlength=len(self.vocabulary)) > COMMON * len(vectors)
        self.common_row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        common = np.zeros((int(frequent.sum()), len(vectors)), np.float32)
        dense = frequent[term]
        common[self.common_row[term[dense]], example[dense]] = weight[dense]
        # Examples that share their weightiest common term come next to each other.
        lead = common.argmax(axis=0) if len(common) else np.zeros(len(vectors), np.int64)
        self.order = np.lexsort((lead, self.toxic[: len(vectors)]))
        self.common = np.ascontiguousarray(common[:, self.order])
        self.most = np.maximum.reduceat(self.common, np.arange(0, len(vectors), EXAMPLES_PER_BLOCK), axis=1)
        place = np.empty(len(vectors), np.int32)
        place[self.order] = np.arange(len(vectors))
        term, example, weight = term[~dense], place[example[~dense]], weight[~dense]
        by_term = np.argsort(term, kind="stable")
        self.examples, self.weights = example[by_term], weight[by_term]
        self.pointers = np.searchsorted(term[by_term], np.arange(len(self.vocabulary) + 1))

    def known(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and how often they occur."""
        term = np.fromiter(map(self.vocabulary.get, counts, repeat(-1)), np.int64, len(counts))
        n = np.fromiter(counts.values(), np.int64, len(counts))
        return term[term >= 0], n[term >= 0]

    def vector(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights, scaled to unit length."""
        term, n = self.known(counts)
        return unit(term, n, self.term_weights[term])

    def vectors(
        self, text: np.ndarray, term: np.ndarray, n: np.ndarray, n_texts: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The vector of each text, from what a ``Reader`` has read."""
        cuts = np.searchsorted(text, np.arange(n_texts + 1))
        for a, b in zip(cuts, cuts[1:]):
            yield unit(term[a:b], n[a:b], self.term_weights[term[a:b]])

    def nearest(self, counts: Counter[str], but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples (without number ``but``) and their cosines, best first."""
        return next(self.closest(iter([self.vector(counts)]), but))

    def closest(
        self, texts: Iterator[tuple[np.ndarray, np.ndarray]], but: int | None = -1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's vector the most similar examples and their cosines, best first.

        Without example number ``but``, or, if that is None, without the
        example of the text's own number.
        """
        number, n_examples = 0, len(self.order)
        while vectors := list(islice(texts, BLOCK)):
            asked = np.zeros((len(vectors), len(self.common)), np.float32)
            sums = np.zeros((len(vectors), n_examples), np.float32)
            for i, (term, weight) in enumerate(vectors):
                common = self.common_row[term]
                asked[i, common[common >= 0]] = weight[common >= 0]
                term, weight = term[common < 0], weight[common < 0]
                starts = self.pointers[term]
                lengths = self.pointers[term + 1] - starts
                postings = ragged_ranges(starts, lengths)
                sums[i] = np.bincount(
                    self.examples[postings], self.weights[postings] * np.repeat(weight, lengths), minlength=n_examples
                )
            for row in self._with_common(sums, asked):
                own = number if but is None else but
                number += 1
                # Equal examples tie, in whatever order their terms were added.
                row = np.round(row, 6)
                last = max(n_examples - NEIGHBOURS - 1, 0)
                found = np.flatnonzero((row >= np.partition(row, last)[last]) & (row > 0))
                found, cosines = self.order[found], row[found].astype(float)
                found, cosines = found[found != own], cosines[found != own]
                best = np.lexsort((found, -cosines))[:NEIGHBOURS]
                yield found[best], cosines[best]

    def _with_common(self, sums: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Cosines from ``sums`` over rarer terms and the weights ``asked`` of common ones.

        A block whose largest weights can't lift any of its examples among a
        text's nearest ones is skipped for that text and left at 0.
        """
        starts = np.arange(0, sums.shape[1], EXAMPLES_PER_BLOCK)
        bounds = asked @ self.most + np.maximum.reduceat(sums, starts, axis=1) + 1e-4
        result = np.zeros_like(sums)
        nearest = np.zeros((len(sums), NEIGHBOURS + 1), np.float32)
        first = bounds.argmax(axis=1)
        # Each text's most promising block comes first, so that few others are left.
        for turn in (True, False):
            for block, start in enumerate(starts.tolist()):
                hopeful = bounds[:, block] >= nearest.min(axis=1)
                rows = np.flatnonzero(first == block if turn else (first != block) & hopeful)
                if len(rows):
                    part = slice(start, start + EXAMPLES_PER_BLOCK)
                    found = sums[rows, part] + asked[rows] @ self.common[:, part]
                    result[rows, part] = found
                    both = np.concatenate([nearest[rows], found], axis=1)
                    nearest[rows] = np.partition(both, -NEIGHBOURS - 1)[:, -NEIGHBOURS - 1 :]
        return result

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic examples among the neighbours, weighted by similarity; 0 without any.

        A clean vote of weight ``CLEAN_VOTE`` is added, so a text that is hardly
        like any example isn't toxic by chance.
        """
        return float(cosines @ self.toxic[nearest] / (cosines.sum() + CLEAN_VOTE)) if len(nearest) else 0.0


@dataclass
class Model:
    """The index and the calibration from votes to the probability of a toxic label."""

    index: Index | None
    votes: np.ndarray
    chances: np.ndarray

    def score(self, vote: float) -> float:
        """Calibrated probability for a vote."""
        return float(np.interp(vote, self.votes, self.chances))


def calibration(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the labels on the votes: the votes' groups and their toxic shares."""
    groups: list[list[float]] = []
    for vote in np.unique(votes):
        same = votes == vote
        groups.append([vote, float(weights[same].sum()), float((weights * toxic)[same].sum())])
        while len(groups) > 1 and groups[-2][2] * groups[-1][1] >= groups[-1][2] * groups[-2][1]:
            vote, weight, share = groups.pop()
            last = groups[-1]
            last[0] = (last[0] * last[1] + vote * weight) / (last[1] + weight)
            last[1:] = [last[1] + weight, last[2] + share]
    return np.array([g[0] for g in groups]), np.array([g[2] / g[1] for g in groups])


def _examples(docs: DataFrame, labels: DataFrame, size: int) -> tuple[list, float]:
    """Ids, labels and term counts of a hash sample with half its rows toxic, and the toxic share of all labels."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = [
        labels.where(F.col("toxic") == flag).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2)
        for flag in (True, False)
    ]
    # At most ``size`` rows, so the broadcast is bounded.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.select("doc_id", "toxic", "text").toLocalIterator(prefetchPartitions=False)
    found = [(r["doc_id"], bool(r["toxic"]), terms(r["text"])) for r in rows]
    return sorted(found, key=lambda r: (str(r[0]), r[1])), float(share)


def association(bad: np.ndarray, good: np.ndarray, rate: float) -> np.ndarray:
    """Weights of terms by how far their share of toxic examples lies above the ``rate`` of all terms.

    The likelihood ratio against chance also holds for terms of one or two
    examples, of which there are many in long texts.
    """
    total = bad + good
    ratio = bad * np.log(np.maximum(bad, 1) / np.maximum(total * rate, 1e-12))
    ratio += good * np.log(np.maximum(good, 1) / np.maximum(total * (1 - rate), 1e-12))
    return PLAIN_WEIGHT + np.sqrt(np.where(bad > total * rate, np.maximum(ratio, 0), 0))


def document_frequencies(docs: DataFrame, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""
    size = len(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by MAX_EXAMPLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        totals = np.zeros(size + 1, np.int64)
        for batch in text_slices(batches, max_bytes=SLICE):
            totals[size] += batch.num_rows
            totals += np.bincount(reader.read(batch.column("text").to_pylist())[1], minlength=size + 1)
        term = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(totals[term])], ["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(size + 1, np.int64)
    rows = sums.toArrow()  # one row per vocabulary term
    totals[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return totals[:size], int(totals[size])


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts they belong to."""
    examples, share = _examples(docs, labels, max_examples)
    counts = [c for _, _, c in examples]
    toxic = np.array([t for _, t, _ in examples], float)
    vocabulary = {t: i for i, t in enumerate(sorted({t for c in counts for t in c}))}
    if not vocabulary or not 0 < toxic.sum() < len(toxic):
        return Model(None, np.zeros(1), np.full(1, share))
    frequency, n_docs = document_frequencies(docs, vocabulary)
    return learnt(vocabulary, counts, toxic, [i for i, _, _ in examples], np.log(1 + n_docs / np.maximum(frequency, 1)), share)


def learnt(
    vocabulary: dict[str, int], counts: list[Counter[str]], toxic: np.ndarray, ids: list, rarity: np.ndarray, share: float
) -> Model:
    """The model of examples whose terms have this ``rarity``, for a toxic ``share`` of all documents."""
    index = Index(vocabulary, rarity, toxic, ids)
    known = [index.known(c) for c in counts]
    bad, good = (
        np.bincount(np.concatenate([t for (t, _), flag in zip(known, toxic) if flag == kind]), minlength=len(vocabulary))
        for kind in (1, 0)
    )
    rate = toxic.mean()
    index.term_weights = rarity * association(bad, good, rate)
    index.take([unit(t, n, index.term_weights[t]) for t, n in known])
    # An example's own label doesn't count in the weights of its terms when it is judged.
    judged = (
        unit(t, n, rarity[t] * association(bad[t] - flag, good[t] - (1 - flag), rate)) for (t, n), flag in zip(known, toxic)
    )
    votes = np.array([index.vote(*found) for found in index.closest(judged, but=None)])
    weights = np.where(toxic > 0, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return Model(index, *calibration(votes, toxic, weights))


def scored(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``doc`` (the columns ``keep`` of ``docs``), ``score`` and ``evidence`` of every row.

    These are the probability of a toxic label and the three nearest examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by MAX_EXAMPLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lowest, index = model.score(0.0), model.index
        reader = Reader(index.vocabulary) if index else None
        for batch in text_slices(batches):
            scores, evidence = [], []
            found = repeat(([], []), batch.num_rows)
            if index:
                found = index.closest(chain.from_iterable(
                    index.vectors(*reader.read(part.column("text").to_pylist()), part.num_rows)
                    for part in text_slices(iter([batch]), max_bytes=SLICE)
                ))
            for nearest, cosines in found:
                scores.append(model.score(index.vote(nearest, cosines)) if len(nearest) else lowest)
                evidence.append([
                    {"example_id": str(index.example_ids[i]), "similarity": float(c), "toxic": bool(index.toxic[i])}
                    for i, c in zip(nearest[:3], cosines)
                ])
            kind = pa.list_(pa.struct([("example_id", pa.string()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))
            doc = pa.StructArray.from_arrays([batch.column(name) for name in keep], keep)
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc", "score", "evidence"]
            )

    example = StructType().add("example_id", "string").add("similarity", "double").add("toxic", "boolean")
    rows = docs.select(*[F.col(f"`{name}`") for name in dict.fromkeys([*keep, "text"])])
    doc = StructType([rows.schema[name] for name in keep])
    return rows.mapInArrow(
        run, StructType().add("doc", doc).add("score", "double").add("evidence", ArrayType(example))
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, evidence`` of every document."""
    return scored(docs, model, ["doc_id"]).select("doc.doc_id", "score", "evidence")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept for evaluation, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    return scored(docs, fit(docs, labels), docs.columns).where("score < 0.5").select("doc.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt without the labels of the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )
