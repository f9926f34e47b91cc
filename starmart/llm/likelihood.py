"""How likely each whole text is under a language model learnt from the corpus.

All tokens of the training texts are counted.  The most frequent ones are the
vocabulary of a gated recurrent network, which starts from their shares in the
corpus and learns what follows what; any other token counts as one word
``other`` there, times its own share among the others.  Scores are therefore
probabilities over all texts, also those with words never seen.

The network learns from every training text once, in rounds.  In each round every
partition trains on its part of the round's texts, starting from the same
parameters, and a grouped sum averages the results.  Work, and what is gathered, grow with the
corpus; only tables of fixed size reach the driver.

Rows: a null or empty text consists of its end only; a document without an id
takes part in training; repeated rows count each time; without training texts
every token gets the same base score; an empty table gives an empty result;
other columns, whatever their names, are ignored.  A very long text takes one
task long, since its words can only be read in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.recurrent import Scorer, Shape, Trainer, initial
from starmart.llm.tables import read_table, stored, text_slices
from starmart.llm.toxicity import held_out
from starmart.llm.words import Numbers, numbered, utf8

# Tokens the network tells apart, ``other`` included.
VOCABULARY = 2048
# Most frequent tokens whose counts every task knows; others are looked up in a join.
COMMON = 200_000
SMOOTHING = 0.1
ROUNDS = 4
# Each round learns from one in so many training texts, all rounds together from every one.
ROUND_SHARE = ROUNDS
# Parameters are summed as integers, so that no order of tasks changes the result.
FIXED_POINT = 1 << 20
# Tokens that a task scores side by side.
SCORED_TOKENS = 6_000_000
# The end of a text as a token; no word is empty.
END = b""


def _tokens(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [text.lower().split() + [END] for text in utf8(batch.column("text"))]


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n``: how often each token occurs, the end of a text as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            numbers = Numbers()
            words, _ = numbered(_tokens(batch), numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(numbers), pa.binary()).cast(pa.string()), pa.array(np.bincount(words))], ["token", "n"]
            )

    return docs.select("text").mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """The network and the counts of the most frequent tokens, numbered from the end token (0) on."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    parameters: np.ndarray | None = None

    @property
    def shape(self) -> Shape:
        return Shape(min(VOCABULARY, len(self.counts) + 1))

    @property
    def other_mass(self) -> float:
        """Smoothed count of all tokens outside the vocabulary, with one for all unseen ones."""
        own = self.shape.words - 1
        seen = self.n_distinct - int((self.counts[:own] > 0).sum())
        return self.n_tokens - int(self.counts[:own].sum()) + SMOOTHING * (seen + 1)


def _learnt(docs: DataFrame, model: Model) -> np.ndarray:
    """The average of the parameters that each partition of ``docs`` arrives at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by COMMON and VOCABULARY

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        trainer, other, seen = Trainer(model.shape, model.parameters), model.shape.words - 1, 0
        for batch in text_slices(batches):
            texts = _tokens(batch)
            words = np.fromiter(map(model.numbers.get, chain.from_iterable(texts), repeat(other)), np.int64)
            trainer.learn(np.minimum(words, other), np.array([len(t) for t in texts]), first=0)
            seen += len(words)
        if seen:
            weight = 1 + seen // 4096
            values = np.round(trainer.flat.astype(float) * FIXED_POINT).astype(np.int64) * weight
            places = np.arange(len(values) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(values, weight))], ["place", "value"])

    sums = docs.select("text").mapInArrow(learn, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    rows = sums.toArrow()  # one row per parameter
    if not rows.num_rows:
        return model.parameters
    totals = np.zeros(rows.num_rows)
    totals[rows["place"].to_numpy()] = rows["value"].to_numpy()
    return (totals[:-1] / totals[-1] / FIXED_POINT).astype(np.float32)


def fit(docs: DataFrame, counts: DataFrame) -> Model:
    """Learn from all rows of ``docs``, whose ``token_counts`` are ``counts``."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    end = counts.where("token = ''").first()
    common = counts.where("token != ''").orderBy(F.desc("n"), "token").limit(COMMON).toArrow()
    words = [END, *common["token"].cast(pa.binary()).to_pylist()]
    n = np.append(end["n"] if end else 0, common["n"].to_numpy()).astype(np.int64)
    model = Model({w: i for i, w in enumerate(words)}, n, total or 0, distinct)
    model.parameters = initial(model.shape, np.append(n[: model.shape.words - 1], model.other_mass))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(ROUND_SHARE))
    for turn in range(ROUNDS):
        model.parameters = _learnt(docs.where(fold == turn), model)
    return model


_SCORES = {
    "n_tokens": pa.int64(), "n_common": pa.int64(), "n_other": pa.int64(),
    "log_common": pa.float64(), "log_other": pa.float64(), "log_model": pa.float64(),
    "rare": pa.list_(pa.struct([("token", pa.string()), ("n", pa.int64())])),
}


def _rare_lists(texts: list[list[bytes]], which: np.ndarray, text: np.ndarray) -> pa.Array:
    """For each text, its tokens at the flat places ``which`` (of the texts ``text``) with their counts."""
    flat = [w for words in texts for w in words]
    numbers = Numbers()
    codes = np.array([numbers[flat[i]] for i in which.tolist()], np.int64)
    pairs, n = np.unique(text << 32 | codes, return_counts=True)
    tokens = pa.array(list(numbers), pa.binary()).cast(pa.string()).take(pa.array(pairs & 0xFFFFFFFF))
    cuts = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    fields = list(_SCORES["rare"].value_type)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([tokens, pa.array(n)], fields=fields))


def _text_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and what one task can tell about each text; tokens it doesn't know are listed in ``rare``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by COMMON and VOCABULARY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer, other = Scorer(model.shape, model.parameters), model.shape.words - 1
        logs = np.log10(model.counts + SMOOTHING)
        waiting: list[tuple[np.ndarray, np.ndarray, list]] = []

        def scored() -> Iterator[pa.RecordBatch]:
            if not waiting:
                return
            words, sizes, columns = zip(*waiting)
            sums = scorer.score(np.concatenate(words), np.concatenate(sizes), first=0) / np.log(10)
            for part, column in zip(np.split(sums, np.cumsum([len(s) for s in sizes])[:-1]), columns):
                column.insert(-1, pa.array(part))
                yield pa.RecordBatch.from_arrays(column, ["doc_id", *_SCORES])
            waiting.clear()

        for batch in text_slices(batches):
            texts = _tokens(batch)
            sizes = np.array([len(t) for t in texts], np.int64)
            words = np.fromiter(map(model.numbers.get, chain.from_iterable(texts), repeat(-1)), np.int32, int(sizes.sum()))
            text = np.repeat(np.arange(len(texts)), sizes)
            rare = words < 0
            log = np.where(rare, 0, logs[words])
            known = np.bincount(text, (~rare & (model.counts[words] > 0)), minlength=len(texts)).astype(np.int64)
            outside = rare | (words >= other)
            words[outside] = other
            waiting.append((words, sizes, [
                batch.column("doc_id"), pa.array(sizes), pa.array(known),
                pa.array(np.bincount(text[outside], minlength=len(texts))),
                pa.array(np.bincount(text, log, minlength=len(texts))),
                pa.array(np.bincount(text, log * outside, minlength=len(texts))),
                _rare_lists(texts, np.flatnonzero(rare), text[rare]),
            ]))
            if sum(len(w) for w, _, _ in waiting) >= SCORED_TOKENS:
                yield from scored()
        yield from scored()

    kinds = {"int64": "long", "double": "double"}
    columns = [f"{name} {kinds.get(str(kind), 'array<struct<token string, n long>>')}" for name, kind in _SCORES.items()]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(columns)}")


def log_likelihoods(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text, learnt from
    ``training``; ``base_score`` takes each token by its smoothed share alone.
    """
    counts = stored(token_counts(training), "token-counts")
    model = fit(training, counts)
    texts = stored(_text_scores(docs, model).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = texts.select("row", F.inline("rare")).join(counts.withColumnRenamed("n", "seen"), "token", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)).alias("log_rare"),
        F.sum(F.when(F.col("seen") > 0, F.col("n"))).alias("n_rare"),
    )
    base = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return texts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + log_rare - F.col("n_tokens") * base).alias("base_score"),
        (F.col("log_model") + F.col("log_other") + log_rare - F.col("n_other") * float(np.log10(model.other_mass))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log-likelihood of every document, learnt without those held out."""
    docs = read_table(spark, root, "documents")
    out = held_out(folds=10)
    scores = log_likelihoods(docs, docs.where(~out))
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
