"""Mixing sources to target weights by word budgets.

Every document gets a hash-random key.  Within each source documents are
ordered by that key, running sums of their sizes are built from the sums of key
ranges, and the source is cut exactly where its budget ends.  A budget above
the source's size repeats the source in whole epochs before the cut.

Rows: a null or empty text has size 0 and takes nothing; null is a source of
its own and comes last; rows that share a doc_id are kept apart by their text
hash, and equal rows may swap places without changing any total; an empty table gives
an empty result; other columns, whatever their names, are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import WORD, read_table, stored

RANGE_ROWS = 50_000


def word_count(text: str = "text") -> Column:
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """``source, source_size, target``: the words each source contributes.

    ``weights`` are dealt to the sources in code point order, null last, over
    and over.  The sources share ``total_share`` times all words; a target
    stops at ``max_epochs`` times its source's size and the rest goes to the
    others by weight.  So the targets are ``min(cap, level * weight)`` for one
    common level, found from the running sums over the sources ordered by
    ``cap / weight``.  Only one row per source passes the ordered windows.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    ordered = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    level = (F.col("words") - F.col("capped")) / F.col("open")
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = (
        by_source.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("capped", F.sum("cap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("turn", F.row_number().over(ordered))
        .withColumn("level", level)
    )
    # The first source that the level does not fill sets it for all that follow.
    level = F.min(
        F.when(F.col("level") <= F.col("fills_at"), F.struct("turn", "level"))
    ).over(everything)["level"]
    return rows.select(
        "source", "source_size",
        F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
    max_epochs: float = 2.0, seed: int = 0,
) -> DataFrame:
    """``doc_id, text_hash, source, size, source_size, target, taken`` of every document.

    ``taken`` counts the words that the mix takes from the document: its size
    once per whole epoch, and in the last epoch what lies before the cut.
    """
    sizes = stored(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count().alias("size"),
        ).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_hash")),
        "sizes",
    )
    # Key ranges of equal width hold about RANGE_ROWS rows each, in the largest source too.
    ranges = sizes.count() // RANGE_ROWS + 1
    part = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges)
    sizes = sizes.withColumn("part", F.least(part, F.lit(ranges - 1)))
    budgets = source_budgets(sizes, weights, total_share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sizes.groupBy("source", "part").agg(F.sum("size").alias("words"))
        .select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_part"))
        .alias("p")
        .join(budgets.alias("b"), F.expr("p.source <=> b.source"))
        .select("p.source", "part", "before_part", "source_size", "target")
    )
    inside = (
        Window.partitionBy("source", "part").orderBy("key", "doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = sizes.withColumn("before_doc", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size") - F.col("before_part") - F.col("before_doc")
    return (
        running.alias("d")
        .join(parts.alias("p"), F.expr("d.source <=> p.source AND d.part = p.part"))
        .select(
            "doc_id", "text_hash", "d.source", "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(last, F.col("size"))))
            .cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Where a budget ends inside a document, its last copy has the words before
    the cut, and ``n_chars``, if ``docs`` has it, follows.
    """
    key = ["mix_id", "mix_hash", "mix_source"]
    # Equal rows are numbered on both sides, so each finds one decision.
    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(1)))
    taken = (
        mix_sources(docs, **options)
        .select(
            F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"),
            F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), "taken",
        )
        .withColumn("mix_copy", copy)
        .where("taken > 0")
        .alias("t")
    )
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("mix_id"),
        F.xxhash64("text").alias("mix_hash"), F.col("source").alias("mix_source"),
    ).withColumn("mix_copy", copy).alias("d")
    same = " AND ".join(f"d.{c} <=> t.{c}" for c in [*key, "mix_copy"])
    epoch = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("mix_size")).cast("int") - 1))
    words = F.least("mix_size", F.col("taken") - F.col("epoch") * F.col("mix_size")).cast("int")
    start = F.array_join(
        F.slice(F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words), ""
    )
    text = F.when(words < F.col("mix_size"), start).otherwise(F.col("doc.text"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(
            words < F.col("mix_size"), F.length(start).cast(kind)
        ).otherwise(F.col("doc.n_chars"))
    return (
        rows.join(taken, F.expr(same)).select("doc", "mix_size", "taken", epoch.alias("epoch"))
        .select(*[column.alias(name) for name, column in columns.items()])
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document, 1.5 times the corpus in all."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
