"""Removing repeated runs of lines with a suffix array over line ids.

Every line with a word becomes an id, and every document a sequence of ids.
Suffixes are ranked by distributed prefix doubling: ranks for 2h lines come
from sorting pairs of ranks for h lines.  Suffixes of equal rank form an
interval with a common prefix, a run of lines that repeats.  In later copies of
a run its lines are deleted.

A run counts from ``min_words`` words on, so the shortest runs that count have
at most that many lines, and every maximal repeated run is the union of such
runs that start or end in it.  Doubling therefore stops at that depth, whatever
the length of the copied passages.

Rows: a null or empty text has no lines and stays as it is; lines without a
word are never deleted; documents are ordered by doc_id (null first), rows equal
in doc_id and text count as one document and get the same result; an empty
table gives an empty result; other columns, whatever their names, are untouched.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.mixing import word_count
from starmart.llm.tables import WORD, read_table, stored

MIN_WORDS = 5


def _ranked(runs: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Ranks, in sort order, for the distinct ``keys`` that occur more than once."""
    repeated = runs.groupBy(*keys).count().where("count > 1").select(*keys)
    in_order = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(in_order.withColumn("rank", F.monotonically_increasing_id()), label)


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word; ``seq`` numbers these lines within the document."""
    numbered = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line"))
    )
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.filter(numbered, lambda x: x["line"].rlike(WORD))).alias("seq", "x"),
    ).select(
        "doc_id", "text_hash", "seq", "x.line_no", word_count("x.line").alias("words"),
        F.xxhash64("x.line").alias("h1"), F.xxhash64(F.lit(1), "x.line").alias("h2"),
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_hash, line_no`` of every line in a later copy of a repeated run."""
    lines = _document_lines(docs)
    ids = _ranked(lines, ["h1", "h2"], "line-ranks")
    rows = (
        lines.join(ids.withColumnRenamed("rank", "rank_1"), ["h1", "h2"]).drop("h1", "h2")
        .dropDuplicates(["doc_id", "text_hash", "seq"])
    )
    by_line = Window.partitionBy("doc_id", "text_hash").orderBy("seq")
    rows = stored(rows.withColumn("stretch", F.col("seq") - F.row_number().over(by_line)), "repeated-lines")
    in_stretch = Window.partitionBy("doc_id", "text_hash", "stretch").orderBy("seq")

    depth, ranks = 1, ["rank_1"]
    while 2 * depth <= min_words:
        rows = rows.withColumn("left", F.col(ranks[-1])).withColumn(
            "right", F.lead(ranks[-1], depth).over(in_stretch)
        )
        depth *= 2
        ranks.append(f"rank_{depth}")
        pairs = _ranked(rows.where("left IS NOT NULL AND right IS NOT NULL"), ["left", "right"], ranks[-1])
        rows = rows.join(pairs.withColumnRenamed("rank", ranks[-1]), ["left", "right"], "left").drop("left", "right")
        rows = stored(rows, "repeated-lines")

    line = F.struct("line_no", "seq", "words", F.array(*ranks).alias("ranks"))
    ahead = F.collect_list(line).over(in_stretch.rowsBetween(0, min_words - 1))
    behind = F.collect_list(line).over(in_stretch.rowsBetween(1 - min_words, 0))
    sizes = F.sequence(F.lit(1), F.size("near"))

    def words(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total + x["words"])

    starting = F.get(F.filter(sizes, lambda n: words(F.slice("near", 1, n)) >= min_words), 0)
    ending = F.get(F.filter(sizes, lambda n: words(F.slice("near", -n, n)) >= min_words), 0)
    near = rows.select("doc_id", "text_hash", ahead.alias("ahead"), behind.alias("behind"))
    runs = (
        near.select("doc_id", "text_hash", F.col("ahead").alias("near"))
        .select("doc_id", "text_hash", F.slice("near", 1, starting).alias("run"))
        .union(
            near.select("doc_id", "text_hash", F.col("behind").alias("near"))
            .select("doc_id", "text_hash", F.slice("near", -ending, ending).alias("run"))
        )
        .where("run IS NOT NULL")
    )
    # Two overlapping blocks of a power of two lines name a run of any length.
    level = F.floor(F.log2(F.size("run"))).cast("int")
    length = F.size("run")
    named = runs.select(
        "doc_id", "text_hash", "run", length.alias("length"),
        F.col("run")[0]["ranks"][level].alias("left"),
        F.element_at("run", length - F.pow(F.lit(2), level).cast("int") + 1)["ranks"][level].alias("right"),
        F.struct("doc_id", "text_hash", F.col("run")[0]["seq"].alias("seq")).alias("at"),
    ).where("left IS NOT NULL AND right IS NOT NULL")
    name = ["length", "left", "right"]
    first = named.groupBy(*name).agg(F.min("at").alias("first"))
    return (
        named.join(first, name).where("at > first")
        .select("doc_id", "text_hash", F.explode("run.line_no").alias("line_no")).distinct()
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Texts without the lines at the listed positions."""

    def rest(text: str | None, positions: list[int] | None) -> str | None:
        if positions is None or text is None:
            return text
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, r) for t, r in zip(texts, removed)], dtype=object)


def with_removed_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (the row of ``docs``), ``removed`` (line numbers, or null) and ``kept_text``."""
    removed = repeated_lines(docs, min_words).groupBy("doc_id", "text_hash").agg(
        F.collect_list("line_no").alias("removed")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    found = rows.alias("d").join(
        removed.alias("r"), F.expr("d.doc.doc_id <=> r.doc_id AND d.hash = r.text_hash"), "left"
    )
    # Only texts that change are passed to Python.
    unchanged = F.col("removed").isNull()
    rest = _without(F.when(~unchanged, F.col("doc.text")), "removed")
    return found.select("doc", "removed", F.when(unchanged, F.col("doc.text")).otherwise(rest).alias("kept_text"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` with later copies of repeated runs cut from the text.

    ``n_chars``, where ``docs`` has it, follows the text.
    """
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("kept_text")}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("removed").isNull(), F.col("doc.n_chars")).otherwise(
            F.length("kept_text").cast(kind)
        )
    rows = with_removed_lines(docs, min_words)
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines it repeats from earlier ones, and how many those were."""
    return with_removed_lines(read_table(spark, root, "documents")).select(
        "doc.doc_id", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"),
        F.col("kept_text").alias("text"),
    )
