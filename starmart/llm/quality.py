"""Quality rules: plain limits first, then robust multivariate outliers.

Each text is described by counts that a few expressions compute in place.  For
every language and source the minimum covariance determinant estimator finds
the centre and spread of the most concentrated three quarters of its documents:
starting from medians, it repeats taking the closest documents by Mahalanobis
distance and estimating mean and covariance from them.  A document further from
the centre than chance allows is rejected.

Only DataFrame expressions run here.

Rows: a null or empty text has no words and fails the plain limits; null
languages and sources form groups of their own; a small tolerance is added to
each variance, so groups of one, or of equal documents, reject nothing equal to
their centre; an empty table gives an empty result; other columns, whatever
their names, are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import WORD, read_table, stored

SPACE = r"[\x20\x09-\x0D]"
CORE_SHARE = 0.75
STEPS = 3
FALSE_ALARMS = 1e-5
# Transformed statistics and the spread that each is granted besides its own.  It
# is small enough that any one of them can reject a text in a group without spread.
DIMENSIONS = {"word_length": 0.1, "symbols": 0.5, "line_copies": 0.5, "repetition": 0.12}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every text.

    A word repeats if a window of three words that it belongs to occurs twice
    or more in the text: the windows' hashes are sorted, and equal neighbours
    tell the repeated ones.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(
        "doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    size = F.size("words")
    window = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("i")
        ),
    )
    rows = rows.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", size.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(size >= 3, F.sort_array(window)).alias("windows"),
    )
    repeated = F.filter(
        "windows",
        lambda x, j: F.coalesce(x["hash"] == F.get("windows", j - 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get("windows", j + 1)["hash"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("windows")
    covered = F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("starts")


def chi_square_below(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with an even number of degrees is below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(degrees // 2))


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, degrees) < p else (low, middle)
    return high


def _spread(i: str, j: str) -> str:
    return f"cov_{i}_{j}"


def squared_distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre.

    The covariance is factored into a triangular matrix L (Cholesky), and the
    squares of the solution of L y = x - centre add up to the distance.
    """
    names = list(DIMENSIONS)
    factor: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i, row in enumerate(names):
        for j in range(i + 1):
            rest = F.col(_spread(names[j], row))
            for k in range(j):
                rest = rest - factor[i, k] * factor[j, k]
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / factor[j, j]
        gap = F.col(row) - F.col(f"mid_{row}")
        for k in range(i):
            gap = gap - factor[i, k] * solved[k]
        solved.append(gap / factor[i, i])
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    same = F.expr("r.lang <=> g.lang AND r.source <=> g.source")
    return rows.alias("r").join(groups.alias("g"), same, "left").select("r.*", squared_distance().alias("distance"))


def robust_groups(rows: DataFrame) -> DataFrame:
    """Centre and covariance of each ``lang, source`` by the minimum covariance determinant."""
    pairs = [(a, b) for i, a in enumerate(DIMENSIONS) for b in list(DIMENSIONS)[i:]]
    quartiles = [F.percentile_approx(d, [0.25, 0.5, 0.75], 1000).alias(d) for d in DIMENSIONS]
    start = rows.groupBy("lang", "source").agg(*quartiles)
    # The distance between the quartiles of a normal variable is 1.349 standard deviations.
    groups = start.select(
        "lang", "source", *[F.col(d)[1].alias(f"mid_{d}") for d in DIMENSIONS],
        *[
            (F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) + DIMENSIONS[a] ** 2 if a == b else F.lit(0.0)).alias(_spread(a, b))
            for a, b in pairs
        ],
    )
    size = len(DIMENSIONS)
    within = chi_square_quantile(CORE_SHARE, size)
    widen = CORE_SHARE / chi_square_below(within, size + 2)  # the core alone understates the spread
    for _ in range(STEPS):
        near = _with_distance(rows, stored(groups, "robust-groups"))
        cuts = near.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        core = near.alias("n").join(
            cuts.alias("c"), F.expr("n.lang <=> c.lang AND n.source <=> c.source AND distance <= cut")
        ).select("n.*")
        groups = core.groupBy("lang", "source").agg(
            *[F.avg(d).alias(f"mid_{d}") for d in DIMENSIONS],
            *[
                (F.covar_pop(a, b) * widen + (DIMENSIONS[a] ** 2 if a == b else 0.0)).alias(_spread(a, b))
                for a, b in pairs
            ],
        )
    return stored(groups, "robust-groups")


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed``, ``kept`` and the ``distance`` that decided."""
    n = F.greatest("n_words", F.lit(1))
    rows = stored(
        text_statistics(docs)
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("word_length", F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n))
        .withColumn("symbols", F.log1p(1000 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))))
        .withColumn("line_copies", F.log1p("n_dup_lines"))
        .withColumn("repetition", F.asin(F.sqrt(F.col("n_repeat_words") / n))),
        "text-statistics",
    )
    groups = robust_groups(rows.where("NOT base_failed"))
    limit = chi_square_quantile(1 - FALSE_ALARMS, len(DIMENSIONS))
    return _with_distance(rows, groups).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False))).alias("kept"), "distance",
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdicts for all documents."""
    return judge_quality(read_table(spark, root, "documents"))
