"""Small documents that the tests make up, odd ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
# Columns that operators use as names of their own results or intermediate steps.
CLASHING = ["size", "taken", "component_id", "fingerprint", "score", "words", "rank", "count", "ids", "start", "doc", "rule"]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents 0, 1, ... with these texts and further columns with clashing names."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, None if i % 3 else "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in CLASHING:
        df = df.withColumn(name, df["doc_id"])
    return df


# White space of all kinds, other scripts, emoji, control characters and long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello  world\tand\x0bmore\x0cspace \r\n end ", "It's we'll they'd I'M 12345 3.14",
    "naïve Straße ÀÉ 漢字かな交じり文 русский عربى", "👩‍👩‍👧 family ​ zero \xa0 nbsp em", "\x1c \x1f a\x1c b \x85 c",
    "before<|endoftext|>after <|endoftext|> <|endof", "aaaaaaaaaaaaaaaaaaaaaaa!!!!!!!!!!!!!??", "tail space   ", "   head", "x" * 5000,
    "the quick brown fox " * 300, "the quick brown fox " * 300,
]
