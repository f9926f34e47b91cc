"""Fuzzy matching of port labels to demographics cities.

Names are normalised (upper case, accents folded, punctuation dropped, common
abbreviations expanded).  A port name is cut into one more segment than the
edits that the similarity threshold allows, so any close enough city of the
same state contains at least one segment unchanged.  Only pairs sharing a
segment are compared with the edit distance, and none is missed.  Each port keeps its closest
candidate when the similarity clears a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import strip_blanks

# Accented capitals and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
FOLDED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Abbreviations spelled out before comparing names (whole words only).
ABBREVIATIONS = {"ST": "SAINT", "STE": "SAINTE", "FT": "FORT", "MT": "MOUNT", "PT": "PORT"}

MIN_SIMILARITY = 0.8


def normalise_name(c) -> F.Column:
    """Upper-case, fold accents, drop punctuation, spell out abbreviations, squeeze blanks."""
    text = F.translate(F.upper(strip_blanks(c)), ACCENTED, FOLDED)
    text = F.regexp_replace(text, r"[^A-Z0-9 ]", "")
    for short, full in ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"\b{short}\b", full)
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _edits(length: F.Column, min_similarity: float) -> F.Column:
    """Most edits that a name of this length and a similar one can be apart."""
    longest = F.floor(length / min_similarity + 1e-9)
    return F.floor((1 - min_similarity) * longest + 1e-9).cast("int")


def _segments(name: str, min_similarity: float) -> F.Column:
    """The name cut into one more segment than edits are allowed, so one is left intact by them."""
    length = F.length(name)
    parts = _edits(length, min_similarity) + 1
    return F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda i: F.substring(
            F.col(name), F.floor(i * length / parts).cast("int") + 1,
            (F.floor((i + 1) * length / parts) - F.floor(i * length / parts)).cast("int"),
        ),
    )


def _substrings(name: str, min_similarity: float) -> F.Column:
    """All substrings that can equal a segment of a similar name."""
    longest = int(min_similarity / (1 - min_similarity) + 1e-9) + 1
    starts = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda i: F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.substring(F.col(name), i, n))
    )))


def port_city_fuzzy_match(port_cities: DataFrame, demographics: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Best demographics city for each US port, tolerant of spelling, accents and punctuation.

    Returns ``code, port_city, state_code, demo_city, distance, similarity``
    for ports with a match at or above ``min_similarity``
    (1 - edit distance / longer name length).
    """
    ports = port_cities.where(F.col("state_code").isNotNull()).select(
        "code", F.col("city").alias("port_city"), "state_code", normalise_name("city").alias("port_norm")
    )
    cities = (
        demographics.select(F.col("city").alias("demo_city"), F.col("state_code").alias("demo_state"))
        .distinct()
        .withColumn("demo_norm", normalise_name("demo_city"))
    )
    port_keys = ports.select("*", F.explode(_segments("port_norm", min_similarity)).alias("block"))
    city_keys = cities.select("*", F.explode(_substrings("demo_norm", min_similarity)).alias("block"))
    pairs = port_keys.join(
        city_keys,
        (port_keys["state_code"] == city_keys["demo_state"]) & (port_keys["block"] == city_keys["block"]),
        "inner",
    ).select("code", "port_city", "state_code", "port_norm", "demo_city", "demo_norm").distinct()
    distance = F.levenshtein("port_norm", "demo_norm")
    longest = F.greatest(F.length("port_norm"), F.length("demo_norm"))
    scored = pairs.select(
        "code", "port_city", "state_code", "demo_city",
        distance.alias("distance"),
        (F.lit(1.0) - distance / F.greatest(longest, F.lit(1))).alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)
    best = Window.partitionBy("code").orderBy(F.asc("distance"), F.asc("demo_city"))
    return scored.withColumn("__r", F.row_number().over(best)).where(F.col("__r") == 1).drop("__r")
