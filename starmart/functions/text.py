"""Text expressions for port labels and city names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def port_city(label: Column | str) -> Column:
    """The city part of a port label: the text before the first comma, untrimmed.

    A label without a comma is returned whole.
    """
    return F.substring_index(_col(label), ",", 1)


def port_state_text(label: Column | str) -> Column:
    """The text after the last comma of a port label, blanks stripped; null without a comma."""
    text = _col(label)
    return F.when(text.contains(","), strip_blanks(F.substring_index(text, ",", -1)))


def city_key(city: Column | str) -> Column:
    """A city name normalised for matching: outer blanks removed, then upper-cased."""
    return F.upper(strip_blanks(city))
