"""Casts of source numerics and catalog codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_int(c: Column | str) -> Column:
    """A SAS numeric (double) to int: rounded down; NaN and overflow give null."""
    x = _col(c)
    return F.when(~F.isnan(x), F.floor(x)).try_cast("int")


def double_to_bigint(c: Column | str) -> Column:
    """A SAS numeric (double) to bigint: rounded down; NaN gives null."""
    x = _col(c)
    return F.when(~F.isnan(x), F.floor(x)).try_cast("bigint")


def int_code(c: Column | str) -> Column:
    """Catalog code text to int; null unless it is a whole decimal number that fits."""
    text = _col(c)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))
