"""Date conversions for the arrival extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as a count of days since this day.
SAS_EPOCH = "1960-01-01"
# Day numbers of 1582-10-15 and 9999-12-31, the range a Spark DATE can hold
# without calendar switching; anything outside converts to null.
SAS_MIN_DAY = -137774
SAS_MAX_DAY = 2936549


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(c: Column | str) -> Column:
    """Days since 1960-01-01 (a double) to a DATE, rounding fractions down.

    Null, NaN, infinities and days outside the supported range give null.  The
    NaN guard matters: flooring NaN to an integer silently yields day 0.
    """
    days = _col(c)
    valid = ~F.isnan(days) & (days >= F.lit(SAS_MIN_DAY)) & (days < F.lit(SAS_MAX_DAY + 1))
    return F.when(valid, F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(days).cast("int")))


def mmddyyyy_date(c: Column | str) -> Column:
    """Text ``MMDDYYYY`` to a DATE; ``D/S``, malformed text and impossible dates give null."""
    text = _col(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))
