"""Versions of arrival records: which one was on file on a given day.

A record is sent again when it is corrected, so it has one version per extract
that holds it.  Versions are ordered by feed (the monthly arrivals, then later
corrections) and extract, and each was added on its ``dtadfile`` day.  The
history table stores every version once with the first and the last day it was
on file, so a question about any day is one interval comparison per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.session import scratch_path
from starmart.sources.tables import read_source

# The feeds in the order in which their extracts arrive.
FEEDS = ["arrivals", "corrections"]


def record_versions(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """One row per record and extract with ``columns``; ``feed`` and ``source_file`` order a record's versions.

    Repeated rows of one extract are the same version.
    """
    feeds = [
        read_source(spark, root, name).select(F.lit(i).alias("feed"), "source_file", "cicid", *columns)
        for i, name in enumerate(FEEDS)
    ]
    return feeds[0].union(feeds[1]).dropDuplicates(["cicid", "feed", "source_file"])


def version_order() -> Column:
    """Sorts the versions of one record, oldest first."""
    return F.struct("feed", "source_file")


def version_history(versions: DataFrame) -> DataFrame:
    """``versions`` with ``first_day`` and ``last_day`` on file and whether each is the record's ``latest``.

    A version is on file from the day it was added until a later version has
    been added too.  The last day is null while it still is, and a version that
    was never on file (no valid date, or a later one was there before) has no
    first day.
    """
    order = version_order()
    by_record = Window.partitionBy("cicid").orderBy(order)
    later = by_record.rowsBetween(1, Window.unboundedFollowing)
    added = F.when(F.col("dtadfile").rlike(r"^\d{8}$"), F.try_to_date("dtadfile", "yyyyMMdd"))
    dated = versions.withColumn("added", added)
    replaced = F.min("added").over(later)
    on_file = F.col("added").isNotNull() & (replaced.isNull() | (replaced > F.col("added")))
    return dated.select(
        *versions.columns,
        F.when(on_file, F.col("added")).alias("first_day"),
        F.when(on_file, F.date_sub(replaced, 1)).alias("last_day"),
        F.lead("cicid").over(by_record).isNull().alias("latest"),
    )


def build_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the history of all records under ``path`` and return it as stored."""
    versions = record_versions(spark, root, ["dtadfile", "visatype", "depdate"])
    version_history(versions).write.parquet(path)
    return spark.read.parquet(path)


def as_of(history: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (``cicid, day`` and more) with the ``version`` on file that day, null if there was none."""
    on_file = history.where("first_day IS NOT NULL").select(
        F.col("cicid").alias("id"), "first_day", "last_day", F.struct(*history.columns).alias("version")
    )
    asked = (
        (F.col("cicid") == F.col("id")) & (F.col("day") >= F.col("first_day"))
        & (F.col("last_day").isNull() | (F.col("day") <= F.col("last_day")))
    )
    return days.join(on_file, asked, "left").drop("id", "first_day", "last_day")


def versions_at_departure(history: DataFrame) -> DataFrame:
    """For every departed record, the version that was on file on the day of departure."""
    departed = history.where("latest").select(
        "cicid", sas_date("depdate").alias("day"), F.col("visatype").alias("latest_visa_type")
    ).where("day IS NOT NULL")
    return as_of(history, departed).select(
        "cicid", F.col("day").alias("departure_date"), "version.source_file",
        F.col("version.visatype").alias("visa_type"), "latest_visa_type",
    )


def record_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all records and look up each departure in it."""
    return versions_at_departure(build_history(spark, root, scratch_path(spark, "record_history")))


RECORD_AS_OF_SQL = """
WITH versions AS (
    SELECT DISTINCT 0 AS feed, source_file, cicid, dtadfile, visatype, depdate FROM arrivals
    UNION ALL
    SELECT DISTINCT 1, source_file, cicid, dtadfile, visatype, depdate FROM corrections
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY feed DESC, source_file DESC) AS from_last,
        CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
             THEN try_cast(dtadfile[1:4] || '-' || dtadfile[5:6] || '-' || dtadfile[7:8] AS DATE) END AS added
    FROM versions
), departed AS (
    SELECT cicid, visatype AS latest_visa_type, DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS departure_date
    FROM numbered WHERE from_last = 1 AND depdate IS NOT NULL AND NOT isnan(depdate)
)
SELECT d.cicid, d.departure_date, v.source_file, v.visatype AS visa_type, d.latest_visa_type
FROM departed AS d LEFT JOIN numbered AS v
    ON v.cicid = d.cicid AND v.from_last = (
        SELECT min(w.from_last) FROM numbered AS w WHERE w.cicid = d.cicid AND w.added <= d.departure_date)
"""
