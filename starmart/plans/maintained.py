"""Counts per port and visa type that follow each new extract without a recount.

Every record counts once, by its latest version.  When an extract brings a
newer version, the record leaves its old count and enters the new one: each
version adds one to its own pair of port and visa type and takes one from the
pair of the version before it.  Only the new rows and the stored versions of the
same records are read.

Each update writes a folder of its own with the records' latest versions and the
changed totals, and then names it in an append-only log.  An update stopped
part-way is in no log entry, so running it again leaves the right counts, and
extracts that are in the log are not counted twice.  One update runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans.versions import FEEDS, record_versions
from starmart.session import scratch_path

_LOG = "feed int, source_file string, folder string"
_RECORDS = "cicid bigint, feed int, source_file string, port string, visa_type string, departed bigint"
_COUNTS = "feed int, source_file string, port string, visa_type string, arrivals bigint, departed bigint"
_PAIR = ["port", "visa_type"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The extracts counted so far and the folder of each one's update."""
    try:
        return spark.read.schema(_LOG).parquet(f"{root}/_log")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of all updates in the log."""
    folders = [r[0] for r in _log(spark, root).select("folder").distinct().collect()]  # one per update
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])


def count_history(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every pair of port and visa type after each extract that changed them."""
    return _read(spark, root, "counts", _COUNTS)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of every pair that holds a record."""
    last = F.max_by(F.struct("arrivals", "departed"), F.struct("feed", "source_file")).alias("last")
    return count_history(spark, root).groupBy(*_PAIR).agg(last).select(*_PAIR, "last.*").where("arrivals > 0")


def count_extracts(spark: SparkSession, versions: DataFrame, root: str) -> None:
    """Bring the counts stored under ``root`` up to date with the extracts in ``versions``.

    Takes ``cicid, feed, source_file, i94port, visatype, depdate``, one row per
    record and extract, of one or many extracts later than those counted so far.
    """
    done = _log(spark, root).select("feed", "source_file")
    new = versions.join(done, ["feed", "source_file"], "left_anti").select(
        "cicid", "feed", "source_file", F.col("i94port").alias("port"), F.col("visatype").alias("visa_type"),
        sas_date("depdate").isNotNull().cast("bigint").alias("departed"),
    )
    earlier = _read(spark, root, "records", _RECORDS).join(new.select("cicid").distinct(), "cicid", "left_semi")
    by_record = Window.partitionBy("cicid").orderBy("feed", "source_file")
    value = F.struct(*_PAIR, "departed")
    steps = new.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False))).select(
        "*", F.lag(value).over(by_record).alias("before"), F.lead("cicid").over(by_record).isNull().alias("latest")
    ).where("new")

    entered = steps.select("feed", "source_file", *_PAIR, F.lit(1).alias("arrivals"), "departed")
    left = steps.where("before IS NOT NULL").select(
        "feed", "source_file", "before.port", "before.visa_type", F.lit(-1), -F.col("before.departed")
    )
    changes = entered.union(left).groupBy("feed", "source_file", *_PAIR).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed")
    ).where("arrivals != 0 OR departed != 0")
    # A pair has at most one row per extract here, so no window grows with the records.
    so_far = Window.partitionBy(*_PAIR).orderBy("feed", "source_file")
    stored = current_counts(spark, root).select(F.lit(-1).alias("feed"), F.lit("").alias("source_file"), *_PAIR, "arrivals", "departed")
    totals = stored.union(changes).select(
        "feed", "source_file", *_PAIR,
        F.sum("arrivals").over(so_far).alias("arrivals"), F.sum("departed").over(so_far).alias("departed"),
    ).where("feed >= 0")

    folder = f"{root}/updates/{uuid.uuid4().hex}"
    steps.where("latest").select("cicid", "feed", "source_file", *_PAIR, "departed").write.parquet(f"{folder}/records")
    totals.write.parquet(f"{folder}/counts")
    names = new.select("feed", "source_file").distinct().withColumn("folder", F.lit(folder))
    names.coalesce(1).write.mode("append").parquet(f"{root}/_log")


def maintained_port_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the monthly arrivals, then follow the corrections; the totals after each extract."""
    versions = record_versions(spark, root, ["i94port", "visatype", "depdate"])
    table = scratch_path(spark, "port_counts")
    for feed in range(len(FEEDS)):
        count_extracts(spark, versions.where(F.col("feed") == feed), table)
    return count_history(spark, table).drop("feed")


# A full recount after every extract, next to the one before it.
MAINTAINED_PORT_COUNTS_SQL = """
WITH versions AS (
    SELECT DISTINCT 0 AS feed, source_file, cicid, i94port AS port, visatype AS visa_type,
        depdate IS NOT NULL AND NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550 AS departed FROM arrivals
    UNION ALL
    SELECT DISTINCT 1, source_file, cicid, i94port, visatype,
        depdate IS NOT NULL AND NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550 FROM corrections
), extracts AS (
    SELECT feed, source_file, row_number() OVER (ORDER BY feed, source_file) AS k
    FROM (SELECT DISTINCT feed, source_file FROM versions)
), counted AS (
    SELECT e.k, v.port, v.visa_type, v.departed
    FROM extracts AS e JOIN (SELECT * FROM versions JOIN extracts USING (feed, source_file)) AS v ON v.k <= e.k
    QUALIFY row_number() OVER (PARTITION BY e.k, v.cicid ORDER BY v.k DESC) = 1
), counts AS (
    SELECT k, port, visa_type, count(*) AS arrivals, count(*) FILTER (WHERE departed) AS departed FROM counted GROUP BY ALL
), compared AS (
    SELECT coalesce(n.k, o.k + 1) AS k, CASE WHEN n.k IS NULL THEN o.port ELSE n.port END AS port,
        CASE WHEN n.k IS NULL THEN o.visa_type ELSE n.visa_type END AS visa_type,
        coalesce(n.arrivals, 0) AS arrivals, coalesce(n.departed, 0) AS departed,
        coalesce(o.arrivals, 0) AS old_arrivals, coalesce(o.departed, 0) AS old_departed
    FROM counts AS n FULL JOIN counts AS o
        ON o.k = n.k - 1 AND o.port IS NOT DISTINCT FROM n.port AND o.visa_type IS NOT DISTINCT FROM n.visa_type
)
SELECT source_file, port, visa_type, arrivals, departed FROM compared JOIN extracts USING (k)
WHERE arrivals <> old_arrivals OR departed <> old_departed
"""
