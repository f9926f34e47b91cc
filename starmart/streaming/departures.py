"""Streaming jobs that follow each record until its departure is reported.

Two feeds land below ``landing``: the monthly arrivals in ``arrivals/`` and later
corrections in ``corrections/``, one sub-folder per extract.  An extract that
holds a record brings a new version of it; repeated rows are the same version.

Both jobs process whatever has landed and return, and go on from their
checkpoint under ``state_root`` when called again.  A micro-batch that is
replayed after a stop overwrites the files it wrote before, so nothing is lost
or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import mmddyyyy_date, sas_date
from starmart.plans.versions import FEEDS
from starmart.streaming.arrivals import arrival_stream, extract_month, run_batches


def version_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of both feeds; ``feed`` and ``source_file`` order the versions of a record."""
    arrivals, corrections = [
        arrival_stream(spark, f"{landing.rstrip('/')}/{name}").withColumn("feed", F.lit(i)) for i, name in enumerate(FEEDS)
    ]
    return arrivals.union(corrections)


def departure_matches(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Records that came without a departure, with the first departure a later version reports.

    Returns ``cicid, arrival_date, departure_date, reported_in``; the last two are
    null while no departure is known.  Extracts may land in any order: the stream
    keeps the first version and the first departure of every record as its state,
    and writes both again for the records that a micro-batch changes.
    """
    table = f"{state_root}/departures"
    versions = version_stream(spark, landing).select(
        "cicid", "feed", "source_file", sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date")
    )
    known = versions.groupBy("cicid").agg(
        F.min(F.struct("feed", "source_file", "arrival_date", "departure_date")).alias("first"),
        F.min(F.when(
            F.col("departure_date").isNotNull(), F.struct("feed", "source_file", "departure_date")
        )).alias("departure"),
    ).select(
        "cicid", "first.arrival_date", F.col("first.departure_date").isNull().alias("came_without"),
        "departure.departure_date", F.col("departure.source_file").alias("reported_in"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_batches(known, write, f"{state_root}/checkpoint", "departure_matches", output_mode="update")
    columns = ["arrival_date", "came_without", "departure_date", "reported_in"]
    written = spark.read.schema(
        "cicid bigint, arrival_date date, came_without boolean, departure_date date, reported_in string, batch int"
    ).parquet(table)
    newest = written.groupBy("cicid").agg(F.max(F.struct("batch", *columns)).alias("known"))
    return newest.select("cicid", "known.*").where("came_without").select(
        "cicid", "arrival_date", "departure_date", "reported_in"
    )


def overstay_alerts(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """One alert per record whose admitted-until date passes without a departure.

    Extracts land in order.  After each one, today is the last day of its month,
    and a record is overdue if its latest version so far has no departure and was
    admitted until an earlier day.  A record is alerted after the first extract
    that leaves it overdue, also one without the record, and never again.
    Returns all alerts so far: ``cicid, admitted_until, alert_date``.

    A micro-batch may hold many extracts.  It writes its alerts and the versions
    that may still become overdue, which the next one continues with; records that
    have left or may stay are not kept.
    """
    table = f"{state_root}/alerts"
    schema = "cicid bigint, admitted_until date, alert_date date, batch int, alerted boolean"

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        extract = ["feed", "source_file"]
        # One row per monthly extract in the batch.
        landed = batch.select(*extract, F.last_day(extract_month()).alias("today")).distinct().orderBy(*extract).collect()
        turns = session.createDataFrame(
            [(r.feed, r.source_file, turn) for turn, r in enumerate(landed, 1)], "feed int, source_file string, turn int"
        )
        days = F.array(*[F.struct(F.lit(turn).alias("turn"), F.lit(r.today).cast("date").alias("today"))
                         for turn, r in enumerate(landed, 1)])
        due = F.when(sas_date("depdate").isNull(), mmddyyyy_date("dtaddto"))
        versions = (
            batch.dropDuplicates(["cicid", *extract]).join(F.broadcast(turns), extract)
            .select("cicid", due.alias("admitted_until"), "turn")
        )
        if batch_id:
            before = session.read.schema(schema).parquet(table).where(F.col("batch") < batch_id)
            waiting = before.where(~F.col("alerted") & (F.col("batch") == batch_id - 1))
            versions = versions.union(waiting.select("cicid", "admitted_until", F.lit(0))).join(
                before.where("alerted"), "cicid", "left_anti"
            )
        followed = versions.withColumn("next_turn", F.expr("lead(turn) OVER (PARTITION BY cicid ORDER BY turn)"))
        overdue = F.get(F.filter(days, lambda day: (
            (day["turn"] >= F.col("turn")) & (day["turn"] < F.coalesce("next_turn", F.lit(len(landed) + 1)))
            & (day["today"] > F.col("admitted_until"))
        )), 0)
        records = followed.withColumn("overdue", overdue).groupBy("cicid").agg(
            F.min(F.when(F.col("overdue").isNotNull(), F.struct("overdue", "admitted_until"))).alias("alert"),
            F.max(F.struct("turn", "admitted_until")).alias("last"),
        )
        records.select(
            "cicid", F.coalesce("alert.admitted_until", "last.admitted_until").alias("admitted_until"),
            F.col("alert.overdue.today").alias("alert_date"), F.col("alert").isNotNull().alias("alerted"),
        ).where("admitted_until IS NOT NULL").write.mode("overwrite").partitionBy("alerted").parquet(
            f"{table}/batch={batch_id}"
        )

    run_batches(version_stream(spark, landing), follow, f"{state_root}/checkpoint", "overstay_alerts")
    return spark.read.schema(schema).parquet(table).where("alerted").select("cicid", "admitted_until", "alert_date")
