"""Streaming jobs over arrival extracts landing in a folder.

Extract files (Parquet, arrivals schema) land under ``landing`` as they arrive.
Every job reads them with the declared schema, keeps its progress and state in
a checkpoint folder under ``state_root`` and writes to an idempotent sink there,
so a job stopped at any point resumes from its checkpoint without losing or
double-counting rows.  Each job processes whatever has landed and returns;
call it again when more extracts arrive.

Aggregates with one row per port, day or extract use ``complete`` output and a
``foreachBatch`` sink that overwrites the result table, which makes replaying a
micro-batch harmless.  The record stream appends to a Parquet file sink, whose
commit log gives exactly-once output.  Deduplication keeps every seen
``(cicid, source_file)`` key in the state store; for large state use the
RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import sas_date
from starmart.operators import snapshots

RECORD_KEY = ["cicid", "source_file"]


def arrival_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arrival rows from the extract files under ``landing`` (one sub-folder per extract).

    By default a trigger takes every file that has landed; ``files_per_trigger``
    caps that, so event time advances one extract at a time.
    """
    reader = spark.readStream.schema(schemas.ARRIVALS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing.rstrip('/')}/*")


def _overwrite_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_batches(
    rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str, output_mode: str = "append"
) -> None:
    """Hand what has landed of the stream ``rows`` to ``write``, batch by batch, and return."""
    query = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_complete(aggregated: DataFrame, state_root: str, name: str) -> None:
    run_batches(aggregated, _overwrite_table(f"{state_root}/result"), f"{state_root}/checkpoint", name, "complete")


def _append(rows: DataFrame, path: str, checkpoint: str, name: str) -> None:
    """Append the stream ``rows`` to Parquet files under ``path``, each row exactly once."""
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _result(spark: SparkSession, state_root: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{state_root}/result")


def records_per_port(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Running count of distinct records ``(cicid, source_file)`` per port; returns the current counts."""
    counts = (
        arrival_stream(spark, landing)
        .dropDuplicates(RECORD_KEY)
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    _run_complete(counts, state_root, "records_per_port")
    return _result(spark, state_root, "i94port string, records bigint")


def daily_arrivals(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Distinct records per converted arrival day; late rows update their own earlier day."""
    daily = (
        arrival_stream(spark, landing)
        .dropDuplicates(RECORD_KEY)
        .select(sas_date("arrdate").alias("arrival_date"))
        .where(F.col("arrival_date").isNotNull())
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    _run_complete(daily, state_root, "daily_arrivals")
    return _result(spark, state_root, "arrival_date date, records bigint")


def extract_monitor(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Per extract: running row count and nulls in port, state and departure date."""
    monitor = arrival_stream(spark, landing).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("i94port").isNull()).cast("bigint").alias("null_port"),
        F.count_if(F.col("i94addr").isNull()).cast("bigint").alias("null_state"),
        F.count_if(F.col("depdate").isNull()).cast("bigint").alias("null_departure"),
    )
    _run_complete(monitor, state_root, "extract_monitor")
    return _result(
        spark, state_root, "source_file string, rows bigint, null_port bigint, null_state bigint, null_departure bigint"
    )


def dedup_records(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Each record once, appended exactly once to a Parquet sink; returns the sink's rows."""
    out = f"{state_root}/records"
    _append(arrival_stream(spark, landing).dropDuplicates(RECORD_KEY), out, f"{state_root}/checkpoint", "dedup_records")
    return spark.read.schema(schemas.ARRIVALS).parquet(out).select(*schemas.ARRIVALS.fieldNames())


# Columns kept by the streamed table of current records.
CURRENT_COLUMNS = ["cicid", "i94port", "i94addr", "arrdate", "depdate", "matflag", "source_file"]


def upsert_current(spark: SparkSession, landing: str, state_root: str) -> DataFrame:
    """Merge each micro-batch into a keyed table of current records (a later extract wins)."""
    table = f"{state_root}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        snapshots.merge_batch(spark, table, batch.select(*CURRENT_COLUMNS))

    run_batches(arrival_stream(spark, landing), merge, f"{state_root}/checkpoint", "upsert_current")
    schema = schemas.ARRIVALS
    current_schema = type(schema)([schema[c] for c in CURRENT_COLUMNS])
    return snapshots.read_current(spark, table, current_schema)


def extract_month() -> Column:
    """First day of the month that ``source_file`` names as ``YYYY_MM``, null if it names none."""
    return F.make_date(
        F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 1).try_cast("int"),
        F.regexp_extract("source_file", r"(\d{4})_(\d{2})", 2).try_cast("int"), F.lit(1),
    )


def misdated_arrivals(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows that ``windowed_arrivals`` set aside because they are dated after their extract's month."""
    schema = "cicid bigint, i94port string, arrival_date date, source_file string"
    return spark.read.schema(schema).parquet(f"{state_root}/misdated")


def windowed_arrivals(
    spark: SparkSession, landing: str, state_root: str, lateness_days: int = 7, files_per_trigger: int | None = None
) -> DataFrame:
    """Daily arrival windows per port, emitted once the watermark passes their end.

    The event time is the arrival day.  A row is late if it lies more than
    ``lateness_days`` before the month of its own extract, however the extract is
    split into files.  The watermark trails by a month more than that, so it
    closes windows and bounds the state but drops no row that is not late.

    A row dated after its extract's month, or whose extract names no month, is a
    mistake that would move the watermark ahead of all others.  Such rows are set
    aside; ``misdated_arrivals`` reads them.
    """
    out = f"{state_root}/windows"
    month = extract_month()
    day = sas_date("arrdate")
    rows = arrival_stream(spark, landing, files_per_trigger=files_per_trigger)
    events = rows.where((day >= F.date_sub(month, lateness_days)) & (day <= F.last_day(month))).select(
        "i94port", F.to_timestamp(day).alias("arrival_time")
    )
    misdated = rows.where(F.coalesce(day > F.last_day(month), day.isNotNull())).select(
        "cicid", "i94port", day.alias("arrival_date"), "source_file"
    )
    _append(misdated, f"{state_root}/misdated", f"{state_root}/misdated_checkpoint", "misdated_arrivals")
    windows = (
        events.withWatermark("arrival_time", f"{31 + lateness_days} days")
        .groupBy(F.window("arrival_time", "1 day"), "i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "i94port",
            "arrivals",
        )
    )
    _append(windows, out, f"{state_root}/checkpoint", "windowed_arrivals")
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, i94port string, arrivals bigint"
    ).parquet(out)
