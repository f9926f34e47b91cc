"""Incremental loads of monthly extracts into a stored fact table.

Every load writes a folder of its own, one partition per extract, and then
records in an append-only log which extracts it holds.  Readers take each
extract from the last load recorded for it.  A load stopped part-way is in no
log entry, so none of its rows are visible, also on stores that cannot rename a
folder in one step; reloading an extract leaves exactly its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.plans.warehouse import FACT_FIELDS, _fact_columns
from starmart.sources.tables import EMPTY_FOLDER, folder_value

MONTHLY_FACT = T.StructType(
    [T.StructField("extract", T.StringType(), True)] + list(schemas.FACT_ARRIVALS.fields)
)
_STORED = T.StructType([T.StructField("load", T.StringType(), True)] + list(MONTHLY_FACT.fields))

# One row per extract of each load, with the highest id that the load gave out.
LOAD_LOG = T.StructType(
    [
        T.StructField("number", T.LongType(), False),
        T.StructField("load", T.StringType(), False),
        T.StructField("extract", T.StringType(), True),
        T.StructField("top_id", T.LongType(), False),
    ]
)


def _load_log(spark: SparkSession, path: str) -> DataFrame:
    """The load log (empty for a new table)."""
    try:
        return spark.read.schema(LOAD_LOG).parquet(f"{path}/_loads")
    except AnalysisException:
        return spark.createDataFrame([], LOAD_LOG)


def read_monthly_fact(spark: SparkSession, path: str) -> DataFrame:
    """The monthly fact: the rows of every extract's last recorded load."""
    log = _load_log(spark, path)
    last = log.groupBy(F.col("extract").alias("__extract")).agg(F.max_by("load", "number").alias("__load"))
    rows = spark.read.schema(_STORED).parquet(f"{path}/data")
    current = rows.join(
        last, (rows["load"] == last["__load"]) & rows["extract"].eqNullSafe(last["__extract"]), "left_semi"
    )
    extract = F.regexp_replace("extract", f"^{EMPTY_FOLDER}$", "")
    return current.withColumn("extract", extract).select(*MONTHLY_FACT.fieldNames())


def load_extracts(spark: SparkSession, arrivals: DataFrame, path: str) -> None:
    """Load (or reload) every extract present in ``arrivals`` into the monthly fact at ``path``.

    Rows repeated inside an extract collapse; a record re-sent in a later
    extract keeps a row in each.  New ids start above every id in the log.  The
    tasks that write the rows give them out, so a task that runs again cannot
    hand out an id twice.  One load runs at a time.
    """
    number, top = _load_log(spark, path).agg(F.max("number"), F.max("top_id")).first()
    load = uuid.uuid4().hex
    folder = f"{path}/data/load={load}"
    rows = arrivals.select("source_file", *FACT_FIELDS).distinct()
    (
        rows.select(*_fact_columns([folder_value("source_file").alias("extract")]))
        .hint("rebalance", "extract")
        .withColumn("immigration_id", F.monotonically_increasing_id() + F.lit(0 if top is None else top + 1))
        .write.partitionBy("extract")
        .parquet(folder)
    )
    (
        spark.read.schema(MONTHLY_FACT).parquet(folder)
        .groupBy("extract").agg(F.max("immigration_id").alias("top_id"))
        .select(F.lit(0 if number is None else number + 1).cast("bigint").alias("number"),
                F.lit(load).alias("load"), "extract", "top_id")
        .coalesce(1).write.mode("append").parquet(f"{path}/_loads")
    )
