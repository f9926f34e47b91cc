"""A keyed table that takes batches of new rows: appended parts, folded together now and then.

Each merge writes only the batch's own latest versions as a new part and then
records the part in a small append-only log.  Readers follow the log and take
the latest version of each key over the recorded parts.  Once ``fold_every``
parts are live, they are folded into one, so reads stay cheap while a merge
costs as much as its batch and not as much as the table.

A merge or fold stopped before its log entry leaves the table as it was, and a
batch merged twice changes nothing.  One writer merges at a time.  Folded parts
stay in storage until the table's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.extracts import latest_versions

# ``whole`` marks a part that holds everything merged before it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("whole", T.BooleanType(), False),
    ]
)

# Live parts at which they are folded into one.
FOLD_EVERY = 16


def _live_parts(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """Folders that make up the table now (at most ``fold_every``) and the next log entry's number."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_log")
    except AnalysisException:
        return [], 0
    start = log.where("whole").select(F.max("entry")).scalar()
    live = log.where(F.col("entry") >= start).orderBy("entry").collect()
    return [r.path for r in live], (live[-1].entry + 1 if live else 0)


def _add_part(spark: SparkSession, root: str, rows: DataFrame, entry: int, whole: bool) -> str:
    path = f"{root}/parts/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    spark.createDataFrame([(entry, path, whole)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_log"
    )
    return path


def _read_parts(
    spark: SparkSession, parts: list[str], schema: T.StructType, key: str, order: str
) -> DataFrame:
    rows = spark.read.schema(schema).parquet(*parts).select(*schema.fieldNames())
    return rows if len(parts) == 1 else latest_versions(rows, key, order)


def read_current(
    spark: SparkSession, root: str, schema: T.StructType, key: str = "cicid", order: str = "source_file"
) -> DataFrame:
    """One row per ``key``, the latest by ``order`` (empty with ``schema`` before the first merge)."""
    parts, _ = _live_parts(spark, root)
    if not parts:
        return spark.createDataFrame([], schema)
    return _read_parts(spark, parts, schema, key, order)


def merge_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str = "cicid",
    order: str = "source_file",
    fold_every: int = FOLD_EVERY,
) -> None:
    """Merge ``batch`` into the keyed table at ``root``: the latest version of each key wins."""
    parts, entry = _live_parts(spark, root)
    parts.append(_add_part(spark, root, latest_versions(batch, key, order), entry, whole=not parts))
    if len(parts) >= max(2, fold_every):
        _add_part(spark, root, _read_parts(spark, parts, batch.schema, key, order), entry + 1, whole=True)
