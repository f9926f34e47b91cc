"""Drift between extracts: which columns are distributed differently than before.

Each extract is summarised once: about ``POINTS`` values per column with the
number of rows up to each.  The stored summaries are small, whatever the size of
the extracts, and answer how any later extract differs from all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from starmart.session import scratch_path
from starmart.sources.tables import read_source

# Values kept per column of an extract; shares between two of them are known to 1 / POINTS.
POINTS = 1000
# One of these holds a value, so that all values sort by their own type and nulls come first.
VALUE = ["whole", "number", "text"]
COLUMN = ["source_file", "column_name"]
SUMMARY = "column_name string, whole bigint, number double, text string, rows bigint, source_file string"


def value_counts(rows: DataFrame) -> DataFrame:
    """How many rows of each extract hold each value of each column."""
    cells = []
    for field in rows.schema.fields:
        if field.name == "source_file":
            continue
        own = "whole" if isinstance(field.dataType, IntegralType) else "number" if isinstance(field.dataType, NumericType) else "text"
        kinds = {"whole": "bigint", "number": "double", "text": "string"}
        cells.append(F.struct(F.lit(field.name).alias("column_name"), *[
            (F.col(field.name) if name == own else F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()
        ]))
    return rows.select("source_file", F.inline(F.array(*cells))).groupBy(*COLUMN, *VALUE).agg(F.count(F.lit(1)).alias("n"))


def summarise(rows: DataFrame, points: int = POINTS) -> DataFrame:
    """At most ``points + 1`` values per extract and column; ``rows`` counts those since the value before.

    A column may have as many values as rows.  Its values are therefore sorted
    into ranges of bounded size, counted up within each, and the ranges' totals
    are added.
    """
    path = scratch_path(rows.sparkSession, "value_counts")
    value_counts(rows).repartitionByRange(*COLUMN, *VALUE).withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = rows.sparkSession.read.parquet(path)
    # One row per range, and one more wherever a range holds the end of a column.
    parts = counts.groupBy(*COLUMN, "part").agg(F.sum("n").alias("in_part"))
    column = Window.partitionBy(*COLUMN)
    parts = parts.select(
        *COLUMN, "part", F.sum("in_part").over(column).alias("total"),
        (F.sum("in_part").over(column.orderBy("part")) - F.col("in_part")).alias("before"),
    )
    within = Window.partitionBy(*COLUMN, "part").orderBy(*VALUE)
    up_to = counts.join(parts, [*COLUMN, "part"]).withColumn("up_to", F.col("before") + F.sum("n").over(within))
    step = F.floor(F.col("up_to") * points / F.col("total"))
    step_before = F.floor((F.col("up_to") - F.col("n")) * points / F.col("total"))
    since = F.col("up_to") - F.coalesce(F.lag("up_to").over(column.orderBy(*VALUE)), F.lit(0))
    return up_to.where(step > step_before).select("column_name", *VALUE, since.alias("rows"), "source_file")


def add_summaries(rows: DataFrame, store: str) -> None:
    """Store the summaries of the extracts in ``rows``; an extract that is sent again replaces its own."""
    summarise(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(store)


def drift(spark: SparkSession, store: str) -> DataFrame:
    """``source_file, column_name, distance`` for every stored extract but the first.

    ``distance`` is the largest difference, over all values, between the share of
    the extract's rows up to that value and the same share in all earlier extracts
    together.  It is off by ``1 / POINTS`` at most.  Extracts are ordered by name.
    """
    summaries = spark.read.schema(SUMMARY).parquet(store)
    # One row per extract.
    later = Window.orderBy("source_file").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    compared = summaries.select("source_file").distinct().select(
        "source_file", F.collect_list("source_file").over(later).alias("compared")
    )
    points = summaries.join(F.broadcast(compared), "source_file").withColumn("compared", F.explode("compared"))
    own = F.when(F.col("source_file") == F.col("compared"), F.col("rows")).otherwise(0)
    earlier = F.col("rows") - own
    column = Window.partitionBy("compared", "column_name")
    up_to = column.orderBy(*VALUE)
    shares = points.select(
        F.col("compared").alias("source_file"), "column_name",
        (F.sum(own).over(up_to) / F.sum(own).over(column)).alias("share"),
        F.try_divide(F.sum(earlier).over(up_to), F.sum(earlier).over(column)).alias("share_before"),
    )
    return (
        shares.where("share_before IS NOT NULL").groupBy(*COLUMN)
        .agg(F.max(F.abs(F.col("share") - F.col("share_before"))).alias("distance"))
    )


def extract_drift(spark: SparkSession, root: str) -> DataFrame:
    """Summarise every arrival extract and compare each with those before it."""
    store = scratch_path(spark, "extract_summaries")
    add_summaries(read_source(spark, root, "arrivals"), store)
    return drift(spark, store)
