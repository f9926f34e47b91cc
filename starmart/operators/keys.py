"""Renames and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the leading columns by position in one projection.

    Fewer names than columns leave the trailing columns as they are; more names
    than columns is an error.  All renames happen at once, so swapping two names
    does not collide.
    """
    if len(names) > len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names, *df.columns[len(names):])


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Append a unique, non-null 64-bit id.

    Ids come from the partition index and the row position inside it, so no
    shuffle or single-task numbering is needed; they are not consecutive and
    depend on partitioning, so nothing should join on them across builds.
    Apply this last, after every filter and distinct.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
