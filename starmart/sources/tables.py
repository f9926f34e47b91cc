"""Parquet sources and warehouse tables.

Sources are read with their declared schema, so Parquet footers cannot change
a column's type and column pruning reaches the scan.  Warehouse tables are
written with ``overwrite``; the fact table is stored one folder per state code
and always read back with the declared schema, so a partition value such as
``99`` stays a string and an empty table is still readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.session import table_path

# Folder name that stands for an empty string.
EMPTY_FOLDER = "__EMPTY__"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` (``root/name.parquet``) with its declared schema."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(root, f"{name}.parquet"))


def folder_value(column: str) -> Column:
    """A text column as it names partition folders, which can't hold an empty string."""
    return F.when(F.col(column) == "", EMPTY_FOLDER).otherwise(F.col(column))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read warehouse table ``name`` under ``root`` in its declared column order."""
    spec = schemas.WAREHOUSE[name]
    df = spark.read.schema(spec.schema).parquet(table_path(root, name))
    if spec.partition_by:
        value = F.regexp_replace(spec.partition_by, f"^{EMPTY_FOLDER}$", "")
        df = df.withColumn(spec.partition_by, value)
    return df.select(*spec.schema.fieldNames())


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read warehouse table ``name``, or return None when its folder does not exist."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
