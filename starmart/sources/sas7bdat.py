"""SAS7BDAT extract files decoded in parallel, one file per task.

Spark lists the files with its ``binaryFile`` source and gives each to one
Python worker, where ``mapInPandas`` decodes it in chunks with pandas' SAS
reader and yields typed Arrow batches.  A file on a mounted folder (``file:``)
is read page by page, so it may have any size and a task holds one chunk.  From
other file systems, all that Spark can read, a file reaches its worker as bytes:
a task then holds the whole file, which must stay under Spark's 2 GB limit.
Parallelism is per file (monthly extracts are many
files), and the decoded rows should be staged once as Parquet
(:func:`stage_sas_extracts`) so later jobs get columnar scans with pruning.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas

# Rows that a task holds at once, as Python objects, Arrow columns and Spark rows.
DEFAULT_CHUNK_ROWS = 10_000


def _raw_schema(schema: T.StructType) -> T.StructType:
    """What the Python decoder emits: text as bytes, every number as a double."""
    fields = []
    for f in schema.fields:
        if f.name == "source_file" or isinstance(f.dataType, T.StringType):
            kind = T.StringType() if f.name == "source_file" else T.BinaryType()
        else:
            kind = T.DoubleType()
        fields.append(T.StructField(f.name, kind, True))
    return T.StructType(fields)


def _decoder(schema: T.StructType, chunk_rows: int):
    names = [f.name for f in schema.fields if f.name != "source_file"]

    def raw(chunk: pd.DataFrame, source_file: str) -> pd.DataFrame:
        chunk.columns = [c.lower() for c in chunk.columns]
        missing = [n for n in names if n not in chunk.columns]
        for name in missing:
            chunk[name] = None
        frame = chunk[names]
        return frame.assign(source_file=source_file)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = batch["content"] if "content" in batch else [None] * len(batch)
            for path, content in zip(batch["path"], contents, strict=True):
                source_file = path.rstrip("/").rsplit("/", 1)[-1]
                file = open(path.removeprefix("file:"), "rb") if content is None else io.BytesIO(content)
                # No encoding here: text stays bytes and is decoded by Spark, not per value in Python.
                with file, pd.read_sas(file, format="sas7bdat", encoding=None, chunksize=chunk_rows) as reader:
                    for chunk in reader:
                        yield raw(chunk, source_file)

    return decode


def _typed(column: str, kind: T.DataType, encoding: str) -> F.Column:
    c = F.col(column)
    if column == "source_file":
        return c
    if isinstance(kind, T.StringType):
        return F.decode(c, encoding).alias(column)
    number = F.when(~F.isnan(c), c)
    if isinstance(kind, T.DoubleType):
        return number.alias(column)
    return F.round(number).cast(kind).alias(column)


def read_sas_extracts(
    spark: SparkSession,
    path: str,
    schema: T.StructType = schemas.ARRIVALS,
    encoding: str = "UTF-8",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    glob: str = "*.sas7bdat",
) -> DataFrame:
    """Decode every SAS7BDAT file under ``path`` into rows of ``schema``.

    ``source_file`` is the file's base name.  Missing SAS numerics (including
    NaN) become null, character values lose trailing blanks (SAS pads them)
    and an all-blank value is null.  Column names match case-insensitively; a
    column absent from a file is null.  Python only unpacks the file; text
    decoding, null handling and casts run as Spark expressions.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    mounted = all(file.startswith("file:") for file in files.inputFiles())
    files = files.select("path") if mounted else files.select("path", "content")
    # The scan never splits a file: a file larger than the split size is a task of
    # its own and small files are spread over the cores, so no shuffle (which
    # would move the file bytes) is needed for parallelism.
    raw = files.mapInPandas(_decoder(schema, chunk_rows), _raw_schema(schema))
    return raw.select(*[_typed(f.name, f.dataType, encoding) for f in schema.fields])


def stage_sas_extracts(spark: SparkSession, path: str, out: str, **options) -> DataFrame:
    """Decode the extract files once, store them as Parquet at ``out`` and return the stored rows."""
    read_sas_extracts(spark, path, **options).write.mode("overwrite").parquet(out)
    schema = options.get("schema", schemas.ARRIVALS)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())
