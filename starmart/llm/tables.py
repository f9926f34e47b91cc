"""Reading the text tables, storing intermediate results and batching texts for Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.session import scratch_path, table_path

# ASCII white space, as a regular expression for the words between it.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Later steps then start from files that survive a lost executor, with
    column pruning and without computing ``df`` again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of text (one text at least).

    Bounds what one step of an Arrow task holds, however many long texts meet
    in one batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        slot = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them) for all i, joined."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(total)
