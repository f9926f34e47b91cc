"""Patterns of immigration: combinations of values that many arrivals share.

A combination that one in a thousand of all records have is as frequent in at
least one block of them, however the records are dealt.  So each task first finds
the frequent combinations of its own blocks, adding one field at a time to those
that are frequent without it.  Together they are the candidates, which a second
pass over the records counts exactly.  Rare combinations never leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import double_to_int
from starmart.plans.extracts import latest_versions
from starmart.session import scratch_path
from starmart.sources.tables import read_source
from starmart.sqltext import LATEST_CTE, with_ctes

# One record in so many must have a pattern.
ONE_IN = 1000
# Fields of a pattern and the source columns that hold them; the first three are numbers.
FIELDS = {
    "country_code": "i94cit", "month": "i94mon", "transportation": "i94mode", "port": "i94port",
    "state_code": "i94addr", "visa_type": "visatype", "gender": "gender", "airline": "airline",
}
NUMBERS = ["country_code", "month", "transportation"]
PATTERN = ["country_code", "port", "state_code", "month", "transportation", "visa_type", "gender", "airline"]
# Records that a task compares at once.
BLOCK_ROWS = 200_000

# Positions of a pattern's fields, in order.
Fields = tuple[int, ...]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``BLOCK_ROWS``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _codes(block: pa.Table, values: list[pa.Array]) -> list[np.ndarray]:
    """Each column as places in its ``values``; -1 for null and other values."""
    return [
        pc.fill_null(pc.index_in(block.column(name), known, skip_nulls=True), -1).to_numpy().astype(np.int64)
        for name, known in zip(PATTERN, values)
    ]


def _grown(
    codes: list[np.ndarray], sizes: list[int], kept: Callable[[Fields, np.ndarray], np.ndarray]
) -> Iterator[tuple[Fields, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Patterns of one and more fields among rows of ``codes``, by their fields.

    ``kept`` chooses, in order, which keys of patterns go on; a key names the pattern
    without its last field and that field's value.  Yields the fields, the
    keys, the values' codes field by field and how many rows have each pattern.
    """

    def grow(fields: Fields, patterns: list[np.ndarray], rows: np.ndarray, pattern: np.ndarray):
        for field in range(fields[-1] + 1 if fields else 0, len(codes)):
            code = codes[field][rows]
            filled = code >= 0
            keys = pattern[filled] * sizes[field] + code[filled]
            longer = (*fields, field)
            chosen = kept(longer, keys)
            if not len(chosen):
                continue
            place = np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)
            found = chosen[place] == keys
            place = place[found]
            before, last = np.divmod(chosen, sizes[field])
            spelt = [*(c[before] for c in patterns), last]
            yield longer, chosen, spelt, np.bincount(place, minlength=len(chosen))
            yield from grow(longer, spelt, rows[filled][found], place)

    n_rows = len(codes[0])
    yield from grow((), [], np.arange(n_rows), np.zeros(n_rows, np.int64))


def _rows(fields: Fields, spelt: list[np.ndarray], n: np.ndarray, values: list[pa.Array]) -> pa.RecordBatch:
    """Patterns as rows of the ``PATTERN`` columns, null where open, and ``freq``."""
    columns = [pa.nulls(len(n), known.type) for known in values]
    for field, code in zip(fields, spelt):
        columns[field] = values[field].take(pa.array(code))
    return pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*PATTERN, "freq"])


def _candidates(records: DataFrame, total: int, least: int) -> pa.Table:
    """Patterns that are as frequent in some block as ``least`` of ``total`` records are in all."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):

            def frequent(_: Fields, keys: np.ndarray) -> np.ndarray:
                found, n = np.unique(keys, return_counts=True)
                return found[n * total >= least * block.num_rows]

            values = [pc.drop_null(pc.unique(block.column(name))) for name in PATTERN]
            for fields, _, spelt, n in _grown(_codes(block, values), [len(v) for v in values], frequent):
                yield _rows(fields, spelt, n, values)

    found = records.mapInArrow(find, _counted_schema(records))
    return found.select(*PATTERN).distinct().toArrow()


def _counted_schema(records: DataFrame) -> str:
    return ", ".join(f"{name} {records.schema[name].dataType.simpleString()}" for name in PATTERN) + ", freq long"


def _pattern_counts(records: DataFrame, candidates: pa.Table) -> DataFrame:
    """The ``PATTERN`` columns and ``freq``, the number of records, of every candidate."""
    values = [pc.drop_null(pc.unique(candidates.column(name))) for name in PATTERN]
    sizes = [len(v) for v in values]
    # Whatever is part of a candidate is one too, so growing them yields just their keys.
    grown = _grown(_codes(candidates, values), sizes, lambda _, keys: np.unique(keys))
    shared = records.sparkSession.sparkContext.broadcast((values, {fields: keys for fields, keys, _, _ in grown}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, known = shared.value
        none, totals = np.zeros(0, np.int64), {}
        for block in _blocks(batches):
            for fields, _, spelt, n in _grown(_codes(block, values), sizes, lambda f, _: known.get(f, none)):
                totals[fields] = spelt, n + (totals[fields][1] if fields in totals else 0)
        for fields, (spelt, n) in totals.items():
            yield _rows(fields, spelt, n, values)

    return records.mapInArrow(count, _counted_schema(records)).groupBy(*PATTERN).agg(F.sum("freq").alias("freq"))


def frequent_patterns(records: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Patterns of two and more ``PATTERN`` values that at least one in ``one_in`` records have.

    Returns the eight fields (null where a pattern leaves one open), ``records``
    and ``lift``, the number of records over that expected of independent fields.
    """
    path = scratch_path(records.sparkSession, "pattern-records")
    records.select(*PATTERN).write.parquet(path)
    records = records.sparkSession.read.schema(records.select(*PATTERN).schema).parquet(path)
    total = records.count()
    least = max(1, math.ceil(total / one_in))
    counts = _pattern_counts(records, _candidates(records, total, least)).where(F.col("freq") >= least)
    # The field's number before each value keeps equal values of two fields apart.
    values = [F.concat(F.lit(str(i)), F.col(name).cast("string")) for i, name in enumerate(PATTERN)]
    found = counts.select(F.array_compact(F.array(*values)).alias("items"), "freq").checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    several = found.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), "freq")
    # At most 8 * one_in values are frequent.
    by_chance = several.select("items", F.explode("items").alias("item")).join(F.broadcast(single), "item")
    expected = by_chance.groupBy("items").agg(F.product("share").alias("share"))

    def value(i: int, name: str):
        item = F.get(F.filter("items", lambda x: x.startswith(str(i))), 0)
        text = F.substr(item, F.lit(2))
        return (text.cast("int") if name in NUMBERS else text).alias(name)

    return several.join(expected, "items").select(
        *[value(i, name) for i, name in enumerate(PATTERN)], F.col("freq").alias("records"),
        (F.col("freq") / (F.col("share") * total)).alias("lift"),
    )


def frequent_arrival_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Frequent patterns over the latest version of every arrival record."""
    latest = latest_versions(read_source(spark, root, "arrivals"))
    return frequent_patterns(latest.select(*[
        (double_to_int(column) if name in NUMBERS else F.col(column)).alias(name) for name, column in FIELDS.items()
    ]))


# Every combination of fields is counted, then rare ones are left out.
_INT = "CASE WHEN NOT isnan({0}) THEN TRY_CAST(floor({0}) AS INTEGER) END AS {1}"
FREQUENT_ARRIVAL_PATTERNS_SQL = with_ctes(
    LATEST_CTE,
    "r AS (SELECT " + ", ".join(_INT.format(c, n) if n in NUMBERS else f"{c} AS {n}" for n, c in FIELDS.items()) + " FROM latest)",
    f"""counted AS (
  SELECT {', '.join(PATTERN)}, count(*) AS records, {', '.join(f'grouping({c}) AS open_{c}' for c in PATTERN)}
  FROM r GROUP BY CUBE ({', '.join(PATTERN)})
)""",
    f"""patterns AS (
  SELECT *, {' + '.join(f'open_{c}' for c in PATTERN)} AS n_open FROM counted
  WHERE records * {ONE_IN} >= (SELECT count(*) FROM r) AND {' AND '.join(f'(open_{c} = 1 OR {c} IS NOT NULL)' for c in PATTERN)}
)""",
    body=f"""
SELECT {', '.join(f'p.{c}' for c in PATTERN)}, p.records,
  p.records / (t.n * {' * '.join(f'coalesce(s_{c}.records / t.n, 1)' for c in PATTERN)}) AS lift
FROM patterns AS p CROSS JOIN (SELECT count(*)::DOUBLE AS n FROM r) AS t
{' '.join(f'LEFT JOIN patterns AS s_{c} ON s_{c}.n_open = 7 AND s_{c}.{c} = p.{c}' for c in PATTERN)}
WHERE p.n_open <= 6
""",
)
