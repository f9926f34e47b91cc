"""Frequent patterns of arrivals against counting every combination."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from starmart.plans import patterns
from tests.compare import assert_same
from tests.conftest import data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_rows_as_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(patterns.frequent_arrival_patterns(spark, root), duck_views(root), patterns.FREQUENT_ARRIVAL_PATTERNS_SQL)


def test_no_records(spark):
    schema = ", ".join(f"{c} {'int' if c in patterns.NUMBERS else 'string'}" for c in patterns.PATTERN)
    assert patterns.frequent_patterns(spark.createDataFrame([], schema)).count() == 0


def test_blocks_lose_no_pattern(spark, monkeypatch):
    monkeypatch.setattr(patterns, "BLOCK_ROWS", 50)
    rng = random.Random(6)  # records made up for the test, in an order that makes blocks differ
    rows = [
        (i // 90, rng.choice(["", "X", None]), "s", rng.choice([1, None]), 1, rng.choice(["B1", "B2"]), None, str(i % 40))
        for i in range(900)
    ]
    schema = ", ".join(f"{c} {'int' if c in patterns.NUMBERS else 'string'}" for c in patterns.PATTERN)
    counts = Counter(
        tuple(v if i in fields else None for i, v in enumerate(row))
        for row in rows for size in range(2, 9) for fields in itertools.combinations(range(8), size)
        if all(row[i] is not None for i in fields)
    )
    found = patterns.frequent_patterns(spark.createDataFrame(rows, schema), 30).collect()
    assert {tuple(r)[:9] for r in found} == {(*p, n) for p, n in counts.items() if n >= 30}
    assert len(found) == len({tuple(r)[:8] for r in found})
