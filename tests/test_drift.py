"""Drift of extracts against shares counted value by value."""

from __future__ import annotations

import math
from bisect import bisect_right

import pytest

from starmart.plans import drift
from starmart.sources.tables import read_source
from tests.conftest import data_dir


def _order(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def _distance(new: list, old: list) -> float:
    new, old = sorted(map(_order, new)), sorted(map(_order, old))
    return max(abs(bisect_right(new, v) / len(new) - bisect_right(old, v) / len(old)) for v in {*new, *old})


def _plain(rows: list, columns: list[str]) -> dict:
    found = {}
    names = sorted({r.source_file for r in rows})
    for name in names[1:]:
        for column in columns:
            new = [r[column] for r in rows if r.source_file == name]
            found[name, column] = _distance(new, [r[column] for r in rows if r.source_file < name])
    return found


def _found(df) -> dict:
    return {(r.source_file, r.column_name): r.distance for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distances_equal_plain_shares(spark, scale):
    arrivals = read_source(spark, data_dir(scale), "arrivals")
    expected = _plain(arrivals.collect(), [c for c in arrivals.columns if c != "source_file"])
    found = _found(drift.extract_drift(spark, data_dir(scale)))
    assert found.keys() == expected.keys()
    assert max(abs(found[key] - expected[key]) for key in expected) <= 2 / drift.POINTS


def test_new_extracts_are_compared_with_stored_ones(spark, tmp_path):
    """Values made up for the test: the third extract has larger ages and no port."""
    store = str(tmp_path / "summaries")
    schema = "source_file string, age double, port string"
    first = [(name, float(i % 80), "NYC" if i % 3 else None) for name in ("a", "b") for i in range(4000)]
    drift.add_summaries(spark.createDataFrame(first, schema), store)
    quiet = _found(drift.drift(spark, store))
    assert quiet == {("b", "age"): 0.0, ("b", "port"): 0.0}
    shifted = [("c", float(40 + i % 80), None) for i in range(500)]
    for _ in range(2):  # sent again, it replaces itself
        drift.add_summaries(spark.createDataFrame(shifted, schema), store)
        found = _found(drift.drift(spark, store))
        assert found["c", "age"] == pytest.approx(0.5, abs=0.05) and found["c", "port"] == pytest.approx(2 / 3, abs=0.01)
        assert found.items() >= quiet.items() and len(found) == 4


def test_no_extracts(spark):
    rows = spark.createDataFrame([], "source_file string, age double")
    assert drift.summarise(rows).count() == 0
