"""Record versions, counts kept up to date, nearest weather cities and temperature levels."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans.extracts import latest_versions
from starmart.plans import maintained, versions, weather
from starmart.session import scratch_path
from tests.compare import assert_same
from tests.conftest import data_dir, duck_views

QUERIES = {
    "record_as_of": (versions.record_as_of, versions.RECORD_AS_OF_SQL),
    "maintained_port_counts": (maintained.maintained_port_counts, maintained.MAINTAINED_PORT_COUNTS_SQL),
    "nearest_weather_city": (weather.nearest_weather_city, weather.NEAREST_WEATHER_CITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_rows_as_reference_sql(spark, name, scale):
    query, sql = QUERIES[name]
    root = data_dir(scale)
    assert_same(query(spark, root), duck_views(root), sql)


def test_counts_after_replays_and_a_stopped_update(spark, sf001, monkeypatch):
    rows = versions.record_versions(spark, sf001, ["i94port", "visatype", "depdate"])
    table = scratch_path(spark, "test_counts")
    early = rows.where("source_file < 'arrivals_2016_07'")
    maintained.count_extracts(spark, early, table)

    def stop(*_):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(RuntimeError):
            maintained.count_extracts(spark, rows, table)
    maintained.count_extracts(spark, rows, table)
    before = sorted(map(str, maintained.current_counts(spark, table).collect()))
    maintained.count_extracts(spark, rows, table)
    assert sorted(map(str, maintained.current_counts(spark, table).collect())) == before
    latest = rows.groupBy("cicid").agg(F.max_by(F.struct("i94port", "visatype"), versions.version_order()).alias("v"))
    recount = {(r["i94port"], r["visatype"]): r["count"] for r in latest.groupBy("v.i94port", "v.visatype").count().collect()}
    assert {(r["port"], r["visa_type"]): r["arrivals"] for r in maintained.current_counts(spark, table).collect()} == recount


def test_nearest_places_over_poles_and_the_date_line(spark):
    rng = random.Random(8)
    spots = [(f"c{i}", "X", "", "", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    spots += [("same", "X", "", "", 10.0, 179.9), ("also", "X", "", "", 10.0, 179.9)]
    asked = [(f"p{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(200)]
    asked += [("north", 90.0, 0.0), ("south", -90.0, 77.0), ("line", 10.0, -179.9)]
    places = spark.createDataFrame(spots, "city string, country string, latitude string, longitude string, lat double, lon double")
    points = spark.createDataFrame(asked, "ident string, lat double, lon double")

    def distance(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))

    for some in (places, places.limit(3), places.where("city = 'same'")):
        near = {r["ident"]: r["nearest"] for r in weather.nearest_places(points, some).collect()}
        known = some.collect()
        for ident, lat, lon in asked:
            best = min((distance(lat, lon, r["lat"], r["lon"]), r["city"]) for r in known)
            assert near[ident]["distance_km"] == pytest.approx(best[0], abs=1e-3)
    assert weather.nearest_places(points, places.limit(0)).where("nearest IS NOT NULL").count() == 0


def test_runs_are_the_cheapest_of_all_segmentations():
    rng = np.random.default_rng(2)
    for n in [1, 2, 3, *range(4, 12)]:
        for levels in (np.repeat(rng.normal(0, 3, n), 3)[:n] + rng.normal(0, 0.3, n), np.full(n, 4.5), rng.integers(0, 3, n).astype(float)):
            v = np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0

            def cost(cuts):
                edges = [0, *cuts, n]
                parts = [levels[a:b] for a, b in zip(edges, edges[1:])]
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * math.log(n) * len(parts)

            every = [c for k in range(n) for c in combinations(range(1, n), k)]
            least = min(map(cost, every))
            best = min((c for c in every if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
            assert weather.best_runs(levels) == [0, *best]


def test_levels_of_stored_series(spark, sf001):
    rows = weather.temperature_change_points(spark, sf001)
    levels = weather.yearly_levels(spark.read.parquet(os.path.join(sf001, "temperatures.parquet")))
    assert rows.agg(F.sum("years")).first()[0] == levels.count()
    assert rows.where("from_year > to_year OR years < 1 OR mean_temp IS NULL").count() == 0


def test_latest_versions_sort_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 2), (2, None, 3)], "cicid int, source_file string, v int")
    latest = latest_versions(rows)
    assert sorted(r["v"] for r in latest.collect()) == [2, 3]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert "Sort" not in before_shuffle and "Limit" not in before_shuffle
