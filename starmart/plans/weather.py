"""City temperature series: the one nearest to each airport, and the years in which a level changed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_source

EARTH_RADIUS_KM = 6371
SERIES = ["city", "country", "latitude", "longitude"]
# Costs of two segmentations that differ by less are equal.
EQUAL_COST = 1e-9


def degrees(text: str, positive: str, negative: str) -> Column:
    """``42.59N`` or ``71.31W`` as signed degrees; null for anything else."""
    number = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]$", 1).try_cast("double")
    return F.when(F.col(text).endswith(negative), -number).otherwise(number)


def _on_unit_sphere(rows: DataFrame) -> DataFrame:
    """``rows`` with the point ``x, y, z`` of their ``lat`` and ``lon`` in degrees."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: str, edge: float) -> Column:
    return F.floor(F.col(axis) / edge).cast("int")


def _distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance (haversine) between two points in degrees."""
    half = F.pow(F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2), 2) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)
    ) * F.pow(F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each of ``points`` (``ident, lat, lon``) the nearest of ``places`` (``SERIES, lat, lon``) as ``nearest``.

    Points on the unit sphere fall into cubes, so the 180th meridian and the
    poles are places like any other.  A point is compared with the places in its
    own and the 26 cubes around it.  What it finds within one edge is the
    nearest place; points that find nothing so near go on with cubes of twice
    the edge.  The first cubes hold about one place each.
    """
    places = _on_unit_sphere(places).checkpoint()
    left = _on_unit_sphere(points).checkpoint()
    total = places.count()
    found: list[DataFrame] = []
    # Neighbouring cubes with an edge of 2 cover the whole sphere.
    edge = 2.0 / 2 ** max(0, round(math.log2(math.sqrt(max(total, 1)) / 2)))
    while total and edge <= 2 and left.limit(1).count():
        around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        cubes = left.withColumn("i", around).withColumn("j", around).withColumn("k", around).select(
            "ident", F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
            *[(_cell(axis, edge) + F.col(step)).alias(f"c{axis}") for axis, step in zip("xyz", "ijk")],
        )
        cells = places.select("*", *[_cell(axis, edge).alias(f"c{axis}") for axis in "xyz"])
        near = cubes.join(cells, ["cx", "cy", "cz"]).select(
            "ident", F.struct(_distance_km("from_lat", "from_lon", "lat", "lon").alias("distance_km"), *SERIES).alias("near")
        )
        # A straight line of length edge spans this distance on the surface.
        reach = 2 * EARTH_RADIUS_KM * math.asin(edge / 2) if edge < 2 else math.inf
        best = near.groupBy("ident").agg(F.min("near").alias("nearest"))
        best = best.where(F.col("nearest.distance_km") <= reach).checkpoint()
        found.append(best)
        left = left.join(best, "ident", "left_anti").checkpoint()
        edge *= 2
    if not found:
        nothing = f"struct<distance_km double, {', '.join(f'{c} string' for c in SERIES)}>"
        return points.select("ident", F.lit(None).cast(nothing).alias("nearest"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def nearest_weather_city(spark: SparkSession, root: str) -> DataFrame:
    """Each airport with the closest city that has a temperature series, and how far it is."""
    measured = read_source(spark, root, "temperatures").where("average_temperature IS NOT NULL").select(*SERIES).distinct()
    places = measured.select("*", degrees("latitude", "N", "S").alias("lat"), degrees("longitude", "E", "W").alias("lon"))
    airports = read_source(spark, root, "airports")
    number = r"\s*(-?[0-9]+(?:\.[0-9]+)?)\s*"
    lon, lat = (F.regexp_extract("coordinates", f"^{number},{number}$", i).try_cast("double") for i in (1, 2))
    points = airports.select("ident", lat.alias("lat"), lon.alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    nearest = nearest_places(points, places.where("lat IS NOT NULL AND lon IS NOT NULL"))
    return airports.select("ident").join(nearest, "ident", "left").select(
        "ident", *[F.col("nearest")[c].alias(c) for c in SERIES], "nearest.distance_km"
    )


def yearly_levels(temperatures: DataFrame) -> DataFrame:
    """``SERIES, year, level``: the mean of each year in which all twelve months have a temperature."""
    measured = temperatures.distinct().where("average_temperature IS NOT NULL AND NOT isnan(average_temperature)")
    return (
        measured.groupBy(*SERIES, F.year("dt").alias("year"))
        .agg(F.count_distinct(F.month("dt")).alias("months"), F.avg("average_temperature").alias("level"))
        .where("months = 12").drop("months")
    )


def best_runs(levels: np.ndarray) -> list[int]:
    """Where the runs of the cheapest segmentation start.

    A run costs the squared differences from its mean plus a penalty for each
    run.  The cheapest way to cut the rest of a series is known for every later
    start before it is needed, so all segmentations are covered.
    """
    n = len(levels)
    penalty = np.mean(np.diff(levels) ** 2) * math.log(n) if n > 1 else 0.0
    centred = levels - levels.mean()  # keeps the running sums small
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        stop = np.arange(start + 1, n + 1)
        spread = squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)
        total = spread + penalty + cost[stop]
        equal = stop[total <= total.min() + EQUAL_COST]
        following[start] = equal[np.lexsort((equal, runs[equal]))[0]]
        cost[start], runs[start] = total[following[start] - start - 1], runs[following[start]] + 1
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def level_runs(levels: DataFrame) -> DataFrame:
    """The runs of years with one temperature level, for every series of ``yearly_levels``.

    Series are independent and as short as the record of years, so each is cut
    by one task.
    """
    series = levels.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("year", "level"))).alias("years"))
    series = series.select(*SERIES, F.col("years.year").alias("year"), F.col("years.level").alias("level"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *name, year, level in batch.itertuples(index=False):
                starts = best_runs(np.asarray(level))
                for a, b in zip(starts, [*starts[1:], len(level)]):
                    rows.append((*name, year[a], year[b - 1], b - a, float(np.mean(level[a:b]))))
            yield pd.DataFrame(rows, columns=[*SERIES, "from_year", "to_year", "years", "mean_temp"])

    text = ", ".join(f"{c} string" for c in SERIES)
    return series.mapInPandas(cut, f"{text}, from_year int, to_year int, years bigint, mean_temp double")


def temperature_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each city's yearly temperature level changed, and the level of every run of years."""
    return level_runs(yearly_levels(read_source(spark, root, "temperatures")))


# Every airport next to every place.
NEAREST_WEATHER_CITY_SQL = r"""
WITH places AS (
    SELECT DISTINCT city, country, latitude, longitude,
        TRY_CAST(regexp_extract(latitude, '^([0-9.]+)[NS]$', 1) AS DOUBLE) * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
        TRY_CAST(regexp_extract(longitude, '^([0-9.]+)[EW]$', 1) AS DOUBLE) * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
    FROM temperatures WHERE average_temperature IS NOT NULL
), points AS (
    SELECT ident, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lat,
        TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon FROM airports
), distances AS (
    SELECT ident, p.*, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)))) AS distance_km
    FROM points AS a JOIN places AS p ON p.lat IS NOT NULL AND p.lon IS NOT NULL AND a.lat IS NOT NULL AND a.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY distance_km, city, country, latitude, longitude) = 1
)
SELECT a.ident, d.city, d.country, d.latitude, d.longitude, d.distance_km FROM airports AS a LEFT JOIN distances AS d USING (ident)
"""
