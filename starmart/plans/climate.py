"""Questions over the monthly city temperature series.

A series is identified by city, country and coordinates: two places may share
a name.  Exact repeated readings are removed where a question counts them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["city", "country", "latitude", "longitude"]


def city_monthly_climatology(temperatures: DataFrame) -> DataFrame:
    """Average temperature of each series for each calendar month over all years."""
    readings = temperatures.distinct().where(F.col("average_temperature").isNotNull())
    return readings.groupBy(*SERIES, F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("average_temperature").alias("mean_temp")
    )


def country_decade_trend(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per country and decade, cities reporting, and change from the previous decade."""
    readings = temperatures.distinct().where(F.col("average_temperature").isNotNull())
    decade = (F.floor(F.year("dt") / 10) * 10).cast("int")
    per_decade = readings.groupBy("country", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("city", "latitude", "longitude").alias("cities"),
        F.avg("average_temperature").alias("mean_temp"),
    )
    previous = Window.partitionBy("country").orderBy("decade")
    return per_decade.withColumn("change", F.col("mean_temp") - F.lag("mean_temp").over(previous))


def temperature_coverage(temperatures: DataFrame) -> DataFrame:
    """Per series: first and last month, months recorded and months with no temperature."""
    per_month = temperatures.groupBy(*SERIES, "dt").agg(
        F.max(F.col("average_temperature").isNotNull()).alias("has_reading")
    )
    return per_month.groupBy(*SERIES).agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(~F.col("has_reading")).cast("bigint").alias("missing"),
    )


def readings_after(dim_temperature: DataFrame, cutoff: str) -> DataFrame:
    """Readings strictly after ``cutoff`` (a date), in date order."""
    return dim_temperature.where(F.col("date") > F.lit(cutoff).cast("date")).orderBy("date")


def readings_between(dim_temperature: DataFrame, lo: str, hi: str) -> DataFrame:
    """Readings from ``lo`` to ``hi`` (dates), both ends included."""
    return dim_temperature.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

CITY_MONTHLY_CLIMATOLOGY_SQL = """
SELECT city, country, latitude, longitude, CAST(month(dt) AS INTEGER) AS month,
  count(*) AS readings, avg(average_temperature) AS mean_temp
FROM (SELECT DISTINCT * FROM temperatures) AS t
WHERE average_temperature IS NOT NULL
GROUP BY ALL
"""

COUNTRY_DECADE_TREND_SQL = """
WITH d AS (
  SELECT country, CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, count(*) AS readings,
    count(DISTINCT city || chr(0) || latitude || chr(0) || longitude) AS cities,
    avg(average_temperature) AS mean_temp
  FROM (SELECT DISTINCT * FROM temperatures) AS t
  WHERE average_temperature IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, decade, readings, cities, mean_temp,
  mean_temp - lag(mean_temp) OVER (PARTITION BY country ORDER BY decade) AS change
FROM d
"""

TEMPERATURE_COVERAGE_SQL = """
WITH m AS (
  SELECT city, country, latitude, longitude, dt, bool_or(average_temperature IS NOT NULL) AS has_reading
  FROM temperatures GROUP BY ALL
)
SELECT city, country, latitude, longitude, min(dt) AS first_dt, max(dt) AS last_dt,
  count(*) AS months, count(*) FILTER (WHERE NOT has_reading) AS missing
FROM m GROUP BY city, country, latitude, longitude
"""

_US_READINGS = """
SELECT dt AS date, average_temperature AS avg_temp, average_temperature_uncertainty AS avg_temp_uncertn,
  city, country
FROM temperatures WHERE country = 'United States'
"""

DIM_TEMPERATURE_SQL = _US_READINGS

US_TEMPERATURES_AFTER_DATE_SQL = _US_READINGS.strip() + """
  AND dt > DATE '2013-01-01' ORDER BY date
"""

US_TEMPERATURES_IN_RANGE_SQL = _US_READINGS.strip() + """
  AND dt BETWEEN DATE '2012-01-01' AND DATE '2012-12-31'
"""
