"""Questions over the airport register and the city demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import city_key
from starmart.operators.joins import broadcast_if_small
from starmart.sqltext import CATALOG_AND_CODES, with_ctes


def airports_by_region_type(airports: DataFrame) -> DataFrame:
    """Number of airports per country, region and facility type."""
    return airports.groupBy("iso_country", "iso_region", "type").agg(F.count(F.lit(1)).alias("airports"))


def port_airports(code_port: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports whose IATA code equals a listed port code (exact), one row per pair."""
    ports = broadcast_if_small(code_port.select("code", F.col("city").alias("port_name")))
    joined = airports.where(F.col("iata_code").isNotNull()).join(
        ports, airports["iata_code"] == ports["code"], "inner"
    )
    return joined.select(
        "code", "port_name", "ident", F.col("name").alias("airport_name"), "type", "elevation_ft"
    )


def us_airports_without_port(code_port: DataFrame, airports: DataFrame) -> DataFrame:
    """US medium and large airports whose IATA code is missing or not a listed port."""
    listed = broadcast_if_small(code_port.select("code").distinct())
    us = airports.where(
        (F.col("iso_country") == "US") & F.col("type").isin("large_airport", "medium_airport")
    )
    return us.join(listed, us["iata_code"] == listed["code"], "left_anti").select(
        "ident", "name", "type", "iso_region", "iata_code"
    )


def city_race_shares(demographics: DataFrame) -> DataFrame:
    """Share of each race group in each city's population (cities as recorded)."""
    rows = demographics.select("city", "state_code", "race", "count", "total_population").distinct()
    return rows.select(
        "*",
        F.when(
            F.col("total_population") != 0, F.col("count") / F.col("total_population")
        ).alias("share"),
    )


def state_population_rollup(demographics: DataFrame) -> DataFrame:
    """Per state: listed cities, their summed population and foreign-born residents.

    A city's figures repeat on each race row, so each city is first reduced to
    one row (its largest value) before summing.
    """
    cities = demographics.groupBy("state_code", city_key("city").alias("city")).agg(
        F.max("total_population").alias("total_population"), F.max("foreign_born").alias("foreign_born")
    )
    return cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
    )


def city_name_conflicts(demographics: DataFrame) -> DataFrame:
    """Normalised city names that occur in several spellings or several states."""
    per_key = demographics.groupBy(city_key("city").alias("city_key")).agg(
        F.count_distinct("city").alias("spellings"), F.count_distinct("state_code").alias("states")
    )
    return per_key.where((F.col("spellings") > 1) | (F.col("states") > 1))


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

AIRPORTS_BY_REGION_TYPE_SQL = """
SELECT iso_country, iso_region, type, count(*) AS airports FROM airports GROUP BY ALL
"""

PORT_AIRPORTS_SQL = with_ctes(*CATALOG_AND_CODES, body="""
SELECT p.code, p.city AS port_name, a.ident, a.name AS airport_name, a.type, a.elevation_ft
FROM code_port AS p JOIN airports AS a ON a.iata_code = p.code
""")

US_AIRPORTS_WITHOUT_PORT_SQL = with_ctes(*CATALOG_AND_CODES, body="""
SELECT ident, name, type, iso_region, iata_code FROM airports AS a
WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport')
  AND (iata_code IS NULL OR NOT EXISTS (SELECT 1 FROM code_port AS p WHERE p.code = a.iata_code))
""")

CITY_RACE_SHARES_SQL = """
SELECT city, state_code, race, count, total_population,
  CASE WHEN total_population <> 0 THEN count / total_population END AS share
FROM (SELECT DISTINCT city, state_code, race, count, total_population FROM demographics) AS d
"""

STATE_POPULATION_ROLLUP_SQL = """
WITH c AS (
  SELECT state_code, upper(trim(city, ' ' || chr(9))) AS city, max(total_population) AS total_population,
    max(foreign_born) AS foreign_born
  FROM demographics GROUP BY 1, 2
)
SELECT state_code, count(*) AS cities, CAST(sum(total_population) AS BIGINT) AS population,
  CAST(sum(foreign_born) AS BIGINT) AS foreign_born
FROM c GROUP BY 1
"""

CITY_NAME_CONFLICTS_SQL = """
SELECT upper(trim(city, ' ' || chr(9))) AS city_key, count(DISTINCT city) AS spellings,
  count(DISTINCT state_code) AS states
FROM demographics GROUP BY 1
HAVING count(DISTINCT city) > 1 OR count(DISTINCT state_code) > 1
"""
