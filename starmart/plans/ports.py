"""Ports, their cities and the demographics of those cities.

The flagship question compares arrivals per port city with that city's
foreign-born residents.  Arrivals are always reduced to one count per port
code before any join, so the join inputs are bounded by the size of the port
catalog and the demographics table, however many arrival rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import city_key, port_city, port_state_text, strip_blanks
from starmart.operators.joins import broadcast_if_small
from starmart.sqltext import CATALOG_AND_CODES, FACT_ARRIVALS_CTE, PORT_CITIES_CTE, with_ctes


def port_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per port code (``city_code, arrivals``), null codes included."""
    return fact.groupBy("city_code").agg(F.count(F.lit(1)).alias("arrivals"))


def foreign_born_by_city(demographics: DataFrame) -> DataFrame:
    """Distinct ``(city, foreign_born)`` as recorded, then upper-cased; largest first.

    Upper-casing after the distinct means spellings differing only in case
    give equal rows, as the warehouse dimensions do.
    """
    return (
        demographics.select("city", "foreign_born")
        .distinct()
        .select(F.upper("city").alias("city"), "foreign_born")
        .orderBy(F.desc_nulls_last("foreign_born"), F.asc("city"))
    )


def top_foreign_born_cities(demographics: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of :func:`foreign_born_by_city`, ties broken by city."""
    return (
        foreign_born_by_city(demographics)
        .orderBy(F.desc_nulls_last("foreign_born"), F.asc_nulls_last("city"))
        .limit(k)
    )


def arrivals_by_port_city(fact: DataFrame, code_port: DataFrame) -> DataFrame:
    """One row per listed port: the city part of its label and its arrivals (null if none).

    Ports sharing a city name each keep their own row; counts of unlisted codes
    do not appear.
    """
    counts = port_counts(fact).where(F.col("city_code").isNotNull())
    joined = code_port.join(counts, code_port["code"] == counts["city_code"], "left")
    return joined.select(port_city("city").alias("city"), "arrivals").orderBy(
        F.desc_nulls_last("arrivals"), F.asc("city")
    )


def arrivals_vs_foreign_born(fact: DataFrame, code_port: DataFrame, demographics: DataFrame) -> DataFrame:
    """Flagship: arrivals per port city next to the city's foreign-born residents.

    Joins :func:`foreign_born_by_city` to :func:`arrivals_by_port_city` on the
    exact city text; every matching pair gives a row.
    """
    born = foreign_born_by_city(demographics)
    ports = arrivals_by_port_city(fact, code_port)
    return born.join(ports, "city", "inner").select("city", "foreign_born", "arrivals").orderBy(
        F.desc_nulls_last("arrivals"), F.desc_nulls_last("foreign_born"), F.asc("city")
    )


def code_port_cities(code_port: DataFrame, code_state: DataFrame) -> DataFrame:
    """Each port with its city (text before the first comma) and, for US ports, its state code.

    The state is the text after the last comma when it is a listed state code
    other than the catch-all ``99``.
    """
    states = broadcast_if_small(
        code_state.where(F.col("code").isNotNull() & (F.col("code") != "99"))
        .select(F.col("code").alias("state_code"))
        .distinct()
    )
    ports = code_port.select(
        "code", port_city("city").alias("city"), port_state_text("city").alias("candidate")
    )
    joined = ports.join(states, ports["candidate"] == states["state_code"], "left")
    return joined.select("code", "city", "state_code")


def port_city_arrivals(fact: DataFrame, port_cities: DataFrame) -> DataFrame:
    """Arrivals summed per (normalised city, state code) over US ports; ports without arrivals add 0."""
    us_ports = port_cities.where(F.col("state_code").isNotNull())
    counts = port_counts(fact).where(F.col("city_code").isNotNull())
    joined = us_ports.join(counts, us_ports["code"] == counts["city_code"], "left")
    return joined.groupBy(city_key("city").alias("city"), "state_code").agg(
        F.sum(F.coalesce(F.col("arrivals"), F.lit(0))).cast("bigint").alias("arrivals")
    )


def city_figure(demographics: DataFrame, column: str) -> DataFrame:
    """One value of ``column`` per (normalised city, state code), keys with conflicting values left out."""
    keyed = demographics.where(F.col(column).isNotNull()).select(
        city_key("city").alias("city"), "state_code", column
    )
    return (
        keyed.groupBy("city", "state_code")
        .agg(F.min(column).alias(column), F.max(column).alias("__max"))
        .where(F.col(column) == F.col("__max"))
        .drop("__max")
    )


def arrivals_foreign_born_correlation(fact: DataFrame, port_cities: DataFrame, demographics: DataFrame) -> DataFrame:
    """Sample Pearson correlation of arrivals and foreign-born residents over US port cities.

    Null with fewer than two pairs or a constant side (no division by zero).
    """
    pairs = port_city_arrivals(fact, port_cities).join(
        city_figure(demographics, "foreign_born"), ["city", "state_code"], "inner"
    )
    x = F.col("arrivals").cast("double")
    y = F.col("foreign_born").cast("double")
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson"),
    )


def arrivals_per_thousand_residents(fact: DataFrame, port_cities: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals at each US port city per thousand residents, matched by name and state."""
    pairs = port_city_arrivals(fact, port_cities).join(
        city_figure(demographics, "total_population"), ["city", "state_code"], "inner"
    )
    return pairs.select(
        "city",
        "state_code",
        "arrivals",
        "total_population",
        F.try_divide(F.col("arrivals") * 1000, F.col("total_population").cast("double")).alias("per_thousand"),
    ).withColumn("per_thousand", F.when(F.col("total_population") != 0, F.col("per_thousand")))


def ports_without_arrivals(fact: DataFrame, code_port: DataFrame) -> DataFrame:
    """Listed ports whose code never occurs as a fact port code."""
    used = fact.where(F.col("city_code").isNotNull()).select("city_code").distinct()
    return code_port.join(used, code_port["code"] == used["city_code"], "left_anti").select("code", "city")


def unlisted_port_arrivals(fact: DataFrame, code_port: DataFrame) -> DataFrame:
    """Arrivals per port code absent from the catalog, null codes included."""
    counts = port_counts(fact)
    listed = broadcast_if_small(code_port.select("code").distinct())
    return counts.join(listed, counts["city_code"] == listed["code"], "left_anti")


def port_city_resolution(port_cities: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each US port linked to the demographics city of the same normalised name and state."""
    cities = demographics.select(city_key("city").alias("demo_city"), F.col("state_code").alias("demo_state")).distinct()
    ports = port_cities.where(F.col("state_code").isNotNull()).select(
        "code", F.col("city").alias("port_city"), "state_code"
    )
    joined = ports.join(
        cities,
        (strip_blanks(ports["port_city"]) == cities["demo_city"]) & (ports["state_code"] == cities["demo_state"]),
        "left",
    )
    return joined.select(
        "code", "port_city", "state_code", F.col("demo_city").isNotNull().alias("matched"), "demo_city"
    )


def port_month_climate(fact: DataFrame, port_cities: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Arrivals per US port city and month next to the city's 1983-2012 monthly normal."""
    us_ports = broadcast_if_small(
        port_cities.where(F.col("state_code").isNotNull()).select("code", city_key("city").alias("city"))
    )
    monthly = (
        fact.where(F.col("city_code").isNotNull())
        .groupBy("city_code", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    port_side = (
        monthly.join(us_ports, monthly["city_code"] == us_ports["code"], "inner")
        .groupBy("city", "month")
        .agg(F.sum("n").alias("arrivals"))
    )
    climate = (
        temperatures.where(
            (F.col("country") == "United States")
            & F.col("dt").between(F.lit("1983-01-01").cast("date"), F.lit("2012-12-31").cast("date"))
            & F.col("average_temperature").isNotNull()
        )
        .distinct()
        .groupBy(city_key("city").alias("city"), F.month("dt").alias("month"))
        .agg(F.avg("average_temperature").alias("normal_temp"))
    )
    return port_side.join(climate, ["city", "month"], "inner").select("city", "month", "arrivals", "normal_temp")


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

FOREIGN_BORN_BY_CITY_SQL = """
SELECT upper(city) AS city, foreign_born FROM (SELECT DISTINCT city, foreign_born FROM demographics) AS d
"""

TOP_FOREIGN_BORN_CITIES_SQL = FOREIGN_BORN_BY_CITY_SQL.strip() + """
ORDER BY foreign_born DESC NULLS LAST, city ASC LIMIT 20
"""

ARRIVALS_BY_PORT_CITY_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT split_part(p.city, ',', 1) AS city, c.arrivals
FROM code_port AS p
LEFT JOIN (SELECT city_code, count(*) AS arrivals FROM fact_arrivals GROUP BY 1) AS c ON p.code = c.city_code
""")

ARRIVALS_VS_FOREIGN_BORN_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, """
born AS (SELECT upper(city) AS city, foreign_born FROM (SELECT DISTINCT city, foreign_born FROM demographics) AS d)""", """
ports AS (
  SELECT split_part(p.city, ',', 1) AS city, c.arrivals
  FROM code_port AS p
  LEFT JOIN (SELECT city_code, count(*) AS arrivals FROM fact_arrivals GROUP BY 1) AS c ON p.code = c.city_code
)""", body="""
SELECT city, b.foreign_born, p.arrivals FROM born AS b JOIN ports AS p USING (city)
""")

CODE_PORT_CITIES_SQL = with_ctes(*CATALOG_AND_CODES, PORT_CITIES_CTE, body="""
SELECT code, city, state_code FROM code_port_cities
""")

_PORT_SIDE = """
port_side AS (
  SELECT upper(trim(p.city, ' ' || chr(9))) AS city, p.state_code,
    CAST(sum(coalesce(c.arrivals, 0)) AS BIGINT) AS arrivals
  FROM code_port_cities AS p
  LEFT JOIN (SELECT city_code, count(*) AS arrivals FROM fact_arrivals GROUP BY 1) AS c ON p.code = c.city_code
  WHERE p.state_code IS NOT NULL
  GROUP BY 1, 2
)"""


def _city_side(column: str) -> str:
    return f"""
city_side AS (
  SELECT upper(trim(city, ' ' || chr(9))) AS city, state_code, min({column}) AS {column}
  FROM demographics WHERE {column} IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT {column}) = 1
)"""


ARRIVALS_FOREIGN_BORN_CORRELATION_SQL = with_ctes(
    FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, PORT_CITIES_CTE, _PORT_SIDE, _city_side("foreign_born"), body="""
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(arrivals) > 0 AND stddev_samp(foreign_born) > 0
       THEN corr(CAST(arrivals AS DOUBLE), CAST(foreign_born AS DOUBLE)) END AS pearson
FROM port_side JOIN city_side USING (city, state_code)
""")

ARRIVALS_PER_THOUSAND_RESIDENTS_SQL = with_ctes(
    FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, PORT_CITIES_CTE, _PORT_SIDE, _city_side("total_population"), body="""
SELECT city, state_code, arrivals, total_population,
  CASE WHEN total_population <> 0 THEN arrivals * 1000.0 / total_population END AS per_thousand
FROM port_side JOIN city_side USING (city, state_code)
""")

PORTS_WITHOUT_ARRIVALS_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT code, city FROM code_port AS p
WHERE NOT EXISTS (SELECT 1 FROM fact_arrivals AS f WHERE f.city_code = p.code)
""")

UNLISTED_PORT_ARRIVALS_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT city_code, count(*) AS arrivals FROM fact_arrivals AS f
WHERE f.city_code IS NULL OR NOT EXISTS (SELECT 1 FROM code_port AS p WHERE p.code = f.city_code)
GROUP BY 1
""")

PORT_CITY_RESOLUTION_SQL = with_ctes(*CATALOG_AND_CODES, PORT_CITIES_CTE, body="""
SELECT p.code, p.city AS port_city, p.state_code, d.city_key IS NOT NULL AS matched, d.city_key AS demo_city
FROM code_port_cities AS p
LEFT JOIN (SELECT DISTINCT upper(trim(city, ' ' || chr(9))) AS city_key, state_code FROM demographics) AS d
  ON trim(p.city, ' ' || chr(9)) = d.city_key AND p.state_code = d.state_code
WHERE p.state_code IS NOT NULL
""")

PORT_MONTH_CLIMATE_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, PORT_CITIES_CTE, """
port_side AS (
  SELECT upper(trim(p.city, ' ' || chr(9))) AS city, f.month, count(*) AS arrivals
  FROM fact_arrivals AS f JOIN code_port_cities AS p ON f.city_code = p.code
  WHERE p.state_code IS NOT NULL
  GROUP BY 1, 2
)""", """
climate AS (
  SELECT upper(trim(city, ' ' || chr(9))) AS city, CAST(month(dt) AS INTEGER) AS month,
    avg(average_temperature) AS normal_temp
  FROM (SELECT DISTINCT * FROM temperatures) AS t
  WHERE country = 'United States' AND dt BETWEEN DATE '1983-01-01' AND DATE '2012-12-31'
    AND average_temperature IS NOT NULL
  GROUP BY 1, 2
)""", body="""
SELECT city, month, arrivals, normal_temp FROM port_side JOIN climate USING (city, month)
""")
