"""Single operators applied to the sources, as exploring the data uses them.

Each is one DataFrame step (project, rename, filter, count, group, distinct,
sort, convert, join, write) over the whole source table, so it can be checked
on its own and composed into the builders and questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.codes import int_code
from starmart.functions.dates import sas_date
from starmart.functions.text import port_city
from starmart.operators.keys import rename_positional, with_surrogate_key
from starmart.plans.ports import port_counts
from starmart.plans.warehouse import FACT_FIELDS, write_warehouse_table
from starmart.sources.tables import read_table
from starmart.sqltext import CATALOG_AND_CODES, FACT_ARRIVALS_CTE, with_ctes

# Names the fact gives the twelve arrival fields, by position.
FACT_NAMES = [
    "cicid", "year", "month", "country_code_cit", "country_code_res", "city_code",
    "state_code", "arrival_date", "departure_date", "transportation", "visa", "flight_num",
]


def project_columns(arrivals: DataFrame) -> DataFrame:
    """The twelve fact fields of every arrival row, in order."""
    return arrivals.select(*FACT_FIELDS)


def rename_fact_fields(arrivals: DataFrame) -> DataFrame:
    """The twelve fact fields renamed by position to the fact's names (values unchanged)."""
    return rename_positional(project_columns(arrivals), FACT_NAMES)


def keyed_distinct_fields(arrivals: DataFrame) -> DataFrame:
    """Distinct fact fields with a unique, non-null 64-bit id appended last."""
    return with_surrogate_key(project_columns(arrivals).distinct(), "immigration_id")


def us_readings(temperatures: DataFrame) -> DataFrame:
    """Temperature rows whose country is exactly ``United States``."""
    return temperatures.where(F.col("country") == "United States")


def with_flight_number(arrivals: DataFrame) -> DataFrame:
    """Arrival rows that have a flight number (an empty string counts as one)."""
    return arrivals.where(F.col("fltno").isNotNull())


def without_flight_number(arrivals: DataFrame) -> DataFrame:
    """Arrival rows without a flight number."""
    return arrivals.where(F.col("fltno").isNull())


def count_rows(arrivals: DataFrame) -> DataFrame:
    """All arrival rows, repeats included."""
    return arrivals.agg(F.count(F.lit(1)).alias("rows"))


def count_nulls(arrivals: DataFrame) -> DataFrame:
    """Nulls per arrival column (NaN is not null), from one aggregate."""
    columns = arrivals.columns
    wide = arrivals.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__n{i}") for i, c in enumerate(columns)])
    stacked = [F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def group_count(arrivals: DataFrame) -> DataFrame:
    """Arrival rows per destination state code; null is a group of its own."""
    return arrivals.groupBy("i94addr").agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(arrivals: DataFrame) -> DataFrame:
    """Distinct combinations of the twelve fact fields."""
    return project_columns(arrivals).distinct()


def readings_by_date(dim_temperature: DataFrame) -> DataFrame:
    """US readings in ascending date order, nulls first."""
    return dim_temperature.orderBy(F.asc_nulls_first("date"))


def converted_dates(arrivals: DataFrame) -> DataFrame:
    """Each row's SAS day numbers next to the dates they convert to."""
    return arrivals.select(
        "cicid", "arrdate", "depdate",
        sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date"),
    )


def upper_names(demographics: DataFrame) -> DataFrame:
    """City and state names next to their upper-cased forms (no trimming)."""
    return demographics.select(
        "city", "state", F.upper("city").alias("city_upper"), F.upper("state").alias("state_upper")
    )


def port_first_tokens(code_port: DataFrame) -> DataFrame:
    """Each port label and its text before the first comma."""
    return code_port.select("code", F.col("city").alias("label"), port_city("city").alias("first_token"))


def code_casts(entries: DataFrame) -> DataFrame:
    """Every catalog code next to its integer value (null when not a whole number)."""
    return entries.select("section", "code", int_code("code").alias("code_int"))


def port_lookup(fact: DataFrame, code_port: DataFrame) -> DataFrame:
    """Every listed port with its arrivals (null when none); counts of unlisted codes drop out."""
    counts = port_counts(fact).where(F.col("city_code").isNotNull())
    return code_port.join(counts, code_port["code"] == counts["city_code"], "left").select("code", "city", "arrivals")


def overwrite_table(spark: SparkSession, first: DataFrame, second: DataFrame, root: str) -> DataFrame:
    """Write ``first`` as the state codes table, overwrite it with ``second``, read back only ``second``."""
    write_warehouse_table(first.toDF("code", "state"), root, "code_state")
    write_warehouse_table(second, root, "code_state")
    return read_table(spark, root, "code_state")


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

_FIELDS = ", ".join(FACT_FIELDS)

PROJECT_COLUMNS_SQL = f"SELECT {_FIELDS} FROM arrivals"

RENAME_POSITIONAL_SQL = "SELECT " + ", ".join(
    f"{a} AS {b}" for a, b in zip(FACT_FIELDS, FACT_NAMES, strict=True)
) + " FROM arrivals"

FILTER_EQUALS_SQL = "SELECT * FROM temperatures WHERE country = 'United States'"

FILTER_NOT_NULL_SQL = "SELECT * FROM arrivals WHERE fltno IS NOT NULL"

FILTER_IS_NULL_SQL = "SELECT * FROM arrivals WHERE fltno IS NULL"

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM arrivals"

COUNT_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM arrivals"
    for f in schemas.ARRIVALS.fields
)

GROUP_COUNT_SQL = "SELECT i94addr, count(*) AS count FROM arrivals GROUP BY 1"

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_FIELDS} FROM arrivals"

SORT_ASCENDING_SQL = """
SELECT dt AS date, average_temperature AS avg_temp, average_temperature_uncertainty AS avg_temp_uncertn,
  city, country
FROM temperatures WHERE country = 'United States' ORDER BY date ASC NULLS FIRST
"""

SAS_DAYS_TO_DATE_SQL = """
SELECT cicid, arrdate, depdate,
  CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
       THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
  CASE WHEN NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550
       THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date
FROM arrivals
"""

UPPER_NAMES_SQL = "SELECT city, state, upper(city) AS city_upper, upper(state) AS state_upper FROM demographics"

SPLIT_FIRST_TOKEN_SQL = with_ctes(*CATALOG_AND_CODES, body="""
SELECT code, city AS label, split_part(city, ',', 1) AS first_token FROM code_port
""")

CAST_CODE_INT_SQL = with_ctes(*CATALOG_AND_CODES, body="""
SELECT section, code,
  CASE WHEN regexp_full_match(code, '[+-]?[0-9]+') THEN TRY_CAST(code AS INTEGER) END AS code_int
FROM catalog_entries
""")

JOIN_LEFT_LOOKUP_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, body="""
SELECT p.code, p.city, c.arrivals
FROM code_port AS p
LEFT JOIN (SELECT city_code, count(*) AS arrivals FROM fact_arrivals GROUP BY 1) AS c ON p.code = c.city_code
""")

SCAN_PARQUET_SQL = "SELECT * FROM arrivals"

SINK_PARQUET_OVERWRITE_SQL = with_ctes(*CATALOG_AND_CODES, body="SELECT code, state FROM code_state")

