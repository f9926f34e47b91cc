"""Builders of the ten-table star schema and the job that writes it.

Each builder is a pure ``DataFrame -> DataFrame`` function over a source
table; only :func:`build_warehouse` writes.  Every builder selects its columns
first (so the Parquet scan reads only those), removes duplicates with one
shuffle hashed on all kept columns (so no single hot port or state lands in one
task), converts with native expressions, and appends its surrogate id last.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.codes import double_to_bigint, double_to_int
from starmart.functions.dates import sas_date
from starmart.operators.keys import with_surrogate_key
from starmart.session import table_path
from starmart.sources import catalog
from starmart.sources.tables import folder_value, read_source, read_table
from starmart.sqltext import CATALOG_AND_CODES, FACT_ARRIVALS_CTE, with_ctes

# Arrival fields kept by the fact table, in the order of the raw extract.
FACT_FIELDS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port",
    "i94addr", "arrdate", "depdate", "i94mode", "i94visa", "fltno",
]


def _fact_columns(prefix: list | None = None) -> list:
    return [
        *(prefix or []),
        F.col("cicid"),
        double_to_int("i94yr").alias("year"),
        double_to_int("i94mon").alias("month"),
        double_to_int("i94cit").alias("country_code_cit"),
        double_to_int("i94res").alias("country_code_res"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        double_to_int("i94mode").alias("transportation"),
        double_to_int("i94visa").alias("visa"),
        F.col("fltno").alias("flight_num"),
    ]


def fact_arrivals(arrivals: DataFrame) -> DataFrame:
    """The arrivals fact: distinct records of twelve fields, dates converted, an id.

    No filter: exact repeats collapse and a re-sent record with different values
    keeps one row per version.  Distinctness is over the raw fields, so two raw
    values converting to the same date stay two rows.
    """
    distinct = arrivals.select(*FACT_FIELDS).distinct()
    return with_surrogate_key(distinct.select(*_fact_columns()), "immigration_id")


def dim_traveler(arrivals: DataFrame) -> DataFrame:
    """Traveler dimension: distinct citizenship, residence, birth year and gender per cicid."""
    distinct = arrivals.select("cicid", "i94cit", "i94res", "biryear", "gender").distinct()
    typed = distinct.select(
        "cicid",
        double_to_int("i94cit").alias("citizen_country"),
        double_to_int("i94res").alias("residence_country"),
        double_to_int("biryear").alias("birth_year"),
        "gender",
    )
    return with_surrogate_key(typed, "ident_id")


def dim_flight(arrivals: DataFrame) -> DataFrame:
    """Flight dimension: distinct airline, admission number, flight and visa type per cicid.

    Rows without a flight number are dropped before the distinct; an empty
    string counts as present.
    """
    distinct = (
        arrivals.where(F.col("fltno").isNotNull())
        .select("cicid", "airline", "admnum", "fltno", "visatype")
        .distinct()
    )
    typed = distinct.select(
        "cicid",
        "airline",
        double_to_bigint("admnum").alias("admin_num"),
        F.col("fltno").alias("flight_num"),
        F.col("visatype").alias("visa_type"),
    )
    return with_surrogate_key(typed, "flight_id")


def dim_city_population(demographics: DataFrame) -> DataFrame:
    """City population dimension: distinct figures per city, state and race.

    Distinctness is decided on the names as recorded and only then are they
    upper-cased, so spellings differing in case become equal rows.  City totals
    repeat on every race row; the per-race count is not carried.
    """
    distinct = demographics.select(
        "city", "state", "male_population", "female_population",
        "number_of_veterans", "foreign_born", "race",
    ).distinct()
    typed = distinct.select(
        F.upper("city").alias("city"),
        F.upper("state").alias("state"),
        "male_population",
        "female_population",
        F.col("number_of_veterans").alias("num_veterans"),
        "foreign_born",
        "race",
    )
    return with_surrogate_key(typed, "city_pop_id")


def dim_city_stats(demographics: DataFrame) -> DataFrame:
    """City statistics dimension: distinct median age and household size per city and state."""
    distinct = demographics.select("city", "state", "median_age", "average_household_size").distinct()
    typed = distinct.select(
        F.upper("city").alias("city"),
        F.upper("state").alias("state"),
        "median_age",
        F.col("average_household_size").alias("avg_household_size"),
    )
    return with_surrogate_key(typed, "city_stats_id")


def arrivals_extract(arrivals: DataFrame) -> DataFrame:
    """The exploratory draft fact: eleven fields per raw row, dates converted, no dedup or id."""
    return arrivals.select(
        "cicid",
        double_to_int("i94yr").alias("year"),
        double_to_int("i94mon").alias("month"),
        double_to_int("i94cit").alias("country_code"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        double_to_int("i94mode").alias("transportation"),
        double_to_int("i94visa").alias("visa"),
        "airline",
    )


def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """US temperature readings (country exactly ``United States``), renamed; repeats kept."""
    return temperatures.where(F.col("country") == "United States").select(
        F.col("dt").alias("date"),
        F.col("average_temperature").alias("avg_temp"),
        F.col("average_temperature_uncertainty").alias("avg_temp_uncertn"),
        "city",
        "country",
    )


def build_tables(arrivals: DataFrame, label_lines: DataFrame, demographics: DataFrame) -> dict[str, DataFrame]:
    """All ten warehouse tables as lazy DataFrames, keyed by table name.

    The catalog is parsed once and checkpointed; the five code tables are
    slices of that parse.
    """
    entries = catalog.materialised_entries(label_lines)
    return {
        "fact_arrivals": fact_arrivals(arrivals),
        "dim_traveler": dim_traveler(arrivals),
        "dim_flight": dim_flight(arrivals),
        "code_country": catalog.code_country(entries),
        "code_port": catalog.code_port(entries),
        "code_state": catalog.code_state(entries),
        "code_visa": catalog.code_visa(entries),
        "code_transport": catalog.code_transport(entries),
        "dim_city_population": dim_city_population(demographics),
        "dim_city_stats": dim_city_stats(demographics),
    }


def write_warehouse_table(
    df: DataFrame, output_root: str, name: str, mode: str = "overwrite", first_id: int = 0
) -> None:
    """Write one warehouse table in its declared column order and layout.

    Surrogate ids start at ``first_id``.  The tasks that write the rows give them
    out, so a task that runs again can't hand out an id twice.
    """
    spec = schemas.WAREHOUSE[name]
    if spec.partition_by:
        # Rebalance instead of repartition: adaptive execution splits the
        # folder of a dominant state over several tasks.
        df = df.withColumn(spec.partition_by, folder_value(spec.partition_by)).hint("rebalance", spec.partition_by)
    if spec.id_column:
        df = df.withColumn(spec.id_column, F.monotonically_increasing_id() + F.lit(first_id))
    writer = df.select(*spec.schema.fieldNames()).write.mode(mode)
    if spec.partition_by:
        writer = writer.partitionBy(spec.partition_by)
    writer.parquet(table_path(output_root, name))


def build_warehouse(
    spark: SparkSession, source_root: str, output_root: str, parallel_writes: int = 4
) -> DataFrame:
    """Build, write and count the ten warehouse tables.

    Reads ``arrivals``, ``label_lines`` and ``demographics`` under
    ``source_root`` and writes each table to ``output_root/<name>``, replacing
    earlier content, the fact table one folder per state code.  The ten writes
    are independent Spark jobs and are submitted from ``parallel_writes``
    threads, so small code-table jobs run alongside the large arrival ones
    instead of queueing behind them.  Every table is overwritten in full, so a
    rerun after a failure leaves complete tables; a failed write is raised
    after the others finish.  Returns ``(table_name, row_count)`` counted from
    the written tables, in one job that unions ten small aggregates.
    """
    tables = build_tables(
        read_source(spark, source_root, "arrivals"),
        read_source(spark, source_root, "label_lines"),
        read_source(spark, source_root, "demographics"),
    )
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = [pool.submit(write_warehouse_table, df, output_root, name) for name, df in tables.items()]
    for future in futures:
        future.result()
    return warehouse_row_counts(spark, output_root)


def warehouse_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """``(table_name, row_count)`` of the ten tables as stored under ``output_root``."""
    counts = [
        read_table(spark, output_root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.WAREHOUSE
    ]
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report


# Source fields each fact or dimension keeps, with its row filter.
def _source_records(arrivals: DataFrame, demographics: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact_arrivals": arrivals.select(*FACT_FIELDS),
        "dim_traveler": arrivals.select("cicid", "i94cit", "i94res", "biryear", "gender"),
        "dim_flight": arrivals.where(F.col("fltno").isNotNull()).select(
            "cicid", "airline", "admnum", "fltno", "visatype"
        ),
        "dim_city_population": demographics.select(
            "city", "state", "male_population", "female_population",
            "number_of_veterans", "foreign_born", "race",
        ),
        "dim_city_stats": demographics.select("city", "state", "median_age", "average_household_size"),
    }


def reconcile_source_counts(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Stored row counts of the fact and dimensions against the distinct source records they should hold."""
    records = _source_records(
        read_source(spark, source_root, "arrivals"), read_source(spark, source_root, "demographics")
    )
    frames = []
    for name, df in records.items():
        stored = read_table(spark, output_root, name).select(F.count(F.lit(1))).scalar()
        frames.append(
            df.distinct()
            .agg(F.count(F.lit(1)).alias("source_count"))
            .select(
                F.lit(name).alias("table_name"),
                "source_count",
                stored.alias("stored_count"),
                (F.col("source_count") == stored).alias("passed"),
            )
        )
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

ARRIVALS_EXTRACT_SQL = """
SELECT cicid,
  TRY_CAST(floor(i94yr) AS INTEGER) AS year,
  TRY_CAST(floor(i94mon) AS INTEGER) AS month,
  TRY_CAST(floor(i94cit) AS INTEGER) AS country_code,
  i94port AS city_code,
  i94addr AS state_code,
  CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
       THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
  CASE WHEN NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550
       THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date,
  TRY_CAST(floor(i94mode) AS INTEGER) AS transportation,
  TRY_CAST(floor(i94visa) AS INTEGER) AS visa,
  airline
FROM arrivals
"""

# Rows of every warehouse table, as each builder defines them.
WAREHOUSE_COUNTS_CTES = [
    FACT_ARRIVALS_CTE,
    *CATALOG_AND_CODES,
    """
warehouse_counts AS (
  SELECT 'fact_arrivals' AS table_name, count(*) AS row_count FROM fact_arrivals
  UNION ALL SELECT 'dim_traveler', count(*) FROM (
    SELECT DISTINCT cicid, i94cit, i94res, biryear, gender FROM arrivals) AS t
  UNION ALL SELECT 'dim_flight', count(*) FROM (
    SELECT DISTINCT cicid, airline, admnum, fltno, visatype FROM arrivals WHERE fltno IS NOT NULL) AS t
  UNION ALL SELECT 'code_country', count(*) FROM code_country
  UNION ALL SELECT 'code_port', count(*) FROM code_port
  UNION ALL SELECT 'code_state', count(*) FROM code_state
  UNION ALL SELECT 'code_visa', count(*) FROM code_visa
  UNION ALL SELECT 'code_transport', count(*) FROM code_transport
  UNION ALL SELECT 'dim_city_population', count(*) FROM (
    SELECT DISTINCT city, state, male_population, female_population, number_of_veterans,
      foreign_born, race FROM demographics) AS t
  UNION ALL SELECT 'dim_city_stats', count(*) FROM (
    SELECT DISTINCT city, state, median_age, average_household_size FROM demographics) AS t
)""",
]

BUILD_WAREHOUSE_SQL = with_ctes(*WAREHOUSE_COUNTS_CTES, body="SELECT table_name, row_count FROM warehouse_counts")

RECONCILE_SOURCE_COUNTS_SQL = with_ctes(*WAREHOUSE_COUNTS_CTES, body="""
SELECT table_name, row_count AS source_count, row_count AS stored_count, true AS passed
FROM warehouse_counts
WHERE table_name IN ('fact_arrivals', 'dim_traveler', 'dim_flight', 'dim_city_population', 'dim_city_stats')
""")
