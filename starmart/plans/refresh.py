"""Monthly refresh: add newly arrived extracts to a stored warehouse without rebuilding it.

Each extract's rows are turned into rows of the fact and its two dimensions, and
only those that the stored tables lack are appended.  Stored rows keep their ids.
As a row that is stored already is never added again, a refresh that stopped
part-way and runs again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.quality import QualityGateError
from starmart.plans.warehouse import dim_flight, dim_traveler, fact_arrivals, write_warehouse_table
from starmart.sources.tables import read_table
from starmart.sqltext import with_ctes

REFRESHED = {"fact_arrivals": fact_arrivals, "dim_traveler": dim_traveler, "dim_flight": dim_flight}


def missing_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The distinct rows of ``rows`` that equal no row of ``stored`` (null equals null).

    Only stored rows of the same travel records are compared, so the stored
    table is scanned, but just the few rows that share a ``cicid`` are shuffled.
    """
    ids = rows.select(F.col("cicid").alias("__cicid")).distinct()
    related = stored.join(ids, stored["cicid"].eqNullSafe(ids["__cicid"]), "left_semi")
    return rows.subtract(related)


def _state(spark: SparkSession, warehouse: str, name: str) -> Row:
    """Rows, highest id and null keys of a stored table, in one scan."""
    spec = schemas.WAREHOUSE[name]
    return read_table(spark, warehouse, name).agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.max(spec.id_column), F.lit(-1)).alias("top_id"),
        F.count_if(F.col(spec.required).isNull()).alias("null_keys"),
    ).first()


def refresh_warehouse(spark: SparkSession, extracts: DataFrame, warehouse: str) -> DataFrame:
    """Add ``extracts`` to the stored tables, one after another in the order of their names.

    Returns ``(source_file, table_name, added, total)``.  Raises
    :class:`QualityGateError` as soon as a table is empty or holds a null key
    after an extract.
    """
    names = [r[0] for r in extracts.select("source_file").distinct().orderBy("source_file").collect()]
    before = {table: _state(spark, warehouse, table) for table in REFRESHED}
    report = []
    for extract in names:
        arrivals = extracts.where(F.col("source_file").eqNullSafe(F.lit(extract)))
        for table, build in REFRESHED.items():
            id_column = schemas.WAREHOUSE[table].id_column
            stored = read_table(spark, warehouse, table).drop(id_column)
            new = missing_rows(stored, build(arrivals).drop(id_column))
            write_warehouse_table(new, warehouse, table, mode="append", first_id=before[table].top_id + 1)
            after = _state(spark, warehouse, table)
            if after.total == 0 or after.null_keys:
                raise QualityGateError(
                    f"{table} after {extract}: {after.total} rows, {after.null_keys} without a key"
                )
            report.append((extract, table, after.total - before[table].total, after.total))
            before[table] = after
    return spark.createDataFrame(report, "source_file string, table_name string, added bigint, total bigint")


# --- reference SQL (DuckDB) stating the result over the raw tables ----------------

# Rows of the stored tables have no source_file here; a new row counts for the first extract that brings it.
REFRESH_WAREHOUSE_SQL = with_ctes(
    """
records AS (
  SELECT CAST(NULL AS VARCHAR) AS source_file, * EXCLUDE (source_file) FROM arrivals
  UNION ALL BY NAME SELECT * FROM corrections
)""",
    """
fact AS (
  SELECT source_file, cicid, TRY_CAST(floor(i94yr) AS INTEGER) AS c1, TRY_CAST(floor(i94mon) AS INTEGER) AS c2,
    TRY_CAST(floor(i94cit) AS INTEGER) AS c3, TRY_CAST(floor(i94res) AS INTEGER) AS c4, i94port, i94addr,
    CASE WHEN NOT isnan(arrdate) AND arrdate >= -137774 AND arrdate < 2936550
         THEN CAST(floor(arrdate) AS INTEGER) END AS c5,
    CASE WHEN NOT isnan(depdate) AND depdate >= -137774 AND depdate < 2936550
         THEN CAST(floor(depdate) AS INTEGER) END AS c6,
    TRY_CAST(floor(i94mode) AS INTEGER) AS c7, TRY_CAST(floor(i94visa) AS INTEGER) AS c8, fltno
  FROM (SELECT DISTINCT source_file, cicid, i94yr, i94mon, i94cit, i94res, i94port, i94addr, arrdate, depdate,
          i94mode, i94visa, fltno FROM records) AS r
)""",
    """
traveler AS (
  SELECT source_file, cicid, TRY_CAST(floor(i94cit) AS INTEGER) AS c1, TRY_CAST(floor(i94res) AS INTEGER) AS c2,
    TRY_CAST(floor(biryear) AS INTEGER) AS c3, gender
  FROM (SELECT DISTINCT source_file, cicid, i94cit, i94res, biryear, gender FROM records) AS r
)""",
    """
flight AS (
  SELECT source_file, cicid, airline, TRY_CAST(floor(admnum) AS BIGINT) AS c1, fltno, visatype
  FROM (SELECT DISTINCT source_file, cicid, airline, admnum, fltno, visatype FROM records
        WHERE fltno IS NOT NULL) AS r
)""",
    """
stored AS (
  SELECT 'fact_arrivals' AS table_name, count(*) AS n FROM fact WHERE source_file IS NULL
  UNION ALL SELECT 'dim_traveler', count(*) FROM traveler WHERE source_file IS NULL
  UNION ALL SELECT 'dim_flight', count(*) FROM flight WHERE source_file IS NULL
)""",
    """
new_rows AS (
  SELECT 'fact_arrivals' AS table_name, min(source_file) AS source_file FROM fact
    GROUP BY cicid, c1, c2, c3, c4, i94port, i94addr, c5, c6, c7, c8, fltno HAVING count(*) = count(source_file)
  UNION ALL SELECT 'dim_traveler', min(source_file) FROM traveler
    GROUP BY cicid, c1, c2, c3, gender HAVING count(*) = count(source_file)
  UNION ALL SELECT 'dim_flight', min(source_file) FROM flight
    GROUP BY cicid, airline, c1, fltno, visatype HAVING count(*) = count(source_file)
)""",
    """
added AS (
  SELECT e.source_file, s.table_name, s.n,
    (SELECT count(*) FROM new_rows AS r WHERE r.source_file = e.source_file AND r.table_name = s.table_name) AS added
  FROM (SELECT DISTINCT source_file FROM corrections) AS e, stored AS s
)""",
    body="""
SELECT source_file, table_name, added,
  CAST(n + sum(added) OVER (PARTITION BY table_name ORDER BY source_file) AS BIGINT) AS total
FROM added
""")
