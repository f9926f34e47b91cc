"""Data-quality checks over stored warehouse tables.

Each table is scanned once per call: every metric a call needs for a table
(row count, nulls in its key, duplicate ids) is one column of a single
aggregate, and the one-row results are unpivoted into a report of
``(table_name, check_name, column_name, observed, passed)``.  A missing table
is reported as a failed check, never skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.session import table_path
from starmart.sources.tables import try_read_table
from starmart.sqltext import CATALOG_AND_CODES, FACT_ARRIVALS_CTE, with_ctes

NON_EMPTY = "non_empty"
NOT_NULL = "not_null"
UNIQUE = "unique"


class QualityGateError(ValueError):
    """Raised by :func:`enforce` with every failed check in its message."""


def _report_rows(table: str, metrics: list[tuple[str, str | None, F.Column]], df: DataFrame | None, spark) -> DataFrame:
    """One aggregate over ``df`` unpivoted into report rows; a missing table fails every check."""
    if df is None:
        rows = [(table, check, column, 0, False) for check, column, _ in metrics]
        return spark.createDataFrame(rows, schemas.QUALITY_REPORT)
    wide = df.agg(*[expr.cast("bigint").alias(f"__m{i}") for i, (_, _, expr) in enumerate(metrics)])
    stacked = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            F.col(f"__m{i}").alias("observed"),
            (F.col(f"__m{i}") > 0 if check == NON_EMPTY else F.col(f"__m{i}") == 0).alias("passed"),
        )
        for i, (check, column, _) in enumerate(metrics)
    ]
    return wide.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def run_checks(
    spark: SparkSession,
    root: str,
    checks: Iterable[str] = (NON_EMPTY, NOT_NULL),
    tables: Iterable[str] | None = None,
) -> DataFrame:
    """Run the named checks on warehouse tables under ``root``.

    ``non_empty`` observes the row count (passes when above 0), ``not_null`` the
    nulls in the table's natural key column, ``unique`` the rows minus the
    distinct values of its id or code column (null counted as one value).
    """
    checks = list(checks)
    frames = []
    for name in tables if tables is not None else schemas.WAREHOUSE:
        spec = schemas.WAREHOUSE[name]
        metrics: list[tuple[str, str | None, F.Column]] = []
        if NON_EMPTY in checks:
            metrics.append((NON_EMPTY, None, F.count(F.lit(1))))
        if NOT_NULL in checks:
            metrics.append((NOT_NULL, spec.required, F.count_if(F.col(spec.required).isNull())))
        if UNIQUE in checks:
            col = F.col(spec.unique)
            distinct = F.count_distinct(col) + F.max(col.isNull().cast("int"))
            metrics.append((UNIQUE, spec.unique, F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0))))
        frames.append(_report_rows(name, metrics, try_read_table(spark, root, name), spark))
    return _union(frames)


def check_non_empty(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Row count of each expected table; missing or empty tables fail."""
    return run_checks(spark, root, [NON_EMPTY], tables)


def check_keys_not_null(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Nulls in each table's natural key column; any null fails (an empty string is not null)."""
    return run_checks(spark, root, [NOT_NULL], tables)


def check_unique_keys(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Repeated values in each table's surrogate id or code column; any repeat fails."""
    return run_checks(spark, root, [UNIQUE], tables)


def enforce(report: DataFrame) -> DataFrame:
    """Raise one :class:`QualityGateError` naming every failed check, else return ``report``.

    Only the failed rows (at most one per check) reach the driver.
    """
    failed = report.where(~F.col("passed")).select("table_name", "check_name", "column_name").collect()
    if failed:
        listed = "; ".join(f"{r.table_name}.{r.check_name}({r.column_name or ''})" for r in failed)
        raise QualityGateError(f"{len(failed)} quality checks failed: {listed}")
    return report


def quality_gate(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Emptiness and null-key checks on all ten tables, one scan per table.

    The report is written to ``report_path`` when given (and read back from
    there), then the gate raises once if any check failed.
    """
    report = run_checks(spark, root, [NON_EMPTY, NOT_NULL])
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
        report = spark.read.schema(schemas.QUALITY_REPORT).parquet(report_path)
    return enforce(report)


# Coded fact columns and the code table each refers to.
CODE_REFERENCES = [
    ("city_code", "code_port"),
    ("state_code", "code_state"),
    ("country_code_cit", "code_country"),
    ("country_code_res", "code_country"),
    ("transportation", "code_transport"),
    ("visa", "code_visa"),
]


def check_code_references(fact: DataFrame, code_tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null code is absent from the referenced code table.

    One scan counts every value of the six coded columns; partial sums leave one
    row per distinct code, and only those meet the code tables.
    """
    values = [
        F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))
        for column, _ in CODE_REFERENCES
    ]
    counts = (
        fact.select(F.inline(F.array(*values)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    codes = _union([
        code_tables[ref].select(F.lit(column).alias("column_name"), F.col("code").cast("string").alias("value"))
        for column, ref in CODE_REFERENCES
    ])
    missing = counts.join(codes, ["column_name", "value"], "left_anti").groupBy("column_name").agg(
        F.sum("n").alias("n")
    )
    references = fact.sparkSession.createDataFrame(CODE_REFERENCES, "column_name string, ref_table string")
    observed = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return references.join(missing, "column_name", "left").select(
        F.lit("fact_arrivals").alias("table_name"),
        "column_name",
        "ref_table",
        observed.alias("observed"),
        (observed == 0).alias("passed"),
    )


def check_schema_conformance(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Declared versus stored column types of each table, one row per declared or present column.

    Stored types come from the Parquet footers; a Hive-style partition column
    is stored as folder names, so its stored type is ``string``.
    """
    rows = []
    for name in tables if tables is not None else schemas.WAREHOUSE:
        spec = schemas.WAREHOUSE[name]
        expected = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
        try:
            stored = spark.read.parquet(table_path(root, name)).schema
            actual = {f.name: f.dataType.simpleString() for f in stored.fields}
            if spec.partition_by and spec.partition_by in actual:
                actual[spec.partition_by] = "string"
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            actual = {}
        for column in list(expected) + [c for c in actual if c not in expected]:
            e, a = expected.get(column), actual.get(column)
            rows.append((name, column, e, a, e is not None and e == a))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, passed boolean"
    )


# --- reference SQL (DuckDB) stating each result over the raw tables -------------

# Per warehouse table: rows, nulls in its natural key, rows minus distinct ids or codes.
_TABLE_METRICS_CTES = [
    FACT_ARRIVALS_CTE,
    *CATALOG_AND_CODES,
    """
metrics AS (
  SELECT 'fact_arrivals' AS table_name, 'cicid' AS key_column, 'immigration_id' AS unique_column,
    count(*) AS n, count(*) FILTER (WHERE cicid IS NULL) AS nulls, 0 AS dups FROM fact_arrivals
  UNION ALL SELECT 'dim_traveler', 'cicid', 'ident_id', count(*), count(*) FILTER (WHERE cicid IS NULL), 0
    FROM (SELECT DISTINCT cicid, i94cit, i94res, biryear, gender FROM arrivals) AS t
  UNION ALL SELECT 'dim_flight', 'flight_num', 'flight_id', count(*), 0, 0
    FROM (SELECT DISTINCT cicid, airline, admnum, fltno, visatype FROM arrivals WHERE fltno IS NOT NULL) AS t
  UNION ALL SELECT 'code_country', 'code', 'code', count(*), count(*) FILTER (WHERE code IS NULL),
    count(*) - count(DISTINCT code) - CAST(count(*) FILTER (WHERE code IS NULL) > 0 AS INTEGER) FROM code_country
  UNION ALL SELECT 'code_port', 'code', 'code', count(*), count(*) FILTER (WHERE code IS NULL),
    count(*) - count(DISTINCT code) - CAST(count(*) FILTER (WHERE code IS NULL) > 0 AS INTEGER) FROM code_port
  UNION ALL SELECT 'code_state', 'code', 'code', count(*), count(*) FILTER (WHERE code IS NULL),
    count(*) - count(DISTINCT code) - CAST(count(*) FILTER (WHERE code IS NULL) > 0 AS INTEGER) FROM code_state
  UNION ALL SELECT 'code_visa', 'code', 'code', count(*), count(*) FILTER (WHERE code IS NULL),
    count(*) - count(DISTINCT code) - CAST(count(*) FILTER (WHERE code IS NULL) > 0 AS INTEGER) FROM code_visa
  UNION ALL SELECT 'code_transport', 'code', 'code', count(*), count(*) FILTER (WHERE code IS NULL),
    count(*) - count(DISTINCT code) - CAST(count(*) FILTER (WHERE code IS NULL) > 0 AS INTEGER)
    FROM code_transport
  UNION ALL SELECT 'dim_city_population', 'city', 'city_pop_id', count(*), count(*) FILTER (WHERE city IS NULL), 0
    FROM (SELECT DISTINCT city, state, male_population, female_population, number_of_veterans, foreign_born,
      race FROM demographics) AS t
  UNION ALL SELECT 'dim_city_stats', 'city', 'city_stats_id', count(*), count(*) FILTER (WHERE city IS NULL), 0
    FROM (SELECT DISTINCT city, state, median_age, average_household_size FROM demographics) AS t
)""",
]

CHECK_NON_EMPTY_SQL = with_ctes(*_TABLE_METRICS_CTES, body="""
SELECT table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, n AS observed,
  n > 0 AS passed FROM metrics
""")

CHECK_KEYS_NOT_NULL_SQL = with_ctes(*_TABLE_METRICS_CTES, body="""
SELECT table_name, 'not_null' AS check_name, key_column AS column_name, nulls AS observed,
  nulls = 0 AS passed FROM metrics
""")

QUALITY_GATE_SQL = with_ctes(*_TABLE_METRICS_CTES, body="""
SELECT table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, n AS observed,
  n > 0 AS passed FROM metrics
UNION ALL
SELECT table_name, 'not_null', key_column, nulls, nulls = 0 FROM metrics
""")

CHECK_UNIQUE_KEYS_SQL = with_ctes(*_TABLE_METRICS_CTES, body="""
SELECT table_name, 'unique' AS check_name, unique_column AS column_name, CAST(dups AS BIGINT) AS observed,
  dups = 0 AS passed FROM metrics
""")

CHECK_CODE_REFERENCES_SQL = with_ctes(FACT_ARRIVALS_CTE, *CATALOG_AND_CODES, """
refs AS (
  SELECT 'city_code' AS column_name, 'code_port' AS ref_table, count(*) AS observed FROM fact_arrivals AS f
    WHERE f.city_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_port AS c WHERE c.code = f.city_code)
  UNION ALL SELECT 'state_code', 'code_state', count(*) FROM fact_arrivals AS f
    WHERE f.state_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_state AS c WHERE c.code = f.state_code)
  UNION ALL SELECT 'country_code_cit', 'code_country', count(*) FROM fact_arrivals AS f
    WHERE f.country_code_cit IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM code_country AS c WHERE c.code = f.country_code_cit)
  UNION ALL SELECT 'country_code_res', 'code_country', count(*) FROM fact_arrivals AS f
    WHERE f.country_code_res IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM code_country AS c WHERE c.code = f.country_code_res)
  UNION ALL SELECT 'transportation', 'code_transport', count(*) FROM fact_arrivals AS f
    WHERE f.transportation IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM code_transport AS c WHERE c.code = f.transportation)
  UNION ALL SELECT 'visa', 'code_visa', count(*) FROM fact_arrivals AS f
    WHERE f.visa IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_visa AS c WHERE c.code = f.visa)
)""", body="""
SELECT 'fact_arrivals' AS table_name, column_name, ref_table, observed, observed = 0 AS passed FROM refs
""")
