"""Taking a faulty monthly extract back out of the stored warehouse.

A stored row goes if no other extract supplies it.  Stored files are never
rewritten: the ids of withdrawn rows are appended to a list in the warehouse,
and ``remaining_rows`` reads a table without them, so all other rows keep their
ids.  A withdrawal stopped part-way and run again lists the same ids, which
leaves the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.refresh import REFRESHED
from starmart.plans.versions import FEEDS
from starmart.plans.warehouse import FACT_FIELDS, write_warehouse_table
from starmart.session import scratch_path
from starmart.sources.tables import read_source, read_table

# Source columns that make up a row of each table.
RAW_FIELDS = {
    "fact_arrivals": FACT_FIELDS,
    "dim_traveler": ["cicid", "i94cit", "i94res", "biryear", "gender"],
    "dim_flight": ["cicid", "airline", "admnum", "fltno", "visatype"],
}
_WITHDRAWN = "source_file string, table_name string, id bigint"


def withdrawn(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ids withdrawn from each table, and a row without an id for every withdrawn extract."""
    try:
        return spark.read.schema(_WITHDRAWN).parquet(f"{warehouse}/_withdrawn")
    except AnalysisException:
        return spark.createDataFrame([], _WITHDRAWN)


def remaining_rows(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A stored table without the rows of withdrawn extracts."""
    gone = withdrawn(spark, warehouse).where(F.col("table_name") == table)
    id_column = schemas.WAREHOUSE[table].id_column
    return read_table(spark, warehouse, table).join(gone.select(F.col("id").alias(id_column)), id_column, "left_anti")


def withdraw_extract(spark: SparkSession, records: DataFrame, warehouse: str, extract: str) -> None:
    """Remove the rows that only ``extract`` supplies from the fact and its two dimensions.

    ``records`` holds the source rows of all extracts in the warehouse.  Only
    travel records that the extract holds are compared.
    """
    gone = withdrawn(spark, warehouse).select("source_file").union(spark.createDataFrame([(extract,)], "source_file string"))
    held = records.where(F.col("source_file") == extract).select("cicid").distinct()
    rest = records.join(held, "cicid", "left_semi").join(gone.distinct(), "source_file", "left_anti")
    found = spark.createDataFrame([(extract, None, None)], _WITHDRAWN)
    for table, build in REFRESHED.items():
        id_column = schemas.WAREHOUSE[table].id_column
        stored = read_table(spark, warehouse, table).join(held, "cicid", "left_semi")
        supplied = build(rest).withColumn(id_column, F.lit(None).cast("bigint"))
        # Source rows that differ can give equal table rows; as many stay as are still supplied.
        equal = Window.partitionBy(*[c for c in stored.columns if c != id_column])
        counted = stored.unionByName(supplied).select(
            id_column, F.count_if(F.col(id_column).isNull()).over(equal).alias("n_supplied"),
            F.row_number().over(equal.orderBy(F.col(id_column).asc_nulls_last())).alias("place"),
        )
        found = found.union(counted.where(f"{id_column} IS NOT NULL AND place > n_supplied").select(
            F.lit(extract), F.lit(table), id_column
        ))
    found.write.mode("append").parquet(f"{warehouse}/_withdrawn")


def withdrawal_report(spark: SparkSession, records: DataFrame, warehouse: str) -> DataFrame:
    """For each extract and table, how many stored rows withdrawing that extract alone removes and leaves.

    One pass per table finds the rows that a single extract supplies.
    """
    names = records.select("source_file").distinct()
    report = []
    for table, fields in RAW_FIELDS.items():
        rows = records.where("fltno IS NOT NULL") if table == "dim_flight" else records
        sole = rows.groupBy(*fields).agg(F.min("source_file").alias("source_file"), F.max("source_file").alias("last"))
        removed = sole.where("source_file = last").groupBy("source_file").agg(F.count("*").alias("removed"))
        total = read_table(spark, warehouse, table).count()
        n = F.coalesce("removed", F.lit(0))
        report.append(names.join(removed, "source_file", "left").select(
            "source_file", F.lit(table).alias("table_name"), n.alias("removed"), (F.lit(total) - n).cast("bigint").alias("remaining")
        ))
    return report[0].union(report[1]).union(report[2])


def all_records(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all extracts, later corrections included."""
    arrivals, corrections = (read_source(spark, root, name) for name in FEEDS)
    return arrivals.unionByName(corrections)


def store_tables(records: DataFrame, warehouse: str) -> None:
    """Build the fact and its two dimensions from ``records`` and store them."""
    for table, build in REFRESHED.items():
        write_warehouse_table(build(records), warehouse, table)


def withdraw_each_extract(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse of all extracts and report what withdrawing each one would remove."""
    records, warehouse = all_records(spark, root), scratch_path(spark, "full_warehouse")
    store_tables(records, warehouse)
    return withdrawal_report(spark, records, warehouse)


# Counts each table with all extracts and again without each one.
WITHDRAW_EACH_EXTRACT_SQL = f"""
WITH records AS (SELECT * FROM arrivals UNION ALL BY NAME SELECT * FROM corrections),
supplied AS (
  {' UNION ALL '.join(
      f"SELECT DISTINCT '{table}' AS table_name, source_file, hash(ROW({', '.join(fields)})) AS h FROM records"
      + (" WHERE fltno IS NOT NULL" if table == "dim_flight" else "") for table, fields in RAW_FIELDS.items())}
), names AS (SELECT DISTINCT source_file FROM records),
counted AS (
  SELECT e.source_file, s.table_name, count(DISTINCT s.h) FILTER (WHERE s.source_file <> e.source_file) AS remaining,
    count(DISTINCT s.h) AS total
  FROM names AS e CROSS JOIN supplied AS s GROUP BY ALL
)
SELECT source_file, table_name, total - remaining AS removed, remaining FROM counted
"""
