"""CSV sources with declared schemas.

The demographics file is ``;``-delimited and its headers contain spaces and
hyphens (``Foreign-born``, ``Median Age``); the temperature and airport files
are ordinary comma files.  Each reader applies a schema named by the file's
own headers, checks the header against it, and renames the columns to the
warehouse's snake-case names, so no inference pass is needed and an empty field
reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas

# Header names of the demographics file, in file order, for the declared columns.
DEMOGRAPHICS_HEADER = [
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born",
    "Average Household Size", "State Code", "Race", "Count",
]

# Header names of the temperature file, in file order.
TEMPERATURES_HEADER = [
    "dt", "AverageTemperature", "AverageTemperatureUncertainty",
    "City", "Country", "Latitude", "Longitude",
]


def header_schema(declared: T.StructType, header: list[str]) -> T.StructType:
    """The declared types under the file's own header names."""
    return T.StructType(
        [T.StructField(h, f.dataType, True) for h, f in zip(header, declared.fields, strict=True)]
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    header: list[str] | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read a headed CSV with ``declared`` types, renaming header columns to declared names.

    The header is validated against the expected names (``enforceSchema`` off),
    so a reordered or renamed file fails instead of shifting columns.
    """
    names = header or declared.fieldNames()
    df = (
        spark.read.schema(header_schema(declared, names))
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("escape", '"')  # a quote inside a quoted value is doubled
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return df.toDF(*declared.fieldNames())


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed CSV of unknown layout, inferring types (for exploring new files only)."""
    reader = spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
    return reader.option("escape", '"').csv(path)  # a quote inside a quoted value is doubled


def read_demographics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-delimited city demographics file as the declared ``demographics`` table."""
    return read_csv_typed(spark, path, schemas.DEMOGRAPHICS, DEMOGRAPHICS_HEADER, sep=";")


def read_temperatures_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-delimited city temperature file as the declared ``temperatures`` table."""
    return read_csv_typed(spark, path, schemas.TEMPERATURES, TEMPERATURES_HEADER)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-delimited airport register (header = column names) as the ``airports`` table."""
    return read_csv_typed(spark, path, schemas.AIRPORTS)
