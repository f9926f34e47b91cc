"""Declared schemas of the sources and of the warehouse tables.

Sources are read with these schemas instead of inference, so a column that
happens to hold only digits in one extract does not change type, and an empty
folder still yields a typed, empty DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


# The atomic types the declared schemas use, by their Spark SQL names.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type"`` text of atomic types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ARRIVALS = _struct(
    "cicid bigint, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string, source_file string"
)

# Arrival columns as decoded from one extract file (the file name is not a column).
ARRIVALS_EXTRACT = T.StructType([f for f in ARRIVALS.fields if f.name != "source_file"])

LABEL_LINES = _struct("file_name string, line_no int, line string")

DEMOGRAPHICS = _struct(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, "
    "foreign_born int, average_household_size double, state_code string, race string, "
    "count int"
)

TEMPERATURES = _struct(
    "dt date, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string"
)

AIRPORTS = _struct(
    "ident string, type string, name string, elevation_ft int, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

SOURCES: dict[str, T.StructType] = {
    "arrivals": ARRIVALS,
    "corrections": ARRIVALS,
    "label_lines": LABEL_LINES,
    "demographics": DEMOGRAPHICS,
    "temperatures": TEMPERATURES,
    "airports": AIRPORTS,
}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, surrogate id, natural key and layout."""

    name: str
    schema: T.StructType
    id_column: str | None
    required: str
    unique: str
    partition_by: str | None = None


FACT_ARRIVALS = _struct(
    "cicid bigint, year int, month int, country_code_cit int, country_code_res int, "
    "city_code string, state_code string, arrival_date date, departure_date date, "
    "transportation int, visa int, flight_num string, immigration_id bigint"
)
DIM_TRAVELER = _struct(
    "cicid bigint, citizen_country int, residence_country int, birth_year int, "
    "gender string, ident_id bigint"
)
DIM_FLIGHT = _struct(
    "cicid bigint, airline string, admin_num bigint, flight_num string, "
    "visa_type string, flight_id bigint"
)
DIM_CITY_POPULATION = _struct(
    "city string, state string, male_population int, female_population int, "
    "num_veterans int, foreign_born int, race string, city_pop_id bigint"
)
DIM_CITY_STATS = _struct(
    "city string, state string, median_age double, avg_household_size double, "
    "city_stats_id bigint"
)
CODE_COUNTRY = _struct("code int, country string")
CODE_PORT = _struct("code string, city string")
CODE_STATE = _struct("code string, state string")
CODE_VISA = _struct("code int, type string")
CODE_TRANSPORT = _struct("code int, mode string")

# The ten tables of the star schema, in build order.  ``required`` is the
# column that must never be null, ``unique`` the column that must never repeat.
WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("fact_arrivals", FACT_ARRIVALS, "immigration_id", "cicid", "immigration_id", "state_code"),
        TableSpec("dim_traveler", DIM_TRAVELER, "ident_id", "cicid", "ident_id"),
        TableSpec("dim_flight", DIM_FLIGHT, "flight_id", "flight_num", "flight_id"),
        TableSpec("code_country", CODE_COUNTRY, None, "code", "code"),
        TableSpec("code_port", CODE_PORT, None, "code", "code"),
        TableSpec("code_state", CODE_STATE, None, "code", "code"),
        TableSpec("code_visa", CODE_VISA, None, "code", "code"),
        TableSpec("code_transport", CODE_TRANSPORT, None, "code", "code"),
        TableSpec("dim_city_population", DIM_CITY_POPULATION, "city_pop_id", "city", "city_pop_id"),
        TableSpec("dim_city_stats", DIM_CITY_STATS, "city_stats_id", "city", "city_stats_id"),
    ]
}

QUALITY_REPORT = _struct(
    "table_name string, check_name string, column_name string, observed bigint, passed boolean"
)
