"""Runnable jobs: each takes a session and the folder holding the source tables.

The source folder holds ``arrivals``, ``label_lines``, ``demographics``,
``temperatures`` and ``airports`` as Parquet (``<root>/<name>.parquet``).
Jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return the DataFrame read back from storage.
Every job returns a lazy DataFrame; nothing is collected to the driver beyond
a size check or a single scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import quality, snapshots
from starmart.plans import arrivals as arr
from starmart.plans import (
    approximate,
    climate,
    exploration,
    extracts,
    loads,
    matching,
    models,
    places,
    ports,
    refresh,
    stored,
    warehouse,
)
from starmart.session import scratch_path, table_path
from starmart.sources import catalog
from starmart.sources.tables import read_source, read_table


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return read_source(spark, root, name)


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact, built lazily from the source."""
    return warehouse.fact_arrivals(source(spark, root, "arrivals"))


def catalog_entries(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the label catalog."""
    return catalog.parse_label_catalog(source(spark, root, "label_lines"))


def code_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five code tables from one checkpointed parse of the catalog."""
    entries = catalog.materialised_entries(source(spark, root, "label_lines"))
    return {
        "code_country": catalog.code_country(entries),
        "code_port": catalog.code_port(entries),
        "code_state": catalog.code_state(entries),
        "code_visa": catalog.code_visa(entries),
        "code_transport": catalog.code_transport(entries),
    }


def latest(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every record (latest extract wins)."""
    return extracts.latest_versions(source(spark, root, "arrivals"))


def warehouse_root(spark: SparkSession, root: str) -> str:
    """Folder of a warehouse freshly built from ``root``, so that checks see its current content."""
    out = scratch_path(spark, "warehouse")
    warehouse.build_warehouse(spark, root, out)
    return out


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    out = scratch_path(spark, name)
    warehouse.write_warehouse_table(df, out, name)
    return read_table(spark, out, name)


def _written(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    """``df`` written once and read back, for jobs that pass over it many times."""
    out = scratch_path(spark, label)
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


# --- warehouse tables -------------------------------------------------------

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the ten tables to a fresh folder; report their stored row counts."""
    return warehouse.build_warehouse(spark, root, scratch_path(spark, "warehouse"))


def fact_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact, written one folder per state code and read back."""
    return _stored(spark, "fact_arrivals", fact(spark, root))


def dim_traveler(spark: SparkSession, root: str) -> DataFrame:
    """The traveler dimension, written and read back."""
    return _stored(spark, "dim_traveler", warehouse.dim_traveler(source(spark, root, "arrivals")))


def dim_flight(spark: SparkSession, root: str) -> DataFrame:
    """The flight dimension, written and read back."""
    return _stored(spark, "dim_flight", warehouse.dim_flight(source(spark, root, "arrivals")))


def dim_city_population(spark: SparkSession, root: str) -> DataFrame:
    """The city population dimension, written and read back."""
    return _stored(spark, "dim_city_population", warehouse.dim_city_population(source(spark, root, "demographics")))


def dim_city_stats(spark: SparkSession, root: str) -> DataFrame:
    """The city statistics dimension, written and read back."""
    return _stored(spark, "dim_city_stats", warehouse.dim_city_stats(source(spark, root, "demographics")))


def code_country(spark: SparkSession, root: str) -> DataFrame:
    """Country codes, written and read back."""
    return _stored(spark, "code_country", catalog.code_country(catalog_entries(spark, root)))


def code_port(spark: SparkSession, root: str) -> DataFrame:
    """Port codes, written and read back."""
    return _stored(spark, "code_port", catalog.code_port(catalog_entries(spark, root)))


def code_state(spark: SparkSession, root: str) -> DataFrame:
    """State codes, written and read back."""
    return _stored(spark, "code_state", catalog.code_state(catalog_entries(spark, root)))


def code_visa(spark: SparkSession, root: str) -> DataFrame:
    """Visa groups, written and read back."""
    return _stored(spark, "code_visa", catalog.code_visa(catalog_entries(spark, root)))


def code_transport(spark: SparkSession, root: str) -> DataFrame:
    """Transport modes, written and read back."""
    return _stored(spark, "code_transport", catalog.code_transport(catalog_entries(spark, root)))


def parse_label_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every code/label entry of every catalog file."""
    return catalog_entries(spark, root)


def code_port_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each port's city and, for US ports, state code."""
    codes = code_tables(spark, root)
    return ports.code_port_cities(codes["code_port"], codes["code_state"])


def arrivals_extract(spark: SparkSession, root: str) -> DataFrame:
    """The exploratory draft fact, one row per raw arrival row."""
    return warehouse.arrivals_extract(source(spark, root, "arrivals"))


def dim_temperature(spark: SparkSession, root: str) -> DataFrame:
    """US temperature readings, renamed."""
    return warehouse.dim_temperature(source(spark, root, "temperatures"))


# --- flagship and port questions ----------------------------------------------

def foreign_born_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-born residents per city, largest first."""
    return ports.foreign_born_by_city(source(spark, root, "demographics"))


def top_foreign_born_cities(spark: SparkSession, root: str) -> DataFrame:
    """The twenty cities with the most foreign-born residents."""
    return ports.top_foreign_born_cities(source(spark, root, "demographics"))


def arrivals_by_port_city(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per listed port, named by the city part of its label."""
    return ports.arrivals_by_port_city(fact(spark, root), code_tables(spark, root)["code_port"])


def arrivals_vs_foreign_born(spark: SparkSession, root: str, warehouse_folder: str | None = None) -> DataFrame:
    """Flagship: arrivals per port city next to the city's foreign-born residents.

    With ``warehouse_folder``, arrivals and ports come from that stored
    warehouse, and only the demographics from the sources.
    """
    if warehouse_folder:
        return ports.arrivals_vs_foreign_born(
            read_table(spark, warehouse_folder, "fact_arrivals"), read_table(spark, warehouse_folder, "code_port"),
            source(spark, root, "demographics"),
        )
    return ports.arrivals_vs_foreign_born(
        fact(spark, root), code_tables(spark, root)["code_port"], source(spark, root, "demographics")
    )


def _port_cities(spark: SparkSession, root: str) -> DataFrame:
    codes = code_tables(spark, root)
    return ports.code_port_cities(codes["code_port"], codes["code_state"])


def arrivals_foreign_born_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of arrivals and foreign-born residents over US port cities."""
    return ports.arrivals_foreign_born_correlation(
        fact(spark, root), _port_cities(spark, root), source(spark, root, "demographics")
    )


def arrivals_per_thousand_residents(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per thousand residents of each US port city."""
    return ports.arrivals_per_thousand_residents(
        fact(spark, root), _port_cities(spark, root), source(spark, root, "demographics")
    )


def ports_without_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Listed ports with no arrival."""
    return ports.ports_without_arrivals(fact(spark, root), code_tables(spark, root)["code_port"])


def unlisted_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at port codes the catalog does not list."""
    return ports.unlisted_port_arrivals(fact(spark, root), code_tables(spark, root)["code_port"])


def port_city_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each US port linked to its demographics city."""
    return ports.port_city_resolution(_port_cities(spark, root), source(spark, root, "demographics"))


def port_month_climate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per US port city next to its 1983-2012 monthly normal temperature."""
    return ports.port_month_climate(fact(spark, root), _port_cities(spark, root), source(spark, root, "temperatures"))


def port_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per US port, the share of travelers naming another destination state."""
    return arr.port_state_mismatch(fact(spark, root), _port_cities(spark, root))


# --- arrivals questions ---------------------------------------------------------

def arrivals_by_month_and_port(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals per port code."""
    return arr.arrivals_by_month_and_port(fact(spark, root))


def arrivals_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per citizenship country with label and share."""
    return arr.arrivals_by_citizenship(fact(spark, root), code_tables(spark, root)["code_country"])


def arrivals_visa_mode_cube(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by visa and mode with all subtotals."""
    return arr.arrivals_visa_mode_cube(fact(spark, root))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Exact stay-length statistics per visa group."""
    return arr.stay_length_by_visa(fact(spark, root))


def stay_length_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Exact stay-length statistics per country of citizenship."""
    return arr.stay_length_by_country(fact(spark, root), code_tables(spark, root)["code_country"])


def overstay_rate_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of current records per visa type that overstay their admitted-until date."""
    return arr.overstay_rate_by_visa_type(latest(spark, root), source(spark, root, "arrivals"))


def overstay_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Current records past their admitted-until date."""
    return arr.overstay_candidates(latest(spark, root), source(spark, root, "arrivals"))


def traveler_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Travelers per age band and gender."""
    return arr.traveler_age_profile(warehouse.dim_traveler(source(spark, root, "arrivals")))


def airline_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Air arrivals per airline and month over current records."""
    return arr.airline_monthly_volume(latest(spark, root))


def daily_arrivals_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrivals per port with a trailing seven-day total."""
    return arr.daily_arrivals_rolling(fact(spark, root))


def port_peak_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusually many arrivals at a port against its trailing 28 days."""
    return arr.port_peak_days(fact(spark, root))


def port_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port and weekday with each weekday's share."""
    return arr.port_weekday_profile(fact(spark, root))


def port_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest ports of each month."""
    return arr.port_monthly_rank(fact(spark, root))


def monthly_mode_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrivals spread across transport modes."""
    return arr.monthly_mode_pivot(fact(spark, root))


def arrivals_by_state_code(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per recorded destination state code."""
    return arr.arrivals_by_state_code(fact(spark, root))


def arrivals_without_flight(spark: SparkSession, root: str) -> DataFrame:
    """Per transport mode, fact rows lacking a flight number."""
    return arr.arrivals_without_flight(fact(spark, root))


def decoded_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its codes decoded to labels."""
    codes = code_tables(spark, root)
    return arr.decoded_arrivals(
        fact(spark, root), codes["code_port"], codes["code_state"], codes["code_country"],
        codes["code_transport"], codes["code_visa"],
    )


def arrivals_by_state_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per listed state, unlisted and missing codes under 99."""
    return arr.arrivals_by_state_bucketed(fact(spark, root), code_tables(spark, root)["code_state"])


# --- climate, airports and demographics ----------------------------------------

def city_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Average temperature per series and calendar month."""
    return climate.city_monthly_climatology(source(spark, root, "temperatures"))


def country_decade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per country and decade, with change."""
    return climate.country_decade_trend(source(spark, root, "temperatures"))


def temperature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span and gaps of each temperature series."""
    return climate.temperature_coverage(source(spark, root, "temperatures"))


def us_temperatures_after_date(spark: SparkSession, root: str, cutoff: str = "2013-01-01") -> DataFrame:
    """US readings strictly after ``cutoff``, in date order."""
    return climate.readings_after(dim_temperature(spark, root), cutoff)


def us_temperatures_in_range(
    spark: SparkSession, root: str, lo: str = "2012-01-01", hi: str = "2012-12-31"
) -> DataFrame:
    """US readings from ``lo`` to ``hi`` inclusive."""
    return climate.readings_between(dim_temperature(spark, root), lo, hi)


def airports_by_region_type(spark: SparkSession, root: str) -> DataFrame:
    """Airports per country, region and type."""
    return places.airports_by_region_type(source(spark, root, "airports"))


def port_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airports whose IATA code is a listed port code."""
    return places.port_airports(code_tables(spark, root)["code_port"], source(spark, root, "airports"))


def us_airports_without_port(spark: SparkSession, root: str) -> DataFrame:
    """US medium and large airports that are not listed ports."""
    return places.us_airports_without_port(code_tables(spark, root)["code_port"], source(spark, root, "airports"))


def city_race_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each race group per city."""
    return places.city_race_shares(source(spark, root, "demographics"))


def state_population_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per state: cities, population and foreign-born residents."""
    return places.state_population_rollup(source(spark, root, "demographics"))


def city_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """City names with several spellings or states."""
    return places.city_name_conflicts(source(spark, root, "demographics"))


# --- extracts ----------------------------------------------------------------------

def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the arrivals source."""
    return extracts.profile_table(source(spark, root, "arrivals"))


def extract_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per extract and column."""
    return extracts.extract_null_report(source(spark, root, "arrivals"))


def extract_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: rows, records, repeats, re-sent records and late rows."""
    return extracts.extract_ingest_report(source(spark, root, "arrivals"))


def count_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and distinct record ids of the arrivals."""
    return extracts.count_arrivals(source(spark, root, "arrivals"))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A few unchanged arrival rows."""
    return source(spark, root, "arrivals").limit(n)


def resent_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records sent in several extracts and the columns that changed."""
    return extracts.resent_record_changes(source(spark, root, "arrivals"))


def upsert_arrivals_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per record, merged into a keyed table and read back.

    All extracts that wait go into one merge.  It appends their latest versions
    and records them in a log, so a merge stopped part-way leaves the table as
    it was and replaying an extract changes nothing.
    """
    table = scratch_path(spark, "arrivals_latest")
    snapshots.merge_batch(spark, table, source(spark, root, "arrivals"))
    return snapshots.read_current(spark, table, schemas.ARRIVALS)


def monthly_arrivals_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every extract into the monthly fact, then reload the first one; read back."""
    rows = source(spark, root, "arrivals")
    out = scratch_path(spark, "monthly_fact")
    loads.load_extracts(spark, rows, out)
    first = rows.agg(F.min("source_file")).first()[0]
    if first is not None:
        loads.load_extracts(spark, rows.where(rows["source_file"] == first), out)
    return loads.read_monthly_fact(spark, out)


def final_monthly_arrivals_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Expected final number of each month's arrivals while late records still come in."""
    return extracts.final_monthly_arrivals_estimate(source(spark, root, "arrivals"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build a warehouse, then add the extracts in ``corrections`` to it; report what each added."""
    extracts_to_add = source(spark, root, "corrections")
    return refresh.refresh_warehouse(spark, extracts_to_add, warehouse_root(spark, root))


def quarantine_bad_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows breaking a validation rule, with reasons; clean rows go on unchanged.

    Two tables are written: ``quarantined`` with the rows and their reasons, and
    ``clean`` with exactly the source's columns.
    """
    codes = code_tables(spark, root)
    flagged = extracts.quarantine_flags(
        source(spark, root, "arrivals"), codes["code_port"], codes["code_state"], codes["code_country"]
    )
    out = scratch_path(spark, "arrival_validation")
    bad = extracts.quarantined(flagged)
    bad.write.parquet(table_path(out, "quarantined"))
    extracts.clean_rows(flagged).write.parquet(table_path(out, "clean"))
    return spark.read.schema(bad.schema).parquet(table_path(out, "quarantined"))


def visa_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often re-sent records change from one visa type to another."""
    return extracts.visa_type_transitions(
        source(spark, root, "arrivals"), source(spark, root, "corrections")
    )


def visitors_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Visitors in the country per calendar day and destination state."""
    return arr.visitors_present_by_day(latest(spark, root))


def sample_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent sample of arrival rows within each port."""
    return extracts.stratified_sample(source(spark, root, "arrivals"), "i94port", 0.01)


# --- quality -------------------------------------------------------------------------

def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row count check of the ten tables of a freshly built warehouse."""
    return quality.check_non_empty(spark, warehouse_root(spark, root))


def check_keys_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null-key check of the ten tables of a freshly built warehouse."""
    return quality.check_keys_not_null(spark, warehouse_root(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate-id check of the ten tables of a freshly built warehouse."""
    return quality.check_unique_keys(spark, warehouse_root(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Emptiness and null-key gate over a freshly built warehouse; raises on any failure."""
    out = warehouse_root(spark, root)
    return quality.quality_gate(spark, out, table_path(scratch_path(spark, "quality"), "report"))


def check_code_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact codes missing from their code tables, on the stored warehouse."""
    out = warehouse_root(spark, root)
    tables = {name: read_table(spark, out, name) for name in schemas.WAREHOUSE}
    return quality.check_code_references(tables["fact_arrivals"], tables)


def check_schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Declared versus stored column types of the ten tables."""
    return quality.check_schema_conformance(spark, warehouse_root(spark, root))


def reconcile_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of five tables against distinct source records."""
    return warehouse.reconcile_source_counts(spark, root, warehouse_root(spark, root))


def stored_warehouse_country_profile(
    spark: SparkSession, root: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Visitors per country of citizenship, answered from a stored warehouse alone.

    Without ``warehouse_folder`` a warehouse is built from the sources first.
    """
    folder = warehouse_folder or warehouse_root(spark, root)
    return stored.country_profile({name: read_table(spark, folder, name) for name in schemas.WAREHOUSE})


# --- approximate answers ---------------------------------------------------------------

def approx_distinct_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per port."""
    return approximate.approx_distinct_admissions(source(spark, root, "arrivals"))


def approx_stay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate stay median and 90th percentile per visa group."""
    return approximate.approx_stay_percentiles(fact(spark, root))


def approx_busiest_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports holding at least one percent of arrival rows."""
    return approximate.busiest_ports(source(spark, root, "arrivals"))


# --- learned and iterative answers -----------------------------------------------------

def predict_departure_match(spark: SparkSession, root: str) -> DataFrame:
    """Match probability for current records without a matched departure."""
    features = models.match_features(latest(spark, root), source(spark, root, "arrivals"))
    return models.predict_departure_match(_written(spark, "match_features", features))


def impute_missing_gender(spark: SparkSession, root: str) -> DataFrame:
    """Current records with gender as recorded or predicted."""
    features = models.gender_features(latest(spark, root))
    return models.impute_missing_gender(_written(spark, "gender_features", features))


def forecast_port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Next month's arrivals per port."""
    return models.forecast_port_arrivals(fact(spark, root))


def city_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cities clustered by age, household size and foreign-born share."""
    return models.city_profile_clusters(source(spark, root, "demographics"))


def port_city_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Each US port's closest demographics city despite spelling differences."""
    return matching.port_city_fuzzy_match(_port_cities(spark, root), source(spark, root, "demographics"))



# --- single operators over the sources --------------------------------------------------

def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals source read from Parquet with its declared schema."""
    return source(spark, root, "arrivals")


def scan_label_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the catalog's value sections."""
    return catalog.parse_value_sections(source(spark, root, "label_lines"))


def scan_label_comments(spark: SparkSession, root: str) -> DataFrame:
    """Entries of code lists found only inside catalog comments."""
    return catalog.parse_comment_lists(source(spark, root, "label_lines"))


def sink_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """A table written over earlier, different content; only the second write is read back."""
    codes = code_tables(spark, root)
    return exploration.overwrite_table(
        spark, codes["code_port"], codes["code_state"], scratch_path(spark, "overwrite")
    )


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The twelve fact fields of every arrival row."""
    return exploration.project_columns(source(spark, root, "arrivals"))


def rename_positional(spark: SparkSession, root: str) -> DataFrame:
    """The twelve fact fields renamed by position."""
    return exploration.rename_fact_fields(source(spark, root, "arrivals"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact fields with a unique 64-bit id."""
    return exploration.keyed_distinct_fields(source(spark, root, "arrivals"))


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Temperature rows of the United States."""
    return exploration.us_readings(source(spark, root, "temperatures"))


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows with a flight number."""
    return exploration.with_flight_number(source(spark, root, "arrivals"))


def filter_is_null(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows without a flight number."""
    return exploration.without_flight_number(source(spark, root, "arrivals"))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """All arrival rows."""
    return exploration.count_rows(source(spark, root, "arrivals"))


def count_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per arrival column."""
    return exploration.count_nulls(source(spark, root, "arrivals"))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Arrival rows per destination state code."""
    return exploration.group_count(source(spark, root, "arrivals"))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fact fields."""
    return exploration.distinct_rows(source(spark, root, "arrivals"))


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """US temperature readings by date."""
    return exploration.readings_by_date(dim_temperature(spark, root))


def sas_days_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure day numbers with their dates."""
    return exploration.converted_dates(source(spark, root, "arrivals"))


def upper_names(spark: SparkSession, root: str) -> DataFrame:
    """City and state names upper-cased."""
    return exploration.upper_names(source(spark, root, "demographics"))


def split_first_token(spark: SparkSession, root: str) -> DataFrame:
    """Port labels cut at the first comma."""
    return exploration.port_first_tokens(code_tables(spark, root)["code_port"])


def cast_code_int(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog code cast to int."""
    return exploration.code_casts(catalog_entries(spark, root))


def join_left_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every listed port with its arrivals, from a left join of the port list to the counts."""
    return exploration.port_lookup(fact(spark, root), code_tables(spark, root)["code_port"])
