"""Edge cases of parsing, conversion, keys, layouts and checks, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import double_to_bigint, int_code, port_city, port_state_text, sas_date
from starmart.operators import quality
from starmart.operators.keys import rename_positional, with_surrogate_key
from starmart.plans import climate, ports, warehouse
from starmart.session import scratch_path, table_path
from starmart.sources import catalog
from starmart.sources.tables import read_table


def lines_df(spark, text: str, file_name: str = "cat.sas"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, schemas.LABEL_LINES)


def entries(spark, text: str):
    return [
        (r.section, r.code, r.label)
        for r in catalog.parse_label_catalog(lines_df(spark, text)).orderBy("line_no").collect()
    ]


def test_quoted_equals_and_semicolon_stay_in_label(spark):
    text = "value $demo\n  'B' = 'a=b; c'\n  'C' = 'plain' ;\nvalue $other\n  'D' = 'd'\n;"
    assert entries(spark, text) == [("demo", "B", "a=b; c"), ("demo", "C", "plain"), ("other", "D", "d")]


def test_missing_section_gives_no_rows(spark):
    got = catalog.code_visa(catalog.parse_label_catalog(lines_df(spark, "value $x\n 'A' = 'a'\n;")))
    assert got.count() == 0


def test_blank_lines_and_text_after_comment_end_give_no_rows(spark):
    text = "value i94model\n\n\t1 = 'Air'\n;\n/* I94VISA - groups\n   1 = Business\n*/\n4 = X\n"
    assert entries(spark, text) == [("i94model", "1", "Air"), ("i94visa", "1", "Business")]


def test_padding_doubled_quotes_tabs_and_crlf_are_kept_inside_quotes(spark):
    text = "value $i94prtl\r\n\t'A '\t=\t'O''HARA, XX  '\r\n\t'007'\t=\t'ZERO'\r\n;\r"
    assert entries(spark, text) == [("i94prtl", "A ", "O''HARA, XX  "), ("i94prtl", "007", "ZERO")]


def test_clean_option_trims_and_unescapes(spark):
    text = "value $i94prtl\r\n\t'A '\t=\t'O''HARA, XX  '\r\n;\r"
    parsed = catalog.parse_label_catalog(lines_df(spark, text), clean=True).collect()
    assert [(r.code, r.label) for r in parsed] == [("A", "O'HARA, XX")]


def test_catalog_text_files_read_as_numbered_lines(spark, tmp_path):
    folder = tmp_path / "catalog"
    folder.mkdir()
    (folder / "a.sas").write_bytes(b"value $i94prtl\r\n\t'P1'\t=\t'CITY, ST'\r\n;\r\n")
    (folder / "b.sas").write_bytes(b"value i94cntyl\n 101 = 'LAND'\n;\n")
    lines = catalog.catalog_lines_from_text(spark, str(folder))
    got = sorted((r.file_name, r.section, r.code, r.label) for r in catalog.parse_label_catalog(lines).collect())
    assert got == [("a.sas", "i94prtl", "P1", "CITY, ST"), ("b.sas", "i94cntyl", "101", "LAND")]


def test_code_casts(spark):
    df = spark.createDataFrame([("060",), ("x",), ("1.0",), (" 5",), ("99999999999",)], "c string")
    assert [r[0] for r in df.select(int_code("c")).collect()] == [60, None, None, None, None]
    big = spark.createDataFrame([(5.5e10,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in big.select(double_to_bigint("x")).collect()] == [55_000_000_000, None, None]


def test_sas_dates(spark):
    values = [0.0, -0.5, 20545.0, 20545.9, None, float("nan"), 1e12]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(sas_date("x")).collect()]
    epoch = datetime.date(1960, 1, 1)
    assert got == [epoch, datetime.date(1959, 12, 31), datetime.date(2016, 4, 1), datetime.date(2016, 4, 1),
                   None, None, None]
    assert epoch + datetime.timedelta(days=20545) == datetime.date(2016, 4, 1)


def test_port_label_parts(spark):
    df = spark.createDataFrame([("ALTON, IL",), ("ALTON XX",), ("A, B, TX ",), (None,)], "l string")
    got = [(r[0], r[1]) for r in df.select(port_city("l"), port_state_text("l")).collect()]
    assert got == [("ALTON", "IL"), ("ALTON XX", None), ("A", "TX"), (None, None)]


def test_rename_positional(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, id int")
    assert rename_positional(df, ["b", "a"]).columns == ["b", "a", "id"]
    with pytest.raises(ValueError):
        rename_positional(df, ["w", "x", "y", "z"])


@pytest.mark.parametrize("partitions", [1, 8])
def test_surrogate_ids_unique_and_not_null(spark, partitions):
    df = with_surrogate_key(spark.range(5000).repartition(partitions), "sid")
    stats = df.agg(F.count("sid"), F.count_distinct("sid"), F.count(F.lit(1))).first()
    assert stats[0] == stats[1] == stats[2] == 5000


def _arrivals(spark, rows):
    base = {f.name: None for f in schemas.ARRIVALS.fields}
    full = [tuple({**base, **r}[f.name] for f in schemas.ARRIVALS.fields) for r in rows]
    return spark.createDataFrame(full, schemas.ARRIVALS)


def test_flight_dimension_drops_only_null_flight_numbers(spark):
    arrivals = _arrivals(spark, [
        {"cicid": 1, "fltno": None, "source_file": "x"},
        {"cicid": 2, "fltno": "", "source_file": "x"},
        {"cicid": 3, "fltno": "00012", "source_file": "x"},
    ])
    assert sorted(r.flight_num for r in warehouse.dim_flight(arrivals).collect()) == ["", "00012"]
    assert warehouse.fact_arrivals(arrivals).count() == 3


def test_fact_partitions_round_trip_with_declared_schema(spark):
    arrivals = _arrivals(spark, [
        {"cicid": 1, "i94addr": "99", "source_file": "x"},
        {"cicid": 2, "i94addr": None, "source_file": "x"},
        {"cicid": 3, "i94addr": "**", "source_file": "x"},
    ])
    root = scratch_path(spark, "edge_fact")
    warehouse.write_warehouse_table(warehouse.fact_arrivals(arrivals), root, "fact_arrivals")
    back = read_table(spark, root, "fact_arrivals")
    assert back.schema == schemas.FACT_ARRIVALS
    assert sorted((r.cicid, r.state_code) for r in back.collect()) == [(1, "99"), (2, None), (3, "**")]
    empty = scratch_path(spark, "edge_empty_fact")
    warehouse.write_warehouse_table(warehouse.fact_arrivals(arrivals.limit(0)), empty, "fact_arrivals")
    assert read_table(spark, empty, "fact_arrivals").count() == 0


def test_overwrite_replaces_earlier_content(spark):
    root = scratch_path(spark, "edge_overwrite")
    demo = spark.createDataFrame([("Alton", "IL", 30.0, 2.5)], "city string, state string, median_age double, average_household_size double")
    for _ in range(2):
        warehouse.write_warehouse_table(warehouse.dim_city_stats(demo.toDF(*demo.columns)), root, "dim_city_stats")
    assert read_table(spark, root, "dim_city_stats").count() == 1
    assert table_path(root + "/", "x") == table_path(root, "x")


def _demographics(spark, rows):
    base = {f.name: None for f in schemas.DEMOGRAPHICS.fields}
    return spark.createDataFrame(
        [tuple({**base, **r}[f.name] for f in schemas.DEMOGRAPHICS.fields) for r in rows], schemas.DEMOGRAPHICS
    )


def test_city_grain(spark):
    demo = _demographics(spark, [
        {"city": "Alton", "state": "Illinois", "race": r, "foreign_born": 10, "median_age": 30.0} for r in "ABC"
    ] + [{"city": "ALTON", "state": "Illinois", "race": "A", "foreign_born": 10, "median_age": 30.0}])
    assert warehouse.dim_city_population(demo).count() == 4
    stats = warehouse.dim_city_stats(demo).collect()
    assert sorted(r.city for r in stats) == ["ALTON", "ALTON"]


def test_flagship_join_multiplies_and_keeps_null_arrivals(spark):
    demo = _demographics(spark, [
        {"city": "Alton", "state": "Illinois", "foreign_born": 10},
        {"city": "Alton", "state": "Texas", "foreign_born": 20},
    ])
    code_port = spark.createDataFrame(
        [("P1", "ALTON, IL"), ("P2", "ALTON, TX"), ("P3", "ALTON XX"), ("P4", "BRAND, OR")], "code string, city string"
    )
    fact = warehouse.fact_arrivals(_arrivals(spark, [
        {"cicid": 1, "i94port": "P1", "source_file": "x"},
        {"cicid": 2, "i94port": "ZZZ", "source_file": "x"},
    ]))
    got = sorted(
        ((r.city, r.foreign_born, r.arrivals) for r in ports.arrivals_vs_foreign_born(fact, code_port, demo).collect()),
        key=repr,
    )
    assert got == sorted([("ALTON", 10, 1), ("ALTON", 10, None), ("ALTON", 20, 1), ("ALTON", 20, None)], key=repr)
    ranked = [r.arrivals for r in ports.arrivals_by_port_city(fact, code_port).collect()]
    assert ranked == [1, None, None, None]


def test_gate_reports_every_failure_once(spark):
    root = scratch_path(spark, "edge_gate")
    empty = spark.createDataFrame([], schemas.CODE_VISA)
    empty.write.parquet(table_path(root, "code_visa"))
    spark.createDataFrame([(None, "x")], schemas.CODE_PORT).write.parquet(table_path(root, "code_port"))
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(spark, root)
    message = str(err.value)
    assert "code_visa.non_empty" in message and "code_port.not_null(code)" in message
    assert "fact_arrivals.non_empty" in message
    report = quality.run_checks(spark, root)
    assert report.count() == 20
    # Only code_port's emptiness check and code_visa's null check (no rows, no nulls) pass.
    assert {(r.table_name, r.check_name) for r in report.where("passed").collect()} == {
        ("code_port", "non_empty"), ("code_visa", "not_null")}


def test_schema_conformance_flags_a_changed_column(spark):
    root = scratch_path(spark, "edge_schema")
    spark.createDataFrame([("1", "a")], "code string, type string").write.parquet(table_path(root, "code_visa"))
    rows = {(r.column_name, r.passed) for r in quality.check_schema_conformance(spark, root, ["code_visa"]).collect()}
    assert rows == {("code", False), ("type", True)}


def test_date_bounds(spark):
    temps = spark.createDataFrame(
        [(datetime.date(2013, 1, 1), 1.0, 0.1, "A", "United States", "1N", "1W"),
         (datetime.date(2013, 2, 1), 2.0, 0.1, "A", "United States", "1N", "1W")],
        schemas.TEMPERATURES,
    )
    dim = warehouse.dim_temperature(temps)
    assert [r.date.month for r in climate.readings_after(dim, "2013-01-01").collect()] == [2]
    assert climate.readings_between(dim, "2013-01-01", "2013-02-01").count() == 2


def test_checkpoint_root_comes_from_the_session(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    assert os.environ["TEST_DATA_DIR"]
    assert isinstance(schemas.ARRIVALS, T.StructType)


def test_surrogate_key_job_gives_unique_ids(spark, sf001):
    from starmart import jobs

    df = jobs.surrogate_key(spark, sf001)
    stats = df.agg(F.count("immigration_id"), F.count_distinct("immigration_id"), F.count(F.lit(1))).first()
    assert stats[0] == stats[1] == stats[2] == jobs.distinct_rows(spark, sf001).count()


def test_quarantine_splits_every_row_once(spark, sf001):
    from starmart import jobs
    from starmart.plans import extracts

    arrivals = jobs.source(spark, sf001, "arrivals")
    codes = jobs.code_tables(spark, sf001)
    flagged = extracts.quarantine_flags(arrivals, codes["code_port"], codes["code_state"], codes["code_country"])
    clean = extracts.clean_rows(flagged)
    assert clean.columns == arrivals.columns
    assert clean.count() + extracts.quarantined(flagged).count() == arrivals.count()
