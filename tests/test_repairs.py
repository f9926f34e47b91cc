"""Results that must not depend on file layout, earlier builds or unusual values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.plans import extracts, warehouse
from starmart.sources import catalog
from starmart.sources.csv import read_csv_inferred, read_csv_typed
from starmart.sources.tables import read_table
from starmart.streaming import arrivals as streams


def test_windows_do_not_depend_on_files_per_extract(spark, sf001, tmp_path):
    rows = jobs.source(spark, sf001, "arrivals").cache()
    names = sorted(r[0] for r in rows.select("source_file").distinct().collect())[:4]
    found = []
    for files in (1, 4):
        landing, state = str(tmp_path / f"in{files}"), str(tmp_path / f"state{files}")
        for name in names:
            rows.where(F.col("source_file") == name).repartition(files).write.parquet(f"{landing}/{name}")
            windows = streams.windowed_arrivals(spark, landing, state)
        found.append(sorted(map(str, windows.collect())))
    assert found[0] == found[1] and len(found[0]) > 100


def test_checks_see_the_current_source(spark, sf001, tmp_path):
    root = str(tmp_path)
    for name in ("label_lines", "demographics"):
        os.symlink(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet")
    rows = jobs.source(spark, sf001, "arrivals")

    def fact_rows(part):
        part.write.mode("overwrite").parquet(f"{root}/arrivals.parquet")
        return {r["table_name"]: r["observed"] for r in jobs.check_non_empty(spark, root).collect()}["fact_arrivals"]

    assert fact_rows(rows.where("cicid % 10 = 0")) < fact_rows(rows)


def test_state_codes_come_back_unchanged(spark, sf001, tmp_path):
    rows = jobs.source(spark, sf001, "arrivals").limit(30)
    code = F.when(F.col("cicid") % 3 == 0, "").when(F.col("cicid") % 3 == 1, "99")
    fact = warehouse.fact_arrivals(rows.withColumn("i94addr", code))
    warehouse.write_warehouse_table(fact, str(tmp_path), "fact_arrivals")
    stored = read_table(spark, str(tmp_path), "fact_arrivals")
    key = ["cicid", "state_code"]
    assert sorted(map(str, stored.select(*key).collect())) == sorted(map(str, fact.select(*key).collect()))
    assert stored.select("immigration_id").distinct().count() == fact.count()
    plan = stored.where("state_code = '99'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_a_remark_does_not_end_a_section(spark):
    """A made-up catalog with a remark between two entries."""
    text = ["value i94cntyl", " 1 = 'ONE'", "/* NOTE - checked by hand */", " 2 = 'TWO'", ";"]
    lines = spark.createDataFrame([("f.sas", i + 1, t) for i, t in enumerate(text)], schemas.LABEL_LINES)
    assert sorted(r["code"] for r in catalog.parse_value_sections(lines).collect()) == ["1", "2"]


def test_lines_belong_to_one_section(spark):
    """Made-up catalogs: a code list inside a value section, and a section that nothing closes."""
    text = "value a\n1 = x\n/* CODES - list\n2 = y\n*/\n3 = z\n;\nvalue b\n4 = u\nvalue c\n5 = v\n;"
    rows = [("f", i + 1, line) for i, line in enumerate(text.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    found = sorted((r["code"], r["section"]) for r in catalog.parse_label_catalog(lines).collect())
    assert found == [("1", "a"), ("2", "codes"), ("3", "a"), ("4", "b"), ("5", "c")]


def test_doubled_quotes_in_files_of_unknown_layout(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,n\n"Bob ""Red"" Field, North",3\n')
    rows = read_csv_inferred(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [('Bob "Red" Field, North', 3)]


def test_latest_versions_read_only_the_columns_used(spark, sf001):
    plan = jobs.airline_monthly_volume(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    (schema,) = {line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line and "cicid" in line}
    assert "occup" not in schema and "visapost" not in schema


def test_sample_takes_the_same_share_of_every_port(spark):
    rows = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, "A").when(F.col("id") % 300 == 1, "B").alias("port"), "id")
    kept = {r["port"]: r["count"] for r in extracts.stratified_sample(rows, "port", 0.1).groupBy("port").count().collect()}
    assert abs(kept["A"] - 10_000) < 500 and abs(kept["B"] - 100) < 50 and abs(kept[None] - 19_900) < 700


def test_doubled_quotes_in_text_files(spark, tmp_path):
    """A made-up field name with quotes in it."""
    (tmp_path / "a.csv").write_text('name,n\n"Bob ""Red"" Field, North",1\n')
    declared = spark.createDataFrame([], "name string, n int").schema
    assert read_csv_typed(spark, str(tmp_path / "a.csv"), declared).first()["name"] == 'Bob "Red" Field, North'


def test_preview_and_traveler_rows_come_from_the_source(spark, sf001):
    rows = jobs.source(spark, sf001, "arrivals")
    assert jobs.preview_rows(spark, sf001).exceptAll(rows).count() == 0
    names = ["cicid", "citizen_country", "residence_country", "birth_year", "gender"]
    fields = [F.col(c).cast("long") for c in ("cicid", "i94cit", "i94res", "biryear")]
    expected = rows.select(*fields, "gender").distinct().toDF(*names)
    found = jobs.dim_traveler(spark, sf001).select(*names)
    assert found.exceptAll(expected).count() == 0 and found.count() == expected.count()
