"""Incremental loads and keyed merges: reloads replace only their extract, replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs, schemas
from starmart.operators import snapshots
from starmart.plans import extracts, loads, refresh
from starmart.session import scratch_path
from starmart.sources.tables import read_table


def _bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_reloading_an_extract_replaces_only_its_rows(spark, sf001):
    arrivals = jobs.source(spark, sf001, "arrivals")
    names = sorted(r.source_file for r in arrivals.select("source_file").distinct().collect())
    path = scratch_path(spark, "monthly_fact_test")
    for name in names:
        loads.load_extracts(spark, arrivals.where(F.col("source_file") == name), path)
    once = loads.read_monthly_fact(spark, path).drop("immigration_id")
    before = _bag(once)
    loads.load_extracts(spark, arrivals.where(F.col("source_file") == names[3]), path)
    table = loads.read_monthly_fact(spark, path)
    assert _bag(table.drop("immigration_id")) == before
    ids = table.agg(F.count("immigration_id"), F.count_distinct("immigration_id"), F.count(F.lit(1))).first()
    assert ids[0] == ids[1] == ids[2]
    expected = arrivals.select("source_file", "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port",
                               "i94addr", "arrdate", "depdate", "i94mode", "i94visa", "fltno").distinct().count()
    assert table.count() == expected


def test_merging_extracts_one_by_one_equals_all_at_once(spark, sf001):
    arrivals = jobs.source(spark, sf001, "arrivals").select(
        "cicid", "i94port", "i94addr", "arrdate", "depdate", "matflag", "source_file"
    )
    names = sorted(r.source_file for r in arrivals.select("source_file").distinct().collect())
    root = scratch_path(spark, "keyed_merge_test")
    # Out of month order, with one extract replayed.
    order = names[6:] + names[:6] + [names[2]]
    for name in order:
        snapshots.merge_batch(spark, root, arrivals.where(F.col("source_file") == name), fold_every=5)
    current = snapshots.read_current(spark, root, arrivals.schema)
    assert _bag(current) == _bag(extracts.latest_versions(arrivals))
    assert current.count() == arrivals.select("cicid").distinct().count()


def test_latest_versions_keep_the_latest_extract(spark):
    # Made-up versions of two records.
    rows = spark.createDataFrame(
        [(1, "a", "f1"), (1, "b", "f3"), (1, "b", "f3"), (2, "c", "f2")],
        "cicid bigint, v string, source_file string",
    )
    got = sorted(tuple(r) for r in extracts.latest_versions(rows).collect())
    assert got == [(1, "b", "f3"), (2, "c", "f2")]
    assert schemas.ARRIVALS["cicid"].dataType.simpleString() == "bigint"


def test_replaying_a_merge_changes_nothing(spark, sf001):
    arrivals = jobs.source(spark, sf001, "arrivals")
    root = scratch_path(spark, "keyed_replay_test")
    snapshots.merge_batch(spark, root, arrivals)
    first = _bag(snapshots.read_current(spark, root, arrivals.schema))
    snapshots.merge_batch(spark, root, arrivals)
    assert _bag(snapshots.read_current(spark, root, arrivals.schema)) == first


def test_a_load_without_log_entry_stays_invisible(spark, sf001):
    arrivals = jobs.source(spark, sf001, "arrivals").limit(200)
    path = scratch_path(spark, "stopped_load_test")
    loads.load_extracts(spark, arrivals, path)
    before = _bag(loads.read_monthly_fact(spark, path))
    # What a load leaves behind when it stops between its files and its log entry.
    spark.read.parquet(f"{path}/data").drop("load").write.partitionBy("extract").parquet(f"{path}/data/load=stopped")
    assert _bag(loads.read_monthly_fact(spark, path)) == before


def test_extract_names_that_folders_cannot_hold(spark, sf001):
    # Made-up extract names: missing and empty.
    rows = jobs.source(spark, sf001, "arrivals").limit(3).drop("source_file")
    arrivals = rows.withColumn("source_file", F.lit(None).cast("string")).union(rows.withColumn("source_file", F.lit("")))
    path = scratch_path(spark, "odd_names_test")
    for _ in range(2):
        loads.load_extracts(spark, arrivals, path)
    counts = {r.extract: r["count"] for r in loads.read_monthly_fact(spark, path).groupBy("extract").count().collect()}
    assert set(counts) == {None, ""} and counts[None] == counts[""] == rows.distinct().count()


def test_refreshing_twice_adds_nothing_and_keeps_ids(spark, sf001):
    folder = jobs.warehouse_root(spark, sf001)
    old_ids = {r[0] for r in read_table(spark, folder, "dim_flight").select("flight_id").collect()}
    extracts_to_add = jobs.source(spark, sf001, "corrections")
    refresh.refresh_warehouse(spark, extracts_to_add, folder)
    again = refresh.refresh_warehouse(spark, extracts_to_add, folder).collect()
    assert again and all(r.added == 0 for r in again)
    ids = [r[0] for r in read_table(spark, folder, "dim_flight").select("flight_id").collect()]
    assert len(ids) == len(set(ids)) and old_ids < set(ids)
