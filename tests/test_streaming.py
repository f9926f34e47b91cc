"""Streaming jobs over extracts landing in two rounds, compared with batch answers.

The extract rows are made up for the tests: repeats inside an extract, a record
re-sent in a later extract, a late arrival, nulls, and extracts landing out of
month order.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import sas_date
from starmart.plans import extracts
from starmart.session import scratch_path
from starmart.streaming import arrivals as streams


def _rows():
    base = {f.name: None for f in schemas.ARRIVALS.fields}

    def row(cicid, port, arr, dep, extract, addr="AA", matflag=None):
        values = dict(base, cicid=cicid, i94port=port, arrdate=arr, depdate=dep, i94addr=addr,
                      matflag=matflag, source_file=extract, i94yr=2016.0, i94mon=1.0, count=1.0)
        return tuple(values[f.name] for f in schemas.ARRIVALS.fields)

    return [
        row(1, "P1", 20454.0, None, "arrivals_2016_01.sas7bdat"),
        row(1, "P1", 20454.0, None, "arrivals_2016_01.sas7bdat"),
        row(2, "P1", 20455.0, 20460.0, "arrivals_2016_01.sas7bdat", matflag="M"),
        row(3, None, 20456.0, float("nan"), "arrivals_2016_01.sas7bdat", addr=None),
        row(1, "P1", 20454.0, 20470.0, "arrivals_2016_03.sas7bdat", matflag="M"),
        row(4, "P2", 20455.0, None, "arrivals_2016_03.sas7bdat"),
        row(5, "P2", 20490.0, None, "arrivals_2016_02.sas7bdat"),
        row(5, "P2", 20490.0, None, "arrivals_2016_02.sas7bdat"),
    ]


def _run_twice(spark, job):
    rows = spark.createDataFrame(_rows(), schemas.ARRIVALS)
    landing = scratch_path(spark, "test_landing")
    state = scratch_path(spark, "test_stream_state")
    # The March extract lands before February's.
    for name in ["arrivals_2016_01.sas7bdat", "arrivals_2016_03.sas7bdat"]:
        rows.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/{name}")
    job(spark, landing, state)
    rows.where(F.col("source_file") == "arrivals_2016_02.sas7bdat").coalesce(1).write.parquet(
        f"{landing}/arrivals_2016_02.sas7bdat"
    )
    return rows, job(spark, landing, state)


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_records_per_port(spark):
    rows, got = _run_twice(spark, streams.records_per_port)
    expected = rows.select("cicid", "source_file", "i94port").distinct().groupBy("i94port").count()
    assert _bag(got) == _bag(expected)


def test_daily_arrivals_count_late_rows_on_their_day(spark):
    rows, got = _run_twice(spark, streams.daily_arrivals)
    expected = (
        rows.select("cicid", "source_file", sas_date("arrdate").alias("arrival_date")).distinct()
        .groupBy("arrival_date").count()
    )
    assert _bag(got) == _bag(expected)


def test_a_row_from_the_future_closes_no_window(spark):
    """Made-up extracts of six months, one row of which is dated 45 years later."""
    base = {f.name: None for f in schemas.ARRIVALS.fields}
    rows = [(i, f"arrivals_2016_{i // 10 + 1:02d}.sas7bdat", 20454.0 + 30 * (i // 10) + i % 10) for i in range(60)]
    rows.append((99, "arrivals_2016_01.sas7bdat", 36900.0))
    values = [tuple(dict(base, cicid=i, source_file=f, arrdate=d, i94port="P")[c] for c in base) for i, f, d in rows]
    table = spark.createDataFrame(values, schemas.ARRIVALS)
    landing, state = scratch_path(spark, "test_landing"), scratch_path(spark, "test_stream_state")
    for name in sorted({f for _, f, _ in rows}):
        table.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/{name}")
        got = streams.windowed_arrivals(spark, landing, state)
    # The watermark trails the last day (June 8) by 38 days.
    assert got.count() == 41 and got.agg(F.max("window_start")).first()[0].month == 4
    assert [r["cicid"] for r in streams.misdated_arrivals(spark, state).collect()] == [99]


def test_dedup_records_emit_each_record_once(spark):
    rows, got = _run_twice(spark, streams.dedup_records)
    assert _bag(got) == _bag(rows.distinct())


def test_extract_monitor_counts_every_row(spark):
    rows, got = _run_twice(spark, streams.extract_monitor)
    expected = rows.groupBy("source_file").agg(
        F.count(F.lit(1)), F.count_if(F.col("i94port").isNull()), F.count_if(F.col("i94addr").isNull()),
        F.count_if(F.col("depdate").isNull()),
    )
    assert _bag(got) == _bag(expected)


def test_upsert_keeps_latest_extract_despite_order(spark):
    rows, got = _run_twice(spark, streams.upsert_current)
    expected = extracts.latest_versions(rows).select(*streams.CURRENT_COLUMNS)
    assert _bag(got) == _bag(expected)
    assert {r.cicid: r.source_file for r in got.collect()}[1] == "arrivals_2016_03.sas7bdat"
