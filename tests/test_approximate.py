"""Approximate answers checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import pytest

from starmart import jobs
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_admissions_within_five_percent(spark, scale):
    sf001 = data_dir(scale)
    got = {r.i94port: r.admissions for r in jobs.approx_distinct_admissions(spark, sf001).collect()}
    exact = {
        r.i94port: r.n
        for r in jobs.source(spark, sf001, "arrivals")
        .groupBy("i94port")
        .agg(F.count_distinct("admnum").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for port, n in exact.items():
        assert abs(got[port] - n) <= 0.05 * n, (port, got[port], n)


@pytest.mark.parametrize("scale", SCALES)
def test_stay_percentiles_within_one_percent_of_rank(spark, scale):
    sf001 = data_dir(scale)
    got = {r.visa: r for r in jobs.approx_stay_percentiles(spark, sf001).collect()}
    from starmart.plans.arrivals import stays

    per_visa: dict = {}
    for r in stays(jobs.fact(spark, sf001)).collect():
        per_visa.setdefault(r.visa, []).append(r.stay)
    assert got.keys() == per_visa.keys()
    for visa, values in per_visa.items():
        values.sort()
        n = len(values)
        assert got[visa].stays == n
        for p, value in [(0.5, got[visa].median_days), (0.9, got[visa].p90_days)]:
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (visa, p, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (visa, p)


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_ports_share_bounds(spark, scale):
    sf001 = data_dir(scale)
    got = {r.i94port: r.rows for r in jobs.approx_busiest_ports(spark, sf001).collect()}
    rows = jobs.source(spark, sf001, "arrivals").where(F.col("i94port").isNotNull())
    total = rows.count()
    exact = {r.i94port: r["count"] for r in rows.groupBy("i94port").count().collect()}
    for port, n in exact.items():
        if n >= 0.01 * total:
            assert port in got
        if n < 0.009 * total:
            assert port not in got
    for port, n in got.items():
        assert abs(n - exact[port]) <= 0.001 * total
