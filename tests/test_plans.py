"""Physical plans: pruning, pushdown, partition pruning, bounded broadcasts, no Python in the hot path."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from starmart import jobs
from starmart.plans import warehouse
from starmart.session import scratch_path
from starmart.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_arrivals_scan_reads_only_used_columns(spark, sf001):
    plan = plan_text(jobs.arrivals_by_month_and_port(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    assert all("visapost" not in line and "occup" not in line for line in read_schemas)


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.dim_temperature(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United States)]" in plan


def test_state_filter_prunes_fact_partitions(spark, sf001):
    root = scratch_path(spark, "plan_fact")
    warehouse.write_warehouse_table(jobs.fact(spark, sf001), root, "fact_arrivals")
    plan = plan_text(read_table(spark, root, "fact_arrivals").where("state_code = 'HX'"))
    assert "PartitionFilters: [isnotnull(state_code" in plan


def test_code_lookups_are_broadcast(spark, sf001):
    plan = plan_text(jobs.decoded_arrivals(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan


def test_no_python_evaluation_in_queries(spark, sf001):
    for name in ["fact_arrivals", "arrivals_vs_foreign_born", "decoded_arrivals", "overstay_candidates",
                 "resent_record_changes", "extract_ingest_report", "quality_gate"]:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_flagship_aggregates_before_joining(spark, sf001):
    plan = plan_text(jobs.arrivals_vs_foreign_born(spark, sf001))
    assert "partial_count" in plan
