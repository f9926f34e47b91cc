"""The command line builds, checks and runs jobs against the shared session."""

from __future__ import annotations

from starmart.__main__ import main
from starmart.session import scratch_path, table_path


def assert_same_rows(left, right):
    assert left.count() == right.count() > 0
    assert left.exceptAll(right).isEmpty()


def test_build_gate_and_run(spark, sf001):
    root = scratch_path(spark, "cli_warehouse")
    assert main(["build", "--source", sf001, "--output", root]) == 0
    assert main(["gate", "--warehouse", root]) == 0
    stored, rebuilt = scratch_path(spark, "cli_stored"), scratch_path(spark, "cli_rebuilt")
    flagship = ["run", "arrivals_vs_foreign_born", "--source", sf001, "--output"]
    assert main([*flagship, stored, "--warehouse", root]) == main([*flagship, rebuilt]) == 0
    assert_same_rows(spark.read.parquet(stored), spark.read.parquet(rebuilt))
    out = scratch_path(spark, "cli_run")
    assert main(["run", "top_foreign_born_cities", "--source", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 20


def test_gate_fails_on_a_missing_table(spark):
    root = scratch_path(spark, "cli_broken")
    spark.createDataFrame([(1, "Air")], "code int, mode string").write.parquet(table_path(root, "code_transport"))
    assert main(["gate", "--warehouse", root]) == 1
