"""Withdrawing extracts against tables built without them."""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.plans import withdraw
from starmart.plans.refresh import REFRESHED
from starmart.session import scratch_path
from tests.compare import assert_same
from tests.conftest import data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(withdraw.withdraw_each_extract(spark, root), duck_views(root), withdraw.WITHDRAW_EACH_EXTRACT_SQL)


def test_what_remains_equals_tables_built_without_the_extracts(spark):
    records = withdraw.all_records(spark, data_dir("odd"))
    warehouse = scratch_path(spark, "test_withdraw")
    withdraw.store_tables(records, warehouse)
    names = sorted(r[0] for r in records.select("source_file").distinct().collect())
    gone = [names[0], names[-1]]
    for name in [*gone, gone[0]]:  # the first one twice
        withdraw.withdraw_extract(spark, records, warehouse, name)
    rest = records.where(~records["source_file"].isin(gone))
    for table, build in REFRESHED.items():
        id_column = schemas.WAREHOUSE[table].id_column
        left = withdraw.remaining_rows(spark, warehouse, table).drop(id_column)
        expected = build(rest).drop(id_column).select(*left.columns)
        assert left.count() == expected.count() < withdraw.read_table(spark, warehouse, table).count()
        assert left.exceptAll(expected).count() == 0
