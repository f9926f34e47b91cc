"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime
import decimal
import math

# DuckDB type names and the Spark type names they correspond to.
DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.10g}")
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_result(con, sql: str):
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def assert_same(df, con, sql: str, check_types: bool = True) -> None:
    """Spark ``df`` and DuckDB ``sql`` give the same column names, types and bag of rows."""
    columns, types, expected = duck_result(con, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    if check_types:
        actual_types = [f.dataType.simpleString() for f in df.schema.fields]
        wanted = [DUCK_TO_SPARK.get(t, t) for t in types]
        assert actual_types == wanted, f"types {actual_types} != {wanted}"
    got = normalise(spark_rows(df))
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
