"""Property tests: date conversion against Python date arithmetic, catalog text rendered then parsed.

Codes and labels below are generated for the tests.
"""

from __future__ import annotations

import datetime
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart import schemas
from starmart.functions import sas_date
from starmart.sources import catalog

EPOCH = datetime.date(1960, 1, 1)

day_numbers = st.one_of(
    st.floats(min_value=-200_000, max_value=3_000_000, allow_nan=False),
    st.just(float("nan")),
    st.just(float("inf")),
    st.none(),
)


def expected_date(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    day = math.floor(x)
    if day < -137774 or day > 2936549:
        return None
    return EPOCH + datetime.timedelta(days=day)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_numbers, min_size=1, max_size=40))
def test_sas_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(sas_date("x")).collect()]
    assert got == [expected_date(v) for v in values]


label_text = st.text(
    alphabet=st.sampled_from(list("ABCXYZ abc019,.=;()#-/") + ["'"]), min_size=0, max_size=20
)
code_text = st.text(alphabet=st.sampled_from(list("ABZ0179")), min_size=1, max_size=4)


def render(section: str, pairs: list[tuple[str, str]], crlf: bool) -> str:
    end = "\r" if crlf else ""
    lines = [f"/* header comment; not a section */{end}", f"  value ${section}{end}"]
    for code, label in pairs:
        quoted = "'" + label.replace("'", "''") + "'"
        lines.append(f"\t'{code}'\t=\t{quoted}{end}")
    lines.append(f";{end}")
    lines.append(f"run ;{end}")
    return "\n".join(lines)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(code_text, label_text), min_size=1, max_size=12),
    st.booleans(),
)
def test_rendered_catalog_parses_back(spark, pairs, crlf):
    text = render("demo", pairs, crlf)
    rows = [("gen.sas", i + 1, line) for i, line in enumerate(text.split("\n"))]
    parsed = catalog.parse_label_catalog(spark.createDataFrame(rows, schemas.LABEL_LINES))
    got = [(r.code, r.label) for r in parsed.orderBy("line_no").collect()]
    # Text inside the quotes comes back verbatim, doubled quotes included.
    assert got == [(code, label.replace("'", "''")) for code, label in pairs]
