"""Row order of the sorted outputs, which the bag comparisons with reference SQL do not check."""

from __future__ import annotations

from starmart import jobs


def _desc_nulls_last(values):
    present = [v for v in values if v is not None]
    nulls = values[len(present):]
    return present == sorted(present, reverse=True) and all(v is None for v in nulls)


def test_port_cities_largest_first_nulls_last(spark, sf001):
    arrivals = [r.arrivals for r in jobs.arrivals_by_port_city(spark, sf001).collect()]
    assert None in arrivals and _desc_nulls_last(arrivals)


def test_flagship_order(spark, sf001):
    rows = [(r.arrivals, r.foreign_born) for r in jobs.arrivals_vs_foreign_born(spark, sf001).collect()]
    assert _desc_nulls_last([a for a, _ in rows])
    for (a1, f1), (a2, f2) in zip(rows, rows[1:]):
        if a1 == a2 and f1 is not None and f2 is not None:
            assert f1 >= f2


def test_top_cities_order_and_tie_break(spark, sf001):
    rows = [(r.foreign_born, r.city) for r in jobs.top_foreign_born_cities(spark, sf001).collect()]
    assert len(rows) == 20
    keys = [(-(f if f is not None else float("-inf")), c) for f, c in rows]
    assert keys == sorted(keys)


def test_readings_after_cutoff_in_date_order(spark, sf001):
    dates = [r.date for r in jobs.us_temperatures_after_date(spark, sf001).collect()]
    assert dates == sorted(dates)
    ascending = [r.date for r in jobs.sort_ascending(spark, sf001).collect()]
    assert ascending == sorted(ascending, key=lambda d: (d is not None, d))


def test_states_by_arrivals_descending(spark, sf001):
    counts = [r.arrivals for r in jobs.arrivals_by_state_code(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
