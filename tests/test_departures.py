"""Streams that follow records until their departure, on rows made up for the test."""

from __future__ import annotations

from datetime import date

from starmart import schemas
from starmart.streaming import departures


def _land(spark, landing, feed, month, *records):
    """One extract; a record is ``(cicid, depdate, dtaddto)``."""
    name = f"arrivals_2016_{month:02d}.sas7bdat"
    rows = [
        {"cicid": cicid, "arrdate": 20454.0, "depdate": left, "dtaddto": until, "source_file": name}
        for cicid, left, until in records
    ]
    full = [tuple(row.get(column) for column in schemas.ARRIVALS.fieldNames()) for row in rows]
    spark.createDataFrame(full, schemas.ARRIVALS).write.parquet(f"{landing}/{feed}/{name}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_alerts_are_raised_once_and_stay(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "arrivals", 1, (1, None, "02102016"), (2, None, "D/S"), (3, None, "02102016"), (4, 20460.0, "01102016"))
    assert _rows(departures.overstay_alerts(spark, landing, state)) == []
    # Record 1 isn't sent again and still becomes overdue; record 3 has left; record 4 turns out not to have.
    _land(spark, landing, "arrivals", 2, (3, 20490.0, "02102016"), (4, None, "01102016"), (4, None, "01102016"))
    february = [(1, date(2016, 2, 10), date(2016, 2, 29)), (4, date(2016, 1, 10), date(2016, 2, 29))]
    assert _rows(departures.overstay_alerts(spark, landing, state)) == february
    _land(spark, landing, "arrivals", 3, (1, 20500.0, "02102016"), (5, None, "03312016"))
    _land(spark, landing, "arrivals", 4, (1, None, "04012016"))
    expected = sorted([*february, (5, date(2016, 3, 31), date(2016, 4, 30))])
    assert _rows(departures.overstay_alerts(spark, landing, state)) == expected
    assert _rows(departures.overstay_alerts(spark, landing, state)) == expected


def test_first_later_departure_counts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "corrections", 5, (1, 20501.0, None), (2, 20502.0, None))
    assert _rows(departures.departure_matches(spark, landing, state)) == []
    _land(spark, landing, "arrivals", 1, (1, None, None), (2, None, None), (3, None, None), (4, 20460.0, None))
    _land(spark, landing, "arrivals", 2, (2, 20503.0, None), (4, None, None))
    arrived = date(2016, 1, 1)
    assert departures.departure_matches(spark, landing, state).orderBy("cicid").collect() == [
        (1, arrived, date(2016, 2, 17), "arrivals_2016_05.sas7bdat"),
        (2, arrived, date(2016, 2, 19), "arrivals_2016_02.sas7bdat"),
        (3, arrived, None, None),
    ]
