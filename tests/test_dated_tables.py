"""Tables by date: replaced dates, retention, readers meanwhile and interrupted changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from transitscore.plans import realtime as rt

DAY = dt.date(2027, 1, 4)


def _windows(spark, *ends: str):
    """Route windows of two minutes that end at these times."""
    rows = [("R", e - dt.timedelta(minutes=2), e, 1.0, 0.0, 1, 1, 1) for e in map(dt.datetime.fromisoformat, ends)]
    return spark.createDataFrame(rows, rt.ROUTE_WINDOW_SCHEMA)


def _table(spark):
    rt.use_utc(spark)
    return rt.window_tables(spark, tempfile.mkdtemp(prefix="dated-"))[rt.ROUTE_TABLE]


def _ends(df) -> list[str]:
    return sorted(r.window_end.isoformat(" ", "minutes") for r in df.collect())


def test_only_the_dates_given_are_replaced(spark):
    table = _table(spark)
    assert _ends(table.read()) == []
    table.replace(_windows(spark, "2027-01-04 10:00", "2027-01-05 00:00", "2027-01-05 09:00"))
    assert {d.day: s.rows for d, s in table.dates().items()} == {4: 2, 5: 1}
    table.replace(_windows(spark, "2027-01-05 11:00"))
    assert _ends(table.read()) == ["2027-01-04 10:00", "2027-01-05 00:00", "2027-01-05 11:00"]
    table.replace(_windows(spark), [DAY])
    assert _ends(table.read()) == ["2027-01-05 11:00"]
    with pytest.raises(ValueError):
        table.replace(_windows(spark, "2027-01-06 11:00"), [DAY])


def test_backfill_of_one_day_keeps_the_others(spark, sf0001):
    models = rt.RealtimeModels.from_folder(spark, sf0001)
    tables = rt.window_tables(spark, tempfile.mkdtemp(prefix="dated-"))
    other = _windows(spark, "2027-01-03 10:00")
    tables[rt.ROUTE_TABLE].replace(other)
    rt.rebuild_windows(models, tables, [DAY])
    got = sorted(map(tuple, tables[rt.ROUTE_TABLE].read().collect()))
    assert got == sorted(map(tuple, models.route_windows.union(other).collect()))


def test_retention_in_front_of_readers(spark):
    table = _table(spark)
    ends = ["2027-01-02 10:00", "2027-01-03 23:58", "2027-01-04 00:00", "2027-01-04 09:00", "2027-01-04 09:02", "2027-01-06 01:00"]
    table.replace(_windows(spark, *ends))
    kept = {d: s for d, s in table.dates().items() if d.day == 6}
    reader = table.read()
    now = dt.datetime(2027, 1, 5, 9, tzinfo=dt.timezone.utc)
    assert rt.expire_windows(table, now) == (3, 3)
    assert _ends(reader) == ends  # a reader that began before goes on with the old table
    assert _ends(table.read()) == ends[3:]
    assert {d: s for d, s in table.dates().items() if d.day == 6} == kept  # its folder wasn't written again
    assert rt.expire_windows(table, now) == (0, 3)
    table.remove_replaced()
    assert _ends(table.read()) == ends[3:]
    folders = {name for _, names, _ in os.walk(table.path) for name in names if name.startswith("_date=")}
    assert folders == {"_date=2027-01-04", "_date=2027-01-06"}
