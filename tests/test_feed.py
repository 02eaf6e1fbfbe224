"""Feed validation and versioning on hand-made lines (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tripmart import schema
from tripmart.operators import feed as feed_ops

UTC = dt.timezone.utc
T0 = dt.datetime(2023, 12, 1, 6, tzinfo=UTC)
T1 = dt.datetime(2023, 12, 1, 12, tzinfo=UTC)
T2 = dt.datetime(2023, 12, 1, 18, tzinfo=UTC)


def line(key, start="2023-11-30 10:00:00", total="10.00", at=T0, batch="trips_20231201_06_000.csv", **kw):
    fields = {
        "trip_id": key,
        "taxi_id": "cab",
        "trip_start_timestamp": start,
        "trip_end_timestamp": kw.get("end", "2023-11-30 10:15:00"),
        "trip_seconds": kw.get("secs", "900"),
        "trip_miles": kw.get("miles", "1.5"),
        "fare": "8.00",
        "tips": kw.get("tips", "2.00"),
        "tolls": "0.00",
        "extras": "",
        "trip_total": total,
        "payment_type": kw.get("payment", "Cash"),
        "company": kw.get("company", None),
        "received_at": at,
        "batch_name": batch,
    }
    return tuple(fields[c] for c in schema.FEED.names)


def frame(spark, rows):
    return spark.createDataFrame(rows, schema.FEED)


def test_validation_reasons(spark):
    rows = [
        line("ok1"),
        line("ok2", start="2023-11-30T16:00:00Z", total=" 10.005"),
        line("ok3", start="2023-11-30T10:00:00-06:00", end=None, miles="   "),
        line(None),
        line(""),
        line("bad_us", start="11/30/2023 10:00:00 AM"),
        line("bad_sep", total="1,234.50"),
        line("bad_nan", miles="NaN"),
        line("bad_big", total="9" * 30),
        line("bad_secs", secs="12.0"),
        line("bad_start", start=""),
    ]
    v = {r.trip_id: r for r in feed_ops.validate(frame(spark, rows)).collect()}
    assert v["ok1"].reason is None and v["ok1"].trip_total == D("10.000000000")
    assert v["ok2"].reason is None and v["ok2"].trip_total == D("10.005000000")
    assert v["ok3"].reason is None and v["ok3"].trip_miles is None and v["ok3"].trip_end_timestamp is None
    assert v["ok3"].trip_start_timestamp == dt.datetime(2023, 11, 30, 16, 0)
    assert v["ok2"].trip_start_timestamp == dt.datetime(2023, 11, 30, 16, 0)
    assert v[None].reason == "missing trip_id" and v[""].reason == "missing trip_id"
    assert v["bad_us"].reason == "bad trip_start_timestamp"
    assert v["bad_sep"].reason == "bad trip_total"
    assert v["bad_nan"].reason == "bad trip_miles"
    assert v["bad_big"].reason == "bad trip_total"
    assert v["bad_secs"].reason == "bad trip_seconds"
    assert v["bad_start"].reason == "bad trip_start_timestamp"
    summary = feed_ops.quarantine_summary(frame(spark, rows)).first()
    assert (summary.valid_rows, summary.invalid_rows) == (3, 8)


def test_latest_versions(spark):
    rows = [
        line("a", total="10.00", at=T0),
        line("a", total="10.00", at=T0),  # repeated word for word
        line("a", total="12.00", tips="4.00", at=T1, batch="trips_20231201_12_000.csv"),
        line("b", total="5.00", at=T0),
        line("b", total="6.00", at=T1, batch="trips_20231201_12_000.csv"),
        line("b", total="7.00", at=T1, batch="trips_20231201_12_000.csv"),  # disagrees at T1
        line("c", total="1.00", at=T1, batch="trips_20231201_12_000.csv"),
        line("c", total="2.00", at=T1, batch="trips_20231201_12_001.csv"),  # disagrees, no other arrival
        line("d", start="2023-11-30 10:00:00", at=T0),
        line("d", start="2023-12-01 10:00:00", at=T2, batch="trips_20231201_18_000.csv"),  # moved a day
        line("e", at=T0),
        line("e", at=T2, batch="trips_20231201_18_000.csv"),  # re-sent unchanged
        line(None, at=T2),
    ]
    got = {r.trip_id: r for r in feed_ops.latest_versions(frame(spark, rows)).collect()}
    assert sorted(got) == ["a", "b", "d", "e"]
    assert got["a"].trip_total == D("12.000000000") and got["a"].received_at == dt.datetime(2023, 12, 1, 12)
    assert got["b"].trip_total == D("5.000000000")
    assert got["d"].trip_date == dt.date(2023, 12, 1)
    assert got["e"].received_at == dt.datetime(2023, 12, 1, 18)
    assert got["a"].company == "Unknown"


def test_duplicate_lines_per_file(spark):
    rows = [line("a"), line("a"), line("a"), line("b"), line("a", at=T1, batch="trips_20231201_12_000.csv"), line(None), line(None)]
    got = {r.batch_name: (r.distinct_lines, r.repeated_lines) for r in feed_ops.duplicate_lines(frame(spark, rows)).collect()}
    assert got == {"trips_20231201_06_000.csv": (3, 3)}


def test_late_rows(spark):
    rows = [line("late", start="2023-11-20 23:00:00", at=T0), line("ontime", start="2023-11-24 00:00:00", at=T0)]
    got = [(r.trip_id, r.days_late) for r in feed_ops.late_rows(frame(spark, rows), 7).collect()]
    assert got == [("late", 11)]
