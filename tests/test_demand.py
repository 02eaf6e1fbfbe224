"""Demand reports against SQL, and on hand-made rows at their edges."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tripmart.operators import demand
from tripmart.workloads import demand as jobs

COLUMNS = "taxi_id string, trip_start_timestamp timestamp, trip_end_timestamp timestamp, company string, trip_total double"


def at(day: int, hour: float = 0, month: int = 11) -> dt.datetime:
    return dt.datetime(2023, month, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def trips(spark, *rows):
    return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], COLUMNS)


@pytest.mark.parametrize("name", ["company_monthly_share", "hourly_demand_profile", "unusual_days", "vehicle_shifts"])
def test_equals_sql(spark, mid_dir, odd_dir, name):
    for folder in (mid_dir, odd_dir):
        got = rows_of(getattr(jobs, name)(spark, folder))
        assert got
        assert_same_rows(got, sql_rows(folder, getattr(jobs, f"{name.upper()}_SQL")))


def test_spellings_of_one_company(spark):
    names = ["Ab  C", "Ab  C", "ab c", " AB C ", "aB\t　c", "Áb c", "ab-c", None, "", "  ", "unknown"]
    rows = [("v", at(1), None, n, 1.0) for n in names] + [("v", at(1, month=12), None, "ab c", None), ("v", None, None, "ab c", 5.0)]
    got = {(r.month.month, r.company): (r.trips_cnt, r.revenue_total, r.share) for r in demand.company_monthly_share(trips(spark, *rows)).collect()}
    assert got == {(11, "Ab  C"): (5, 5, 5 / 11), (11, "Áb c"): (1, 1, 1 / 11), (11, "ab-c"): (1, 1, 1 / 11), (11, "Unknown"): (4, 4, 4 / 11), (12, "Ab  C"): (1, None, 1.0)}


def test_hours_and_days_without_trips(spark):
    source = trips(spark, ("v", at(1, 5)), ("v", at(1, 5.99)), ("v", at(8, 0)), ("v", at(16, 23)), ("v", None))  # two Wednesdays, a Thursday
    profile = {(r.weekday, r.hour): (r.days, r.trips_cnt, r.avg_trips) for r in demand.hourly_demand_profile(source).collect()}
    assert len(profile) == 7 * 24 and profile[3, 5] == (3, 2, 2 / 3) and profile[3, 0] == (3, 1, 1 / 3) and profile[4, 23] == (3, 1, 1 / 3) and profile[1, 1] == (2, 0, 0)
    usual = {r.trip_date.day: tuple(r)[1:] for r in demand.unusual_days(source).collect()}
    assert len(usual) == 16 and usual[1] == (2, 0.5, 4.0) and usual[8] == (1, 1.0, 1.0) and usual[15] == (0, 1.5, 0.0) and usual[16] == (1, 0.0, None)
    one = demand.unusual_days(trips(spark, ("v", at(1)))).collect()
    assert [tuple(r)[1:] for r in one] == [(1, None, None)]


def test_shifts_end_after_eight_hours(spark):
    rows = [("a", at(1, 7), at(1, 9)), ("a", at(1, 8), at(1, 8.5)), ("a", at(1, 16.99), at(1, 3)), ("a", at(2, 0.99), None), ("a", at(2, 1.5), at(2, 2)), ("a", at(2, 10))]
    rows += [("b", at(1), at(3)), ("b", at(2, 23), at(2, 23.5)), ("b", at(3, 7)), ("", at(1)), (None, at(1)), ("c", None)]
    got = sorted((r.taxi_id, r.shift_start.timestamp(), r.shift_end.timestamp(), r.trips_cnt) for r in demand.vehicle_shifts(trips(spark, *rows)).collect())
    # 16:59 is less than eight hours after 9:00, and 0:59 exactly eight hours later
    want = [("a", at(1, 7), at(1, 16.99), 3), ("a", at(2, 0.99), at(2, 2), 2), ("a", at(2, 10), at(2, 10), 1), ("b", at(1), at(3, 7), 3)]
    assert got == [(v, s.timestamp(), e.timestamp(), n) for v, s, e, n in want]


@pytest.mark.parametrize("report", [demand.company_monthly_share, demand.hourly_demand_profile, demand.unusual_days, demand.vehicle_shifts])
def test_no_trips(spark, report):
    assert report(trips(spark, ("v", None))).count() == 0
