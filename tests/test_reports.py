"""Marts and reports agree with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tripmart.workloads import reports as w

CASES = [
    ("trips_daily", w.trips_daily, w.TRIPS_DAILY_SQL, False),
    ("payment_type_daily", w.payment_type_daily, w.PAYMENT_TYPE_DAILY_SQL, False),
    ("payment_distribution", w.payment_distribution, w.PAYMENT_DISTRIBUTION_SQL, True),
    ("payment_distribution_range", w.payment_distribution_range, w.PAYMENT_DISTRIBUTION_RANGE_SQL, True),
    ("payment_feed", w.payment_feed, w.PAYMENT_FEED_SQL, False),
    ("available_period", w.available_period, w.AVAILABLE_PERIOD_SQL, False),
    ("daily_trend", w.daily_trend, w.DAILY_TREND_SQL, True),
    ("daily_trend_range", w.daily_trend_range, w.DAILY_TREND_RANGE_SQL, True),
    ("date_range_filter", w.date_range_filter, w.DATE_RANGE_FILTER_SQL, False),
    ("latest_days", w.latest_days, w.LATEST_DAYS_SQL, True),
    ("latest_payment_rows", w.latest_payment_rows, w.LATEST_PAYMENT_ROWS_SQL, True),
    ("top_payment_days", w.top_payment_days, w.TOP_PAYMENT_DAYS_SQL, True),
    ("top_payment_days_range", w.top_payment_days_range, w.TOP_PAYMENT_DAYS_RANGE_SQL, True),
    ("period_summary", w.period_summary, w.PERIOD_SUMMARY_SQL, False),
    ("default_period", w.default_period, w.DEFAULT_PERIOD_SQL, False),
    ("dashboard_trend_tile", w.dashboard_trend_tile, w.DASHBOARD_TREND_TILE_SQL, True),
    ("dashboard_payment_tile", w.dashboard_payment_tile, w.DASHBOARD_PAYMENT_TILE_SQL, True),
    ("mart_reconciliation", w.mart_reconciliation, w.MART_RECONCILIATION_SQL, False),
    ("lookback_filter", w.lookback_filter, w.LOOKBACK_FILTER_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, fn, sql, ordered):
    assert_same_rows(rows_of(fn(spark, mid_dir)), sql_rows(mid_dir, sql), ordered)


@pytest.mark.parametrize("name,fn,sql,ordered", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, fn, sql, ordered):
    assert_same_rows(rows_of(fn(spark, odd_dir)), sql_rows(odd_dir, sql), ordered)
