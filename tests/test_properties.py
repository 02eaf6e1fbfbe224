"""Property checks: the merge against a brute-force model, and runs against a backfill."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from tests.test_upsert import frame, triples
from tripmart.operators import upsert
from tripmart.plans import jobs
from tripmart.sources import tables
from tripmart.workloads.common import new_store, trips

KEYS = st.sampled_from(["a", "b", "c", None])
ROW = st.tuples(KEYS, st.integers(1, 3), st.integers(0, 50))


def model_merge(target, batch):
    """MERGE by hand: the rules the operator must follow, one row at a time."""
    batch_keys = [k for k, _, _ in batch if k is not None]
    for k in set(batch_keys):
        if batch_keys.count(k) > 1 and any(t[0] == k for t in target):
            return None
    out = [t for t in target if t[0] is None or t[0] not in batch_keys]
    for row in batch:
        matches = sum(1 for t in target if row[0] is not None and t[0] == row[0])
        out.extend([row] * max(matches, 1))
    return sorted(out, key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(ROW, max_size=5), batch=st.lists(ROW, max_size=4))
def test_merge_follows_the_model(spark, target, batch):
    want = model_merge(target, batch)
    if want is None:
        try:
            upsert.upsert(frame(spark, target), frame(spark, batch))
        except upsert.AmbiguousMergeError:
            return
        raise AssertionError("an ambiguous merge must fail")
    assert triples(upsert.upsert(frame(spark, target), frame(spark, batch))) == want


def test_daily_runs_equal_one_backfill(spark, small_dir):
    source = trips(spark, small_dir)
    days = [dt.date(2023, 11, 1) + dt.timedelta(days=i) for i in range(5)]
    daily, once = new_store(spark, "prop-daily"), new_store(spark, "prop-backfill")
    for day in days:
        jobs.run_day(spark, source, daily, day)
    jobs.backfill(spark, source, once, days).collect()
    for layer in ("raw", "staging", "daily_mart", "payment_mart"):
        a = sorted(map(tuple, tables.read_table(spark, daily.root, layer).collect()), key=str)
        b = sorted(map(tuple, tables.read_table(spark, once.root, layer).collect()), key=str)
        assert a == b, layer
