"""A merge that stops at any of its steps and is run again ends as one undisturbed merge."""

from __future__ import annotations

import pytest

from tests.test_upsert import day, frame, new_store, triples
from tripmart.plans import jobs
from tripmart.sources import files, tables

BEFORE = [("a", 1, 10), ("b", 1, 20), ("c", 3, 30)]
BATCH = [("a", 2, 11), ("c", 4, 31), ("d", 2, 40)]
AFTER = [("a", 2, 11), ("b", 1, 20), ("c", 4, 31), ("d", 2, 40)]


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def stop_after(step):
    def run(*args, **kwargs):
        step(*args, **kwargs)
        raise Stopped

    return run


#: Where the first attempt stops: the function that is replaced, and whether it still does its work.
STOPS = {
    "before the swap is noted": (jobs, "_stale_dates", False),
    "before the swap": (jobs, "_swap", False),
    "before emptied dates are cleared": (tables, "clear_partitions", False),
    "after the swap": (jobs, "_swap", True),
    "before the marts": (jobs, "rebuild_marts_for", False),
    "while the marts are written": (jobs, "_overwrite_marts", False),
}


@pytest.mark.parametrize("where", STOPS)
def test_stopped_merge_is_finished_by_the_next(spark, where):
    store = new_store(spark)
    jobs.write_staging(frame(spark, BEFORE), store)
    jobs.build_marts(spark, store)

    def merge():
        touched = jobs.merge_into_staging(spark, store, frame(spark, BATCH))
        jobs.rebuild_marts_for(spark, store, touched)

    module, name, works = STOPS[where]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, name, stop_after(getattr(module, name)) if works else stop)
        with pytest.raises(Stopped):
            merge()
    merge()
    assert triples(tables.read_table(spark, store.root, "staging")) == AFTER
    daily = {r.trip_date: r.trips_cnt for r in tables.read_table(spark, store.root, "daily_mart").collect()}
    assert daily == {day(1): 1, day(2): 2, day(4): 1}


def test_rebuild_after_a_stopped_swap_is_not_undone(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, BEFORE), store)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "clear_partitions", stop)
        with pytest.raises(Stopped):
            jobs.merge_into_staging(spark, store, frame(spark, BATCH))
    jobs.write_staging(frame(spark, BEFORE), store)
    jobs.merge_into_staging(spark, store, frame(spark, [("e", 5, 50)]))
    assert triples(tables.read_table(spark, store.root, "staging")) == [*BEFORE, ("e", 5, 50)]


def test_marts_cut_off_while_written_are_built_anew(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, BEFORE), store)
    jobs.build_marts(spark, store)
    half, _ = jobs.stage(tables.read_table(spark, store.root, "daily_mart").where("trip_date > '2024-01-02'"), store, "half")
    tables.materialize_table(half, store.daily_mart, None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "has_table", lambda spark, path: path != store.daily_mart)
        jobs.rebuild_marts_for(spark, store, [day(3)])
    assert tables.read_table(spark, store.root, "daily_mart").count() == 2


def test_only_changed_dates_are_rewritten(spark):
    store = new_store(spark)
    jobs.write_staging(frame(spark, BEFORE), store)
    assert jobs.merge_into_staging(spark, store, frame(spark, BEFORE)) == set()
    assert jobs.merge_into_staging(spark, store, frame(spark, [("a", 1, 10), ("b", 1, 20), ("c", 3, 31)])) == {day(3)}
    assert triples(tables.read_table(spark, store.root, "staging")) == [("a", 1, 10), ("b", 1, 20), ("c", 3, 31)]


def test_cut_off_note_counts_as_none(spark):
    path = f"{new_store(spark).root}/note"
    assert files.read_note(spark, path) == ""
    files.write_note(spark, path, "text")
    assert files.read_note(spark, path) == "text"
    files.write_note(spark, path, "")
    assert files.read_note(spark, path) == ""
