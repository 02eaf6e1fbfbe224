"""Stores widened by areas: old days, later jobs, stops and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of, sql_rows
from tests.test_repair import LAYERS, content, source, written
from tests.test_stopped_runs import Stopped, stop, stop_after
from tripmart import schema
from tripmart.operators import transforms
from tripmart.plans import areas, jobs, repair
from tripmart.sources import tables
from tripmart.workloads import store as store_jobs
from tripmart.workloads.common import new_store

TRIPS = [("a", 1, 1), ("b", 1, 1), ("c", 2, 2), ("d", 3, 3), ("e", None, 3)]
AREAS = {"a": (7, 7), "b": (7, None), "c": (8, 9), "d": (None, None), "f": (5, 6)}


def with_areas(spark, trips):
    rows = [(key, *pair) for key, pair in AREAS.items()]
    return trips.join(spark.createDataFrame(rows, "trip_id string, pickup_community_area int, dropoff_community_area int"), "trip_id", "left")


def held(spark, store, layer: str) -> dict:
    rows = tables.read_table(spark, store.root, layer).select("trip_id", *schema.AREA_COLUMNS).collect()
    return {r[0]: tuple(r)[1:] for r in rows}


def mart(spark, store) -> list[tuple]:
    rows = tables.read_table(spark, store.root, "area_mart").orderBy("trip_date", "area").collect()
    return [(r.trip_date.day, r.area, r.pickups, r.dropoffs, None if r.revenue_total is None else float(r.revenue_total)) for r in rows]


MART = [
    *[(1, "7", 2, 1, 5.0), (1, "Unknown", 0, 1, None)],
    *[(2, "8", 1, 0, 2.5), (2, "9", 0, 1, None), (3, "Unknown", 1, 1, 2.5)],
]


@pytest.fixture
def loaded(spark):
    store = new_store(spark, "test-areas")
    jobs.first_load(spark, source(spark, *TRIPS), store)
    return store


def test_old_days_are_filled_and_nothing_else_changes(spark, loaded):
    before = {layer: rows_of(tables.read_table(spark, loaded.root, layer)) for layer in LAYERS}
    columns = {layer: tables.read_table(spark, loaded.root, layer).columns for layer in LAYERS}
    trips = with_areas(spark, source(spark, *TRIPS))
    areas.add_areas(spark, trips, loaded)
    assert mart(spark, loaded) == MART
    known = {k: AREAS[k] for k in "abcd"}
    assert held(spark, loaded, "raw") == held(spark, loaded, "staging") == known
    assert tables.read_table(spark, loaded.root, "staging").columns[-2:] == list(schema.AREA_COLUMNS)
    for layer in LAYERS:
        assert_same_rows(rows_of(tables.read_table(spark, loaded.root, layer).select(*columns[layer])), before[layer])
    files = [written(loaded, layer, day) for layer in ("raw", "staging", "area_mart") for day in (1, 2, 3)]
    areas.add_areas(spark, trips, loaded)
    assert [written(loaded, layer, day) for layer in ("raw", "staging", "area_mart") for day in (1, 2, 3)] == files


def test_trips_are_looked_up_by_id_only_where_a_date_differs(spark, loaded, monkeypatch):
    looked_up, fill = [], areas.fill_areas
    monkeypatch.setattr(areas, "fill_areas", lambda *args: looked_up.append((args[3], args[5])) or fill(*args))
    trips = with_areas(spark, source(spark, *TRIPS))
    areas.add_areas(spark, trips, loaded)
    assert looked_up == [] and mart(spark, loaded) == MART
    jobs.merge_into_staging(spark, loaded, transforms.staging_of_source(source(spark, ("f", 2, 2))))
    areas.add_areas(spark, with_areas(spark, source(spark, *TRIPS, ("f", 4, 4))), loaded)
    assert looked_up == [("staging", [dt.date(2024, 1, 2)])]
    assert held(spark, loaded, "staging") == {k: AREAS[k] for k in "abcdf"}


def test_of_rows_that_share_an_id_the_smallest_areas_count(spark, loaded):
    trips = with_areas(spark, source(spark, *TRIPS))
    other = trips.where("trip_id = 'a'").withColumn("pickup_community_area", F.lit(3))
    areas.add_areas(spark, trips.unionByName(other), loaded)
    assert held(spark, loaded, "raw")["a"] == held(spark, loaded, "staging")["a"] == (3, 7)


def test_later_jobs_fill_areas_and_keep_the_mart_current(spark, loaded):
    areas.add_areas(spark, with_areas(spark, source(spark, *TRIPS)), loaded)
    later = with_areas(spark, source(spark, *TRIPS, ("f", 4, 4)))
    jobs.run_day(spark, later, loaded, "2024-01-04")
    assert held(spark, loaded, "staging")["f"] == (5, 6)
    assert mart(spark, loaded) == [*MART, (4, "5", 1, 0, 2.5), (4, "6", 0, 1, None)]
    after = content(spark, loaded)
    jobs.full_refresh(spark, loaded)
    jobs.build_marts(spark, loaded)
    repair.restore_from_lake(spark, later, loaded)
    assert content(spark, loaded) == after and len(mart(spark, loaded)) == len(MART) + 2
    with pytest.raises(Exception, match="pickup_community_area"):
        jobs.run_day(spark, source(spark, *TRIPS), loaded, "2024-01-04")


def test_corrected_trips_keep_their_areas(spark, loaded):
    areas.add_areas(spark, with_areas(spark, source(spark, *TRIPS)), loaded)
    moved = transforms.staging_of_source(source(spark, ("a", 5, 5), ("g", 5, 5)))
    jobs.merge_into_staging(spark, loaded, moved)
    assert held(spark, loaded, "staging") == {**{k: AREAS[k] for k in "abcd"}, "g": (None, None)}


@pytest.mark.parametrize("step, works", [("replace_dates", False), ("_swap", False), ("_swap", True), ("rebuild_marts_for", False), ("_write_area_mart", False)])
def test_stopped_widening_is_finished_by_the_next(spark, loaded, step, works):
    trips = with_areas(spark, source(spark, *TRIPS))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, step, stop_after(getattr(jobs, step)) if works else stop)
        with pytest.raises(Stopped):
            areas.add_areas(spark, trips, loaded)
    areas.add_areas(spark, trips, loaded)
    assert mart(spark, loaded) == MART and held(spark, loaded, "raw") == held(spark, loaded, "staging")


def test_trips_without_an_id_count_as_unknown(spark):
    store, trips = new_store(spark, "test-areas"), source(spark, ("a", 1, 1), (None, 1, 1), (None, 1, 1))
    jobs.load_all(spark, trips, store)
    jobs.full_refresh(spark, store)
    areas.add_areas(spark, with_areas(spark, trips), store)
    assert mart(spark, store) == [(1, "7", 1, 1, 2.5), (1, "Unknown", 2, 2, 5.0)]


def test_source_without_areas_changes_nothing(spark, loaded):
    with pytest.raises(ValueError, match="pickup_community_area"):
        areas.add_areas(spark, source(spark, *TRIPS), loaded)
    assert tables.area_columns(spark, loaded) == ()


def test_areas_of_the_trip_table(spark, small_dir):
    got = store_jobs.add_areas_to_store(spark, small_dir)
    assert got.schema.simpleString() == schema.AREA_MART.simpleString()
    assert_same_rows(rows_of(got), sql_rows(small_dir, store_jobs.ADD_AREAS_TO_STORE_SQL))
