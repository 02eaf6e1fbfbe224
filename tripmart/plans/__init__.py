"""Whole jobs over a store: ingest, export, staging refresh, marts, daily
runs, backfills and request replays. Each step is a Spark write; only lists
of dates and check counts return to the Python driver."""
