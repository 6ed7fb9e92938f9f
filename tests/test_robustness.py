"""Graphs with cycles and long chains, tables stored as folders, time zones and default settings."""

from __future__ import annotations

import inspect
import urllib.error

import pytest
from pyspark.sql import functions as F

from eventloom.functions.dates import ntz_epoch_micros
from eventloom.functions.json_lines import json_line_kind
from eventloom.jobs import landing as jobs
from eventloom.operators.components import connected_components
from eventloom.plans import graphs
from eventloom.sources import fetch
from eventloom.streaming import landing as streams
from tests.compare import rows_of


def test_fork_roots_end_on_cycles_and_long_chains(spark):
    chain = [(i + 1, i) for i in range(1000, 1300)]
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (20, 10), *chain], "child long, parent long")
    found = {r.repo_id: (r.root_id, r.depth) for r in graphs.fork_tree_roots(edges).collect()}
    assert found == {20: (10, 1)} | {i: (1000, i - 1000) for i in range(1001, 1301)}


def test_ranks_sum_to_one_with_a_cycle(spark):
    ranks = {r.repo_id: r.rank for r in graphs.fork_rank(spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "child long, parent long")).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks[1] > ranks[2] > ranks[3]


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1500)] + [(7000, 7000), (9001, 9000), (9000, 9001), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1500)} | {9000: 9000, 9001: 9000}


@pytest.mark.parametrize("stream", ["stream_landed_events", "stream_archive_hour_monitor"])
def test_streams_read_tables_stored_as_folders(spark, sf001, scratch_dir, stream):
    for name in ("landed_lines", "landed_files", "activity_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/t/{name}.parquet")
    found, wanted = (getattr(streams, stream)(spark, tables, out=f"{scratch_dir}/{i}") for i, tables in enumerate((f"{scratch_dir}/t", sf001)))
    columns = [c for c in wanted.columns if c != "batch_id"]
    assert rows_of(found.select(*columns)) == rows_of(wanted.select(*columns)) and found.count()


def test_microseconds_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([("2024-03-10 02:30:00.000001",), ("1969-12-31 23:59:59.5",)], "t string")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = [r.m for r in rows.select(ntz_epoch_micros(F.col("t").cast("timestamp_ntz")).alias("m")).collect()]
            assert found == [1710037800000001, -500000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_integers_are_valid_json(spark):
    """The lines are made up."""
    rows = spark.createDataFrame([('{"a": ' + "7" * 5000 + "}",), ("7" * 5000 + "x",)], "line string")
    assert [r.k for r in rows.select(json_line_kind("line").alias("k")).collect()] == ["object", "malformed"]


def test_runs_are_strict_and_end_with_the_last_hour_by_default():
    for job in (jobs.ingest_range, jobs.daily_reports_run):
        given = inspect.signature(job).parameters
        assert (given["end_mode"].default, given["strict"].default) == ("last_hour", True)


def test_downloads_spread_over_tasks_and_tell_timeouts_apart(spark, monkeypatch):
    hours = spark.createDataFrame([(1, f"2024-03-01-{h:02d}", f"file:///nowhere/{h}") for h in range(24)], "request_id long, archive_hour string, url string")
    assert fetch.fetch_archive(hours, "file:///tmp/unused", "r").rdd.getNumPartitions() > 8

    def late(*_, **__):
        raise urllib.error.URLError(TimeoutError("made-up timeout"))

    monkeypatch.setattr("urllib.request.urlopen", late)
    with pytest.raises(TimeoutError):
        fetch.http_get("https://archive.example.test/x", 1)
