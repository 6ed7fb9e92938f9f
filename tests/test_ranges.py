"""Totals over date ranges, against DuckDB and after files arrived one after another."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventloom.jobs import ranges
from eventloom.sources.tables import read_table
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ranges.range_total_reports(spark, folder), folder, ranges.RANGE_TOTALS_SQL)


def test_new_files_are_added_without_reading_the_old_ones(spark, sf001, scratch_dir):
    events = read_table(spark, sf001, "activity_events")
    late = F.col("source_file") > "2024-03-09"
    ranges.store_new_files(events.where(~late), scratch_dir)
    # Rows of a stored file that change afterwards show that it is not read again.
    changed = events.withColumn("type", F.when(late, F.col("type")))
    ranges.store_new_files(changed, scratch_dir)
    ranges.store_new_files(changed, scratch_dir)
    stored = spark.read.schema(ranges.ENTRIES).parquet(f"{scratch_dir}/entries")
    requests = read_table(spark, sf001, "range_requests")
    assert rows_of(ranges.range_totals(requests, stored)) == rows_of(ranges.range_total_reports(spark, sf001))
    assert spark.read.parquet(f"{scratch_dir}/files").count() == events.select("source_file").distinct().count()


def test_a_value_counts_once_however_the_range_cuts_its_days(spark, scratch_dir):
    kinds = ("ForkEvent", "IssuesEvent", "WatchEvent", "PullRequestEvent")
    hours = {1: ("2024-03-01-05", "2024-03-02-23", "2024-03-04-07"), 2: ("2024-03-02-10",), 3: ("2024-03-04-23",), None: ("2024-03-03-00",)}
    rows = [(kind, (actor, "ann"), (7, "a/b"), hour) for kind in kinds for actor, found in hours.items() for hour in found]
    entries = spark.createDataFrame(rows, ranges.ENTRIES)
    asked = [
        ("2024-03-01", "2024-03-02", "last_hour", 1), ("2024-03-01", "2024-03-02", "inclusive", 2), ("2024-03-02", "2024-03-04", "last_hour", 3),
        ("2024-03-04", "2024-03-02", "last_hour", 1), ("2024-03-03", "2024-03-04", "exclusive", 0), ("2024-03-03", "9999-12-31", "exclusive", 2),
        ("2024-03-04", "2024-03-04", "exclusive", None), ("2024-03-05", "2024-03-09", "inclusive", None),
    ]
    requests = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(asked)], "request_id long, start_date string, end_date string, end_mode string")
    totals = ranges.range_totals(requests, entries).where("report = 'repo_aggregates'").collect()
    got = {(str(r.start_day), str(r.end_day), r.mode): (r.fork_count, r.issue_count, r.star_count, r.pull_request_count) for r in totals}
    assert got == {r[:3]: (r[3],) * 4 for r in asked if r[3] is not None}


def test_each_hour_is_stored_in_one_file(spark, sf001, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many tasks as with large tables
    try:
        ranges.store_new_files(read_table(spark, sf001, "activity_events"), scratch_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = [len(list(folder.glob("*.parquet"))) for folder in Path(scratch_dir, "entries").glob("archive_hour=*")]
    assert stored and max(stored) == 1
