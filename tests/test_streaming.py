"""Streaming jobs: final tables against batch computations, and batch handlers
checked for replays and for any split of the input into batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventloom.jobs import outputs
from eventloom.plans import reports as plans
from eventloom.schema import REPO_METRICS
from eventloom.sources import landing
from eventloom.sources.tables import read_table
from eventloom.streaming import landing as S
from tests.compare import assert_same, rows_of


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _landed_events(spark, folder):
    return outputs._landed_report_events(spark, folder)


def test_stream_landed_events_and_restart(spark, folder, scratch_dir):
    got = S.stream_landed_events(spark, folder, out=scratch_dir)
    want = outputs.landing_to_events_table(spark, folder, out=f"{scratch_dir}-batch")
    assert rows_of(got) == rows_of(want)
    again = S.stream_landed_events(spark, folder, out=scratch_dir)
    assert rows_of(again) == rows_of(want)


def test_stream_event_dedup(spark, folder, scratch_dir):
    got = S.stream_event_dedup(spark, folder, out=scratch_dir)
    lines = read_table(spark, folder, "landed_lines")
    files = read_table(spark, folder, "landed_files", ["file_name", "landed_at"])
    objects = landing.object_lines(lines).join(files, "file_name", "left")
    ids = objects.select("file_name", "line_no", "landed_at", F.from_json("line", "id STRING")["id"].alias("id"))
    rows = {}
    for r in ids.collect():
        if r.id is None:
            continue
        key = (r.landed_at, r.file_name, r.line_no)
        if r.id not in rows or key < rows[r.id]:
            rows[r.id] = key
    want = sorted((i, k[1], k[2]) for i, k in rows.items())
    assert sorted(tuple(r) for r in got.collect()) == want


def test_stream_user_daily_report(spark, folder, scratch_dir):
    got = S.stream_user_daily_report(spark, folder, out=scratch_dir)
    assert rows_of(got) == rows_of(plans.user_daily_report(_landed_events(spark, folder)))


def test_stream_report_upsert(spark, folder, scratch_dir):
    got = S.stream_report_upsert(spark, folder, out=scratch_dir)
    history = outputs._report_fields(read_table(spark, folder, "activity_events"))
    together = history.unionByName(outputs._report_fields(_landed_events(spark, folder)))
    assert rows_of(got) == rows_of(plans.repo_daily_report(together))


def test_report_merge_is_batch_and_replay_independent(spark, folder, scratch_dir):
    events = _landed_events(spark, folder)
    first = events.where(F.col("line_no") % 2 == 0)
    second = events.where(F.col("line_no") % 2 == 1)
    for batch_id, batch in ((0, first), (0, first), (1, second), (0, first), (1, second)):
        S.merge_report_batch(batch, batch_id, scratch_dir, "repo_aggregates")
    assert rows_of(outputs.stored_report(spark, scratch_dir, "repo_aggregates")) == rows_of(plans.repo_daily_report(events))


def test_report_merge_leaves_other_days_alone(spark, scratch_dir):
    def events(day, *actors):
        rows = [(t, f"{day}T10:00:00Z", (a, "ann"), (9, "a/b")) for a in actors for t in REPO_METRICS.values()]
        return spark.createDataFrame(rows, "type string, created_at string, actor struct<id: long, login: string>, repo struct<id: long, name: string>")

    S.merge_report_batch(events("2024-03-01", 1, 2).union(events("2024-03-02", 1)), 0, scratch_dir, "repo_aggregates")
    # Made up for this test: the first day's entries and report are overwritten with text, so that reading them would fail.
    spoilt = [p for part in ("day", "date") for p in Path(scratch_dir).rglob(f"{part}=2024-03-01/*.parquet")]
    assert len(spoilt) >= 2
    for path in spoilt:
        path.write_text("not a Parquet file")
        (path.parent / f".{path.name}.crc").unlink()
    S.merge_report_batch(events("2024-03-02", 1, 5, 6), 1, scratch_dir, "repo_aggregates")
    assert all(path.read_text() == "not a Parquet file" for path in spoilt)
    stored = outputs.stored_report(spark, scratch_dir, "repo_aggregates").where("date = '2024-03-02'")
    assert [r.star_count for r in stored.collect()] == [3]


def test_stream_bot_burst_alerts(spark, folder, scratch_dir):
    got = S.stream_bot_burst_alerts(spark, folder, threshold=2, out=scratch_dir)
    flat = landing.parse_flat_events(landing.object_lines(read_table(spark, folder, "landed_lines")))
    from eventloom.functions.dates import created_hour

    distinct = flat.where("id IS NOT NULL").select("id", "actor_id", created_hour("created_at").alias("h"))
    per_id = {}
    for r in distinct.collect():
        per_id.setdefault(r.id, (r.actor_id, r.h))
    counts = {}
    for actor, h in per_id.values():
        if actor is not None and h is not None:
            counts[(actor, h)] = counts.get((actor, h), 0) + 1
    want = sorted((a, h, n) for (a, h), n in counts.items() if n >= 2)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_stream_archive_hour_monitor(spark, folder, scratch_dir):
    assert_same(S.stream_archive_hour_monitor(spark, folder, out=scratch_dir), folder, S.ARCHIVE_HOUR_MONITOR_SQL)


def test_stream_hourly_counts_watermark(spark, folder, scratch_dir):
    got = S.stream_hourly_counts_watermark(spark, folder, out=scratch_dir)
    rows = got.collect()
    assert all(r.events > 0 for r in rows)
    assert len({(r.hour_start, r.type) for r in rows}) == len(rows)
