"""The nightly run against a count in plain Python, in one load and in many, stopped and started again."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventloom.functions.dates import event_date
from eventloom.jobs import nightly
from eventloom.plans import reports
from eventloom.sources import landing
from eventloom.sources.tables import read_table
from tests.compare import rows_of


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _parsed(line: str):
    try:
        value = json.loads(line.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) and value.get("id") is not None else None


def expected_new_events(spark, folder) -> dict[str, tuple]:
    """Per new event id, its creation time and file: the first copy among the files to trust."""
    trusted = {}
    for f in read_table(spark, folder, "landed_files").collect():
        if f.n_bytes > 0:
            key = (f.archive_hour, f.shard)
            trusted[key] = max(trusted.get(key, (f.landed_at, f.file_name)), (f.landed_at, f.file_name))
    landed = {name: at for at, name in trusted.values()}
    known = {r.id for r in read_table(spark, folder, "activity_events", ["id"]).collect()}
    first = {}
    for r in read_table(spark, folder, "landed_lines").collect():
        event = _parsed(r.line) if r.file_name in landed else None
        if event and str(event["id"]) not in known:
            place = (landed[r.file_name], r.file_name, r.line_no)
            old = first.get(str(event["id"]))
            if old is None or place < old[0]:
                first[str(event["id"])] = (place, event.get("created_at"))
    return {i: (created, place[1]) for i, (place, created) in first.items()}


def test_nightly_update(spark, folder, scratch_dir):
    got = rows_of(nightly.nightly_update(spark, folder, out=scratch_dir))
    new = expected_new_events(spark, folder)
    created = spark.createDataFrame([(None if c is None else str(c),) for c, _ in new.values()], "created_at string")
    dates = Counter(r[0] for r in created.select(event_date("created_at")).collect())
    assert {r[0]: r[1] for r in got} == dates and new

    store = nightly.stored_events(spark, scratch_dir, read_table(spark, folder, "activity_events").schema)
    added = {r.id: r.source_file for r in store.where("load > 0").collect()}
    assert added == {i: file for i, (_, file) in new.items()}
    assert store.count() == store.select("id").distinct().count()
    for place, report in ((2, reports.repo_daily_report), (3, reports.user_daily_report)):
        per_day = Counter(r.date for r in report(store).collect())
        assert {r[0]: r[place] for r in got} == {d: per_day[d] for d in dates}

    assert nightly.nightly_update(spark, folder, out=scratch_dir).count() == 0


def test_stopped_run_and_small_loads_end_alike(spark, odd, scratch_dir, monkeypatch):
    whole = rows_of(nightly.nightly_update(spark, odd, out=f"{scratch_dir}/whole"))
    n_files = spark.read.parquet(f"{scratch_dir}/whole/planned").count()
    each = -(-n_files // 3)
    pieces = f"{scratch_dir}/pieces"
    report_days, calls = nightly.write_report_days, []

    def stops_in_second_load(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        report_days(*args)

    monkeypatch.setattr(nightly, "write_report_days", stops_in_second_load)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_update(spark, odd, out=pieces, files_per_load=each)
    before = {r.date: r.new_events for r in spark.read.parquet(f"{pieces}/finished/load=1").collect()}
    rest = rows_of(nightly.nightly_update(spark, odd, out=pieces, files_per_load=each))
    total = Counter(before)
    total.update({r[0]: r[1] for r in rest})
    assert total == {r[0]: r[1] for r in whole}
    schema = read_table(spark, odd, "activity_events").schema
    stores = [nightly.stored_events(spark, f"{scratch_dir}/{o}", schema).select("id", "source_file", "date") for o in ("whole", "pieces")]
    assert rows_of(stores[0]) == rows_of(stores[1])
    for name in nightly.DAILY_REPORTS:
        assert rows_of(nightly.stored_report(spark, f"{scratch_dir}/whole", name)) == rows_of(nightly.stored_report(spark, pieces, name))


def test_lines_without_event_are_set_aside(spark, odd, scratch_dir):
    nightly.nightly_update(spark, odd, out=scratch_dir)
    aside = spark.read.parquet(f"{scratch_dir}/quarantine").select("file_name", "line_no", "reason")
    lines = read_table(spark, odd, "landed_lines").join(spark.read.parquet(f"{scratch_dir}/planned"), "file_name", "left_semi")
    want = landing.quarantine_invalid_lines(lines).select("file_name", "line_no", "reason")
    assert rows_of(aside.where(F.col("reason") != nightly.NO_ID)) == rows_of(want)
