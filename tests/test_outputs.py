"""Writing jobs: what they write, read back, against direct computations."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from eventloom.jobs import landing as landing_jobs
from eventloom.jobs import outputs as jobs
from eventloom.plans import reports as plans
from eventloom.sources import manifest
from eventloom.sources.tables import read_table
from tests.compare import assert_same, rows_of, sql_rows
from tests.test_landing import python_kind, raw_lines


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reports_as_json(spark, folder, scratch_dir):
    got = jobs.reports_as_json(spark, folder, out=scratch_dir)
    assert_same(got, folder, plans.USER_DAILY_REPORT_SQL)
    first = next(open(f) for f in glob.glob(f"{scratch_dir}/user_aggregates.json/part-*")).readline()
    if first:
        assert set(json.loads(first)) <= {"id", "login", "date", "fork_count", "issue_count", "star_count"}


def test_report_csv_with_header(spark, folder, scratch_dir):
    got = jobs.report_csv_with_header(spark, folder, out=scratch_dir)
    assert_same(got, folder, plans.REPO_DAILY_REPORT_SQL)
    path = f"{scratch_dir}/repo_aggregates.csv"
    assert os.path.isfile(path)
    assert open(path).readline() == "id,name,date,fork_count,issue_count,star_count,pull_request_count\n"


def test_csv_dialect_round_trip(spark, scratch_dir):
    # Made-up names exercising quoting, spaces, empty text and null.
    rows = [(1, 'a,b'), (2, 'say "hi"'), (3, "  padded  "), (4, ""), (5, None), (6, "two\nlines")]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING")
    path = jobs.write_single_csv(df, f"{scratch_dir}/names.csv")
    text = open(path).read()
    assert '"a,b"' in text and '"say ""hi"""' in text and "3,  padded  \n" in text and '4,""\n' in text and "5,\n" in text
    back = spark.read.schema(df.schema).options(**jobs.CSV_READ).option("header", "true").csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_daily_report_backfill(spark, folder, scratch_dir):
    want_sql = plans.DAILY_REPORT_BACKFILL_SQL
    first = jobs.daily_report_backfill(spark, folder, out=scratch_dir)
    assert_same(first, folder, want_sql)
    again = jobs.daily_report_backfill(spark, folder, out=scratch_dir)
    assert rows_of(again) == rows_of(first)


def test_landing_to_events_table(spark, folder, scratch_dir):
    got = jobs.landing_to_events_table(spark, folder, out=scratch_dir)
    n_objects = sum(1 for _, _, t in raw_lines(folder) if python_kind(t) == "object")
    assert got.count() == n_objects
    stored = read_table(spark, folder, "activity_events")
    assert got.schema.simpleString() == stored.schema.simpleString().replace("timestamp_ntz", "timestamp") or (
        [f.name for f in got.schema] == [f.name for f in stored.schema]
    )
    hours = {os.path.basename(p) for p in glob.glob(f"{scratch_dir}/events/archive_hour=*")}
    assert hours
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert quarantined == sum(1 for _, _, t in raw_lines(folder) if python_kind(t) in ("blank", "malformed"))


def test_compact_jsonl(spark, folder, scratch_dir):
    got = jobs.compact_jsonl(spark, folder, n_files=3, out=scratch_dir)
    want = Counter(t for _, _, t in raw_lines(folder) if python_kind(t) in ("object", "value"))
    assert Counter(r.line for r in got.collect()) == want
    assert 1 <= len(glob.glob(f"{scratch_dir}/lines/*.gz")) <= 3


def test_backfill_counts_late_events_and_chosen_days_again(spark, folder, scratch_dir):
    events = spark.read.parquet(f"{folder}/activity_events.parquet")
    late = F.col("created_at").startswith("2024-03-05T1")
    events.where(~late).write.parquet(f"{scratch_dir}/t/activity_events.parquet")
    jobs.daily_report_backfill(spark, f"{scratch_dir}/t", out=f"{scratch_dir}/out")
    events.where(late).write.mode("append").parquet(f"{scratch_dir}/t/activity_events.parquet")
    got = jobs.daily_report_backfill(spark, f"{scratch_dir}/t", out=f"{scratch_dir}/out", again=[dt.date(2024, 3, 9)])
    assert rows_of(got) == rows_of(jobs.daily_report_backfill(spark, folder, out=f"{scratch_dir}/whole"))
    redone = spark.read.parquet(f"{scratch_dir}/out/days_done").groupBy("date").count().where("count > 1").collect()
    assert {r.date for r in redone} == {dt.date(2024, 3, 5), dt.date(2024, 3, 9)}


def test_second_runs_into_the_same_folder(spark, folder, scratch_dir):
    for job in (jobs.incremental_report_upsert, jobs.report_csv_with_header):
        out = f"{scratch_dir}/{job.__name__}"
        assert rows_of(job(spark, folder, out=out)) == rows_of(job(spark, folder, out=out))


def test_incremental_report_upsert(spark, folder, scratch_dir):
    got = jobs.incremental_report_upsert(spark, folder, out=scratch_dir)
    history = read_table(spark, folder, "activity_events")
    batch = jobs._landed_report_events(spark, folder)
    together = jobs._report_fields(history).unionByName(jobs._report_fields(batch))
    want = plans.user_daily_report(together)
    assert rows_of(got) == rows_of(want)
    twice = jobs.upsert_user_report(got, history.unionByName(history.limit(0)), batch)
    assert rows_of(twice) == rows_of(want)


def test_resume_after_stop(spark, folder, scratch_dir):
    whole = rows_of(jobs.resume_after_stop(spark, folder, out=f"{scratch_dir}/once"))
    out = f"{scratch_dir}/stopped"
    first = [r[0] for r in sql_rows(folder, "SELECT file_name FROM landed_files ORDER BY landed_at, file_name LIMIT 7")]
    for committed, more in ((3, 3), (7, 4)):
        with pytest.raises(jobs.StopRequested):
            jobs.process_in_landing_order(spark, folder, out, stop_after=more)
        assert {r.file_name for r in jobs.committed_files(spark, out).collect()} <= set(first)
        assert jobs.committed_files(spark, out).count() == committed
    for _ in range(2):
        jobs.process_in_landing_order(spark, folder, out)
    assert rows_of(jobs.committed_files(spark, out)) == whole
    n_files = sql_rows(folder, "SELECT COUNT(*) FROM landed_files")[0][0]
    assert len(whole) == n_files
    n_objects = sum(1 for _, _, t in raw_lines(folder) if python_kind(t) == "object")
    assert spark.read.parquet(f"{out}/events").count() == n_objects


def test_a_stop_between_moving_and_recording_a_file(spark, sf001, scratch_dir, monkeypatch):
    whole = rows_of(jobs.resume_after_stop(spark, sf001, out=f"{scratch_dir}/once"))
    out, n = f"{scratch_dir}/stopped", 0

    def fail(counts):
        nonlocal n
        n += counts["n_events"] > 0
        if n == 2:
            raise KeyboardInterrupt
        return json.dumps(counts)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(jobs, "json", SimpleNamespace(dumps=fail))
        jobs.process_in_landing_order(spark, sf001, out)
    moved = spark.read.parquet(f"{out}/events").select("source_file").distinct().count()
    assert moved == 2 and jobs.committed_files(spark, out).where("n_events > 0").count() == 1
    assert rows_of(jobs.resume_after_stop(spark, sf001, out=out)) == whole
    assert spark.read.parquet(f"{out}/events").count() == sum(r[2] for r in map(tuple, jobs.committed_files(spark, out).collect()))


@pytest.mark.parametrize("days", [["2024-03-15", "2024-03-14", "2024-03-15"], ["2024-03-16", "2030-01-01"]])
def test_rerun_replaces_only_the_given_days(spark, folder, scratch_dir, days):
    got = rows_of(jobs.report_days_rerun(spark, folder, days, out=scratch_dir))
    old = jobs._report_fields(read_table(spark, folder, "activity_events"))
    both = old.unionByName(jobs._report_fields(jobs._landed_report_events(spark, folder)))
    want = []
    for name, report in jobs.DAILY_REPORTS.items():
        for events, keep in ((old, lambda d: d not in days), (both, lambda d: d in days)):
            rows = [tuple(r) for r in report(events).collect() if keep(str(r.date))]
            want += [(name, *r) if len(r) == 7 else (name, *r, None) for r in rows]
    assert sorted(map(str, want)) == sorted(map(str, got))
    assert rows_of(jobs.report_days_rerun(spark, folder, days, out=scratch_dir)) == got


def test_a_day_whose_report_becomes_empty(spark, scratch_dir):
    def event(kind, day):
        return (kind, f"2024-03-0{day}T00:00:00Z", (1, "ann"), (2, "a/b"))

    ddl = "type string, created_at string, actor struct<id: long, login: string>, repo struct<id: long, name: string>"
    all_kinds = ("ForkEvent", "IssuesEvent", "WatchEvent", "PullRequestEvent")
    full = spark.createDataFrame([event(k, d) for k in all_kinds for d in (1, 2)], ddl)
    days = spark.sql("SELECT DATE'2024-03-01' AS date UNION ALL SELECT DATE'2024-03-02'")
    jobs.write_report_days(full, days, scratch_dir)
    jobs.write_report_days(full.where("false"), days.where("date = '2024-03-02'"), scratch_dir)
    for name in jobs.DAILY_REPORTS:
        assert [str(r.date) for r in jobs.stored_report(spark, scratch_dir, name).collect()] == ["2024-03-01"]


def test_run_range_requests(spark, folder, scratch_dir):
    got = {r.request_id: r for r in jobs.run_range_requests(spark, folder, out=scratch_dir).collect()}
    checked = {r.request_id: r for r in landing_jobs.range_request_validation(spark, folder).collect()}
    assert set(got) == set(checked)
    for name in ("repo_aggregates", "user_aggregates"):
        folders = {p.name for p in Path(scratch_dir, name).glob("request_id=*")}
        assert folders == {f"request_id={i}" for i, r in checked.items() if r.status == "ok"}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW base AS SELECT * FROM read_parquet('{folder}/activity_events.parquet')")
    con.execute(f"CREATE VIEW range_requests AS SELECT * FROM read_parquet('{folder}/range_requests.parquet')")
    con.execute(f"""CREATE TABLE m AS SELECT request_id, strftime(date, '%Y-%m-%d') || '-' ||
                    lpad(CAST(hour AS VARCHAR), 2, '0') AS archive_hour FROM ({manifest.MANIFEST_HOURS_SQL})""")
    for rid, r in got.items():
        assert r.status == checked[rid].status and r.n_hours == checked[rid].n_hours
        if r.status != "ok":
            assert r.repo_rows is None and r.user_rows is None
            continue
        con.execute(f"""CREATE OR REPLACE VIEW activity_events AS SELECT * FROM base
                        WHERE substr(source_file, 1, 13) IN (SELECT archive_hour FROM m WHERE request_id = {rid})""")
        n_repo = con.execute(f"SELECT COUNT(*) FROM ({plans.REPO_DAILY_REPORT_SQL})").fetchone()[0]
        n_user = con.execute(f"SELECT COUNT(*) FROM ({plans.USER_DAILY_REPORT_SQL})").fetchone()[0]
        assert (r.repo_rows, r.user_rows) == (n_repo, n_user), rid


def test_requests_of_one_range_hold_copies_of_one_report(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    event = "type string, created_at string, actor struct<id: long, login: string>, repo struct<id: long, name: string>, source_file string"
    kinds = ("ForkEvent", "IssuesEvent", "WatchEvent", "PullRequestEvent")
    spark.createDataFrame(
        [(k, f"2024-03-0{d}T05:00:00Z", (1, "ann"), (r, f"a/{r}"), f"2024-03-0{d}-05-s00.json.gz") for k in kinds for d in (1, 2) for r in (7, 8)],
        event,
    ).write.parquet(f"{tables}/activity_events.parquet")

    def run(requests):
        columns = "request_id long, start_date string, end_date string, end_mode string"
        spark.createDataFrame(requests, columns).write.mode("overwrite").parquet(f"{tables}/range_requests.parquet")
        return {r.request_id: (r.repo_rows, r.user_rows) for r in jobs.run_range_requests(spark, tables, out=out).collect()}

    both, first, none = ("2024-03-01", "2024-03-02"), ("2024-03-01", "2024-03-01"), ("2024-04-01", "2024-04-01")
    got = run([(i, *both, "inclusive") for i in (1, 2, 3)] + [(4, *first, "inclusive"), (5, *none, "inclusive"), (6, "soon", "later", None)])
    assert got == {1: (4, 2), 2: (4, 2), 3: (4, 2), 4: (2, 1), 5: (0, 0), 6: (None, None)}
    for name, n in (("repo_aggregates", 4), ("user_aggregates", 2)):
        assert {p.name for p in Path(out, name).glob("request_id=*")} == {f"request_id={i}" for i in range(1, 6)}
        files = [{p.name: p.read_bytes() for p in Path(out, name, f"request_id={i}").iterdir() if p.suffix == ".parquet"} for i in (1, 2, 3)]
        assert files[0] and files[0] == files[1] == files[2]
        report = spark.read.parquet(f"{out}/{name}").groupBy("request_id").count().collect()
        assert {r.request_id: r["count"] for r in report} == {1: n, 2: n, 3: n, 4: n // 2}
    # A later run leaves nothing of an earlier one.
    assert run([(2, *first, "inclusive")]) == {2: (2, 1)}
    assert [r.request_id for r in spark.read.parquet(f"{out}/repo_aggregates").collect()] == [2, 2]


def test_compacted_files_read_back_as_events(spark, folder, scratch_dir):
    from eventloom.sources import landing

    jobs.compact_jsonl(spark, folder, n_files=2, out=scratch_dir)
    back = landing.read_event_files(spark, f"{scratch_dir}/lines").drop("file_name")
    lines = read_table(spark, folder, "landed_lines")
    want = landing.object_lines(lines).select(F.from_json("line", landing.FULL_LINE_DDL).alias("e")).select("e.*")

    def normal(df):
        # Payload text may differ in escaping between the two readers; compare its content.
        return sorted(
            (tuple(r.asDict(recursive=True).get(c) for c in df.columns if c != "payload"),
             json.dumps(json.loads(r.payload), sort_keys=True) if r.payload else None)
            for r in df.where("id IS NOT NULL").collect()
        )

    assert normal(back) == normal(want)
