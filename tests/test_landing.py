"""Landing-folder jobs: line checks against a plain-Python check, file choice and
request manifests against DuckDB statements, and the whole report run."""

from __future__ import annotations

import json
import os

from collections import Counter

import duckdb
import pytest

from eventloom.jobs import landing as jobs
from eventloom.plans import reports as report_plans
from eventloom.sources import landing, manifest
from tests.compare import assert_same, rows_of, sql_rows

WS = " \t\r\n"


def python_kind(text):
    if text.strip(WS) == "":
        return "blank"
    try:
        value = json.loads(text)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "value"


def raw_lines(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/landed_lines.parquet')"
    ).fetchall()


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_line_kinds_match_python_decoder(spark, folder):
    want = sorted((f, n, python_kind(t) in ("object", "value")) for f, n, t in raw_lines(folder))
    got = sorted(tuple(r) for r in jobs.validate_json_lines(spark, folder).collect())
    assert got == want


def test_line_kinds_on_made_up_lines(spark):
    # Made-up lines covering each rule of the check.
    cases = {
        '{"a": 1}': "object",
        '  {"a": NaN, "a": 2}\t': "object",
        '[1, 2]': "value",
        "null": "value",
        "-Infinity": "value",
        '"café \U0001F600"': "value",
        "": "blank",
        " \t ": "blank",
        "{'a': 1}": "malformed",
        '{"a": 1} junk': "malformed",
        '{"a": ': "malformed",
        "{} {}": "malformed",
    }
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(cases)], "file_name STRING, line_no INT, line STRING")
    got = {r.line: r.kind for r in landing.classify_lines(df).collect()}
    assert got == cases


def test_quarantine_and_summary(spark, folder):
    lines = raw_lines(folder)
    want_q = sorted((f, n, t, python_kind(t)) for f, n, t in lines if python_kind(t) in ("blank", "malformed"))
    got_q = sorted(tuple(r) for r in jobs.quarantine_invalid_lines(spark, folder).collect())
    assert got_q == want_q
    summary = {r.file_name: r for r in jobs.validation_summary_by_file(spark, folder).collect()}
    assert set(summary) == {f for f, _, _ in lines}
    for f, r in summary.items():
        kinds = [python_kind(t) for g, _, t in lines if g == f]
        assert (r.n_lines, r.objects, r.other_values, r.blank, r.malformed) == (
            len(kinds), kinds.count("object"), kinds.count("value"), kinds.count("blank"), kinds.count("malformed"))


def test_strict_validation_raises(spark, folder):
    with pytest.raises(ValueError, match="not valid JSON"):
        jobs.validate_json_lines(spark, folder, strict=True)


def _id(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isdigit():
        return int(v)
    return None


def text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def test_read_landed_events_matches_python(spark, folder):
    want = []
    for f, n, t in raw_lines(folder):
        if python_kind(t) != "object":
            continue
        e = json.loads(t)
        actor = e.get("actor") if isinstance(e.get("actor"), dict) else {}
        repo = e.get("repo") if isinstance(e.get("repo"), dict) else {}
        want.append((f, n, text(e.get("type")), text(e.get("created_at")), _id(actor.get("id")),
                     text(actor.get("login")), _id(repo.get("id")), text(repo.get("name"))))
    got = [tuple(r) for r in jobs.read_landed_events(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_latest_fetch_and_completeness(spark, folder):
    assert_same(jobs.latest_fetch_per_hour(spark, folder), folder, landing.LATEST_FETCH_PER_HOUR_SQL)
    assert_same(jobs.landing_daily_completeness(spark, folder), folder, landing.LANDING_DAILY_COMPLETENESS_SQL)


def test_select_run_files(spark, folder):
    lines = Counter(name.rsplit("_", 1)[1].removesuffix(".json.gz") for name, _, _ in raw_lines(folder))
    run = max(lines, key=lambda r: (lines[r], r))
    got = jobs.select_run_files(spark, folder)
    assert got.count() == lines[run] > 0
    assert_same(got, folder, landing.SELECT_RUN_FILES_SQL_TEMPLATE.format(run_id=run))
    assert jobs.select_run_files(spark, folder, "1999-01-01-00-00-00").count() == 0


def test_requests_and_manifest(spark, folder):
    assert_same(jobs.range_request_validation(spark, folder), folder, manifest.RANGE_REQUEST_VALIDATION_SQL)
    url = "https://archive.example.test/hours"
    assert_same(jobs.hourly_manifest(spark, folder, url), folder, manifest.hourly_manifest_sql(url))
    assert_same(jobs.missing_archive_hours(spark, folder), folder, manifest.MISSING_ARCHIVE_HOURS_SQL)


def test_manifest_modes(spark):
    # Made-up requests, one per end-mode rule, plus invalid ones.
    reqs = spark.createDataFrame(
        [
            (1, "2024-03-01", "2024-03-03", None),
            (2, "2024-03-03", "2024-03-01", "last_hour"),
            (3, " 2024-03-01 ", "2024-03-03", "exclusive"),
            (4, "2024-03-01", "2024-03-01", "inclusive"),
            (5, "2024-03-01", "2024-03-01", "exclusive"),
            (6, "2024-02-30", "2024-03-01", None),
            (7, "2024-03-01", "2024-03-02", "Inclusive"),
            (8, "2024-03-01", None, None),
        ],
        "request_id BIGINT, start_date STRING, end_date STRING, end_mode STRING",
    )
    checked = {r.request_id: (r.status, r.n_hours) for r in manifest.range_request_validation(reqs).collect()}
    assert checked == {1: ("ok", 49), 2: ("ok", 1), 3: ("ok", 48), 4: ("ok", 24), 5: ("ok", 0),
                       6: ("bad_date", None), 7: ("bad_mode", None), 8: ("missing_end", None)}
    hours = manifest.hourly_manifest(reqs, "u").where("request_id = 1").orderBy("date", "hour").collect()
    assert [h.archive_hour for h in hours][-2:] == ["2024-03-02-23", "2024-03-03-23"]
    assert hours[0].url == "u/2024-03-01-00.json.gz"
    unpadded = manifest.hourly_manifest(reqs, "u", pad_hour=False).where("request_id = 1 AND hour = 5").first()
    assert (unpadded.archive_hour, unpadded.url) == ("2024-03-01-05", "u/2024-03-01-5.json.gz")


def test_daily_reports_run(spark, folder, scratch_dir):
    out = jobs.daily_reports_run(spark, folder, end_mode="inclusive", strict=False, run_label="t", out=scratch_dir)
    rows = {r.report: r for r in out.collect()}
    assert set(rows) == {"repo_aggregates", "user_aggregates"}
    events = landing.as_nested_events(jobs.ingest_landed_span(spark, folder))
    want = {
        "repo_aggregates": report_plans.repo_daily_report(events),
        "user_aggregates": report_plans.user_daily_report(events),
    }
    for name, df in want.items():
        assert rows[name].path == f"{scratch_dir}/{name}_t.csv"
        written = spark.read.schema(df.schema).csv(rows[name].path)
        assert rows_of(written) == rows_of(df)
        assert rows[name].n_rows == df.count()
    with pytest.raises(ValueError):
        jobs.daily_reports_run(spark, folder, end_mode="inclusive", run_label="strict", out=scratch_dir)
    assert not any(p.startswith("repo_aggregates_strict") for p in os.listdir(scratch_dir))


def test_union_shards(spark, folder):
    got = jobs.union_shards(spark, folder)
    n_hist = sql_rows(folder, "SELECT COUNT(*) FROM activity_events")[0][0]
    n_new = sum(1 for _, _, t in raw_lines(folder) if python_kind(t) == "object")
    assert got.count() == n_hist + n_new
    tags = [r.extra_tags for r in got.where("extra_tags IS NOT NULL").collect()]
    want = 0
    for _, _, t in raw_lines(folder):
        if python_kind(t) == "object":
            extra = json.loads(t).get("extra")
            if isinstance(extra, dict) and isinstance(extra.get("tags"), list):
                want += 1
    assert len(tags) == want
