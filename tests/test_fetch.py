"""Archive download with a stand-in transport: files land, every URL is logged."""

from __future__ import annotations

import gzip
import io
import os

import pytest

from eventloom.sources import manifest
from eventloom.sources.fetch import fetch_archive, land_archive, landed_file_name


def fake_transport(url, timeout):
    # Made-up archive for the test: even hours exist, hour 03 times out, others are missing.
    hour = int(url[-10:-8])
    if hour == 3:
        raise TimeoutError("made-up timeout")
    if hour % 2 == 0:
        return 200, gzip.compress(f'{{"id":"{hour}"}}\n'.encode())
    return 404, b""


def test_fetch_archive_lands_files_and_logs_each_url(spark, scratch_dir):
    reqs = spark.createDataFrame(
        [(1, "2024-03-01", "2024-03-01", "inclusive"), (2, "2024-03-01", "2024-03-01", "inclusive")],
        "request_id BIGINT, start_date STRING, end_date STRING, end_mode STRING",
    )
    hours = manifest.hourly_manifest(reqs, "https://archive.example.test")
    log = fetch_archive(hours, f"{scratch_dir}/landing", "2024-03-02-00-00-00", transport=fake_transport, parallelism=4)
    rows = {r.archive_hour: r for r in log.collect()}
    assert len(rows) == 24
    for h in range(24):
        r = rows[f"2024-03-01-{h:02d}"]
        if h == 3:
            assert r.status == "timeout" and r.file_name is None
        elif h % 2 == 0:
            assert r.status == "ok"
            assert r.file_name == landed_file_name(f"2024-03-01-{h:02d}", "2024-03-02-00-00-00")
            path = f"{scratch_dir}/landing/{r.file_name}"
            assert os.path.getsize(path) == r.n_bytes
            assert gzip.decompress(open(path, "rb").read()) == f'{{"id":"{h}"}}\n'.encode()
        else:
            assert r.status == "http_404" and r.file_name is None


def test_landing_log_of_an_archive(spark, scratch_dir):
    """The archive is made up: files of 0 to 2 lines in two gzip members, a missing hour and one that does not answer."""
    texts = {"00": b"{}\n\n", "01": b"", "02": b"one\ntwo", "05": b"x\n" * 700_000}
    for hour, text in texts.items():
        with open(f"{scratch_dir}/{hour}.json.gz", "wb") as file:
            file.write(gzip.compress(text[:3]) + gzip.compress(text[3:]))
    url = f"file://{scratch_dir}/%s.json.gz"
    hours = spark.createDataFrame([(h, url % h) for h in ("00", "01", "02", "03", "05", "00")], "archive_hour string, url string")
    other = f"{scratch_dir}/landing/00_other.json.gz"
    os.makedirs(os.path.dirname(other))
    open(other, "w").close()
    for _ in range(2):
        log = {r.archive_hour: tuple(r)[2:] for r in land_archive(hours, f"file://{scratch_dir}/landing", "run").collect()}
        landed = {h: ("landed", f"{h}_run.json.gz", n) for h, n in (("00", 2), ("01", 0), ("02", 2), ("05", 700_000))}
        assert log == {**landed, "03": ("missing", None, None)}
    assert sorted(os.listdir(f"{scratch_dir}/landing")) == sorted(["00_other.json.gz", *(f"{h}_run.json.gz" for h in texts)])
    for hour in texts:
        with open(f"{scratch_dir}/{hour}.json.gz", "rb") as a, open(f"{scratch_dir}/landing/{hour}_run.json.gz", "rb") as b:
            assert a.read() == b.read()


def test_only_timeouts_and_other_answers_are_passed_over(spark, scratch_dir):
    def opener(url, timeout):
        if url == "slow":
            raise TimeoutError("made-up timeout")
        if url == "broken":
            raise ConnectionResetError("made-up failure")
        return io.BytesIO(gzip.compress(b"x\n"))

    hours = spark.createDataFrame([("1", "slow"), ("2", "fine")], "archive_hour string, url string")
    log = land_archive(hours, f"file://{scratch_dir}/landing", "run", opener=opener).orderBy("archive_hour").collect()
    assert [(r.status, r.n_lines) for r in log] == [("timeout", None), ("landed", 1)]
    with pytest.raises(Exception, match="made-up failure"):
        land_archive(hours.selectExpr("archive_hour", "'broken' AS url"), f"file://{scratch_dir}/landing", "run", opener=opener).collect()


def test_pipeline_over_a_file_archive(spark, sf001, scratch_dir):
    """Stage a made-up archive of hourly files from the stored landed lines, leave one hour
    out, and run the whole pipeline over file:// URLs."""
    from eventloom.jobs.pipeline import run_archive_pipeline
    from eventloom.plans import reports
    from eventloom.sources import landing
    from eventloom.sources.tables import read_table
    from tests.compare import rows_of

    archive = f"{scratch_dir}/archive"
    os.makedirs(archive)
    lines = landing.object_lines(read_table(spark, sf001, "landed_lines"))
    files = read_table(spark, sf001, "landed_files")
    chosen = landing.latest_fetch_per_hour(files).where("archive_hour LIKE '2024-03-15-%' AND file_name IS NOT NULL")
    picked = lines.join(chosen.select("file_name", "archive_hour"), "file_name").where("archive_hour <> '2024-03-15-07'")
    by_hour = {}
    for r in picked.select("archive_hour", "line_no", "line").collect():
        by_hour.setdefault(r.archive_hour, []).append((r.line_no, r.line))
    for hour, rows in by_hour.items():
        with gzip.open(f"{archive}/{hour}.json.gz", "wt", encoding="utf-8") as f:
            f.writelines(line + "\n" for _, line in sorted(rows))

    written, log = run_archive_pipeline(
        spark, "2024-03-15", "2024-03-16", f"file://{archive}", f"{scratch_dir}/work", "2024-03-17-00-00-00",
        end_mode="exclusive", parallelism=4,
    )
    status = {r.archive_hour: r.status for r in log.collect()}
    assert len(status) == 24 and status["2024-03-15-07"] == "http_404"
    assert all(s == "ok" for h, s in status.items() if h in by_hour)
    events = landing.as_nested_events(landing.parse_flat_events(picked.select("file_name", "line_no", "line")))
    want = {"repo_aggregates": reports.repo_daily_report(events), "user_aggregates": reports.user_daily_report(events)}
    for r in written.collect():
        back = spark.read.schema(want[r.report].schema).csv(r.path)
        assert rows_of(back) == rows_of(want[r.report])
        assert r.n_rows == want[r.report].count()
