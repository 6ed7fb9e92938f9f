"""The archive data source over files made for the test: one read, and a stream that is stopped and restarted."""

from __future__ import annotations

import gzip
import json

import pytest

from eventloom.jobs import landing as jobs
from eventloom.sources.archive import range_hours, read_archive
from tests.compare import rows_of


@pytest.fixture
def archive(scratch_dir):
    """Three days of hours, each with its own events, a repeated line and lines that are no events; hour 05 is missing."""
    for n, hour in enumerate(range_hours("2024-02-28", "2024-03-01", "inclusive")):
        event = json.dumps({"id": str(n), "type": "WatchEvent", "actor": {"id": n, "login": "é"}, "repo": {"id": 7, "name": "a/b"}})
        if not hour.endswith("05"):
            with gzip.open(f"{scratch_dir}/{hour}.json.gz", "wt", encoding="utf-8") as file:
                file.write("\n".join([event, "", "[]", "{broken", event]) + "\n" * (n % 2))
    return f"file://{scratch_dir}"


@pytest.mark.parametrize("mode", ["last_hour", "exclusive", "inclusive"])
@pytest.mark.parametrize("start, end", [("2024-02-28", "2024-03-01"), ("2024-03-01", "2024-03-01")])
def test_hours_are_those_of_the_manifest(spark, start, end, mode):
    assert range_hours(start, end, mode) == sorted(r.archive_hour for r in jobs.range_hours(spark, start, end, mode).collect())


def test_one_read(spark, archive):
    found = read_archive(spark, archive, "2024-02-28", "2024-02-29", "inclusive").orderBy("archive_hour").collect()
    hours = [h for h in range_hours("2024-02-28", "2024-02-29", "inclusive") if not h.endswith("05")]
    assert [r.archive_hour for r in found] == [h for h in hours for _ in range(2)]
    assert tuple(found[-1]) == ("2024-02-29-23", "47", "WatchEvent", None, 47, "é", 7, "a/b")


def test_a_restarted_stream_goes_on_with_the_first_unread_hour(spark, archive, scratch_dir):
    for end in ("2024-02-28", "2024-02-28", "2024-03-01"):
        events = read_archive(spark, archive, "2024-02-28", end, "inclusive", stream=True)
        writer = events.writeStream.format("parquet").option("path", f"{scratch_dir}/events").option("checkpointLocation", f"{scratch_dir}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()
    whole = read_archive(spark, archive, "2024-02-28", "2024-03-01", "inclusive")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/events")) == rows_of(whole) and whole.count() == 2 * 69


def test_errors_other_than_missing_hours_are_raised(spark):
    with pytest.raises(Exception, match="unknown url type"):
        read_archive(spark, "nothing://archive.example.test", "2024-02-28", "2024-02-29").collect()
