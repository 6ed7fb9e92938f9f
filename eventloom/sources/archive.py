"""The remote archive's hourly files as a Spark data source: the same hours for a single read and for a stream.

Every hour is a partition that an executor fetches and unpacks, so nothing is
landed and no hour waits for another. A stream's offset is the first hour it
has not read. It goes on from there after a restart, also when the range was
extended meanwhile.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from eventloom.sources import landing
from eventloom.sources.fetch import open_url

HOUR = "%Y-%m-%d-%H"
_BYTES = 4 << 20


def range_hours(start: str, end: str, end_mode: str = "last_hour") -> list[str]:
    """The archive hours of a date range in order; ``last_hour`` is the days before ``end`` and hour 23 of that day."""
    if end_mode not in ("last_hour", "exclusive", "inclusive"):
        raise ValueError(f"unknown end mode {end_mode!r}")
    first, last = (dt.datetime.fromisoformat(d) for d in (start, end))
    days = (last - first).days + (end_mode == "inclusive")
    hours = [first + dt.timedelta(hours=h) for h in range(24 * days)]
    return [h.strftime(HOUR) for h in hours + [last.replace(hour=23)] * (end_mode == "last_hour")]


class ArchiveHours(DataSource):
    """Lines of hourly files. Options: ``base_url``, ``start``, ``end``, ``end_mode`` and ``timeout`` in seconds."""

    @classmethod
    def name(cls) -> str:
        return "archive_hours"

    def schema(self) -> str:
        return "archive_hour STRING, line STRING"

    def reader(self, schema) -> DataSourceReader:
        return _HoursReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _HoursStream(self.options)


class _HoursReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.hours = range_hours(options["start"], options["end"], options.get("end_mode", "last_hour"))
        self.url, self.timeout = options["base_url"].rstrip("/"), float(options.get("timeout", 10))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(hour) for hour in self.hours]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """The lines of an hour, none if the archive lacks it or does not answer in time; other errors are raised."""
        try:
            stream = open_url(f"{self.url}/{partition.value}.json.gz", self.timeout)
            if stream is None:
                return
            with stream:
                packed = stream.read()  # whole before the first line, as a late timeout must leave no rows
        except TimeoutError:
            return
        with gzip.GzipFile(fileobj=io.BytesIO(packed)) as text:
            while lines := text.readlines(_BYTES):
                lines = pa.array([line.removesuffix(b"\n") for line in lines], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([partition.value] * len(lines)), lines], ["archive_hour", "line"])


class _HoursStream(_HoursReader, DataSourceStreamReader):
    def initialOffset(self) -> dict[str, str]:
        return {"next": min(self.hours, default="")}

    def latestOffset(self) -> dict[str, str]:
        if not self.hours:
            return self.initialOffset()
        return {"next": (dt.datetime.strptime(max(self.hours), HOUR) + dt.timedelta(hours=1)).strftime(HOUR)}

    def partitions(self, start: dict[str, str], end: dict[str, str]) -> list[InputPartition]:
        return [InputPartition(hour) for hour in self.hours if start["next"] <= hour < end["next"]]


def read_archive(spark: SparkSession, base_url: str, start: str, end: str, end_mode: str = "last_hour", stream: bool = False) -> DataFrame:
    """The events in the archive's files of a date range, as a table or as a stream.

    Each valid line with a JSON object is an event, repeated ones too; other
    lines are left out.
    """
    spark.dataSource.register(ArchiveHours)
    reader = (spark.readStream if stream else spark.read).format("archive_hours")
    lines = reader.options(base_url=base_url, start=start, end=end, end_mode=end_mode).load()
    placed = lines.select(F.col("archive_hour").alias("file_name"), F.lit(None).cast("int").alias("line_no"), "line")
    events = landing.parse_flat_events(landing.object_lines(placed))
    return events.select(
        F.col("file_name").alias("archive_hour"), "id", "type", "created_at", "actor_id", "actor_login", "repo_id", "repo_name"
    )
