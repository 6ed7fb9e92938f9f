"""Structured Streaming over the landing folder.

Sources are file streams over the stored landing tables (``landed_lines`` and
``landed_files``); each query is checkpointed under its output folder and run
with ``Trigger.AvailableNow`` by the ``stream_*`` functions, which return the
final table after the stream has drained.

Two kinds of sinks are used:

* native stateful operators (streaming aggregation, deduplication, event-time
  windows with a watermark) whose updated rows are appended to a Parquet log,
  the final table being the log reduced by key - a monotone reduction (min,
  max), so a replayed batch or an update emitted twice changes nothing;
* ``foreachBatch`` handlers that write each batch under its ``batch_id``
  (dynamic partition overwrite), so a batch replayed after a failure replaces
  its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventloom.functions.dates import archive_hour_start, created_hour, created_instant, ntz_epoch_micros
from eventloom.jobs.outputs import DYNAMIC, read_written, report_entries, stored_report, write_report_days, written
from eventloom.sources import landing
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder

LINES_SCHEMA = "file_name STRING, line_no INT, line STRING"
FILES_SCHEMA = (
    "file_name STRING, archive_hour STRING, shard INT, run_id STRING, n_bytes BIGINT, landed_at TIMESTAMP_NTZ"
)


def table_stream(spark: SparkSession, tables: str, name: str, schema: str, max_files_per_trigger: int | None = None):
    """A file stream over table ``name`` in folder ``tables``: ``<name>*.parquet``, each a file
    or a folder of part files, and whatever is added to them or beside them later."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables.rstrip('/')}/{name}*.parquet")


def landed_lines_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, with the landing time of their file (a stream-static join
    with the file listing, which grows with the number of files, not with events)."""
    lines = table_stream(spark, tables, "landed_lines", LINES_SCHEMA, max_files_per_trigger)
    files = read_table(spark, tables, "landed_files", ["file_name", "landed_at"])
    return lines.join(files, "file_name", "left")


def landed_files_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The landing listing as a stream of file rows."""
    return table_stream(spark, tables, "landed_files", FILES_SCHEMA)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---- landed lines into the event table -------------------------------------------------


def write_event_batch(batch: DataFrame, batch_id: int, out: str, files: DataFrame) -> None:
    """Parse one batch of landed lines into ``out/events``; invalid lines to ``out/quarantine``.

    Both are partitioned by ``batch_id`` and overwritten partition-wise, so a
    replayed batch replaces its earlier attempt.
    """
    kinds = landing.classify_lines(batch.select("file_name", "line_no", "line")).persist()
    events = landing.parse_full_events(kinds.where(F.col("kind") == landing.OBJECT).drop("kind"), files)
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    events.select("*", tag).write.mode("overwrite").options(**DYNAMIC).partitionBy("batch_id").parquet(
        f"{out}/events"
    )
    bad = kinds.where(F.col("kind").isin(landing.BLANK, landing.MALFORMED))
    bad.select("file_name", "line_no", "line", F.col("kind").alias("reason"), tag).write.mode("overwrite").options(
        **DYNAMIC
    ).partitionBy("batch_id").parquet(f"{out}/quarantine")
    kinds.unpersist()


def stream_landed_events(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Stream landed files into the event table; the table once the stream has drained."""
    out = (out or run_folder(spark, "stream_landed_events")).rstrip("/")
    files = read_table(spark, tables, "landed_files", ["file_name", "landed_at"])
    stream = landed_lines_stream(spark, tables)
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_event_batch(df, bid, out, files))
    _run(writer, f"{out}/_checkpoint")
    schema = landing.parse_full_events(read_table(spark, tables, "landed_lines"), files).schema
    return read_written(spark, f"{out}/events", schema).drop("batch_id")


def _update_log(path: str):
    """A ``foreachBatch`` sink appending each batch's updated rows under its batch id."""

    def sink(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").options(
            **DYNAMIC
        ).partitionBy("batch_id").parquet(path)

    return sink


# ---- deduplication ---------------------------------------------------------------------


def first_copies(events: DataFrame) -> DataFrame:
    """Per non-null event id, its first copy: earliest landed_at, then file_name, then line_no.

    On a stream this is a streaming aggregation whose state holds one row per
    id; each batch emits the ids whose first copy it changed.
    """
    first = F.min(F.struct("landed_at", "file_name", "line_no"))
    return events.where(F.col("id").isNotNull()).groupBy("id").agg(first.alias("first"))


def stream_event_dedup(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each event id once, from its first copy, over the landed-line stream."""
    out = (out or run_folder(spark, "stream_event_dedup")).rstrip("/")
    lines = landed_lines_stream(spark, tables)
    parsed = landing.object_lines(lines).select(
        "file_name", "line_no", "landed_at", F.from_json("line", "id STRING").getField("id").alias("id")
    )
    updates = first_copies(parsed)
    _run(updates.writeStream.outputMode("update").foreachBatch(_update_log(f"{out}/updates")), f"{out}/_checkpoint")
    final = read_written(spark, f"{out}/updates", updates.schema).groupBy("id").agg(F.min("first").alias("first"))
    return final.select("id", F.col("first.file_name").alias("file_name"), F.col("first.line_no").alias("line_no"))


# ---- report tables kept current ----------------------------------------------------------


def _store_entries(events: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store what a report counts of ``events``, each thing once a day, as the part of ``batch_id``; returned as stored."""
    spark, entries = events.sparkSession, report_entries(events)
    path = f"{out}/entries/batch_id={batch_id}"
    entries.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)
    return read_written(spark, path, entries.schema)


def merge_report_batch(batch_events: DataFrame, batch_id: int, out: str, name: str) -> None:
    """Merge one batch of events into the report ``name`` stored by day under ``out``.

    Distinct counts can't be added up, so what is counted is kept: who did what
    to which repository, once per day and batch. The days of the batch are
    counted again from their entries alone; the other days are neither read nor
    written. A replayed batch replaces its own entries, so it changes nothing.
    """
    spark = batch_events.sparkSession
    added = _store_entries(batch_events, batch_id, out)
    days = [r.day for r in added.select("day").distinct().collect()]  # one row per calendar day
    if days:
        stored = read_written(spark, f"{out}/entries", StructType([*added.schema, StructField("batch_id", LongType())]))
        of_days = stored.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        write_report_days(of_days, spark.createDataFrame([(d,) for d in days], "date DATE"), out, [name])


def _keep_report(spark: SparkSession, tables: str, out: str, name: str) -> DataFrame:
    """Merge the landed lines that ``out`` has not seen yet into report ``name``, as a stream; the report afterwards."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = landing.as_nested_events(landing.parse_flat_events(landing.object_lines(batch)))
        merge_report_batch(events, batch_id, out, name)

    lines = table_stream(spark, tables, "landed_lines", LINES_SCHEMA)
    _run(lines.writeStream.foreachBatch(merge), f"{out}/_checkpoint")
    return stored_report(spark, out, name)


def stream_user_daily_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The user daily report over the streamed landed events, updated after each batch."""
    out = (out or run_folder(spark, "stream_user_daily_report")).rstrip("/")
    return _keep_report(spark, tables, out, "user_aggregates")


def stream_report_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The repository daily report built from history, merged with each streamed batch.

    The history is the batch before the first. It is read once; a stream that
    starts again finds its entries and its report.
    """
    out = (out or run_folder(spark, "stream_report_upsert")).rstrip("/")
    if not written(spark, f"{out}/history_done"):
        merge_report_batch(read_table(spark, tables, "activity_events"), -1, out, "repo_aggregates")
        spark.range(1).write.mode("overwrite").parquet(f"{out}/history_done")
    return _keep_report(spark, tables, out, "repo_aggregates")


# ---- windows, watermarks and alerts ---------------------------------------------------------


def hourly_counts(events: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Events per creation hour and type; an hour closes once the watermark passes its end
    plus ``delay``, and rows for closed hours are dropped."""
    return (
        events.where(F.col("event_time").isNotNull() & F.col("type").isNotNull())
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("hour_start"), "type", "events")
    )


def stream_hourly_counts_watermark(
    spark: SparkSession, tables: str, out: str | None = None, delay: str = "2 hours"
) -> DataFrame:
    """Hourly event counts per type from the stream, each hour emitted once when closed."""
    out = (out or run_folder(spark, "stream_hourly_counts")).rstrip("/")
    lines = landed_lines_stream(spark, tables)
    events = landing.object_lines(lines).select(
        F.from_json("line", "type STRING, created_at STRING").alias("e")
    ).select("e.type", created_instant(F.col("e.created_at")).alias("event_time"))
    counts = hourly_counts(events, delay)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/counts")
    _run(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/counts")


def burst_updates(events: DataFrame) -> DataFrame:
    """Distinct events per (actor, creation hour): deduplicated by id, then counted.

    Both steps are stateful streaming operators; the counts of a key only grow,
    so the latest emitted count is the largest.
    """
    distinct = events.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return (
        distinct.where(F.col("actor_id").isNotNull() & F.col("hour_start").isNotNull())
        .groupBy("actor_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def stream_bot_burst_alerts(
    spark: SparkSession, tables: str, threshold: int = 50, out: str | None = None
) -> DataFrame:
    """One alert per actor and hour with at least ``threshold`` distinct events."""
    out = (out or run_folder(spark, "stream_bot_burst_alerts")).rstrip("/")
    lines = landed_lines_stream(spark, tables)
    flat = landing.parse_flat_events(landing.object_lines(lines))
    events = flat.select("id", "actor_id", created_hour("created_at").alias("hour_start"))
    updates = burst_updates(events)

    _run(updates.writeStream.outputMode("update").foreachBatch(_update_log(f"{out}/updates")), f"{out}/_checkpoint")
    final = read_written(spark, f"{out}/updates", updates.schema).groupBy("actor_id", "hour_start").agg(F.max("events").alias("events"))
    return final.where(F.col("events") >= threshold)


def stream_archive_hour_monitor(
    spark: SparkSession, tables: str, out: str | None = None, late_after_minutes: float = 120.0
) -> DataFrame:
    """Per archive hour and shard, when its first usable file landed and whether that was late."""
    out = (out or run_folder(spark, "stream_archive_hour_monitor")).rstrip("/")
    files = landed_files_stream(spark, tables)
    firsts = (
        files.where(F.col("n_bytes") > 0)
        .groupBy("archive_hour", "shard")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )

    _run(firsts.writeStream.outputMode("update").foreachBatch(_update_log(f"{out}/updates")), f"{out}/_checkpoint")
    final = read_written(spark, f"{out}/updates", firsts.schema).groupBy("archive_hour", "shard").agg(
        F.min("first_landed_at").alias("first_landed_at")
    )
    hour_end = F.timestamp_add("HOUR", F.lit(1), archive_hour_start("archive_hour"))
    delay = (ntz_epoch_micros("first_landed_at") - ntz_epoch_micros(hour_end)) / F.lit(60_000_000.0)
    return final.select(
        "archive_hour", "shard", "first_landed_at", delay.alias("delay_minutes"),
        F.when(delay > late_after_minutes, "late").otherwise("on_time").alias("status"),
    )


ARCHIVE_HOUR_MONITOR_SQL = """
SELECT archive_hour, shard, MIN(landed_at) AS first_landed_at,
  epoch_us(MIN(landed_at) - (strptime(archive_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR)) / 60000000.0 AS delay_minutes,
  CASE WHEN epoch_us(MIN(landed_at) - (strptime(archive_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR)) / 60000000.0 > 120
       THEN 'late' ELSE 'on_time' END AS status
FROM landed_files WHERE n_bytes > 0 GROUP BY archive_hour, shard
"""
