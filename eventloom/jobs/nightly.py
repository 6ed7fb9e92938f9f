"""The scheduled run: newly landed hours into the stored events, and the reports of the days they touch.

Under its output folder a run keeps

* ``events``: every event once, by ``load`` and ``date``; load 0 is the history,
* ``quarantine``: lines that hold no event with an id, by ``load``,
* ``repo_aggregates`` and ``user_aggregates``: the daily reports, by date,
* ``planned`` and ``finished``: the files of each load, and what it added by date.

A load first writes down its files and is finished only when all its tables
are. A run that stopped is continued with the same files, each table of the
unfinished load being replaced, so it ends as if it had never stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from eventloom.functions.dates import event_date
from eventloom.jobs.outputs import DAILY_REPORTS, read_written, stored_report, write_report_days, written
from eventloom.operators.events import dedup_events
from eventloom.sources import landing
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder

GAINED = "date DATE, new_events BIGINT"
NO_ID = "no id"


def stored_events(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The stored events, with the ``load`` that brought each and its ``date``."""
    columns = StructType(list(schema)).add("load", IntegerType()).add("date", DateType())
    return read_written(spark, f"{out}/events", columns)


def files_to_load(files: DataFrame, lines: DataFrame, planned: DataFrame, at_most: int | None = None) -> DataFrame:
    """The file to trust of each archive hour and shard, if it has lines and no load has planned it.

    The files that landed first come first, so that the first copy of an event is
    the one stored, however many files a load takes.
    """
    trusted = landing.latest_fetch_per_hour(files).select("file_name")
    new = files.select("file_name", "landed_at").join(trusted, "file_name", "left_semi").join(planned, "file_name", "left_anti")
    new = new.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return new.orderBy("landed_at", "file_name").limit(at_most) if at_most else new


def first_new_lines(lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Of each ``id`` in ``lines`` that is not stored yet, the line that landed first.

    The stored ids are reduced to those that ``lines`` has before anything is
    compared, so the long history is not shuffled for a short night.
    """
    place = F.struct("landed_at", "file_name", "line_no", "line")
    first = lines.where("id IS NOT NULL").groupBy("id").agg(F.min(place).alias("first"))
    known = stored_ids.join(first.select("id"), "id", "left_semi")
    return first.join(known, "id", "left_anti").select("first.*")


def _store_load(spark: SparkSession, out: str, load: int, events: DataFrame) -> None:
    """Store the events of a load, report the dates that gained some, and finish the load."""
    dated = events.withColumn("date", event_date("created_at"))
    dated.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(f"{out}/events/load={load}")
    store = stored_events(spark, out, events.schema).where(F.col("load") <= load)
    counts = store.where(F.col("load") == load).groupBy("date").agg(F.count(F.lit(1)).alias("new_events"))
    gained = spark.createDataFrame(counts.collect(), GAINED)  # one row per calendar day
    days = [r.date for r in gained.where("date IS NOT NULL").collect()]
    if days:
        write_report_days(store.where(F.col("date").isin(days)), gained.where("date IS NOT NULL"), out)
    gained.coalesce(1).write.mode("overwrite").parquet(f"{out}/finished/load={load}")


def _load_files(spark: SparkSession, tables: str, out: str, load: int, schema: StructType) -> None:
    """Add the events of the files planned for ``load``; set aside the lines without one."""
    files = spark.read.parquet(f"{out}/planned/load={load}")
    lines = read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"]).join(files, "file_name")
    is_object = F.col("kind") == landing.OBJECT
    event_id = F.when(is_object, F.from_json("line", "id STRING").getField("id"))
    kinds = landing.classify_lines(lines).withColumn("id", event_id).persist()
    reason = F.when(F.col("kind").isin(landing.BLANK, landing.MALFORMED), F.col("kind")).when(is_object & F.col("id").isNull(), NO_ID)
    aside = kinds.select("file_name", "line_no", "line", reason.alias("reason")).where("reason IS NOT NULL")
    aside.write.mode("overwrite").parquet(f"{out}/quarantine/load={load}")
    stored_ids = stored_events(spark, out, schema).where(F.col("load") < load).select("id")
    events = landing.parse_full_events(first_new_lines(kinds, stored_ids), files)
    same_layout = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
    _store_load(spark, out, load, events.select(*same_layout))
    kinds.unpersist()


def nightly_update(spark: SparkSession, tables: str, out: str | None = None, files_per_load: int | None = None) -> DataFrame:
    """Load the hours that landed since the last run, and bring both daily reports up to date.

    Returns a row per event date that gained events: how many, and the rows
    that the repository and the user report now have for it. A run without new
    files returns none. ``files_per_load`` limits how many files are loaded at
    a time, which changes the memory needed but no result.
    """
    out = (out or run_folder(spark, "nightly_update")).rstrip("/")
    history = read_table(spark, tables, "activity_events")
    if not written(spark, f"{out}/finished/load=0"):
        _store_load(spark, out, 0, dedup_events(history))
    load = 1
    while written(spark, f"{out}/finished/load={load}"):
        load += 1
    first = load
    files, lines = read_table(spark, tables, "landed_files"), read_table(spark, tables, "landed_lines")
    while True:
        if not written(spark, f"{out}/planned/load={load}"):
            planned = read_written(spark, f"{out}/planned", "file_name STRING, load INT").where(F.col("load") < load)
            new = files_to_load(files, lines, planned.select("file_name"), files_per_load)
            if new.isEmpty():
                break
            new.write.mode("overwrite").parquet(f"{out}/planned/load={load}")
        _load_files(spark, tables, out, load, history.schema)
        load += 1

    finished = read_written(spark, f"{out}/finished", f"{GAINED}, load INT").where(F.col("load") >= first)
    gained = finished.groupBy("date").agg(F.sum("new_events").alias("new_events"))
    for name in DAILY_REPORTS:
        gained = gained.join(stored_report(spark, out, name).groupBy("date").agg(F.count(F.lit(1)).alias(name)), "date", "left")
    rows = [F.coalesce(name, F.lit(0)).alias(short) for name, short in zip(DAILY_REPORTS, ("repo_rows", "user_rows"))]
    return gained.select("date", "new_events", *rows)
