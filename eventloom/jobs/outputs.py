"""Jobs that write tables and files: report outputs, backfills, the event table,
compaction, upserts and resumable processing.

Each job writes under ``out`` (by default a new folder of this run under the
session's ``spark.checkpoint.dir``) and returns what it wrote, read back, so the
result shows what a reader of the output would see. Re-runs are safe: tables
are partitioned and overwritten partition by partition (dynamic partition
overwrite), so a repeated or restarted run replaces only what it writes.
"""

from __future__ import annotations

import datetime as dt
import json
import shutil
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventloom.functions.dates import event_date
from eventloom.operators.metrics import activity_report
from eventloom.plans import reports
from eventloom.schema import REPO_METRICS, USER_METRICS
from eventloom.sources import landing, manifest
from eventloom.sources.sinks import write_json
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder

# CSV dialect of the report files: text kept byte for byte, a field holding a
# comma, quote or newline quoted with quotes doubled, "" for an empty string
# and nothing for a null.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# Reading it back: a quoted "" is the empty string; giving the reader a null
# marker that never occurs leaves only an unquoted empty field as null.
CSV_READ = {**CSV_DIALECT, "multiLine": "true", "emptyValue": "", "nullValue": "\u0000"}

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
STATIC = {"partitionOverwriteMode": "static"}
#: How Spark names the folder of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "activity_events")


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_folder(spark, job)).rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def written(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing the table at ``path``."""
    return _exists(spark, f"{path}/_SUCCESS")


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table a job wrote at ``path``; empty where there was nothing to write."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def reports_as_json(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The user daily report written as JSON lines (dates as yyyy-MM-dd), overwriting; read back."""
    report = reports.user_daily_report(_events(spark, tables))
    path = f"{_out(spark, out, 'reports_as_json')}/user_aggregates.json"
    write_json(report, path)
    return spark.read.schema(report.schema).option("dateFormat", "yyyy-MM-dd").json(path)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header at ``path`` and return the path.

    The rows are gathered into one partition only for the write (a shuffle to
    one task after the aggregation ran in parallel); Spark writes the part file
    into a staging folder of this call, which is then renamed to ``path``.
    """
    spark = df.sparkSession
    staging = f"{path}.{uuid.uuid4().hex}.parts"
    df.repartition(1).write.mode("errorifexists").options(**CSV_DIALECT).option("header", "true").csv(staging)
    src_dir, fs = _hadoop_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    dest, _ = _hadoop_path(spark, path)
    if not fs.rename(parts[0], dest):
        raise RuntimeError(f"could not move the CSV file to {path}")
    fs.delete(src_dir, True)
    return path


def report_csv_with_header(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The repository daily report as one CSV file with a header; read back with the same dialect.

    A further run into the same folder keeps the earlier file and numbers its own.
    """
    report = reports.repo_daily_report(_events(spark, tables))
    folder, run = _out(spark, out, "report_csv"), 1
    while _exists(spark, path := f"{folder}/repo_aggregates{f'_{run}' if run > 1 else ''}.csv"):
        run += 1
    write_single_csv(report, path)
    return spark.read.schema(report.schema).options(**CSV_READ).option("header", "true").csv(path)


DAILY_REPORTS = {"repo_aggregates": reports.repo_daily_report, "user_aggregates": reports.user_daily_report}


def write_report_days(events: DataFrame, days: DataFrame, out: str, names: Sequence[str] = tuple(DAILY_REPORTS)) -> None:
    """Replace the stored reports of the given ``days`` (column ``date``) by those of ``events``, which are all of these days.

    Each of the reports ``names`` has a partition for each day. It holds one row without
    counts beside the report's own, so that a day whose report has become
    empty is overwritten too; ``stored_report`` leaves these rows out.
    """
    for name in names:
        rows = DAILY_REPORTS[name](events).unionByName(days.select("date"), allowMissingColumns=True)
        rows.repartition("date").write.mode("overwrite").options(**DYNAMIC).partitionBy("date").parquet(f"{out}/{name}")


def stored_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A report (``repo_aggregates`` or ``user_aggregates``) stored by day under ``out``."""
    no_events = spark.createDataFrame([], "type STRING, created_at STRING, actor STRUCT<id: BIGINT, login: STRING>, repo STRUCT<id: BIGINT, name: STRING>")
    schema = DAILY_REPORTS[name](no_events).schema
    return read_written(spark, f"{out}/{name}", schema).select(schema.names).where("star_count IS NOT NULL")


def report_entries(events: DataFrame) -> DataFrame:
    """What the reports count of ``events``, each thing once a day: who did what to which repository, and the ``day``."""
    day = event_date("created_at")
    tracked = _report_fields(events.where(F.col("type").isin(list(REPO_METRICS.values())) & day.isNotNull()))
    return tracked.withColumns({"day": day, "created_at": F.concat(day.cast("string"), F.lit("T00:00:00Z"))}).distinct()


def daily_report_backfill(
    spark: SparkSession, tables: str, out: str | None = None, again: list[dt.date] | None = None, days_per_commit: int = 7
) -> DataFrame:
    """Both daily reports over the whole history, one output partition per day.

    What there is to count is first written once, by day. From it, some days at
    a time are reported and then recorded in ``days_done`` with their number of
    events, so a restart continues with the rest. A day that has other events
    than recorded, such as late ones, is written anew, as are the days in
    ``again``. Only those days are replaced.
    """
    out = _out(spark, out, "daily_report_backfill")
    events = _events(spark, tables)
    now = events.groupBy(event_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("n_events")).where("date IS NOT NULL")
    done = read_written(spark, f"{out}/days_done", now.schema).where(~F.col("date").isin(again or []))
    days = now.join(done, ["date", "n_events"], "left_anti").orderBy("date").collect()  # one row per calendar day
    if days:
        staging = f"{out}/_staging/{uuid.uuid4().hex}"
        tuples = report_entries(events.where(event_date("created_at").isin([r.date for r in days])))
        tuples.repartition("day", "repo.id").write.partitionBy("day").parquet(staging)
        for at in range(0, len(days), days_per_commit):
            group = spark.createDataFrame(days[at : at + days_per_commit], now.schema)
            part = read_written(spark, staging, tuples.schema).where(F.col("day").isin([r.date for r in days[at : at + days_per_commit]]))
            write_report_days(part, group, out)
            group.write.mode("append").parquet(f"{out}/days_done")
        folder, fs = _hadoop_path(spark, staging)
        fs.delete(folder, True)
    counts = [stored_report(spark, out, name).groupBy("date").agg(F.count(F.lit(1)).alias(name)) for name in DAILY_REPORTS]
    return counts[0].join(counts[1], "date", "full").select(
        "date", F.coalesce("repo_aggregates", F.lit(0)).alias("repo_rows"), F.coalesce("user_aggregates", F.lit(0)).alias("user_rows")
    )


def report_days_rerun(
    spark: SparkSession, tables: str, days: Sequence[str] = ("2024-03-14", "2024-03-15"), out: str | None = None
) -> DataFrame:
    """The stored daily reports after the given days were reported again with the events that landed since.

    Reports of the history are stored first if ``out`` has none. Then both
    reports of the given days are counted over old and new events together and
    replace what was stored of those days; all other days stay as they are.
    """
    out = _out(spark, out, "report_days_rerun")
    if not _exists(spark, f"{out}/days_done"):
        daily_report_backfill(spark, tables, out)
    chosen = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in sorted(set(days))], "date DATE")
    given = event_date("created_at").isin([r.date for r in chosen.collect()])
    both = _report_fields(_events(spark, tables)).unionByName(_report_fields(_landed_report_events(spark, tables)))
    write_report_days(report_entries(both.where(given)), chosen, out)
    stored = []
    for name, metrics in (("repo_aggregates", REPO_METRICS), ("user_aggregates", USER_METRICS)):
        rows = stored_report(spark, out, name)
        counts = [F.col(m) if m in metrics else F.lit(None).cast("long").alias(m) for m in REPO_METRICS]
        stored.append(rows.select(F.lit(name).alias("report"), "id", rows[rows.columns[1]].alias("name"), "date", *counts))
    return stored[0].union(stored[1])


def landing_to_events_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every valid event line in the stored event-table layout, partitioned by archive hour.

    Invalid lines go to a quarantine table beside it. Both are written with
    dynamic partition overwrite, so re-running replaces only the hours it writes.
    """
    out = _out(spark, out, "landing_to_events_table")
    lines = read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"])
    files = read_table(spark, tables, "landed_files", ["file_name", "landed_at"])
    kinds = landing.classify_lines(lines).persist()
    events = landing.parse_full_events(kinds.where(F.col("kind") == landing.OBJECT).drop("kind"), files)
    hour = landing.archive_hour_of("source_file")
    events.withColumn("archive_hour", hour).write.mode("overwrite").options(**DYNAMIC).partitionBy(
        "archive_hour"
    ).parquet(f"{out}/events")
    bad = kinds.where(F.col("kind").isin(landing.BLANK, landing.MALFORMED))
    bad.select("file_name", "line_no", "line", F.col("kind").alias("reason"), landing.archive_hour_of().alias("archive_hour")).write.mode(
        "overwrite"
    ).options(**DYNAMIC).partitionBy("archive_hour").parquet(f"{out}/quarantine")
    kinds.unpersist()
    return read_written(spark, f"{out}/events", events.schema).drop("archive_hour")


def compact_jsonl(
    spark: SparkSession,
    tables: str,
    n_files: int = 4,
    file_names: DataFrame | None = None,
    out: str | None = None,
) -> DataFrame:
    """The valid lines of the chosen landed files (default all) as ``n_files`` gzip JSON-lines files.

    Lines are written unchanged; the result is the written files read back.
    """
    lines = read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"])
    if file_names is not None:
        lines = lines.join(file_names.select("file_name").distinct(), "file_name", "left_semi")
    kinds = landing.classify_lines(lines)
    valid = kinds.where(F.col("kind").isin(landing.OBJECT, landing.OTHER_VALUE)).select("line")
    path = f"{_out(spark, out, 'compact_jsonl')}/lines"
    valid.repartition(n_files).write.mode("overwrite").option("compression", "gzip").option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def _landed_report_events(spark: SparkSession, tables: str) -> DataFrame:
    """The valid event lines of every landed file, as nested events the reports read."""
    lines = read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"])
    return landing.as_nested_events(landing.parse_flat_events(landing.object_lines(lines)))


def user_report_key(events: DataFrame) -> DataFrame:
    """The user-report keys (id, login, date) the tracked events of ``events`` touch."""
    tracked = events.where(F.col("type").isin(list(USER_METRICS.values())))
    return tracked.select(
        F.col("actor.id").alias("id"), F.col("actor.login").alias("login"), event_date("created_at").alias("date")
    ).distinct()


def _report_fields(events: DataFrame) -> DataFrame:
    """The four fields the daily reports read, with ``actor``/``repo`` narrowed to id and name."""
    return events.select(
        "type",
        "created_at",
        F.struct(F.col("actor.id").alias("id"), F.col("actor.login").alias("login")).alias("actor"),
        F.struct(F.col("repo.id").alias("id"), F.col("repo.name").alias("name")).alias("repo"),
    )


def upsert_user_report(
    report: DataFrame, history: DataFrame, batch: DataFrame
) -> DataFrame:
    """The user daily report after merging ``batch`` events into ``history``'s report.

    Distinct counts do not add up, so the keys the batch touches are recounted
    from the events of those keys alone (history and batch, a semi-join on the
    key); every other row of ``report`` is kept as it is. Counting distinct
    values makes a repeated batch change nothing.
    """
    touched = user_report_key(batch)
    cols = ["type", "created_at", "actor", "repo"]
    hist = _report_fields(history)
    batch = _report_fields(batch)
    hist_key = hist.select("*", F.col("actor.id").alias("_id"), F.col("actor.login").alias("_login"),
                           event_date("created_at").alias("_date"))
    cond = (
        (hist_key["_id"].eqNullSafe(touched["id"]))
        & (hist_key["_login"].eqNullSafe(touched["login"]))
        & (hist_key["_date"].eqNullSafe(touched["date"]))
    )
    affected = hist_key.join(touched, cond, "left_semi").select(*cols).unionByName(batch.select(*cols))
    recounted = reports.user_daily_report(affected)
    keep = report.join(
        touched,
        report["id"].eqNullSafe(touched["id"]) & report["login"].eqNullSafe(touched["login"]) & report["date"].eqNullSafe(touched["date"]),
        "left_anti",
    )
    return keep.unionByName(recounted)


def incremental_report_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build the user daily report from history, then merge every newly landed event into it.

    Each version of the table is written to its own folder (a reader of the
    previous version is never disturbed); the latest version is returned. A
    further run merges into the latest version that was finished.
    """
    out = _out(spark, out, "incremental_report_upsert")
    history, version = _events(spark, tables), 0
    if not _exists(spark, f"{out}/v0/_SUCCESS"):
        reports.user_daily_report(history).write.mode("overwrite").parquet(f"{out}/v0")
    while _exists(spark, f"{out}/v{version + 1}/_SUCCESS"):
        version += 1
    batch = _landed_report_events(spark, tables)
    merged = upsert_user_report(spark.read.parquet(f"{out}/v{version}"), history, batch)
    merged.write.mode("overwrite").parquet(f"{out}/v{version + 1}")
    return spark.read.parquet(f"{out}/v{version + 1}")


class StopRequested(RuntimeError):
    """Raised by ``process_in_landing_order`` when asked to stop after some files."""


PROGRESS = "file_name STRING, n_lines BIGINT, n_events BIGINT, n_invalid BIGINT"


def committed_files(spark: SparkSession, out: str) -> DataFrame:
    """The files a resumable load under ``out`` has finished, with what they held."""
    path = f"{out}/progress"
    return spark.read.schema(PROGRESS).json(path) if _exists(spark, path) else spark.createDataFrame([], PROGRESS)


def process_in_landing_order(spark: SparkSession, tables: str, out: str, stop_after: int | None = None) -> None:
    """Load landed files into ``out/events`` in order of (landed_at, file_name), resumably.

    The lines of all files that are left are parsed in one parallel job into a
    staging folder of this call, a partition per file. Then each file is
    committed by itself, in order: its partition moves into the table, and its
    counts are recorded in ``out/progress``. A commit is two file operations,
    not a job. A restart skips the recorded files; a partition that was moved
    but not yet recorded is complete and stays. ``stop_after`` stops once that
    many files were committed in this call.
    """
    listing = read_table(spark, tables, "landed_files", ["file_name", "landed_at"])
    left = listing.join(committed_files(spark, out), "file_name", "left_anti")
    if left.isEmpty():
        return
    staging = f"{out}/_staging/{uuid.uuid4().hex}"
    lines = read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"])
    kinds = landing.classify_lines(lines.join(left.select("file_name"), "file_name", "left_semi"))
    kinds.write.parquet(f"{staging}/lines")
    kinds = read_written(spark, f"{staging}/lines", kinds.schema)
    events = landing.parse_full_events(kinds.where(F.col("kind") == landing.OBJECT).drop("kind"), listing)
    events.repartition("source_file").write.partitionBy("source_file").parquet(f"{staging}/events")
    counts = kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == landing.OBJECT).alias("n_events"),
        F.count_if(F.col("kind").isin(landing.BLANK, landing.MALFORMED)).alias("n_invalid"),
    )
    in_order = left.join(counts, "file_name", "left").orderBy("landed_at", "file_name").na.fill(0)
    for done, file in enumerate(in_order.select("file_name", "n_lines", "n_events", "n_invalid").toLocalIterator(), 1):
        _commit_file(spark, f"{staging}/events", out, file.asDict())
        if done == stop_after:
            raise StopRequested(f"stopped after {done} file(s)")
    folder, fs = _hadoop_path(spark, staging)
    fs.delete(folder, True)


def _commit_file(spark: SparkSession, staged: str, out: str, counts: dict) -> None:
    """Move one file's partition into the event table, then record its counts; both happen whole or not at all."""
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(counts["file_name"])
    source, fs = _hadoop_path(spark, f"{staged}/source_file={name}")
    target, _ = _hadoop_path(spark, f"{out}/events/source_file={name}")
    fs.mkdirs(target.getParent())
    if fs.exists(source) and not fs.exists(target) and not fs.rename(source, target):
        raise RuntimeError(f"could not move the events of {counts['file_name']}")
    record, _ = _hadoop_path(spark, f"{out}/progress/{name}.json")
    draft, _ = _hadoop_path(spark, f"{staged}/{name}.json")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(counts) + "\n", "utf-8"))
    stream.close()
    fs.mkdirs(record.getParent())
    if not fs.rename(draft, record):
        raise RuntimeError(f"could not record {counts['file_name']}")


def resume_after_stop(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per landed file, lines, events and invalid lines, as recorded by a resumable load."""
    out = _out(spark, out, "resume_after_stop")
    process_in_landing_order(spark, tables, out)
    return committed_files(spark, out)


def _copy_to_requests(files: DataFrame, source: str, target: str) -> None:
    """Copy finished report files to the folders of the requests that they answer.

    ``files`` has a row per request and file of its range (``file_name`` null: the report is
    empty and only the folder is made). Copies are made by the tasks, in pieces, under a
    private name first, so a task that is run again leaves the same files.
    """

    def copy(rows: Iterable[Row]) -> None:
        from pyarrow import fs

        filesystem, source_root = fs.FileSystem.from_uri(source)
        _, target_root = fs.FileSystem.from_uri(target)
        for row in rows:
            value = NULL_PARTITION if row.request_id is None else row.request_id
            folder = f"{target_root}/request_id={value}"
            filesystem.create_dir(folder, recursive=True)
            if row.file_name is None:
                continue
            private = f"{folder}/.{row.file_name}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_input_stream(f"{source_root}/range_id={row.range_id}/{row.file_name}", compression=None) as report:
                with filesystem.open_output_stream(private, compression=None) as out:
                    shutil.copyfileobj(report, out, 1 << 20)
            filesystem.move(private, f"{folder}/{row.file_name}")

    files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism).foreachPartition(copy)


def run_range_requests(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Run both daily reports for every valid stored request and record each outcome.

    All requests run as one job. Reports are counted day by day, and what a range
    holds of a day depends only on which of the archive hours with events of that
    day it covers. Ranges mostly cover the same ones, so each day is counted once
    per distinct set of hours, however many requests there are. The day reports
    are then put together once per distinct range, range-partitioned by (range, key, day), so
    that a range holding a large share of all rows is split over several tasks instead of
    landing in one. Each request gets copies of the finished files of its range, in a
    folder of its own; a request with an empty report gets an empty folder.
    """
    out = _out(spark, out, "run_range_requests")
    checked = manifest.range_request_validation(read_table(spark, tables, "range_requests"))
    range_id = F.xxhash64("start_day", "end_day", "mode")
    valid = checked.where(F.col("status") == "ok")
    requests = valid.select("request_id", range_id.alias("range_id"))
    ranges = valid.select(range_id.alias("request_id"), "status", "start_day", "end_day", "mode", "n_hours").dropDuplicates(
        ["request_id"]
    )
    hours = manifest.manifest_hours(ranges).select(
        F.col("request_id").alias("range_id"), manifest.archive_hour_text(F.col("date"), F.col("hour")).alias("archive_hour")
    )
    ev = _events(spark, tables).select(
        landing.archive_hour_of("source_file").alias("archive_hour"), "type", "created_at", "actor", "repo"
    )
    per_hour = ev.where(F.col("type").isin(list(REPO_METRICS.values()))).select(
        "archive_hour", "type", event_date("created_at").alias("date"),
        F.struct(F.col("actor.id").alias("id"), F.col("actor.login").alias("login")).alias("actor"),
        F.struct(F.col("repo.id").alias("id"), F.col("repo.name").alias("name")).alias("repo"),
    ).distinct()
    present = per_hour.select("archive_hour", "date").distinct()
    covered = hours.join(present, "archive_hour")
    covered.groupBy("range_id", "date").agg(F.array_sort(F.collect_set("archive_hour")).alias("hours")).select(
        "range_id", F.xxhash64("date", "hours").alias("hour_set"), "hours", "date"
    ).write.mode("overwrite").parquet(f"{out}/_ranges/hour_sets")
    sets = spark.read.schema("range_id BIGINT, hour_set BIGINT, hours ARRAY<STRING>, date DATE").parquet(f"{out}/_ranges/hour_sets")
    wanted = sets.dropDuplicates(["hour_set"]).select("hour_set", F.explode("hours").alias("hour"), F.col("date").alias("day"))
    joined = per_hour.join(wanted, (F.col("archive_hour") == F.col("hour")) & F.col("date").eqNullSafe(F.col("day")))
    repo = activity_report(
        joined, (("hour_set", "hour_set"), ("repo.id", "id"), ("repo.name", "name"), ("date", "date")),
        "actor.id", REPO_METRICS,
    )
    user = activity_report(
        joined, (("hour_set", "hour_set"), ("actor.id", "id"), ("actor.login", "login"), ("date", "date")),
        "repo.id", USER_METRICS,
    )
    counts = []
    of_range = sets.select("range_id", "hour_set")
    for name, report in (("repo_aggregates", repo), ("user_aggregates", user)):
        staged = f"{out}/_ranges/{name}"
        report.write.mode("overwrite").parquet(staged)
        per_day = spark.read.schema(report.schema).parquet(staged)
        per_range = per_day.join(of_range, "hour_set").drop("hour_set")
        by_range = f"{out}/_ranges/{name}_by_range"
        per_range.repartitionByRange("range_id", "id", "date").sortWithinPartitions("range_id", "id", "date").write.mode(
            "overwrite"
        ).options(compression="zstd", **STATIC).partitionBy("range_id").parquet(by_range)
        files = spark.read.schema(per_range.schema).parquet(by_range).select("range_id", "_metadata.file_name").distinct()
        # Every valid request is written on each run, so the whole table is replaced. It is marked as written at the end.
        unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        spark.createDataFrame([], "request_id BIGINT, id BIGINT").write.mode("overwrite").options(**STATIC, **unmarked).partitionBy(
            "request_id"
        ).parquet(f"{out}/{name}")
        _copy_to_requests(requests.join(files, "range_id", "left"), by_range, f"{out}/{name}")
        mark, fs = _hadoop_path(spark, f"{out}/{name}/_SUCCESS")
        fs.create(mark).close()
        rows = per_day.groupBy("hour_set").agg(F.count(F.lit(1)).alias("n"))
        counts.append(rows.join(of_range, "hour_set").groupBy("range_id").agg(F.sum("n").alias(name)))
    ok = F.col("status") == "ok"
    result = checked.withColumn("range_id", F.when(ok, range_id))
    for c in counts:
        result = result.join(c, "range_id", "left")
    result.select(
        "request_id", "status", "n_hours",
        F.when(ok, F.coalesce("repo_aggregates", F.lit(0))).cast("bigint").alias("repo_rows"),
        F.when(ok, F.coalesce("user_aggregates", F.lit(0))).cast("bigint").alias("user_rows"),
    ).write.mode("overwrite").parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")
