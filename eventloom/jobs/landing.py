"""Landing-folder jobs: check, choose and read the landed hourly files.

Every job takes the folder of stored tables (``landed_lines``,
``landed_files``, ``range_requests``, ``activity_events``) and returns its
result lazily, except where a job's purpose is to write (``daily_reports_run``)
or to fail (strict validation).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.plans import reports
from eventloom.sources import landing, manifest
from eventloom.sources.sinks import write_csv
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder

# The public hourly archive the manifest URLs point at.
DEFAULT_ARCHIVE_URL = "https://data.gharchive.org"

# The span of the newly landed hours held as raw lines.
LANDING_START = "2024-03-15"
LANDING_END = "2024-03-16"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_lines", ["file_name", "line_no", "line"])


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_files")


def validate_json_lines(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Every landed line marked valid or not; ``strict`` raises on the first run with an invalid line."""
    lines = _lines(spark, tables)
    if strict:
        landing.assert_all_valid(lines)
    return landing.validate_json_lines(lines)


def quarantine_invalid_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The invalid landed lines with file, line number, text and reason (blank or malformed)."""
    return landing.quarantine_invalid_lines(_lines(spark, tables))


def validation_summary_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: objects, other JSON values, blank and malformed line counts."""
    return landing.validation_summary_by_file(_lines(spark, tables))


def latest_fetch_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive hour and shard, the newest non-empty file and the number of fetches."""
    return landing.latest_fetch_per_hour(_files(spark, tables))


def landing_daily_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive day: hours landed, missing, re-fetched and empty files."""
    return landing.landing_daily_completeness(_files(spark, tables))


def busiest_run_id(lines: DataFrame) -> str | None:
    """The fetch run with the most landed lines (latest run on a tie); one small row to the driver."""
    run_id = F.regexp_extract("file_name", r"_([^_]*)\.json\.gz$", 1)
    runs = lines.groupBy(run_id.alias("run_id")).agg(F.count(F.lit(1)).alias("n")).where("run_id <> ''")
    row = runs.orderBy(F.desc("n"), F.desc("run_id")).first()
    return row["run_id"] if row else None


def select_run_files(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    """The landed lines of one fetch run (by default the run with the most lines)."""
    if run_id is None:
        run_id = busiest_run_id(_lines(spark, tables)) or ""
    return landing.select_run_files(_lines(spark, tables), run_id)


def read_landed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid event line parsed with the explicit six-field schema."""
    flat = landing.parse_flat_events(landing.object_lines(_lines(spark, tables)))
    return flat.select(
        "file_name", "line_no", "type", "created_at", "actor_id", "actor_login", "repo_id", "repo_name"
    )


def range_request_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored range request with its parsed days, mode and hour count, or why it cannot run."""
    return manifest.range_request_validation(read_table(spark, tables, "range_requests"))


def hourly_manifest(spark: SparkSession, tables: str, base_url: str = DEFAULT_ARCHIVE_URL) -> DataFrame:
    """The archive hours and URLs every valid stored request asks for."""
    return manifest.hourly_manifest(read_table(spark, tables, "range_requests"), base_url)


def missing_archive_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid request, the hours it needs that have no usable landed file."""
    return manifest.missing_archive_hours(read_table(spark, tables, "range_requests"), _files(spark, tables))


def range_hours(spark: SparkSession, start: str, end: str, end_mode: str | None) -> DataFrame:
    """The archive hours (``yyyy-MM-dd-HH``) one date range covers, built on the executors."""
    req = spark.range(1).select(
        F.lit(0).cast("bigint").alias("request_id"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.lit(end_mode).cast("string").alias("end_mode"),
    )
    checked = manifest.range_request_validation(req)
    bad = checked.where(F.col("status") != "ok").select("status").collect()
    if bad:
        raise ValueError(f"range {start!r}..{end!r} ({end_mode!r}) cannot run: {bad[0]['status']}")
    hours = manifest.manifest_hours(checked)
    return hours.select(manifest.archive_hour_text(F.col("date"), F.col("hour")).alias("archive_hour"))


def chosen_lines(spark: SparkSession, tables: str, start: str, end: str, end_mode: str | None) -> DataFrame:
    """Lines of the newest non-empty file of every shard of every hour in the range."""
    chosen = landing.chosen_files_for_hours(_files(spark, tables), range_hours(spark, start, end, end_mode))
    return landing.lines_of_files(_lines(spark, tables), chosen)


def parse_range(
    spark: SparkSession,
    tables: str,
    start: str,
    end: str,
    end_mode: str | None = "last_hour",
    strict: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """(parsed flat events, invalid lines) of the files a range selects.

    Lines are classified once and kept (memory, then disk) so that the strict
    check and the parse read the same classification; under ``strict`` any
    invalid line raises before anything is parsed.
    """
    kinds = landing.classify_lines(chosen_lines(spark, tables, start, end, end_mode)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    invalid = kinds.where(F.col("kind").isin(landing.BLANK, landing.MALFORMED))
    if strict:
        examples = invalid.select("file_name", "line_no").limit(5).collect()
        if examples:
            where = ", ".join(f"{r.file_name}:{r.line_no}" for r in examples)
            raise ValueError(f"{invalid.count()} chosen line(s) are not valid JSON, e.g. {where}")
    objects = kinds.where(F.col("kind") == landing.OBJECT).drop("kind")
    quarantined = invalid.select("file_name", "line_no", "line", F.col("kind").alias("reason"))
    return landing.parse_flat_events(objects), quarantined


def ingest_range(
    spark: SparkSession,
    tables: str,
    start: str = LANDING_START,
    end: str = LANDING_END,
    end_mode: str | None = "last_hour",
    strict: bool = True,
) -> DataFrame:
    """Parsed events of the landed files a date range selects (by default the whole landing span).

    With ``strict`` an invalid line in any chosen file raises instead.
    """
    events, _ = parse_range(spark, tables, start, end, end_mode, strict)
    return events


def daily_reports_run(
    spark: SparkSession,
    tables: str,
    start: str = LANDING_START,
    end: str = LANDING_END,
    end_mode: str | None = "last_hour",
    run_label: str | None = None,
    strict: bool = True,
    out: str | None = None,
) -> DataFrame:
    """The whole run: choose and validate the range's files, parse, and write both reports as CSV.

    Reports are first written (Parquet) to a staging folder of this run; the
    CSV folders are written only when both reports exist, so a failure while
    computing either report leaves earlier outputs alone. Lines set aside by a
    lenient run go to ``quarantine_<label>`` beside the reports.
    """
    label = run_label or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    out = (out or run_folder(spark, "daily_reports")).rstrip("/")
    flat, quarantined = parse_range(spark, tables, start, end, end_mode, strict)
    events = landing.as_nested_events(flat)
    staging = run_folder(spark, "daily_reports_staging")
    built = {
        "repo_aggregates": reports.repo_daily_report(events),
        "user_aggregates": reports.user_daily_report(events),
    }
    for name, df in built.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    if not strict:
        quarantined.write.mode("overwrite").parquet(f"{out}/quarantine_{label}")
    rows = []
    for name in built:
        staged = spark.read.parquet(f"{staging}/{name}")
        path = write_csv(staged, out, name, label)
        rows.append((name, path, staged.count()))
    return spark.createDataFrame(rows, "report STRING, path STRING, n_rows BIGINT")


def ingest_landed_span(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed events of the whole landing span; invalid lines are left out."""
    return ingest_range(spark, tables, end_mode="inclusive", strict=False)


def report_landed_span(spark: SparkSession, tables: str) -> DataFrame:
    """Both reports of the whole landing span; invalid lines go to quarantine."""
    return daily_reports_run(spark, tables, end_mode="inclusive", strict=False)


def union_shards(spark: SparkSession, tables: str) -> DataFrame:
    """History events and newly landed event lines in one table, aligned by field name.

    Fields only some landed lines carry (``extra.tags``) become a column that
    is null for the rows without it.
    """
    history = read_table(spark, tables, "activity_events", ["id", "type", "created_at", "source_file"])
    history = history.withColumn("extra_tags", F.lit(None).cast("array<string>"))
    parsed = landing.object_lines(_lines(spark, tables)).select(
        "file_name", F.from_json("line", "id STRING, type STRING, created_at STRING, extra STRUCT<tags: ARRAY<STRING>>").alias("e")
    )
    new = parsed.select(
        F.col("e.id").alias("id"),
        F.col("e.type").alias("type"),
        F.col("e.created_at").alias("created_at"),
        F.col("file_name").alias("source_file"),
        F.col("e.extra.tags").alias("extra_tags"),
    )
    return history.unionByName(new)

