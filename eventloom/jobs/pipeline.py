"""The whole run against a live archive: fetch a date range, check and read it, write the reports.

``run_archive_pipeline`` chains the steps a user runs for a date range:

1. the hour manifest of the range (``eventloom.sources.manifest``);
2. a parallel download of every hour into ``<work_dir>/landing``, one fetch-log
   row per URL (``eventloom.sources.fetch``);
3. the lines of this run's files only (``pathGlobFilter`` on the run id), so
   files other runs left in the folder are ignored;
4. the strict line check (any invalid line fails the run before anything is
   written) or, when not strict, a quarantine of the invalid lines;
5. parsing with the explicit event schema and both daily reports, written as
   headerless CSV folders ``<report>_<run_id>.csv`` under ``<work_dir>/out``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.jobs.landing import range_hours
from eventloom.plans import reports
from eventloom.sources import landing
from eventloom.sources.fetch import Transport, fetch_archive
from eventloom.sources.sinks import write_csv


def run_archive_pipeline(
    spark: SparkSession,
    start: str,
    end: str,
    base_url: str,
    work_dir: str,
    run_id: str,
    end_mode: str | None = "last_hour",
    strict: bool = True,
    transport: Transport | None = None,
    parallelism: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fetch, check, read and report one date range; returns (written reports, fetch log).

    The written-reports frame has one row per report: report, path, n_rows.
    """
    work_dir = work_dir.rstrip("/")
    hours = range_hours(spark, start, end, end_mode).select(
        F.lit(0).cast("bigint").alias("request_id"),
        "archive_hour",
        F.concat(F.lit(base_url.rstrip("/") + "/"), "archive_hour", F.lit(".json.gz")).alias("url"),
    )
    log_path = f"{work_dir}/fetch_log/{run_id}"
    log = fetch_archive(hours, f"{work_dir}/landing", run_id, transport=transport, parallelism=parallelism)
    log.write.mode("overwrite").parquet(log_path)  # stored, so that a lost executor never downloads again
    log = spark.read.parquet(log_path)
    if log.where(F.col("status") == "ok").limit(1).count() == 0:
        empty = spark.createDataFrame([], "report STRING, path STRING, n_rows BIGINT")
        return empty, log
    lines = (
        spark.read.option("pathGlobFilter", f"*_{run_id}.json.gz")
        .text(f"{work_dir}/landing")
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )
    kinds = landing.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    invalid = kinds.where(F.col("kind").isin(landing.BLANK, landing.MALFORMED))
    if strict:
        n_bad = invalid.count()
        if n_bad:
            raise ValueError(f"{n_bad} landed line(s) of run {run_id} are not valid JSON")
    else:
        invalid.write.mode("overwrite").parquet(f"{work_dir}/out/quarantine_{run_id}")
    objects = kinds.where(F.col("kind") == landing.OBJECT).select("file_name", F.lit(None).cast("int").alias("line_no"), "line")
    events = landing.as_nested_events(landing.parse_flat_events(objects))
    rows = []
    for name, report in (
        ("repo_aggregates", reports.repo_daily_report(events)),
        ("user_aggregates", reports.user_daily_report(events)),
    ):
        path = write_csv(report, f"{work_dir}/out", name, run_id)
        rows.append((name, path, spark.read.schema(report.schema).csv(path).count()))
    return spark.createDataFrame(rows, "report STRING, path STRING, n_rows BIGINT"), log
