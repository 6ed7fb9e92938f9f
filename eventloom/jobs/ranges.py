"""Reports over whole date ranges, answered from a store of what each archive file adds to them.

Distinct counts of days can't be added up, so the store keeps what is counted:
who did what to which repository, once per archive hour. A file is read once, when it
is new. All ranges are then answered together: entries are reduced once to counts that
can be added up (see ``_span_totals``), so no entry is repeated for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.jobs.outputs import read_written
from eventloom.schema import REPO_METRICS, TRACKED_TYPES, USER_METRICS
from eventloom.sources import landing, manifest
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import ensure_checkpoint_dir, run_folder

ENTRIES = "type STRING, actor STRUCT<id: BIGINT, login: STRING>, repo STRUCT<id: BIGINT, name: STRING>, archive_hour STRING"
RANGE = ("start_day", "end_day", "mode")
#: Stored days from ``first`` to ``last``; with ``part``, only the last hour of the last one.
SPAN = ("first", "last", "part")


def store_new_files(events: DataFrame, out: str) -> None:
    """Add to the store under ``out`` what the files hold that it has not taken in yet.

    A run that stopped before it recorded its files adds them again next time;
    as everything is counted once, that changes nothing.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    files = events.select("source_file").distinct()
    new = files.join(read_written(spark, f"{out}/files", files.schema), "source_file", "left_anti").checkpoint()
    if new.isEmpty():
        return
    actor = F.struct(F.col("actor.id").alias("id"), F.col("actor.login").alias("login")).alias("actor")
    repo = F.struct(F.col("repo.id").alias("id"), F.col("repo.name").alias("name")).alias("repo")
    hour = landing.archive_hour_of("source_file").alias("archive_hour")
    tracked = events.where(F.col("type").isin(list(TRACKED_TYPES))).join(new, "source_file", "left_semi")
    entries = tracked.select("type", actor, repo, hour).distinct()
    # Without this every task would write a small file for every hour.
    entries.hint("rebalance", "archive_hour").write.mode("append").partitionBy("archive_hour").parquet(f"{out}/entries")
    new.write.mode("append").parquet(f"{out}/files")


def range_totals(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Repository and user totals of every distinct valid range of ``requests``, from stored ``entries``."""
    entries = entries.withColumn("day", F.to_date(F.substring("archive_hour", 1, 10)))
    ranges = manifest.whole_days(manifest.range_request_validation(requests)).select(*RANGE, "last_whole", "last_part").distinct()
    covers = F.col("day").between(F.col("start_day"), F.col("last_whole")) | F.col("day").eqNullSafe(F.col("last_part"))
    stored = ranges.join(entries.select("day").distinct(), covers).groupBy(*RANGE, "last_part")
    stored = stored.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # Ranges that cover the same stored days have the same totals.
    ranges = stored.select(*RANGE, "first", "last", F.col("last").eqNullSafe(F.col("last_part")).alias("part"))
    days = ranges.select(*SPAN).distinct().select("*", F.explode(F.sequence("first", "last")).alias("day"))
    reports = []
    for name, key, counted, metrics in (
        ("repo_aggregates", ("repo.id", "repo.name"), "actor.id", REPO_METRICS),
        ("user_aggregates", ("actor.id", "actor.login"), "repo.id", USER_METRICS),
    ):
        report = _span_totals(entries, days, key, counted, metrics)
        columns = [F.col(m) if m in metrics else F.lit(None).cast("long").alias(m) for m in REPO_METRICS]
        reports.append(report.select(*SPAN, F.lit(name).alias("report"), "id", "name", *columns))
    return ranges.join(reports[0].union(reports[1]), list(SPAN)).drop(*SPAN)


def _span_totals(entries: DataFrame, days: DataFrame, key: tuple[str, str], counted: str, metrics: dict[str, str]) -> DataFrame:
    """Per span of ``days`` and key that has every type in it, the distinct ``counted`` values of each type.

    Of the days on which a key meets a value, exactly one in each span that holds any has
    its previous such day before the span. Counting values by (day, previous day) once
    is therefore enough for all spans: their totals are sums of these counts.
    """
    types = list(metrics.values())
    id_, name = key
    seen = entries.where(F.col("type").isin(types)).select(
        F.col(id_).alias("id"), F.col(name).alias("name"), "type", F.col(counted).alias("value"), "day",
        F.col("archive_hour").endswith("-23").alias("late"),
    )
    complete = seen.groupBy("id", "name").agg(F.count_distinct("type").alias("types")).where(F.col("types") == len(types))
    met = seen.join(complete, ["id", "name"], "left_semi").groupBy("id", "name", "type", "value", "day").agg(F.max("late").alias("late"))
    before = F.lag("day").over(Window.partitionBy("id", "name", "type", "value").orderBy("day"))
    counts = met.withColumn("before", before).groupBy("id", "name", "type", "day", "before", "late").agg(F.count("value").alias("n"))

    is_first = F.col("before").isNull() | (F.col("before") < F.col("first"))
    is_covered = (F.col("day") < F.col("last")) | ~F.col("part") | F.col("late")
    totals = [F.sum(F.when(F.col("type") == t, F.col("n"))).alias(m) for m, t in metrics.items()]
    # A type that does not occur has no counts to add up, so its sum is null.
    return counts.join(days, "day").where(is_first & is_covered).groupBy(*SPAN, "id", "name").agg(*totals).dropna(subset=list(metrics))


def range_total_reports(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Totals over every date range that was asked for, after taking new archive files into the store."""
    out = (out or run_folder(spark, "range_totals")).rstrip("/")
    store_new_files(read_table(spark, tables, "activity_events"), out)
    return range_totals(read_table(spark, tables, "range_requests"), read_written(spark, f"{out}/entries", ENTRIES))


RANGE_TOTALS_SQL = f"""
WITH hours AS (SELECT request_id, strftime(date, '%Y-%m-%d') || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') AS h FROM ({manifest.MANIFEST_HOURS_SQL})),
ranges AS (SELECT start_day, end_day, mode, MIN(request_id) AS request_id FROM ({manifest.RANGE_REQUEST_VALIDATION_SQL}) WHERE status = 'ok' GROUP BY ALL),
seen AS (SELECT DISTINCT substr(source_file, 1, 13) AS h, type, repo.id AS r, repo.name AS rn, actor.id AS a, actor.login AS an FROM activity_events),
ev AS (SELECT start_day, end_day, mode, seen.* FROM ranges JOIN hours USING (request_id) JOIN seen USING (h))
SELECT start_day, end_day, mode, 'repo_aggregates' AS report, r AS id, rn AS name, COUNT(DISTINCT a) FILTER (WHERE type = 'ForkEvent') AS fork_count,
  COUNT(DISTINCT a) FILTER (WHERE type = 'IssuesEvent') AS issue_count, COUNT(DISTINCT a) FILTER (WHERE type = 'WatchEvent') AS star_count,
  COUNT(DISTINCT a) FILTER (WHERE type = 'PullRequestEvent') AS pull_request_count
FROM ev WHERE r IS NOT NULL AND rn IS NOT NULL GROUP BY ALL
HAVING COUNT(DISTINCT type) FILTER (WHERE type IN ('ForkEvent', 'IssuesEvent', 'WatchEvent', 'PullRequestEvent')) = 4
UNION ALL
SELECT start_day, end_day, mode, 'user_aggregates', a, an, COUNT(DISTINCT r) FILTER (WHERE type = 'ForkEvent'),
  COUNT(DISTINCT r) FILTER (WHERE type = 'IssuesEvent'), COUNT(DISTINCT r) FILTER (WHERE type = 'WatchEvent'), NULL
FROM ev WHERE a IS NOT NULL AND an IS NOT NULL GROUP BY ALL
HAVING COUNT(DISTINCT type) FILTER (WHERE type IN ('ForkEvent', 'IssuesEvent', 'WatchEvent')) = 3
"""
