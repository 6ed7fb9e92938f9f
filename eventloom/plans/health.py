"""A scorecard for every repository: how it answers, merges, and on how many people it depends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import event_date, ntz_epoch_micros, sql_event_date
from eventloom.operators.events import dedup_events
from eventloom.plans.commits import BUS_FACTOR_SQL, bus_factor, commit_table
from eventloom.plans.threads import THREAD_LIFECYCLES_SQL, thread_lifecycles

COUNTS = ("opened", "answered", "open_now", "merged", "contributors", "regulars")


def contributors(events: DataFrame) -> DataFrame:
    """Per repository: the people who pushed or opened something, and the ``regulars``, who did so on two days or more."""
    action = F.from_json("payload", "action STRING").getField("action")
    opened = F.col("type").isin("IssuesEvent", "PullRequestEvent") & (action == "opened")
    small = events.select(
        "id",
        "landed_at",
        "source_file",
        F.col("repo.id").alias("repo_id"),
        F.col("actor.id").alias("actor_id"),
        event_date("created_at").alias("date"),
        ((F.col("type") == "PushEvent") | opened).alias("contributes"),
    )
    acts = dedup_events(small).where("contributes").dropna(subset=["repo_id", "actor_id"])
    people = acts.groupBy("repo_id", "actor_id").agg((F.min("date") < F.max("date")).alias("again"))
    return people.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributors"), F.count_if("again").alias("regulars"))


def repo_health(events: DataFrame) -> DataFrame:
    """One row per repository with an event: its threads, median hours to a first answer, people and bus factor."""
    waited = (ntz_epoch_micros("first_response_at") - ntz_epoch_micros("opened_at")) / F.lit(3_600_000_000.0)
    threads = (
        thread_lifecycles(events)
        .groupBy("repo_id")
        .agg(
            F.count("opened_at").alias("opened"),
            F.count("first_response_at").alias("answered"),
            F.percentile(waited, F.lit(0.5)).alias("median_response_hours"),
            F.count_if(F.col("opened_at").isNotNull() & F.col("closed_at").isNull()).alias("open_now"),
            F.count_if("merged").alias("merged"),
        )
    )
    authors = bus_factor(commit_table(events, ["sha", "author_email"])).select("repo_id", "bus_factor")
    cards = events.select(F.col("repo.id").alias("repo_id")).where("repo_id IS NOT NULL").distinct()
    for part in (threads, contributors(events), authors):
        cards = cards.join(part, "repo_id", "left")
    return cards.na.fill(0, COUNTS).select(
        "repo_id", "opened", "answered", "median_response_hours", "open_now", "merged", "contributors", "regulars", "bus_factor"
    )


REPO_HEALTH_SQL = f"""
WITH repos AS (SELECT DISTINCT repo.id AS repo_id FROM activity_events WHERE repo.id IS NOT NULL),
first AS (SELECT DISTINCT ON (id) * FROM activity_events ORDER BY id, landed_at, source_file),
acts AS (
  SELECT repo.id AS repo_id, actor.id AS a, COUNT(DISTINCT {sql_event_date("created_at")}) AS days FROM first
  WHERE actor.id IS NOT NULL AND (type = 'PushEvent' OR type IN ('IssuesEvent', 'PullRequestEvent')
    AND CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.action') END = 'opened') GROUP BY ALL),
people AS (SELECT repo_id, COUNT(*) AS contributors, COUNT(*) FILTER (WHERE days > 1) AS regulars FROM acts GROUP BY ALL),
threads AS (
  SELECT repo_id, COUNT(opened_at) AS opened, COUNT(first_response_at) AS answered,
    MEDIAN(epoch_us(first_response_at - opened_at) / 3600000000.0) AS median_response_hours,
    COUNT(*) FILTER (WHERE opened_at IS NOT NULL AND closed_at IS NULL) AS open_now, COUNT(*) FILTER (WHERE merged) AS merged
  FROM ({THREAD_LIFECYCLES_SQL}) GROUP BY ALL)
SELECT repo_id, COALESCE(opened, 0) AS opened, COALESCE(answered, 0) AS answered, median_response_hours, COALESCE(open_now, 0) AS open_now,
  COALESCE(merged, 0) AS merged, COALESCE(contributors, 0) AS contributors, COALESCE(regulars, 0) AS regulars, bus_factor
FROM repos LEFT JOIN threads USING (repo_id) LEFT JOIN people USING (repo_id) LEFT JOIN ({BUS_FACTOR_SQL}) USING (repo_id)
"""
