"""The course of every issue and pull request, rebuilt from the events that tell of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import created_utc
from eventloom.operators.events import dedup_events
from eventloom.plans.history import sql_created_utc

_PAYLOAD = "action STRING, number BIGINT, issue STRUCT<number: BIGINT>, pull_request STRUCT<merged: BOOLEAN>"
_TYPES = ("IssuesEvent", "PullRequestEvent", "IssueCommentEvent")


def thread_events(events: DataFrame) -> DataFrame:
    """Issue, pull-request and comment events with the thread they belong to and their UTC time; of each event the copy that landed first."""
    parsed = events.select(
        "id",
        "landed_at",
        "source_file",
        "type",
        F.col("repo.id").alias("repo_id"),
        F.col("actor.id").alias("actor_id"),
        created_utc("created_at").alias("at"),
        F.when(F.col("type").isin(*_TYPES), F.from_json("payload", _PAYLOAD)).alias("p"),
    )
    small = parsed.select(
        *parsed.columns[:-1],
        F.when(F.col("type") == "PullRequestEvent", F.col("p.number")).otherwise(F.col("p.issue.number")).alias("number"),
        F.col("p.action").alias("action"),
        F.col("p.pull_request.merged").alias("merged"),
    )
    kept = dedup_events(small).where(F.col("type").isin(*_TYPES))
    return kept.dropna(subset=["repo_id", "number", "at"]).drop("id", "landed_at", "source_file")


def thread_lifecycles(events: DataFrame) -> DataFrame:
    """Per thread: its kind, when it was opened, first answered and closed, and whether it was merged.

    Later events cancel earlier ones: a thread opened again after it was closed
    is not closed. An answer is a comment by someone who never opened the
    thread. All of it is grouped minima and maxima, so a thread with very many
    comments is reduced where they lie.
    """
    found, thread = thread_events(events), ["repo_id", "number"]
    comment = F.col("type") == "IssueCommentEvent"
    action = lambda *names: F.col("action").isin(*names)
    states = (
        found.where(~comment)
        .groupBy(*thread)
        .agg(
            F.max(F.col("type") == "PullRequestEvent").alias("is_pull_request"),
            F.min(F.when(action("opened"), F.col("at"))).alias("opened_at"),
            F.max(F.when(action("opened", "reopened"), F.col("at"))).alias("last_open"),
            F.max(F.when(action("closed"), F.col("at"))).alias("last_closed"),
            F.coalesce(F.max(action("closed") & F.col("merged")), F.lit(False)).alias("merged"),
        )
    )
    openers = found.where(~comment & action("opened")).select(*thread, "actor_id").distinct()
    opened = states.where("opened_at IS NOT NULL").select(*thread, "opened_at")
    comments = found.where(comment & F.col("actor_id").isNotNull()).select(*thread, "actor_id", "at").distinct()
    answers = comments.join(openers, [*thread, "actor_id"], "left_anti").join(opened, thread).where("at >= opened_at")
    first = answers.groupBy(*thread).agg(F.min("at").alias("first_response_at"))
    return states.join(first, thread, "left").select(
        *thread,
        F.when(F.col("is_pull_request"), "pull_request").otherwise("issue").alias("kind"),
        "opened_at",
        "first_response_at",
        F.when(F.col("last_open") > F.col("last_closed"), None).otherwise(F.col("last_closed")).alias("closed_at"),
        "merged",
    )


THREAD_LIFECYCLES_SQL = f"""
WITH kept AS (SELECT DISTINCT ON (id) * FROM activity_events ORDER BY id, landed_at, source_file),
ev AS (
  SELECT repo.id AS repo_id, actor.id AS actor_id, type, {sql_created_utc()} AS t, json_extract_string(payload, '$.action') AS action,
    TRY_CAST(json_extract_string(payload, CASE WHEN type = 'PullRequestEvent' THEN '$.number' ELSE '$.issue.number' END) AS BIGINT) AS number,
    json_extract_string(payload, '$.pull_request.merged') = 'true' AS merged
  FROM kept WHERE type IN ('IssuesEvent', 'PullRequestEvent', 'IssueCommentEvent') AND json_valid(payload)),
placed AS (SELECT * FROM ev WHERE repo_id IS NOT NULL AND number IS NOT NULL AND t IS NOT NULL),
threads AS (
  SELECT repo_id, number, CASE WHEN BOOL_OR(type = 'PullRequestEvent') THEN 'pull_request' ELSE 'issue' END AS kind,
    MIN(t) FILTER (WHERE action = 'opened') AS opened_at, MAX(t) FILTER (WHERE action = 'closed') AS closed,
    MAX(t) FILTER (WHERE action IN ('opened', 'reopened')) AS open, COALESCE(BOOL_OR(action = 'closed' AND merged), false) AS merged
  FROM placed WHERE type <> 'IssueCommentEvent' GROUP BY ALL)
SELECT repo_id, number, kind, opened_at,
  (SELECT MIN(c.t) FROM placed c WHERE c.type = 'IssueCommentEvent' AND c.repo_id = threads.repo_id AND c.number = threads.number
     AND c.t >= opened_at AND c.actor_id IS NOT NULL AND NOT EXISTS (
       SELECT 1 FROM placed o WHERE o.type <> 'IssueCommentEvent' AND o.action = 'opened' AND o.repo_id = c.repo_id
         AND o.number = c.number AND o.actor_id = c.actor_id)) AS first_response_at,
  CASE WHEN open > closed THEN NULL ELSE closed END AS closed_at, merged
FROM threads
"""
