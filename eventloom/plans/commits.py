"""Commits: a table of every commit pushed, and how many people a repository's commits hang on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.functions.dates import event_date, sql_event_date
from eventloom.operators.events import dedup_events

#: What a commit holds: the column made of it and its place in the JSON object.
COMMIT_FIELDS = {"sha": "sha", "author_name": "author.name", "author_email": "author.email", "message": "message"}
_PUSH = "ref STRING, commits ARRAY<STRUCT<sha: STRING, author: STRUCT<name: STRING, email: STRING>, message: STRING>>"


def commit_table(events: DataFrame, fields: Sequence[str] = tuple(COMMIT_FIELDS)) -> DataFrame:
    """One row per commit object in a push, with its place there from 1; of each event the copy that landed first counts.

    Payloads are cut down to the ``fields`` of their commits before copies of
    an event are brought together, so the rest of a payload is never shuffled.
    """
    is_push = F.col("type") == "PushEvent"
    parsed = events.select(
        "id",
        "landed_at",
        "source_file",
        F.col("repo.id").alias("repo_id"),
        event_date("created_at").alias("date"),
        F.when(is_push, F.col("payload")).alias("payload"),
        F.when(is_push, F.from_json("payload", _PUSH)).alias("push"),
    )
    small = parsed.select(
        "id",
        "landed_at",
        "source_file",
        "repo_id",
        "date",
        F.regexp_replace("push.ref", "^refs/heads/", "").alias("branch"),
        F.coalesce(_typed_commits(F.col("push.commits"), fields), _any_commits(F.col("payload"), fields)).alias("commits"),
    )
    rows = dedup_events(small).select("*", F.posexplode("commits").alias("at", "commit")).where(F.col("commit").isNotNull())
    return rows.select(F.col("id").alias("event_id"), (F.col("at") + 1).alias("position"), "repo_id", "date", "branch", "commit.*")


def _typed_commits(commits: Column, fields: Sequence[str]) -> Column:
    def one(commit: Column) -> Column:
        values = {"sha": commit["sha"], "author_name": commit["author"]["name"], "author_email": commit["author"]["email"], "message": commit["message"]}
        return F.when(commit.isNotNull(), F.struct(*[values[f].alias(f) for f in fields]))

    return F.transform(commits, one)


def _any_commits(payload: Column, fields: Sequence[str]) -> Column:
    """The commits taken apart value by value, null for what is no object: typed parsing gives up on an array that holds such things."""

    def one(commit: Column) -> Column:
        values = [F.try_variant_get(commit, f"$.{COMMIT_FIELDS[f]}", "string").alias(f) for f in fields]
        return F.when(F.schema_of_variant(commit).startswith("OBJECT"), F.struct(*values))

    return F.transform(F.from_json(payload, "commits ARRAY<VARIANT>").getField("commits"), one)


COMMIT_TABLE_SQL = f"""
WITH kept AS (SELECT DISTINCT ON (id) * FROM activity_events ORDER BY id, landed_at, source_file),
pushes AS (
  SELECT id, repo.id AS repo_id, {sql_event_date("created_at")} AS date, json_extract_string(payload, '$.ref') AS ref,
    json_extract(payload, '$.commits[*]') AS commits
  FROM kept WHERE type = 'PushEvent' AND json_valid(payload) AND json_type(payload, '$.commits') = 'ARRAY'),
each AS (SELECT * EXCLUDE (commits), UNNEST(commits) AS c, generate_subscripts(commits, 1) AS position FROM pushes)
SELECT id AS event_id, CAST(position AS INTEGER) AS position, repo_id, date, regexp_replace(ref, '^refs/heads/', '') AS branch,
  json_extract_string(c, '$.sha') AS sha, json_extract_string(c, '$.author.name') AS author_name,
  json_extract_string(c, '$.author.email') AS author_email, json_extract_string(c, '$.message') AS message
FROM each WHERE json_type(c) = 'OBJECT'
"""


def bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository the fewest authors with at least half of its commits, from ``repo_id``, ``author_email`` and ``sha``.

    Authors with equally many commits are taken together: a repository with n
    commits has less than the root of 2n such groups, so even one with millions
    of authors is a short list to add up from the most active down.
    """
    once = commits.select("repo_id", "author_email", "sha").dropna().distinct()
    authors = once.groupBy("repo_id", "author_email").agg(F.count(F.lit(1)).alias("each"))
    levels = authors.groupBy("repo_id", "each").agg(F.count(F.lit(1)).alias("people"))
    repo = Window.partitionBy("repo_id")
    above = repo.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    written = F.col("each") * F.col("people")
    levels = levels.select(
        "repo_id",
        "each",
        F.sum("people").over(repo).alias("authors"),
        F.sum(written).over(repo).alias("commits"),
        F.coalesce(F.sum("people").over(above), F.lit(0)).alias("people_above"),
        F.coalesce(F.sum(written).over(above), F.lit(0)).alias("commits_above"),
    )
    open_ = F.col("commits") - 2 * F.col("commits_above")  # twice what this level still has to give
    needed = F.call_function("div", open_ + 2 * F.col("each") - 1, 2 * F.col("each"))
    # Where the level that reaches one half is still ahead, this counts too few people, so the most is right.
    least = F.max(F.when(open_ > 0, F.col("people_above") + needed))
    return levels.groupBy("repo_id", "authors", "commits").agg(least.alias("bus_factor"))


BUS_FACTOR_SQL = f"""
WITH authors AS (
  SELECT repo_id, author_email, COUNT(DISTINCT sha) AS n FROM ({COMMIT_TABLE_SQL})
  WHERE repo_id IS NOT NULL AND author_email IS NOT NULL AND sha IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, SUM(n) OVER (PARTITION BY repo_id) AS total, ROW_NUMBER() OVER most AS place, SUM(n) OVER most AS reached
  FROM authors WINDOW most AS (PARTITION BY repo_id ORDER BY n DESC, author_email ROWS UNBOUNDED PRECEDING))
SELECT repo_id, COUNT(*) AS authors, CAST(ANY_VALUE(total) AS BIGINT) AS commits, MIN(place) FILTER (WHERE 2 * reached >= total) AS bus_factor
FROM ranked GROUP BY repo_id
"""
