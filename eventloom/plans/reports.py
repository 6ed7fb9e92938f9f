"""The daily activity reports.

Each report is one ``activity_report`` over the event table: one scan, two
shuffles, no join. Every function takes the event DataFrame (the stored
``activity_events`` layout, or parsed landed events with the same nested
``actor`` and ``repo`` structs) and returns the report lazily.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``activity_events``; the tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import event_date, sql_event_date
from eventloom.operators.metrics import activity_report, distinct_count_by, event_counts, metric_counts
from eventloom.schema import DOCUMENTED_USER_METRICS, REPO_METRICS, USER_METRICS


def repo_key():
    return (("repo.id", "id"), ("repo.name", "name"), (event_date("created_at"), "date"))


def user_key():
    return (("actor.id", "id"), ("actor.login", "login"), (event_date("created_at"), "date"))


def repo_daily_report(events: DataFrame) -> DataFrame:
    """Distinct actors per repo-day who forked, had issue events, starred and made pull
    requests, for repo-days with all four kinds and no null key part."""
    return activity_report(events, repo_key(), "actor.id", REPO_METRICS, require="all")


def user_daily_report(events: DataFrame) -> DataFrame:
    """Distinct repositories per user-day forked, with issue events and starred, for
    user-days with all three kinds and no null key part."""
    return activity_report(events, user_key(), "repo.id", USER_METRICS, require="all")


def repo_daily_zero_filled(events: DataFrame) -> DataFrame:
    """The repository report with a row for every repo-day having any tracked event."""
    return activity_report(events, repo_key(), "actor.id", REPO_METRICS, require="any")


def user_daily_with_pull_requests(events: DataFrame) -> DataFrame:
    """Issues, stars and pull requests per user-day with any of them, absent ones as 0."""
    return activity_report(events, user_key(), "repo.id", DOCUMENTED_USER_METRICS, require="any")


def repo_metric_counts(events: DataFrame) -> DataFrame:
    """Each repository metric alone, long form, null keys kept."""
    return metric_counts(events, repo_key(), "actor.id", REPO_METRICS)


def user_metric_counts(events: DataFrame) -> DataFrame:
    """Each user metric alone, long form, null keys kept."""
    return metric_counts(events, user_key(), "repo.id", USER_METRICS)


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Issue and pull-request events per repo-day, each event id counted once."""
    return event_counts(
        events, repo_key(), {"issues": "IssuesEvent", "pull_requests": "PullRequestEvent"}
    )


def rename_stable_repo_report(events: DataFrame) -> DataFrame:
    """The repository report keyed by (repo.id, date): a rename no longer splits a day.

    ``name`` is the smallest non-null name the repository had that day.
    """
    keys = (("repo.id", "id"), (event_date("created_at"), "date"))
    return activity_report(
        events, keys, "actor.id", REPO_METRICS, require="all", carry=(("repo.name", "name"),)
    )


def _one_metric(events: DataFrame, key, counted: str, event_type: str, alias: str) -> DataFrame:
    keyed = events.where(F.col("type") == event_type).select(
        *[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in key], F.col(counted).alias("_v")
    )
    return distinct_count_by(keyed, [n for _, n in key], "_v", alias)


def repo_fork_count(events: DataFrame) -> DataFrame:
    """Distinct actors who forked, per repo-day (null key parts kept)."""
    return _one_metric(events, repo_key(), "actor.id", "ForkEvent", "fork_count")


def repo_issue_count(events: DataFrame) -> DataFrame:
    """Distinct actors with an issue event, per repo-day."""
    return _one_metric(events, repo_key(), "actor.id", "IssuesEvent", "issue_count")


def repo_star_count(events: DataFrame) -> DataFrame:
    """Distinct actors who starred, per repo-day."""
    return _one_metric(events, repo_key(), "actor.id", "WatchEvent", "star_count")


def repo_pull_request_count(events: DataFrame) -> DataFrame:
    """Distinct actors with a pull-request event, per repo-day."""
    return _one_metric(events, repo_key(), "actor.id", "PullRequestEvent", "pull_request_count")


def user_fork_count(events: DataFrame) -> DataFrame:
    """Distinct repositories forked, per user-day."""
    return _one_metric(events, user_key(), "repo.id", "ForkEvent", "fork_count")


def user_issue_count(events: DataFrame) -> DataFrame:
    """Distinct repositories with an issue event, per user-day."""
    return _one_metric(events, user_key(), "repo.id", "IssuesEvent", "issue_count")


def user_star_count(events: DataFrame) -> DataFrame:
    """Distinct repositories starred, per user-day."""
    return _one_metric(events, user_key(), "repo.id", "WatchEvent", "star_count")


def latest_bot_verdicts(reviews: DataFrame) -> DataFrame:
    """Per reviewed actor, ``is_bot`` of its latest decided review (ties: greatest review id)."""
    return (
        reviews.where(F.col("is_bot").isNotNull())
        .groupBy("actor_id")
        .agg(F.max_by("is_bot", F.struct("reviewed_at", "review_id")).alias("is_bot"))
    )


def user_report_without_bots(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """The user report without actors whose latest decided review says automation."""
    bots = latest_bot_verdicts(reviews).where(F.col("is_bot")).select(F.col("actor_id").alias("id"))
    return user_daily_report(events).join(bots, "id", "left_anti")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_DATE = sql_event_date("created_at")


def _wide_sql(key: str, counted: str, metrics: dict[str, str], require_all: bool) -> str:
    key_exprs = {
        "repo": ("repo.id AS id", "repo.name AS name"),
        "user": ("actor.id AS id", "actor.login AS login"),
        "repo_only": ("repo.id AS id",),
    }[key]
    names = [k.split(" AS ")[1] for k in key_exprs] + ["date"]
    types = ", ".join(f"'{t}'" for t in dict.fromkeys(metrics.values()))
    counts = ",\n  ".join(
        f"COUNT(DISTINCT v) FILTER (WHERE type = '{t}') AS {m}" for m, t in metrics.items()
    )
    having = ""
    where = ""
    if require_all:
        having = "HAVING " + " AND ".join(
            f"COUNT(*) FILTER (WHERE type = '{t}') > 0" for t in dict.fromkeys(metrics.values())
        )
        where = "WHERE " + " AND ".join(f"{n} IS NOT NULL" for n in names)
    return f"""
WITH ev AS (
  SELECT {", ".join(key_exprs)}, {_DATE} AS date, type, {counted} AS v
  FROM activity_events WHERE type IN ({types}))
SELECT {", ".join(names)},
  {counts}
FROM ev {where}
GROUP BY {", ".join(names)}
{having}
"""


REPO_DAILY_REPORT_SQL = _wide_sql("repo", "actor.id", REPO_METRICS, True)
USER_DAILY_REPORT_SQL = _wide_sql("user", "repo.id", USER_METRICS, True)
REPO_DAILY_ZERO_FILLED_SQL = _wide_sql("repo", "actor.id", REPO_METRICS, False)
USER_DAILY_WITH_PULL_REQUESTS_SQL = _wide_sql("user", "repo.id", DOCUMENTED_USER_METRICS, False)
DAILY_EVENT_COUNTS_SQL = _wide_sql(
    "repo", "id", {"issues": "IssuesEvent", "pull_requests": "PullRequestEvent"}, False
)


def _long_sql(key_exprs: tuple[str, str], counted: str, metrics: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{t}' THEN '{m}'" for m, t in metrics.items())
    types = ", ".join(f"'{t}'" for t in metrics.values())
    names = [k.split(" AS ")[1] for k in key_exprs] + ["date"]
    return f"""
SELECT {", ".join(key_exprs)}, {_DATE} AS date,
  CASE type {cases} END AS metric, COUNT(DISTINCT {counted}) AS n
FROM activity_events WHERE type IN ({types})
GROUP BY ALL
"""


REPO_METRIC_COUNTS_SQL = _long_sql(("repo.id AS id", "repo.name AS name"), "actor.id", REPO_METRICS)
USER_METRIC_COUNTS_SQL = _long_sql(("actor.id AS id", "actor.login AS login"), "repo.id", USER_METRICS)

RENAME_STABLE_REPO_REPORT_SQL = f"""
WITH ev AS (
  SELECT repo.id AS id, repo.name AS name, {_DATE} AS date, type, actor.id AS v
  FROM activity_events
  WHERE type IN ('ForkEvent', 'IssuesEvent', 'WatchEvent', 'PullRequestEvent'))
SELECT id, date, MIN(name) AS name,
  COUNT(DISTINCT v) FILTER (WHERE type = 'ForkEvent') AS fork_count,
  COUNT(DISTINCT v) FILTER (WHERE type = 'IssuesEvent') AS issue_count,
  COUNT(DISTINCT v) FILTER (WHERE type = 'WatchEvent') AS star_count,
  COUNT(DISTINCT v) FILTER (WHERE type = 'PullRequestEvent') AS pull_request_count
FROM ev WHERE id IS NOT NULL AND date IS NOT NULL
GROUP BY id, date
HAVING COUNT(*) FILTER (WHERE type = 'ForkEvent') > 0
   AND COUNT(*) FILTER (WHERE type = 'IssuesEvent') > 0
   AND COUNT(*) FILTER (WHERE type = 'WatchEvent') > 0
   AND COUNT(*) FILTER (WHERE type = 'PullRequestEvent') > 0
"""

USER_REPORT_WITHOUT_BOTS_SQL = f"""
WITH report AS ({USER_DAILY_REPORT_SQL}),
verdict AS (
  SELECT actor_id, arg_max(is_bot, (reviewed_at, review_id)) AS is_bot
  FROM actor_reviews WHERE is_bot IS NOT NULL GROUP BY actor_id)
SELECT r.* FROM report r
WHERE r.id NOT IN (SELECT actor_id FROM verdict WHERE is_bot)
"""

DAILY_REPORT_BACKFILL_SQL = f"""
WITH r AS ({REPO_DAILY_REPORT_SQL}), u AS ({USER_DAILY_REPORT_SQL}),
a AS (SELECT date, COUNT(*) AS n FROM r GROUP BY date), b AS (SELECT date, COUNT(*) AS n FROM u GROUP BY date)
SELECT COALESCE(a.date, b.date) AS date, COALESCE(a.n, 0) AS repo_rows, COALESCE(b.n, 0) AS user_rows
FROM a FULL JOIN b ON a.date = b.date
"""
