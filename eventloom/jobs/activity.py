"""Analytics jobs over the stored event table: ``(spark, tables) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import events as ops
from eventloom.plans import activity, commits, health, history, payloads, stars, threads
from eventloom.sources.tables import read_table


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "activity_events")


def project_nested(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with its nested actor, repo and org fields as leaf-named columns."""
    return activity.flattened_events(_events(spark, tables))


def with_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the calendar day written in its creation time."""
    ev = _events(spark, tables).select("id", "source_file", "created_at")
    return ops.with_event_date(ev)


def filter_event_type(spark: SparkSession, tables: str, types=None) -> DataFrame:
    """Events of the tracked types (forks, issues, stars, pull requests) only."""
    from pyspark.sql import functions as F

    from eventloom.schema import TRACKED_TYPES

    ev = ops.filter_event_type(_events(spark, tables), types or TRACKED_TYPES)
    return ev.select("id", "type", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"), "source_file")


def filter_date_range(
    spark: SparkSession,
    tables: str,
    start: str = "2024-03-03",
    end: str = "2024-03-09",
    end_mode: str | None = "last_hour",
) -> DataFrame:
    """Events whose written creation hour falls in the hours a date range covers."""
    ev = _events(spark, tables).select("id", "created_at", "source_file")
    return ops.filter_date_range(ev, start, end, end_mode)


def dedup_events(spark: SparkSession, tables: str) -> DataFrame:
    """One copy per event id: the copy that landed first."""
    from pyspark.sql import functions as F

    ev = _events(spark, tables).select(
        "id", "type", "created_at", F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"),
        "source_file", "landed_at",
    )
    return ops.dedup_events(ev).select("id", "type", "created_at", "actor_id", "repo_id", "source_file", "landed_at")


def repo_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return activity.repo_daily_activity(_events(spark, tables))


def top_starred_repos_daily(spark: SparkSession, tables: str) -> DataFrame:
    return activity.top_starred_repos_daily(_events(spark, tables))


def top_active_users_daily(spark: SparkSession, tables: str) -> DataFrame:
    return activity.top_active_users_daily(_events(spark, tables))


def repo_weekly_stars(spark: SparkSession, tables: str) -> DataFrame:
    return activity.repo_weekly_stars(_events(spark, tables))


def repo_lifespan(spark: SparkSession, tables: str) -> DataFrame:
    return activity.repo_lifespan(_events(spark, tables))


def actor_activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    return activity.actor_activity_profile(_events(spark, tables))


def bot_activity_share(spark: SparkSession, tables: str) -> DataFrame:
    return activity.bot_activity_share(_events(spark, tables))


def org_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return activity.org_daily_activity(_events(spark, tables))


def repo_renames(spark: SparkSession, tables: str) -> DataFrame:
    return activity.repo_renames(_events(spark, tables))


def actor_renames(spark: SparkSession, tables: str) -> DataFrame:
    return activity.actor_renames(_events(spark, tables))


def actor_weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    return activity.actor_weekly_retention(_events(spark, tables))


def star_spike_days(spark: SparkSession, tables: str) -> DataFrame:
    return activity.star_spike_days(_events(spark, tables))


def star_fork_conversion(spark: SparkSession, tables: str) -> DataFrame:
    return activity.star_fork_conversion(_events(spark, tables))


def hourly_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    return activity.hourly_type_mix(_events(spark, tables))


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    return activity.late_arrival_report(_events(spark, tables))


def created_at_quality(spark: SparkSession, tables: str) -> DataFrame:
    return activity.created_at_quality(_events(spark, tables))


def new_repositories_daily(spark: SparkSession, tables: str) -> DataFrame:
    return activity.new_repositories_daily(_events(spark, tables))


def actor_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return activity.actor_sessions(_events(spark, tables))


def pull_request_outcomes_daily(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.pull_request_outcomes_daily(_events(spark, tables))


def issue_open_close_daily(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.issue_open_close_daily(_events(spark, tables))


def push_commit_volume(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.push_commit_volume(_events(spark, tables))


def release_cadence_weekly(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.release_cadence_weekly(_events(spark, tables))


def issue_comment_threads(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.issue_comment_threads(_events(spark, tables))


def payload_key_drift(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.payload_key_drift(_events(spark, tables))


def title_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.title_word_counts(_events(spark, tables))


def commit_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every commit of every push, with its author and message."""
    return commits.commit_table(_events(spark, tables))


def repo_bus_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, the fewest authors who together wrote at least half of its commits."""
    return commits.bus_factor(commits.commit_table(_events(spark, tables), ["sha", "author_email"]))


def entity_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which name each repository and actor carried from when until when."""
    return history.name_history(_events(spark, tables))


def refetch_differences(spark: SparkSession, tables: str) -> DataFrame:
    """What each file that was fetched again changed against the fetch before it."""
    return history.refetch_differences(_events(spark, tables))


def thread_lifecycles(spark: SparkSession, tables: str) -> DataFrame:
    """When every issue and pull request was opened, first answered and closed, and whether it was merged."""
    return threads.thread_lifecycles(_events(spark, tables))


def suspicious_star_report(spark: SparkSession, tables: str, min_common: int = 3) -> DataFrame:
    """Per repository, how many stargazers did nothing else, and how many starred in step with another account."""
    return stars.suspicious_stars(_events(spark, tables), min_common)


def repo_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per repository, a scorecard of its answers, merges, contributors and dependence on few people."""
    return health.repo_health(_events(spark, tables))
