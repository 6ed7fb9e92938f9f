"""Activity analytics over the event table.

Every function takes an event DataFrame in the stored ``activity_events``
layout and returns its result lazily. Counts of events are counts of distinct
event ids, so re-fetched and repeated copies count once. The ``*_SQL``
constants state the same results in DuckDB SQL over a view ``activity_events``.

Scale notes: aggregations are keyed by entity and day, so the input shuffle
combines map-side and a hot repository or bot only adds partial rows. Rankings
use ``row_number() <= k``, which Spark turns into a per-partition group limit
before the exchange. Per-actor orderings (sessions) are split by hour first so
one busy account cannot land all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.dates import (
    created_hour,
    created_utc,
    epoch_ntz,
    event_date,
    ntz_epoch_micros,
    sql_created_hour,
    sql_event_date,
    week_start,
)
from eventloom.operators.events import NESTED_FIELDS, project_nested
from eventloom.operators.metrics import flagged_event_counts

_D = sql_event_date("created_at")
_H = sql_created_hour("created_at")


def _dated(events: DataFrame, *cols) -> DataFrame:
    """Project ``cols`` plus the event date; rows without a readable date drop out."""
    return events.select(*cols, event_date("created_at").alias("date")).where(F.col("date").isNotNull())


# --- row-level views ---------------------------------------------------------

def flattened_events(events: DataFrame) -> DataFrame:
    """Nested actor, repo and org fields as plain leaf-named columns, one row per row."""
    return project_nested(events, NESTED_FIELDS, keep=("id", "type", "created_at"))


PROJECT_NESTED_SQL = """
SELECT id, type, created_at, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name, org.login AS org_login
FROM activity_events
"""

WITH_EVENT_DATE_SQL = f"SELECT id, source_file, created_at, {_D} AS date FROM activity_events"

FILTER_EVENT_TYPE_SQL = """
SELECT id, type, actor.id AS actor_id, repo.id AS repo_id, source_file FROM activity_events
WHERE type IN ('ForkEvent', 'IssuesEvent', 'WatchEvent', 'PullRequestEvent')
"""

DEDUP_EVENTS_SQL = """
SELECT id, type, created_at, actor_id, repo_id, source_file, landed_at FROM (
  SELECT id, type, created_at, actor.id AS actor_id, repo.id AS repo_id, source_file, landed_at,
         row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file) AS rn
  FROM activity_events
) WHERE rn = 1
"""


# --- per repository and day ----------------------------------------------------

def repo_daily_activity(events: DataFrame) -> DataFrame:
    """Per (repo id, day): distinct events, distinct actors and distinct actors per tracked type.

    Six distinct counts in one aggregate would make Spark copy every row six
    times (an ``Expand``). Instead the ids are deduplicated once per group and
    the actors once per (group, actor) with a flag per tracked type, and the
    two small aggregates are joined on the group (null-safe, as a null repo id
    is a group of its own).
    """
    ev = _dated(events, F.col("repo.id").alias("repo_id"), "id", "type", F.col("actor.id").alias("actor_id"))
    per_type = {"stars": "WatchEvent", "forks": "ForkEvent", "issues": "IssuesEvent", "pull_requests": "PullRequestEvent"}
    events_per_group = ev.groupBy("repo_id", "date").agg(F.count_distinct("id").alias("events"))
    per_actor = (
        ev.where(F.col("actor_id").isNotNull())
        .groupBy("repo_id", "date", "actor_id")
        .agg(*[F.max(F.col("type") == t).alias(n) for n, t in per_type.items()])
    )
    actors = per_actor.groupBy(F.col("repo_id").alias("r"), F.col("date").alias("d")).agg(
        F.count(F.lit(1)).alias("actors"), *[F.count_if(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in per_type]
    )
    joined = events_per_group.join(
        actors, events_per_group["repo_id"].eqNullSafe(actors["r"]) & (events_per_group["date"] == actors["d"]), "left"
    )
    return joined.select(
        "repo_id", "date", "events",
        *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in ("actors", *per_type)],
    )


REPO_DAILY_ACTIVITY_SQL = f"""
WITH ev AS (SELECT repo.id AS repo_id, {_D} AS date, id, type, actor.id AS actor_id FROM activity_events)
SELECT repo_id, date, COUNT(DISTINCT id) AS events, COUNT(DISTINCT actor_id) AS actors,
  COUNT(DISTINCT actor_id) FILTER (WHERE type = 'WatchEvent') AS stars,
  COUNT(DISTINCT actor_id) FILTER (WHERE type = 'ForkEvent') AS forks,
  COUNT(DISTINCT actor_id) FILTER (WHERE type = 'IssuesEvent') AS issues,
  COUNT(DISTINCT actor_id) FILTER (WHERE type = 'PullRequestEvent') AS pull_requests
FROM ev WHERE date IS NOT NULL GROUP BY repo_id, date
"""


def daily_stars(events: DataFrame) -> DataFrame:
    """Distinct stargazers per (repo id, day), for repo-days with a star by a known actor."""
    ev = _dated(events.where(F.col("type") == "WatchEvent"), F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
    return ev.where(F.col("actor_id").isNotNull()).groupBy("repo_id", "date").agg(F.count_distinct("actor_id").alias("stars"))


def top_per_day(df: DataFrame, score: str, entity: str, k: int = 10) -> DataFrame:
    """The ``k`` best entities per day by ``score`` descending, ties by smaller entity id."""
    w = Window.partitionBy("date").orderBy(F.col(score).desc(), F.col(entity).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select("date", "rank", entity, score)


def top_starred_repos_daily(events: DataFrame, k: int = 10) -> DataFrame:
    return top_per_day(daily_stars(events), "stars", "repo_id", k)


TOP_STARRED_REPOS_DAILY_SQL = f"""
WITH s AS (
  SELECT repo.id AS repo_id, {_D} AS date, COUNT(DISTINCT actor.id) AS stars
  FROM activity_events WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND {_D} IS NOT NULL
  GROUP BY ALL),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY stars DESC, repo_id) AS INTEGER) AS rank,
             repo_id, stars FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def top_active_users_daily(events: DataFrame, k: int = 10) -> DataFrame:
    ev = _dated(events, F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"))
    per = ev.where(F.col("actor_id").isNotNull()).groupBy("actor_id", "date").agg(F.count_distinct("repo_id").alias("repos"))
    return top_per_day(per, "repos", "actor_id", k)


TOP_ACTIVE_USERS_DAILY_SQL = f"""
WITH s AS (
  SELECT actor.id AS actor_id, {_D} AS date, COUNT(DISTINCT repo.id) AS repos
  FROM activity_events WHERE actor.id IS NOT NULL AND {_D} IS NOT NULL GROUP BY ALL),
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY repos DESC, actor_id) AS INTEGER) AS rank,
             actor_id, repos FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def repo_weekly_stars(events: DataFrame) -> DataFrame:
    ev = _dated(events.where(F.col("type") == "WatchEvent"), F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
    return (
        ev.where(F.col("actor_id").isNotNull())
        .groupBy("repo_id", week_start("date").alias("week_start"))
        .agg(F.count_distinct("actor_id").alias("stars"))
    )


REPO_WEEKLY_STARS_SQL = f"""
SELECT repo.id AS repo_id, CAST(date_trunc('week', {_D}) AS DATE) AS week_start, COUNT(DISTINCT actor.id) AS stars
FROM activity_events WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND {_D} IS NOT NULL
GROUP BY ALL
"""


def repo_lifespan(events: DataFrame) -> DataFrame:
    ev = _dated(events, F.col("repo.id").alias("repo_id"), "id")
    return ev.groupBy("repo_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").cast("int").alias("active_days"),
        F.count_distinct("id").alias("events"),
    )


REPO_LIFESPAN_SQL = f"""
SELECT repo.id AS repo_id, MIN({_D}) AS first_date, MAX({_D}) AS last_date,
  CAST(COUNT(DISTINCT {_D}) AS INTEGER) AS active_days, COUNT(DISTINCT id) AS events
FROM activity_events WHERE {_D} IS NOT NULL GROUP BY repo.id
"""


# --- per actor -----------------------------------------------------------------

def actor_activity_profile(events: DataFrame) -> DataFrame:
    """Per actor: distinct events and repos, first and last day, and the most frequent type."""
    ev = events.select(
        F.col("actor.id").alias("actor_id"), "id", "type", F.col("repo.id").alias("repo_id"),
        event_date("created_at").alias("date"),
    ).where(F.col("actor_id").isNotNull())
    totals = ev.groupBy("actor_id").agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    per_type = ev.where(F.col("type").isNotNull()).groupBy("actor_id", "type").agg(F.count_distinct("id").alias("n"))
    top = per_type.groupBy("actor_id").agg(
        F.min_by("type", F.struct((-F.col("n")).alias("neg_n"), F.col("type"))).alias("top_type")
    )
    return totals.join(top, "actor_id", "left").select("actor_id", "events", "repos", "first_date", "last_date", "top_type")


ACTOR_ACTIVITY_PROFILE_SQL = f"""
WITH ev AS (SELECT actor.id AS actor_id, id, type, repo.id AS repo_id, {_D} AS date
            FROM activity_events WHERE actor.id IS NOT NULL),
t AS (SELECT actor_id, type, COUNT(DISTINCT id) AS n FROM ev WHERE type IS NOT NULL GROUP BY ALL),
top AS (SELECT actor_id, arg_min(type, (-n, type)) AS top_type FROM t GROUP BY actor_id)
SELECT actor_id, COUNT(DISTINCT id) AS events, COUNT(DISTINCT repo_id) AS repos,
  MIN(date) AS first_date, MAX(date) AS last_date, ANY_VALUE(top.top_type) AS top_type
FROM ev LEFT JOIN top USING (actor_id) GROUP BY actor_id
"""


def bot_activity_share(events: DataFrame) -> DataFrame:
    ev = _dated(events, "id", F.col("actor.login").alias("login"))
    counts = flagged_event_counts(ev, ["date"], {"events": F.lit(True), "bot_events": F.col("login").endswith("[bot]")})
    return counts.withColumn("share", F.col("bot_events") / F.col("events"))


BOT_ACTIVITY_SHARE_SQL = f"""
SELECT {_D} AS date, COUNT(DISTINCT id) AS events,
  COUNT(DISTINCT id) FILTER (WHERE suffix(actor.login, '[bot]')) AS bot_events,
  COUNT(DISTINCT id) FILTER (WHERE suffix(actor.login, '[bot]')) / COUNT(DISTINCT id) AS share
FROM activity_events WHERE {_D} IS NOT NULL GROUP BY ALL
"""


def org_daily_activity(events: DataFrame) -> DataFrame:
    ev = _dated(
        events.where(F.col("org").isNotNull()),
        F.col("org.id").alias("org_id"), F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"), "id",
    )
    return ev.groupBy("org_id", "date").agg(
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_id").alias("actors"),
        F.count_distinct("id").alias("events"),
    )


ORG_DAILY_ACTIVITY_SQL = f"""
SELECT org.id AS org_id, {_D} AS date, COUNT(DISTINCT repo.id) AS repos,
  COUNT(DISTINCT actor.id) AS actors, COUNT(DISTINCT id) AS events
FROM activity_events WHERE org IS NOT NULL AND {_D} IS NOT NULL GROUP BY ALL
"""


def _renames(events: DataFrame, id_path: str, name_path: str, id_name: str, n_name: str, list_name: str) -> DataFrame:
    names = (
        events.select(F.col(id_path).alias(id_name), F.col(name_path).alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .groupBy(id_name)
        .agg(F.array_sort(F.collect_list("v")).alias(list_name))
    )
    return names.withColumn(n_name, F.size(list_name)).where(F.col(n_name) >= 2).select(id_name, n_name, list_name)


def repo_renames(events: DataFrame) -> DataFrame:
    """Repositories seen under two or more names, names sorted by code point."""
    return _renames(events, "repo.id", "repo.name", "repo_id", "n_names", "names")


def actor_renames(events: DataFrame) -> DataFrame:
    """Actors seen under two or more logins, logins sorted by code point."""
    return _renames(events.where(F.col("actor.id").isNotNull()), "actor.id", "actor.login", "actor_id", "n_logins", "logins")


REPO_RENAMES_SQL = """
SELECT repo.id AS repo_id, CAST(COUNT(DISTINCT repo.name) AS INTEGER) AS n_names,
  list_sort(list(DISTINCT repo.name)) AS names
FROM activity_events WHERE repo.name IS NOT NULL GROUP BY repo.id HAVING COUNT(DISTINCT repo.name) >= 2
"""

ACTOR_RENAMES_SQL = """
SELECT actor.id AS actor_id, CAST(COUNT(DISTINCT actor.login) AS INTEGER) AS n_logins,
  list_sort(list(DISTINCT actor.login)) AS logins
FROM activity_events WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL
GROUP BY actor.id HAVING COUNT(DISTINCT actor.login) >= 2
"""


def actor_weekly_retention(events: DataFrame) -> DataFrame:
    """Cohorts by first active week; actors of each cohort active ``week_offset`` weeks later.

    The cohort comes from a window per actor over its distinct active weeks,
    which are bounded by the span in weeks, not by the actor's volume.
    """
    weeks = (
        _dated(events, F.col("actor.id").alias("actor_id"))
        .where(F.col("actor_id").isNotNull())
        .select("actor_id", week_start("date").alias("week"))
        .distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("actor_id"))
    return (
        weeks.withColumn("cohort_week", cohort)
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("actor_id").alias("actors"))
    )


ACTOR_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT actor.id AS actor_id, CAST(date_trunc('week', {_D}) AS DATE) AS week
           FROM activity_events WHERE actor.id IS NOT NULL AND {_D} IS NOT NULL),
c AS (SELECT actor_id, week, MIN(week) OVER (PARTITION BY actor_id) AS cohort_week FROM w)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS actors
FROM c GROUP BY ALL
"""


def star_spike_days(events: DataFrame, min_stars: int = 10, factor: float = 3.0) -> DataFrame:
    """Repo-days with at least ``min_stars`` stars and more than ``factor`` x the mean of the 7 days before.

    The previous week is a range window over the day number within each
    repository; days without stars are absent rows and so add 0.
    """
    daily = daily_stars(events).withColumn("day_no", F.datediff("date", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("repo_id").orderBy("day_no").rangeBetween(-7, -1)
    return (
        daily.withColumn("prev_mean", F.coalesce(F.sum("stars").over(w), F.lit(0)).cast("double") / 7.0)
        .where((F.col("stars") >= min_stars) & (F.col("stars") > factor * F.col("prev_mean")))
        .select("repo_id", "date", "stars", "prev_mean")
    )


STAR_SPIKE_DAYS_SQL = f"""
WITH s AS (
  SELECT repo.id AS repo_id, {_D} AS date, COUNT(DISTINCT actor.id) AS stars
  FROM activity_events WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND {_D} IS NOT NULL GROUP BY ALL),
p AS (SELECT a.repo_id, a.date, a.stars,
        COALESCE((SELECT SUM(b.stars) FROM s b WHERE b.repo_id = a.repo_id
                  AND b.date BETWEEN a.date - 7 AND a.date - 1), 0) / 7.0 AS prev_mean
      FROM s a WHERE a.stars >= 10)
SELECT repo_id, date, stars, CAST(prev_mean AS DOUBLE) AS prev_mean FROM p WHERE stars > 3 * prev_mean
"""


def star_fork_conversion(events: DataFrame) -> DataFrame:
    """Per repository: stargazers, forkers, and stargazers who also forked."""
    per_actor = (
        events.where(F.col("type").isin("WatchEvent", "ForkEvent") & F.col("actor.id").isNotNull())
        .select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"), "type")
        .groupBy("repo_id", "actor_id")
        .agg(F.max(F.col("type") == "WatchEvent").alias("starred"), F.max(F.col("type") == "ForkEvent").alias("forked"))
    )
    return (
        per_actor.groupBy("repo_id")
        .agg(
            F.count_if("starred").alias("stargazers"),
            F.count_if("forked").alias("forkers"),
            F.count_if(F.col("starred") & F.col("forked")).alias("starred_and_forked"),
        )
        .where(F.col("stargazers") > 0)
        .withColumn("conversion", F.col("starred_and_forked") / F.col("stargazers"))
    )


STAR_FORK_CONVERSION_SQL = """
WITH a AS (
  SELECT repo.id AS repo_id, actor.id AS actor_id,
    bool_or(type = 'WatchEvent') AS starred, bool_or(type = 'ForkEvent') AS forked
  FROM activity_events WHERE type IN ('WatchEvent', 'ForkEvent') AND actor.id IS NOT NULL GROUP BY ALL)
SELECT repo_id, COUNT(*) FILTER (WHERE starred) AS stargazers, COUNT(*) FILTER (WHERE forked) AS forkers,
  COUNT(*) FILTER (WHERE starred AND forked) AS starred_and_forked,
  COUNT(*) FILTER (WHERE starred AND forked) / COUNT(*) FILTER (WHERE starred) AS conversion
FROM a GROUP BY repo_id HAVING COUNT(*) FILTER (WHERE starred) > 0
"""


# --- time curves and data quality ---------------------------------------------

def hourly_type_mix(events: DataFrame) -> DataFrame:
    ev = events.select("id", "type", created_hour("created_at").alias("hour_start"))
    return (
        ev.where(F.col("hour_start").isNotNull() & F.col("type").isNotNull())
        .groupBy("hour_start", "type")
        .agg(F.count_distinct("id").alias("events"))
    )


HOURLY_TYPE_MIX_SQL = f"""
SELECT {_H} AS hour_start, type, COUNT(DISTINCT id) AS events
FROM activity_events WHERE {_H} IS NOT NULL AND type IS NOT NULL GROUP BY ALL
"""


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per archive-hour file: events in it, those created in an earlier hour, and the worst delay."""
    from eventloom.functions.dates import archive_hour_start, ntz_epoch_micros

    ev = events.select(
        "id",
        F.substring("source_file", 1, 13).alias("file_hour"),
        created_hour("created_at").alias("created"),
    ).where(F.col("created").isNotNull())
    file_start = archive_hour_start("file_hour")
    late_hours = ((ntz_epoch_micros(file_start) - ntz_epoch_micros("created")) / 3_600_000_000).cast("long")
    is_late = F.col("created") < file_start
    # Copies of an event are merged first, so the counts need no copy of the rows each.
    per_event = ev.groupBy("file_hour", "id").agg(
        F.max(is_late).alias("is_late"), F.max(F.when(is_late, late_hours)).alias("late_hours")
    )
    return per_event.groupBy("file_hour").agg(
        F.count("id").alias("events"),
        F.count_if(F.col("is_late") & F.col("id").isNotNull()).alias("late"),
        F.coalesce(F.max("late_hours"), F.lit(0)).cast("bigint").alias("max_late_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH ev AS (SELECT id, substr(source_file, 1, 13) AS file_hour, {_H} AS created FROM activity_events),
f AS (SELECT id, file_hour, created, strptime(file_hour, '%Y-%m-%d-%H') AS fs FROM ev WHERE created IS NOT NULL)
SELECT file_hour, COUNT(DISTINCT id) AS events, COUNT(DISTINCT id) FILTER (WHERE created < fs) AS late,
  CAST(COALESCE(MAX(date_diff('hour', created, fs)) FILTER (WHERE created < fs), 0) AS BIGINT) AS max_late_hours
FROM f GROUP BY file_hour
"""


def created_at_quality(events: DataFrame) -> DataFrame:
    from eventloom.functions.dates import created_instant, has_numeric_offset

    c = F.col("created_at")
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("nulls"),
        F.count_if(has_numeric_offset(c)).alias("with_offset"),
        F.count_if(c.isNotNull() & created_instant(c).isNull()).alias("unreadable"),
    )


def new_repositories_daily(events: DataFrame) -> DataFrame:
    ref_type = F.get_json_object("payload", "$.ref_type")
    ev = _dated(
        events.where((F.col("type") == "CreateEvent") & (ref_type == "repository")),
        F.col("org.login").alias("org_login"), F.col("repo.id").alias("repo_id"),
    )
    return ev.groupBy("date", "org_login").agg(F.count_distinct("repo_id").alias("repos"))


NEW_REPOSITORIES_DAILY_SQL = f"""
SELECT {_D} AS date, org.login AS org_login, COUNT(DISTINCT repo.id) AS repos
FROM activity_events
WHERE type = 'CreateEvent' AND json_valid(payload)
  AND json_extract_string(payload, '$.ref_type') = 'repository' AND {_D} IS NOT NULL
GROUP BY ALL
"""


# --- sessions -----------------------------------------------------------------

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def actor_sessions(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions per actor: a gap of more than 30 minutes starts a new one.

    Two passes keep any one task small: sessions are first cut inside each
    (actor, UTC hour) bucket, then the bucket sessions of an actor - at most a
    few per hour, however busy the actor - are stitched where the gap between
    them is within the limit.
    """
    # One shuffle on (actor, hour) serves the removal of copies, the first
    # window and the per-bucket aggregate: all three need only that clustering.
    ev = (
        events.select(F.col("actor.id").alias("actor_id"), "id", created_utc("created_at").alias("ts"))
        .where(F.col("actor_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn("t", ntz_epoch_micros("ts"))
        .withColumn("bucket", F.floor(F.col("t") / F.lit(3_600_000_000)))
        .repartition("actor_id", "bucket")
        .dropDuplicates(["actor_id", "bucket", "id", "t"])
    )
    w1 = Window.partitionBy("actor_id", "bucket").orderBy("t")
    local = (
        ev.withColumn("gap", F.col("t") - F.lag("t").over(w1))
        .withColumn("brk", F.when(F.col("gap").isNull() | (F.col("gap") > gap_micros), 1).otherwise(0))
        .withColumn("local_id", F.sum("brk").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("actor_id", "bucket", "local_id")
        .agg(F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n"))
    )
    w2 = Window.partitionBy("actor_id").orderBy("s", "e")
    stitched = (
        local.withColumn("prev_e", F.lag("e").over(w2))
        .withColumn("brk", F.when(F.col("prev_e").isNull() | (F.col("s") - F.col("prev_e") > gap_micros), 1).otherwise(0))
        .withColumn("sid", F.sum("brk").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("actor_id", "sid")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("events"))
    )
    return stitched.select(
        "actor_id",
        F.timestamp_add("MICROSECOND", F.col("s"), epoch_ntz()).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("e"), epoch_ntz()).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
    )


CREATED_AT_QUALITY_SQL = """
SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE created_at IS NULL) AS nulls,
  COUNT(*) FILTER (WHERE regexp_full_match(created_at, '""" + r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}" + """')) AS with_offset,
  COUNT(*) FILTER (WHERE created_at IS NOT NULL AND NOT (
      regexp_full_match(created_at, '""" + r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})" + """')
      AND try_strptime(replace(created_at, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) IS NOT NULL)) AS unreadable
FROM activity_events GROUP BY source_file
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT id, created_at, source_file FROM activity_events
WHERE {_H} IS NOT NULL AND (
  (CAST({_H} AS DATE) >= DATE '2024-03-03' AND CAST({_H} AS DATE) < DATE '2024-03-09')
  OR (CAST({_H} AS DATE) = DATE '2024-03-09' AND hour({_H}) = 23))
"""
