"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

Each uses Spark's built-in mergeable sketches, so partial results are built
map-side and only sketches (not rows) are shuffled:

* ``hll_sketch_agg`` - a HyperLogLog sketch that starts as a short list of
  hashes, so the many small groups cost few bytes and are near exact;
* ``percentile_approx`` - a Greenwald-Khanna quantile summary per group.
* ``approx_top_k`` - a frequent-items summary that tracks a fixed number of
  items, whatever the number of distinct ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import created_utc, event_date, ntz_epoch_micros


def approx_daily_stargazers(events: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct stargazers per (repo id, day) with a star by a known actor.

    The relative standard error of a large group is about ``1.04 / sqrt(2 ** log2_buckets)``, 0.8% by default.
    """
    stars = events.where((F.col("type") == "WatchEvent") & F.col("actor.id").isNotNull()).select(
        F.col("repo.id").alias("repo_id"), event_date("created_at").alias("date"), F.col("actor.id").alias("actor_id")
    )
    return (
        stars.where(F.col("date").isNotNull())
        .groupBy("repo_id", "date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", log2_buckets)).cast("double").alias("est_stars"))
    )


def heavy_hitter_repos(events: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Per day, the repositories with about ``min_share`` of the day's distinct events or more, and that share.

    A day's summary tracks at most ``tracked`` repositories, so its memory is
    bounded. A count is off by less than 4 / ``tracked`` of the day's events.
    The limit is three quarters of ``min_share``: with the default, every
    repository with one percent is found, and none with half a percent.
    """
    distinct = (
        events.select("id", event_date("created_at").alias("date"), F.col("repo.id").alias("repo_id"))
        .where(F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("repo_id").isNotNull())
        .dropDuplicates(["id"])
    )
    limit = 0.75 * min_share
    most = F.call_function("approx_top_k", "repo_id", F.lit(math.ceil(1 / limit)), F.lit(tracked))
    days = distinct.groupBy("date").agg(F.count(F.lit(1)).alias("total"), most.alias("most"))
    shares = days.select("date", "total", F.inline("most")).select("date", F.col("item").alias("repo_id"), (F.col("count") / F.col("total")).alias("est_share"))
    return shares.where(F.col("est_share") >= limit)


def landing_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per creation day (UTC), approximate p50/p90/p99 of seconds from creation to first landing.

    One row per distinct event id first: its earliest landing time and its
    creation instant (offset applied); ids whose creation time cannot be read
    drop out. ``accuracy`` bounds the rank error of each quantile by 1/accuracy.
    """
    per_id = events.select("id", "landed_at", created_utc("created_at").alias("created")).groupBy("id").agg(
        F.min("landed_at").alias("landed_at"), F.min("created").alias("created")
    )
    delays = per_id.where(F.col("created").isNotNull() & F.col("landed_at").isNotNull()).select(
        F.to_date("created").alias("date"),
        ((ntz_epoch_micros("landed_at") - ntz_epoch_micros("created")) / F.lit(1_000_000.0)).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("date").agg(q.alias("q")).select(
        "date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
