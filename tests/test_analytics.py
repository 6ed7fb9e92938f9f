"""Approximate, graph and learned jobs against exact or brute-force computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventloom.plans import graphs, sketches
from eventloom.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _events(spark, folder):
    return read_table(spark, folder, "activity_events")


def test_stargazer_estimates_hold_for_many_small_groups_and_a_large_one(spark):
    def stars(n_repos, n_actors, first_repo):
        return spark.range(n_repos * n_actors).select(
            F.lit("WatchEvent").alias("type"),
            F.lit("2024-03-01T10:00:00Z").alias("created_at"),
            F.struct(F.col("id").alias("id")).alias("actor"),
            F.struct((F.col("id") % n_repos + first_repo).alias("id")).alias("repo"),
        )

    events = stars(20_000, 10, 0).union(stars(1, 200_000, 20_000))
    estimates = sketches.approx_daily_stargazers(events)
    exact = F.when(F.col("repo_id") < 20_000, 10).otherwise(200_000)
    assert estimates.count() == 20_001
    assert estimates.where(F.abs(F.col("est_stars") - exact) > 0.05 * exact).count() == 0


HEAVY_SQL = """
WITH d AS (SELECT DISTINCT ON (id) id, {date} AS date, repo.id AS repo_id FROM activity_events
           WHERE id IS NOT NULL AND {date} IS NOT NULL AND repo.id IS NOT NULL),
c AS (SELECT date, repo_id, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT date, repo_id, n / SUM(n) OVER (PARTITION BY date) AS share FROM c
"""


def test_heavy_hitters_among_many_repositories(spark):
    """More repositories than the summary tracks: three with 2, 1 and 0.4 percent of a day's events, the rest with one each."""
    events = spark.range(50_000).select(
        F.col("id").cast("string").alias("id"),
        F.lit("2024-03-01T00:00:00Z").alias("created_at"),
        F.struct(F.expr("CASE WHEN id < 1000 THEN -1 WHEN id < 1500 THEN -2 WHEN id < 1700 THEN -3 ELSE id END").alias("id")).alias("repo"),
    )
    found = {r.repo_id: r.est_share for r in sketches.heavy_hitter_repos(events.union(events), tracked=4000).collect()}
    assert found.keys() == {-1, -2} and abs(found[-1] - 0.02) < 0.001 and abs(found[-2] - 0.01) < 0.001


def _edges(spark, folder):
    return [(r.child, r.parent) for r in graphs.fork_edges(_events(spark, folder)).collect()]
