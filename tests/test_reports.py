"""The daily reports against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from eventloom.plans import reports as plans


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_one_aggregation_equals_join_of_metric_tables(spark, request, which):
    from eventloom.operators.metrics import join_metrics
    from eventloom.sources.tables import read_table
    from tests.compare import rows_of

    folder = request.getfixturevalue(which)
    ev = read_table(spark, folder, "activity_events")
    repo = join_metrics(
        [plans.repo_fork_count(ev), plans.repo_issue_count(ev), plans.repo_star_count(ev), plans.repo_pull_request_count(ev)],
        ["id", "name", "date"],
    )
    user = join_metrics([plans.user_fork_count(ev), plans.user_issue_count(ev), plans.user_star_count(ev)], ["id", "login", "date"])
    assert rows_of(repo) == rows_of(plans.repo_daily_report(ev))
    assert rows_of(user) == rows_of(plans.user_daily_report(ev))


def test_reports_plan_one_scan_no_join_no_expand(spark, sf001):
    from eventloom.sources.tables import read_table

    ev = read_table(spark, sf001, "activity_events")
    for df in (plans.repo_daily_report(ev), plans.user_daily_report(ev)):
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("Relation ") == 1
        assert "Join" not in text and "Expand" not in text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_ignore_copies_and_partitioning(spark, request, which):
    from eventloom.sources.tables import read_table
    from tests.compare import rows_of

    folder = request.getfixturevalue(which)
    ev = read_table(spark, folder, "activity_events")
    doubled = ev.unionByName(ev).repartition(13)
    for report in (plans.repo_daily_report, plans.user_daily_report):
        assert rows_of(report(doubled)) == rows_of(report(ev))
    full = {tuple(r)[:3]: r for r in plans.repo_daily_zero_filled(ev).collect()}
    for r in plans.repo_daily_report(ev).collect():
        assert full[tuple(r)[:3]] == r
