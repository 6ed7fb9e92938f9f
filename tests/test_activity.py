"""Activity analytics and row-level operators against their DuckDB statements."""

from __future__ import annotations

import pytest

from eventloom.jobs import activity as jobs


@pytest.mark.parametrize(
    "job", [jobs.bot_activity_share, jobs.late_arrival_report, jobs.pull_request_outcomes_daily, jobs.issue_open_close_daily]
)
def test_event_counts_copy_no_rows(spark, sf001, job):
    assert "Expand" not in job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
