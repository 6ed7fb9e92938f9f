"""Metric definitions shared by every job."""

from __future__ import annotations

# Metric column name -> event type it counts. The order is the output order.
REPO_METRICS = {
    "fork_count": "ForkEvent",
    "issue_count": "IssuesEvent",
    "star_count": "WatchEvent",
    "pull_request_count": "PullRequestEvent",
}
# The user report as the code computes it: forks, issues and stars.
USER_METRICS = {k: REPO_METRICS[k] for k in ("fork_count", "issue_count", "star_count")}
# The user report as the documentation describes it: issues, stars and pull requests.
DOCUMENTED_USER_METRICS = {
    k: REPO_METRICS[k] for k in ("issue_count", "star_count", "pull_request_count")
}
TRACKED_TYPES = tuple(REPO_METRICS.values())
