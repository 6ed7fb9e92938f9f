"""Names over time, re-fetched files, threads, commits and stars in step, against DuckDB and on rows made for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from eventloom.plans import commits, health, history, threads
EVENT = (
    "id string, type string, actor struct<id: long, login: string>, repo struct<id: long, name: string>, payload string, public boolean,"
    " created_at string, org struct<id: long, login: string>, source_file string, landed_at timestamp"
)


@pytest.fixture
def events(spark):
    """Makes events from dicts of the fields that matter."""

    def make(*rows):
        full = []
        for i, r in enumerate(rows):
            payload = r.get("payload", {})
            full.append(
                (
                    str(r.get("id", i)),
                    r.get("type"),
                    (r.get("actor", 1), r.get("login", "ann")),
                    (r.get("repo", 9), r.get("name", "a/b")),
                    payload if isinstance(payload, str) else json.dumps(payload),
                    True,
                    r.get("at", "2024-03-01T00:00:00Z"),
                    None,
                    r.get("file", "h_1"),
                    dt.datetime(2024, 3, r.get("landed", 1)),
                )
            )
        return spark.createDataFrame(full, EVENT)

    return make


def day(text):
    return dt.datetime.fromisoformat(text)


def test_names_come_back_and_share_an_instant(events):
    seen = [
        ("2024-03-03T10:00:00Z", "new"),
        ("2024-03-01T10:00:00Z", "old"),
        ("2024-03-01T12:00:00+02:00", "also"),  # the same instant: the smaller name counts
        ("2024-03-02T10:00:00Z", "also"),
        ("2024-03-05T10:00:00Z", "also"),
        ("2024-03-05T11:00:00Z", "also"),
        ("not a time", "never"),
        ("2024-03-06T10:00:00Z", None),
    ]
    found = history.name_history(events(*[{"at": t, "name": n} for t, n in seen])).where("entity = 'repository'").orderBy("valid_from")
    first, second, third = day("2024-03-01 10:00"), day("2024-03-03 10:00"), day("2024-03-05 10:00")
    assert [tuple(r)[2:] for r in found.collect()] == [("also", first, second), ("new", second, third), ("also", third, None)]


def test_every_kind_of_difference_between_fetches(events):
    first = [{"id": i, "file": "h_1", "landed": 1, "login": None} for i in range(5)]
    second = [{"id": i, "file": "h_2", "landed": 3, "login": None if i < 3 else "x"} for i in (1, 2, 2, 3, 4, 5)]
    third = [{"id": 1, "file": "h_0", "landed": 4, "login": None, "name": None}]
    alone = [{"id": 1, "file": "other", "landed": 9}]
    found = history.refetch_differences(events(*first, *second, *third, *alone)).orderBy("source_file").collect()
    assert [tuple(r) for r in found] == [("h", "h_0", "h_2", 4, 0, 1, 0), ("h", "h_2", "h_1", 1, 1, 2, 2)]


def test_commits_among_other_values(events):
    good = {"sha": "a", "message": " two\nlines é", "author": {"name": "Ann", "email": None}}
    pushes = [
        {"ref": "refs/heads/refs/heads/x", "commits": [1, good, None, [good], {"author": 5}]},
        {"ref": "main", "commits": [good, {}]},
        {"commits": good},
        {"commits": []},
        "no json",
    ]
    rows = [{"type": "PushEvent", "payload": p} for p in pushes] + [{"type": "IssuesEvent", "payload": pushes[1]}]
    found = commits.commit_table(events(*rows, {**rows[1], "id": 1, "landed": 2, "repo": 8})).orderBy("event_id", "position").collect()
    text = ("a", "Ann", None, " two\nlines é")
    assert [(r.event_id, r.position, r.repo_id, r.branch, *r[5:]) for r in found] == [
        ("0", 2, 9, "refs/heads/x", *text),
        ("0", 5, 9, "refs/heads/x", None, None, None, None),
        ("1", 1, 9, "main", *text),
        ("1", 2, 9, "main", None, None, None, None),
    ]


def test_bus_factor_of_many_repositories(spark):
    rng = random.Random(3)
    written = {r: [rng.choice([1, 1, 1, 2, 3, 7, 40]) for _ in range(rng.randrange(1, 30))] for r in range(150)}
    rows = [(r, f"{a}@x", f"{a}-{c}") for r, authors in written.items() for a, n in enumerate(authors) for c in range(n)]
    odd = [(None, "a", "b"), (1, None, "b"), (1, "a", None), rows[0]]
    found = commits.bus_factor(spark.createDataFrame(rows + odd, "repo_id long, author_email string, sha string")).collect()

    def fewest(authors):
        sums = itertools.accumulate(sorted(authors, reverse=True))
        return next(k for k, s in enumerate(sums, 1) if 2 * s >= sum(authors))

    assert {r.repo_id: tuple(r)[1:] for r in found} == {r: (len(a), sum(a), fewest(a)) for r, a in written.items()}


def test_later_events_cancel_earlier_ones(events):
    def issue(hour, action, actor=1, number=1):
        return {"type": "IssuesEvent", "at": f"2024-03-01T{hour:02}:00:00Z", "actor": actor, "payload": {"action": action, "issue": {"number": number}}}

    def comment(hour, actor, number=1):
        return {**issue(hour, "created", actor, number), "type": "IssueCommentEvent"}

    def pull(hour, action, merged=False, number=1):
        return {**issue(hour, action), "type": "PullRequestEvent", "payload": {"action": action, "number": number, "pull_request": {"merged": merged}}}

    rows = [
        *(issue(2, "opened"), comment(1, 5), comment(3, 1), comment(4, None), comment(5, 6), comment(6, 7), issue(7, "closed"), issue(8, "reopened")),
        *(issue(2, "opened", number=2), issue(3, "closed", number=2), comment(2, 5, 2)),
        *(issue(9, "closed", number=3), comment(10, 5, 3)),
        *(pull(1, "opened", number=4), pull(2, "closed", True, 4), issue(3, "closed", number=4), pull(1, "Closed", True, 5)),
        comment(1, 1, number=6),
    ]
    found = threads.thread_lifecycles(events(*rows)).orderBy("number").collect()
    hours = [(r.number, r.kind, *(t and t.hour for t in (r.opened_at, r.first_response_at, r.closed_at)), r.merged) for r in found]
    assert hours == [
        (1, "issue", 2, 5, None, False),
        (2, "issue", 2, 2, 3, False),
        (3, "issue", None, None, 9, False),
        (4, "pull_request", 1, None, 3, True),
        (5, "pull_request", None, None, None, False),
    ]


def test_health_of_a_repository(events):
    def issue(hour, action, number, actor=1, kind="IssuesEvent"):
        at = f"2024-03-{1 + hour // 24:02}T{hour % 24:02}:00:00Z"
        return {"type": kind, "at": at, "actor": actor, "payload": {"action": action, "issue": {"number": number}}}

    answers = [issue(h, "created", n, 5, "IssueCommentEvent") for n, h in ((1, 2), (2, 30))]
    opened = [issue(0, "opened", n) for n in (1, 2)] + [issue(25, "opened", 3), issue(26, "closed", 3), issue(1, "opened", 4, None)]
    other = {"type": "WatchEvent", "repo": 8}
    found = {r.repo_id: tuple(r)[1:] for r in health.repo_health(events(*answers, *opened, other)).collect()}
    assert found == {9: (4, 2, 16.0, 3, 0, 1, 1, None), 8: (0, 0, None, 0, 0, 0, 0, None)}
