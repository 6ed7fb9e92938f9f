"""Jobs without a DuckDB statement, against plain-Python computations of the same result."""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from eventloom.functions.dates import created_utc, event_date
from eventloom.jobs import activity as jobs
from eventloom.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(spark, folder, *cols):
    return read_table(spark, folder, "activity_events").select(*cols).collect()


def test_title_word_counts(spark, folder):
    rows = _rows(spark, folder, "id", "type", "payload", event_date("created_at").alias("date"))
    words = defaultdict(set)
    for r in rows:
        if r.type not in ("IssuesEvent", "PullRequestEvent") or r.date is None:
            continue
        try:
            p = json.loads(r.payload)
        except ValueError:
            continue
        field = "issue" if r.type == "IssuesEvent" else "pull_request"
        obj = p.get(field) if isinstance(p, dict) else None
        title = obj.get("title") if isinstance(obj, dict) else None
        if not isinstance(title, str):
            continue
        folded = unicodedata.normalize("NFKC", title).casefold()
        for w in regex.split(r"[^\p{L}\p{N}]+", folded):
            if w:
                words[(r.date, w)].add(r.id)
    want = sorted((d, w, len(ids)) for (d, w), ids in words.items())
    got = sorted(tuple(r) for r in jobs.title_word_counts(spark, folder).collect())
    assert got == want


def test_payload_key_drift(spark, folder):
    rows = _rows(spark, folder, "id", "type", "payload")
    per_type, per_key = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.type is None:
            continue
        try:
            p = json.loads(r.payload)
        except ValueError:
            continue
        if not isinstance(p, dict):
            continue
        per_type[r.type].add(r.id)
        for k in p:
            per_key[(r.type, k)].add(r.id)
    want = sorted((t, k, len(ids), len(ids) / len(per_type[t])) for (t, k), ids in per_key.items())
    got = sorted(tuple(r) for r in jobs.payload_key_drift(spark, folder).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_actor_sessions(spark, folder):
    rows = _rows(spark, folder, "id", F.col("actor.id").alias("actor_id"), created_utc("created_at").alias("ts"))
    by_actor = defaultdict(set)
    for r in rows:
        if r.actor_id is not None and r.ts is not None:
            by_actor[r.actor_id].add((r.ts, r.id))
    want = []
    for actor, evs in by_actor.items():
        times = sorted(t for t, _ in evs)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((actor, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((actor, start, prev, n))
    got = jobs.actor_sessions(spark, folder).select("actor_id", "session_start", "session_end", "events")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
