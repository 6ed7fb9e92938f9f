"""Distinct-count metrics per entity and day.

``activity_report`` computes any set of per-type distinct counts as one wide
table from a single scan, without joining one aggregate per metric:

1. keep the tracked types, project the key, the type and the counted id;
2. ``distinct()`` - this first shuffle hashes on the counted id too, so a hot
   repository or bot is spread over many tasks instead of one;
3. group by the key and count each type's (now distinct) ids, with a flag per
   type saying the type occurred; partial aggregation runs map-side;
4. with ``require="all"`` keep the keys that have every type and no null part,
   which is what an inner join of the per-type aggregates would keep.

Counting ``count_distinct`` once per metric would make Spark copy every row
once per metric (an ``Expand``); the two-step form avoids that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_columns(keys: Sequence[tuple[str | Column, str]]) -> list[Column]:
    return [(F.col(k) if isinstance(k, str) else k).alias(name) for k, name in keys]


def activity_report(
    events: DataFrame,
    keys: Sequence[tuple[str | Column, str]],
    counted: str | Column,
    metrics: Mapping[str, str],
    require: str = "all",
    carry: Sequence[tuple[str | Column, str]] = (),
) -> DataFrame:
    """Per key, the number of distinct non-null ``counted`` values of each event type.

    ``keys`` are (expression, output name) pairs; ``metrics`` maps an output
    column to the event type it counts, in output order. ``require="all"``
    keeps keys having every type and, when there are two or more types, no
    null key part (the inner-join reading; a single metric is never joined);
    ``"any"`` keeps every key with at least one of the types, nulls included,
    absent metrics as 0. ``carry`` are (expression, name) pairs of non-key
    attributes reported per key as their smallest non-null value.
    """
    if not metrics:
        raise ValueError("activity_report needs at least one metric")
    if require not in ("all", "any"):
        raise ValueError(f"require must be 'all' or 'any', not {require!r}")
    names = [name for _, name in keys]
    counted_col = F.col(counted) if isinstance(counted, str) else counted
    types = list(dict.fromkeys(metrics.values()))
    narrow = (
        events.where(F.col("type").isin(types))
        .select(
            *_key_columns(keys),
            *_key_columns(carry),
            F.col("type").alias("_type"),
            counted_col.alias("_v"),
        )
        .distinct()
    )
    carried = [F.min(name).alias(name) for _, name in carry]
    aggs = [F.count(F.when(F.col("_type") == t, F.col("_v"))).alias(m) for m, t in metrics.items()]
    flags = [F.max(F.col("_type") == t).alias(f"_has_{i}") for i, t in enumerate(types)]
    out = narrow.groupBy(*names).agg(*carried, *aggs, *flags)
    if require == "all":
        cond = F.lit(True)
        for i in range(len(types)):
            cond = cond & F.col(f"_has_{i}")
        if len(types) > 1:
            for n in names:
                cond = cond & F.col(n).isNotNull()
        out = out.where(cond)
    return out.select(*names, *[name for _, name in carry], *metrics.keys())


def metric_counts(
    events: DataFrame,
    keys: Sequence[tuple[str | Column, str]],
    counted: str | Column,
    metrics: Mapping[str, str],
) -> DataFrame:
    """Each metric alone, in long form: one row per (key, metric) with an event of its type.

    ``n`` is the number of distinct non-null counted values (0 when all are
    null). Null key parts form their own groups.
    """
    names = [name for _, name in keys]
    counted_col = F.col(counted) if isinstance(counted, str) else counted
    type_to_metric = F.create_map(*[x for m, t in metrics.items() for x in (F.lit(t), F.lit(m))])
    return (
        events.where(F.col("type").isin(list(metrics.values())))
        .select(*_key_columns(keys), F.col("type").alias("_type"), counted_col.alias("_v"))
        .distinct()
        .groupBy(*names, "_type")
        .agg(F.count("_v").alias("n"))
        .select(*names, type_to_metric[F.col("_type")].alias("metric"), "n")
    )


def event_counts(
    events: DataFrame,
    keys: Sequence[tuple[str | Column, str]],
    metrics: Mapping[str, str],
    id_col: str = "id",
) -> DataFrame:
    """Per key, the number of distinct event ids of each type (events, not people).

    One row per key with at least one of the types; null key parts are kept.
    """
    return activity_report(events, keys, id_col, metrics, require="any")


def flagged_event_counts(
    events: DataFrame, keys: Sequence[str], flags: Mapping[str, str | Column], id_col: str = "id"
) -> DataFrame:
    """Per key, the number of distinct non-null event ids with a row for which each flag holds.

    The rows of one event are merged first, an event having every flag that any
    of its rows has. Then plain conditional counts suffice, and no row is copied
    once per count. Keys without a flagged event have 0; null key parts form groups.
    """
    per_event = events.groupBy(*keys, id_col).agg(*[F.max(f).alias(name) for name, f in flags.items()])
    has_id = F.col(id_col).isNotNull()
    return per_event.groupBy(*keys).agg(*[F.count_if(has_id & F.col(name)).alias(name) for name in flags])


def distinct_count_by(df: DataFrame, keys: Sequence[str | Column], field: str | Column, alias: str) -> DataFrame:
    """Exact number of distinct non-null ``field`` values per key (null key parts form groups)."""
    c = F.col(field) if isinstance(field, str) else field
    return df.groupBy(*keys).agg(F.count_distinct(c).alias(alias))


def join_metrics(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of per-metric frames on ``keys``, each key column kept once.

    This is the join-per-metric form of a wide report; ``activity_report``
    with ``require="all"`` returns the same rows from one aggregation, and is
    what the report jobs use. Null key parts never match, as in any equi-join.
    """
    if not frames:
        raise ValueError("join_metrics needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(keys), "inner")
    return out
