"""Graph analytics over fork and activity relations, as iterated DataFrame joins.

Each algorithm runs a driver-side loop of a few distributed steps (joins and
grouped aggregates); the driver only sees one number per round (how many rows
changed). State is cut from its lineage every round with ``checkpoint()``,
under the session's shared checkpoint folder, so a lost executor recomputes
at most one round and plans never grow with the number of rounds.

* ``fork_tree_roots`` - pointer doubling: every node jumps to its ancestor's
  ancestor, so chains of length L resolve in about log2(L) rounds.
* ``fork_rank`` - PageRank on the child-to-parent fork graph. The teleport and
  dangling terms are the same constant for every node, so the stationary rank
  is proportional to the solution of x = 1 + 0.85 * M x; that system is solved
  by iteration (exact after depth+1 rounds on a forest of forks) and scaled to
  sum to one.
* ``actor_repo_components`` - star contraction of the bipartite
  actor-repository graph (``eventloom.operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.components import connected_components
from eventloom.sources.workspace import ensure_checkpoint_dir

FORKEE_DDL = "forkee STRUCT<id: BIGINT>"


def fork_edges(events: DataFrame) -> DataFrame:
    """Distinct (child, parent) fork edges: the forkee id of each ForkEvent and the forked repo id."""
    forks = events.where(F.col("type") == "ForkEvent").select(
        F.from_json("payload", FORKEE_DDL)["forkee"]["id"].alias("child"), F.col("repo.id").alias("parent")
    )
    return forks.where(F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct()


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fork_tree_roots(edges: DataFrame) -> DataFrame:
    """Per forked repository: the root it descends from and its distance in fork steps.

    A child with several parents follows the smallest parent id. Children on a
    cycle, or below one, have no root and are left out: they are the ones whose
    jumps have grown past the number of nodes and still have not ended.
    """
    parent = edges.groupBy("child").agg(F.min("parent").alias("anc")).select(
        F.col("child").alias("node"), "anc", F.lit(1).cast("long").alias("depth")
    )
    state = _cut(parent)
    nodes, reach = state.count(), 1
    while reach <= nodes:
        reach *= 2
        a, b = state.alias("a"), state.alias("b")
        joined = a.join(b, F.col("a.anc") == F.col("b.node"), "left")
        moved = joined.where(F.col("b.node").isNotNull()).limit(1).count()
        if moved == 0:
            break
        state = _cut(
            joined.select(
                F.col("a.node").alias("node"),
                F.coalesce(F.col("b.anc"), F.col("a.anc")).alias("anc"),
                (F.col("a.depth") + F.coalesce(F.col("b.depth"), F.lit(0))).alias("depth"),
            )
        )
    children = state.select(F.col("node").alias("anc"))
    resolved = state.join(children, "anc", "left_anti")
    return resolved.select(F.col("node").alias("repo_id"), F.col("anc").alias("root_id"), F.col("depth").cast("int"))


def fork_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary PageRank of every repository on a fork edge, edges from child to parent.

    Ends when no rank changes by more than the share ``tol`` of itself; each
    round shrinks the change by ``damping``, so it does end.
    """
    nodes = edges.select(F.col("child").alias("node")).union(edges.select(F.col("parent").alias("node"))).distinct()
    nodes = _cut(nodes)
    out_deg = edges.groupBy("child").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _cut(edges.join(out_deg, "child").select("child", "parent", (F.lit(1.0) / F.col("deg")).alias("w")))
    x = _cut(nodes.select("node", F.lit(1.0).alias("x")))
    while True:
        contrib = (
            weighted.join(x.withColumnRenamed("node", "child"), "child")
            .groupBy("parent")
            .agg(F.sum(F.col("w") * F.col("x")).alias("s"))
        )
        new = nodes.join(contrib.withColumnRenamed("parent", "node"), "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("x")
        )
        new = _cut(new)
        change = new.join(x.withColumnRenamed("x", "old"), "node").agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        x = new
        if change is None or change <= tol:
            break
    total = x.agg(F.sum("x")).first()[0] or 1.0
    return x.select(F.col("node").alias("repo_id"), (F.col("x") / F.lit(total)).alias("rank"))


def actor_repo_edges(events: DataFrame) -> DataFrame:
    """Distinct (actor id, repo id) pairs of events with both ids."""
    return (
        events.select(F.col("actor.id").alias("actor_id"), F.col("repo.id").alias("repo_id"))
        .where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
        .distinct()
    )


def connected_repo_components(edges: DataFrame) -> DataFrame:
    """Components of the bipartite actor-repository graph, labelled by their smallest repo id."""
    # Both kinds of ids count from low numbers: even nodes are repositories, odd ones actors.
    pairs = edges.select((F.col("repo_id") * 2).alias("a"), (F.col("actor_id") * 2 + 1).alias("b"))
    found = connected_components(pairs, "a", "b").where("node % 2 = 0").select((F.col("node") / 2).cast("long").alias("repo_id"), "component")
    labels = found.groupBy("component").agg(F.min("repo_id").alias("component_id"), F.count(F.lit(1)).alias("repos"))
    return found.join(labels, "component").select("repo_id", "component_id", "repos")
