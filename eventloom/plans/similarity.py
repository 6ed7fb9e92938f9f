"""Repositories that share stargazers: exact co-star counts and MinHash similarity.

``stargazers`` gives the distinct (repo, actor) star pairs. Two questions are
asked of them:

* ``co_starred_pairs`` - exact: how many stargazers two repositories share.
  Each actor adds one to every pair of repositories it starred, so the pair
  counts are a sum over actors. An actor who starred ``d`` repositories adds
  d(d-1)/2 pairs; to keep a hot account (a bot starring thousands of
  repositories) out of a single task, each actor's repositories are hashed
  into blocks of about ``block`` repositories and every pair of blocks is
  joined on its own key, so no join key holds more than 2 x block rows. Pair
  counts are summed with map-side partial aggregation.
* ``minhash_similar_pairs`` - approximate: pairs with high Jaccard similarity,
  found without comparing all pairs. MinHash signatures are grouped ``min``
  aggregates of seeded hashes (no stargazer list is ever gathered into one
  row); signatures are cut into bands and repositories colliding in a band
  become candidates (locality-sensitive hashing); each candidate's Jaccard is
  then computed exactly from the star pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stargazers(events: DataFrame) -> DataFrame:
    """Distinct (repo_id, actor_id) of star events with both ids."""
    return (
        events.where(F.col("type") == "WatchEvent")
        .select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
        .where(F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull())
        .distinct()
    )


def co_starred_pairs(stars: DataFrame, min_common: int = 3, block: int = 1024) -> DataFrame:
    """Pairs repo_a < repo_b with at least ``min_common`` common stargazers, and that number."""
    degree = stars.groupBy("actor_id").agg(F.count(F.lit(1)).alias("deg"))
    multi = stars.join(degree.where(F.col("deg") >= 2), "actor_id")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("deg") / F.lit(block))).cast("int")
    blocked = multi.select(
        "actor_id", "repo_id", n_blocks.alias("nb"),
        F.pmod(F.xxhash64("repo_id"), n_blocks).cast("int").alias("b"),
    )
    # Every row meets every other block of its actor once: (actor, lo, hi) keys.
    other = F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("o")
    spread = blocked.select("actor_id", "repo_id", "b", other).select(
        "actor_id", "repo_id", "b", F.least("b", "o").alias("lo"), F.greatest("b", "o").alias("hi")
    )
    left = spread.where(F.col("b") == F.col("lo")).select("actor_id", "lo", "hi", F.col("repo_id").alias("repo_a"))
    right = spread.where(F.col("b") == F.col("hi")).select("actor_id", "lo", "hi", F.col("repo_id").alias("repo_b"))
    joined = left.join(right, ["actor_id", "lo", "hi"])
    # Across two blocks each pair meets once, in either order; within a block twice.
    pairs = joined.where((F.col("lo") < F.col("hi")) | (F.col("repo_a") < F.col("repo_b"))).select(
        F.least("repo_a", "repo_b").alias("repo_a"), F.greatest("repo_a", "repo_b").alias("repo_b")
    )
    counts = pairs.groupBy("repo_a", "repo_b").agg(F.count(F.lit(1)).alias("common"))
    return counts.where(F.col("common") >= min_common)


CO_STARRED_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT repo.id AS repo_id, actor.id AS actor_id FROM activity_events
           WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, COUNT(*) AS common
FROM s a JOIN s b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id
GROUP BY ALL HAVING COUNT(*) >= 3
"""


def minhash_signatures(stars: DataFrame, n_hashes: int) -> DataFrame:
    """Per repository, ``n_hashes`` MinHash values of its stargazer set, as grouped minimums."""
    mins = [F.min(F.xxhash64(F.lit(k), "actor_id")).alias(f"h{k}") for k in range(n_hashes)]
    return stars.groupBy("repo_id").agg(F.count(F.lit(1)).alias("size"), *mins)


def minhash_similar_pairs(
    stars: DataFrame,
    min_stargazers: int = 5,
    bands: int = 50,
    rows_per_band: int = 3,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Pairs repo_a < repo_b of repositories with ``min_stargazers`` or more stargazers whose
    Jaccard similarity is at least ``min_jaccard``, with that similarity.

    With b bands of r rows a pair of similarity J becomes a candidate with
    probability 1 - (1 - J^r)^b: for the defaults, 1 - 5e-6 at J = 0.6. The
    reported similarity of each candidate is exact.
    """
    n = bands * rows_per_band
    sigs = minhash_signatures(stars, n).where(F.col("size") >= min_stargazers)
    band_keys = F.array(
        *[
            F.struct(
                F.lit(i).alias("band"),
                F.xxhash64(*[F.col(f"h{i * rows_per_band + j}") for j in range(rows_per_band)]).alias("key"),
            )
            for i in range(bands)
        ]
    )
    buckets = sigs.select("repo_id", F.explode(band_keys).alias("bk")).select("repo_id", "bk.band", "bk.key")
    a = buckets.select(F.col("repo_id").alias("repo_a"), "band", "key")
    b = buckets.select(F.col("repo_id").alias("repo_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("repo_a") < F.col("repo_b")).select("repo_a", "repo_b").distinct()
    sizes = sigs.select("repo_id", "size")
    sa = stars.select(F.col("repo_id").alias("repo_a"), "actor_id")
    sb = stars.select(F.col("repo_id").alias("repo_b"), "actor_id")
    common = (
        candidates.join(sa, "repo_a")
        .join(sb, ["repo_b", "actor_id"])
        .groupBy("repo_a", "repo_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    scored = (
        candidates.join(common, ["repo_a", "repo_b"], "left")
        .join(sizes.select(F.col("repo_id").alias("repo_a"), F.col("size").alias("size_a")), "repo_a")
        .join(sizes.select(F.col("repo_id").alias("repo_b"), F.col("size").alias("size_b")), "repo_b")
    )
    inter = F.coalesce(F.col("common"), F.lit(0))
    jaccard = inter / (F.col("size_a") + F.col("size_b") - inter)
    return scored.select("repo_a", "repo_b", jaccard.alias("est_jaccard")).where(F.col("est_jaccard") >= min_jaccard)
