"""What changed over time: the names that repositories and actors carried, and the files that were fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.functions.dates import ISO_DATETIME_FULL_MATCH, created_utc

#: An event's fields that a later fetch of its file can change.
EVENT_CONTENT = ("type", "actor", "repo", "payload", "public", "created_at", "org")


def name_history(events: DataFrame) -> DataFrame:
    """Every name of every repository and actor with the time it was carried: from its first sighting to the next name's.

    Of several names at one instant the smallest counts. A name that comes
    back is a new version, and the last version has no end. Changes are looked
    for within each day first, so that a busy repository is spread over tasks;
    what its days leave over, a row per day and change, is then put in order.
    """
    repository = F.struct(F.lit("repository").alias("entity"), F.col("repo.id").alias("id"), F.col("repo.name").alias("name"))
    actor = F.struct(F.lit("actor").alias("entity"), F.col("actor.id").alias("id"), F.col("actor.login").alias("name"))
    sightings = events.select(created_utc("created_at").alias("valid_from"), F.explode(F.array(repository, actor)).alias("seen"))
    sightings = sightings.select("seen.*", "valid_from").dropna()
    names = sightings.groupBy("entity", "id", "valid_from").agg(F.min("name").alias("name"))
    daily = _changes(names.withColumn("day", F.col("valid_from").cast("date")), "entity", "id", "day")
    until = F.lead("valid_from").over(Window.partitionBy("entity", "id").orderBy("valid_from"))
    return _changes(daily, "entity", "id").select("entity", "id", "name", "valid_from", until.alias("valid_to"))


def _changes(names: DataFrame, *keys: str) -> DataFrame:
    """The rows whose name is not that of the row before them in their group."""
    before = F.lag("name").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return names.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("name"))).drop("before")


def sql_created_utc(c: str = "created_at") -> str:
    return f"CASE WHEN regexp_full_match({c}, '{ISO_DATETIME_FULL_MATCH}') THEN timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ)) END"


NAME_HISTORY_SQL = f"""
WITH seen AS (
  SELECT 'repository' AS entity, repo.id AS id, repo.name AS name, {sql_created_utc()} AS t FROM activity_events
  UNION ALL SELECT 'actor', actor.id, actor.login, {sql_created_utc()} FROM activity_events),
names AS (SELECT entity, id, t, MIN(name) AS name FROM seen WHERE id IS NOT NULL AND name IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
starts AS (SELECT * FROM names QUALIFY LAG(name) OVER (PARTITION BY entity, id ORDER BY t) IS DISTINCT FROM name)
SELECT entity, id, name, t AS valid_from, LEAD(t) OVER (PARTITION BY entity, id ORDER BY t) AS valid_to FROM starts
"""


def refetch_differences(events: DataFrame) -> DataFrame:
    """Per file that was fetched again: how many events it lost, gained, changed or left as they were in the fetch before it.

    The text before the first underscore of a file's name tells whose fetches
    belong together. Only rows of files with another fetch are read in full.
    Each counts on both sides: for its own file, and as the past of the next.
    """
    hour_shard = F.substring_index("source_file", "_", 1).alias("hour_shard")
    files = events.groupBy("source_file").agg(F.max("landed_at").alias("landed")).select("*", hour_shard)
    fetches = Window.partitionBy("hour_shard").orderBy("landed", "source_file")
    files = files.select(
        "source_file", "hour_shard", F.lag("source_file").over(fetches).alias("previous_file"), F.lead("source_file").over(fetches).alias("next_file")
    )
    again = files.where(F.col("previous_file").isNotNull() | F.col("next_file").isNotNull())
    content = F.md5(F.to_json(F.struct(*EVENT_CONTENT), {"ignoreNullFields": "false"}))
    rows = events.join(again, "source_file").select("source_file", "next_file", "previous_file", "id", content.alias("content"))
    nothing = F.lit(None).cast("string")
    new = F.when(F.col("previous_file").isNotNull(), F.struct("source_file", F.col("content").alias("new"), nothing.alias("old")))
    old = F.when(F.col("next_file").isNotNull(), F.struct(F.col("next_file").alias("source_file"), nothing.alias("new"), F.col("content").alias("old")))
    sides = rows.select("id", F.inline(F.array_compact(F.array(new, old)))).groupBy("source_file", "id").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    counts = {
        "lost": F.col("new").isNull(),
        "gained": F.col("old").isNull(),
        "changed": F.col("new") != F.col("old"),
        "unchanged": F.col("new") == F.col("old"),
    }
    found = sides.groupBy("source_file").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return again.join(found, "source_file").select("hour_shard", "source_file", "previous_file", *counts)


REFETCH_DIFFERENCES_SQL = """
WITH files AS (
  SELECT source_file, split_part(source_file, '_', 1) AS hour_shard, MAX(landed_at) AS landed FROM activity_events GROUP BY ALL),
pairs AS (
  SELECT hour_shard, source_file, LAG(source_file) OVER (PARTITION BY hour_shard ORDER BY landed, source_file) AS previous_file
  FROM files QUALIFY previous_file IS NOT NULL),
rows AS (SELECT DISTINCT source_file, id, type, actor, repo, payload, public, created_at, org FROM activity_events),
new AS (SELECT p.source_file AS pair, r.id, r AS content FROM pairs p JOIN rows r ON r.source_file = p.source_file),
old AS (SELECT p.source_file AS pair, r.id, r AS content FROM pairs p JOIN rows r ON r.source_file = p.previous_file),
joined AS (
  SELECT COALESCE(new.pair, old.pair) AS source_file, new.id AS new_id, old.id AS old_id,
    (new.content.type, new.content.actor, new.content.repo, new.content.payload, new.content.public, new.content.created_at, new.content.org)
      IS NOT DISTINCT FROM
    (old.content.type, old.content.actor, old.content.repo, old.content.payload, old.content.public, old.content.created_at, old.content.org) AS same
  FROM new FULL JOIN old ON new.pair = old.pair AND new.id = old.id)
SELECT hour_shard, source_file, previous_file,
  COUNT(*) FILTER (WHERE new_id IS NULL) AS lost, COUNT(*) FILTER (WHERE old_id IS NULL) AS gained,
  COUNT(*) FILTER (WHERE new_id = old_id AND NOT same) AS changed, COUNT(*) FILTER (WHERE new_id = old_id AND same) AS unchanged
FROM pairs JOIN joined USING (source_file) GROUP BY ALL
"""
