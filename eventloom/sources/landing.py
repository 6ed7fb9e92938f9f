"""The landing folder: raw lines of hourly archive files, their listing, and parsing.

A landed line is classified once (object, other JSON value, blank, malformed)
by an Arrow-batched check; everything after that - parsing fields with an
explicit schema, joining file metadata, choosing files - is built-in Spark.
Landed files are named ``<yyyy-MM-dd-HH>-s<shard>_<run_id>.json.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.json_lines import BLANK, MALFORMED, OBJECT, OTHER_VALUE, json_line_kind

# Explicit schemas used to parse a landed line. Ids are read as text first so
# that an id written as a string of digits still becomes that number.
FLAT_LINE_DDL = (
    "id STRING, type STRING, created_at STRING, "
    "actor STRUCT<id: STRING, login: STRING>, repo STRUCT<id: STRING, name: STRING>"
)
FULL_LINE_DDL = (
    "id STRING, type STRING, created_at STRING, public BOOLEAN, payload STRING, "
    "actor STRUCT<id: STRING, login: STRING, display_login: STRING, url: STRING>, "
    "repo STRUCT<id: STRING, name: STRING, url: STRING>, "
    "org STRUCT<id: STRING, login: STRING>"
)


def _as_id(c: Column) -> Column:
    """An id read as JSON text: a number or a string of digits becomes a BIGINT."""
    return c.try_cast("bigint")


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind``: object, value (other valid JSON), blank or malformed."""
    return lines.withColumn("kind", json_line_kind(line))


def validate_json_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``is_valid`` when the trimmed line is exactly one JSON value."""
    kinds = classify_lines(lines)
    return kinds.select("file_name", "line_no", F.col("kind").isin(OBJECT, OTHER_VALUE).alias("is_valid"))


def assert_all_valid(lines: DataFrame) -> None:
    """Strict mode: raise when any line is not valid JSON.

    Runs its own action and counts the invalid lines on the executors; only
    the count and a few examples reach the driver.
    """
    bad = classify_lines(lines).where(F.col("kind").isin(BLANK, MALFORMED))
    examples = bad.select("file_name", "line_no").limit(5).collect()
    if examples:
        n = bad.count()
        where = ", ".join(f"{r.file_name}:{r.line_no}" for r in examples)
        raise ValueError(f"{n} landed line(s) are not valid JSON, e.g. {where}")


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their place and a reason: blank or malformed."""
    kinds = classify_lines(lines)
    return kinds.where(F.col("kind").isin(BLANK, MALFORMED)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def validation_summary_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid objects, other valid values, blank and malformed lines."""
    kinds = classify_lines(lines)
    k = F.col("kind")
    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k == OBJECT).alias("objects"),
        F.count_if(k == OTHER_VALUE).alias("other_values"),
        F.count_if(k == BLANK).alias("blank"),
        F.count_if(k == MALFORMED).alias("malformed"),
    )


def object_lines(lines: DataFrame) -> DataFrame:
    """The lines that are valid JSON objects (the event lines)."""
    return classify_lines(lines).where(F.col("kind") == OBJECT).drop("kind")


def parse_flat_events(object_lines_df: DataFrame) -> DataFrame:
    """Parse event lines with the explicit six-field schema into flat columns."""
    p = F.from_json("line", FLAT_LINE_DDL)
    parsed = object_lines_df.select("file_name", "line_no", p.alias("e"))
    return parsed.select(
        "file_name",
        "line_no",
        F.col("e.id").alias("id"),
        F.col("e.type").alias("type"),
        F.col("e.created_at").alias("created_at"),
        _as_id(F.col("e.actor.id")).alias("actor_id"),
        F.col("e.actor.login").alias("actor_login"),
        _as_id(F.col("e.repo.id")).alias("repo_id"),
        F.col("e.repo.name").alias("repo_name"),
    )


def as_nested_events(flat: DataFrame) -> DataFrame:
    """Flat parsed events in the nested ``actor``/``repo`` layout the reports read."""
    actor = F.when(
        F.col("actor_id").isNotNull() | F.col("actor_login").isNotNull(),
        F.struct(F.col("actor_id").alias("id"), F.col("actor_login").alias("login")),
    )
    repo = F.when(
        F.col("repo_id").isNotNull() | F.col("repo_name").isNotNull(),
        F.struct(F.col("repo_id").alias("id"), F.col("repo_name").alias("name")),
    )
    return flat.select("*", actor.alias("actor"), repo.alias("repo"))


def parse_full_events(object_lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Parse event lines into the stored event-table layout, with the file's landing time.

    ``payload`` is kept as compact JSON text; unknown top-level fields are
    dropped. The file listing is joined by name; it grows with the number of
    files, not with event volume, so Spark may broadcast it.
    """
    e = F.col("e")
    parsed = object_lines_df.select("file_name", F.from_json("line", FULL_LINE_DDL).alias("e"))

    def struct_or_null(path: str, fields: list[tuple[str, bool]]) -> Column:
        s = e.getField(path)
        return F.when(
            s.isNotNull(),
            F.struct(*[(_as_id(s.getField(f)) if is_id else s.getField(f)).alias(f) for f, is_id in fields]),
        )

    events = parsed.select(
        e.getField("id").alias("id"),
        e.getField("type").alias("type"),
        struct_or_null("actor", [("id", True), ("login", False), ("display_login", False), ("url", False)]).alias("actor"),
        struct_or_null("repo", [("id", True), ("name", False), ("url", False)]).alias("repo"),
        e.getField("payload").alias("payload"),
        e.getField("public").alias("public"),
        e.getField("created_at").alias("created_at"),
        struct_or_null("org", [("id", True), ("login", False)]).alias("org"),
        F.col("file_name").alias("source_file"),
    )
    landed = files.select(F.col("file_name").alias("source_file"), "landed_at")
    return events.join(landed, "source_file", "left").select(
        "id", "type", "actor", "repo", "payload", "public", "created_at", "org", "source_file", "landed_at"
    )


def select_run_files(lines: DataFrame, run_id: str) -> DataFrame:
    """Lines of the files of one fetch run: names ending in ``_<run_id>.json.gz``, exactly."""
    return lines.where(F.col("file_name").endswith(f"_{run_id}.json.gz"))


def archive_hour_of(file_name: str | Column = "file_name") -> Column:
    """The ``yyyy-MM-dd-HH`` archive hour a landed file name starts with."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring(c, 1, 13)


def latest_fetch_per_hour(files: DataFrame) -> DataFrame:
    """Per (archive hour, shard): the newest non-empty file, and how many files there are.

    A grouped ``max`` over (landed_at, file_name) of the non-empty files; the
    listing has one row per landed file, so this is small.
    """
    best = F.max(F.when(F.col("n_bytes") > 0, F.struct("landed_at", "file_name")))
    return files.groupBy("archive_hour", "shard").agg(
        best.getField("file_name").alias("file_name"), F.count(F.lit(1)).alias("n_files")
    )


LATEST_FETCH_PER_HOUR_SQL = """
SELECT archive_hour, shard,
  arg_max(file_name, (landed_at, file_name)) FILTER (WHERE n_bytes > 0) AS file_name,
  COUNT(*) AS n_files
FROM landed_files GROUP BY archive_hour, shard
"""


def landing_daily_completeness(files: DataFrame) -> DataFrame:
    """Per archive day: hours present and missing, re-fetched hours and empty files."""
    per_hour_shard = files.groupBy("archive_hour", "shard").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("n_bytes") > 0).alias("usable"),
        F.count_if(F.col("n_bytes") == 0).alias("empty"),
    )
    per_hour = per_hour_shard.groupBy("archive_hour").agg(
        F.max("usable").alias("usable"), F.max(F.col("n") >= 2).alias("refetched"), F.sum("empty").alias("empty")
    )
    day = F.to_date(F.substring("archive_hour", 1, 10))
    out = per_hour.groupBy(day.alias("day")).agg(
        F.count_if("usable").cast("int").alias("hours_present"),
        F.count_if("refetched").cast("int").alias("refetched_hours"),
        F.sum("empty").cast("int").alias("empty_files"),
    )
    return out.select(
        "day", "hours_present", (F.lit(24) - F.col("hours_present")).alias("hours_missing"), "refetched_hours", "empty_files"
    )


LANDING_DAILY_COMPLETENESS_SQL = """
WITH hs AS (SELECT archive_hour, shard, COUNT(*) AS n, bool_or(n_bytes > 0) AS usable,
                   COUNT(*) FILTER (WHERE n_bytes = 0) AS empty
            FROM landed_files GROUP BY ALL),
h AS (SELECT archive_hour, bool_or(usable) AS usable, bool_or(n >= 2) AS refetched, SUM(empty) AS empty
      FROM hs GROUP BY archive_hour)
SELECT CAST(substr(archive_hour, 1, 10) AS DATE) AS day,
  CAST(COUNT(*) FILTER (WHERE usable) AS INTEGER) AS hours_present,
  CAST(24 - COUNT(*) FILTER (WHERE usable) AS INTEGER) AS hours_missing,
  CAST(COUNT(*) FILTER (WHERE refetched) AS INTEGER) AS refetched_hours,
  CAST(SUM(empty) AS INTEGER) AS empty_files
FROM h GROUP BY ALL
"""

SELECT_RUN_FILES_SQL_TEMPLATE = """
SELECT file_name, line_no, line FROM landed_lines WHERE suffix(file_name, '_{run_id}.json.gz')
"""


def chosen_files_for_hours(files: DataFrame, hours: DataFrame) -> DataFrame:
    """The newest non-empty file of each shard of each wanted archive hour.

    ``hours`` has an ``archive_hour`` column (and any other columns, such as a
    request id, which are kept). Hours without a usable file drop out.
    """
    latest = latest_fetch_per_hour(files).where(F.col("file_name").isNotNull())
    return hours.join(latest.select("archive_hour", "file_name"), "archive_hour")


def lines_of_files(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The landed lines of the chosen files (a semi-join on the file name)."""
    return lines.join(chosen.select("file_name").distinct(), "file_name", "left_semi")



def read_event_files(spark, paths, run_id: str | None = None) -> DataFrame:
    """Read landed gzip JSON-lines files directly, with the explicit event schema.

    ``paths`` is a folder (or list of folders/files) of ``*.json.gz`` files;
    with ``run_id`` only the files of that fetch run are read
    (``pathGlobFilter``), so files other runs left in the folder are ignored.
    Each row carries its file name from the file-source metadata. No schema is
    inferred, so a missing field is null instead of a failed analysis. The
    lines should have passed ``validate_json_lines``: Spark's JSON reader is
    more lenient than that check.
    """
    reader = spark.read.schema(FULL_LINE_DDL).option("mode", "PERMISSIVE")
    if run_id is not None:
        reader = reader.option("pathGlobFilter", f"*_{run_id}.json.gz")
    df = reader.json(paths)
    return df.select("*", F.col("_metadata.file_name").alias("file_name"))
