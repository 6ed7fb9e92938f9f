"""Range requests and the hourly manifest of archive files they ask for.

A request names a first day, an end day and an end mode. The hours it covers:

* ``last_hour`` (also when the mode is null): every hour of the days from the
  start up to but not including the end day, plus hour 23 of the end day; a
  reversed or empty range is hour 23 of the end day alone;
* ``exclusive``: every hour of the days from the start up to but not
  including the end day;
* ``inclusive``: every hour of the days from the start to the end day.

Days are calendar days in UTC. The manifest is generated on the executors
from each request's hour count (``sequence`` + ``explode``), so it never
passes through the driver, and every column is built from dates and integers,
so no session time zone or daylight-saving gap can shift an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_MODES = ("last_hour", "exclusive", "inclusive")
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _day(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DAY_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def hour_count(start: Column, end: Column, mode: Column) -> Column:
    """Number of manifest hours for parsed (start day, end day, mode)."""
    days = F.datediff(end, start)
    return (
        F.when(mode == "last_hour", F.when(days > 0, days * 24 + 1).otherwise(1))
        .when(mode == "exclusive", F.greatest(days, F.lit(0)) * 24)
        .when(mode == "inclusive", F.when(days >= 0, (days + 1) * 24).otherwise(0))
    ).cast("int")


def range_request_validation(requests: DataFrame) -> DataFrame:
    """Per distinct request: status (ok, missing_end, bad_date, bad_mode), parsed days, mode, hours."""
    req = requests.dropDuplicates(["request_id"])
    s, e = _day(F.col("start_date")), _day(F.col("end_date"))
    mode = F.coalesce(F.trim(F.col("end_mode")), F.lit("last_hour"))
    status = (
        F.when(F.col("end_date").isNull(), "missing_end")
        .when(s.isNull() | e.isNull(), "bad_date")
        .when(~mode.isin(*END_MODES), "bad_mode")
        .otherwise("ok")
    )
    checked = req.select("request_id", status.alias("status"), s.alias("s"), e.alias("e"), mode.alias("m"))
    ok = F.col("status") == "ok"
    return checked.select(
        "request_id",
        "status",
        F.when(ok, F.col("s")).alias("start_day"),
        F.when(ok, F.col("e")).alias("end_day"),
        F.when(ok, F.col("m")).alias("mode"),
        F.when(ok, hour_count(F.col("s"), F.col("e"), F.col("m"))).alias("n_hours"),
    )


def manifest_hours(valid: DataFrame) -> DataFrame:
    """One row per (request, hour) for validated requests with start_day, end_day, mode, n_hours."""
    v = valid.where((F.col("status") == "ok") & (F.col("n_hours") > 0))
    i = F.col("i")
    last_of_last_hour = (F.col("mode") == "last_hour") & (i == F.col("n_hours") - 1)
    exploded = v.select("request_id", "start_day", "end_day", "mode", "n_hours", F.explode(F.sequence(F.lit(0), F.col("n_hours") - 1)).alias("i"))
    date = F.when(last_of_last_hour, F.col("end_day")).otherwise(F.date_add("start_day", F.floor(i / 24).cast("int")))
    hour = F.when(last_of_last_hour, F.lit(23)).otherwise(i % 24).cast("int")
    return exploded.select("request_id", date.alias("date"), hour.alias("hour"))


def whole_days(checked: DataFrame) -> DataFrame:
    """Valid requests with the same hours as in ``manifest_hours``, as days.

    They are all hours from ``start_day`` to ``last_whole`` (none if that is earlier)
    and the last hour of ``last_part`` (null: none).
    """
    last_whole = F.when(F.col("mode") == "inclusive", F.col("end_day")).otherwise(F.date_sub("end_day", 1))
    last_part = F.when(F.col("mode") == "last_hour", F.col("end_day"))
    return checked.where("status = 'ok'").withColumns({"last_whole": last_whole, "last_part": last_part})


def archive_hour_text(date: Column, hour: Column) -> Column:
    """``yyyy-MM-dd-HH`` with a two-digit hour."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))


def hourly_manifest(requests: DataFrame, base_url: str, pad_hour: bool = True) -> DataFrame:
    """The archive hours, names and URLs of every valid request.

    ``archive_hour`` always has a two-digit hour; ``pad_hour=False`` writes
    the hour of the URL without a leading zero, for archives that name their
    files that way.
    """
    hours = manifest_hours(range_request_validation(requests))
    ah = archive_hour_text(F.col("date"), F.col("hour"))
    url_hour = ah if pad_hour else F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("-"), F.col("hour").cast("string"))
    base = base_url.rstrip("/")
    return hours.select(
        "request_id", "date", "hour", ah.alias("archive_hour"),
        F.concat(F.lit(base + "/"), url_hour, F.lit(".json.gz")).alias("url"),
    )


def missing_archive_hours(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest hours of valid requests with no landed file holding bytes."""
    hours = manifest_hours(range_request_validation(requests))
    ah = hours.select("request_id", archive_hour_text(F.col("date"), F.col("hour")).alias("archive_hour"))
    present = files.where(F.col("n_bytes") > 0).select("archive_hour").distinct()
    return ah.join(present, "archive_hour", "left_anti").select("request_id", "archive_hour")


_DUCK_DAY = "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END"

RANGE_REQUEST_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM range_requests),
p AS (SELECT request_id, end_date, {s} AS s, {e} AS e, COALESCE(trim(end_mode), 'last_hour') AS m FROM r),
c AS (SELECT *, CASE WHEN end_date IS NULL THEN 'missing_end' WHEN s IS NULL OR e IS NULL THEN 'bad_date'
                     WHEN m NOT IN ('last_hour', 'exclusive', 'inclusive') THEN 'bad_mode' ELSE 'ok' END AS status,
             date_diff('day', s, e) AS d FROM p)
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN s END AS start_day, CASE WHEN status = 'ok' THEN e END AS end_day,
  CASE WHEN status = 'ok' THEN m END AS mode,
  CAST(CASE WHEN status <> 'ok' THEN NULL
       WHEN m = 'last_hour' THEN CASE WHEN d > 0 THEN d * 24 + 1 ELSE 1 END
       WHEN m = 'exclusive' THEN greatest(d, 0) * 24
       ELSE CASE WHEN d >= 0 THEN (d + 1) * 24 ELSE 0 END END AS INTEGER) AS n_hours
FROM c
""".format(s=_DUCK_DAY.format(c="start_date"), e=_DUCK_DAY.format(c="end_date"))

MANIFEST_HOURS_SQL = f"""
WITH v AS ({RANGE_REQUEST_VALIDATION_SQL}),
h AS (SELECT request_id, start_day, end_day, mode, n_hours, i FROM v, range(n_hours) t(i)
      WHERE status = 'ok' AND n_hours > 0)
SELECT request_id,
  CASE WHEN mode = 'last_hour' AND i = n_hours - 1 THEN end_day ELSE CAST(start_day + CAST(i // 24 AS INTEGER) AS DATE) END AS date,
  CAST(CASE WHEN mode = 'last_hour' AND i = n_hours - 1 THEN 23 ELSE i % 24 END AS INTEGER) AS hour
FROM h
"""


def hourly_manifest_sql(base_url: str) -> str:
    return f"""
WITH m AS ({MANIFEST_HOURS_SQL})
SELECT request_id, date, hour, strftime(date, '%Y-%m-%d') || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') AS archive_hour,
  '{base_url.rstrip('/')}/' || strftime(date, '%Y-%m-%d') || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') || '.json.gz' AS url
FROM m
"""


MISSING_ARCHIVE_HOURS_SQL = f"""
WITH m AS ({MANIFEST_HOURS_SQL}),
a AS (SELECT request_id, strftime(date, '%Y-%m-%d') || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') AS archive_hour FROM m)
SELECT request_id, archive_hour FROM a
WHERE archive_hour NOT IN (SELECT archive_hour FROM landed_files WHERE n_bytes > 0)
"""
