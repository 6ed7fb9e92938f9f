"""Date and time expressions over the creation-time text of events.

Creation times are stored as text. The reports take the calendar day exactly as
it is written (the offset is ignored, never applied), while latency and session
jobs read the text as an instant with its offset applied. Every expression is
a built-in, so it stays inside whole-stage code generation, never raises on bad
text whatever the ANSI setting, and does not depend on the session time zone:
wall-clock results are ``TIMESTAMP_NTZ`` values holding UTC time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time text: yyyy-MM-ddTHH:mm:ss, optional fraction, then Z or +hh:mm / -hh:mm.
# RLIKE searches, so the pattern is anchored at both ends (\z: the very end of the text).
ISO_DATETIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# The same shape for engines whose regex match is already whole-string.
ISO_DATETIME_FULL_MATCH = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"
# Text ending in a numeric UTC offset rather than Z.
NUMERIC_OFFSET_REGEX = r"[+-]\d{2}:\d{2}\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def is_iso_datetime(c: str | Column) -> Column:
    """True when the text has the ISO-8601 date-time shape (values not yet checked)."""
    return _col(c).rlike(ISO_DATETIME_REGEX)


def event_date(c: str | Column = "created_at") -> Column:
    """The calendar day written in the first ten characters of an ISO-8601 time.

    Null for null, blank, other layouts and days that do not exist (2024-02-30);
    never raises, whatever the ANSI setting.
    """
    c = _col(c)
    return F.when(is_iso_datetime(c), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def _written_hour(c: Column) -> Column:
    return F.substring(c, 12, 2).try_cast("int")


def created_hour(c: str | Column = "created_at") -> Column:
    """The date and hour written in an ISO-8601 time, as a UTC wall-clock ``TIMESTAMP_NTZ``.

    The offset is ignored, as for ``event_date``. Null when the date or hour is not real.
    Built from the date and an hour count, so daylight-saving gaps of the
    session time zone cannot shift it.
    """
    c = _col(c)
    d = event_date(c)
    h = _written_hour(c)
    return F.when(
        d.isNotNull() & h.between(0, 23),
        F.timestamp_add("HOUR", h, d.cast("timestamp_ntz")),
    )


def created_instant(c: str | Column = "created_at") -> Column:
    """The ISO-8601 time read as an instant (``TIMESTAMP``), its offset applied (Z is UTC).

    Null for anything that is not ISO-8601 text naming an existing moment.
    """
    c = _col(c)
    return F.when(is_iso_datetime(c), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def utc_wall_clock(instant: str | Column) -> Column:
    """An instant (``TIMESTAMP``) as the ``TIMESTAMP_NTZ`` of its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch_ntz())


def created_utc(c: str | Column = "created_at") -> Column:
    """Creation time with its offset applied, as UTC wall-clock ``TIMESTAMP_NTZ``."""
    return utc_wall_clock(created_instant(c))


def has_numeric_offset(c: str | Column) -> Column:
    """ISO-8601 text whose zone is written as +hh:mm or -hh:mm instead of Z."""
    c = _col(c)
    return is_iso_datetime(c) & c.rlike(NUMERIC_OFFSET_REGEX)


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(_col(d), "Mon"), 7)


def ntz_epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a ``TIMESTAMP_NTZ`` holding UTC wall-clock time."""
    c = _col(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), c) * 1_000_000  # with its fraction
    return (days * 24 + F.hour(c)) * 3_600_000_000 + F.minute(c) * F.lit(60_000_000).cast("long") + seconds.cast("long")


def ntz_epoch_seconds(c: str | Column) -> Column:
    """Seconds since the epoch of a ``TIMESTAMP_NTZ`` holding UTC wall-clock time."""
    return ntz_epoch_micros(c) / F.lit(1_000_000.0)


def archive_hour_start(c: str | Column) -> Column:
    """``yyyy-MM-dd-HH`` archive-hour text as the UTC wall-clock start of that hour."""
    c = _col(c)
    d = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    h = F.substring(c, 12, 2).try_cast("int")
    return F.when(
        d.isNotNull() & h.between(0, 23), F.timestamp_add("HOUR", h, d.cast("timestamp_ntz"))
    )


# DuckDB spellings of the same rules, used by the SQL statements that state
# what a query returns.
SQL_EVENT_DATE = (
    "CASE WHEN regexp_full_match({c}, '" + ISO_DATETIME_FULL_MATCH + "') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)
SQL_CREATED_HOUR = (
    "CASE WHEN regexp_full_match({c}, '" + ISO_DATETIME_FULL_MATCH + "') "
    "AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL "
    "AND TRY_CAST(substr({c}, 12, 2) AS INTEGER) BETWEEN 0 AND 23 "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS TIMESTAMP) "
    "+ TRY_CAST(substr({c}, 12, 2) AS INTEGER) * INTERVAL 1 HOUR END"
)


def sql_event_date(c: str = "created_at") -> str:
    return "(" + SQL_EVENT_DATE.replace("{c}", c) + ")"


def sql_created_hour(c: str = "created_at") -> str:
    return "(" + SQL_CREATED_HOUR.replace("{c}", c) + ")"
