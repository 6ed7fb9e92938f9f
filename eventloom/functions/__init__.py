"""Column expressions used across the jobs."""

from eventloom.functions.dates import (
    created_hour,
    created_instant,
    created_utc,
    event_date,
    has_numeric_offset,
    is_iso_datetime,
    ntz_epoch_seconds,
    utc_wall_clock,
    week_start,
)
from eventloom.functions.json_lines import json_line_kind, json_object_lines

__all__ = [
    "created_hour",
    "created_instant",
    "created_utc",
    "has_numeric_offset",
    "utc_wall_clock",
    "event_date",
    "is_iso_datetime",
    "json_line_kind",
    "json_object_lines",
    "ntz_epoch_seconds",
    "week_start",
]
