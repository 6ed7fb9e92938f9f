"""Strict JSON-line checks.

A landed line is valid when, after removing leading and trailing space, tab,
CR and LF, it is exactly one JSON value (RFC 8259) with nothing after it; the
bare tokens NaN, Infinity and -Infinity count as numbers and repeated keys are
allowed. Spark's own JSON reader is more lenient (it accepts trailing text and
single quotes), so the check runs Python's standard decoder in an
Arrow-batched pandas UDF. Everything else about a line (its fields) is then
parsed on the JVM with ``from_json``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds returned by json_line_kind.
OBJECT = "object"
OTHER_VALUE = "value"
BLANK = "blank"
MALFORMED = "malformed"


def _make_kind_udf():
    def kind(lines: pd.Series) -> pd.Series:
        decode = json.JSONDecoder(parse_int=str).decode  # integers of any length are valid, and their value isn't needed

        def one(text):
            if text is None:
                return None
            if text.strip(" \t\r\n") == "":
                return "blank"
            try:
                value = decode(text)
            except (ValueError, RecursionError):
                return "malformed"
            return "object" if isinstance(value, dict) else "value"

        return lines.map(one)

    return F.pandas_udf(kind, "string")


def json_line_kind(line: str | Column = "line") -> Column:
    """Classify each line as object, value (other valid JSON), blank or malformed."""
    c = F.col(line) if isinstance(line, str) else line
    return _make_kind_udf()(c)


def json_object_lines(kind: str | Column = "kind") -> Column:
    """Predicate: the line is valid and holds a JSON object."""
    c = F.col(kind) if isinstance(kind, str) else kind
    return c == F.lit(OBJECT)
