"""Parsing and encoding of task-event lines, as Spark column expressions.

A line is the 13 ``task_events`` fields joined by commas, with no quoting.
Parsing is total: a bad field becomes NULL and the row survives, so that
malformed records can be counted and quarantined instead of failing a job.
All functions return JVM-side expressions that stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.schemas import trace_schema

# Outer white space removed from a log or topic line before it is split.
LINE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# ASCII white space around a field: space, tab, LF, VT, FF and CR.
FIELD_SPACE = r"[ \t\n\x0B\f\r]"
# Integer text: optional sign and digits, then an optional fraction that is dropped.
INTEGER_TEXT = rf"^{FIELD_SPACE}*([+-]?[0-9]+)(\.[0-9]*)?{FIELD_SPACE}*\z"
# Decimal or exponent float text; group 1 is the number without its white space.
FLOAT_TEXT = rf"^{FIELD_SPACE}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){FIELD_SPACE}*\z"
# Hex codes of the bytes trimmed from published lines: space, tab, LF, VT, FF and CR.
PUBLISH_SPACE_HEX = "(?:20|09|0A|0B|0C|0D)"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999


def trim_field(field: Column) -> Column:
    """A field without its surrounding ASCII white space."""
    return F.regexp_replace(field, rf"^{FIELD_SPACE}+|{FIELD_SPACE}+\z", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove leading and trailing space, tab, CR and LF from a text line."""
    return F.regexp_replace(_col(line), LINE_SPACE, "")


def strip_bytes(value: Column | str) -> Column:
    """Trim ASCII white space from both ends of a binary value, byte-exact.

    Works on the hex form so that invalid UTF-8 and byte-order marks pass
    through untouched; each regex alternative consumes one whole byte.
    """
    v = _col(value)
    space = ["20", "09", "0A", "0B", "0C", "0D"]
    edge = F.hex(F.substring(v, 1, 1)).isin(*space) | F.hex(F.substring(v, -1, 1)).isin(*space)
    h = F.hex(v)
    h = F.regexp_replace(h, f"^{PUBLISH_SPACE_HEX}+", "")
    h = F.regexp_replace(h, f"(?:{PUBLISH_SPACE_HEX})+$", "")
    # Only lines with white space at an edge take the hex path.
    return F.when(edge, F.unhex(h)).otherwise(v)


def split_fields(line: Column | str) -> Column:
    """Split at every comma, keeping empty and trailing fields."""
    return F.split(_col(line), ",", -1)


def parse_long(field: Column) -> Column:
    """Integer part of integer or ``101.0``-style text; NULL when not a number or out of range.

    One regex per field: text that does not match extracts as empty, which
    casts to NULL.
    """
    return F.regexp_extract(field, INTEGER_TEXT, 1).try_cast(T.LongType())


def parse_float(field: Column) -> Column:
    """32-bit float of decimal or exponent text; NULL for anything else."""
    return F.regexp_extract(field, FLOAT_TEXT, 1).try_cast(T.FloatType())


def parse_bool(field: Column) -> Column:
    """``0``/``false`` and ``1``/``true``, any case; NULL otherwise."""
    v = F.lower(trim_field(field))
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))


def cast_field(field: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_long(field)
    if isinstance(data_type, T.FloatType):
        return parse_float(field)
    if isinstance(data_type, T.BooleanType):
        return parse_bool(field)
    return field


def cast_fields(fields: Column | str, table: str = "task_events", names: Collection[str] | None = None) -> list[Column]:
    """A typed column per schema field, or per field in ``names``, taken by position from an array of texts."""
    arr = _col(fields)
    return [
        cast_field(F.get(arr, i), f.dataType).alias(f.name)
        for i, f in enumerate(trace_schema(table).fields)
        if names is None or f.name in names
    ]


def event_time(time: Column | str, unit: str = "ms") -> Column:
    """Event timestamp from epoch milliseconds (``unit="ms"``) or microseconds (``"us"``).

    Times outside years 1 to 9999 give NULL instead of an overflow error.
    """
    t = _col(time)
    if unit == "ms":
        return F.when(t.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(t))
    if unit == "us":
        return F.when(
            t.between(MIN_EVENT_MS * 1000, MAX_EVENT_MS * 1000 + 999), F.timestamp_micros(t)
        )
    raise ValueError(f"unit must be 'ms' or 'us', not {unit!r}")


def _field_text(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0")).otherwise(F.lit(""))
    return F.coalesce(c.cast(T.StringType()), F.lit(""))


def encode_line(df_columns: dict[str, Column], table: str = "task_events") -> Column:
    """A headerless CSV line of one row in schema order.

    ``df_columns`` maps each schema field to the column that fills it.  NULL
    becomes an empty field, integers are decimal, floats use the shortest
    text that reads back to the same float, booleans are ``1`` or ``0``.
    """
    parts = [_field_text(df_columns[f.name], f.dataType) for f in trace_schema(table).fields]
    return F.concat_ws(",", *parts)
