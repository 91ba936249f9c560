"""Column-level building blocks: parsing, encoding, event tests and labels."""

from taskpulse.functions.columns import (
    doc_id,
    fail_rate,
    is_event,
    is_failure,
    time_label,
)
from taskpulse.functions.parsing import (
    cast_fields,
    encode_line,
    parse_bool,
    parse_float,
    parse_long,
    split_fields,
    strip_line,
    strip_bytes,
    event_time,
)

__all__ = [
    "cast_fields",
    "doc_id",
    "encode_line",
    "event_time",
    "fail_rate",
    "is_event",
    "is_failure",
    "parse_bool",
    "parse_float",
    "parse_long",
    "split_fields",
    "strip_bytes",
    "strip_line",
    "time_label",
]
