"""Event tests, window labels, failure rates and record keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskpulse.schemas import EVENT_CODES, FAILURE_CODES

# Label format of window bounds, always UTC.
LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def is_event(name: str, column: str = "event_type") -> Column:
    """True where ``event_type`` holds the named code (``"FAIL"``, ``"EVICT"`` ...)."""
    return F.col(column) == F.lit(EVENT_CODES[name])


def is_failure(column: str = "event_type") -> Column:
    """True for EVICT, FAIL and KILL events."""
    return F.col(column).isin(*FAILURE_CODES)


def time_label(ts: Column) -> Column:
    """A timestamp written as ``2024-01-01T00:00:30.000Z`` in UTC, whatever the session zone."""
    return F.to_csv(F.struct(ts.alias("t")), {"timeZone": "UTC", "timestampFormat": LABEL_FORMAT})


def fail_rate(failures: Column, events: Column) -> Column:
    """Failures over events as a double; 0 when there are no events."""
    return F.coalesce(F.try_divide(failures.cast("double"), events.cast("double")), F.lit(0.0))


def doc_id(start_label: Column, keys: Sequence[str]) -> Column:
    """Record key: window start and the group keys joined by ``_``, NULL written ``null``."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]
    return F.concat_ws("_", start_label, *parts)
