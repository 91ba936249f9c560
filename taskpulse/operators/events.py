"""Task events from topic records: typing, quarantine and retry removal.

A topic record is ``(msg_partition, msg_offset, msg_ts, value)`` with one
CSV line as ``value``.  These operators work on batch and streaming frames
alike, since they are row-wise projections and filters, except
``dedup_messages``, which is a batch aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.parsing import cast_fields, event_time, split_fields, strip_line
from taskpulse.schemas import column_names, mandatory_columns

RECORD_KEYS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")
TASK_EVENT_FIELDS = 13
# Highest task event code (UPDATE_RUNNING); codes run from 0.
MAX_EVENT_CODE = 8


def _as_rows(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` in a step that later filters do not pass.

    Spark would otherwise push a filter on parsed fields below the parse and so
    parse each line again for every field that it tests.
    """
    return records.select(F.inline(F.array(F.struct(*columns))))


def _line(value: str) -> Column:
    return strip_line(F.col(value).cast("string"))


def parse_events(
    records: DataFrame,
    keep: Sequence[str] = RECORD_KEYS,
    value: str = "value",
    table: str = "task_events",
    time_unit: str = "ms",
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Typed task events, one per record: decode, trim, split and cast by schema.

    Name the ``fields`` that are needed; every other one would be cast in vain, as
    Spark doesn't leave out columns of a parsed line by itself.  ``time`` always comes.

    ``keep`` names record columns carried through (the record key by
    default).  ``time_ts`` is the event time of ``time`` read as epoch
    milliseconds (or microseconds with ``time_unit="us"``).
    """
    keep = list(keep)
    split = records.select(*keep, split_fields(_line(value)).alias("_fields"))
    names = None if fields is None else {"time", *fields}
    typed = _as_rows(split, *keep, *cast_fields("_fields", table, names))
    return typed.withColumn("time_ts", event_time("time", time_unit))


def classify_records(records: DataFrame, keep: Sequence[str] = RECORD_KEYS, value: str = "value") -> DataFrame:
    """Typed events plus the trimmed ``line``, its ``field_count`` and a quarantine ``reason``.

    ``reason`` is NULL for a good record, else the first rule it breaks:
    ``empty`` line, wrong ``field_count``, ``missing_mandatory`` field, or
    ``bad_event_type`` outside the known codes.
    """
    keep = list(keep)
    staged = records.select(*keep, _line(value).alias("line")).withColumn(
        "_fields", split_fields("line")
    )
    typed = _as_rows(
        staged,
        *keep,
        "line",
        F.size("_fields").alias("field_count"),
        *cast_fields("_fields", "task_events"),
    )
    missing = None
    for c in mandatory_columns("task_events"):
        test = F.col(c).isNull()
        missing = test if missing is None else missing | test
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("field_count") != TASK_EVENT_FIELDS, F.lit("field_count"))
        .when(missing, F.lit("missing_mandatory"))
        .when(~F.col("event_type").between(0, MAX_EVENT_CODE), F.lit("bad_event_type"))
    )
    return typed.withColumn("reason", reason).withColumn("time_ts", event_time("time"))


def quarantine(classified: DataFrame, keep: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Bad records of ``classify_records``: key, line, field count and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        *keep, "line", "field_count", "reason"
    )


def good_events(classified: DataFrame, keep: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Good records of ``classify_records`` as typed events."""
    return classified.where(F.col("reason").isNull()).select(
        *keep, *column_names("task_events"), "time_ts"
    )


def dedup_messages(records: DataFrame) -> DataFrame:
    """The earliest record of every distinct value (by msg_ts, partition, offset).

    One aggregation keyed by the value bytes; map-side partial aggregation
    collapses a hot group of copies before the shuffle.
    """
    first = records.groupBy("value").agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_first")
    )
    return first.select(
        F.col("_first.msg_partition").alias("msg_partition"),
        F.col("_first.msg_offset").alias("msg_offset"),
        F.col("_first.msg_ts").alias("msg_ts"),
        "value",
    )
