"""Failure metrics per group and sliding event-time window.

``failure_metrics`` is the flagship operator.  It counts all events and the
FAIL, EVICT and KILL events of every (window, keys) group, then derives the
failure total, the failure rate, UTC window labels and the record key.  The
same function runs on a batch frame (a backfill) and on a streaming frame
(with a watermark, in update mode).

A batch counts each event once, in its pane: the stretch of one slide that it
falls into.  Only these counts are repeated for the windows that hold the pane, so
a busy group costs one row per pane and not one per event and window.  A stream
can't aggregate twice in update mode, so there each event is repeated for its
windows and combined before the one shuffle.  Ratios are derived after the
aggregation, so only counters travel.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.columns import doc_id, fail_rate, is_event, time_label

DEFAULT_KEYS = ("machine_ID", "job_ID")
WINDOW_SIZE = "2 minutes"
WINDOW_SLIDE = "30 seconds"
WATERMARK = "30 seconds"

COUNT_COLUMNS = ("total_events", "fail_count", "evict_count", "kill_count")


def drop_unkeyed(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is set."""
    cond = None
    for c in columns:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return events.where(cond) if cond is not None else events


def event_counts() -> list[Column]:
    """All events of a group, and those of each failing kind."""
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_event("FAIL")).alias("fail_count"),
        F.count_if(is_event("EVICT")).alias("evict_count"),
        F.count_if(is_event("KILL")).alias("kill_count"),
    ]


def window_counts(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    time_col: str = "time_ts",
) -> DataFrame:
    """Event, FAIL, EVICT and KILL counts per (window, keys); ``window`` is a struct."""
    slide = slide or size
    whole_panes = slide != size and pd.Timedelta(size) % pd.Timedelta(slide) == pd.Timedelta(0)
    if events.isStreaming or not whole_panes:
        return events.groupBy(F.window(time_col, size, slide).alias("window"), *keys).agg(*event_counts())
    panes = events.groupBy(F.window(time_col, slide).alias("pane"), *keys).agg(*event_counts())
    windows = F.window(F.col("pane.start"), size, slide).alias("window")
    return panes.groupBy(windows, *keys).agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))


def label_metrics(
    counts: DataFrame, keys: Sequence[str], with_doc_id: bool = True, extra: Sequence[str] = ()
) -> DataFrame:
    """Flatten the window to UTC labels and add the failure total, rate and key; ``extra`` columns stay."""
    out = counts.select(
        time_label(F.col("window.start")).alias("window_start"),
        time_label(F.col("window.end")).alias("window_end"),
        *keys,
        *COUNT_COLUMNS,
        *extra,
    )
    out = out.withColumn(
        "total_fail_count", F.col("fail_count") + F.col("evict_count") + F.col("kill_count")
    ).withColumn("fail_rate", fail_rate(F.col("total_fail_count"), F.col("total_events")))
    if with_doc_id:
        out = out.withColumn("doc_id", doc_id(F.col("window_start"), keys))
    return out


def failure_metrics(
    events: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: str = WINDOW_SIZE,
    slide: str | None = WINDOW_SLIDE,
    watermark: str | None = None,
    time_col: str = "time_ts",
    with_doc_id: bool = True,
) -> DataFrame:
    """Failure-metric records per (window, keys).

    Rows lacking the event time or any key are dropped first, so they can
    neither join a window nor move the watermark.  ``slide=None`` (or equal
    to ``size``) gives tumbling windows.  ``watermark`` applies only to a
    streaming frame and bounds the window state kept.
    """
    keys = list(keys)
    kept = drop_unkeyed(events, [time_col, *keys])
    if watermark is not None:
        kept = kept.withWatermark(time_col, watermark)
    counts = window_counts(kept, keys, size, slide, time_col)
    return label_metrics(counts, keys, with_doc_id)
