"""Which events arrive too late for their windows, judged in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.events import ARRIVAL_ORDER
from taskpulse.operators.metrics import DEFAULT_KEYS, event_counts, label_metrics
from taskpulse.operators.ordered import BUCKET, ordered_buckets, with_running
from taskpulse.session import tasks_for

SLIDE_MS = 30_000
SIZE_MS = 120_000
WATERMARK_MS = 30_000
# Window sizes and watermark delays to choose from, in seconds.
SIZES_S = (60, 120, 300, 600)
DELAYS_S = (0, 10, 30, 60, 120, 300, 600, 1800, 3600)
# Events are repeated for each of their windows; this many pairs of event and window share a task.
TASK_PAIRS = 1_440_000
# Windows that end in the same hour are counted in the same task.
HOUR_MS = 3_600_000


def late_event_census(
    kept: DataFrame,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    watermark_ms: int = WATERMARK_MS,
    buckets: int | None = None,
) -> DataFrame:
    """Kept events (time set, keyed) that miss some of their sliding windows.

    ``m`` is the greatest event time among strictly earlier arrivals; a window
    ``[s, s + size)`` is dropped when it ends at or before ``m - watermark``.
    The running maximum runs over bucketed arrival order.
    """
    rows = kept.select(*ARRIVAL_ORDER, "time", "time_ts", "machine_ID", "job_ID")
    t = ordered_buckets(rows, ARRIVAL_ORDER, buckets)
    t = with_running(t, ARRIVAL_ORDER, F.col("time"), "_m", how="max", inclusive=False)
    per_row = int(-(-size_ms // slide_ms))
    s0 = F.floor(F.col("time") / slide_ms).cast("long") * F.lit(slide_ms)
    dropped = None
    for k in range(per_row):
        end = s0 - F.lit(k * slide_ms) + F.lit(size_ms)
        hit = (end <= F.col("_m") - F.lit(watermark_ms)).cast("int")
        dropped = hit if dropped is None else dropped + hit
    out = t.where(F.col("_m").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        "time_ts",
        "machine_ID",
        "job_ID",
        (F.col("_m") - F.col("time")).alias("lateness_ms"),
        dropped.cast("int").alias("windows_dropped"),
    )
    return out.where(F.col("windows_dropped") >= 1)


def late_window_metrics(
    kept: DataFrame,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    watermark_ms: int = WATERMARK_MS,
    buckets: int | None = None,
) -> DataFrame:
    """Whole metric records of the windows that lost late events, with ``late_events`` of each.

    Takes the same events as ``late_event_census``, with their ``event_type``.
    Events on time and late ones are counted together in one aggregation.
    """
    rows = kept.select(*ARRIVAL_ORDER, "time", "time_ts", "event_type", *DEFAULT_KEYS)
    ordered = ordered_buckets(rows, ARRIVAL_ORDER, buckets)
    tasks = tasks_for(ordered.count() * -(-size_ms // slide_ms), TASK_PAIRS, kept.sparkSession)
    t = with_running(ordered, ARRIVAL_ORDER, F.col("time"), "_m", how="max", inclusive=False)
    window = F.window("time_ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    placed = t.select("event_type", *DEFAULT_KEYS, "_m", window.alias("window")).repartition(tasks, "window", *DEFAULT_KEYS)
    late = F.unix_millis("window.end") <= F.col("_m") - F.lit(watermark_ms)
    counts = placed.groupBy("window", *DEFAULT_KEYS).agg(*event_counts(), F.count_if(late).alias("late_events"))
    return label_metrics(counts.where("late_events > 0"), DEFAULT_KEYS, extra=["late_events"])


def window_watermark_tradeoff(
    kept: DataFrame, sizes_s: Sequence[int] = SIZES_S, delays_s: Sequence[int] = DELAYS_S, buckets: int | None = None
) -> DataFrame:
    """What each window size stores, and loses to late events at each watermark delay.

    Takes the same events as ``late_event_census``; windows start every 30 seconds,
    so sizes are multiples of that.  ``records`` are the groups of a window, machine
    and job, dropped events included; ``dropped`` counts lost pairs of event and
    window, ``short_records`` the groups that lose some of their events and
    ``lost_records`` those that lose all.

    Only events later than the end of their first window can be lost.  All others
    are counted together before they are repeated for their windows.  Counts are dealt
    by key and hour before that, so the repeated rows are never shuffled.
    """
    ordered = ordered_buckets(kept.select(*ARRIVAL_ORDER, "time", *DEFAULT_KEYS), ARRIVAL_ORDER, buckets)
    per_event = sum(int(size) * 1000 // SLIDE_MS for size in sizes_s)
    tasks = tasks_for(ordered.count() * per_event, TASK_PAIRS, kept.sparkSession)
    t = with_running(ordered, ARRIVAL_ORDER, F.col("time"), "_m", how="max", inclusive=False)
    pane = F.floor(F.col("time") / SLIDE_MS).cast("long") * F.lit(SLIDE_MS)
    late = F.when(F.col("_m") >= F.col("pane") + SLIDE_MS, F.col("_m"))
    panes = t.withColumn("pane", pane).groupBy(BUCKET, "pane", *DEFAULT_KEYS, late.alias("late_m")).agg(F.count(F.lit(1)).alias("n"))
    hour = lambda end: F.floor(end / HOUR_MS).cast("long")
    last = F.col("pane") + F.lit(int(max(sizes_s, default=0)) * 1000)
    dealt = panes.withColumn("hour", F.explode(F.sequence(hour(F.col("pane") + SLIDE_MS), hour(last)))).repartition(tasks, "hour", *DEFAULT_KEYS)

    ends = lambda size: F.transform(
        F.sequence(F.lit(1), F.lit(size * 1000 // SLIDE_MS)),
        lambda k: F.struct(F.lit(size).cast("long").alias("size_s"), (F.col("pane") + k * F.lit(SLIDE_MS)).alias("end")),
    )
    placed = dealt.select("*", F.inline(F.concat(*(ends(int(size)) for size in sizes_s)))).where(hour(F.col("end")) == F.col("hour"))
    lost = lambda delay: F.when(F.col("end") <= F.col("late_m") - delay * 1000, F.col("n")).otherwise(F.lit(0))
    records = placed.groupBy("hour", "size_s", "end", *DEFAULT_KEYS).agg(
        F.sum("n").alias("n"), *(F.sum(lost(delay)).alias(f"lost_{delay}") for delay in delays_s)
    )
    figures = lambda delay, gone: F.struct(
        F.lit(delay).cast("long").alias("delay_s"),
        F.sum(gone).alias("dropped"),
        F.count_if((gone > 0) & (gone < F.col("n"))).alias("short_records"),
        F.count_if(gone == F.col("n")).alias("lost_records"),
    )
    per_size = records.groupBy("size_s").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("pairs"), F.array(*(figures(d, F.col(f"lost_{d}")) for d in delays_s)).alias("delays")
    )
    choices = kept.sparkSession.createDataFrame([(int(s), int(d)) for s in sizes_s for d in delays_s], "size_s long, delay_s long")
    found = choices.join(per_size.select("size_s", "records", "pairs", F.inline("delays")), ["size_s", "delay_s"], "left")
    none = F.lit(0).cast("long")
    return found.select(
        "size_s", "delay_s", F.coalesce("records", none).alias("records"), F.coalesce("dropped", none).alias("dropped"),
        (F.col("dropped") / F.col("pairs")).alias("dropped_share"),
        F.coalesce("short_records", none).alias("short_records"), F.coalesce("lost_records", none).alias("lost_records"),
    )
