"""Trace order, inter-event gaps and re-timing of the trace for replay.

Replay turns trace times (microseconds on the trace clock) into epoch
milliseconds: every gap of up to two seconds is stretched a thousandfold
(1 µs becomes 1 ms), a longer gap becomes a delay of one to two seconds, a
negative gap none, and all delays are divided by ``rate``.  Delays are summed
as integers and divided once, so ``time_ms`` is exact for any rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.parsing import encode_line
from taskpulse.operators.ordered import ordered_buckets, with_scan
from taskpulse.schemas import column_names

TRACE_ORDER = ("time", "job_ID", "task_index", "event_type", "machine_ID")
# Gaps above this many microseconds are capped to a delay of 1,000 to 2,000 ms.
MAX_STRETCHED_GAP_US = 2_000_000
CAPPED_DELAY_MS = (1000, 2000)


def trace_event_gaps(task_events: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each trace row in trace order with its position and the gap to the next row."""
    rows = task_events.select(*TRACE_ORDER)
    t = ordered_buckets(rows, TRACE_ORDER, buckets)
    t = with_scan(t, TRACE_ORDER, ["time"])
    return t.select("seq", *TRACE_ORDER, (F.col("following.time") - F.col("time")).alias("gap_us"))


def retime_events(
    task_events: DataFrame,
    start_ms: int = 0,
    rate: float = 1.0,
    seed: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Trace rows in trace order with ``seq`` and re-timed ``time_ms`` (epoch ms).

    The capped delay of a long gap is drawn from ``[1000, 2000]`` ms by a
    hash of ``seed`` and the times around the gap, so reruns agree.
    """
    if not rate > 0:
        raise ValueError("rate must be positive")

    def delay(previous: Column, row: Column) -> Column:
        gap = row["time"] - previous["time"]
        lo, hi = CAPPED_DELAY_MS
        drawn = F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), previous["time"], row["time"]), F.lit(hi - lo + 1))
        return F.when(gap > MAX_STRETCHED_GAP_US, drawn).when(gap > 0, gap).otherwise(F.lit(0))

    t = with_scan(ordered_buckets(task_events, TRACE_ORDER, buckets), TRACE_ORDER, ["time"], delay)
    if rate == 1.0:
        time_ms = F.lit(start_ms) + F.col("total")
    else:
        time_ms = F.lit(start_ms) + F.floor(F.col("total") / F.lit(float(rate))).cast("long")
    return t.withColumn("time_ms", time_ms.cast("long")).drop("previous", "following", "total")


def replay_lines(retimed: DataFrame) -> DataFrame:
    """``seq``, ``time_ms`` and the headerless CSV ``line`` of each re-timed row."""
    fields = {c: F.col(c) for c in column_names("task_events")}
    fields["time"] = F.col("time_ms")
    return retimed.select("seq", "time_ms", encode_line(fields).alias("line"))


def replay_messages(lines: DataFrame) -> DataFrame:
    """Unkeyed topic messages: the UTF-8 bytes of each line."""
    return lines.select("seq", "time_ms", F.encode(F.col("line"), "UTF-8").alias("value"))
