"""Bursts of task failures per machine: gap-based sessions over event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.lifecycle import in_span
from taskpulse.operators.ordered import ordered_buckets, with_scan
from taskpulse.schemas import FAILURE_CODES

BURST_GAP_US = 300_000_000


def failure_burst_sessions(task_events: DataFrame, gap_us: int = BURST_GAP_US, buckets: int | None = None) -> DataFrame:
    """Runs of FAIL, EVICT and KILL events per machine with no gap over ``gap_us``.

    Rows are ordered by (machine, time) over range buckets, so a machine with
    a large share of all failures spreads over many tasks.  A burst starts
    where the previous event is on another machine or too far back; the
    running count of starts numbers the bursts, which are then aggregated.
    """
    rows = task_events.where(
        F.col("event_type").isin(*FAILURE_CODES) & F.col("machine_ID").isNotNull() & in_span("time")
    ).select("machine_ID", "time", "event_type", "job_ID")
    order = ("machine_ID", "time")
    t = ordered_buckets(rows, order, buckets)

    def starts(previous: Column, row: Column) -> Column:
        same = (previous["machine_ID"] == row["machine_ID"]) & (row["time"] - previous["time"] <= gap_us)
        return F.when(same, F.lit(0)).otherwise(F.lit(1))

    t = with_scan(t, order, order, starts)
    t_ = F.col("event_type")
    return t.groupBy("machine_ID", "total").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t_ == 3).alias("fails"),
        F.count_if(t_ == 2).alias("evicts"),
        F.count_if(t_ == 5).alias("kills"),
        F.count_distinct("job_ID").alias("jobs"),
    ).drop("total")
