"""Capacity planning: what the cluster offered over time, and what was requested and used of it.

A value that holds from one time to another is a step up and a step down.  Each
row therefore counts towards two boundaries between periods, however many
periods it spans, and running sums over the boundaries give every period's level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.lifecycle import ENDING_CODES, TASK_KEY, distinct_by_task
from taskpulse.operators.usage import PERIOD_US, SPAN_END_US, SPAN_START_US
from taskpulse.schemas import EVENT_CODES, MACHINE_EVENT_CODES


def levels(
    spans: DataFrame, amounts: Sequence[str], first: int = SPAN_START_US, end: int = SPAN_END_US, period: int = PERIOD_US
) -> DataFrame:
    """Per period from ``first`` to ``end``: the sum of each amount at its start (``<amount>_at``) and on average (``<amount>_mean``).

    ``spans`` has ``start``, ``stop`` (null for rows that go on) and the amounts, where null counts as 0.
    """
    count = (end - first) // period
    at = lambda time: (F.col(time) - first) / F.lit(period)
    step = lambda time, sign: F.struct(
        F.when(F.col(time).isNotNull(), F.greatest(F.ceil(at(time)), F.lit(0))).cast("long").alias("boundary"),
        *(F.coalesce(sign * F.col(a).cast("double"), F.lit(0.0)).alias(a) for a in amounts),
        *(F.coalesce(-sign * F.col(a).cast("double") * at(time), F.lit(0.0)).alias(f"{a}_offset") for a in amounts),
    )
    steps = spans.select(F.explode(F.array(step("start", 1), step("stop", -1))).alias("s")).select("s.*")
    columns = [c for a in amounts for c in (a, f"{a}_offset")]
    sums = steps.where(F.col("boundary") <= count).groupBy("boundary").agg(*(F.sum(c).alias(c) for c in columns))
    # One row per boundary is left, so one task can run through them.
    order = Window.orderBy("boundary")
    boundaries = spans.sparkSession.range(count + 1).withColumnRenamed("id", "boundary").join(sums, "boundary", "left")
    run = boundaries.select("boundary", *(F.coalesce(F.sum(c).over(order), F.lit(0.0)).alias(c) for c in columns))
    passed = lambda a, boundary: F.col(a) * boundary + F.col(f"{a}_offset")
    here = run.withColumns({f"{a}_passed": passed(a, F.col("boundary")) for a in amounts})
    means = [(F.lead(f"{a}_passed").over(order) - F.col(f"{a}_passed")).alias(f"{a}_mean") for a in amounts]
    found = here.select("boundary", *(F.col(a).alias(f"{a}_at") for a in amounts), *means)
    return found.where(F.col("boundary") < count).select(
        (F.col("boundary") * period + first).alias("period_start"), *found.columns[1:]
    )


def machine_spans(machine_events: DataFrame) -> DataFrame:
    """``machine_ID, start, stop, CPUs, Memory``: when each machine was in the cluster, with its latest known capacity.

    Of several events at one time, a removal decides, and the greatest capacity.
    """
    by_time = machine_events.groupBy("machine_ID", "time").agg(
        F.max(F.col("event_type") == MACHINE_EVENT_CODES["REMOVE"]).alias("removed"), F.max("CPUs").alias("CPUs"), F.max("Memory").alias("Memory")
    )
    w = Window.partitionBy("machine_ID").orderBy("time")
    known = by_time.select(
        "machine_ID",
        F.col("time").alias("start"),
        F.lead("time").over(w).alias("stop"),
        "removed",
        *(F.last(c, ignorenulls=True).over(w).alias(c) for c in ("CPUs", "Memory")),
    )
    return known.where(~F.col("removed")).drop("removed")


def next_ending(time: str) -> Column:
    """Time and type of the first ending of the same task on the same machine at or after a row's ``time``; of several at once, the largest type.

    Takes rows with ``ending``, the event type of ending rows and null for others.
    """
    onwards = Window.partitionBy(*TASK_KEY, "machine_ID").orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, 0)
    return F.min(F.when(F.col("ending").isNotNull(), F.struct(F.col(time).alias("time"), (-F.col("ending")).alias("type")))).over(onwards)


def attempt_spans(task_events: DataFrame) -> DataFrame:
    """``start, stop, CPU_request, memory_request`` of every placement on a machine, until the task next ends there."""
    rows = distinct_by_task(task_events).where(F.col("machine_ID").isNotNull())
    ending = F.when(F.col("event_type").isin(*ENDING_CODES), F.col("event_type"))
    ended = rows.withColumn("ending", ending).withColumn("end", next_ending("time"))
    placed = ended.where(F.col("event_type") == EVENT_CODES["SCHEDULE"])
    return placed.select(F.col("time").alias("start"), F.col("end.time").alias("stop"), "CPU_request", "memory_request")


def cluster_load_series(machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per five minutes: machines and their capacity at the start, and what tasks requested and used on average."""
    offered = levels(machine_spans(machine_events).withColumn("machines", F.lit(1)), ["machines", "CPUs", "Memory"])
    requested = levels(attempt_spans(task_events), ["CPU_request", "memory_request"])
    measured = distinct_by_task(task_usage).where(F.col("end_time") > F.col("start_time"))
    measured = measured.withColumnsRenamed({"start_time": "start", "end_time": "stop"})
    used = levels(measured, ["CPU_rate", "canonical_memory_usage"])
    return offered.join(requested, "period_start").join(used, "period_start").select(
        "period_start",
        F.round("machines_at").cast("long").alias("machines"),
        F.col("CPUs_at").alias("cpu_capacity"),
        F.col("Memory_at").alias("memory_capacity"),
        F.col("CPU_request_mean").alias("cpu_requested"),
        F.col("memory_request_mean").alias("memory_requested"),
        F.col("CPU_rate_mean").alias("cpu_used"),
        F.col("canonical_memory_usage_mean").alias("memory_used"),
    )


def job_lost_work(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per job: its CPU time, and how much of it went to attempts that then failed, were evicted or were killed.

    A measurement belongs to the attempt that next ends on its machine after it.
    """
    key = (*TASK_KEY, "machine_ID")
    length = (F.col("end_time") - F.col("start_time")) / F.lit(1_000_000)
    work = distinct_by_task(task_usage, key).where(F.col("end_time") > F.col("start_time")).select(
        *key,
        F.col("end_time").alias("time"),
        F.coalesce(F.col("CPU_rate").cast("double") * length, F.lit(0.0)).alias("cpu"),
        F.lit(None).cast("long").alias("ending"),
    )
    endings = task_events.where(F.col("event_type").isin(*ENDING_CODES) & F.col("machine_ID").isNotNull())
    endings = endings.select(*key, "time", F.lit(None).cast("double").alias("cpu"), F.col("event_type").alias("ending"))
    judged = work.unionByName(endings).withColumn("end", next_ending("time")).where(F.col("cpu").isNotNull())
    outcome = -F.col("end.type")
    spent = lambda name: F.coalesce(F.sum(F.when(outcome == EVENT_CODES[name], F.col("cpu"))), F.lit(0.0))
    jobs = judged.groupBy("job_ID").agg(
        F.sum("cpu").alias("cpu_seconds"),
        *(spent(name).alias(f"{name.lower()}_cpu_seconds") for name in ("FAIL", "EVICT", "KILL")),
    )
    lost = F.col("fail_cpu_seconds") + F.col("evict_cpu_seconds") + F.col("kill_cpu_seconds")
    return jobs.withColumn("lost_share", F.try_divide(lost, F.col("cpu_seconds")))
