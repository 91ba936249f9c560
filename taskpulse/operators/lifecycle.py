"""Task and job life cycles from the trace's event tables.

Per-task questions partition by ``(job_ID, task_index)``: a task has a
bounded number of events, so even the largest job spreads over many
partitions.  Where exact repeats must count once, the frame is first
hash-partitioned by the task key; the de-duplication and the per-task
window or aggregate then reuse that partitioning, so the whole job costs a
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.schemas import EVENT_CODES, FAILURE_CODES, TRACE_TIME_AFTER, TRACE_TIME_BEFORE

TASK_KEY = ("job_ID", "task_index")
# Event types that end a task attempt: EVICT, FAIL, FINISH, KILL and LOST.
ENDING_CODES = (2, 3, 4, 5, 6)


def wide_time(column: str = "time") -> Column:
    """A trace time as a decimal, so range frames can step past the largest-long sentinel."""
    return F.col(column).cast("decimal(20,0)")


def distinct_by_task(events: DataFrame, key=TASK_KEY) -> DataFrame:
    """Exact repeats removed, hash-partitioned by the task key for the next step."""
    return events.repartition(*key).dropDuplicates()


def in_span(column: str = "time") -> Column:
    """True for trace times that are neither sentinel (before start, after end)."""
    return ~F.col(column).isin(TRACE_TIME_BEFORE, TRACE_TIME_AFTER)


def _type_count(name: str) -> Column:
    return F.count_if(F.col("event_type") == EVENT_CODES[name])


def last_event_type() -> Column:
    """Event type of the row at the greatest time, the largest type on ties."""
    return F.max(F.struct("time", "event_type"))["event_type"]


def task_final_state(task_events: DataFrame) -> DataFrame:
    """Per task: life-cycle counts, first and last time, last event type and machines."""
    tasks = distinct_by_task(task_events)
    return tasks.groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        _type_count("SUBMIT").alias("submits"),
        _type_count("SCHEDULE").alias("schedules"),
        _type_count("EVICT").alias("evicts"),
        _type_count("FAIL").alias("fails"),
        _type_count("FINISH").alias("finishes"),
        _type_count("KILL").alias("kills"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        last_event_type().alias("last_event_type"),
        F.count_distinct("machine_ID").alias("machines"),
    )


def task_scheduling_delay(task_events: DataFrame) -> DataFrame:
    """Each SCHEDULE row beside the latest SUBMIT of its task at or before it."""
    rows = distinct_by_task(task_events).where(F.col("event_type").isin(0, 1))
    is_schedule = F.col("event_type") == EVENT_CODES["SCHEDULE"]
    w = (
        Window.partitionBy(*TASK_KEY)
        .orderBy("time", "event_type")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    submit = F.last(F.when(~is_schedule, F.col("time")), ignorenulls=True).over(w)
    paired = rows.withColumn("submit_time", submit).where(is_schedule)
    kept = paired.where(
        F.col("submit_time").isNotNull() & in_span("submit_time") & (F.col("time") != TRACE_TIME_AFTER)
    )
    return kept.select(
        *TASK_KEY,
        "scheduling_class",
        "priority",
        "submit_time",
        F.col("time").alias("schedule_time"),
        (F.col("time") - F.col("submit_time")).alias("delay_us"),
    )


def scheduling_delay_summary(delays: DataFrame) -> DataFrame:
    """Per scheduling class: attempts, mean and longest delay, waits over a minute."""
    return delays.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("delay_us").alias("mean_delay_us"),
        F.max("delay_us").alias("max_delay_us"),
        F.count_if(F.col("delay_us") > 60_000_000).alias("over_60s"),
    )


def schedules_with_end(task_events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """SCHEDULE rows with ``end_time`` and ``outcome`` of the task's first later ending row.

    ``extra`` names further columns of the SCHEDULE row to carry along.

    The frame runs over strictly later times in descending order, so the
    window keeps a running minimum instead of rescanning the rest of the task.
    """
    rows = distinct_by_task(task_events)
    later = (
        Window.partitionBy(*TASK_KEY)
        .orderBy(wide_time().desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ending = F.when(F.col("event_type").isin(*ENDING_CODES), F.struct("time", "event_type"))
    with_end = rows.withColumn("_end", F.min(ending).over(later))
    return with_end.where(F.col("event_type") == EVENT_CODES["SCHEDULE"]).select(
        *TASK_KEY,
        "machine_ID",
        F.col("time").alias("start_time"),
        F.col("_end.time").alias("end_time"),
        F.col("_end.event_type").alias("outcome"),
        *extra,
    )


def task_attempt_runtimes(task_events: DataFrame) -> DataFrame:
    """Each attempt from SCHEDULE to its ending event, with how it ended."""
    attempts = schedules_with_end(task_events)
    kept = attempts.where(
        in_span("start_time") & F.col("end_time").isNotNull() & in_span("end_time")
    )
    return kept.select(
        *TASK_KEY,
        "machine_ID",
        "start_time",
        "end_time",
        (F.col("end_time") - F.col("start_time")).alias("runtime_us"),
        "outcome",
    )


def job_states(job_events: DataFrame) -> DataFrame:
    """Per job: the event type at its greatest time and its latest non-null user."""
    jobs = job_events.repartition("job_ID").dropDuplicates()
    user = F.max(F.when(F.col("user").isNotNull(), F.struct("time", "user")))["user"]
    return jobs.groupBy("job_ID").agg(last_event_type().alias("job_state"), user.alias("user"))


def job_outcome_summary(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per job in either table: its final job state beside how its tasks ended."""
    finals = task_final_state(task_events)
    last = F.col("last_event_type")
    per_job = finals.groupBy("job_ID").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(last == 4).alias("tasks_finished"),
        F.count_if(last == 3).alias("tasks_failed"),
        F.count_if(last == 5).alias("tasks_killed"),
        F.count_if(last == 2).alias("tasks_evicted"),
        F.count_if(last == 6).alias("tasks_lost"),
        F.count_if(~last.isin(2, 3, 4, 5, 6)).alias("tasks_open"),
    )
    joined = job_states(job_events).join(per_job, "job_ID", "full_outer")
    counts = ["tasks", "tasks_finished", "tasks_failed", "tasks_killed", "tasks_evicted", "tasks_lost", "tasks_open"]
    return joined.select(
        "job_ID", "job_state", "user", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]
    )


def user_failure_summary(task_events: DataFrame) -> DataFrame:
    """Per user: events, FAIL, EVICT and KILL counts, failure rate and jobs touched."""
    rows = task_events.where(F.col("user").isNotNull())
    out = rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("events"),
        _type_count("FAIL").alias("fails"),
        _type_count("EVICT").alias("evicts"),
        _type_count("KILL").alias("kills"),
        F.count_distinct("job_ID").alias("jobs"),
    )
    rate = (F.col("fails") + F.col("evicts") + F.col("kills")) / F.col("events")
    return out.select("user", "events", "fails", "evicts", "kills", rate.alias("fail_rate"), "jobs")


def eviction_by_priority(task_events: DataFrame) -> DataFrame:
    """Per priority: schedules, evictions, fails, kills and evictions per schedule."""
    rows = task_events.where(F.col("priority").isNotNull()).dropDuplicates()
    out = rows.groupBy("priority").agg(
        _type_count("SCHEDULE").alias("schedules"),
        _type_count("EVICT").alias("evictions"),
        _type_count("FAIL").alias("fails"),
        _type_count("KILL").alias("kills"),
    )
    return out.withColumn(
        "evict_per_schedule",
        F.try_divide(F.col("evictions").cast("double"), F.col("schedules").cast("double")),
    )


def logical_job_history(job_events: DataFrame) -> DataFrame:
    """Per logical job name: distinct jobs and how many finished, failed, were killed, lost or run on."""
    jobs = job_events.repartition("job_ID").dropDuplicates()
    names = jobs.where(F.col("logical_job_name").isNotNull()).select("job_ID", "logical_job_name").distinct()
    states = jobs.groupBy("job_ID").agg(last_event_type().alias("state"))
    s = F.col("state")
    return names.join(states, "job_ID").groupBy("logical_job_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(s == 4).alias("finished"),
        F.count_if(s == 3).alias("failed"),
        F.count_if(s == 5).alias("killed"),
        F.count_if(s == 6).alias("lost"),
        F.count_if(~s.isin(3, 4, 5, 6)).alias("running"),
    )


def machine_failure_ranking(task_events: DataFrame, limit: int = 20) -> DataFrame:
    """The machines with most FAIL, EVICT and KILL rows, ties by machine_ID."""
    rows = task_events.where(F.col("machine_ID").isNotNull())
    per = rows.groupBy("machine_ID").agg(
        F.count_if(F.col("event_type").isin(*FAILURE_CODES)).alias("failures"),
        F.count(F.lit(1)).alias("events"),
    )
    order = [F.desc("failures"), F.asc("machine_ID")]
    top = per.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine_ID",
        "failures",
        "events",
        (F.col("failures") / F.col("events")).alias("fail_share"),
    )


def machine_excess_failures(task_events: DataFrame) -> DataFrame:
    """Per machine: failures of the attempts that ended on it, beside those its mix of jobs explains.

    A job's failure rate is taken over all machines; ``expected_failures`` adds it
    up over a machine's endings.  Endings are counted per (machine, job) first, so
    a very large job sends at most one row per machine to the join.
    """
    ended = task_events.where(F.col("machine_ID").isNotNull() & F.col("event_type").isin(*ENDING_CODES))
    counts = distinct_by_task(ended).groupBy("machine_ID", "job_ID").agg(
        F.count(F.lit(1)).alias("endings"), F.count_if(F.col("event_type").isin(*FAILURE_CODES)).alias("failures")
    )
    rates = counts.groupBy("job_ID").agg((F.sum("failures") / F.sum("endings")).alias("rate"))
    machines = counts.join(rates, "job_ID").groupBy("machine_ID").agg(
        F.sum("endings").alias("endings"),
        F.count(F.lit(1)).alias("jobs"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("endings") * F.col("rate")).alias("expected_failures"),
    )
    return machines.withColumn("failure_ratio", F.try_divide("failures", "expected_failures"))
