"""Machine state, attributes, downtime and machine-level breakdowns.

The machine tables describe a fleet and are small beside the task tables;
task facts reach them through equi-joins on ``machine_ID`` (as-of matches
use validity intervals), which Spark broadcasts while the machine side is
below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.asof import asof_join, validity_intervals
from taskpulse.operators.lifecycle import in_span, wide_time
from taskpulse.schemas import FAILURE_CODES, MACHINE_EVENT_CODES, TRACE_TIME_AFTER

HOUR_US = 3_600_000_000


def _latest(column: str):
    """Value of ``column`` on the latest row where it is set."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("time", column)))[column]


def machine_state_current(machine_events: DataFrame) -> DataFrame:
    """Per machine at the end of the trace: presence, platform, capacity and changes."""
    rows = machine_events.dropDuplicates()
    removed = (F.col("event_type") == MACHINE_EVENT_CODES["REMOVE"]).cast("int")
    per = rows.groupBy("machine_ID").agg(
        F.max("time").alias("last_time"),
        F.max(F.struct(F.col("time"), removed.alias("r")))["r"].alias("_removed"),
        _latest("platform_ID").alias("platform_ID"),
        _latest("CPUs").alias("CPUs"),
        _latest("Memory").alias("Memory"),
        F.count_if(F.col("time") != 0).alias("changes"),
    )
    return per.select(
        "machine_ID",
        "last_time",
        (F.col("_removed") != 1).alias("present"),
        "platform_ID",
        "CPUs",
        "Memory",
        "changes",
    )


def machine_attributes_current(machine_attributes: DataFrame, as_of: int = TRACE_TIME_AFTER) -> DataFrame:
    """Each machine's attribute set as of ``as_of``: the latest row per attribute decides."""
    rows = machine_attributes.where(F.col("time") <= as_of).dropDuplicates()
    latest = rows.groupBy("machine_ID", "attribute_name").agg(
        F.max(F.struct("time", "attribute_deleted", "attribute_value")).alias("_d")
    )
    present = latest.where(~F.col("_d.attribute_deleted"))
    return present.select(
        "machine_ID",
        "attribute_name",
        F.col("_d.attribute_value").alias("attribute_value"),
        F.col("_d.time").alias("set_time"),
    )


def machine_downtime(machine_events: DataFrame) -> DataFrame:
    """Each REMOVE with the next later ADD of the same machine and the time between."""
    rows = machine_events.dropDuplicates()
    later = Window.partitionBy("machine_ID").orderBy(wide_time().desc()).rangeBetween(Window.unboundedPreceding, -1)
    add_time = F.when(F.col("event_type") == MACHINE_EVENT_CODES["ADD"], F.col("time"))
    marked = rows.withColumn("returned_at", F.min(add_time).over(later))
    removes = marked.where(F.col("event_type") == MACHINE_EVENT_CODES["REMOVE"])
    return removes.select(
        "machine_ID",
        F.col("time").alias("removed_at"),
        "returned_at",
        (F.col("returned_at") - F.col("time")).alias("down_us"),
    ).dropDuplicates()


def platform_intervals(machine_events: DataFrame) -> DataFrame:
    """Per machine, the platform in force over time; the first one also covers earlier times."""
    rows = machine_events.where(F.col("platform_ID").isNotNull())
    return validity_intervals(rows, ["machine_ID"], "time", {"platform_ID": F.max("platform_ID")}, open_start=True)


def failures_by_platform(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Events, failures and machines per platform, each event on its machine's platform then."""
    facts = task_events.where(F.col("machine_ID").isNotNull()).select("machine_ID", "time", "event_type")
    joined = asof_join(facts, platform_intervals(machine_events), ["machine_ID"], "time")
    out = joined.groupBy("platform_ID").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type").isin(*FAILURE_CODES)).alias("failures"),
        F.count_distinct("machine_ID").alias("machines"),
    )
    return out.select(
        "platform_ID", "events", "failures", (F.col("failures") / F.col("events")).alias("fail_share"), "machines"
    )


def schedule_capacity_as_of(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Each placement beside its machine's capacity and removal state at that moment."""
    placements = (
        task_events.where((F.col("event_type") == 1) & F.col("machine_ID").isNotNull())
        .select("job_ID", "task_index", "machine_ID", "time", "CPU_request", "memory_request")
        .dropDuplicates()
    )
    cap = validity_intervals(
        machine_events.where(F.col("CPUs").isNotNull()),
        ["machine_ID"],
        "time",
        {"_cap": F.max(F.struct("CPUs", "Memory"))},
    )
    state = validity_intervals(
        machine_events,
        ["machine_ID"],
        "time",
        {"removed": F.max(F.col("event_type") == MACHINE_EVENT_CODES["REMOVE"])},
    )
    with_cap = asof_join(placements, cap, ["machine_ID"], "time")
    with_state = asof_join(with_cap, state, ["machine_ID"], "time")
    return with_state.select(
        "job_ID",
        "task_index",
        "machine_ID",
        "time",
        "CPU_request",
        "memory_request",
        F.col("_cap.CPUs").alias("machine_CPUs"),
        F.col("_cap.Memory").alias("machine_Memory"),
        F.coalesce(F.col("removed"), F.lit(False)).alias("removed"),
    )


def evictions_by_attribute(task_events: DataFrame, attributes_current: DataFrame) -> DataFrame:
    """Machines and evictions per current attribute value.

    Evictions are first counted per machine (a map-side combined aggregate),
    so the join to attributes moves one row per machine, not per event.
    """
    per_machine = (
        task_events.where((F.col("event_type") == 2) & F.col("machine_ID").isNotNull())
        .groupBy("machine_ID")
        .agg(F.count(F.lit(1)).alias("ev"))
    )
    joined = attributes_current.join(per_machine, "machine_ID", "left")
    out = joined.groupBy("attribute_name", "attribute_value").agg(
        F.count_distinct("machine_ID").alias("machines"),
        F.coalesce(F.sum("ev"), F.lit(0)).cast("long").alias("evictions"),
    )
    return out.withColumn("evictions_per_machine", F.col("evictions") / F.col("machines"))


def machine_churn_series(machine_events: DataFrame) -> DataFrame:
    """Machine additions, removals and updates per trace hour, with machines involved."""
    rows = machine_events.where((F.col("time") != 0) & (F.col("time") != TRACE_TIME_AFTER))
    hour = (F.floor(F.col("time") / HOUR_US).cast("long") * F.lit(HOUR_US)).alias("hour_start")
    t = F.col("event_type")
    return rows.groupBy(hour).agg(
        F.count_if(t == 0).alias("added"),
        F.count_if(t == 1).alias("removed"),
        F.count_if(t == 2).alias("updated"),
        F.count_distinct("machine_ID").alias("machines"),
    )


def job_event_series(job_events: DataFrame, period: int = 300_000_000) -> DataFrame:
    """Job submissions, schedules and endings per five-minute trace period."""
    rows = job_events.where(in_span("time"))
    p = (F.floor(F.col("time") / period).cast("long") * F.lit(period)).alias("period_start")
    t = F.col("event_type")
    return rows.groupBy(p).agg(
        F.count_if(t == 0).alias("submitted"),
        F.count_if(t == 1).alias("scheduled"),
        F.count_if(t == 4).alias("finished"),
        F.count_if(t == 3).alias("failed"),
        F.count_if(t == 5).alias("killed"),
        F.count_if(t == 2).alias("evicted"),
        F.count_if(t == 6).alias("lost"),
        F.count(F.lit(1)).alias("all_events"),
    )
