"""References between the trace tables: rows that name jobs, tasks or machines unknown elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.asof import asof_join
from taskpulse.operators.lifecycle import TASK_KEY
from taskpulse.operators.planning import machine_spans
from taskpulse.schemas import EVENT_CODES


def _unknown(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(known.select(*keys).distinct(), keys, "left_anti")


def broken_references(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per rule, the rows that it looks at and those that break it.

    - ``task_job``: a task event's job has job events
    - ``task_machine``: a task is placed on a machine that is in the cluster then
    - ``usage_task``: a measured task was placed on that machine by the start of the measurement
    - ``constraint_task``: a constrained task has task events
    - ``attribute_machine``: a machine with attributes has machine events
    """
    events, usage = tables["task_events"], tables["task_usage"]
    placed = events.where((F.col("event_type") == EVENT_CODES["SCHEDULE"]) & F.col("machine_ID").isNotNull())
    present = machine_spans(tables["machine_events"]).select(
        "machine_ID", F.col("start").alias("valid_from"), F.col("stop").alias("valid_to"), F.lit(True).alias("_present")
    )
    on_machine = [*TASK_KEY, "machine_ID"]
    first = placed.groupBy(*on_machine).agg(F.min("time").alias("_placed"))
    unplaced = usage.join(first, on_machine, "left").where(F.col("_placed").isNull() | (F.col("_placed") > F.col("start_time")))
    constraints, attributes = tables["task_constraints"], tables["machine_attributes"]
    return {
        "task_job": (events, _unknown(events, tables["job_events"], ["job_ID"])),
        "task_machine": (placed, asof_join(placed, present, ["machine_ID"], "time").where("_present IS NULL").drop("_present")),
        "usage_task": (usage, unplaced.drop("_placed")),
        "constraint_task": (constraints, _unknown(constraints, events, list(TASK_KEY))),
        "attribute_machine": (attributes, _unknown(attributes, tables["machine_events"], ["machine_ID"])),
    }


def violating_rows(rules: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``rule`` and ``row``, the whole row as JSON, of every violation."""
    parts = [broken.select(F.lit(rule).alias("rule"), F.to_json(F.struct(*broken.columns)).alias("row")) for rule, (_, broken) in rules.items()]
    return reduce(DataFrame.unionByName, parts)


def reference_report(rules: dict[str, tuple[DataFrame, DataFrame]], violations: DataFrame) -> DataFrame:
    """Rows checked and violations per rule, also for rules that nothing breaks."""
    checked = [rows.agg(F.lit(rule).alias("rule"), F.count(F.lit(1)).alias("checked")) for rule, (rows, _) in rules.items()]
    found = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    report = reduce(DataFrame.unionByName, checked).join(found, "rule", "left")
    return report.select("rule", "checked", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
