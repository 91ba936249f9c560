"""Jobs over the six cluster-trace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions.parsing import event_time
from taskpulse.operators import lifecycle as lc
from taskpulse.operators import machines as mc
from taskpulse.operators import usage as us
from taskpulse.operators.bursts import failure_burst_sessions as bursts
from taskpulse.operators.metrics import failure_metrics
from taskpulse.operators.quality import validate_trace_tables as validate
from taskpulse.operators.timing import replay_lines, replay_messages, retime_events, trace_event_gaps as gaps
from taskpulse.operators import constraints, planning, references
from taskpulse.schemas import TRACE_TABLES, TRACE_TIME_AFTER, column_names
from taskpulse.session import scratch_path
from taskpulse.sources.tables import read_table
from taskpulse.sources.trace import select_parts


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def task_events(spark, base):
    return _t(spark, base, "task_events")


def read_trace_parts(spark: SparkSession, base: str, lo: int = 1, hi: int = 3) -> DataFrame:
    """Task-trace rows from part files ``lo`` to ``hi`` (all rows of a one-part table)."""
    return select_parts(task_events(spark, base), lo, hi)


def validate_trace_tables(spark: SparkSession, base: str) -> DataFrame:
    return validate({name: _t(spark, base, name) for name in TRACE_TABLES})


def trace_event_gaps(spark: SparkSession, base: str) -> DataFrame:
    return gaps(task_events(spark, base))


def replay_trace_to_log(spark: SparkSession, base: str, start_ms: int = 0, rate: float = 1.0) -> DataFrame:
    """Re-timed trace lines, appended to a headerless log folder and returned with their order."""
    events = task_events(spark, base).select(*column_names("task_events"))
    lines = replay_lines(retime_events(events, start_ms, rate))
    from taskpulse.sources.logs import append_log

    path = scratch_path(spark, "replay_lines")
    lines.write.parquet(path)
    written = spark.read.parquet(path)
    append_log(written, scratch_path(spark, "event_log"))
    return written


def replay_trace_to_topic(spark: SparkSession, base: str, start_ms: int = 0, rate: float = 1.0) -> DataFrame:
    """Re-timed trace rows as unkeyed topic messages, published to a topic table."""
    from taskpulse.sources.topic import publish_to_table

    events = task_events(spark, base).select(*column_names("task_events"))
    messages = replay_messages(replay_lines(retime_events(events, start_ms, rate)))
    path = scratch_path(spark, "topic")
    publish_to_table(messages, path, keep=("seq", "time_ms"))
    return spark.read.parquet(path).select("seq", "time_ms", "value")


def trace_failure_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Sliding failure metrics straight from the raw trace (microsecond times)."""
    rows = task_events(spark, base).where(lc.in_span("time"))
    return failure_metrics(rows.withColumn("time_ts", event_time("time", "us")))


def task_final_state(spark, base):
    return lc.task_final_state(task_events(spark, base))


def task_scheduling_delay(spark, base):
    return lc.task_scheduling_delay(task_events(spark, base))


def scheduling_delay_summary(spark, base):
    return lc.scheduling_delay_summary(lc.task_scheduling_delay(task_events(spark, base)))


def task_attempt_runtimes(spark, base):
    return lc.task_attempt_runtimes(task_events(spark, base))


def job_outcome_summary(spark, base):
    return lc.job_outcome_summary(_t(spark, base, "job_events"), task_events(spark, base))


def user_failure_summary(spark, base):
    return lc.user_failure_summary(task_events(spark, base))


def machine_excess_failures(spark, base):
    return lc.machine_excess_failures(task_events(spark, base))


def eviction_by_priority(spark, base):
    return lc.eviction_by_priority(task_events(spark, base))


def logical_job_history(spark, base):
    return lc.logical_job_history(_t(spark, base, "job_events"))


def machine_failure_ranking(spark, base, limit: int = 20):
    return lc.machine_failure_ranking(task_events(spark, base), limit)


def failure_burst_sessions(spark, base):
    return bursts(task_events(spark, base))


def concurrent_running_tasks(spark, base):
    return us.concurrent_running_tasks(task_events(spark, base))


def machine_usage_series(spark, base):
    return us.machine_usage_series(_t(spark, base, "task_usage"))


def machine_utilization(spark, base):
    series = us.machine_usage_series(_t(spark, base, "task_usage"))
    return us.machine_utilization(series, _t(spark, base, "machine_events"))


def memory_over_request(spark, base):
    return us.memory_over_request(_t(spark, base, "task_usage"), task_events(spark, base))


def job_resource_usage(spark, base):
    return us.job_resource_usage(_t(spark, base, "task_usage"))


def usage_by_outcome(spark, base):
    return us.usage_by_outcome(_t(spark, base, "task_usage"), task_events(spark, base))


def machine_cpi_profile(spark, base):
    return us.machine_cpi_profile(_t(spark, base, "task_usage"))


def approx_cpu_quantiles(spark, base):
    return us.cpu_rate_quantiles(_t(spark, base, "task_usage"))


def machine_state_current(spark, base):
    return mc.machine_state_current(_t(spark, base, "machine_events"))


def machine_attributes_current(spark: SparkSession, base: str, as_of: int = TRACE_TIME_AFTER) -> DataFrame:
    """The merged attribute set of every machine, written to a keyed table and read back."""
    merged = mc.machine_attributes_current(_t(spark, base, "machine_attributes"), as_of)
    path = scratch_path(spark, "machine_attributes_current")
    merged.repartition("machine_ID").sortWithinPartitions("machine_ID", "attribute_name").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def machine_downtime(spark, base):
    return mc.machine_downtime(_t(spark, base, "machine_events"))


def failures_by_platform(spark, base):
    return mc.failures_by_platform(task_events(spark, base), _t(spark, base, "machine_events"))


def schedule_capacity_as_of(spark, base):
    return mc.schedule_capacity_as_of(task_events(spark, base), _t(spark, base, "machine_events"))


def evictions_by_attribute(spark, base):
    current = mc.machine_attributes_current(_t(spark, base, "machine_attributes"))
    return mc.evictions_by_attribute(task_events(spark, base), current)


def machine_churn_series(spark, base):
    return mc.machine_churn_series(_t(spark, base, "machine_events"))


def job_event_series(spark, base):
    return mc.job_event_series(_t(spark, base, "job_events"))


def cluster_load_series(spark: SparkSession, base: str) -> DataFrame:
    """Capacity, requests and use of the whole cluster per five minutes."""
    return planning.cluster_load_series(_t(spark, base, "machine_events"), task_events(spark, base), _t(spark, base, "task_usage"))


def job_lost_work(spark: SparkSession, base: str) -> DataFrame:
    """CPU time per job, and the part of it lost to failures, evictions and kills."""
    return planning.job_lost_work(_t(spark, base, "task_usage"), task_events(spark, base))


def constraint_eligible_machines(spark: SparkSession, base: str) -> DataFrame:
    """How many machines met all placement constraints of each constrained task."""
    return constraints.constraint_eligible_machines(*(_t(spark, base, n) for n in ("task_constraints", "machine_attributes", "machine_events")))


def cross_check_trace_tables(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each rule between the trace tables; the violating rows are written to a table."""
    rules = references.broken_references({name: _t(spark, base, name) for name in TRACE_TABLES})
    path = scratch_path(spark, "broken_references")
    references.violating_rows(rules).write.partitionBy("rule").parquet(path)
    written = spark.read.schema("row string, rule string").parquet(path)
    return references.reference_report(rules, written)



def task_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Held-out quality of a model predicting failed attempts from what is known at placement."""
    from taskpulse.operators.models import attempt_features, task_failure_model as fit

    path = scratch_path(spark, "attempt_features")
    features = attempt_features(task_events(spark, base), _t(spark, base, "task_usage"), _t(spark, base, "machine_events"))
    features.write.parquet(path)
    return fit(spark.read.parquet(path))


def machine_usage_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Machines grouped into kinds by CPU, memory and CPI use and capacity."""
    from taskpulse.operators.models import machine_profiles, machine_usage_clusters as cluster

    path = scratch_path(spark, "machine_profiles")
    machine_profiles(_t(spark, base, "task_usage"), _t(spark, base, "machine_events")).write.parquet(path)
    return cluster(spark.read.parquet(path), k)
