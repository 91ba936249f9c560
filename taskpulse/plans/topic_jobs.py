"""Jobs over the task-event topic table (``event_messages``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import events as ev
from taskpulse.operators.lateness import late_event_census
from taskpulse.operators.lateness import window_watermark_tradeoff as tradeoff
from taskpulse.operators.metrics import DEFAULT_KEYS, drop_unkeyed, failure_metrics
from taskpulse.plans.upkeep import repair_live_metrics
from taskpulse.session import scratch_path
from taskpulse.sources.metrics_store import read_metric_store, write_metric_batch
from taskpulse.sources.tables import read_table

TOPIC = "event_messages"


def topic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TOPIC)


def typed_events(spark: SparkSession, base: str, fields: Sequence[str] | None = None) -> DataFrame:
    return ev.parse_events(topic(spark, base), fields=fields)


def metrics_by(spark: SparkSession, base: str, *keys: str, **how) -> DataFrame:
    """Failure metrics per window and ``keys``, from just the fields that they take."""
    events = ev.parse_events(topic(spark, base), keep=[], fields=["event_type", *keys])
    return failure_metrics(events, keys=keys, **how)


def parse_task_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed task events of every topic record, written to a table and read back."""
    path = scratch_path(spark, "typed_task_events")
    typed_events(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_malformed_events(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that break the schema, with the first rule each breaks.

    Good records are written on as typed events beside the quarantine table.
    """
    classified = ev.classify_records(topic(spark, base)).persist()
    bad_path = scratch_path(spark, "quarantine")
    good_path = scratch_path(spark, "good_events")
    try:
        ev.quarantine(classified).write.mode("overwrite").parquet(bad_path)
        ev.good_events(classified).write.mode("overwrite").parquet(good_path)
    finally:
        classified.unpersist()
    return spark.read.parquet(bad_path)


def backfill_failure_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Sliding two-minute failure metrics over the whole topic, written to the backfill target.

    The target is written as one batch folder, so a rerun replaces it and
    leaves the store unchanged.
    """
    metrics = metrics_by(spark, base, *DEFAULT_KEYS)
    store = scratch_path(spark, "metrics_store")
    write_metric_batch(metrics, store, "task_events_metrics_backfill", 0)
    return read_metric_store(spark, store).select(*metrics.columns)


def failure_metrics_tumbling(spark: SparkSession, base: str) -> DataFrame:
    return metrics_by(spark, base, *DEFAULT_KEYS, slide=None)


def failure_metrics_by_machine(spark: SparkSession, base: str) -> DataFrame:
    return metrics_by(spark, base, "machine_ID")


def failure_metrics_by_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics_by(spark, base, "job_ID")


def failure_metrics_by_user(spark: SparkSession, base: str) -> DataFrame:
    return metrics_by(spark, base, "user", with_doc_id=False)


def failure_metrics_by_priority(spark: SparkSession, base: str) -> DataFrame:
    return metrics_by(spark, base, "priority", with_doc_id=False)


def dedup_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """The first record of every distinct line, written to a table and read back."""
    path = scratch_path(spark, "dedup_messages")
    ev.dedup_messages(topic(spark, base)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_failure_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Failure metrics counting each distinct line once (its earliest record)."""
    firsts = ev.dedup_messages(topic(spark, base))
    return failure_metrics(ev.parse_events(firsts, keep=[], fields=["event_type", *DEFAULT_KEYS]))


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Events that miss some of their windows under the 30 s watermark, in arrival order."""
    typed = ev.parse_events(topic(spark, base), keep=ev.ARRIVAL_ORDER, fields=DEFAULT_KEYS)
    kept = drop_unkeyed(typed, ["time_ts", "machine_ID", "job_ID"])
    return late_event_census(kept)


def window_watermark_tradeoff(spark: SparkSession, base: str) -> DataFrame:
    """How many records each window size stores, and how much it loses at each watermark delay."""
    typed = ev.parse_events(topic(spark, base), keep=ev.ARRIVAL_ORDER, fields=DEFAULT_KEYS)
    return tradeoff(drop_unkeyed(typed, ["time_ts", *DEFAULT_KEYS]))


def repair_late_windows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Recompute every record that lost late events, and upsert it into the live target of ``store``.

    Without a ``store`` the records go to a fresh one.  Records that lost nothing stay untouched.
    """
    return repair_live_metrics(topic(spark, base), store or scratch_path(spark, "metrics_store"))


def approx_distinct_tasks_per_window(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Events and an HyperLogLog estimate of distinct tasks per tumbling two-minute window."""
    from taskpulse.functions.columns import time_label

    rows = drop_unkeyed(typed_events(spark, base, ["job_ID", "task_index"]), ["time_ts", "job_ID", "task_index"])
    per = rows.groupBy(F.window("time_ts", "2 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(F.xxhash64("job_ID", "task_index"), rsd).alias("tasks"),
    )
    return per.select(time_label(F.col("w.start")).alias("window_start"), "events", "tasks")


def heavy_failing_jobs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` jobs with most FAIL, EVICT and KILL events.

    Counts are exact: a per-job count combines map-side, so even a job with a
    third of all rows shuffles one partial count per map task.
    """
    rows = typed_events(spark, base, ["job_ID", "event_type"]).where(F.col("job_ID").isNotNull() & F.col("event_type").isin(2, 3, 5))
    per = rows.groupBy("job_ID").agg(F.count(F.lit(1)).alias("failures"))
    return per.orderBy(F.desc("failures"), F.asc("job_ID")).limit(k)
