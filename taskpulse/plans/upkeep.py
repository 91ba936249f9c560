"""Upkeep of a metrics store in use: repair of late windows, and retention of old records as hourly totals.

These jobs run beside the streaming job that fills the store.  Compaction is
``compact_metric_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators.events import ARRIVAL_ORDER, parse_events
from taskpulse.operators.lateness import late_window_metrics
from taskpulse.operators.metrics import DEFAULT_KEYS, drop_unkeyed
from taskpulse.operators.monitoring import hourly_totals
from taskpulse.schemas import LIVE_TARGET
from taskpulse.session import scratch_path
from taskpulse.sources.files import exists
from taskpulse.sources.metrics_store import (
    current_records,
    read_manifest,
    read_metric_store,
    remove_metrics_before,
    upsert_corrections,
)

TOTALS = (
    "machine_ID long, job_ID long, hour_start timestamp, windows long, total_events long, fail_count long, "
    "evict_count long, kill_count long, total_fail_count long, fail_rate double, run long"
)


def repair_live_metrics(records: DataFrame, store: str, target: str = LIVE_TARGET) -> DataFrame:
    """Recompute from topic records every metric record that lost late events, and put it above the stored ones.

    Returns the corrected records with their ``late_events``.  A repair may run while
    the stream goes on: it judges lateness by the records it is given, and windows
    that are late by then are closed for the stream too.
    """
    spark = records.sparkSession
    path = scratch_path(spark, "repaired")
    typed = parse_events(records, keep=ARRIVAL_ORDER, fields=["event_type", *DEFAULT_KEYS])
    late_window_metrics(drop_unkeyed(typed, ["time_ts", *DEFAULT_KEYS])).write.parquet(path)
    repaired = spark.read.parquet(path)
    upsert_corrections(repaired, store, target)
    return repaired


def roll_up_old_metrics(spark: SparkSession, store: str, totals: str, before: str, target: str = LIVE_TARGET) -> None:
    """Replace the records of windows that started before ``before``, a whole UTC hour, by hourly totals.

    Totals are written under ``totals`` first and the records removed from the store
    after, so a run that was cut off can be repeated.
    """
    while True:
        seen = read_manifest(spark, store)
        old = read_metric_store(spark, store, target, manifest=seen).where(F.col("window_start") < before)
        path = scratch_path(spark, "hourly_totals")
        hourly_totals(current_records(old, target)).write.parquet(path)
        hourly = spark.read.parquet(path)
        if not hourly.isEmpty():
            last = _totals(spark, totals).agg(F.max("run")).first()[0] if exists(spark, totals) else None
            run = F.lit(0 if last is None else last + 1).cast("long")
            hourly.withColumn("run", run).write.mode("append").parquet(totals)
        # If the store was compacted meanwhile, the next turn finds the same records in its snapshot.
        if remove_metrics_before(spark, store, target, before, seen):
            return


def _totals(spark: SparkSession, totals: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(totals)


def read_hourly_totals(spark: SparkSession, totals: str) -> DataFrame:
    """One row per machine, job and hour: what the first run wrote that covered the hour."""
    rows = _totals(spark, totals)
    keys = ["machine_ID", "job_ID", "hour_start"]
    values = [c for c in rows.columns if c not in (*keys, "run")]
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*values), "run").alias("first"))
    return first.select(*keys, "first.*")
