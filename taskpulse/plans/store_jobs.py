"""Jobs over stored metric versions (``metric_docs``): current records and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions.columns import time_label
from taskpulse.operators import monitoring as mon
from taskpulse.operators import quality
from taskpulse.plans.upkeep import read_hourly_totals, roll_up_old_metrics
from taskpulse.schemas import ALL_TARGETS, BACKFILL_TARGET, LIVE_TARGET
from taskpulse.session import scratch_path
from taskpulse.sources.metrics_store import (
    compact_metric_store,
    current_metrics,
    current_records,
    read_metric_store,
    write_metric_versions,
)
from taskpulse.sources.search_index import bulk_bodies, bulk_documents
from taskpulse.sources.tables import read_table

# Stand-in for "now" in repeatable recency reports.
DEFAULT_AS_OF = "2026-05-04T03:00:00Z"
# Older live records are kept as hourly totals only.
DEFAULT_RETENTION = "2026-05-04T02:00:00.000Z"
# Last batch of the routine snapshot; newer batches may still be rewritten often.
SNAPSHOT_THROUGH = 5_400


def versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_docs")


def live(spark: SparkSession, base: str) -> DataFrame:
    return current_records(versions(spark, base), LIVE_TARGET)


def stored_versions(spark: SparkSession, base: str, steps: int = 4) -> str:
    """A store filled with all versions in batch order, in ``steps`` commits of about the same size; returns its folder."""
    store = scratch_path(spark, "metrics_store")
    rows = versions(spark, base)
    cuts = rows.agg(F.percentile_approx("batch_id", [k / steps for k in range(1, steps)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        after = F.lit(True) if low is None else F.col("batch_id") > low
        until = F.lit(True) if high is None else F.col("batch_id") <= high
        write_metric_versions(rows.where(after & until), store)
    return store


def upsert_metric_versions(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stored version as keyed upserts, leaving one record per ``doc_id`` in each target."""
    return compacted_metrics(spark, base)


def compacted_metrics(spark: SparkSession, base: str, through: int | None = None) -> DataFrame:
    """Everything in a store of all versions after those up to batch ``through`` are merged."""
    store = stored_versions(spark, base)
    compact_metric_store(spark, store, through)
    return read_metric_store(spark, store)


def compact_older_versions(spark: SparkSession, base: str, through: int = SNAPSHOT_THROUGH) -> DataFrame:
    """The store after its batches up to ``through`` are merged; later versions stay beside the snapshot."""
    return compacted_metrics(spark, base, through)


def roll_up_metric_store(spark: SparkSession, base: str, before: str = DEFAULT_RETENTION) -> DataFrame:
    """Hourly totals of the live records from before a whole UTC hour, which then leave the store."""
    store, totals = stored_versions(spark, base), scratch_path(spark, "hourly_totals")
    roll_up_old_metrics(spark, store, totals, before)
    return read_hourly_totals(spark, totals)


def bulk_index_requests(spark: SparkSession, base: str) -> DataFrame:
    """Current records of all targets as documents of bulk requests to a search index.

    The request bodies are written beside the result, ready to be posted.
    """
    path = scratch_path(spark, "bulk_documents")
    bulk_documents(read_current_metrics(spark, base)).write.parquet(path)
    documents = spark.read.parquet(path)
    bulk_bodies(documents).write.parquet(scratch_path(spark, "bulk_bodies"))
    return documents


def read_current_metrics(spark: SparkSession, base: str, targets=ALL_TARGETS) -> DataFrame:
    return current_metrics(versions(spark, base), targets)


def count_metrics(spark: SparkSession, base: str, target: str = LIVE_TARGET) -> DataFrame:
    return mon.count_metrics(current_records(versions(spark, base), target))


def machine_summary(spark: SparkSession, base: str) -> DataFrame:
    return mon.machine_summary(live(spark, base))


def top_machines(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    return mon.top_machines(live(spark, base), limit)


def live_since(spark: SparkSession, base: str, as_of: str, lookback: str, store: str | None = None) -> DataFrame:
    """Current live records of the days from ``lookback`` before ``as_of`` on, of a store or of the table of all versions.

    All versions of a record start at the same time, so earlier days need not be read.
    """
    label = time_label(mon.lookback_start(as_of, lookback))
    day = spark.range(1).select(F.substring(label, 1, 10)).first()[0]
    if store is not None:
        return current_records(read_metric_store(spark, store, LIVE_TARGET, since=day), LIVE_TARGET)
    return current_records(versions(spark, base).where(F.col("window_start") >= day), LIVE_TARGET)


def recent_failures(
    spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, lookback: str = "1 hour", store: str | None = None
) -> DataFrame:
    return mon.recent_failures(live_since(spark, base, as_of, lookback, store), as_of, lookback)


def worst_windows(
    spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, lookback: str = "1 hour", limit: int = 10, store: str | None = None
) -> DataFrame:
    return mon.worst_windows(live_since(spark, base, as_of, lookback, store), as_of, lookback, limit)


def browse_metrics(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    return mon.browse_metrics(live(spark, base), limit)


def fail_rate_series(spark: SparkSession, base: str, interval: str = "5 minutes") -> DataFrame:
    return mon.fail_rate_series(current_metrics(versions(spark, base), ALL_TARGETS), interval)


def failure_count_series(spark: SparkSession, base: str) -> DataFrame:
    return mon.failure_count_series(current_metrics(versions(spark, base), ALL_TARGETS))


def fail_rate_by_machine_job(spark: SparkSession, base: str) -> DataFrame:
    return mon.fail_rate_by(current_metrics(versions(spark, base), ALL_TARGETS), ["machine_ID", "job_ID"])


def job_summary(spark: SparkSession, base: str) -> DataFrame:
    return mon.job_summary(live(spark, base))


def reconcile_metric_targets(spark: SparkSession, base: str) -> DataFrame:
    docs = versions(spark, base)
    return mon.reconcile_targets(current_records(docs, LIVE_TARGET), current_records(docs, BACKFILL_TARGET))


def validate_metric_docs(spark: SparkSession, base: str) -> DataFrame:
    return quality.validate_metric_docs(versions(spark, base))


def metric_version_history(spark: SparkSession, base: str) -> DataFrame:
    return quality.metric_version_history(versions(spark, base))


def approx_fail_rate_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return mon.fail_rate_quantiles(live(spark, base))


def failure_anomaly_windows(spark: SparkSession, base: str) -> DataFrame:
    return mon.anomaly_windows(live(spark, base))
