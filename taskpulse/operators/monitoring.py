"""Monitoring questions over current metric records.

Inputs are the rows of ``current_metrics`` (or ``current_records``).  All
summaries are exact group-bys with map-side partial aggregation; top-k
reports break ties by key so that their pages are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.columns import fail_rate
from taskpulse.sources.metrics_store import RECORD_COLUMNS

RECORD_OUTPUT = ["doc_id", *RECORD_COLUMNS]


def start_time(label: str = "window_start"):
    """A window label read back as a UTC timestamp."""
    return F.try_to_timestamp(F.col(label), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))


def count_metrics(current: DataFrame) -> DataFrame:
    """Number of distinct records; one row, 0 for an empty target."""
    return current.agg(F.count_distinct("doc_id").alias("doc_count"))


def machine_summary(current: DataFrame) -> DataFrame:
    """Per machine: records, unweighted mean failure rate, summed failure total.

    Windows overlap, so one failure adds to ``total_fails`` up to four times.
    """
    return current.groupBy("machine_ID").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.avg("fail_rate").alias("avg_fail_rate"),
        F.sum("total_fail_count").alias("total_fails"),
    )


def top_machines(current: DataFrame, limit: int = 10) -> DataFrame:
    """The machines with most records (not most failures), ties by machine_ID."""
    summary = machine_summary(current)
    top = summary.orderBy(F.desc("doc_count"), F.asc("machine_ID")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("doc_count"), F.asc("machine_ID")))
    return top.select(
        rank.cast("int").alias("rank"), "machine_ID", "doc_count", "avg_fail_rate", "total_fails"
    )


def lookback_start(as_of: str, lookback: str) -> Column:
    """The time ``lookback``, such as ``1 hour``, before ``as_of``."""
    return F.to_timestamp(F.lit(as_of), "yyyy-MM-dd'T'HH:mm:ss[.SSS]X") - F.expr(f"INTERVAL {lookback}")


def recent_failures(current: DataFrame, as_of: str, lookback: str = "1 hour") -> DataFrame:
    """Records whose window started at or after ``as_of - lookback`` and that saw a failure."""
    since = lookback_start(as_of, lookback)
    return current.where((start_time() >= since) & (F.col("fail_rate") > 0)).select(*RECORD_OUTPUT)


def worst_windows(current: DataFrame, as_of: str, lookback: str = "1 hour", limit: int = 10) -> DataFrame:
    """The recent failing records with the highest failure rate, ties by doc_id."""
    recent = recent_failures(current, as_of, lookback)
    return recent.orderBy(F.desc("fail_rate"), F.asc("doc_id")).limit(limit)


def browse_metrics(current: DataFrame, limit: int = 10) -> DataFrame:
    """A first page of records in doc_id order."""
    return current.select(*RECORD_OUTPUT).orderBy("doc_id").limit(limit)


def fail_rate_series(current: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Mean failure rate and record count per time bucket of window start."""
    bucket = F.window(start_time(), interval)
    return current.groupBy(bucket.alias("b")).agg(
        F.avg("fail_rate").alias("avg_fail_rate"), F.count(F.lit(1)).alias("doc_count")
    ).select(F.col("b.start").alias("bucket_start"), "avg_fail_rate", "doc_count")


def failure_count_series(current: DataFrame) -> DataFrame:
    """Summed FAIL, EVICT, KILL and failure totals per window start."""
    return current.groupBy("window_start").agg(
        F.sum("fail_count").alias("fail_count"),
        F.sum("evict_count").alias("evict_count"),
        F.sum("kill_count").alias("kill_count"),
        F.sum("total_fail_count").alias("total_fail_count"),
        F.count(F.lit(1)).alias("doc_count"),
    )


def hourly_totals(current: DataFrame, size_s: int = 120) -> DataFrame:
    """Counts per machine, job and UTC hour of window start, each event once.

    Windows overlap, so only those that start at a multiple of their size are summed.
    """
    start = start_time()
    apart = current.where(F.unix_micros(start) % (size_s * 1_000_000) == 0)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(start) / 3600) * 3600)
    counts = ("total_events", "fail_count", "evict_count", "kill_count", "total_fail_count")
    sums = apart.groupBy("machine_ID", "job_ID", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("windows"), *(F.sum(c).alias(c) for c in counts)
    )
    return sums.withColumn("fail_rate", fail_rate(F.col("total_fail_count"), F.col("total_events")))


def fail_rate_by(current: DataFrame, keys=("machine_ID", "job_ID")) -> DataFrame:
    """Mean failure rate and record count per group of keys."""
    return current.groupBy(*keys).agg(
        F.avg("fail_rate").alias("avg_fail_rate"), F.count(F.lit(1)).alias("doc_count")
    )


def job_summary(current: DataFrame) -> DataFrame:
    """Per job: records, mean failure rate, failure total and distinct machines."""
    return current.groupBy("job_ID").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.avg("fail_rate").alias("avg_fail_rate"),
        F.sum("total_fail_count").alias("total_fails"),
        F.count_distinct("machine_ID").alias("machines"),
    )


def reconcile_targets(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Record-by-record comparison of two targets' current records (a full outer join on doc_id)."""
    cols = ["total_events", "fail_count", "evict_count", "kill_count", "total_fail_count"]
    lv = live.select("doc_id", *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("_l"))
    bf = backfill.select("doc_id", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    both = lv.join(bf, "doc_id", "full_outer")
    same = None
    for c in cols[:4]:
        test = F.col(f"l_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = test if same is None else same & test
    status = (
        F.when(F.col("_b").isNull(), F.lit("live_only"))
        .when(F.col("_l").isNull(), F.lit("backfill_only"))
        .when(same, F.lit("equal"))
        .otherwise(F.lit("differ"))
    )
    return both.select(
        "doc_id",
        status.alias("status"),
        F.col("l_total_events").alias("live_total_events"),
        F.col("b_total_events").alias("backfill_total_events"),
        F.col("l_total_fail_count").alias("live_total_fail_count"),
        F.col("b_total_fail_count").alias("backfill_total_fail_count"),
    )


def fail_rate_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine: exact record count, approximate median and 90th percentile of fail_rate.

    ``percentile_approx`` keeps a bounded sketch per group, so a machine with
    a third of all records still aggregates in bounded memory; its rank error
    is at most ``1 / accuracy`` of the group size and it returns input values.
    """
    return current.groupBy("machine_ID").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.percentile_approx("fail_rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("fail_rate", 0.9, accuracy).alias("p90"),
    )


def anomaly_windows(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Records whose fail_rate exceeds their machine's mean by more than ``threshold`` sd.

    Machine statistics are one aggregation joined back on machine_ID.
    """
    stats = current.groupBy("machine_ID").agg(
        F.avg("fail_rate").alias("machine_mean"), F.stddev_pop("fail_rate").alias("machine_sd")
    )
    joined = current.join(stats, "machine_ID")
    hit = joined.where(
        (F.col("machine_sd") > 0)
        & (F.col("fail_rate") > F.col("machine_mean") + F.lit(threshold) * F.col("machine_sd"))
    )
    return hit.select(
        "doc_id",
        "machine_ID",
        "job_ID",
        "window_start",
        "fail_rate",
        "machine_mean",
        "machine_sd",
        ((F.col("fail_rate") - F.col("machine_mean")) / F.col("machine_sd")).alias("z"),
    )
