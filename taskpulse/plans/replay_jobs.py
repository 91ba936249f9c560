"""The whole monitoring path in one job: trace, event log, topic, streaming metrics, store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskpulse.functions.columns import fail_rate
from taskpulse.operators.timing import replay_lines, retime_events
from taskpulse.schemas import LIVE_TARGET, column_names
from taskpulse.session import scratch_path
from taskpulse.sources.logs import append_log, read_log_stream
from taskpulse.sources.metrics_store import current_numbers, read_metric_store
from taskpulse.sources.tables import read_table
from taskpulse.sources.topic import read_topic_table_stream, table_sink
from taskpulse.streaming.jobs import start_failure_metrics, start_publishing

COUNTS = ("total_events", "fail_count", "evict_count", "kill_count", "total_fail_count")
# A run of the log is one micro-batch, whose windows are all in the stream's state at once.
STEP_ROWS = 8_000_000


def _finish(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself; its failure is raised here."""
    query.awaitTermination()


def replay_trace_to_metrics(
    spark: SparkSession, base: str, checkpoint: str | None = None, rate: float = 1.0, steps: int = 3
) -> DataFrame:
    """Replay the task trace through log, topic and streaming metrics, and sum the store per machine and job.

    The log grows in ``steps`` runs of trace order, or in more where these would be
    longer than ``STEP_ROWS``.  After each, the publisher and
    the metrics job resume on their checkpoints (under ``checkpoint``) and take
    all that is new as one micro-batch, so no event is late.
    """
    log, lines_at, topic, store = (scratch_path(spark, n) for n in ("event_log", "lines", "topic", "metrics_store"))
    checkpoint = checkpoint or scratch_path(spark, "checkpoint")
    events = read_table(spark, base, "task_events").select(*column_names("task_events"))
    replay_lines(retime_events(events, 0, rate)).write.parquet(lines_at)
    lines = spark.read.parquet(lines_at)
    count = lines.count()
    steps = max(steps, -(-count // STEP_ROWS))
    now = {"availableNow": True}
    for step in range(steps):
        run = lines.where((F.col("seq") >= count * step // steps) & (F.col("seq") < count * (step + 1) // steps))
        append_log(run, log)
        _finish(start_publishing(read_log_stream(spark, log), table_sink(topic), f"{checkpoint}/publish", trigger=now))
        records = read_topic_table_stream(spark, topic)
        _finish(start_failure_metrics(records, store, f"{checkpoint}/metrics", trigger=now))
    records = current_numbers(read_metric_store(spark, store), LIVE_TARGET, ["machine_ID", "job_ID", *COUNTS])
    sums = records.groupBy("machine_ID", "job_ID").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return sums.withColumn("fail_rate", fail_rate(F.col("total_fail_count"), F.col("total_events")))
