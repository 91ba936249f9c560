"""Streaming jobs over task-event records.

Every job takes a streaming frame of topic records (Kafka through
``read_topic``, or a topic table or log folder), a caller-given checkpoint
path and a trigger.  Writes go through ``foreachBatch`` into one folder per
micro-batch, so a batch replayed after a failure overwrites its own output
and a restart on the same checkpoint resumes after the last committed
batch with its window state restored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskpulse.functions.columns import is_failure, time_label
from taskpulse.operators.events import RECORD_KEYS, classify_records, parse_events
from taskpulse.operators.metrics import (
    DEFAULT_KEYS,
    WATERMARK,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    drop_unkeyed,
    event_counts,
    label_metrics,
    window_counts,
)
from taskpulse.operators.ordered import ordered_buckets, with_running
from taskpulse.schemas import LIVE_TARGET, column_names
from taskpulse.sources.files import entries, put_text, read_text
from taskpulse.sources.logs import lines_to_messages
from taskpulse.sources.metrics_store import metric_sink

DEFAULT_TRIGGER = {"processingTime": "1 second"}
ALERT_SCHEMA = "machine_ID long, window_start string, window_end string, failures long"
#: Settings that keep window state in RocksDB on the executors' disks, and write only its changes to the checkpoint.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep more state than fits into memory.

    A checkpoint stays with the kind of state that it began with.
    """
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)


def streaming_failure_metrics(
    records: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    watermark: str = WATERMARK,
    dedup_lines: bool = False,
) -> DataFrame:
    """The metric records of a record stream, for update-mode output.

    Unkeyed rows are dropped before the watermark, so they cannot move it.
    With ``dedup_lines`` a line counts once in each window, however often it is
    sent.  Lines are then compared per window and lateness is judged by window
    end, so a late line that repeats nothing still counts in its open windows.
    """
    keys = list(keys)
    typed = parse_events(records, keep=["value"] if dedup_lines else [], fields=["event_type", *keys])
    kept = drop_unkeyed(typed, ["time_ts", *keys])
    if not dedup_lines:
        return label_metrics(window_counts(kept.withWatermark("time_ts", watermark), keys, size, slide), keys)
    # The last window of an event ends up to one window size after it.
    placed = kept.select("value", "event_type", *keys, F.window("time_ts", size, slide).alias("window"))
    ended = placed.select("value", "event_type", *keys, F.col("window.end").alias("window_end"))
    once = ended.withWatermark("window_end", f"{watermark} {size}").dropDuplicates(["value", "window_end"])
    counts = once.groupBy("window_end", *keys).agg(*event_counts())
    window = F.struct((F.col("window_end") - F.expr(f"INTERVAL {size}")).alias("start"), F.col("window_end").alias("end"))
    return label_metrics(counts.withColumn("window", window), keys)


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_failure_metrics(
    records: DataFrame,
    store: str,
    checkpoint: str,
    index_name: str = LIVE_TARGET,
    trigger: dict | None = None,
    dedup_lines: bool = False,
    name: str | None = None,
    **window_args,
) -> StreamingQuery:
    """Start the metrics job: parse, key filter, watermark, sliding counts, upsert by doc_id."""
    metrics = streaming_failure_metrics(records, dedup_lines=dedup_lines, **window_args)
    writer = metrics.writeStream.outputMode("update").foreachBatch(metric_sink(store, index_name, checkpoint))
    return _start(writer, checkpoint, trigger, name)


def alert_sink(alerts: str):
    """A ``foreachBatch`` function that appends the alerts which no earlier micro-batch has raised."""
    alerts = alerts.rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = batch.persist()
        try:
            oldest = found.agg(F.min("window_start")).first()[0]
            if oldest is None:
                return
            new = found
            if entries(spark, alerts):
                # A window still open now began no earlier than these, so older alerts need not be read.
                raised = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(alerts)
                raised = raised.where((F.col("batch_id") < batch_id) & (F.col("window_start") >= oldest))
                new = found.join(raised, ["machine_ID", "window_start"], "left_anti")
            new.select(found.columns).write.mode("overwrite").parquet(f"{alerts}/batch_id={int(batch_id)}")
        finally:
            found.unpersist()

    return append


def start_failure_alerts(
    records: DataFrame,
    alerts: str,
    checkpoint: str,
    min_failures: int = 3,
    size: str = WINDOW_SIZE,
    watermark: str = WATERMARK,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start naming machines whose tasks fail ``min_failures`` times within one tumbling window.

    An alert is appended under ``alerts`` by the micro-batch that reaches the number,
    once per machine and window, also over restarts; ``read_alerts`` reads them.
    State holds one count per machine and open window with failures.
    """
    typed = drop_unkeyed(parse_events(records, keep=[], fields=["event_type", *DEFAULT_KEYS]), ["time_ts", *DEFAULT_KEYS])
    failed = typed.withWatermark("time_ts", watermark).where(is_failure())
    counts = failed.groupBy(F.window("time_ts", size).alias("w"), "machine_ID").agg(F.count(F.lit(1)).alias("failures"))
    reached = counts.where(F.col("failures") >= min_failures).select(
        "machine_ID", time_label(F.col("w.start")).alias("window_start"), time_label(F.col("w.end")).alias("window_end"), "failures"
    )
    return _start(reached.writeStream.outputMode("update").foreachBatch(alert_sink(alerts)), checkpoint, trigger, name)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every alert that ``start_failure_alerts`` has raised; none before the first."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts) if entries(spark, alerts) else spark.createDataFrame([], ALERT_SCHEMA)


def landing_sink(landed: str, quarantined: str):
    """A ``foreachBatch`` function writing typed rows and quarantined rows of each batch."""
    typed_columns = [*RECORD_KEYS, *column_names("task_events"), "time_ts"]

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        try:
            classified.select(*typed_columns).write.mode("overwrite").parquet(f"{landed}/batch_id={batch_id}")
            classified.where(F.col("reason").isNotNull()).select(
                *RECORD_KEYS, "line", "field_count", "reason"
            ).write.mode("overwrite").parquet(f"{quarantined}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return land


def start_landing(
    records: DataFrame,
    landed: str,
    quarantined: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start the landing job: every record typed into ``landed``, malformed ones also into ``quarantined``."""
    writer = records.writeStream.foreachBatch(landing_sink(landed, quarantined))
    return _start(writer, checkpoint, trigger, name)


def start_publishing(
    lines: DataFrame,
    sink,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start publishing log lines as unkeyed messages, counting the messages sent.

    ``sink`` is a ``foreachBatch`` function such as ``kafka_sink`` or ``table_sink``.
    ``published_messages`` gives the running total.
    """
    writer = lines_to_messages(lines).writeStream.foreachBatch(counted_sink(sink, checkpoint))
    return _start(writer, checkpoint, trigger, name)


def _totals_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-messages"


def counted_sink(sink, checkpoint: str):
    """``sink`` with a running total of its messages, kept beside the checkpoint so that restarts go on from it.

    A retried micro-batch replaces its own total.  A sink that returns the number of
    messages it sent spares the job another count.
    """
    folder = _totals_folder(checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sent = sink(batch, batch_id)
        earlier = published_messages(spark, checkpoint, before=batch_id)
        total = earlier + (batch.count() if sent is None else sent)
        put_text(spark, f"{folder}/{int(batch_id):012d}", str(total), replace=True)

    return publish


def published_messages(spark: SparkSession, checkpoint: str, before: int | None = None) -> int:
    """Messages that the publishing job on this checkpoint has sent in all its runs, or in the micro-batches before one."""
    folder = _totals_folder(checkpoint)
    done = [n for n in entries(spark, folder) if n.isdigit() and (before is None or int(n) < before)]
    return int(read_text(spark, f"{folder}/{max(done)}")) if done else 0


def start_ingest_count(
    records: DataFrame,
    counts: str,
    checkpoint: str,
    period: str = "5 seconds",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start counting the messages of a topic per period of arrival, however late they come.

    Each micro-batch writes the new counts of the periods it touched under
    ``counts``; ``ingest_totals`` reads them at any time.  State holds one count per
    period.
    """
    per = records.groupBy(F.window("msg_ts", period).alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    changed = per.select(F.col("w.start").alias("period_start"), "messages")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts.rstrip('/')}/batch_id={int(batch_id)}")

    return _start(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger, name)


def ingest_totals(spark: SparkSession, counts: str) -> DataFrame:
    """``(period_start, messages, total_messages)`` from the counts that ``start_ingest_count`` wrote."""
    latest = spark.read.parquet(counts).groupBy("period_start").agg(F.max("messages").alias("messages"))
    periods = ordered_buckets(latest, ["period_start"])
    totals = with_running(periods, ["period_start"], F.col("messages"), "total_messages")
    return totals.select("period_start", "messages", "total_messages")


def batch_progress(query: StreamingQuery) -> list[dict]:
    """What a query reports of its latest micro-batches, oldest first.

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates`` reports
    (100 by default).
    """
    return [
        {
            "batch_id": int(p.batchId),
            "input_rows": int(p.numInputRows),
            "rows_dropped_by_watermark": sum(int(s.numRowsDroppedByWatermark) for s in p.stateOperators),
            "watermark": (p.eventTime or {}).get("watermark"),
        }
        for p in query.recentProgress
    ]
