"""Streaming jobs: lasting message totals, and window state that survives restarts in either kind of state store."""

import pytest
from pyspark.sql import functions as F

from taskpulse.schemas import LIVE_TARGET
from taskpulse.session import scratch_path
from taskpulse.sources.metrics_store import current_records, read_metric_store
from taskpulse.sources.tables import read_table
from taskpulse.sources.topic import read_topic_table_stream, table_sink
from taskpulse.sources.logs import read_log_stream
from taskpulse.streaming import jobs

NOW = {"availableNow": True}


def test_message_total_outlasts_progress_reports_restarts_and_retries(spark):
    checkpoint, sent = scratch_path(spark, "checkpoint"), []
    for run in range(2):  # A restart makes a new sink on the same checkpoint.
        sink = jobs.counted_sink(lambda batch, k: sent.append(k) or k % 5, checkpoint)
        for k in range(75 * run, 75 * run + 75):
            sink(spark.range(0), k)
    assert len(sent) == 150 and jobs.published_messages(spark, checkpoint) == sum(k % 5 for k in range(150))
    jobs.counted_sink(lambda batch, k: None, checkpoint)(spark.range(7), 149)  # a retry that counts for itself
    assert jobs.published_messages(spark, checkpoint) == sum(k % 5 for k in range(149)) + 7


def test_published_messages_are_counted_over_two_starts(spark):
    log, topic, checkpoint = (scratch_path(spark, n) for n in ("log", "topic", "checkpoint"))
    for lines in (["a", " b ", ""], ["c"]):
        spark.createDataFrame([(x,) for x in lines], "value string").write.mode("append").text(log)
        jobs.start_publishing(read_log_stream(spark, log), table_sink(topic), checkpoint, trigger=NOW).awaitTermination()
    assert jobs.published_messages(spark, checkpoint) == 4
    assert sorted(bytes(r.value) for r in spark.read.parquet(topic).collect()) == [b"", b"a", b"b", b"c"]


@pytest.fixture
def settings(spark):
    before = {name: spark.conf.get(name, None) for name in jobs.DISK_STATE}
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_state_on_disk_gives_the_same_store_after_a_restart(spark, small_dir, settings):
    topic = read_table(spark, small_dir, "event_messages")
    middle = topic.agg(F.percentile_approx(F.unix_micros("msg_ts"), 0.5)).first()[0]
    found = []
    for on_disk in (False, True):
        if on_disk:
            jobs.keep_state_on_disk(spark)
        source, store, checkpoint = (scratch_path(spark, n) for n in ("topic", "store", "checkpoint"))
        for half in (F.unix_micros("msg_ts") <= middle, F.unix_micros("msg_ts") > middle):
            topic.where(half).coalesce(1).write.mode("append").parquet(source)
            jobs.start_failure_metrics(read_topic_table_stream(spark, source), store, checkpoint, trigger=NOW).awaitTermination()
        found.append(sorted(map(tuple, current_records(read_metric_store(spark, store), LIVE_TARGET).collect())))
        assert bool(spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.changelog")
                    .load(f"{checkpoint}/state").drop("content").count()) == on_disk
    assert found[0] and found[0] == found[1]
