"""Physical plans: one shuffle for the flagship, pruned scans, no Python in the hot path."""

import re

import pytest

from taskpulse.operators import lateness
from taskpulse.operators.events import parse_events
from taskpulse.operators.metrics import failure_metrics
from taskpulse.operators.timing import retime_events
from taskpulse.plans import store_jobs, topic_jobs, trace_jobs
from taskpulse.schemas import STORED_METRIC_COLUMNS
from taskpulse.sources import metrics_store
from taskpulse.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_expands_counts_and_not_events(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        topic = read_table(spark, data_dir, "event_messages").repartition(16)
        text = plan(failure_metrics(parse_events(topic)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Read from the scan up: panes are counted before and after their exchange, then repeated for their windows.
    steps = re.findall(r"Expand|HashAggregate|Exchange hashpartitioning", text)[::-1]
    counted = ["HashAggregate", "Exchange hashpartitioning", "HashAggregate"]
    assert steps == [*counted, "Expand", *counted]
    assert "Python" not in text and "BatchEvalPython" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("job, fields", [
    (topic_jobs.backfill_failure_metrics, None),
    (topic_jobs.failure_metrics_tumbling, {0, 2, 4, 5}),
    (topic_jobs.failure_metrics_by_machine, {0, 4, 5}),
    (topic_jobs.failure_metrics_by_job, {0, 2, 5}),
    (topic_jobs.failure_metrics_by_user, {0, 5, 6}),
    (topic_jobs.failure_metrics_by_priority, {0, 5, 8}),
    (topic_jobs.dedup_failure_metrics, {0, 2, 4, 5}),
    (topic_jobs.approx_distinct_tasks_per_window, {0, 2, 3}),
    (topic_jobs.heavy_failing_jobs, {0, 2, 5}),
])
def test_topic_jobs_parse_only_the_fields_they_need(spark, small_dir, monkeypatch, job, fields):
    if fields is None:  # The written result is read back, so look at what is written.
        frames = []
        monkeypatch.setattr(topic_jobs, "write_metric_batch", lambda df, *_: frames.append(df))
        monkeypatch.setattr(topic_jobs, "read_metric_store", lambda *_: frames[0])
        fields = {0, 2, 4, 5}
    text = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert {int(k) for k in re.findall(r"_fields#\d+\[(\d+)\]", text)} == fields


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(trace_jobs.machine_cpi_profile(spark, data_dir))
    assert "ReadSchema: struct<machine_ID:bigint,cycles_per_instruction:float,memory_accesses_per_instruction:float>" in text


def test_target_filter_reaches_the_scan(spark, data_dir):
    text = plan(store_jobs.machine_summary(spark, data_dir))
    assert "PushedFilters: [IsNotNull(index_name), EqualTo(index_name,task_events_metrics)]" in text


def test_replay_scans_its_order_once(spark, small_dir):
    text = plan(retime_events(trace_jobs.task_events(spark, small_dir), buckets=4))
    # The rows are sorted once per branch, for their own values and for the summary of buckets that is joined to them.
    assert text.count("BroadcastHashJoin") == 1 and len(re.findall(r"Exchange hashpartitioning\(_bucket", text)) <= 3


def arrivals(spark, count):
    """Task events over several hours, made up for these tests, some of them late."""
    return spark.range(count).selectExpr(
        "id AS msg_offset", "0L AS msg_partition", "timestamp_millis(id * 9000) AS msg_ts", "id * 9000 - if(id % 7 = 0, 400000, 0) AS time",
        "timestamp_millis(id * 9000 - if(id % 7 = 0, 400000, 0)) AS time_ts", "3L AS event_type", "id % 5 AS machine_ID", "id % 3 AS job_ID",
    )


def dealt_tasks(df) -> int:
    """The largest number of tasks that a step of the plan deals its rows to by key."""
    return max((int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan(df))), default=0)


def test_window_choice_takes_more_tasks_for_more_events(spark, monkeypatch):
    usual = {tuple(r) for r in lateness.window_watermark_tradeoff(arrivals(spark, 3000)).collect()}
    monkeypatch.setattr(lateness, "TASK_PAIRS", 3600, raising=False)
    found = lateness.window_watermark_tradeoff(arrivals(spark, 3000))
    assert dealt_tasks(found) == 30
    assert {tuple(r) for r in found.collect()} == usual


def test_repairs_take_more_tasks_for_more_events(spark, monkeypatch):
    usual = {tuple(r) for r in lateness.late_window_metrics(arrivals(spark, 3000)).collect()}
    monkeypatch.setattr(lateness, "TASK_PAIRS", 400)
    found = lateness.late_window_metrics(arrivals(spark, 3000))
    assert dealt_tasks(found) == 30
    assert usual and {tuple(r) for r in found.collect()} == usual


def test_current_records_take_more_tasks_for_more_versions(spark, monkeypatch):
    monkeypatch.setattr(metrics_store, "TASK_VERSIONS", 100, raising=False)
    names = {"index_name": "'live'", "doc_id": "string(id div 2)", "batch_id": "id % 2"}
    versions = spark.range(3000).selectExpr(*(f"{names.get(c, 'id')} AS {c}" for c in STORED_METRIC_COLUMNS))
    found = metrics_store.current_metrics(versions, "live")
    assert dealt_tasks(found) == 30
    assert sorted(r.total_events for r in found.collect()) == list(range(1, 3000, 2))
