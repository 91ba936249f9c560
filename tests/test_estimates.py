"""Estimated results lie within their error of the exact ones."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from taskpulse.functions.columns import time_label
from taskpulse.plans import store_jobs, topic_jobs, trace_jobs


def exact_tasks(spark, data_dir):
    events = topic_jobs.typed_events(spark, data_dir).dropna(subset=["time_ts", "job_ID", "task_index"])
    per = events.groupBy(F.window("time_ts", "2 minutes").start.alias("start"))
    counted = per.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("job_ID", "task_index").alias("tasks"))
    return {r.label: (r.events, r.tasks) for r in counted.withColumn("label", time_label(F.col("start"))).collect()}


def test_distinct_tasks_per_window(spark, data_dir):
    exact = exact_tasks(spark, data_dir)
    found = {r.window_start: r for r in topic_jobs.approx_distinct_tasks_per_window(spark, data_dir).collect()}
    assert set(found) == set(exact)
    for start, (events, tasks) in exact.items():
        assert found[start].events == events and abs(found[start].tasks - tasks) <= max(1, 0.1 * tasks)


def assert_ranks(rows, key, count, values, shares):
    """Each quantile is one of its group's values, with a rank within one percent of the group."""
    groups = defaultdict(list)
    for name, value in values.collect():
        groups[name].append(value)
    assert {r[key] for r in rows} == set(groups)
    for r in rows:
        own = sorted(groups[r[key]])
        n = len(own)
        assert r[count] == n
        for column, share in shares.items():
            low, high = bisect_left(own, r[column]) + 1, bisect_right(own, r[column])
            assert low <= high, "not a value of the group"
            # A whole rank lies within half a rank of any share, so small groups get that much.
            slack = max(0.01 * n, 1)
            assert low <= share * n + slack and high >= share * n - slack


def test_fail_rate_quantiles(spark, data_dir):
    rows = store_jobs.approx_fail_rate_quantiles(spark, data_dir).collect()
    values = store_jobs.live(spark, data_dir).select("machine_ID", "fail_rate")
    assert_ranks(rows, "machine_ID", "doc_count", values, {"p50": 0.5, "p90": 0.9})


def test_cpu_rate_quantiles(spark, data_dir):
    rows = trace_jobs.approx_cpu_quantiles(spark, data_dir).collect()
    values = spark.read.parquet(f"{data_dir}/task_usage.parquet").select("job_ID", "CPU_rate").dropna()
    assert_ranks(rows, "job_ID", "rows", values, {"p50": 0.5, "p95": 0.95})
