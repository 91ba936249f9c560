"""Every job with reference SQL returns the same rows as that SQL over the same tables."""

import pytest

from taskpulse.oracle import ORACLE_SQL
from taskpulse.plans import replay_jobs, store_jobs, topic_jobs, trace_jobs
from tests.compare import assert_same, duck

JOBS = {
    **{n: getattr(topic_jobs, n) for n in [
        "parse_task_events", "quarantine_malformed_events", "backfill_failure_metrics",
        "failure_metrics_tumbling", "failure_metrics_by_machine", "failure_metrics_by_job",
        "failure_metrics_by_user", "failure_metrics_by_priority", "dedup_topic_messages",
        "dedup_failure_metrics", "heavy_failing_jobs", "repair_late_windows",
        "window_watermark_tradeoff"]},
    "late_event_census": topic_jobs.late_events,
    "replay_trace_to_metrics": replay_jobs.replay_trace_to_metrics,
    "compact_metric_store": store_jobs.compact_older_versions,
    **{n: getattr(store_jobs, n) for n in [
        "upsert_metric_versions", "roll_up_metric_store", "read_current_metrics", "count_metrics", "machine_summary",
        "top_machines", "recent_failures", "worst_windows", "browse_metrics", "fail_rate_series",
        "failure_count_series", "fail_rate_by_machine_job", "job_summary", "reconcile_metric_targets",
        "validate_metric_docs", "metric_version_history", "failure_anomaly_windows"]},
    **{n: getattr(trace_jobs, n) for n in [
        "read_trace_parts", "validate_trace_tables", "trace_event_gaps", "trace_failure_metrics",
        "task_final_state", "task_scheduling_delay", "scheduling_delay_summary", "task_attempt_runtimes",
        "job_outcome_summary", "user_failure_summary", "eviction_by_priority", "logical_job_history",
        "machine_failure_ranking", "machine_excess_failures", "failure_burst_sessions", "concurrent_running_tasks",
        "machine_usage_series", "machine_utilization", "memory_over_request", "job_resource_usage",
        "usage_by_outcome", "machine_cpi_profile", "machine_state_current", "machine_attributes_current",
        "machine_downtime", "failures_by_platform", "schedule_capacity_as_of", "evictions_by_attribute",
        "machine_churn_series", "job_event_series", "cluster_load_series", "job_lost_work", "cross_check_trace_tables",
        "constraint_eligible_machines"]},
}

# Float columns of 32 bits compare to fewer places.
FLOAT_DIGITS = {"parse_task_events": 5, "machine_usage_series": 5, "machine_state_current": 5,
                "schedule_capacity_as_of": 5, "job_resource_usage": 4, "usage_by_outcome": 5}


# Jobs whose text columns come from topic lines that may not be valid UTF-8.
LOOSE_TEXT = {"parse_task_events", "failure_metrics_by_user"}


def test_every_oracle_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, con, name):
    df = JOBS[name](spark, data_dir)
    assert_same(df, con, ORACLE_SQL[name], float_digits=FLOAT_DIGITS.get(name), loose_text=name in LOOSE_TEXT)
