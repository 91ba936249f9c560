"""Reference SQL (DuckDB) of the jobs whose results SQL can state, by job name.

Views are expected under the table names (``event_messages``,
``task_events``, ``metric_docs`` ...).  Jobs with approximate or random
parts (sketch estimates, capped replay delays) have no entry.
"""

from taskpulse.plans import store_sql as s
from taskpulse.plans import topic_sql as q
from taskpulse.plans import trace_sql as t

ORACLE_SQL: dict[str, str] = {
    "parse_task_events": q.PARSE_TASK_EVENTS_SQL,
    "quarantine_malformed_events": q.QUARANTINE_MALFORMED_EVENTS_SQL,
    "backfill_failure_metrics": q.BACKFILL_FAILURE_METRICS_SQL,
    "failure_metrics_tumbling": q.FAILURE_METRICS_TUMBLING_SQL,
    "failure_metrics_by_machine": q.FAILURE_METRICS_BY_MACHINE_SQL,
    "failure_metrics_by_job": q.FAILURE_METRICS_BY_JOB_SQL,
    "failure_metrics_by_user": q.FAILURE_METRICS_BY_USER_SQL,
    "failure_metrics_by_priority": q.FAILURE_METRICS_BY_PRIORITY_SQL,
    "dedup_topic_messages": q.DEDUP_TOPIC_MESSAGES_SQL,
    "dedup_failure_metrics": q.DEDUP_FAILURE_METRICS_SQL,
    "late_event_census": q.LATE_EVENT_CENSUS_SQL,
    "repair_late_windows": q.REPAIR_LATE_WINDOWS_SQL,
    "window_watermark_tradeoff": q.WINDOW_WATERMARK_TRADEOFF_SQL,
    "heavy_failing_jobs": q.HEAVY_FAILING_JOBS_SQL,
    "upsert_metric_versions": s.UPSERT_METRIC_VERSIONS_SQL,
    "compact_metric_store": s.COMPACT_OLDER_VERSIONS_SQL,
    "roll_up_metric_store": s.ROLL_UP_METRIC_STORE_SQL,
    "read_current_metrics": s.READ_CURRENT_METRICS_SQL,
    "count_metrics": s.COUNT_METRICS_SQL,
    "machine_summary": s.MACHINE_SUMMARY_SQL,
    "top_machines": s.TOP_MACHINES_SQL,
    "recent_failures": s.RECENT_FAILURES_SQL,
    "worst_windows": s.WORST_WINDOWS_SQL,
    "browse_metrics": s.BROWSE_METRICS_SQL,
    "fail_rate_series": s.FAIL_RATE_SERIES_SQL,
    "failure_count_series": s.FAILURE_COUNT_SERIES_SQL,
    "fail_rate_by_machine_job": s.FAIL_RATE_BY_MACHINE_JOB_SQL,
    "job_summary": s.JOB_SUMMARY_SQL,
    "reconcile_metric_targets": s.RECONCILE_METRIC_TARGETS_SQL,
    "validate_metric_docs": s.VALIDATE_METRIC_DOCS_SQL,
    "metric_version_history": s.METRIC_VERSION_HISTORY_SQL,
    "failure_anomaly_windows": s.FAILURE_ANOMALY_WINDOWS_SQL,
    "read_trace_parts": t.READ_TRACE_PARTS_SQL,
    "validate_trace_tables": t.VALIDATE_TRACE_TABLES_SQL,
    "trace_event_gaps": t.TRACE_EVENT_GAPS_SQL,
    "trace_failure_metrics": t.TRACE_FAILURE_METRICS_SQL,
    "task_final_state": t.TASK_FINAL_STATE_SQL,
    "task_scheduling_delay": t.TASK_SCHEDULING_DELAY_SQL,
    "scheduling_delay_summary": t.SCHEDULING_DELAY_SUMMARY_SQL,
    "task_attempt_runtimes": t.TASK_ATTEMPT_RUNTIMES_SQL,
    "job_outcome_summary": t.JOB_OUTCOME_SUMMARY_SQL,
    "user_failure_summary": t.USER_FAILURE_SUMMARY_SQL,
    "eviction_by_priority": t.EVICTION_BY_PRIORITY_SQL,
    "logical_job_history": t.LOGICAL_JOB_HISTORY_SQL,
    "machine_failure_ranking": t.MACHINE_FAILURE_RANKING_SQL,
    "machine_excess_failures": t.MACHINE_EXCESS_FAILURES_SQL,
    "replay_trace_to_metrics": t.REPLAY_TRACE_TO_METRICS_SQL,
    "failure_burst_sessions": t.FAILURE_BURST_SESSIONS_SQL,
    "concurrent_running_tasks": t.CONCURRENT_RUNNING_TASKS_SQL,
    "machine_usage_series": t.MACHINE_USAGE_SERIES_SQL,
    "machine_utilization": t.MACHINE_UTILIZATION_SQL,
    "memory_over_request": t.MEMORY_OVER_REQUEST_SQL,
    "job_resource_usage": t.JOB_RESOURCE_USAGE_SQL,
    "usage_by_outcome": t.USAGE_BY_OUTCOME_SQL,
    "machine_cpi_profile": t.MACHINE_CPI_PROFILE_SQL,
    "machine_state_current": t.MACHINE_STATE_CURRENT_SQL,
    "machine_attributes_current": t.MACHINE_ATTRIBUTES_CURRENT_SQL,
    "machine_downtime": t.MACHINE_DOWNTIME_SQL,
    "failures_by_platform": t.FAILURES_BY_PLATFORM_SQL,
    "schedule_capacity_as_of": t.SCHEDULE_CAPACITY_AS_OF_SQL,
    "evictions_by_attribute": t.EVICTIONS_BY_ATTRIBUTE_SQL,
    "machine_churn_series": t.MACHINE_CHURN_SERIES_SQL,
    "cluster_load_series": t.CLUSTER_LOAD_SERIES_SQL,
    "job_lost_work": t.JOB_LOST_WORK_SQL,
    "cross_check_trace_tables": t.CROSS_CHECK_TRACE_TABLES_SQL,
    "constraint_eligible_machines": t.CONSTRAINT_ELIGIBLE_MACHINES_SQL,
    "job_event_series": t.JOB_EVENT_SERIES_SQL,
}
