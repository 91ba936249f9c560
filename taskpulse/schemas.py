"""Declared schemas of the six cluster-trace tables and the metric record.

Every trace column carries its declared format and mandatory flag in the
field metadata.  Flags are documentation: no reader enforces them, so all
fields are nullable and checks such as ``validate_trace_tables`` report
violations instead of dropping rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared trace formats and the Spark type each one is read as.
FORMAT_TYPES = {
    "INTEGER": T.LongType(),
    "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(),
    "STRING_HASH": T.StringType(),
    "STRING": T.StringType(),
    "STRING_HASH_OR_INTEGER": T.StringType(),
}

# Column name, declared format and mandatory flag of each trace table, in file order.
TRACE_COLUMNS = {
    "job_events": [
        ("time", "INTEGER", True),
        ("missing_info", "INTEGER", False),
        ("job_ID", "INTEGER", True),
        ("event_type", "INTEGER", True),
        ("user", "STRING_HASH", False),
        ("scheduling_class", "INTEGER", False),
        ("job_name", "STRING_HASH", False),
        ("logical_job_name", "STRING_HASH", False),
    ],
    "task_events": [
        ("time", "INTEGER", True),
        ("missing_info", "INTEGER", False),
        ("job_ID", "INTEGER", True),
        ("task_index", "INTEGER", True),
        ("machine_ID", "INTEGER", False),
        ("event_type", "INTEGER", True),
        ("user", "STRING_HASH", False),
        ("scheduling_class", "INTEGER", False),
        ("priority", "INTEGER", True),
        ("CPU_request", "FLOAT", False),
        ("memory_request", "FLOAT", False),
        ("disk_space_request", "FLOAT", False),
        ("different_machines_restriction", "BOOLEAN", False),
    ],
    "machine_events": [
        ("time", "INTEGER", True),
        ("machine_ID", "INTEGER", True),
        ("event_type", "INTEGER", True),
        ("platform_ID", "STRING_HASH", False),
        ("CPUs", "FLOAT", False),
        ("Memory", "FLOAT", False),
    ],
    "machine_attributes": [
        ("time", "INTEGER", True),
        ("machine_ID", "INTEGER", True),
        ("attribute_name", "STRING_HASH", True),
        ("attribute_value", "STRING_HASH_OR_INTEGER", False),
        ("attribute_deleted", "BOOLEAN", True),
    ],
    "task_constraints": [
        ("time", "INTEGER", True),
        ("job_ID", "INTEGER", True),
        ("task_index", "INTEGER", True),
        ("comparison_operator", "INTEGER", True),
        ("attribute_name", "STRING_HASH", True),
        ("attribute_value", "STRING_HASH_OR_INTEGER", False),
    ],
    "task_usage": [
        ("start_time", "INTEGER", True),
        ("end_time", "INTEGER", True),
        ("job_ID", "INTEGER", True),
        ("task_index", "INTEGER", True),
        ("machine_ID", "INTEGER", True),
        ("CPU_rate", "FLOAT", False),
        ("canonical_memory_usage", "FLOAT", False),
        ("assigned_memory_usage", "FLOAT", False),
        ("unmapped_page_cache", "FLOAT", False),
        ("total_page_cache", "FLOAT", False),
        ("maximum_memory_usage", "FLOAT", False),
        ("disk_IO_time", "FLOAT", False),
        ("local_disk_space_usage", "FLOAT", False),
        ("maximum_CPU_rate", "FLOAT", False),
        ("maximum_disk_IO_time", "FLOAT", False),
        ("cycles_per_instruction", "FLOAT", False),
        ("memory_accesses_per_instruction", "FLOAT", False),
        ("sample_portion", "FLOAT", False),
        ("aggregation_type", "BOOLEAN", False),
        ("sampled_CPU_usage", "FLOAT", False),
    ],
}

TRACE_TABLES = tuple(TRACE_COLUMNS)

# Task and job event codes of the trace.
EVENT_CODES = {
    "SUBMIT": 0,
    "SCHEDULE": 1,
    "EVICT": 2,
    "FAIL": 3,
    "FINISH": 4,
    "KILL": 5,
    "LOST": 6,
    "UPDATE_PENDING": 7,
    "UPDATE_RUNNING": 8,
}

# Machine event codes.
MACHINE_EVENT_CODES = {"ADD": 0, "REMOVE": 1, "UPDATE": 2}

# Comparison operators of task placement constraints.
CONSTRAINT_OPERATORS = {"EQUAL": 0, "NOT_EQUAL": 1, "LESS_THAN": 2, "GREATER_THAN": 3}

# Event types whose rows count as failures: EVICT, FAIL and KILL.
FAILURE_CODES = (EVENT_CODES["EVICT"], EVENT_CODES["FAIL"], EVENT_CODES["KILL"])

# Sentinel trace times: before the trace start and after its end.
TRACE_TIME_BEFORE = 0
TRACE_TIME_AFTER = 9223372036854775807


def trace_schema(table: str) -> T.StructType:
    """The declared schema of one trace table, all fields nullable."""
    if table not in TRACE_COLUMNS:
        raise KeyError(f"unknown trace table {table!r}; known: {', '.join(TRACE_TABLES)}")
    return T.StructType(
        [
            T.StructField(name, FORMAT_TYPES[fmt], True, {"format": fmt, "mandatory": mandatory})
            for name, fmt, mandatory in TRACE_COLUMNS[table]
        ]
    )


def column_names(table: str) -> list[str]:
    return [name for name, _, _ in TRACE_COLUMNS[table]]


def mandatory_columns(table: str) -> list[str]:
    return [name for name, _, mandatory in TRACE_COLUMNS[table] if mandatory]


# One failure-metric record: a (window, machine, job) group with its counts.
METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "machine_ID",
    "job_ID",
    "total_events",
    "fail_count",
    "evict_count",
    "kill_count",
    "total_fail_count",
    "fail_rate",
    "doc_id",
]

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("machine_ID", T.LongType()),
        T.StructField("job_ID", T.LongType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("fail_count", T.LongType()),
        T.StructField("evict_count", T.LongType()),
        T.StructField("kill_count", T.LongType()),
        T.StructField("total_fail_count", T.LongType()),
        T.StructField("fail_rate", T.DoubleType()),
        T.StructField("doc_id", T.StringType()),
    ]
)

# Columns of a stored metric version: the record plus its target and batch.
STORED_METRIC_COLUMNS = ["index_name", "doc_id", "batch_id"] + [
    c for c in METRIC_COLUMNS if c != "doc_id"
]

LIVE_TARGET = "task_events_metrics"
BACKFILL_TARGET = "task_events_metrics_backfill"
ALL_TARGETS = "task_events_metrics*"

# Schema of the task-event topic as a table of records.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
