"""Data-quality reports: trace tables against their schemas, stored metric versions against their rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.columns import doc_id
from taskpulse.schemas import TRACE_TIME_AFTER, TRACE_TIME_BEFORE, mandatory_columns

SPAN_COLUMN = {"task_usage": "start_time"}
RATE_TOLERANCE = 1e-9
METRIC_RULES = ("total_sum", "rate", "doc_id", "window", "counts", "regress")
COUNTS = ("total_events", "fail_count", "evict_count", "kill_count", "total_fail_count")


def trace_table_report(table_name: str, rows: DataFrame) -> DataFrame:
    """One report row: row count, rows missing a mandatory field, exact repeats, sentinel times.

    Rows are grouped by all columns once; the flags are functions of the row,
    so each group contributes its size to the counts it meets.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in mandatory_columns(table_name)])
    time_col = SPAN_COLUMN.get(table_name, "time")
    outside = F.col(time_col).isin(TRACE_TIME_BEFORE, TRACE_TIME_AFTER)
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    flagged = groups.select(
        "_c",
        F.coalesce(missing, F.lit(False)).alias("_missing"),
        F.coalesce(outside, F.lit(False)).alias("_outside"),
    )
    return flagged.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_missing"), F.col("_c"))), F.lit(0)).cast("long").alias("missing_mandatory"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_outside"), F.col("_c"))), F.lit(0)).cast("long").alias("outside_span"),
    )


def validate_trace_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One report row per trace table."""
    reports = [trace_table_report(name, df) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), reports)


def _label_ms(label: str):
    ts = F.try_to_timestamp(F.col(label), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.unix_millis(ts)


def validate_metric_docs(versions: DataFrame) -> DataFrame:
    """Violations per record rule over all stored versions, each exact repeat once; always six rows."""
    rows = versions.repartition("index_name", "doc_id").dropDuplicates()
    start, end = _label_ms("window_start"), _label_ms("window_end")
    earlier = (
        Window.partitionBy("index_name", "doc_id")
        .orderBy("batch_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    regress = reduce(
        lambda a, b: a | b, [F.col(c) < F.max(c).over(earlier) for c in COUNTS]
    )
    expected_rate = F.try_divide(F.col("total_fail_count").cast("double"), F.col("total_events").cast("double"))
    flags = rows.select(
        (F.col("total_fail_count") != F.col("fail_count") + F.col("evict_count") + F.col("kill_count")).alias("total_sum"),
        (F.abs(F.col("fail_rate") - expected_rate) > RATE_TOLERANCE).alias("rate"),
        (F.col("doc_id") != doc_id(F.col("window_start"), ["machine_ID", "job_ID"])).alias("doc_id"),
        (
            start.isNull()
            | end.isNull()
            | ((end - start) != 120_000)
            | (F.pmod(start, F.lit(30_000)) != 0)
        ).alias("window"),
        (
            (F.col("total_events") < 1)
            | (F.col("fail_count") < 0)
            | (F.col("evict_count") < 0)
            | (F.col("kill_count") < 0)
            | (F.col("total_fail_count") < 0)
            | (F.col("total_fail_count") > F.col("total_events"))
        ).alias("counts"),
        regress.alias("regress"),
    )
    totals = flags.agg(*[F.count_if(F.coalesce(F.col(r), F.lit(False))).alias(r) for r in METRIC_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in METRIC_RULES)
    return totals.select(F.expr(f"stack({len(METRIC_RULES)}, {pairs}) as (rule, violations)"))


def metric_version_history(versions: DataFrame) -> DataFrame:
    """Per stored record: versions, first and last batch and event count, retried writes."""
    return versions.groupBy("index_name", "doc_id").agg(
        F.count_distinct("batch_id").alias("versions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min_by("total_events", "batch_id").alias("first_total_events"),
        F.max_by("total_events", "batch_id").alias("last_total_events"),
        (F.count(F.lit(1)) - F.count_distinct("batch_id")).alias("repeats"),
    )
