"""Reference SQL (DuckDB) for the jobs over the topic table.

Each statement restates a job's result from its definition, over views
named after the tables, and serves as an independent check of the Spark
plan.
"""

from __future__ import annotations

# Integer text, float text and the white space around a field (ASCII only).
_INT = r"'^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$'"
_FLT = r"'^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$'"
_WS = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"


def _int(i: int) -> str:
    f = f"f[{i}]"
    return f"CASE WHEN regexp_matches({f}, {_INT}) THEN TRY_CAST(regexp_extract({f}, {_INT}, 1) AS BIGINT) END"


def _flt(i: int) -> str:
    f = f"f[{i}]"
    return f"CASE WHEN regexp_matches({f}, {_FLT}) THEN TRY_CAST(regexp_replace({f}, {_WS}, '', 'g') AS FLOAT) END"


def _bool(i: int) -> str:
    v = f"lower(regexp_replace(f[{i}], {_WS}, '', 'g'))"
    return f"CASE WHEN {v} IN ('1', 'true') THEN true WHEN {v} IN ('0', 'false') THEN false END"


_TYPED = ",\n         ".join(
    [
        f"{_int(1)} AS time",
        f"{_int(2)} AS missing_info",
        f"{_int(3)} AS job_ID",
        f"{_int(4)} AS task_index",
        f"{_int(5)} AS machine_ID",
        f"{_int(6)} AS event_type",
        'f[7] AS "user"',
        f"{_int(8)} AS scheduling_class",
        f"{_int(9)} AS priority",
        f"{_flt(10)} AS CPU_request",
        f"{_flt(11)} AS memory_request",
        f"{_flt(12)} AS disk_space_request",
        f"{_bool(13)} AS different_machines_restriction",
    ]
)

# Topic records with their trimmed line; a record that is not valid UTF-8 has each
# non-ASCII byte read as U+FFFD (its text fields are not fixed by the rules).
_LINES = r"""
  SELECT msg_partition, msg_offset, msg_ts, value,
         regexp_replace(
           COALESCE(try(decode(value)),
                    decode(unhex(array_to_string(list_transform(range(octet_length(value)),
                        lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 1) >= '8' THEN 'EFBFBD'
                                  ELSE substr(hex(value), 2 * i + 1, 2) END), '')))),
           '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line
  FROM {source}
"""


def typed_events_cte(source: str = "event_messages") -> str:
    """CTEs ``lines`` and ``typed`` (one typed row per record of ``source``)."""
    return f"""lines AS ({_LINES.format(source=source)}),
split AS (SELECT *, string_split(line, ',') AS f FROM lines),
typed_raw AS (
  SELECT msg_partition, msg_offset, msg_ts, value, line, len(f) AS field_count,
         {_TYPED}
  FROM split
),
typed AS (
  SELECT *, CASE WHEN time BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(time) END AS time_ts
  FROM typed_raw
)"""


_EVENT_COLUMNS = (
    'msg_partition, msg_offset, time, missing_info, job_ID, task_index, machine_ID, event_type, "user", '
    "scheduling_class, priority, CPU_request, memory_request, disk_space_request, "
    "different_machines_restriction, time_ts"
)

PARSE_TASK_EVENTS_SQL = f"WITH {typed_events_cte()} SELECT {_EVENT_COLUMNS} FROM typed"

QUARANTINE_MALFORMED_EVENTS_SQL = f"""WITH {typed_events_cte()},
judged AS (
  SELECT *, CASE WHEN line = '' THEN 'empty'
                 WHEN field_count <> 13 THEN 'field_count'
                 WHEN time IS NULL OR job_ID IS NULL OR task_index IS NULL OR event_type IS NULL
                      OR priority IS NULL THEN 'missing_mandatory'
                 WHEN event_type NOT BETWEEN 0 AND 8 THEN 'bad_event_type' END AS reason
  FROM typed
)
SELECT msg_partition, msg_offset, line, CAST(field_count AS INTEGER) AS field_count, reason
FROM judged WHERE reason IS NOT NULL"""


def sliding_metrics_sql(
    keys: list[str],
    with_doc_id: bool = True,
    slide_ms: int = 30000,
    windows: int = 4,
    source_cte: str | None = None,
    time_expr: str = "epoch_ms(time_ts)",
) -> str:
    """Failure metrics per (window, keys) from the CTE ``typed`` (time in ``time_ts``)."""
    k = ", ".join(keys)
    notnull = " AND ".join([f"{c} IS NOT NULL" for c in ["time_ts", *keys]])
    doc = f", concat_ws('_', window_start, {k}) AS doc_id" if with_doc_id else ""
    cte = source_cte if source_cte is not None else typed_events_cte()
    return f"""WITH {cte},
kept AS (SELECT {k}, event_type, {time_expr} AS ms FROM typed WHERE {notnull}),
counts AS (
  SELECT (CAST(floor(ms / {slide_ms}) AS BIGINT) - i) * {slide_ms} AS start_ms, {k},
         count(*) AS total_events,
         count(*) FILTER (event_type = 3) AS fail_count,
         count(*) FILTER (event_type = 2) AS evict_count,
         count(*) FILTER (event_type = 5) AS kill_count
  FROM kept, range({windows}) offsets(i)
  GROUP BY ALL
)
SELECT strftime(make_timestamp(start_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
       strftime(make_timestamp((start_ms + 120000) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
       {k}, total_events, fail_count, evict_count, kill_count,
       fail_count + evict_count + kill_count AS total_fail_count,
       (fail_count + evict_count + kill_count) / total_events AS fail_rate{doc}
FROM counts"""


BACKFILL_FAILURE_METRICS_SQL = sliding_metrics_sql(["machine_ID", "job_ID"])
FAILURE_METRICS_TUMBLING_SQL = sliding_metrics_sql(["machine_ID", "job_ID"], slide_ms=120000, windows=1)
FAILURE_METRICS_BY_MACHINE_SQL = sliding_metrics_sql(["machine_ID"])
FAILURE_METRICS_BY_JOB_SQL = sliding_metrics_sql(["job_ID"])
FAILURE_METRICS_BY_USER_SQL = sliding_metrics_sql(['"user"'], with_doc_id=False)
FAILURE_METRICS_BY_PRIORITY_SQL = sliding_metrics_sql(["priority"], with_doc_id=False)

_FIRSTS = """firsts AS (
  SELECT arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS msg_partition,
         arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS msg_offset,
         min(msg_ts) AS msg_ts, value
  FROM event_messages GROUP BY value
)"""

DEDUP_TOPIC_MESSAGES_SQL = f"WITH {_FIRSTS} SELECT msg_partition, msg_offset, msg_ts, value FROM firsts"

DEDUP_FAILURE_METRICS_SQL = sliding_metrics_sql(
    ["machine_ID", "job_ID"], source_cte=f"{_FIRSTS}, {typed_events_cte('firsts')}"
)

LATE_EVENT_CENSUS_SQL = f"""WITH {typed_events_cte()},
kept AS (SELECT * FROM typed WHERE time_ts IS NOT NULL AND machine_ID IS NOT NULL AND job_ID IS NOT NULL),
ranked AS (
  SELECT *, max(time) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM kept
),
judged AS (
  SELECT *, CAST(floor(time / 30000) AS BIGINT) * 30000 AS s0 FROM ranked WHERE m IS NOT NULL
)
SELECT msg_partition, msg_offset, time_ts, machine_ID, job_ID, m - time AS lateness_ms,
       CAST((s0 + 120000 <= m - 30000)::INT + (s0 + 90000 <= m - 30000)::INT
            + (s0 + 60000 <= m - 30000)::INT + (s0 + 30000 <= m - 30000)::INT AS INTEGER) AS windows_dropped
FROM judged
WHERE s0 + 30000 <= m - 30000"""

HEAVY_FAILING_JOBS_SQL = f"""WITH {typed_events_cte()}
SELECT job_ID, count(*) AS failures FROM typed
WHERE job_ID IS NOT NULL AND event_type IN (2, 3, 5)
GROUP BY job_ID ORDER BY failures DESC, job_ID LIMIT 10"""

REPAIR_LATE_WINDOWS_SQL = f"""WITH metrics AS ({BACKFILL_FAILURE_METRICS_SQL}),
census AS ({LATE_EVENT_CENSUS_SQL}),
late AS (
  SELECT strftime(make_timestamp(s * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') || '_' || machine_ID || '_' || job_ID AS doc_id,
         count(*) AS late_events
  FROM (SELECT *, (CAST(floor(epoch_ms(time_ts) / 30000) AS BIGINT) - 3 + i) * 30000 AS s FROM census, range(4) o(i) WHERE i < windows_dropped)
  GROUP BY ALL
)
SELECT metrics.*, late_events FROM metrics JOIN late USING (doc_id)"""

WINDOW_WATERMARK_TRADEOFF_SQL = f"""WITH {typed_events_cte()},
ranked AS (
  SELECT machine_ID, job_ID, time, max(time) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM typed WHERE time_ts IS NOT NULL AND machine_ID IS NOT NULL AND job_ID IS NOT NULL
),
sizes AS (SELECT unnest([60, 120, 300, 600]) AS size_s),
delays AS (SELECT unnest([0, 10, 30, 60, 120, 300, 600, 1800, 3600]) AS delay_s),
pairs AS (
  SELECT size_s, machine_ID, job_ID, m, (CAST(floor(time / 30000) AS BIGINT) - i) * 30000 + size_s * 1000 AS e
  FROM ranked, sizes, range(20) o(i) WHERE i < size_s // 30
),
records AS (
  SELECT size_s, delay_s, e, machine_ID, job_ID, count(*) AS n, count(*) FILTER (e <= m - delay_s * 1000) AS gone
  FROM pairs, delays GROUP BY ALL
)
SELECT CAST(size_s AS BIGINT) AS size_s, CAST(delay_s AS BIGINT) AS delay_s, count(*) AS records,
       CAST(sum(gone) AS BIGINT) AS dropped, sum(gone) / sum(n) AS dropped_share,
       count(*) FILTER (gone > 0 AND gone < n) AS short_records, count(*) FILTER (gone = n) AS lost_records
FROM records GROUP BY ALL"""
