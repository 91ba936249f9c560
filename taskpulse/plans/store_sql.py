"""Reference SQL (DuckDB) for the jobs over stored metric versions."""

from __future__ import annotations

_RECORD = (
    "doc_id, window_start, window_end, machine_ID, job_ID, total_events, fail_count, "
    "evict_count, kill_count, total_fail_count, fail_rate"
)


def current_cte(where: str = "true") -> str:
    """CTE ``cur``: the greatest-batch version per (index_name, doc_id) of the chosen targets."""
    return f"""cur AS (
  SELECT DISTINCT ON (index_name, doc_id) *
  FROM metric_docs WHERE {where}
  ORDER BY index_name, doc_id, batch_id DESC
)"""


_LIVE = current_cte("index_name = 'task_events_metrics'")
_ALL = current_cte("index_name LIKE 'task_events_metrics%'")

READ_CURRENT_METRICS_SQL = f"""WITH {_ALL}
SELECT index_name, doc_id, batch_id, window_start, window_end, machine_ID, job_ID, total_events,
       fail_count, evict_count, kill_count, total_fail_count, fail_rate FROM cur"""

UPSERT_METRIC_VERSIONS_SQL = READ_CURRENT_METRICS_SQL

COUNT_METRICS_SQL = f"WITH {_LIVE} SELECT count(DISTINCT doc_id) AS doc_count FROM cur"

MACHINE_SUMMARY_SQL = f"""WITH {_LIVE}
SELECT machine_ID, count(*) AS doc_count, avg(fail_rate) AS avg_fail_rate,
       CAST(sum(total_fail_count) AS BIGINT) AS total_fails
FROM cur GROUP BY machine_ID"""

TOP_MACHINES_SQL = f"""WITH {_LIVE}, s AS (
  SELECT machine_ID, count(*) AS doc_count, avg(fail_rate) AS avg_fail_rate,
         CAST(sum(total_fail_count) AS BIGINT) AS total_fails
  FROM cur GROUP BY machine_ID
)
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, machine_ID) AS INTEGER) AS rank,
       machine_ID, doc_count, avg_fail_rate, total_fails
FROM s ORDER BY doc_count DESC, machine_ID LIMIT 10"""

_RECENT = """strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ') >= TIMESTAMP '2026-05-04 03:00:00' - INTERVAL 1 HOUR
  AND fail_rate > 0"""

RECENT_FAILURES_SQL = f"WITH {_LIVE} SELECT {_RECORD} FROM cur WHERE {_RECENT}"

WORST_WINDOWS_SQL = f"""WITH {_LIVE} SELECT {_RECORD} FROM cur WHERE {_RECENT}
ORDER BY fail_rate DESC, doc_id LIMIT 10"""

BROWSE_METRICS_SQL = f"WITH {_LIVE} SELECT {_RECORD} FROM cur ORDER BY doc_id LIMIT 10"

FAIL_RATE_SERIES_SQL = f"""WITH {_ALL}
SELECT time_bucket(INTERVAL 5 MINUTE, strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ'), TIMESTAMP '1970-01-01') AS bucket_start,
       avg(fail_rate) AS avg_fail_rate, count(*) AS doc_count
FROM cur GROUP BY 1"""

FAILURE_COUNT_SERIES_SQL = f"""WITH {_ALL}
SELECT window_start, CAST(sum(fail_count) AS BIGINT) AS fail_count, CAST(sum(evict_count) AS BIGINT) AS evict_count,
       CAST(sum(kill_count) AS BIGINT) AS kill_count, CAST(sum(total_fail_count) AS BIGINT) AS total_fail_count,
       count(*) AS doc_count
FROM cur GROUP BY window_start"""

FAIL_RATE_BY_MACHINE_JOB_SQL = f"""WITH {_ALL}
SELECT machine_ID, job_ID, avg(fail_rate) AS avg_fail_rate, count(*) AS doc_count
FROM cur GROUP BY machine_ID, job_ID"""

JOB_SUMMARY_SQL = f"""WITH {_LIVE}
SELECT job_ID, count(*) AS doc_count, avg(fail_rate) AS avg_fail_rate,
       CAST(sum(total_fail_count) AS BIGINT) AS total_fails, count(DISTINCT machine_ID) AS machines
FROM cur GROUP BY job_ID"""

RECONCILE_METRIC_TARGETS_SQL = f"""WITH {_ALL},
l AS (SELECT * FROM cur WHERE index_name = 'task_events_metrics'),
b AS (SELECT * FROM cur WHERE index_name = 'task_events_metrics_backfill')
SELECT COALESCE(l.doc_id, b.doc_id) AS doc_id,
       CASE WHEN b.doc_id IS NULL THEN 'live_only'
            WHEN l.doc_id IS NULL THEN 'backfill_only'
            WHEN l.total_events = b.total_events AND l.fail_count = b.fail_count
                 AND l.evict_count = b.evict_count AND l.kill_count = b.kill_count THEN 'equal'
            ELSE 'differ' END AS status,
       l.total_events AS live_total_events, b.total_events AS backfill_total_events,
       l.total_fail_count AS live_total_fail_count, b.total_fail_count AS backfill_total_fail_count
FROM l FULL OUTER JOIN b ON l.doc_id = b.doc_id"""

VALIDATE_METRIC_DOCS_SQL = """WITH d AS (SELECT DISTINCT * FROM metric_docs),
t AS (
  SELECT *, epoch_ms(strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ')) AS s,
            epoch_ms(strptime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ')) AS e,
            max(total_events) OVER w AS p_te, max(fail_count) OVER w AS p_f, max(evict_count) OVER w AS p_e,
            max(kill_count) OVER w AS p_k, max(total_fail_count) OVER w AS p_t
  FROM d
  WINDOW w AS (PARTITION BY index_name, doc_id ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
f AS (
  SELECT count(*) FILTER (total_fail_count <> fail_count + evict_count + kill_count) AS total_sum,
         count(*) FILTER (abs(fail_rate - total_fail_count / total_events) > 1e-9) AS rate,
         count(*) FILTER (doc_id <> concat_ws('_', window_start, machine_ID, job_ID)) AS doc_id,
         count(*) FILTER (s IS NULL OR e IS NULL OR e - s <> 120000 OR s % 30000 <> 0) AS "window",
         count(*) FILTER (total_events < 1 OR fail_count < 0 OR evict_count < 0 OR kill_count < 0
                          OR total_fail_count < 0 OR total_fail_count > total_events) AS counts,
         count(*) FILTER (total_events < p_te OR fail_count < p_f OR evict_count < p_e OR kill_count < p_k
                          OR total_fail_count < p_t) AS regress
  FROM t
)
SELECT 'total_sum' AS rule, total_sum AS violations FROM f UNION ALL
SELECT 'rate', rate FROM f UNION ALL
SELECT 'doc_id', doc_id FROM f UNION ALL
SELECT 'window', "window" FROM f UNION ALL
SELECT 'counts', counts FROM f UNION ALL
SELECT 'regress', regress FROM f"""

METRIC_VERSION_HISTORY_SQL = """WITH g AS (
  SELECT index_name, doc_id, count(DISTINCT batch_id) AS versions, min(batch_id) AS first_batch,
         max(batch_id) AS last_batch, arg_min(total_events, batch_id) AS first_total_events,
         arg_max(total_events, batch_id) AS last_total_events, count(*) AS n
  FROM metric_docs GROUP BY index_name, doc_id
),
d AS (SELECT index_name, doc_id, count(*) AS nd FROM (SELECT DISTINCT * FROM metric_docs) GROUP BY index_name, doc_id)
SELECT g.index_name, g.doc_id, versions, first_batch, last_batch, first_total_events, last_total_events,
       n - nd AS repeats
FROM g JOIN d USING (index_name, doc_id)"""

FAILURE_ANOMALY_WINDOWS_SQL = f"""WITH {_LIVE},
s AS (SELECT machine_ID, avg(fail_rate) AS machine_mean, stddev_pop(fail_rate) AS machine_sd FROM cur GROUP BY machine_ID)
SELECT doc_id, machine_ID, job_ID, window_start, fail_rate, machine_mean, machine_sd,
       (fail_rate - machine_mean) / machine_sd AS z
FROM cur JOIN s USING (machine_ID)
WHERE machine_sd > 0 AND fail_rate > machine_mean + 3 * machine_sd"""

COMPACT_OLDER_VERSIONS_SQL = """SELECT * FROM (SELECT DISTINCT * FROM metric_docs)
QUALIFY batch_id > 5400 OR row_number() OVER (PARTITION BY index_name, doc_id, batch_id > 5400 ORDER BY batch_id DESC) = 1"""

ROLL_UP_METRIC_STORE_SQL = f"""WITH {_LIVE},
t AS (SELECT *, strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ') AS s FROM cur WHERE window_start < '2026-05-04T02:00:00.000Z')
SELECT machine_ID, job_ID, date_trunc('hour', s) AS hour_start, count(*) AS windows,
       CAST(sum(total_events) AS BIGINT) AS total_events, CAST(sum(fail_count) AS BIGINT) AS fail_count,
       CAST(sum(evict_count) AS BIGINT) AS evict_count, CAST(sum(kill_count) AS BIGINT) AS kill_count,
       CAST(sum(total_fail_count) AS BIGINT) AS total_fail_count,
       coalesce(sum(total_fail_count) / nullif(sum(total_events), 0), 0) AS fail_rate
FROM t WHERE epoch_ms(s) % 120000 = 0 GROUP BY ALL"""
