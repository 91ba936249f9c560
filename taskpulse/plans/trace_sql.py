"""Reference SQL (DuckDB) for the jobs over the cluster-trace tables."""

from __future__ import annotations

from taskpulse.plans.topic_sql import sliding_metrics_sql

_MAX = 9223372036854775807

READ_TRACE_PARTS_SQL = """WITH p AS (SELECT *, TRY_CAST(regexp_extract(source_file, 'part-([0-9]+)-of-', 1) AS BIGINT) AS n FROM task_events),
one AS (SELECT count(DISTINCT source_file) = 1 AS single FROM task_events)
SELECT time, missing_info, job_ID, task_index, machine_ID, event_type, "user", scheduling_class, priority,
       CPU_request, memory_request, disk_space_request, different_machines_restriction, source_file
FROM p, one WHERE single OR n BETWEEN 1 AND 3"""


def _report(table: str, mandatory: list[str], time_col: str = "time") -> str:
    miss = " OR ".join(f'"{c}" IS NULL' for c in mandatory)
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) FILTER ({miss}) AS missing_mandatory,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) FILTER ({time_col} IN (0, {_MAX})) AS outside_span
FROM {table}"""


VALIDATE_TRACE_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _report("task_events", ["time", "job_ID", "task_index", "event_type", "priority"]),
        _report("job_events", ["time", "job_ID", "event_type"]),
        _report("task_usage", ["start_time", "end_time", "job_ID", "task_index", "machine_ID"], "start_time"),
        _report("task_constraints", ["time", "job_ID", "task_index", "comparison_operator", "attribute_name"]),
        _report("machine_events", ["time", "machine_ID", "event_type"]),
        _report("machine_attributes", ["time", "machine_ID", "attribute_name", "attribute_deleted"]),
    ]
)

TRACE_EVENT_GAPS_SQL = """SELECT row_number() OVER o - 1 AS seq, time, job_ID, task_index, event_type, machine_ID,
       lead(time) OVER o - time AS gap_us
FROM task_events
WINDOW o AS (ORDER BY time NULLS FIRST, job_ID NULLS FIRST, task_index NULLS FIRST,
             event_type NULLS FIRST, machine_ID NULLS FIRST)"""

TRACE_FAILURE_METRICS_SQL = sliding_metrics_sql(
    ["machine_ID", "job_ID"],
    source_cte=f"typed AS (SELECT *, make_timestamp(time) AS time_ts FROM task_events WHERE time NOT IN (0, {_MAX}))",
    time_expr="CAST(floor(time / 1000) AS BIGINT)",
)

_TASKS = "t AS (SELECT DISTINCT * FROM task_events)"

TASK_FINAL_STATE_SQL = f"""WITH {_TASKS}
SELECT job_ID, task_index, count(*) AS events,
       count(*) FILTER (event_type = 0) AS submits, count(*) FILTER (event_type = 1) AS schedules,
       count(*) FILTER (event_type = 2) AS evicts, count(*) FILTER (event_type = 3) AS fails,
       count(*) FILTER (event_type = 4) AS finishes, count(*) FILTER (event_type = 5) AS kills,
       min(time) AS first_time, max(time) AS last_time,
       arg_max(event_type, (time, event_type)) AS last_event_type,
       count(DISTINCT machine_ID) AS machines
FROM t GROUP BY job_ID, task_index"""

_DELAYS = f"""d AS (
  SELECT s.job_ID, s.task_index, s.scheduling_class, s.priority, s.time AS schedule_time,
         (SELECT max(u.time) FROM t u WHERE u.job_ID = s.job_ID AND u.task_index = s.task_index
             AND u.event_type = 0 AND u.time <= s.time) AS submit_time
  FROM t s WHERE s.event_type = 1
)"""

TASK_SCHEDULING_DELAY_SQL = f"""WITH {_TASKS}, {_DELAYS}
SELECT job_ID, task_index, scheduling_class, priority, submit_time, schedule_time, schedule_time - submit_time AS delay_us
FROM d WHERE submit_time IS NOT NULL AND submit_time NOT IN (0, {_MAX}) AND schedule_time <> {_MAX}"""

SCHEDULING_DELAY_SUMMARY_SQL = f"""WITH {_TASKS}, {_DELAYS},
k AS (SELECT *, schedule_time - submit_time AS delay_us FROM d
      WHERE submit_time IS NOT NULL AND submit_time NOT IN (0, {_MAX}) AND schedule_time <> {_MAX})
SELECT scheduling_class, count(*) AS attempts, avg(delay_us) AS mean_delay_us, max(delay_us) AS max_delay_us,
       count(*) FILTER (delay_us > 60000000) AS over_60s
FROM k GROUP BY scheduling_class"""

_ENDS = """e AS (
  SELECT s.job_ID, s.task_index, s.machine_ID, s.time AS start_time,
         (SELECT min((u.time, u.event_type)) FROM t u WHERE u.job_ID = s.job_ID AND u.task_index = s.task_index
             AND u.event_type IN (2, 3, 4, 5, 6) AND u.time > s.time) AS fin
  FROM t s WHERE s.event_type = 1
)"""

TASK_ATTEMPT_RUNTIMES_SQL = f"""WITH {_TASKS}, {_ENDS}
SELECT job_ID, task_index, machine_ID, start_time, fin[1] AS end_time, fin[1] - start_time AS runtime_us,
       fin[2] AS outcome
FROM e WHERE start_time NOT IN (0, {_MAX}) AND fin IS NOT NULL AND fin[1] NOT IN (0, {_MAX})"""

CONCURRENT_RUNNING_TASKS_SQL = f"""WITH {_TASKS}, {_ENDS},
a AS (SELECT machine_ID, start_time, least(COALESCE(fin[1], 11400000000), 11400000000) AS stop
      FROM e WHERE machine_ID IS NOT NULL AND start_time >= 600000000 AND start_time < 11400000000),
p AS (SELECT machine_ID, unnest(range(CAST(floor(start_time / 300000000) AS BIGINT),
                                        CAST(floor((stop - 1) / 300000000) AS BIGINT) + 1)) * 300000000 AS period_start
      FROM a WHERE stop > start_time)
SELECT machine_ID, period_start, count(*) AS running FROM p GROUP BY ALL"""

_FINALS = f"""{_TASKS}, f AS (
  SELECT job_ID, task_index, arg_max(event_type, (time, event_type)) AS last FROM t GROUP BY ALL
)"""

JOB_OUTCOME_SUMMARY_SQL = f"""WITH {_FINALS},
j AS (SELECT DISTINCT * FROM job_events),
js AS (SELECT job_ID, arg_max(event_type, (time, event_type)) AS job_state,
              arg_max("user", time) FILTER ("user" IS NOT NULL) AS "user" FROM j GROUP BY job_ID),
ts AS (SELECT job_ID, count(*) AS tasks, count(*) FILTER (last = 4) AS tasks_finished,
              count(*) FILTER (last = 3) AS tasks_failed, count(*) FILTER (last = 5) AS tasks_killed,
              count(*) FILTER (last = 2) AS tasks_evicted, count(*) FILTER (last = 6) AS tasks_lost,
              count(*) FILTER (last NOT IN (2, 3, 4, 5, 6) OR last IS NULL) AS tasks_open
       FROM f GROUP BY job_ID)
SELECT COALESCE(js.job_ID, ts.job_ID) AS job_ID, job_state, "user",
       COALESCE(tasks, 0) AS tasks, COALESCE(tasks_finished, 0) AS tasks_finished,
       COALESCE(tasks_failed, 0) AS tasks_failed, COALESCE(tasks_killed, 0) AS tasks_killed,
       COALESCE(tasks_evicted, 0) AS tasks_evicted, COALESCE(tasks_lost, 0) AS tasks_lost,
       COALESCE(tasks_open, 0) AS tasks_open
FROM js FULL OUTER JOIN ts ON js.job_ID = ts.job_ID"""

USER_FAILURE_SUMMARY_SQL = """SELECT "user", count(*) AS events, count(*) FILTER (event_type = 3) AS fails,
       count(*) FILTER (event_type = 2) AS evicts, count(*) FILTER (event_type = 5) AS kills,
       count(*) FILTER (event_type IN (2, 3, 5)) / count(*) AS fail_rate, count(DISTINCT job_ID) AS jobs
FROM task_events WHERE "user" IS NOT NULL GROUP BY "user" """

EVICTION_BY_PRIORITY_SQL = """WITH t AS (SELECT DISTINCT * FROM task_events WHERE priority IS NOT NULL)
SELECT priority, count(*) FILTER (event_type = 1) AS schedules, count(*) FILTER (event_type = 2) AS evictions,
       count(*) FILTER (event_type = 3) AS fails, count(*) FILTER (event_type = 5) AS kills,
       CASE WHEN count(*) FILTER (event_type = 1) > 0
            THEN count(*) FILTER (event_type = 2) / count(*) FILTER (event_type = 1) END AS evict_per_schedule
FROM t GROUP BY priority"""

LOGICAL_JOB_HISTORY_SQL = """WITH j AS (SELECT DISTINCT * FROM job_events),
s AS (SELECT job_ID, arg_max(event_type, (time, event_type)) AS state FROM j GROUP BY job_ID),
n AS (SELECT DISTINCT job_ID, logical_job_name FROM j WHERE logical_job_name IS NOT NULL)
SELECT logical_job_name, count(*) AS jobs, count(*) FILTER (state = 4) AS finished,
       count(*) FILTER (state = 3) AS failed, count(*) FILTER (state = 5) AS killed,
       count(*) FILTER (state = 6) AS lost, count(*) FILTER (state NOT IN (3, 4, 5, 6)) AS running
FROM n JOIN s USING (job_ID) GROUP BY logical_job_name"""

MACHINE_FAILURE_RANKING_SQL = """WITH m AS (
  SELECT machine_ID, count(*) FILTER (event_type IN (2, 3, 5)) AS failures, count(*) AS events
  FROM task_events WHERE machine_ID IS NOT NULL GROUP BY machine_ID
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, machine_ID) AS INTEGER) AS rank, machine_ID, failures, events,
       failures / events AS fail_share
FROM m ORDER BY failures DESC, machine_ID LIMIT 20"""

FAILURE_BURST_SESSIONS_SQL = f"""WITH f AS (
  SELECT machine_ID, time, event_type, job_ID FROM task_events
  WHERE event_type IN (2, 3, 5) AND machine_ID IS NOT NULL AND time NOT IN (0, {_MAX})
),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY machine_ID ORDER BY time) <= 300000000
                     THEN 0 ELSE 1 END AS start FROM f),
b AS (SELECT *, sum(start) OVER (PARTITION BY machine_ID ORDER BY time ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT machine_ID, min(time) AS first_time, max(time) AS last_time, count(*) AS events,
       count(*) FILTER (event_type = 3) AS fails, count(*) FILTER (event_type = 2) AS evicts,
       count(*) FILTER (event_type = 5) AS kills, count(DISTINCT job_ID) AS jobs
FROM b GROUP BY machine_ID, burst"""

MACHINE_USAGE_SERIES_SQL = """SELECT machine_ID, CAST(floor(start_time / 300000000) AS BIGINT) * 300000000 AS period_start,
       count(*) AS rows, count(DISTINCT (job_ID, task_index)) AS tasks,
       COALESCE(sum(CAST(CPU_rate AS DOUBLE)), 0) AS cpu_rate_sum,
       COALESCE(sum(CAST(canonical_memory_usage AS DOUBLE)), 0) AS memory_sum,
       max(maximum_memory_usage) AS max_memory
FROM task_usage GROUP BY ALL"""

MACHINE_UTILIZATION_SQL = f"""WITH s AS ({MACHINE_USAGE_SERIES_SQL}),
c AS (SELECT s.machine_ID, s.period_start, s.cpu_rate_sum, s.memory_sum,
             (SELECT arg_max((m.CPUs, m.Memory), (m.time, m.CPUs, m.Memory)) FROM machine_events m
              WHERE m.machine_ID = s.machine_ID AND m.CPUs IS NOT NULL AND m.time <= s.period_start) AS cap
      FROM s)
SELECT machine_ID, period_start,
       CASE WHEN cap[1] IS NOT NULL AND cap[1] <> 0 THEN cpu_rate_sum / cap[1] END AS cpu_util,
       CASE WHEN cap[2] IS NOT NULL AND cap[2] <> 0 THEN memory_sum / cap[2] END AS mem_util
FROM c"""

MEMORY_OVER_REQUEST_SQL = """WITH r AS (
  SELECT u.job_ID, u.task_index, u.maximum_memory_usage AS peak,
         (SELECT arg_max(e.memory_request, (e.time, e.memory_request)) FROM task_events e
          WHERE e.job_ID = u.job_ID AND e.task_index = u.task_index AND e.memory_request IS NOT NULL
            AND e.time <= u.start_time) AS request
  FROM task_usage u
)
SELECT job_ID, task_index, count(*) FILTER (peak > request) AS periods_over, count(*) AS periods,
       max(CASE WHEN request <> 0 THEN CAST(peak AS DOUBLE) / CAST(request AS DOUBLE) END) AS worst_ratio
FROM r WHERE request IS NOT NULL AND peak IS NOT NULL
GROUP BY job_ID, task_index HAVING count(*) FILTER (peak > request) >= 1"""

JOB_RESOURCE_USAGE_SQL = """WITH u AS (SELECT DISTINCT * FROM task_usage)
SELECT job_ID, count(DISTINCT task_index) AS tasks,
       sum(CAST(CPU_rate AS DOUBLE) * (end_time - start_time) / 1000000.0) AS cpu_seconds,
       sum(CAST(canonical_memory_usage AS DOUBLE) * (end_time - start_time) / 1000000.0) AS memory_seconds,
       max(maximum_memory_usage) AS peak_memory,
       sum((end_time - start_time) / 1000000.0) AS measured_seconds
FROM u GROUP BY job_ID"""

USAGE_BY_OUTCOME_SQL = f"""WITH {_TASKS}, {_ENDS},
a AS (SELECT job_ID, task_index, machine_ID, start_time, fin[1] AS end_time, fin[2] AS outcome FROM e
      WHERE start_time NOT IN (0, {_MAX}) AND fin IS NOT NULL AND fin[1] NOT IN (0, {_MAX})),
u AS (SELECT DISTINCT * FROM task_usage)
SELECT outcome, count(DISTINCT (a.job_ID, a.task_index, a.machine_ID, a.start_time)) AS attempts,
       count(*) AS usage_rows, avg(u.CPU_rate) AS mean_cpu_rate, avg(u.canonical_memory_usage) AS mean_memory,
       avg(u.cycles_per_instruction) AS mean_cpi
FROM u JOIN a ON u.job_ID = a.job_ID AND u.task_index = a.task_index AND u.machine_ID = a.machine_ID
            AND a.start_time <= u.start_time AND u.start_time < a.end_time
GROUP BY outcome"""

MACHINE_CPI_PROFILE_SQL = """SELECT machine_ID, count(*) AS rows, count(cycles_per_instruction) AS cpi_rows,
       avg(cycles_per_instruction) AS mean_cpi, avg(memory_accesses_per_instruction) AS mean_mai
FROM task_usage GROUP BY machine_ID"""

MACHINE_STATE_CURRENT_SQL = """WITH m AS (SELECT DISTINCT * FROM machine_events)
SELECT machine_ID, max(time) AS last_time,
       arg_max(event_type = 1, (time, event_type = 1)) = false AS present,
       arg_max(platform_ID, time) FILTER (platform_ID IS NOT NULL) AS platform_ID,
       arg_max(CPUs, time) FILTER (CPUs IS NOT NULL) AS CPUs,
       arg_max(Memory, time) FILTER (Memory IS NOT NULL) AS Memory,
       count(*) FILTER (time <> 0) AS changes
FROM m GROUP BY machine_ID"""

MACHINE_ATTRIBUTES_CURRENT_SQL = """WITH a AS (SELECT DISTINCT * FROM machine_attributes),
l AS (SELECT machine_ID, attribute_name,
             arg_max((attribute_deleted, attribute_value),
                     (time, attribute_deleted, attribute_value IS NOT NULL, attribute_value)) AS d,
             max(time) AS set_time
      FROM a GROUP BY ALL)
SELECT machine_ID, attribute_name, d[2] AS attribute_value, set_time FROM l WHERE NOT d[1]"""

MACHINE_DOWNTIME_SQL = """WITH m AS (SELECT DISTINCT * FROM machine_events),
r AS (SELECT DISTINCT machine_ID, time AS removed_at FROM m WHERE event_type = 1)
SELECT machine_ID, removed_at, returned_at, returned_at - removed_at AS down_us
FROM (SELECT machine_ID, removed_at,
             (SELECT min(a.time) FROM m a WHERE a.machine_ID = r.machine_ID AND a.event_type = 0
                 AND a.time > r.removed_at) AS returned_at
      FROM r)"""

FAILURES_BY_PLATFORM_SQL = """WITH p AS (SELECT machine_ID, time, max(platform_ID) AS platform_ID FROM machine_events
           WHERE platform_ID IS NOT NULL GROUP BY ALL),
e AS (
  SELECT t.machine_ID, t.event_type,
         COALESCE((SELECT arg_max(p.platform_ID, p.time) FROM p WHERE p.machine_ID = t.machine_ID AND p.time <= t.time),
                  (SELECT arg_min(p.platform_ID, p.time) FROM p WHERE p.machine_ID = t.machine_ID AND p.time > t.time)) AS platform_ID
  FROM task_events t WHERE t.machine_ID IS NOT NULL
)
SELECT platform_ID, count(*) AS events, count(*) FILTER (event_type IN (2, 3, 5)) AS failures,
       count(*) FILTER (event_type IN (2, 3, 5)) / count(*) AS fail_share, count(DISTINCT machine_ID) AS machines
FROM e GROUP BY platform_ID"""

SCHEDULE_CAPACITY_AS_OF_SQL = """WITH s AS (SELECT DISTINCT job_ID, task_index, machine_ID, time, CPU_request, memory_request
           FROM task_events WHERE event_type = 1 AND machine_ID IS NOT NULL)
SELECT job_ID, task_index, machine_ID, time, CPU_request, memory_request,
       (SELECT arg_max((m.CPUs, m.Memory), (m.time, m.CPUs, m.Memory)) FROM machine_events m
        WHERE m.machine_ID = s.machine_ID AND m.CPUs IS NOT NULL AND m.time <= s.time)[1] AS machine_CPUs,
       (SELECT arg_max((m.CPUs, m.Memory), (m.time, m.CPUs, m.Memory)) FROM machine_events m
        WHERE m.machine_ID = s.machine_ID AND m.CPUs IS NOT NULL AND m.time <= s.time)[2] AS machine_Memory,
       COALESCE((SELECT arg_max(m.event_type = 1, (m.time, m.event_type = 1)) FROM machine_events m
                 WHERE m.machine_ID = s.machine_ID AND m.time <= s.time), false) AS removed
FROM s"""

EVICTIONS_BY_ATTRIBUTE_SQL = f"""WITH cur AS ({MACHINE_ATTRIBUTES_CURRENT_SQL}),
ev AS (SELECT machine_ID, count(*) AS n FROM task_events WHERE event_type = 2 AND machine_ID IS NOT NULL GROUP BY ALL)
SELECT attribute_name, attribute_value, count(DISTINCT cur.machine_ID) AS machines,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS evictions,
       COALESCE(sum(n), 0) / count(DISTINCT cur.machine_ID) AS evictions_per_machine
FROM cur LEFT JOIN ev USING (machine_ID) GROUP BY attribute_name, attribute_value"""

MACHINE_CHURN_SERIES_SQL = f"""SELECT CAST(floor(time / 3600000000) AS BIGINT) * 3600000000 AS hour_start,
       count(*) FILTER (event_type = 0) AS added, count(*) FILTER (event_type = 1) AS removed,
       count(*) FILTER (event_type = 2) AS updated, count(DISTINCT machine_ID) AS machines
FROM machine_events WHERE time NOT IN (0, {_MAX}) GROUP BY 1"""

JOB_EVENT_SERIES_SQL = f"""SELECT CAST(floor(time / 300000000) AS BIGINT) * 300000000 AS period_start,
       count(*) FILTER (event_type = 0) AS submitted, count(*) FILTER (event_type = 1) AS scheduled,
       count(*) FILTER (event_type = 4) AS finished, count(*) FILTER (event_type = 3) AS failed,
       count(*) FILTER (event_type = 5) AS killed, count(*) FILTER (event_type = 2) AS evicted,
       count(*) FILTER (event_type = 6) AS lost, count(*) AS all_events
FROM job_events WHERE time NOT IN (0, {_MAX}) GROUP BY 1"""

MACHINE_EXCESS_FAILURES_SQL = """WITH ended AS (
  SELECT DISTINCT * FROM task_events WHERE machine_ID IS NOT NULL AND event_type BETWEEN 2 AND 6
),
rated AS (
  SELECT machine_ID, job_ID, CAST(event_type IN (2, 3, 5) AS INTEGER) AS failed,
         avg(CAST(event_type IN (2, 3, 5) AS INTEGER)) OVER (PARTITION BY job_ID) AS rate
  FROM ended
)
SELECT machine_ID, count(*) AS endings, count(DISTINCT job_ID) AS jobs, CAST(sum(failed) AS BIGINT) AS failures,
       sum(rate) AS expected_failures, CASE WHEN sum(rate) > 0 THEN sum(failed) / sum(rate) END AS failure_ratio
FROM rated GROUP BY machine_ID"""

REPLAY_TRACE_TO_METRICS_SQL = """SELECT machine_ID, job_ID, 4 * count(*) AS total_events,
       4 * count(*) FILTER (event_type = 3) AS fail_count, 4 * count(*) FILTER (event_type = 2) AS evict_count,
       4 * count(*) FILTER (event_type = 5) AS kill_count,
       4 * count(*) FILTER (event_type IN (2, 3, 5)) AS total_fail_count,
       count(*) FILTER (event_type IN (2, 3, 5)) / count(*) AS fail_rate
FROM task_events WHERE machine_ID IS NOT NULL GROUP BY machine_ID, job_ID"""

# Machines in the cluster from one of their events to the next, with their latest known capacity.
_PRESENT = """present AS (
  SELECT * FROM (
    SELECT machine_ID, time AS a, lead(time) OVER w AS b, removed,
           last_value(cpu IGNORE NULLS) OVER w AS cpu, last_value(mem IGNORE NULLS) OVER w AS mem
    FROM (SELECT machine_ID, time, max(event_type = 1) AS removed, max(CPUs) AS cpu, max(Memory) AS mem FROM machine_events GROUP BY ALL)
    WINDOW w AS (PARTITION BY machine_ID ORDER BY time)
  ) WHERE NOT removed
)"""

CLUSTER_LOAD_SERIES_SQL = f"""WITH {_PRESENT},
periods AS (SELECT 600000000 + 300000000 * i AS p FROM range(36) r(i)),
offered AS (
  SELECT p, count(machine_ID) AS machines, coalesce(sum(CAST(cpu AS DOUBLE)), 0) AS cpu, coalesce(sum(CAST(mem AS DOUBLE)), 0) AS mem
  FROM periods LEFT JOIN present ON a <= p AND (b IS NULL OR p < b) GROUP BY p
),
attempts AS (
  SELECT s.time AS a, (SELECT min(e.time) FROM task_events e WHERE e.event_type BETWEEN 2 AND 6 AND e.time >= s.time
                       AND e.job_ID = s.job_ID AND e.task_index = s.task_index AND e.machine_ID = s.machine_ID) AS b,
         CPU_request AS cpu, memory_request AS mem
  FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 1 AND machine_ID IS NOT NULL) s
),
measured AS (
  SELECT start_time AS a, end_time AS b, CPU_rate AS cpu, canonical_memory_usage AS mem
  FROM (SELECT DISTINCT * FROM task_usage) WHERE end_time > start_time
),
shares AS (
  SELECT p, kind, cpu, mem, greatest(0, least(coalesce(b, p + 300000000), p + 300000000) - greatest(a, p)) / 300000000 AS share
  FROM periods, (SELECT 'asked' AS kind, * FROM attempts UNION ALL SELECT 'used', * FROM measured)
  WHERE a < p + 300000000
),
loads AS (
  SELECT p, sum(cpu * share) FILTER (kind = 'asked') AS asked_cpu, sum(mem * share) FILTER (kind = 'asked') AS asked_mem,
         sum(cpu * share) FILTER (kind = 'used') AS used_cpu, sum(mem * share) FILTER (kind = 'used') AS used_mem
  FROM shares GROUP BY p
)
SELECT CAST(p AS BIGINT) AS period_start, machines, cpu AS cpu_capacity, mem AS memory_capacity,
       coalesce(asked_cpu, 0) AS cpu_requested, coalesce(asked_mem, 0) AS memory_requested,
       coalesce(used_cpu, 0) AS cpu_used, coalesce(used_mem, 0) AS memory_used
FROM offered LEFT JOIN loads USING (p)"""

JOB_LOST_WORK_SQL = """WITH work AS (
  SELECT job_ID, coalesce(CAST(CPU_rate AS DOUBLE) * (end_time - start_time) / 1000000, 0) AS cpu,
         (SELECT arg_min(e.event_type, (e.time, -e.event_type)) FROM task_events e WHERE e.event_type BETWEEN 2 AND 6
          AND e.time >= u.end_time AND e.job_ID = u.job_ID AND e.task_index = u.task_index AND e.machine_ID = u.machine_ID) AS outcome
  FROM (SELECT DISTINCT * FROM task_usage) u WHERE end_time > start_time
),
jobs AS (
  SELECT job_ID, sum(cpu) AS cpu_seconds, coalesce(sum(cpu) FILTER (outcome = 3), 0) AS fail_cpu_seconds,
         coalesce(sum(cpu) FILTER (outcome = 2), 0) AS evict_cpu_seconds, coalesce(sum(cpu) FILTER (outcome = 5), 0) AS kill_cpu_seconds
  FROM work GROUP BY job_ID
)
SELECT *, (fail_cpu_seconds + evict_cpu_seconds + kill_cpu_seconds) / nullif(cpu_seconds, 0) AS lost_share FROM jobs"""

CROSS_CHECK_TRACE_TABLES_SQL = f"""WITH {_PRESENT}
SELECT 'task_job' AS rule, count(*) AS checked, count(*) FILTER (job_ID NOT IN (SELECT job_ID FROM job_events)) AS violations FROM task_events
UNION ALL
SELECT 'task_machine', count(*), count(*) FILTER (NOT EXISTS (
         SELECT 1 FROM present p WHERE p.machine_ID = t.machine_ID AND a <= t.time AND (b IS NULL OR t.time < b)))
FROM task_events t WHERE event_type = 1 AND machine_ID IS NOT NULL
UNION ALL
SELECT 'usage_task', count(*), count(*) FILTER (NOT EXISTS (
         SELECT 1 FROM task_events e WHERE e.event_type = 1 AND e.job_ID = u.job_ID AND e.task_index = u.task_index
         AND e.machine_ID = u.machine_ID AND e.time <= u.start_time))
FROM task_usage u
UNION ALL
SELECT 'constraint_task', count(*), count(*) FILTER ((job_ID, task_index) NOT IN (SELECT (job_ID, task_index) FROM task_events)) FROM task_constraints
UNION ALL
SELECT 'attribute_machine', count(*), count(*) FILTER (machine_ID NOT IN (SELECT machine_ID FROM machine_events)) FROM machine_attributes"""

CONSTRAINT_ELIGIBLE_MACHINES_SQL = f"""WITH {_PRESENT},
held AS (
  SELECT * FROM (
    SELECT machine_ID, attribute_name, v, deleted, time AS a, lead(time) OVER (PARTITION BY machine_ID, attribute_name ORDER BY time) AS b
    FROM (SELECT machine_ID, attribute_name, time, bool_or(attribute_deleted) AS deleted,
                 max(attribute_value) FILTER (attribute_deleted = (SELECT bool_or(x.attribute_deleted) FROM machine_attributes x
                   WHERE x.machine_ID = m.machine_ID AND x.attribute_name = m.attribute_name AND x.time = m.time)) AS v
          FROM machine_attributes m GROUP BY ALL)
  ) WHERE NOT deleted
),
asked AS (SELECT DISTINCT job_ID, task_index, time, comparison_operator AS op, attribute_name, attribute_value AS want FROM task_constraints),
met AS (
  SELECT q.*, p.machine_ID, h.v,
         CASE op WHEN 0 THEN CASE WHEN want IS NULL THEN h.machine_ID IS NULL ELSE h.v = want END
                 WHEN 1 THEN CASE WHEN want IS NULL THEN h.machine_ID IS NOT NULL ELSE h.v IS DISTINCT FROM want END
                 WHEN 2 THEN TRY_CAST(h.v AS BIGINT) < TRY_CAST(want AS BIGINT)
                 ELSE TRY_CAST(h.v AS BIGINT) > TRY_CAST(want AS BIGINT) END AS fits
  FROM asked q LEFT JOIN present p ON p.a <= q.time AND (p.b IS NULL OR q.time < p.b)
  LEFT JOIN held h ON h.machine_ID = p.machine_ID AND h.attribute_name = q.attribute_name AND h.a <= q.time AND (h.b IS NULL OR q.time < h.b)
),
machines AS (
  SELECT job_ID, task_index, time, machine_ID, count(*) AS n, coalesce(bool_and(coalesce(fits, false)), false) AS fits FROM met GROUP BY ALL
)
SELECT job_ID, task_index, time, max(n) AS constraints, count(machine_ID) FILTER (fits) AS eligible_machines FROM machines GROUP BY ALL"""
