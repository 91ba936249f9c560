"""Parsing of task-event lines and the flagship metrics on hand-made lines."""

import datetime as dt

from pyspark.sql import functions as F

from taskpulse.functions.columns import time_label
from taskpulse.operators.events import classify_records, parse_events, quarantine
from taskpulse.operators.metrics import failure_metrics

BASE = 1704067200000


def topic(spark, lines):
    rows = [(0, i, dt.datetime(2024, 1, 1), v if isinstance(v, bytes) else v.encode()) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "msg_partition long, msg_offset long, msg_ts timestamp, value binary")


# Made-up task-event lines for the test: float-formatted IDs, window edges, missing keys,
# short and long lines, a bad type, a bad time and an empty line.
GOLDEN = [
    f"{BASE},,6000000001,0,101.0,1,uA=,2,9,0.0125,0.0159,0.0004,0",
    f"{BASE + 10000},,6000000001,0,101.0,3,uA=,2,9,0.0125,0.0159,0.0004,0",
    f"{BASE + 29999},,6000000001,1,101,2,uA=,2,9,0.0125,0.0159,0.0004,1",
    f"{BASE + 30000},,6000000001,2,101,5,uA=,2,9,,,,",
    f"{BASE + 40000},,6000000001,3,,0,uA=,2,9,0.0125,0.0159,0.0004,0",
    f"{BASE + 40000},,,3,101,3,uA=,2,9,0.0125,0.0159,0.0004,0",
    f"{BASE + 45000},2.0,6000000002,0,102,4",
    f"{BASE + 50000},,6000000002,1,102,x,uB=,0,0,0.1,0.1,0.1,0,extra",
    "oops,,6000000002,1,102,3,uB=,0,0,0.1,0.1,0.1,0",
    "",
]


def test_fields_are_typed_by_position(spark):
    rows = {r.msg_offset: r for r in parse_events(topic(spark, GOLDEN)).collect()}
    first = rows[0]
    assert first.time == BASE and first.machine_ID == 101 and first.job_ID == 6000000001
    assert abs(first.CPU_request - 0.0125) < 1e-7
    assert first.different_machines_restriction is False
    assert first.time_ts == dt.datetime(2024, 1, 1)
    assert rows[2].different_machines_restriction is True
    assert rows[3].CPU_request is None and rows[3].different_machines_restriction is None
    assert rows[6].missing_info == 2 and rows[6].user is None
    assert rows[7].event_type is None and rows[7].different_machines_restriction is False
    assert rows[8].time is None and rows[8].time_ts is None
    assert all(v is None for k, v in rows[9].asDict().items() if k not in ("msg_partition", "msg_offset"))


def test_number_rules(spark):
    # Made-up field values covering the integer, float and boolean rules.
    line = " +7 , 3.9,-0.5,99999999999999999999,1e3,\t12\r,1.5.2,0x10, 3 ,1E-2,.5,nan,TRUE"
    r = parse_events(topic(spark, [line])).first()
    assert (r.time, r.missing_info, r.job_ID, r.task_index) == (7, 3, 0, None)
    assert r.machine_ID is None and r.event_type == 12 and r.scheduling_class is None
    assert r.priority == 3
    assert abs(r.CPU_request - 0.01) < 1e-9 and r.memory_request == 0.5 and r.disk_space_request is None
    assert r.different_machines_restriction is True


def test_golden_metrics(spark):
    rows = failure_metrics(parse_events(topic(spark, GOLDEN))).collect()
    assert len(rows) == 9
    got = {(r.window_start, r.machine_ID): r for r in rows}
    first = got[("2023-12-31T23:58:30.000Z", 101)]
    assert (first.total_events, first.fail_count, first.evict_count, first.kill_count) == (3, 1, 1, 0)
    assert abs(first.fail_rate - 2 / 3) < 1e-12
    assert first.doc_id == "2023-12-31T23:58:30.000Z_101_6000000001"
    assert first.window_end == "2024-01-01T00:00:30.000Z"
    for start in ("2023-12-31T23:59:00.000Z", "2023-12-31T23:59:30.000Z", "2024-01-01T00:00:00.000Z"):
        r = got[(start, 101)]
        assert (r.total_events, r.fail_count, r.evict_count, r.kill_count, r.fail_rate) == (4, 1, 1, 1, 0.75)
    last = got[("2024-01-01T00:00:30.000Z", 101)]
    assert (last.total_events, last.kill_count, last.fail_rate) == (1, 1, 1.0)
    assert sum(r.total_events for r in rows if r.machine_ID == 102) == 8
    assert sum(r.total_events for r in rows) == 4 * 6


def test_labels_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800000,)], "ms long")
        label = df.select(time_label(F.timestamp_millis("ms")).alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert label == "2024-03-10T02:30:00.000Z"


def test_quarantine_reasons(spark):
    # Made-up malformed lines, one per quarantine rule, plus a good one.
    lines = [
        "  \t ",
        "1,2,3",
        f"{BASE},,6000000001,0,101,1,u,2,,0.1,0.1,0.1,0",
        f"{BASE},,6000000001,0,101,9,u,2,1,0.1,0.1,0.1,0",
        f"{BASE},,6000000001,0,101,1,u,2,1,0.1,0.1,0.1,0",
    ]
    bad = {r.msg_offset: r for r in quarantine(classify_records(topic(spark, lines))).collect()}
    assert bad[0].reason == "empty" and bad[0].field_count == 1 and bad[0].line == ""
    assert bad[1].reason == "field_count" and bad[1].field_count == 3
    assert bad[2].reason == "missing_mandatory"
    assert bad[3].reason == "bad_event_type"
    assert 4 not in bad
