"""Replay of the trace: gaps, re-timing and lines that parse back to the row."""

import datetime as dt

from pyspark.sql import functions as F

from taskpulse.operators.events import parse_events
from taskpulse.operators.timing import replay_lines, replay_messages, retime_events, trace_event_gaps
from taskpulse.plans import replay_jobs, trace_jobs
from taskpulse.schemas import trace_schema
from taskpulse.sources.logs import read_log


def trace(spark, times):
    rows = [(t, None, 6000000001, i, 7 if i % 2 else None, 1, "u=", 2, 9, 0.25, None, 0.001, i % 3 == 0)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, trace_schema("task_events"))


def test_retime_stretches_short_gaps_and_caps_long_ones(spark):
    df = trace(spark, [100, 100, 105, 103, 2_000_103, 4_000_104])
    out = retime_events(df, start_ms=0, rate=1.0, buckets=3).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(6))
    ms = [r.time_ms for r in out]
    # Trace order sorts the times: 100, 100, 103, 105, 2000103, 4000104.
    assert ms[:5] == [0, 0, 3, 5, 2_000_003]
    assert 1000 <= ms[5] - ms[4] <= 2000


def test_rate_divides_delays(spark):
    df = trace(spark, [0, 10, 30, 31])
    out = [r.time_ms for r in retime_events(df, start_ms=1000, rate=4.0).orderBy("seq").collect()]
    assert out == [1000, 1002, 1007, 1007]


def test_gaps_sum_to_span(spark):
    df = trace(spark, [5, 0, 9223372036854775807, 40, 40, 12])
    rows = trace_event_gaps(df, buckets=2).orderBy("seq").collect()
    assert [r.time for r in rows] == [0, 5, 12, 40, 40, 9223372036854775807]
    assert rows[-1].gap_us is None
    assert sum(r.gap_us for r in rows[:-1]) == rows[-1].time - rows[0].time


def test_lines_parse_back_to_the_row(spark):
    df = trace(spark, [100, 2_000_200, 2_000_300])
    lines = replay_lines(retime_events(df, start_ms=1704067200000))
    msgs = replay_messages(lines).select(F.lit(0).cast("long").alias("msg_partition"), F.col("seq").alias("msg_offset"), "value", "time_ms")
    parsed = parse_events(msgs, keep=("msg_offset", "time_ms")).orderBy("msg_offset").collect()
    src = df.orderBy("time").collect()
    for p, s in zip(parsed, src):
        assert p.time == p.time_ms
        for c in ("job_ID", "task_index", "machine_ID", "event_type", "user", "priority", "different_machines_restriction"):
            assert getattr(p, c) == getattr(s, c), c
        assert p.CPU_request == s.CPU_request and p.memory_request == s.memory_request
        assert p.disk_space_request == s.disk_space_request
    assert parsed[0].time_ts == dt.datetime(2024, 1, 1)


def test_log_and_topic_hold_the_same_replay(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(trace_jobs, "scratch_path", lambda _, name: str(tmp_path / name))
    lines = trace_jobs.replay_trace_to_log(spark, small_dir, start_ms=1000, rate=2.0).orderBy("seq").collect()
    messages = trace_jobs.replay_trace_to_topic(spark, small_dir, start_ms=1000, rate=2.0).orderBy("seq").collect()
    assert len(lines) == spark.read.parquet(f"{small_dir}/task_events.parquet").count()
    assert [r.seq for r in lines] == list(range(len(lines)))
    times = [r.time_ms for r in lines]
    assert times[0] == 1000 and times == sorted(times)
    assert [(r.seq, r.time_ms, r.line.encode()) for r in lines] == [(r.seq, r.time_ms, bytes(r.value)) for r in messages]
    assert sorted(r.value for r in read_log(spark, str(tmp_path / "event_log")).collect()) == sorted(r.line for r in lines)


def test_a_longer_log_is_counted_in_more_steps(spark, tmp_path, monkeypatch):
    trace(spark, [i * 40_000 for i in range(40)]).write.parquet(str(tmp_path / "task_events.parquet"))
    monkeypatch.setattr(replay_jobs, "STEP_ROWS", 25)
    found = replay_jobs.replay_trace_to_metrics(spark, str(tmp_path), str(tmp_path / "state"), steps=1).collect()
    assert len([n for n in (tmp_path / "state" / "publish" / "commits").iterdir() if n.name.isdigit()]) == 2
    # Half of the rows name a machine, and every event lies in four windows.
    assert [(r.machine_ID, r.job_ID, r.total_events, r.fail_count) for r in found] == [(7, 6000000001, 80, 0)]
