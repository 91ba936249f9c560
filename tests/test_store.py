"""The keyed metrics store: retries and re-applied batches change nothing."""

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from taskpulse.plans import store_jobs
from taskpulse.plans.upkeep import read_hourly_totals, roll_up_old_metrics
from taskpulse.schemas import LIVE_TARGET
from taskpulse.sources import metrics_store
from taskpulse.sources.metrics_store import (
    compact_metric_store,
    current_metrics,
    metric_sink,
    read_metric_store,
    upsert_corrections,
    write_metric_batch,
    write_metric_versions,
)
from taskpulse.sources.tables import read_table


def fresh(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"{name}-{uuid.uuid4().hex}")


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_apply_is_idempotent_and_grouping_free(spark, data_dir):
    docs = read_table(spark, data_dir, "metric_docs")
    once = fresh(spark, "store")
    write_metric_versions(docs, once)
    first = snapshot(current_metrics(read_metric_store(spark, once)))
    write_metric_versions(docs, once)
    assert snapshot(current_metrics(read_metric_store(spark, once))) == first
    split = fresh(spark, "store")
    write_metric_versions(docs.where(F.col("batch_id") % 2 == 0), split, name="even")
    write_metric_versions(docs.where(F.col("batch_id") % 2 == 1), split, name="odd")
    write_metric_versions(docs.where(F.col("batch_id") < 5), split, name="again")
    assert snapshot(current_metrics(read_metric_store(spark, split))) == first
    assert len(first) == current_metrics(docs).count()


def test_batch_retry_overwrites(spark):
    store = fresh(spark, "store")
    rec = spark.createDataFrame(
        [("2024-01-01T00:00:00.000Z", "2024-01-01T00:02:00.000Z", 1, 2, 3, 1, 0, 0, 1, 1 / 3, "d")],
        "window_start string, window_end string, machine_ID long, job_ID long, total_events long, fail_count long, "
        "evict_count long, kill_count long, total_fail_count long, fail_rate double, doc_id string",
    )
    write_metric_batch(rec, store, "t", 4, name="fourth")
    write_metric_batch(rec, store, "t", 4, name="fourth")
    assert read_metric_store(spark, store).count() == 1


def record(spark, doc_id, total):
    row = ("2024-01-01T00:00:00.000Z", "2024-01-01T00:02:00.000Z", 1, 2, total, 1, 0, 0, 1, 1 / total, doc_id)
    return spark.createDataFrame(
        [row],
        "window_start string, window_end string, machine_ID long, job_ID long, total_events long, fail_count long, "
        "evict_count long, kill_count long, total_fail_count long, fail_rate double, doc_id string",
    )


def totals(spark, store):
    return {r.doc_id: r.total_events for r in current_metrics(read_metric_store(spark, store), "*").collect()}


def test_disjoint_bulk_writes_keep_all_records(spark, data_dir):
    docs = read_table(spark, data_dir, "metric_docs")
    store = fresh(spark, "store")
    for half in (0, 1):
        write_metric_versions(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half), store)
    assert snapshot(current_metrics(read_metric_store(spark, store))) == snapshot(current_metrics(docs))


def test_streams_and_bulk_writes_share_a_target(spark):
    store = fresh(spark, "store")
    write_metric_batch(record(spark, "bulk", 3), store, "t", 0)
    first = metric_sink(store, "t", "/checkpoints/a")
    first(record(spark, "a", 4), 0)
    first(record(spark, "a", 5), 1)
    write_metric_batch(record(spark, "bulk2", 7), store, "t", 0)
    metric_sink(store, "t", "/checkpoints/a")(record(spark, "a", 5), 1)  # a retry after a restart
    assert totals(spark, store) == {"bulk": 3, "a": 5, "bulk2": 7}
    metric_sink(store, "t", "/checkpoints/b")(record(spark, "a", 9), 0)  # a new checkpoint on the old store
    assert totals(spark, store) == {"bulk": 3, "a": 9, "bulk2": 7}


def test_compaction_keeps_current_records(spark, data_dir):
    docs = read_table(spark, data_dir, "metric_docs")
    store = fresh(spark, "store")
    write_metric_versions(docs, store)
    before = snapshot(current_metrics(read_metric_store(spark, store)))
    middle = docs.agg(F.median("batch_id")).first()[0]
    compact_metric_store(spark, store, int(middle))
    partly = snapshot(read_metric_store(spark, store))
    expected = snapshot(current_metrics(docs.where(F.col("batch_id") <= int(middle))).union(docs.where(F.col("batch_id") > int(middle)).select("index_name", "doc_id", "batch_id", *[c for c in read_metric_store(spark, store).columns[3:]]).distinct()))
    assert partly == expected
    compact_metric_store(spark, store, int(middle))
    assert snapshot(read_metric_store(spark, store)) == partly
    compact_metric_store(spark, store)
    assert snapshot(read_metric_store(spark, store)) == before


def test_unfinished_writes_are_not_seen(spark, monkeypatch):
    store = fresh(spark, "store")
    write_metric_batch(record(spark, "a", 4), store, "t", 0)

    def cut_off(*args):
        raise RuntimeError("stopped before the manifest")

    with monkeypatch.context() as patch:
        patch.setattr(metrics_store, "_put_manifest", cut_off)
        for write in (lambda: write_metric_batch(record(spark, "a", 9), store, "t", 1), lambda: compact_metric_store(spark, store)):
            with pytest.raises(RuntimeError):
                write()
    assert totals(spark, store) == {"a": 4} and read_metric_store(spark, store).count() == 1
    assert compact_metric_store(spark, store) and totals(spark, store) == {"a": 4}


def test_every_repair_outranks_what_came_before(spark):
    store = fresh(spark, "store")
    sink = metric_sink(store, "t", "/checkpoints/a")
    sink(record(spark, "a", 10), 0)
    upsert_corrections(record(spark, "a", 20), store, "t")
    for batch_id in range(1, 4):
        sink(record(spark, "a", 20 + batch_id), batch_id)
    upsert_corrections(record(spark, "a", 99), store, "t", name="second")
    assert totals(spark, store) == {"a": 99}
    compact_metric_store(spark, store)
    upsert_corrections(record(spark, "a", 50), store, "t", name="second")  # a retry
    assert totals(spark, store) == {"a": 99}
    upsert_corrections(record(spark, "a", 100), store, "t")  # a repair after the compaction
    assert totals(spark, store) == {"a": 100}


def test_commits_of_several_days_survive_a_compaction_beside_them(spark, monkeypatch):
    store = fresh(spark, "store")
    days = record(spark, "a", 1).withColumn("index_name", F.lit("t")).withColumn("batch_id", F.lit(0).cast("long"))
    later = days.withColumns({"window_start": F.lit("2024-01-02T00:00:00.000Z"), "doc_id": F.lit("b")})
    write_metric_batch(record(spark, "c", 3), store, "t", 0)
    replace = metrics_store._replace

    def meanwhile(*args):
        write_metric_versions(days.union(later.select(days.columns)), store)
        return replace(*args)

    monkeypatch.setattr(metrics_store, "_replace", meanwhile)
    assert compact_metric_store(spark, store)
    assert totals(spark, store) == {"a": 1, "b": 1, "c": 3} and read_metric_store(spark, store).count() == 3


def test_one_of_two_compactions_at_a_time_counts(spark, monkeypatch):
    store = fresh(spark, "store")
    write_metric_batch(record(spark, "a", 1), store, "t", 0)
    write_metric_batch(record(spark, "a", 2), store, "t", 1)
    replace = metrics_store._replace

    def meanwhile(*args):
        monkeypatch.setattr(metrics_store, "_replace", replace)
        assert compact_metric_store(spark, store)
        return replace(*args)

    monkeypatch.setattr(metrics_store, "_replace", meanwhile)
    assert not compact_metric_store(spark, store)
    assert totals(spark, store) == {"a": 2} and read_metric_store(spark, store).count() == 1


def test_writers_at_the_same_time_lose_nothing(spark):
    store = fresh(spark, "store")
    with ThreadPoolExecutor(6) as pool:
        written = [pool.submit(write_metric_batch, record(spark, f"d{k}", k + 1), store, "t", k) for k in range(12)]
        merged = [pool.submit(compact_metric_store, spark, store) for _ in range(3)]
        for job in [*written, *merged]:
            job.result()
    assert totals(spark, store) == {f"d{k}": k + 1 for k in range(12)}


def test_recent_reads_skip_the_folders_of_older_days(spark, data_dir, capsys):
    store = store_jobs.stored_versions(spark, data_dir)
    old = record(spark, "old", 5).withColumn("window_start", F.lit("2026-05-01T00:00:00.000Z"))
    write_metric_batch(old, store, LIVE_TARGET, 0)
    compact_metric_store(spark, store)
    recent = store_jobs.recent_failures(spark, data_dir, store=store)
    assert snapshot(recent) == snapshot(store_jobs.recent_failures(spark, data_dir))
    recent.explain("formatted")
    filters = re.search(r"PartitionFilters: \[(.*)\]", capsys.readouterr().out)[1]
    assert "window_date" in filters and ">= 2026-05-04" in filters and "index_name" in filters, filters


def test_old_records_become_totals_once(spark, data_dir):
    store, kept = store_jobs.stored_versions(spark, data_dir), fresh(spark, "totals")
    before = "2026-05-04T02:00:00.000Z"
    other = snapshot(current_metrics(read_metric_store(spark, store), "*").where(~((F.col("index_name") == LIVE_TARGET) & (F.col("window_start") < before))))
    roll_up_old_metrics(spark, store, kept, "2026-05-04T01:00:00.000Z")
    first = snapshot(read_hourly_totals(spark, kept))
    roll_up_old_metrics(spark, store, kept, before)
    found = snapshot(read_hourly_totals(spark, kept))
    assert first and set(first) < set(found)
    roll_up_old_metrics(spark, store, kept, before)
    assert snapshot(read_hourly_totals(spark, kept)) == found == snapshot(store_jobs.roll_up_metric_store(spark, data_dir))
    assert snapshot(current_metrics(read_metric_store(spark, store), "*")) == other
