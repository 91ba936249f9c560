"""Bulk requests stay within their limits and carry every record once."""

import json

from pyspark.sql import functions as F

from taskpulse.plans.store_jobs import read_current_metrics
from taskpulse.sources.search_index import bulk_bodies, bulk_documents


def test_requests_hold_every_record_within_limits(spark, small_dir):
    records = read_current_metrics(spark, small_dir)
    want = {(r.index_name, r.doc_id): r for r in records.collect()}
    docs = bulk_documents(records, most_documents=7, most_bytes=2_000).cache()
    rows = docs.collect()
    assert len(rows) == len(want)
    for row in rows:
        stored = want[row.index_name, row.doc_id].asDict()
        assert json.loads(row.document) == {k: v for k, v in stored.items() if k not in ("index_name", "batch_id")}
    sizes = docs.groupBy("request").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("document")).alias("bytes"), F.count_distinct("index_name").alias("i")
    )
    assert sizes.where("n > 7 OR bytes > 2000 OR i > 1").isEmpty()
    body = bulk_bodies(docs).first().body.splitlines()
    assert len(body) % 2 == 0
    assert [json.loads(x)["index"]["_id"] for x in body[::2]] == [json.loads(x)["doc_id"] for x in body[1::2]]
