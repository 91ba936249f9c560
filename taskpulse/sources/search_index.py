"""Metric records as bulk requests to a search index.

Each document carries its ``doc_id`` as its ID, so a request that is sent again
replaces its documents by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.schemas import METRIC_COLUMNS

REQUEST_DOCUMENTS = 1_000
REQUEST_BYTES = 1 << 20
BUCKET_RECORDS = 100_000


def bulk_documents(
    records: DataFrame, most_documents: int = REQUEST_DOCUMENTS, most_bytes: int = REQUEST_BYTES
) -> DataFrame:
    """``(index_name, doc_id, request, document)``: each record as JSON, and the request that carries it.

    A request serves one index and stays within both limits.  Records are dealt to
    buckets by a hash of their ID and cut into requests inside each bucket.  A
    document of more than half the bytes travels alone; one beyond the limit is
    an error.
    """
    buckets = max(1, -(-records.count() // BUCKET_RECORDS))
    body = F.to_json(F.struct(*METRIC_COLUMNS), {"ignoreNullFields": "false"})
    docs = records.select("index_name", "doc_id", body.alias("document")).withColumn("_bytes", F.octet_length("document"))
    docs = docs.withColumn("_alone", F.col("_bytes") > most_bytes // 2)
    docs = docs.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    order = Window.partitionBy("index_name", "_bucket", "_alone").orderBy("doc_id")
    before = F.sum("_bytes").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bytes")
    place = F.row_number().over(order) - 1
    # Documents that begin in the same half of the limit fit together, as none is longer than the other half.
    cut = F.concat_ws(
        "-",
        F.floor(place / F.when(F.col("_alone"), 1).otherwise(most_documents)),
        F.floor(before / (most_bytes // 2)),
    )
    kind = F.when(F.col("_alone"), "long").otherwise("bulk")
    fits = F.when(F.col("_bytes") <= most_bytes, F.col("document")).otherwise(
        F.raise_error(F.concat(F.lit("document too long for a request: "), F.substring("doc_id", 1, 200)))
    )
    request = F.concat_ws("/", "index_name", kind, "_bucket", cut)
    return docs.select("index_name", "doc_id", request.alias("request"), fits.alias("document"))


def bulk_bodies(documents: DataFrame) -> DataFrame:
    """``(index_name, request, body)``: per document a line that names its ID, then the document's line."""
    action = F.to_json(F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index")))
    lines = F.concat(action, F.lit("\n"), "document", F.lit("\n"))
    return documents.groupBy("index_name", "request").agg(F.array_join(F.collect_list(lines), "").alias("body"))
