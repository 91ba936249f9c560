"""Web archives in which a payload is stored once and later captures refer to it.

The headers of all captures are dealt by payload digest to find the first
capture of each payload.  That one becomes a response record; the others become
revisit records without a payload.  Records are written with fresh headers.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 16 << 20
END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write digests: 20 bits make four letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(captures: DataFrame, least_bytes: int = 0, partitions: int = 1) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` to ``captures (id, url, payload)``.

    Of captures with equal payloads of at least ``least_bytes``, the one with the
    smallest id is the response and the others revisit it.  Payloads are dealt
    once, by id, to ``partitions`` parts.
    """
    headed = captures.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn(
        "payload_digest", base32_sha1(F.col("payload"))
    )
    headers = headed.select("id", "payload_bytes", "payload_digest")
    shared = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("captures")
    )
    revisits = headers.join(shared.where("captures > 1"), "payload_digest").where("id > refers_to AND payload_bytes >= " + str(least_bytes))
    found = revisits.select("id", "refers_to").distinct()
    return headed.repartition(partitions, "id").join(found, "id", "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    )


def _one_line(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x00-\x20\x7f]+", "%20")


def _record(written_at: str) -> Column:
    """The record as text; the writer's line separator adds the two line ends after it.

    A response holds an HTTP message, whose head is made anew like the record's own.
    """
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:capture:"), c.cast("string"), F.lit(">"))
    size = F.col("payload_bytes").cast("string")
    message = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.lit(written_at)),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", _one_line(F.col("url")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", size),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))), line("WARC-Profile", F.lit(profile)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.when(revisit, "0").otherwise((F.octet_length(message) + F.col("payload_bytes")).cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.concat(message, F.col("payload").cast("string"))),
    )


def write_archives(
    captures: DataFrame, path: str, written_at: str, id_col: str = "page_id", url_col: str = "url",
    payload_col: str = "html", least_bytes: int = 0,
) -> None:
    """Write one record per capture to gzipped archive files of about 16 MB of payload in the folder ``path``.

    Each file is one gzip stream.  ``written_at`` is the date in the fresh
    headers, such as ``2026-05-04T00:00:00Z``.  A null payload is empty, a null URL leaves its header out.
    Rows without an id can't be referred to and are refused.
    """
    named = captures.select(
        F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a capture has no id"))).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    size = named.agg(F.sum(F.octet_length("payload") + F.lit(600))).first()[0] or 0
    resolved = resolve_revisits(named, least_bytes, max(1, -(-size // FILE_BYTES)))
    resolved.select(_record(written_at).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">")) if urn else None
    for batch in batches:
        for packed in batch.column("content"):
            data, at, rows = zlib.decompress(packed.as_py(), 31), 0, []
            while at < len(data):
                body = data.index(b"\r\n\r\n", at) + 4
                lines = data[at : body - 4].decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"no record begins at byte {at}")
                head = dict(x.split(": ", 1) for x in lines[1:])
                at = body + int(head["Content-Length"])
                kind = head["WARC-Type"]
                payload = data[data.index(b"\r\n\r\n", body) + 4 : at] if kind == "response" else None
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
                if payload is not None and (size != len(payload) or digest != b32encode(sha1(payload).digest()).decode()):
                    raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
                rows.append((
                    number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind, number(head.get("WARC-Refers-To")),
                    digest, size, payload,
                ))
                at += len(END)
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives that ``write_archives`` made; revisits have a null payload.

    A payload that differs from the length or digest in its header stops the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    schema = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return files.mapInArrow(_parsed, schema)
