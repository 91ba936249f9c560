"""The task-event topic: Kafka in production, a Parquet topic table where there is no broker.

Both shapes carry ``msg_partition``, ``msg_offset``, ``msg_ts`` and the raw
``value`` bytes, so everything downstream is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.schemas import TOPIC_SCHEMA


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of topic records.

    Needs the Spark Kafka connector on the classpath.  Only the value and the
    record coordinates are kept.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        "value",
    )


def kafka_sink(servers: str, topic: str):
    """A ``foreachBatch`` function publishing each batch's ``value`` as unkeyed messages."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )

    return publish


def table_sink(folder: str, keep: Sequence[str] = ()):
    """A ``foreachBatch`` function appending each batch to a topic table, one folder per batch.

    A retried batch overwrites its own folder, so no message lands twice.  Returns
    the number of messages.
    """

    def publish(batch: DataFrame, batch_id: int) -> int:
        return publish_to_table(batch, f"{folder.rstrip('/')}/batch_id={int(batch_id)}", keep)

    return publish


def publish_to_table(messages: DataFrame, folder: str, keep: Sequence[str] = ()) -> int:
    """Publish a batch of messages to a topic table and return the number sent.

    The count comes from the written files' footers, so it costs no second
    pass over the data.
    """
    messages.select(*keep, "value").write.mode("overwrite").parquet(folder)
    return messages.sparkSession.read.parquet(folder).count()


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """A topic table as a batch frame."""
    return spark.read.parquet(folder)


def read_topic_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a topic table, in arrival order of the files, as a stream of topic records."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
