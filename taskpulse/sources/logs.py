"""Event logs: folders of headerless CSV text files, one event per LF-terminated line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.functions.parsing import strip_bytes


def append_log(lines: DataFrame, folder: str, files: int | None = None) -> None:
    """Append ``line`` values (in ``seq`` order) as text files to a log folder.

    Rows are range-partitioned by ``seq`` so each file holds one ordered run
    and the file numbering follows the log order.
    """
    n = files or lines.sparkSession.sparkContext.defaultParallelism
    ordered = lines.repartitionByRange(n, "seq").sortWithinPartitions("seq")
    ordered.select("line").write.mode("append").option("lineSep", "\n").text(folder)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a log folder as ``value: string``; only LF ends a line."""
    return spark.read.option("lineSep", "\n").text(folder)


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a log folder as a stream of lines; each file is read once."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder)


def lines_to_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """One unkeyed message per line: its bytes with outer ASCII white space removed."""
    return lines.select(strip_bytes(F.col(column).cast("binary")).alias("value"))
