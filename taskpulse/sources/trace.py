"""The cluster trace as headerless CSV part files, read by declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.functions.parsing import cast_field
from taskpulse.schemas import TRACE_TABLES, column_names, trace_schema

PART_NUMBER = r"part-([0-9]+)-of-[0-9]+"
GZIP_BYTES_PER_TASK = 16_000_000


def part_number(column: str = "source_file"):
    """The NNNNN of a ``part-NNNNN-of-MMMMM.csv.gz`` file name, as a long."""
    return F.regexp_extract(F.col(column), PART_NUMBER, 1).try_cast(T.LongType())


def read_trace(spark: SparkSession, table: str, path: str, parts: tuple[int, int] | None = None) -> DataFrame:
    """Read one trace table from headerless CSV (``.csv`` or ``.csv.gz``) by position.

    Every field is read as text and cast by its declared format, so a bad
    value becomes NULL and integers written as ``101.0`` keep their value.
    ``source_file`` names the part file of each row; ``parts=(lo, hi)``
    keeps only part files numbered ``lo`` to ``hi``, filtering on file
    metadata so other files are not read.  A table of a single part file is
    read whole, whatever the range.  A missing path is an error.

    A gzip file can only be unpacked by one task, so the lines of large ones
    are dealt to all tasks before they are parsed.
    """
    schema = trace_schema(table)
    name = F.col("_metadata.file_name").alias("source_file")
    lines = spark.read.text(path).select("value", name)
    files = spark.read.format("binaryFile").load(path).select("length", name)
    if parts is not None and len(lines.inputFiles()) > 1:
        chosen = part_number().between(*parts)
        lines, files = lines.where(chosen), files.where(chosen)
    text = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    fields = F.from_csv("value", text, {"mode": "PERMISSIVE", "quote": '"', "escape": '"'})
    filled = F.col("value").rlike(r"[^\x00-\x20]")
    raw = _deal_lines(lines, files).where(filled).select(fields.alias("fields"), "source_file").select("fields.*", "source_file")
    given = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields}
    return raw.select(*[cast_field(given[f.name], f.dataType).alias(f.name) for f in schema.fields], "source_file")


def _deal_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines, shared by all tasks if a gzip file is more than one task's even share of them."""
    packed = F.when(F.col("source_file").endswith(".gz"), F.col("length"))
    largest, total = files.agg(F.max(packed), F.sum("length")).first()
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if largest is None or largest <= max(GZIP_BYTES_PER_TASK, total / cores):
        return lines
    tasks = max(cores, -(-total // GZIP_BYTES_PER_TASK))
    return lines.withColumn("line", F.monotonically_increasing_id()).repartition(tasks, "line")


def import_trace(spark: SparkSession, folder: str, tables: str, parts: tuple[int, int] | None = None) -> DataFrame:
    """Read the CSV files of all six trace tables into typed Parquet tables, and return every row read.

    ``folder`` holds a folder of part files per table, and ``tables`` receives a
    table under the same names.  The result names each row's ``table_name`` and
    ``source_file``; columns of other tables are null.
    """
    rows = None
    for name in TRACE_TABLES:
        path = f"{tables.rstrip('/')}/{name}"
        read_trace(spark, name, f"{folder.rstrip('/')}/{name}", parts).write.parquet(path)
        own = spark.read.parquet(path).select(F.lit(name).alias("table_name"), "source_file", *column_names(name))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    return rows


def select_parts(rows: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose ``source_file`` part number lies in ``[lo, hi]``.

    A table read from a single part file is returned whole, whatever the
    range: the check is one map-side aggregate of the least and greatest
    file name.
    """
    bounds = rows.agg(F.min("source_file").alias("a"), F.max("source_file").alias("b")).first()
    if bounds is not None and bounds["a"] is not None and bounds["a"] == bounds["b"]:
        return rows
    return rows.where(part_number().between(lo, hi))
