"""Interleaving sources to target weights by proportionate fair scheduling.

The rows of each source form blocks, and time runs in slots of one block.  While
all sources last, a source of weight w is owed w blocks a slot (weights sum to
one); when a source is used up, the others share its part.  Block j of a source
is released when the source is owed more than j blocks and is due when it is owed
j + 1.  Of the released blocks the one with the earliest deadline goes first,
which keeps every source less than one block from what it is owed at every slot.

Blocks have the same number of rows at any size of table.  The schedule is made and
stored stretch by stretch, from the number of blocks that each source has had, so
it is never held as a whole.  The rows are only ever dealt to blocks by Spark.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.session import scratch_path

BLOCK_ROWS = 32
#: So many slots are scheduled at a time.
STRETCH = 1 << 20
#: Rows of a source are dealt to buckets of about so many rows, or blocks, and each bucket cuts its own blocks.
BUCKET_ROWS = 1 << 12
BUCKET_BLOCKS = 8
#: Sources that don't fill a block are scheduled together in so many bundles.
BUNDLES = 1000
ADDED = ("mix_slot", "mix_release", "mix_deadline")


def owed_curve(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of virtual time, in which each source advances at its weight until it is used up, and their slots."""
    order = np.argsort(blocks / weights, kind="stable")
    used_up = (blocks / weights)[order]
    slots = np.cumsum(blocks[order]) + used_up * (weights.sum() - np.cumsum(weights[order]))
    return np.append(0, used_up), np.append(0, slots)


def fair_schedule(
    blocks: np.ndarray, weights: np.ndarray, given: np.ndarray | None = None, most: int | None = None
) -> tuple[np.ndarray, ...]:
    """Source, block, release and deadline of the block in each slot, given each source's blocks and weight.

    With ``given``, the blocks that each source has had, the schedule goes on from
    there.  It ends after ``most`` slots.
    """
    given = np.zeros(len(blocks), np.int64) if given is None else given
    first, total = int(given.sum()), int(blocks.sum())
    last = total if most is None else min(total, first + most)
    virtual, slots = owed_curve(blocks, weights)
    # Blocks released later than this stretch can wait; one more of each source allows for rounding.
    reached = np.ceil(weights * np.interp(last, slots, virtual)).astype(np.int64) + 1
    here = np.maximum(np.minimum(blocks, reached) - given, 0)
    source = np.repeat(np.arange(len(blocks)), here)
    block = np.arange(len(source)) + np.repeat(given - np.cumsum(here) + here, here)
    # Times that are whole but for the last digits count as whole.
    release = np.floor(np.interp(block / weights[source], virtual, slots) + 1e-6).astype(np.int64)
    deadline = np.ceil(np.interp((block + 1) / weights[source], virtual, slots) - 1e-6).astype(np.int64)
    order = np.lexsort((deadline, release))
    starts, dues, waiting = release[order].tolist(), deadline[order].tolist(), order.tolist()
    ready, at, chosen = [], 0, np.empty(last - first, np.int64)
    for slot in range(first, last):
        while at < len(starts) and starts[at] <= slot:
            heapq.heappush(ready, (dues[at], waiting[at]))
            at += 1
        chosen[slot - first] = heapq.heappop(ready)[1]
    return source[chosen], block[chosen], release[chosen], deadline[chosen]


def stored_schedule(spark: SparkSession, blocks: np.ndarray, weights: np.ndarray) -> DataFrame:
    """The whole schedule as a table of ``number`` (of the source), ``block`` and the added columns."""
    path, given = scratch_path(spark, "schedule"), np.zeros(len(blocks), np.int64)
    while True:
        first = int(given.sum())
        source, block, release, deadline = fair_schedule(blocks, weights, given, STRETCH)
        columns = [source, block, first + np.arange(len(source)), release, deadline]
        stretch = pa.table([pa.array(c, pa.int64()) for c in columns], ["number", "block", *ADDED])
        spark.createDataFrame(stretch).write.mode("append").parquet(path)
        given += np.bincount(source, minlength=len(blocks))
        if given.sum() == blocks.sum():
            return spark.read.schema(", ".join(f"{c} long" for c in stretch.column_names)).parquet(path)


def size_weights(docs: DataFrame, power: float = 0.5, source_col: str = "source") -> DataFrame:
    """``(source, weight)``: rows to a power; below one, small sources weigh more than their share of rows."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _named(source: Column) -> Column:
    """A text for every source, also for null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Place every row of ``docs`` in an interleaving that follows ``weights (source, weight)``.

    Adds ``mix_slot`` (the slot of the row's block), ``mix_release`` and
    ``mix_deadline``.  Rows in the order of ``mix_slot`` meet the weights from the
    start to wherever the first source is used up, and after that the weights of
    the sources left; every row has one place.  A null source is a source of its
    own.  Sources without a positive weight come with the smallest one.  Sources with
    fewer rows than a block share blocks in bundles, which are owed the weights of all
    in them; wherever such rows go, their source is less than a block from what it is
    owed.  Rows are dealt to blocks by a hash of id, so rows without an id share a
    bucket.
    """
    spark, rows = docs.sparkSession, docs.drop(*ADDED)
    keyed = rows.select(F.struct(*rows.columns).alias("row"), F.col(id_col).alias("id"), _named(F.col(source_col)).alias("unit"))
    sources = keyed.groupBy("unit").agg(F.count(F.lit(1)).alias("rows"))
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double"))
    given = weights.select(_named(F.col("source")).alias("unit"), usable.alias("weight")).groupBy("unit").agg(F.max("weight").alias("weight"))
    weighed = sources.join(given, "unit", "left")
    least = weighed.agg(F.min("weight")).first()[0] or 1.0
    weighed = weighed.fillna(least, ["weight"])
    bucket_rows = max(BUCKET_ROWS, BUCKET_BLOCKS * block_rows)
    small = F.col("rows") < block_rows
    bundled = sources.agg(F.coalesce(F.sum(F.when(small, F.col("rows"))), F.lit(0))).first()[0]
    alone = F.broadcast(sources.where(~small).select("unit", F.ceil(F.col("rows") / bucket_rows).alias("buckets")))
    bundle = F.concat(F.lit("~"), F.pmod(F.xxhash64("unit"), F.lit(BUNDLES)).cast("string"))
    unit = F.when(F.col("buckets").isNull(), bundle).otherwise(F.col("unit"))
    keyed, weighed = (t.join(alone, "unit", "left").withColumn("unit", unit) for t in (keyed, weighed))
    weighed = weighed.groupBy("unit").agg(F.sum("weight").alias("weight"))

    buckets = F.coalesce("buckets", F.lit(max(1, -(-bundled // (BUNDLES * bucket_rows)))))
    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(1), "id"), buckets)).drop("buckets")
    groups = keyed.groupBy("unit", "bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    listed = groups.groupBy("unit").agg(F.sum("blocks").alias("blocks")).join(weighed, "unit").orderBy("unit").toArrow()
    slots = stored_schedule(spark, listed["blocks"].to_numpy(), listed["weight"].to_numpy())
    numbers = spark.createDataFrame(pa.table({"unit": listed["unit"], "number": np.arange(len(listed))}))

    # The blocks of a source are numbered through its buckets.
    numbered = groups.selectExpr("unit", "bucket", "blocks", "sum(blocks) OVER (PARTITION BY unit ORDER BY bucket) - blocks AS first")
    cut = numbered.select("unit", "bucket", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("block"))
    placed = cut.join(numbers, "unit").join(slots, ["number", "block"]).groupBy("unit", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("block", *ADDED))).alias("slots")
    )
    order = "row_number() OVER (PARTITION BY unit, bucket ORDER BY xxhash64(2, id), id)"
    slot = F.expr(f"slots[cast(({order} - 1) div {block_rows} as int)]")
    beside = keyed.join(placed, ["unit", "bucket"]).withColumn("slot", slot)
    return beside.select("row.*", *(F.col(f"slot.{c}") for c in ADDED))


def in_mixed_order(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, all of them, with partitions and rows in the order of the mix."""
    mixed = mix_sources(docs, weights, id_col, source_col)
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot").select(docs.columns)


def with_written_place(docs: DataFrame, place_col: str = "mix_position") -> DataFrame:
    """Number the rows of a table just read from Parquet files, from zero, in the order in which Spark wrote them.

    Readers take files by size and not in order, so a table that was written in
    the order of a mix needs this number to follow it.  A column of that name is
    replaced.
    """
    at = F.col("_metadata")
    files = docs.select(at["file_name"].alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias("rows")).collect()
    # A name has the number of the task and that of the task's file; long numbers outgrow their zeros.
    number = lambda name: [int(n) for n in re.search(r"^part-(\d+).*?(?:-c(\d+))?(?:\.|$)", name).groups("0")]
    files.sort(key=lambda r: number(r["_file"]))
    ends = np.cumsum([r["rows"] for r in files]).tolist()
    firsts = docs.sparkSession.createDataFrame(
        [(r["_file"], end - r["rows"]) for r, end in zip(files, ends)], "_file string, _first long"
    )
    placed = docs.withColumns({"_file": at["file_name"], "_row": at["row_index"]}).join(F.broadcast(firsts), "_file")
    return placed.withColumn(place_col, F.col("_first") + F.col("_row")).drop("_file", "_first", "_row")
