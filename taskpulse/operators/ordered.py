"""Computations over one global row order, without a single-partition window.

A window with no ``partitionBy`` puts every row on one task.  Instead the
rows are range-partitioned on the order columns (plus a unique tie-break,
so that even a huge group of equal rows can split), sorted within each
bucket, and materialised with their bucket number.  Work inside a bucket is
a window partitioned by bucket; what crosses buckets (positions, running
sums and maxima, the next or previous row) goes through a per-bucket
summary of one row per bucket, which is small by construction (its size is
the bucket count) and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.session import ensure_checkpoint_dir

BUCKET = "_bucket"
TIE = "_tie"


def _order_exprs(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order] + [F.col(TIE).asc()]


def ordered_buckets(df: DataFrame, order: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order`` (nulls first), with ``_bucket`` and ``_tie``.

    The result is checkpointed in the session's checkpoint folder so that
    bucket numbers and tie-breaks stay fixed however often it is read.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or _default_buckets(spark)
    keyed = df.withColumn(TIE, F.monotonically_increasing_id())
    exprs = _order_exprs(order)
    ranged = keyed.repartitionByRange(n, *exprs).sortWithinPartitions(*exprs)
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def _default_buckets(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def in_bucket(order: Sequence[str]) -> Window:
    return Window.partitionBy(BUCKET).orderBy(*_order_exprs(order))


def _summary_window() -> Window:
    # One row per bucket: the frame is as small as the bucket count.
    return Window.orderBy(BUCKET)


def with_scan(
    t: DataFrame, order: Sequence[str], columns: Sequence[str], step: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Walk through the global order once, and add what each row needs to know of it.

    - ``seq``: its position, from 0
    - ``previous`` and ``following``: the ``columns`` of the rows beside it, null at the ends
    - ``total``: the sum of ``step(previous, row)`` over all rows up to it, where ``row`` is its own ``columns``

    What crosses buckets is one summary row per bucket for all of these together.
    """
    w, row = in_bucket(order), F.struct(*columns)
    step = step or (lambda previous, row: F.lit(0))
    zero = F.lit(0).cast("long")
    local = t.withColumns(
        {"_row": row, "_at": F.row_number().over(w), "previous": F.lag(row).over(w), "following": F.lead(row).over(w)}
    )
    inside = F.when(F.col("_at") > 1, step(F.col("previous"), F.col("_row")).cast("long")).otherwise(zero)
    local = local.withColumn("_sum", F.sum(inside).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets, earlier = _summary_window(), _summary_window().rowsBetween(Window.unboundedPreceding, -1)
    ends = local.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_row", "_at").alias("_first"),
        F.max_by("_row", "_at").alias("_last"),
        F.max_by("_sum", "_at").alias("_inside"),
    )
    ends = ends.withColumns({"_before": F.lag("_last").over(buckets), "_after": F.lead("_first").over(buckets)})
    entry = step(F.col("_before"), F.col("_first")).cast("long")
    edges = ends.select(
        BUCKET,
        "_before",
        "_after",
        F.coalesce(F.sum("_n").over(earlier), zero).alias("_offset"),
        (F.coalesce(F.sum("_inside").over(earlier), zero) + F.sum(entry).over(buckets)).alias("_carried"),
    )
    return (
        local.join(F.broadcast(edges), BUCKET)
        .withColumns(
            {
                "seq": F.col("_offset") + F.col("_at") - 1,
                "previous": F.coalesce("previous", "_before"),
                "following": F.coalesce("following", "_after"),
                "total": F.col("_carried") + F.col("_sum"),
            }
        )
        .drop("_row", "_at", "_sum", "_before", "_after", "_offset", "_carried")
    )


def with_running(
    t: DataFrame, order: Sequence[str], value: Column, name: str, how: str = "sum", inclusive: bool = True
) -> DataFrame:
    """Add a running ``sum`` or ``max`` of ``value`` over the global order.

    ``inclusive=False`` aggregates the strictly earlier rows only (NULL for
    the first row).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    staged = t.withColumn("_v", value)
    totals = staged.groupBy(BUCKET).agg(agg("_v").alias("_tot"))
    before = totals.select(
        BUCKET,
        agg("_tot").over(_summary_window().rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    end = Window.currentRow if inclusive else -1
    local = staged.withColumn("_run", agg("_v").over(in_bucket(order).rowsBetween(Window.unboundedPreceding, end)))
    joined = local.join(F.broadcast(before), BUCKET)
    if how == "sum":
        combined = F.when(
            F.col("_before").isNull() & F.col("_run").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_before"), F.col("_run"))
    return joined.withColumn(name, combined).drop("_v", "_run", "_before")

