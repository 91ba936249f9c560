"""As-of matching by validity intervals.

Spark has no as-of join.  A history table (one row per key and time at
which some value was set) becomes validity intervals ``[valid_from,
valid_to)``, the last one open-ended (``valid_to`` NULL); facts then join on the key with ``valid_from <= t < valid_to``.
The join stays an equi-join on the key, so Catalyst picks a broadcast hash
join while the history is below the broadcast threshold and a sort-merge
join (with adaptive skew splitting of hot keys) beyond it.  Histories are
built with a window per key over the history table only, never over the
facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -9223372036854775808


def validity_intervals(
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: dict[str, Column],
    open_start: bool = False,
) -> DataFrame:
    """One interval per (keys, time) of ``history``; ``values`` are aggregated per time.

    Each value is an aggregate expression over the rows sharing one key and
    time (so ties resolve by the aggregate).  ``open_start`` stretches the
    first interval of each key back to the smallest long, so that a fact
    before the first history row takes the earliest value.
    """
    keys = list(keys)
    per_time = history.groupBy(*keys, time_col).agg(*[e.alias(n) for n, e in values.items()])
    w = Window.partitionBy(*keys).orderBy(time_col)
    nxt = F.lead(time_col).over(w)
    start = F.col(time_col)
    if open_start:
        start = F.when(F.row_number().over(w) == 1, F.lit(LONG_MIN)).otherwise(start)
    return per_time.select(
        *keys,
        start.alias("valid_from"),
        nxt.alias("valid_to"),
        *values,
    )


def asof_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    how: str = "left",
) -> DataFrame:
    """Facts beside the interval of their key that holds ``fact_time``."""
    keys = list(keys)
    iv = intervals.select(
        *[F.col(k).alias(f"_iv_{k}") for k in keys],
        *[F.col(c) for c in intervals.columns if c not in keys],
    )
    cond = [facts[k] == iv[f"_iv_{k}"] for k in keys]
    cond.append(iv["valid_from"] <= facts[fact_time])
    cond.append(iv["valid_to"].isNull() | (facts[fact_time] < iv["valid_to"]))
    joined = facts.join(iv, cond, how)
    return joined.drop(*[f"_iv_{k}" for k in keys], "valid_from", "valid_to")
