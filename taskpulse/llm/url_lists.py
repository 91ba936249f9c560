"""Judging captured URLs by dated filter lists, as the lists stood when each page was fetched.

A list is a log of entries added and removed.  The log becomes validity
intervals, and every capture is matched with the intervals that were open at its
fetch time.  An entry names a domain, which covers all hosts under it, or one URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest host name that domain name rules allow; a longer one matches no domain.
HOST_CHARS = 253


def plain_url(url: Column) -> Column:
    """The URL without scheme, user, port and fragment, its host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    rest = F.regexp_replace(rest, r"#[\s\S]*$", "")
    host = F.regexp_extract(rest, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([\s\S]*)$", 1)
    return F.concat(F.lower(F.rtrim(host, F.lit("."))), F.when(path.rlike("^/"), path).otherwise(F.concat(F.lit("/"), path)))


def lookup_keys(url: Column) -> Column:
    """Every entry that would cover a URL: itself, its host, and each domain above that."""
    plain = plain_url(url)
    host = F.substring_index(plain, "/", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("domain:"), F.array_join(F.slice(labels, -k, k), "."))
    )
    none = F.array().cast("array<string>")
    fits = (F.length(host) > 0) & (F.length(host) <= HOST_CHARS)
    return F.array_distinct(F.concat(F.array(F.concat(F.lit("url:"), plain)), F.when(fits, domains).otherwise(none)))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """``(list_name, entry, valid_from, valid_to)`` from ``changes (list_name, kind, value, added, changed_at)``.

    ``kind`` is ``domain`` or ``url``.  An addition holds until the next change
    of the same entry in the same list; ``valid_to`` is null while it lasts.  Of
    changes at the same time a removal wins.  Changes with a part that is null, or a
    time that is none, count for nothing.
    """
    value = F.when(F.col("kind") == "url", plain_url(F.col("value"))).otherwise(F.lower(F.trim(F.trim("value"), F.lit("."))))
    named = changes.select(
        "list_name", F.concat("kind", F.lit(":"), value).alias("entry"), "added", F.col("changed_at").try_cast("timestamp").alias("valid_from")
    ).dropna()
    times = named.groupBy("list_name", "entry", "valid_from").agg(F.min("added").alias("added"))
    later = F.lead("valid_from").over(Window.partitionBy("list_name", "entry").orderBy("valid_from"))
    return times.withColumn("valid_to", later).where("added").drop("added")


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked_by``: the sorted names of the lists that covered each capture when it was fetched.

    It is empty for captures that no list covered then, and for those without a
    URL or a valid time.  Intervals and captures meet by entry and month, so an entry
    with a long history is spread over its months.
    """
    rows = captures.drop("blocked_by")
    asked = rows.select(F.col(url_col).cast("string").alias("_url"), F.col(time_col).try_cast("timestamp").alias("_at")).dropna().distinct()
    month = lambda c: F.year(c) * 12 + F.month(c)
    wanted = asked.select("_url", "_at", month("_at").alias("month"), F.explode(lookup_keys(F.col("_url"))).alias("entry"))
    span = asked.agg(F.min("_at").alias("first"), F.max("_at").alias("last")).first()
    intervals = entry_intervals(changes).where((F.col("valid_from") <= F.lit(span["last"])))
    end = F.least(F.coalesce("valid_to", F.lit(span["last"])), F.lit(span["last"]))
    begin = F.greatest("valid_from", F.lit(span["first"]))
    monthly = intervals.where(end >= begin).withColumn("month", F.explode(F.sequence(month(begin), month(end))))
    hits = (
        wanted.join(monthly, ["entry", "month"])
        .where("_at >= valid_from AND (valid_to IS NULL OR _at < valid_to)")
        .groupBy("_url", "_at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("_lists"))
    )
    same = (F.col(url_col).cast("string") == F.col("_url")) & (F.col(time_col).try_cast("timestamp") == F.col("_at"))
    lists = F.coalesce("_lists", F.array().cast("array<string>")).alias("blocked_by")
    return rows.join(hits, same, "left").select(*(rows[c] for c in rows.columns), lists)
