"""How text filters interact: what each removes, by itself and in every order of application.

Five filters have 120 orders.  Running them all over the corpus is not needed,
since only the set of filters that a document fails matters.  Each document is
reduced to that set, documents with equal sets are counted, and each of these at
most 32 counts per part of the corpus is folded over all orders: 600 steps, each
saying what its filter removed, and what it would have removed had an earlier
one not done so.  The folded counts of a part are then added up step by step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.tables import stored

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_BYTES = 1 << 20
#: What is counted of each step; the rest of a step says which it is.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_MEASURES = ("words", "distinct_words", "capitals")


def _measured(text: bytes) -> tuple[int, int, int]:
    """Words between ASCII white space, different words, and capital letters A-Z of a text."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    if len(text) <= SLICE_BYTES:
        words = text.split()
        return len(words), len(set(words)), capitals
    # The words of a long text are told apart by 64-bit hashes, slice by slice.
    total, known, start = 0, np.empty(0, np.int64), 0
    while start < len(text):
        end = start + SLICE_BYTES
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words = text[start:end].split()
        known = np.union1d(known, np.fromiter(map(hash, words), np.int64, len(words)))
        total, start = total + len(words), end
    return total, len(known), capitals


def _with_measures(texts: DataFrame) -> DataFrame:
    """Replace ``text``, in bytes, by its measures."""
    names = [c for c in texts.columns if c != "text"]
    schema = texts.select(*names, *(F.lit(None).cast("long").alias(m) for m in _MEASURES)).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_measured(t.as_py()) for t in batch.column("text")]
            arrays = [pa.array([m[k] for m in found], pa.int64()) for k in range(len(_MEASURES))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *arrays], [*names, *_MEASURES])

    return texts.mapInArrow(work, schema)


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part`` and the letters of the filters that each text ``fails``, in alphabetic order.

    - A: fewer than 50 words
    - B: fewer than 65 different words in a hundred
    - C: more than 5 capital letters A-Z in a hundred characters
    - D: a character that code and markup use, one of ``#$%&*|``
    - E: the same text as a document with a smaller id

    A null text or part counts as empty.  A document without an id has no smaller
    one and is none.  Rows that repeat an id are judged each by itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = _with_measures(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.length(text).cast("long").alias("chars"),
            text.rlike(SYMBOLS).alias("has_symbol"),
            text.cast("binary").alias("text"),
        )
    )
    conditions = {
        "A": F.col("words") < MIN_WORDS,
        "B": 100 * F.col("distinct_words") < MIN_DISTINCT_PERCENT * F.col("words"),
        "C": 100 * F.col("capitals") > MAX_CAPITALS_PERCENT * F.col("chars"),
        "D": F.col("has_symbol"),
    }
    letters = F.concat(*(F.when(c, F.lit(name)).otherwise(F.lit("")) for name, c in conditions.items()))
    judged = stored(measured.select("id", "part", "digest", letters.alias("fails")), "judged_texts")
    # The first document of each text is joined back by its own id, so that no task gets all copies of a text.
    first = judged.where(F.col("id").isNotNull()).groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    repeats = F.col("id").isNotNull() & F.col("is_first").isNull()
    fails = F.when(repeats, F.concat("fails", F.lit("E"))).otherwise(F.col("fails"))
    return judged.join(first, ["id", "digest"], "left").select("id", "part", fails.alias("fails"))


def _steps(cell: Column, order: Column, filters: str) -> Column:
    """What each filter does to the documents of one cell, applied in one order."""

    def step(state: Column, k: Column) -> Column:
        letter = F.substring(order, k, F.lit(1))
        fails, left = F.contains(cell["fails"], letter), state["left"]
        count = lambda name, test: F.when(test, cell[name]).otherwise(F.lit(0).cast("long"))
        # Over all orders, each of the filters that a document fails is equally often the first of them.
        share = F.lit(factorial(len(filters))) / F.greatest(F.length(cell["fails"]), F.lit(1))
        found = F.struct(
            order.alias("filter_order"),
            k.alias("step"),
            count("n", left & ~fails).alias("kept"),
            count("n", left & fails).alias("removed"),
            count("n", ~left & fails).alias("redundant"),
            count("n", cell["fails"] == letter).alias("unique_fails"),
            count("good", left & fails).alias("good_lost"),
            count("toxic", left & fails).alias("toxic_lost"),
            (count("n", fails) * share.cast("long")).alias("shapley"),
        )
        return F.struct((left & ~fails).alias("left"), F.concat(state["steps"], F.array(found)).alias("steps"))

    kind = "array<struct<filter_order:string,step:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("left"), F.array().cast(kind).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(filters))), start, step, lambda state: state["steps"])


def filter_interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does in every order, per part of the corpus.

    ``judged`` has ``part``, the letters that a document ``fails``, and whether it is
    ``good`` or ``toxic``.  One row is returned per part, ``filter_order`` and ``step``,
    zeros included, with the documents that are

    - ``kept`` after this step, or ``removed`` in it
    - ``redundant``: failing this filter, but removed by an earlier one
    - ``unique_fails``: failing this filter alone
    - ``good_lost`` and ``toxic_lost``: removed here though good, or toxic
    - ``shapley``: removed by this filter, summed over all orders

    Parts without documents have no rows.
    """
    cells = judged.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.array(*(F.lit("".join(o)) for o in permutations(filters)))
    fold = lambda cell: F.flatten(F.transform(orders, lambda order: _steps(cell, order, filters)))
    add = lambda a, b: F.struct(a["filter_order"], a["step"], *((a[c] + b[c]).alias(c) for c in COUNTS))
    zero = F.lit(0).cast("long")
    none = F.struct(F.lit("").alias("fails"), zero.alias("n"), zero.alias("good"), zero.alias("toxic"))
    # A part has at most one cell for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    merged = F.aggregate("cells", fold(none), lambda sums, cell: F.zip_with(sums, fold(cell), add))
    return parts.select("part", F.inline(merged))
