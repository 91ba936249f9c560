"""Near-duplicate documents by a forest of MinHash prefix trees.

Every text becomes its set of word shingles and a MinHash signature.  Several
orders of the signatures each start at other hash functions.  Sorted by an order,
texts with a long common prefix lie side by side, as leaves below one branch of a
prefix tree.  How long a prefix must be depends on the region: where few texts
share a short one, all of them are candidates for each other, and where many do,
the prefix grows.  It stops at ``DEPTHS[-1]``, so a link is found in a crowd too.
Candidates whose signatures agree well enough form families, and inside a family
the full shingle sets decide every link.

Copies with equal sets are one text throughout, and regions or families beyond
a fixed size are worked on as pairs of blocks, so no task holds an unbounded
group and no pair is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.components import connected_components
from taskpulse.llm.shingles import mix, shingle_sets
from taskpulse.llm.tables import joined, releasing, runs, stored

ORDERS = 20
#: Hash functions of an order, and how many of them can make a common prefix; the others sharpen the comparison of signatures.
ORDER_FUNCTIONS = 8
DEPTHS = (4, 5, 6)
FUNCTIONS = ORDERS * ORDER_FUNCTIONS
REGION_ROWS = 512
FAMILY_ROWS = 2048
CLASS_PLACES = 16
FAMILY_SHINGLES = 1 << 20

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32)
_TIMES = _random.integers(0, 1 << 32, FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_PLACES = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64).reshape(ORDERS, ORDER_FUNCTIONS) | np.uint64(1)


def minhash(shingles: np.ndarray, step: int = 4096) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(high), step):
        np.minimum(least, ((high[k : k + step, None] ^ _FLIP) * _TIMES).min(axis=0), out=least)
    return least


def _signatures(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, least = [], [], []
            for own in shingle_sets(batch.column("text"), size):
                counts.append(len(own))
                names.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                least.append(minhash(own))
            values = np.array(least, np.uint32).reshape(-1, ORDERS, ORDER_FUNCTIONS)
            sums = np.cumsum(values.astype(np.uint64) * _PLACES, axis=2)
            lists = []
            for depth in DEPTHS:
                prefixes = mix(sums[:, :, depth - 1] + _PLACES[:, 0] * np.uint64(depth)).view(np.int64)
                lists.append(pa.FixedSizeListArray.from_arrays(pa.array(prefixes.ravel()), ORDERS).cast(pa.list_(pa.int64())))
            low = values.reshape(-1, FUNCTIONS).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(names, pa.binary())]
                + [pa.array([row.tobytes() for row in low], pa.binary()), *lists],
                ["id", "n_shingles", "set_hash", "signature", *BRANCHES],
            )

    return work


#: Per depth, the columns that name a text's branch in each order.
BRANCHES = [f"depth_{depth}" for depth in DEPTHS]
_SIGNATURE_SCHEMA = "id long, n_shingles long, set_hash binary, signature binary, " + ", ".join(f"{b} array<long>" for b in BRANCHES)


def _blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Give each row of a group of ``blocks`` blocks the tasks that pair its own block with every block."""
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("task", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("blocks", "own", "other", key)
    )


def _regions(texts: DataFrame) -> DataFrame:
    """``(task, id)``: texts below the same branch of some order, no deeper than they need to be; every two of them share a task."""
    rows = texts.select("id", F.inline(F.arrays_zip(*BRANCHES)))
    found = []
    for branch in BRANCHES:
        sizes = rows.groupBy(branch).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        sized = rows.join(sizes, branch)
        crowded = F.col("rows") > REGION_ROWS
        here = sized if branch == BRANCHES[-1] else sized.where(~crowded)
        found.append(_blocks(here.select("id", branch, "rows"), branch, F.ceil(F.col("rows") / REGION_ROWS)).select("task", "id"))
        rows = sized.where(crowded).drop("rows", branch)
    return reduce(DataFrame.unionByName, found)


def _alike(least: float):
    """Link each text of a region to the first text that it hangs together with."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "task"):
            ids = table.column("id").to_numpy()
            signatures = np.frombuffer(b"".join(joined(table.column("signature")).to_pylist()), np.uint8).reshape(-1, FUNCTIONS)
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            near = (signatures[pairs] == signatures[pairs + 1]).mean(axis=1) >= least
            a, b = [ids[pairs[near]]], [ids[pairs[near] + 1]]
            for first, last in zip(bounds[:-1][sizes > 2].tolist(), bounds[1:][sizes > 2].tolist()):
                own, open_ = signatures[first:last], np.arange(last - first)
                while len(open_):
                    seed, queue, open_ = open_[0], [open_[0]], open_[1:]
                    while queue and len(open_):
                        hit = (own[open_] == own[queue.pop()]).mean(axis=1) >= least
                        queue += open_[hit].tolist()
                        a.append(np.full(hit.sum(), ids[first + seed]))
                        b.append(ids[first + open_[hit]])
                        open_ = open_[~hit]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return work


def _sets(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "shingles"])

    return work


def _confirm(percent: int):
    """Compare full sets inside a family; link each text to the first of its component."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "task"):
            ids, lists = table.column("id").to_numpy(), joined(table.column("shingles"))
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            a, b = [], []
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                begin = offsets[first]
                _, codes = np.unique(values[begin : offsets[last]], return_inverse=True)
                at = offsets[first : last + 1] - begin
                sizes, marks = np.diff(at), np.zeros(codes.max(initial=0) + 1, np.int64)
                open_ = np.ones(last - first, np.bool_)
                for seed in range(last - first):
                    if not open_[seed]:
                        continue
                    open_[seed], queue = False, [seed]
                    while queue and open_.any():
                        node = queue.pop()
                        own = codes[at[node] : at[node + 1]]
                        marks[own] = 1
                        common = np.add.reduceat(marks[codes], at[:-1])
                        marks[own] = 0
                        linked = open_ & (100 * common >= percent * (sizes + sizes[node] - common))
                        open_ &= ~linked
                        members = np.flatnonzero(linked)
                        queue += members.tolist()
                        a += [ids[first + seed]] * len(members)
                        b += ids[first + members].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return work


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns a row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that can be reached over links, itself
    included) and ``kept`` (it is that smallest id).  A null or wordless text has
    an empty set and no links.  A row without an id takes part in nothing: its
    component is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(releasing(_signatures(size)), _SIGNATURE_SCHEMA), "signatures")
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    # Copies with equal sets may be a large part of all texts, so each class is joined to them in several places.
    place = F.pmod(F.xxhash64("id"), F.lit(CLASS_PLACES)).alias("place")
    classes = known.groupBy("set_hash").agg(F.min("id").alias("class_id"), F.max("id").alias("last")).where("last > class_id")
    classes = classes.select("set_hash", "class_id", F.explode(F.expr(f"sequence(0L, {CLASS_PLACES - 1}L)")).alias("place"))
    own = known.select("id", "set_hash", place).join(classes, ["set_hash", "place"], "left")
    members = stored(own.select("id", F.coalesce("class_id", "id").alias("class_id")).distinct(), "classes")
    firsts = members.where("id = class_id").select("id").distinct()
    distinct = known.join(firsts, "id", "left_semi")

    share = percent / 100
    least = share - 3.3 * (share * (1 - share) / FUNCTIONS) ** 0.5
    regions = _regions(distinct).join(distinct.select("id", "signature"), "id")
    ordered = regions.repartition("task").sortWithinPartitions("task")
    families = connected_components(ordered.mapInArrow(releasing(_alike(least)), "a long, b long"))

    wanted = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    sized = wanted.join(distinct.select("id", "n_shingles"), "id").groupBy("family")
    sized = sized.agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("rows") / FAMILY_ROWS), F.ceil(F.col("shingles") / FAMILY_SHINGLES))
    tasks = _blocks(wanted.join(sized, "family").select("id", "family", "rows", "shingles"), "family", blocks)
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(releasing(_sets(size)), "id long, shingles array<long>")
    compared = tasks.select("task", "id").join(sets, "id").repartition("task").sortWithinPartitions("task")
    links = compared.mapInArrow(releasing(_confirm(percent)), "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("class_id"), "component")

    found = members.join(linked, "class_id", "left").groupBy("id").agg(
        F.min(F.coalesce("component", "class_id")).alias("component")
    )
    own = F.coalesce("component", "id")
    return (
        signed.select("id", "n_shingles")
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            own.alias("component_id"),
            F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of each group stays, once."""
    groups = near_duplicates(docs, id_col, text_col)
    kept = groups.where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).union(docs.where(F.col(id_col).isNull()))
