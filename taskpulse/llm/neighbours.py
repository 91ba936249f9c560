"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected on random directions, and each direction keeps them in one
sorted array.  A query opens a window around its own place in every array.
Vectors that fall into enough windows are verified by their true inner product.
While too few of the verified are near enough, the windows widen in place, which
acts as hashing anew with a wider bucket.

Queries and vectors meet in blocks of bounded size, and equal vectors are one
vector until the answers are written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.tables import joined, runs

DIRECTIONS = 64
#: Half a window's width over the radius searched, and the share of windows in which a vector at that radius falls.
HALF_WIDTH = 1.25
SHARE = math.erf(HALF_WIDTH / math.sqrt(2))
COLLISIONS = int(DIRECTIONS * SHARE - 0.8 * math.sqrt(DIRECTIONS * SHARE * (1 - SHARE)))
BLOCK_VALUES = 1 << 21
BLOCK_QUERIES = 512
SAMPLE = 2048


def _directions(size: int) -> np.ndarray:
    """Random directions, at right angles as far as there is room, long enough to keep mean distances."""
    rng = np.random.default_rng(size)
    parts = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
    return np.concatenate(parts, axis=1)[:, :DIRECTIONS] * math.sqrt(size)


def search_block(base: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, rows of ``base`` with the ``k`` largest inner products found, best first, and these products."""
    count = len(base)
    norms = np.linalg.norm(base, axis=1)
    most = norms.max()
    # One more coordinate gives all vectors one length, so that the largest inner product is the nearest.
    filled = np.column_stack([base / most, np.sqrt(np.maximum(0.0, 1 - (norms / most) ** 2))])
    asked = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
    directions = _directions(filled.shape[1])
    places = np.ascontiguousarray((filled @ directions).T)
    order = np.argsort(places, axis=1).astype(np.int32)
    places = np.take_along_axis(places, order, axis=1)
    centres = asked @ directions

    rng = np.random.default_rng(count)
    some = filled[rng.permutation(count)[:SAMPLE]] @ asked[rng.permutation(len(asked))[:64]].T
    start = max(1e-3, math.sqrt(max(0.0, 2 - 2 * np.quantile(some, max(0.0, 1 - k / count)))))
    radii = [start]
    while radii[-1] < 2:
        radii.append(min(2.0, start * 1.04 ** (2 ** len(radii) - 1)))

    windows = np.empty((len(radii), 2, DIRECTIONS, len(queries)), np.int64)
    for i in range(DIRECTIONS):
        for level, radius in enumerate(radii):
            windows[level, 0, i] = np.searchsorted(places[i], centres[:, i] - HALF_WIDTH * radius)
            windows[level, 1, i] = np.searchsorted(places[i], centres[:, i] + HALF_WIDTH * radius, "right")
    for q, query in enumerate(queries):
        hits, inside = np.zeros(count, np.int8), 0
        length = np.linalg.norm(query) * most
        low = high = None
        found, scores = np.empty(0, np.int64), np.empty(0)
        unseen = np.ones(count, np.bool_)
        for level, radius in enumerate(radii):
            new_low, new_high = windows[level, :, :, q].tolist()
            for i, row in enumerate(order):
                if low is None and 2 * (new_high[i] - new_low[i]) > count:
                    inside += 1  # a wide window: take off those outside it
                    hits[row[: new_low[i]]] -= 1
                    hits[row[new_high[i] :]] -= 1
                elif low is None:
                    hits[row[new_low[i] : new_high[i]]] += 1
                else:
                    hits[row[new_low[i] : low[i]]] += 1
                    hits[row[high[i] : new_high[i]]] += 1
            low, high = new_low, new_high
            new = np.flatnonzero(unseen & (hits >= COLLISIONS - inside)) if radius < 2 else np.flatnonzero(unseen)
            unseen[new] = False
            found, scores = np.concatenate((found, new)), np.concatenate((scores, base[new] @ query))
            if (scores >= length * (1 - radius * radius / 2)).sum() >= k:
                break
        if len(found) > k:
            best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[best], scores[best]
        ranked = np.lexsort((found, -scores))[:k]
        yield found[ranked], scores[ranked]


def _search(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "task"):
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(first, last - first).combine_chunks()
                ids, asks = part.column("class_id").to_numpy(), part.column("asks").to_numpy(zero_copy_only=False)
                lists = joined(part.column("vector"))
                vectors = lists.flatten().to_numpy().reshape(len(ids), -1)
                at = np.argsort(ids[~asks], kind="stable")
                base, names = vectors[~asks][at], ids[~asks][at]
                if not len(base) or not asks.any():
                    continue
                found = list(search_block(base, vectors[asks], k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids[asks], [len(f) for f, _ in found])),
                        pa.array(names[np.concatenate([f for f, _ in found])]),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query_class", "class_id", "score"],
                )

    return work


def nearest_vectors(
    vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product to each row for which ``asks`` is true.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, ties by the
    smaller id; a row is never its own answer.  Vectors that are null, empty, all
    zero or hold a null or a value that isn't finite take no part, nor do rows
    without an id.  Vectors meet only those of their own length.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("vector", lambda x: x != 0))

    # Of equal vectors the first k + 1 ids can be answers.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = rows.select("id", "vector").distinct().withColumn("n", first).where(F.col("n") <= k + 1)
    classes = members.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
    classes = classes.withColumn("class_id", F.col("members")[0])
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().join(classes, "vector")
    asked = queries.select("class_id", "vector").distinct()

    sizes = classes.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("rows") * F.col("size") / BLOCK_VALUES))
    counts = asked.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks"))
    grid = sizes.join(counts, "size").select("size", "blocks", "query_blocks")
    own, other = F.pmod(F.xxhash64("class_id"), F.col("blocks")), F.pmod(F.xxhash64("class_id"), F.col("query_blocks"))
    task = F.xxhash64("size", "block", "query_block").alias("task")
    base = classes.withColumn("size", F.size("vector")).join(grid, "size").withColumn("block", own)
    base = base.withColumn("query_block", F.explode(F.expr("sequence(0L, query_blocks - 1)")))
    looks = asked.withColumn("size", F.size("vector")).join(grid, "size").withColumn("query_block", other)
    looks = looks.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cells = base.select(task, "class_id", "vector", F.lit(False).alias("asks")).union(
        looks.select(task, "class_id", "vector", F.lit(True).alias("asks"))
    )
    hits = cells.repartition("task").sortWithinPartitions("task").mapInArrow(
        _search(k + 1), "query_class long, class_id long, score double"
    )
    order = Window.partitionBy("query_class").orderBy(F.desc("score"), "class_id")
    best = hits.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    answers = best.join(classes.select("class_id", "members"), "class_id").select(
        F.col("query_class"), "score", F.explode("members").alias(id_col)
    )
    named = queries.select("query_id", F.col("class_id").alias("query_class")).join(answers, "query_class")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    ranked = named.where(F.col("query_id") != F.col(id_col)).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
