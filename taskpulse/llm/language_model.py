"""Scoring documents by a stupid-backoff language model counted over the corpus itself.

Documents are dealt into slices by a hash of their id.  Each slice counts its
n-grams, and the counts are dealt by n-gram hash into tables that add them up.
A table answers each slice with the whole counts of its n-grams.  A frequent
n-gram comes once from each slice and makes no task larger than others.

A document's own n-grams are taken out of the counts before it is scored;
otherwise every text would know itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.shingles import mix, slices, text_bytes, word_hashes

SLICE_BYTES = 8 << 20
BACKOFF = 0.4
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
#: The n-gram of no words, whose count is the number of words.
_EMPTY = np.zeros(1, np.uint64)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and where each text begins."""
    data, bounds = text_bytes(column)
    words, starts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in slices(bounds):
        found, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        starts.append(starts[-1][-1] + at[1:])
        words.append(found)
    return np.concatenate(words), np.concatenate(starts)


def _grams(words: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the positions that end an n-gram, and its hash."""
    within = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    found = []
    for n in range(1, order + 1):
        ends = np.flatnonzero(within >= n - 1)
        total = np.full(len(ends), n, np.uint64)
        for k in range(n):
            total += words[ends - k] * _PLACES[k]
        found.append((ends, mix(total)))
    return found


def _counted(grams: list[tuple[np.ndarray, np.ndarray]], words: int) -> tuple[np.ndarray, np.ndarray]:
    names, counts = np.unique(np.concatenate([g for _, g in grams]), return_counts=True)
    return np.concatenate((_EMPTY, names)), np.concatenate(([words], counts))


def _packed(grams: np.ndarray) -> bytes:
    """The low 48 bits of each hash; its bucket stands for the rest."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then the next: mostly small numbers then compress to little."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _slice_counts(order: int, buckets: int):
    def work(key: tuple, docs: pa.Table) -> pa.Table:
        words, starts = _words(docs.column("text").combine_chunks())
        grams, counts = _counted(_grams(words, starts, order), len(words))
        bucket = ((grams >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        names, first = np.unique(bucket, return_index=True)
        bounds = [*first.tolist(), len(grams)]
        pieces = list(zip(bounds, bounds[1:]))
        return pa.table({
            "bucket": pa.array(names.astype(np.int64)),
            "slice": pa.array([key[0].as_py()] * len(names), pa.int64()),
            "grams": pa.array([_packed(grams[a:b]) for a, b in pieces], pa.binary()),
            "counts": pa.array([_planes(counts[a:b]) for a, b in pieces], pa.binary()),
        })

    return work


def _whole_counts(key: tuple, parts: pa.Table) -> pa.Table:
    """For each slice, the whole counts of its n-grams in the bucket, in the order it sent them."""
    grams = [_unpacked(g) for g in parts.column("grams").to_pylist()]
    counts = [_numbers(c) for c in parts.column("counts").to_pylist()]
    names, where = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.zeros(len(names), np.int64)
    np.add.at(totals, where, np.concatenate(counts))
    bounds = np.cumsum([0, *map(len, grams)]).tolist()
    found = [_planes(totals[where[a:b]]) for a, b in zip(bounds, bounds[1:])]
    return pa.table({"slice": parts.column("slice"), "bucket": parts.column("bucket"), "totals": pa.array(found, pa.binary())})


def _scored(order: int, buckets: int):
    def work(docs: pa.Table, shared: pa.Table) -> pa.Table:
        words, starts = _words(docs.column("text").combine_chunks()) if len(docs) else (_EMPTY[:0], np.zeros(1, np.int64))
        grams = _grams(words, starts, order)
        names, where, totals = np.unique(np.concatenate([_EMPTY, *(g for _, g in grams)]), return_inverse=True, return_counts=True)
        totals[0] = len(words)
        buckets_of = (((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        for bucket, total in zip(shared.column("bucket").to_pylist(), shared.column("totals").to_pylist()):
            first, last = np.searchsorted(buckets_of, [bucket, bucket + 1])
            totals[first:last] = _numbers(total)
        document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        length = np.diff(starts)
        # Counts of each n-gram in the other documents, at the position where it ends.
        others = np.zeros((order + 1, len(words)), np.int64)
        others[0] = (totals[0] - length)[document]
        first = 1
        for n, (ends, own) in enumerate(grams, start=1):
            at, first = where[first : first + len(own)], first + len(own)
            _, same, inside = np.unique(document[ends] * len(names) + at, return_inverse=True, return_counts=True)
            others[n, ends] = totals[at] - inside[same]
        score = np.log(BACKOFF / np.maximum(others[0], 1.0)) if len(words) else np.zeros(0)
        for n in range(1, order + 1):
            context = others[0] if n == 1 else np.concatenate(([0], others[n - 1][:-1]))
            seen = others[n] > 0
            ratio = np.log(np.maximum(others[n], 1) / np.maximum(np.maximum(context, others[n]), 1))
            tried = np.zeros(len(words))
            tried[grams[n - 1][0]] = np.log(BACKOFF) if n > 1 else 0.0
            score = np.where(seen, ratio, score + tried)
        sums = np.bincount(document, score, len(length)) if len(words) else np.zeros(len(length))
        mean = sums / np.maximum(length, 1)
        return pa.table({
            "id": docs.column("id").cast(pa.int64()),
            "n_words": pa.array(length.astype(np.int64)),
            "log_score": pa.array(sums),
            "mean_log_score": pa.array(mean, mask=length == 0),
        })

    return work


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """How likely each document is to a model of all the others.

    A word scores the share of its longest known n-gram (``order`` words at most)
    among those that begin alike; each shorter n-gram tried costs a factor of 0.4,
    and a word found nowhere else counts as one in all words, times 0.4.  Returns
    the id, ``n_words``, ``log_score`` (natural logarithms, summed) and
    ``mean_log_score`` per word, which is null for a text without words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // SLICE_BYTES))
    sliced = texts.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias("slice"), F.col("id").cast("long").alias("id"), "text")
    by_slice = sliced.groupBy("slice")
    counted = by_slice.applyInArrow(_slice_counts(order, count), "bucket long, slice long, grams binary, counts binary")
    shared = counted.groupBy("bucket").applyInArrow(_whole_counts, "slice long, bucket long, totals binary")
    schema = "id long, n_words long, log_score double, mean_log_score double"
    scored = by_slice.cogroup(shared.groupBy("slice")).applyInArrow(_scored(order, count), schema)
    return scored.withColumnRenamed("id", id_col)
