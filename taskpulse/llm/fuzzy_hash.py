"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A rolling hash over eight bytes ends a piece wherever its low bits are all
ones, so pieces depend on content only and find their rhythm again after an
edit.  Each piece gives one character.  The number of bits that must be ones is
the block size (as a power of two); it is chosen per text so that at most 64
characters result, and signatures at two and four times the block size let texts
of different length meet.  Signatures are compared by insertions and deletions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.shingles import mix
from taskpulse.llm.tables import stored

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
LENGTH = 64
COMMON_RUN = 4
SLICE_CHARS = 1 << 20


def fingerprints(texts: list[str]) -> list[str]:
    """``block:signature:signature:signature`` of each text, at one, two and four times the block."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\0" * 8 + b"".join(raw), np.uint8)
    windows = np.lib.stride_tricks.as_strided(data[1:].view(), (len(data) - 8, 8), (1, 1))
    rolling = mix(np.ascontiguousarray(windows).view("<u8").ravel())
    bounds = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    for k in range(7):  # the first windows of a text don't see the text before it
        at = bounds[:-1][np.diff(bounds) > k] + k
        kept = np.ascontiguousarray(windows[at]).view("<u8").ravel() >> np.uint64(8 * (7 - k))
        rolling[at] = mix(kept << np.uint64(8 * (7 - k)))
    low = (rolling >> np.uint64(40)).astype(np.int32) + 1
    levels = (((low & -low).astype(np.float32).view(np.uint32) >> np.uint32(23)) - np.uint32(127)).astype(np.uint8)
    return [_fingerprint(rolling[a:b], levels[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _fingerprint(rolling: np.ndarray, levels: np.ndarray) -> str:
    ends = np.cumsum(np.bincount(levels, minlength=26)[::-1])[::-1]
    level = int(np.argmax(ends < LENGTH))
    return ":".join([str(level), *(_signature(rolling, levels, level + k) for k in range(3))])


def _signature(rolling: np.ndarray, levels: np.ndarray, level: int) -> str:
    starts = np.concatenate(([0], np.flatnonzero(levels >= level) + 1))
    starts = starts[starts < len(rolling)]
    if not len(starts):
        return ""
    return LETTERS[mix(np.add.reduceat(rolling, starts)) >> np.uint64(58)].tobytes().decode()


def _grid(signatures: list[str]) -> np.ndarray:
    """One row of letter numbers per signature; 64 fills up."""
    numbers = np.full(256, LENGTH, np.uint8)
    numbers[LETTERS] = np.arange(64)
    rows = np.frombuffer("".join(s.ljust(LENGTH) for s in signatures).encode(), np.uint8)
    return numbers[rows].reshape(-1, LENGTH)


def _edit_likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 less the share of characters to insert or delete; 0 without a common run of four characters."""
    a, b = _grid(left), _grid(right)
    rows = np.arange(len(a))
    places = np.zeros((len(a), LENGTH + 1), np.uint64)
    for i in range(LENGTH):
        places[rows, a[:, i]] |= np.uint64(1 << i)
    places[:, LENGTH] = 0
    open_ = np.full(len(a), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for j in range(LENGTH):
        hit = open_ & places[rows, b[:, j]]
        open_ = (open_ + hit) | (open_ - hit)
    common = np.bitwise_count(~open_).astype(np.float64)
    long_a, long_b = (a < LENGTH).sum(axis=1), (b < LENGTH).sum(axis=1)
    grams = []
    for grid, filler in ((a, 1 << 30), (b, 1 << 31)):
        wide = np.lib.stride_tricks.sliding_window_view(grid.astype(np.uint32), COMMON_RUN, axis=1)
        code = wide @ (64 ** np.arange(COMMON_RUN, dtype=np.uint32))
        grams.append(np.where((wide < LENGTH).all(axis=2), code, np.uint32(filler)))
    shared = np.zeros(len(a), np.bool_)
    for k in range(grams[1].shape[1]):
        shared |= (grams[0] == grams[1][:, k : k + 1]).any(axis=1)
    short = np.minimum(long_a, long_b) < COMMON_RUN
    return np.where(shared | short, 2 * common / np.maximum(long_a + long_b, 1), 0.0)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike two lists of fingerprints are, pair by pair, from 0 to 1; equal ones are 1."""
    a, b = [f.split(":") for f in left], [f.split(":") for f in right]
    step = np.array([int(y[0]) - int(x[0]) for x, y in zip(a, b)], np.int64)
    found = np.zeros(len(a))
    for apart, i, j in ((0, 1, 1), (0, 2, 2), (1, 2, 1), (1, 3, 2), (-1, 1, 2), (-1, 2, 3), (2, 3, 1), (-2, 1, 3)):
        at = np.flatnonzero(step == apart)
        if len(at):
            found[at] = np.maximum(found[at], _edit_likeness([a[k][i] for k in at], [b[k][j] for k in at]))
    found[[x == y for x, y in zip(left, right)]] = 1.0
    return found


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_RESULT_SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(ids: list[int], texts: list[str], following: list[str], own: list[str], others: list[str]) -> list:
    edited = [spliced(t, n) for t, n in zip(texts, following)]
    marks = fingerprints(edited)
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited]),
        pa.array(own),
        pa.array(marks),
        pa.array(likeness(own, marks)),
        pa.array(likeness(own, others)),
    ]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column("id"), batch.column("text")):
            ids.append(i.as_py())
            texts.append(t.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of its partition; the first and last rows also leave their texts."""
    names = ["id", *_RESULT, "edge"]
    ends, last = [], None
    for ids, texts in _slices(batches):
        marks = fingerprints(texts)
        if last:
            ids, texts, marks = [last[0], *ids], [last[1], *texts], [last[2], *marks]
        else:
            ends.append((ids[0], texts[0]))
        last = ids[-1], texts[-1], marks[-1]
        if len(ids) > 1:
            done = _compared(ids[:-1], texts[:-1], texts[1:], marks[:-1], marks[1:])
            yield pa.RecordBatch.from_arrays([*done, pa.nulls(len(ids) - 1, pa.string())], names)
    if last:
        ends = [e for e in ends if e[0] != last[0]] + [last[:2]]
        void = [pa.nulls(len(ends), t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
        yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in ends]), *void, pa.array([e[1] for e in ends])], names)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 64):
            ids, texts, following = (batch.slice(k, 64).column(c).to_pylist() for c in ("id", "text", "following"))
            done = _compared(ids, texts, following, fingerprints(texts), fingerprints(following))
            yield pa.RecordBatch.from_arrays(done, ["id", *_RESULT])


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and measure how it moves when half the text is replaced.

    The edited text takes its last half from the next document in descending
    order of id; after the last comes the first.  ``near_edited`` and
    ``near_next`` compare the fingerprint with those of the edited text and of
    the next document.  Null texts are empty.  Rows without an id are left out,
    and of rows that share an id one is taken.

    The texts are dealt once by ranges of ids.  Only the first and last document
    of each range wait for their neighbours in the ranges beside them.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"))
    first_pass = stored(ordered.mapInArrow(_in_order, f"id long, {_RESULT_SCHEMA}, edge string"), "fingerprints")
    inner = first_pass.where("edge IS NULL").drop("edge")
    edges = first_pass.where("edge IS NOT NULL").select("id", F.col("edge").alias("text"))
    # Two rows per partition, without their texts.
    order = Window.orderBy(F.desc("id"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_ids = edges.select("id", F.coalesce(F.lead("id").over(order), F.max("id").over(whole)).alias("next_id"))
    open_ = next_ids.join(inner.select("id"), "id", "left_anti").join(edges, "id")
    pairs = open_.join(edges.select(F.col("id").alias("next_id"), F.col("text").alias("following")), "next_id")
    outer = pairs.select("id", "text", "following").mapInArrow(_at_edges, f"id long, {_RESULT_SCHEMA}")
    return inner.union(outer).withColumnRenamed("id", id_col)
