"""Small helpers shared by the corpus operators: stored tables and runs of sorted rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taskpulse.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second
    use repeats the work before them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on a partition, after which the worker gives the memory it no longer needs back to the system.

    Spark keeps Python workers for later tasks, so what they hold on to would add up
    from job to job beside the executor's own memory.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # Only some C libraries keep freed memory, and those have a call to return it.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal ``key``, and the bounds of the runs in each.

    The rows must come sorted by ``key``, a column of integers.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if rest and rest[-1].column(key)[-1].as_py() == keys[-1]:
            rest.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        rest.append(batch.slice(0, cut))
        yield _bounded(rest, key)
        rest = [batch.slice(cut)]
    if rest:
        yield _bounded(rest, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    inner = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return table, np.concatenate(([0], inner, [len(keys)])) if len(keys) else np.zeros(1, np.int64)


def joined(column: pa.ChunkedArray) -> pa.Array:
    """A column of a combined table as one array."""
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)
