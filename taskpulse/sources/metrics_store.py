"""The keyed failure-metrics store on plain Parquet files.

Each write is a commit: a folder ``commit=<id>/index_name=<target>/window_date=<day>/``
that is never changed again.  Each row is one version of a record with the
``batch_id`` that wrote it; the greatest ``batch_id`` of a ``doc_id`` in its target is
current.

Readers see the commits that the latest manifest lists, a small file under
``_manifest`` that is written after the data.  So a commit is there whole or not at
all, and a write that was cut off leaves only a folder that nothing refers to.
Manifests are numbered, and of two writers only one gets the next number.  The
other looks at what changed and tries again:

- a new commit is simply added;
- a commit under a name, such as a micro-batch of a stream or a retried bulk
  write, is left out if the name is already there;
- a compaction, which replaces commits by one snapshot, gives up if another one
  has replaced any of them.

The numbering needs a file system that renames atomically, as HDFS does.  Folders
that no manifest lists any more are left for the owner of the store to delete.

Filters on record values, such as ``fail_rate > 0``, belong after
``current_metrics`` so that stale versions cannot match.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.schemas import ALL_TARGETS, METRIC_COLUMNS, STORED_METRIC_COLUMNS
from taskpulse.session import tasks_for
from taskpulse.sources.files import entries, put_text, read_text

RECORD_COLUMNS = [c for c in METRIC_COLUMNS if c != "doc_id"]
STORED_SCHEMA = (
    "index_name string, doc_id string, batch_id long, window_start string, window_end string, machine_ID long, job_ID long, "
    "total_events long, fail_count long, evict_count long, kill_count long, total_fail_count long, fail_rate double"
)
MANIFESTS = "_manifest"
# Versions are sorted by record, so this bounds the memory of a task.
TASK_VERSIONS = 500_000
# Local file systems check and rename in two steps, so writers of one process take turns.
_turn = threading.Lock()


@dataclass(frozen=True)
class Part:
    """What a commit holds of one target: the range of its versions, and its days."""

    low: int
    high: int
    days: list[str]


@dataclass(frozen=True)
class Manifest:
    """The commits that readers see, and how far each named writer has come.

    ``writers`` holds, for each name, the version of its write number 0 and the
    number of its last write.
    """

    number: int = 0
    commits: dict[str, dict[str, Part]] = field(default_factory=dict)
    writers: dict[str, list[int]] = field(default_factory=dict)

    def next_version(self, target: str) -> int:
        """A version above all that the target holds."""
        return 1 + max((parts[target].high for parts in self.commits.values() if target in parts), default=-1)


def target_filter(targets: str | Sequence[str], column: str = "index_name") -> Column:
    """True for rows of the named targets; a name ending in ``*`` is a prefix."""
    names = [targets] if isinstance(targets, str) else list(targets)
    cond = F.lit(False)
    for name in names:
        if name.endswith("*"):
            cond = cond | F.col(column).startswith(name[:-1])
        else:
            cond = cond | (F.col(column) == F.lit(name))
    return cond


def read_manifest(spark: SparkSession, store: str) -> Manifest:
    """The latest manifest of a store; an empty one for a new store."""
    folder = f"{store.rstrip('/')}/{MANIFESTS}"
    numbers = [int(n) for n in entries(spark, folder) if n.isdigit()]
    if not numbers:
        return Manifest()
    data = json.loads(read_text(spark, f"{folder}/{max(numbers):012d}"))
    commits = {c: {t: Part(**part) for t, part in parts.items()} for c, parts in data["commits"].items()}
    return Manifest(data["number"], commits, data["writers"])


def _put_manifest(spark: SparkSession, store: str, manifest: Manifest) -> bool:
    """Write a manifest under its number, unless another writer was first."""
    return put_text(spark, f"{store.rstrip('/')}/{MANIFESTS}/{manifest.number:012d}", json.dumps(asdict(manifest)))


def _publish(spark: SparkSession, store: str, change: Callable[[Manifest], Manifest | None]) -> bool:
    """Apply a change to the latest manifest, again if another writer was faster; ``None`` changes nothing."""
    while True:
        with _turn:
            old = read_manifest(spark, store)
            new = change(old)
            if new is None:
                return False
            if _put_manifest(spark, store, Manifest(old.number + 1, new.commits, new.writers)):
                return True


def _write(rows: DataFrame, store: str, versions: tuple[int, int] | None = None) -> tuple[str, dict[str, Part]]:
    """Write rows as a commit that nobody sees yet; returns its id and what it holds.

    ``versions`` is the range of their ``batch_id``, which is looked up if not given.
    """
    spark, commit = rows.sparkSession, uuid.uuid4().hex
    path = f"{store.rstrip('/')}/commit={commit}"
    dated = rows.select(*STORED_METRIC_COLUMNS, F.substring("window_start", 1, 10).alias("window_date"))
    # Hardly a key repeats within a commit, so a dictionary of them would only cost time.
    dated.write.partitionBy("index_name", "window_date").option("parquet.enable.dictionary#doc_id", "false").parquet(path)
    days = {
        unquote(folder.removeprefix("index_name=")): sorted(
            d.removeprefix("window_date=") for d in entries(spark, f"{path}/{folder}") if d.startswith("window_date=")
        )
        for folder in entries(spark, path)
        if folder.startswith("index_name=")
    }
    if versions is None and days:
        written = _read(spark, store, [commit]).groupBy("index_name").agg(F.min("batch_id"), F.max("batch_id"))
        return commit, {t: Part(low, high, days[t]) for t, low, high in written.collect()}
    return commit, {t: Part(*(versions or (0, 0)), d) for t, d in days.items()}


def _add(spark: SparkSession, store: str, commit: str, parts: dict[str, Part], writer: str | None, number: int, first: int) -> None:
    def change(old: Manifest) -> Manifest | None:
        if writer is None:
            return Manifest(old.number, old.commits | {commit: parts}, old.writers)
        if writer in old.writers and old.writers[writer][1] >= number:
            return None
        return Manifest(old.number, old.commits | {commit: parts}, old.writers | {writer: [first, number]})

    _publish(spark, store, change)


def write_metric_batch(records: DataFrame, store: str, index_name: str, batch_id: int, name: str | None = None) -> None:
    """Write one batch of metric records; a write under a ``name`` that is already there changes nothing."""
    _write_numbered(records, store, index_name, int(batch_id), name, 0, int(batch_id))


def _write_numbered(
    records: DataFrame, store: str, index_name: str, version: int, writer: str | None, number: int, first: int
) -> None:
    own = F.lit(index_name).alias("index_name"), F.lit(version).cast("long").alias("batch_id")
    commit, parts = _write(records.select(*own, "doc_id", *RECORD_COLUMNS), store, (version, version))
    _add(records.sparkSession, store, commit, parts, writer, number, first)


def metric_sink(store: str, index_name: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into ``index_name``.

    A retried micro-batch changes nothing.  A stream on a new checkpoint numbers its
    versions above those already stored.
    """
    stream = f"stream-{index_name}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = read_manifest(batch.sparkSession, store)
        first, last = known.writers.get(stream) or (known.next_version(index_name), -1)
        if batch_id > last:
            _write_numbered(batch, store, index_name, first + batch_id, stream, batch_id, first)

    return upsert


def upsert_corrections(records: DataFrame, store: str, index_name: str, name: str | None = None) -> None:
    """Put corrected records above every version that ``index_name`` holds.

    Each correction is a commit of its own.  Give it a ``name`` to make it
    retryable: a second write under that name changes nothing.  Correct only windows
    that the stream has closed, since its later versions may rank higher.
    """
    known = read_manifest(records.sparkSession, store)
    if name is None or name not in known.writers:
        write_metric_batch(records, store, index_name, known.next_version(index_name), name)


def write_metric_versions(versions: DataFrame, store: str, name: str | None = None) -> None:
    """Add many metric versions (``index_name``, ``batch_id`` and record columns) as one commit.

    Exact retries of a batch collapse to one row per (target, batch, doc_id).  A
    write under a ``name`` that is already there changes nothing.
    """
    batches = versions.dropDuplicates(["index_name", "batch_id", "doc_id"]).select(*STORED_METRIC_COLUMNS)
    commit, parts = _write(batches.repartitionByRange("index_name", "window_start", "doc_id"), store)
    _add(versions.sparkSession, store, commit, parts, name, 0, 0)


def _read(spark: SparkSession, store: str, commits: Iterable[str]) -> DataFrame:
    """All rows of some commits, with ``window_date`` from the folder names."""
    paths = [f"{store.rstrip('/')}/commit={c}" for c in commits]
    schema = f"{STORED_SCHEMA}, window_date string"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, commit string").option("basePath", store).parquet(*paths).drop("commit")


def read_metric_store(
    spark: SparkSession, store: str, target: str | None = None, since: str | None = None, manifest: Manifest | None = None
) -> DataFrame:
    """Every version that the store holds, of one target or of all.

    With ``since``, a day such as ``2026-05-04``, only windows that started on that
    day or later; the folders of earlier days are not read.  An earlier ``manifest``
    gives the store as it was then.
    """
    wanted = lambda name, part: target in (None, name) and (since is None or part.days[-1] >= since)
    commits = (manifest or read_manifest(spark, store)).commits
    rows = _read(spark, store, [c for c, parts in commits.items() if any(wanted(*p) for p in parts.items())])
    if target is not None:
        rows = rows.where(F.col("index_name") == target)
    if since is not None:
        rows = rows.where(F.col("window_date") >= since)
    return rows.select(*STORED_METRIC_COLUMNS)


def _replace(spark: SparkSession, store: str, commits: Sequence[str], rows: DataFrame) -> bool:
    """Show ``rows`` in place of some commits; false if another compaction has replaced any of them meanwhile."""
    commit, parts = _write(rows, store)

    def change(old: Manifest) -> Manifest | None:
        if not old.commits.keys() >= set(commits):
            return None
        left = {c: p for c, p in old.commits.items() if c not in commits}
        return Manifest(old.number, left | ({commit: parts} if parts else {}), old.writers)

    return _publish(spark, store, change)


def compact_metric_store(spark: SparkSession, store: str, through: int | None = None) -> bool:
    """Merge the versions up to batch ``through`` (default: all) into one current record per ``doc_id``.

    Later versions stay as they are, and so do commits written meanwhile.  Returns
    whether anything was merged; of two compactions at a time one merges nothing.
    """
    commits = read_manifest(spark, store).commits
    within = lambda part: through is None or part.low <= int(through)
    chosen = [c for c, parts in commits.items() if any(map(within, parts.values()))]
    if not chosen:
        return False
    old = F.lit(True) if through is None else F.col("batch_id") <= int(through)
    rows = _read(spark, store, chosen).select(*STORED_METRIC_COLUMNS)
    kept = current_metrics(rows.where(old), "*").select(*STORED_METRIC_COLUMNS)
    return _replace(spark, store, chosen, kept.unionByName(rows.where(~old).distinct()))


def remove_metrics_before(spark: SparkSession, store: str, target: str, before: str, manifest: Manifest) -> bool:
    """Remove the target's records whose window started before a time such as ``2026-05-04T02:00:00.000Z``.

    Takes them out of the commits in ``manifest``; later ones stay as they are.
    Returns false, with nothing removed, if these commits have been compacted since.
    """
    chosen = [c for c, parts in manifest.commits.items() if target in parts and parts[target].days[0] <= before[:10]]
    rows = _read(spark, store, chosen).select(*STORED_METRIC_COLUMNS)
    gone = F.coalesce((F.col("index_name") == target) & (F.col("window_start") < before), F.lit(False))
    return rows.where(gone).isEmpty() or _replace(spark, store, chosen, rows.where(~gone))


def current_metrics(versions: DataFrame, targets: str | Sequence[str] = ALL_TARGETS) -> DataFrame:
    """The current version of each record per ``(index_name, doc_id)`` in the chosen targets.

    ``max_by`` keeps the row of the greatest ``batch_id``.  Versions are sorted for
    it once, after they are dealt by record to as many tasks as their number needs.
    """
    chosen = versions.where(target_filter(targets))
    chosen = chosen.repartition(tasks_for(chosen.count(), TASK_VERSIONS, versions.sparkSession), "index_name", "doc_id")
    payload = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    current = chosen.groupBy("index_name", "doc_id").agg(
        F.max("batch_id").alias("batch_id"), F.max_by(payload, F.col("batch_id")).alias("_r")
    )
    return current.select("index_name", "doc_id", "batch_id", *[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS])


def current_numbers(versions: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """``doc_id`` and some number columns of one target's current records.

    Single numbers are aggregated by hash, so versions need no sort, and only these
    columns are read and dealt to tasks.
    """
    chosen = versions.where(target_filter(target)).select("doc_id", "batch_id", *columns)
    chosen = chosen.repartition(tasks_for(chosen.count(), TASK_VERSIONS, versions.sparkSession), "doc_id")
    return chosen.groupBy("doc_id").agg(*(F.max_by(c, "batch_id").alias(c) for c in columns))


def current_records(versions: DataFrame, target: str) -> DataFrame:
    """Current records of one target in record-column order (``doc_id`` first)."""
    cur = current_metrics(versions, target)
    return cur.select("doc_id", *RECORD_COLUMNS)
