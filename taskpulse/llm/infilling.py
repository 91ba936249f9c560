"""Fill-in-the-middle training texts, assembled by a secondary sort.

A document is cut into a prefix, a middle and a suffix of whole lines, which are
written in another order with a mark before each, so that a model learns to fill
gaps.  No task builds a whole output text.  Each document becomes pieces of a
few lines; they are dealt out by document and sorted by their place in the
output, and what reads them sees one text after another as a stream.

- psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- plain: the text as it is; for empty texts, texts that hold a mark, and the share that is to stay plain
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, MIDDLE, SUFFIX = MARKS = b"<P>", b"<M>", b"<S>"
#: The marks in the order of each form's output.
FORMS = {"plain": [b""], "psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
PIECE_BYTES = 1 << 14
BATCH_BYTES = 1 << 22
#: Place of the row that describes a document, before its pieces.
HEAD = -1
#: Places of the original text: pieces behind the n-th mark of MARKS start at n times this.
PART = 1 << 40
_CUT = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output_sha256": "string", "restored_sha256": "string"}


def _chances(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that the seed and a document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{int(seed)}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _chars(raw: np.ndarray) -> int:
    return int(np.count_nonzero((raw & 0xC0) != 0x80))


def _pieces(text: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """A part of the text as pieces of whole lines; a line that is longer than a piece is cut."""
    while start < end:
        lines = int(np.searchsorted(ends, start + PIECE_BYTES, "right"))
        stop = min(end, int(ends[lines - 1]) if lines and ends[lines - 1] > start else start + PIECE_BYTES)
        yield text[start:stop]
        start = stop


def _cut(text: bytes, chances: list[int], percent: int, spm_percent: int) -> tuple[tuple, list[bytes]]:
    """Lines, form and characters before and in the middle of one text, and the pieces of its output."""
    raw = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(raw == 10) + 1
    if text and text[-1] != 10:
        ends = np.append(ends, len(text))
    n = len(ends)
    if not text or chances[2] % 100 >= percent or any(m in text for m in MARKS):
        return (n, "plain", None, None), list(_pieces(text, ends, 0, len(text)))
    form = "spm" if chances[3] % 100 < spm_percent else "psm"
    first, second = (int(ends[c - 1]) if c else 0 for c in sorted(h % (n + 1) for h in chances[:2]))
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    found = []
    for mark in FORMS[form]:
        own = list(_pieces(text, ends, *parts[mark])) or [b""]
        found += [mark + own[0], *own[1:]]
    return (n, form, _chars(raw[:first]), _chars(raw[first:second])), found


def _piece_batch(rows: list[int], places: list[int], pieces: list[bytes], schema: pa.Schema) -> pa.RecordBatch:
    known = {"row": pa.array(rows, pa.int64()), "place": pa.array(places, pa.int64()), "piece": pa.array(pieces, pa.binary())}
    return pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(len(rows), f.type)) for f in schema], schema=schema)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """Cut and rearrange every text, as pieces in output order.

    Of all documents ``percent`` in a hundred are rearranged, and of these
    ``spm_percent`` in a hundred take the form spm.  The seed and the id decide form
    and cuts, so reruns agree; a null id counts as an empty one.

    The pieces of a document lie in one partition, sorted by ``place``.  Joined,
    their ``piece`` columns are its output in UTF-8.  Before them stands a row
    without a piece that has ``id``, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (characters, null if plain).  ``row`` tells documents apart, also
    those with equal ids.  A null text counts as empty.  Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    chances = [h.alias(f"chance_{k}") for k, h in enumerate(_chances(id_col, seed))]
    wanted = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *chances, text)
    types = {"row": "long", "place": "long", "id": wanted.schema["id"].dataType} | _CUT | {"piece": "binary"}
    layout = StructType()
    for name, kind in types.items():
        layout.add(name, kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            schema = pa.schema(
                [("row", pa.int64()), ("place", pa.int64()), ("id", ids.type), ("n", pa.int64()), ("form", pa.string())]
                + [("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
                + [("output_sha256", pa.string()), ("restored_sha256", pa.string()), ("piece", pa.binary())]
            )
            chosen = list(zip(*(batch.column(f"chance_{k}").to_pylist() for k in range(4))))
            heads, rows, places, pieces, size = [], [], [], [], 0
            for row, own, text in zip(batch.column("row").to_pylist(), chosen, batch.column("text")):
                head, found = _cut(text.as_py(), own, percent, spm_percent)
                heads.append(head)
                for place, piece in enumerate(found):
                    rows.append(row)
                    places.append(place)
                    pieces.append(piece)
                    size += len(piece)
                    if size >= BATCH_BYTES:
                        yield _piece_batch(rows, places, pieces, schema)
                        rows, places, pieces, size = [], [], [], 0
            if rows:
                yield _piece_batch(rows, places, pieces, schema)
            n = batch.num_rows
            cuts = [pa.array(c, schema.field(k).type) for k, c in enumerate(zip(*heads), start=3)] if n else [pa.nulls(0, f.type) for f in list(schema)[3:7]]
            fixed = [batch.column("row"), pa.array([HEAD] * n, pa.int64()), ids, *cuts, *(pa.nulls(n, f.type) for f in list(schema)[7:])]
            yield pa.RecordBatch.from_arrays(fixed, schema=schema)

    return wanted.mapInArrow(work, layout).repartition("row").sortWithinPartitions("row", "place")


class _Reader:
    """Follows one document after another through sorted pieces, with a running digest of each."""

    def __init__(self, digest_col: str, restores: bool):
        self.digest_col, self.restores, self.head = digest_col, restores, None

    def start(self, head: dict) -> None:
        self.head, self.digest, self.marks, self.place = head, hashlib.sha256(), list(FORMS[head["form"]]), 0

    def take(self, piece: bytes) -> tuple[int, bytes]:
        """Digest a piece, and where texts are to be restored, find its place in the original."""
        self.digest.update(piece)
        if self.restores and self.marks and piece.startswith(self.marks[0]):
            # The text holds no marks, so the next one awaited starts the next part.
            mark = self.marks.pop(0)
            self.place = PART * MARKS.index(mark) if mark else 0
            piece = piece[len(mark) :]
        self.place += 1
        return self.place, piece

    def finished(self) -> dict:
        return self.head | {self.digest_col: self.digest.hexdigest()}


def _followed(pieces: DataFrame, digest_col: str, restores: bool) -> DataFrame:
    """Read sorted pieces as texts: add the digest of each, and pass on its pieces if they are restored."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, schema = _Reader(digest_col, restores), None
        for batch in batches:
            schema = batch.schema
            heads, rows, places, found = [], [], [], []
            at = dict(_heads(batch))
            for k, (row, piece) in enumerate(zip(batch.column("row").to_pylist(), batch.column("piece").to_pylist())):
                if k in at:
                    if reader.head:
                        heads.append(reader.finished())
                    reader.start(at[k])
                    continue
                place, rest = reader.take(piece)
                if restores:
                    rows.append(row)
                    places.append(place)
                    found.append(rest)
            if rows:
                yield _piece_batch(rows, places, found, schema)
            if heads:
                yield pa.RecordBatch.from_pylist(heads, schema)
        if reader.head:
            yield pa.RecordBatch.from_pylist([reader.finished()], schema)

    return pieces.mapInArrow(work, pieces.schema)


def _heads(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
    """The rows of a batch that describe documents, by their number."""
    at = np.flatnonzero(batch.column("place").to_numpy() == HEAD)
    return zip(at.tolist(), batch.take(pa.array(at)).to_pylist())


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The documents of ``fill_in_middle`` in their original order, found from output and form alone.

    The result has the layout of its input, with the digest of each output in
    ``output_sha256``.  Pieces are sorted anew where they are, without another
    shuffle.
    """
    return _followed(pieces, "output_sha256", restores=True).sortWithinPartitions("row", "place")


def restored_digests(restored: DataFrame) -> DataFrame:
    """One row per document of ``restored_pieces``, with the digest of its text in ``restored_sha256``."""
    return _followed(restored, "restored_sha256", restores=False).drop("row", "place", "piece")


def joined_texts(pieces: DataFrame) -> DataFrame:
    """``id`` and the whole ``text`` that the pieces of each document make up; each text has to fit in memory."""
    parts = F.array_sort(F.collect_list(F.when(F.col("place") != HEAD, F.struct("place", F.hex("piece").alias("hex")))))
    text = F.unhex(F.array_join(F.transform(parts, lambda p: p["hex"]), "")).cast("string")
    return pieces.groupBy("row").agg(F.first("id", ignorenulls=True).alias("id"), text.alias("text")).drop("row")
