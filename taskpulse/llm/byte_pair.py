"""Byte-pair encoding and decoding of whole texts, by speculation and verification.

A word is first cut greedily into the longest known tokens.  That guess is the
true encoding exactly when every two neighbouring tokens stay as they are if
merged on their own, so all neighbours of a batch are checked at once against
the pairs seen so far.  Only words with a failing pair, and pairs not seen
before, go through exact merging by rank.

Letters that newer Unicode versions added may split into words differently than
in a tokenizer library with older tables.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.tables import releasing

#: How a byte-level tokenizer splits text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts of ASCII and Latin letters alone, which is most text in Western languages, in a faster library.
_LATIN = r"a-zA-ZªµºÀ-ÖØ-öø-ɏ"
LATIN_WORDS = re.compile(rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?(?:[0-9]+|[^\s0-9{_LATIN}]+)|\s+(?!\S)|\s+")
BEYOND_LATIN = re.compile("[^\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")
SLICE_CHARS = 1 << 20
KNOWN_WORDS = KNOWN_PAIRS = 1 << 18
LONG_WORD = 64
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_words(text: str) -> list[str]:
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and added tokens of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, before = data["model"], data["pre_tokenizer"]
        plain = before and before["type"] == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        if model["type"] != "BPE" or not plain or data["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE files are supported")
        letters = _byte_letters()
        as_bytes = lambda t: b"".join(bytes([letters[c]]) if c in letters else c.encode() for c in t)
        vocab = model["vocab"]
        self.ids = {as_bytes(t): i for t, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in chain(self.ids.items(), ((as_bytes(t), i) for t, i in self.added.items())):
            self.tokens[i] = token
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.single = np.array([self.ids[bytes([b])] for b in range(256)])
        codes = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks = np.append(codes[order], NEVER << 20), np.append(order, NEVER)
        self.made = np.array([new for _, new in self.merges.values()], np.int64)
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[int]:
        """Exact encoding of one word: always join the pair of lowest rank, the leftmost first."""
        ids, n = self.single[np.frombuffer(word, np.uint8)].tolist(), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, new, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                self._offer(queue, ids, i, after[i])
            if before[i] >= 0:
                self._offer(queue, ids, before[i], i)
        return [t for t in ids if t >= 0]

    def _offer(self, queue: list, ids: list[int], i: int, j: int) -> None:
        if (pair := (ids[i], ids[j])) in self.merges:
            heapq.heappush(queue, (*self.merges[pair], i, pair))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left << 32 | right
        at = np.searchsorted(self.pair_codes, codes)
        return np.where(self.pair_codes[at] == codes, self.pair_ranks[at], NEVER)

    def merged_together(self, words: list[bytes]) -> list[list[int]]:
        """Exact encodings of many words: each round joins the pair of lowest rank in every short word."""
        short = [w for w in words if len(w) <= LONG_WORD]
        ids = self.single[np.frombuffer(b"".join(short), np.uint8)]
        starts = np.concatenate(([0], np.cumsum([len(w) for w in short]))).astype(np.int64)
        word = np.repeat(np.arange(len(short)), np.diff(starts))
        ranks = np.full(len(ids), NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
        while len(ids):
            lowest = np.minimum.reduceat(ranks, starts[:-1])
            hit = (ranks == lowest[word]) & (ranks < NEVER)
            if not hit.any():
                break
            # Of pairs that overlap, as in a run of one letter, every second one is joined.
            places = np.arange(len(ids))
            hit &= (places - np.maximum.accumulate(np.where(hit, -1, places))) % 2 == 1
            ids[hit] = self.made[ranks[hit]]
            stays = np.ones(len(ids), np.bool_)
            stays[1:] = ~hit[:-1]
            ids, word, ranks, hit = ids[stays], word[stays], ranks[stays], hit[stays]
            starts = np.searchsorted(word, np.arange(len(short) + 1))
            changed = np.flatnonzero(hit)
            changed = np.union1d(changed, changed[changed > 0] - 1)
            last = changed == len(ids) - 1
            after = np.where(last, changed, changed + 1)
            same = ~last & (word[changed] == word[after])
            ranks[changed] = np.where(same, self._ranks(ids[changed], ids[after]), NEVER)
        flat, bounds = ids.tolist(), starts.tolist()
        done = (flat[a:b] for a, b in zip(bounds, bounds[1:]))
        return [next(done) if len(w) <= LONG_WORD else self.merged(w) for w in words]

    def guessed(self, word: bytes) -> list[int]:
        """The longest known token from the left, again and again."""
        ids, known, longest, at, n = [], self.ids, self.longest, 0, len(word)
        while at < n:
            end = min(n, at + longest.get(word[at : at + 2], 1))
            while (token := known.get(word[at:end])) is None:
                end -= 1
            ids.append(token)
            at = end
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode the new ones of these words together."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        words = list(words.difference(self.words))
        if not words:
            return
        raw = [w.encode("utf-8", "replace") for w in words]
        guesses = [self.guessed(w) for w in raw]
        bounds = np.concatenate(([0], np.cumsum([len(g) for g in guesses])))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(bounds[-1]))
        # A token that stands alone is paired with itself shifted by the vocabulary: does it merge to itself?
        right = np.append(flat[1:], 0)
        right[bounds[1:] - 1] = len(self.tokens)
        codes, where = np.unique(flat << 32 | right, return_inverse=True)
        fine = np.logical_and.reduceat(self._stay(codes.tolist())[where], bounds[:-1])
        exact = iter(self.merged_together([w for w, good in zip(raw, fine) if not good]))
        for word, guess, good in zip(words, guesses, fine.tolist()):
            self.words[word] = array("I", guess if good else next(exact)).tobytes()

    def _stay(self, pairs: list[int]) -> np.ndarray:
        """Which pairs of tokens come out unchanged when their bytes are encoded together."""
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        new = [p for p in pairs if p not in self.pairs]
        tokens = [[p >> 32] if p & 0xFFFFFFFF == len(self.tokens) else [p >> 32, p & 0xFFFFFFFF] for p in new]
        exact = self.merged_together([b"".join(self.tokens[t] for t in pair) for pair in tokens])
        self.pairs.update((p, pair == found) for p, pair, found in zip(new, tokens, exact))
        return np.fromiter(map(self.pairs.__getitem__, pairs), np.bool_, len(pairs))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if sum(map(len, texts)) > 2 * SLICE_CHARS:
            return [b"".join(self._encode_pieces(t)) for t in texts]
        parts = [[split_words(p) for p in self._parts(t)] for t in texts]
        self.learn(set(chain.from_iterable(chain.from_iterable(parts))))
        known = self.words.__getitem__
        return [b"".join(map(known, p[0]) if len(p) == 1 else self._rejoin(t, p)) for t, p in zip(texts, parts)]

    def _parts(self, text: str) -> list[str]:
        """The text around the added tokens written in it."""
        return self.special.split(text)[::2] if self.added else [text]

    def _rejoin(self, text: str, parts: list[list[str]]) -> Iterator[bytes]:
        for words, token in zip(parts, [*self.special.findall(text), None]):
            yield b"".join(map(self.words.__getitem__, words))
            if token:
                yield self.added[token].to_bytes(4, "little")

    def _encode_pieces(self, text: str) -> Iterator[bytes]:
        """The same for a very long text, some of its words at a time."""
        for part, token in zip(self._parts(text), [*(self.special.findall(text) if self.added else []), None]):
            found = (m[0] for m in WORDS.finditer(part))
            while words := list(islice(found, SLICE_CHARS // 4)):
                self.learn(set(words))
                yield b"".join(map(self.words.__getitem__, words))
            if token:
                yield self.added[token].to_bytes(4, "little")

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _batches(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in order, about ``SLICE_CHARS`` at a time; null is empty."""
    first, texts, size = 0, [], 0
    for k, value in enumerate(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE_CHARS:
            yield first, texts
            first, texts, size = k + 1, [], 0
    if texts:
        yield first, texts


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``token_ids``: the text's tokens as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file, read where the job
    starts.  Ids are those of that file's own library without special tokens
    added; an added token written out in a text gets its id.  A null text counts
    as empty and has no ids.  A column of that name is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = docs.drop(ids_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            for first, texts in _batches(batch.column(batch.schema.get_field_index(text_col))):
                rows = batch.slice(first, len(texts))
                ids = pa.array(codec.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*batch.schema.names, ids_col])

    return rest.mapInArrow(releasing(work), rest.withColumn(ids_col, F.lit(None).cast("binary")).schema)


def decode_texts(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text that ``token_ids`` stand for.  Null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    rest = encoded.drop(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                column = rows.column(batch.schema.get_field_index(ids_col))
                texts = pa.array([codec.decode(v.as_py() or b"") for v in column], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*batch.schema.names, text_col])

    return rest.mapInArrow(releasing(work), rest.withColumn(text_col, F.lit(None).cast("string")).schema)
