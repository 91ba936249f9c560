"""Exact token counts at every prefix of a text, for tokenizers that mark word ends.

Encoding is known for a whole text only, yet most questions ask about its
beginnings: how many tokens do the first thousand characters have, and how much
of the text fits into a budget?  Dynamic programming over prefixes answers them
all in one pass.  The encoding of a prefix is the encoding of a shorter one plus
one token, and of all tokens that could end there only one stays as it is beside
the token before it.  So each prefix keeps its last token and its count, and the
next ones build on them.

``prefix_counts`` stores the counts, ``tokens_within`` and ``longest_within``
answer questions from them without encoding anything again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from taskpulse.llm.tables import releasing

#: Characters of text, and of remembered words and tokens, that a worker holds at a time.
SLICE_CHARS = 1 << 20
KNOWN_CHARS = 1 << 22
#: Texts of these characters alone are split into words by a faster library.
LATIN_TEXT = re.compile("[\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*")
LATIN_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zªµºß-öø-ɏ]+|[0-9]|[^\s0-9a-zªµºß-öø-ɏ]+")
#: Code points that count as white space; none lies beyond the last.
SPACES = np.zeros(0x3002, np.bool_)
SPACES[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
#: Stands for the count of a prefix that would cut a letter from its accent.
TORN = 0xFFFFFFFF
WORD_END = "</w>"
#: A pair of tokens is the first times this plus the second; the start of a word counts as a token of its own.
PAIRS = 1 << 31
WORD_START = PAIRS - 1
#: Bytes at the start of words whose prefixes are kept for other words with the same start.
STEM = 4


def _byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: its own if printable, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _longest_by_ending(tokens: dict[bytes, int]) -> dict[bytes, int]:
    """The length of the longest token with each ending of up to three bytes."""
    longest: dict[bytes, int] = {}
    for token in tokens:
        longest[token[-3:]] = max(longest.get(token[-3:], 2), len(token))
    return longest


class PrefixCounter:
    """Counts tokens by the vocabulary, merges and added tokens of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, steps = data["model"], [s["type"] for s in data["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only BPE files for composed lower-case words with marked ends are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        values, vocab = _byte_values(), model["vocab"]
        # Tokens by their bytes: those inside a word, and those that end one.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in vocab.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            letters = token.removesuffix(WORD_END) if ends else token
            if all(c in values for c in letters):
                (self.final if ends else self.inner)[bytes(values[c] for c in letters)] = i
        self.letters = {i: (t, False) for t, i in self.inner.items()} | {i: (t, True) for t, i in self.final.items()}
        self.inner_longest, self.final_longest = _longest_by_ending(self.inner), _longest_by_ending(self.final)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.added = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in data["added_tokens"]) + ")")
        self.has_added = bool(data["added_tokens"])
        # Whether two tokens stay as they are side by side, by the code of the pair.
        self.beside: dict[int, bool] = {}
        self.stems: dict[bytes, tuple[list[int], list[int], list[int], int]] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _merged(self, ids: list[int]) -> list[int]:
        """Join the pair of lowest rank, the leftmost first, until none is left."""
        while True:
            ranked = [(self.merges[p][0], k) for k, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
            if not ranked:
                return ids
            k = min(ranked)[1]
            ids[k : k + 2] = [self.merges[ids[k], ids[k + 1]][1]]

    def _symbols(self, token: int) -> list[int]:
        letters, ends = self.letters[token]
        ids = [self.inner[letters[k : k + 1]] for k in range(len(letters))]
        return [*ids[:-1], self.final[letters[-1:]]] if ends else ids

    def _stays(self, pair: int) -> bool:
        """Whether two tokens come out unchanged when their letters are encoded together."""
        if (known := self.beside.get(pair)) is not None:
            return known
        tokens = [t for t in divmod(pair, PAIRS) if t != WORD_START]
        self.beside[pair] = stays = self._merged([s for t in tokens for s in self._symbols(t)]) == tokens
        return stays

    def _word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, when the text ends there."""
        if word[0] == "'" and len(word) == 3 and word[1:].isalpha():
            # Cut short, 're, 've and 'll are an apostrophe and a letter, which are two words.
            mark, letter = self._counts_of(b"'")[0], self._counts_of(word[1].encode())[0]
            return [mark, mark + letter, self._counts_of(word.encode())[-1]]
        raw = word.encode("utf-8", "replace")
        counts = self._counts_of(raw)
        if len(raw) == len(word):
            return counts
        # A character ends where the next one starts.
        return [n for n, following in zip(counts, raw[1:] + b" ") if following & 0xC0 != 0x80]

    def _search(self, final: bool, word: bytes, end: int, last: list[int]) -> tuple[int, int]:
        """The one token that can end at ``end`` beside the token before it, and where it starts."""
        tokens, longest = (self.final, self.final_longest) if final else (self.inner, self.inner_longest)
        for start in range(max(0, end - longest.get(word[max(0, end - 3) : end], 2)), end):
            token = tokens.get(word[start:end])
            if token is not None and self._stays(last[start] + token):
                return token, start
        raise ValueError(f"{word[:40]!r} can't be encoded")

    def _extend(self, word: bytes, last: list[int], inner: list[int], whole: list[int], start: int, inner_end: int) -> int:
        """Go on to the end of a word from what is known of its first prefixes."""
        inner_token, final_token, beside = self.inner.get, self.final.get, self.beside.get
        for end in range(len(whole) + 1, len(word) + 1):
            # Only one token fits, so the likeliest is tried first: the last one with a letter more.
            if end <= inner_end:
                token = inner_token(word[start:end])
                if token is None or not beside(last[start] + token):
                    token, start = self._search(False, word, end, last)
                inner.append(inner[start] + 1)
                last.append(token * PAIRS)
            token, at = final_token(word[start:end]), start
            if token is None or not beside(last[at] + token):
                token, at = self._search(True, word, end, last)
            whole.append(inner[at] + 1)
        return start

    def _counts_of(self, word: bytes) -> list[int]:
        """Tokens of each prefix of a word in bytes, as if the word ended there."""
        stem = word[:STEM]
        if (begun := self.stems.get(stem)) is None:
            # Per prefix: its last token, times PAIRS, its count if the word goes on, and if it ends; then where the last token starts.
            lists = [WORD_START * PAIRS], [0], []
            begun = self.stems[stem] = *lists, self._extend(stem, *lists, 0, len(stem))
        last, inner, whole, start = begun
        if len(word) > STEM:
            last, inner, whole = last.copy(), inner.copy(), whole.copy()
            self._extend(word, last, inner, whole, start, len(word) - 1)
        return whole

    def learn(self, words: set[str]) -> None:
        for word in words.difference(self.words):
            self.words[word] = array("I", self._word_counts(word)).tobytes()
            self.held += len(word)

    def _plain_counts(self, text: str) -> np.ndarray:
        """Counts after 0, 1, 2 ... characters of composed lower-case text."""
        words = (LATIN_WORDS if LATIN_TEXT.fullmatch(text) else self.pattern).findall(text)
        if self.held > KNOWN_CHARS:
            for known in (self.words, self.stems, self.beside):
                known.clear()
            self.held = 0
        self.learn(set(words))
        inside = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        sums = np.cumsum(inside[ends - 1], dtype=np.int64)
        before = np.repeat(np.append(0, sums[:-1])[: len(words)], np.diff(ends, prepend=0))
        counts = np.append(0, inside + before)
        # Every character but white space belongs to a word, so they follow each other in step.
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return counts[np.append(0, np.cumsum(~SPACES[np.minimum(codes, len(SPACES) - 1)]))]

    def _normal_counts(self, text: str) -> np.ndarray:
        """The same for any text without added tokens, by its own characters."""
        lower = text.replace("Σ", "σ").lower()
        if len(lower) == len(text) and (text.isascii() or unicodedata.is_normalized("NFC", text)):
            return self._plain_counts(lower)
        parts, ends, at, size = [], [0], [0], 0
        for letter in regex.findall(r"\X", text):
            own = unicodedata.normalize("NFC", letter).replace("Σ", "σ").lower()
            if len(letter) > 1 and len(own) == len(letter) and unicodedata.is_normalized("NFC", letter):
                ends += range(ends[-1] + 1, ends[-1] + len(letter))
                at += range(size + 1, size + len(letter))
            parts.append(own)
            size += len(own)
            ends.append(ends[-1] + len(letter) if at[-1] == size - len(own) else ends[-1] + 1)
            at.append(size)
        counts = np.full(len(text) + 1, TORN, np.int64)
        counts[ends] = self._plain_counts("".join(parts))[at]
        return counts

    def _part_counts(self, text: str) -> Iterator[np.ndarray]:
        """Counts of a text in pieces that end at white space, each from its second entry on."""
        total, start = 0, 0
        while start < len(text):
            end = start + SLICE_CHARS
            while end < len(text) and not text[end - 1].isspace():
                end += 1
            counts = self._normal_counts(text[start:end])[1:]
            yield np.where(counts == TORN, TORN, counts + total)
            total, start = total + int(counts[-1]), end

    def prefixes(self, text: str) -> bytes:
        """The counts after 0, 1, 2 ... characters, as big-endian unsigned 32-bit integers."""
        parts = self.added.split(text) if self.has_added else [text]
        found, total = [np.zeros(1, np.int64)], 0
        for part, token in zip(parts[::2], [*parts[1::2], ""]):
            # Until its last character is there, an added token is ordinary text.
            counts = [c.astype(np.int64) for c in self._part_counts(part + token[:-1])]
            own = np.concatenate([np.zeros(1, np.int64), *counts])
            if token:
                own = np.append(own, own[len(part)] + 1)
            found.append(np.where(own == TORN, TORN, own + total)[1:])
            total += int(own[-1])
        return np.concatenate(found).astype(">u4").tobytes()


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    """The counter that a worker keeps for its next partitions, with at most ``KNOWN_CHARS`` of words."""
    return PrefixCounter(definition)


def prefix_counts(docs: DataFrame, tokenizer: str, text_col: str = "text", counts_col: str = "prefix_tokens") -> DataFrame:
    """Replace the text by ``prefix_tokens``: the exact token count of each of its prefixes.

    The column holds one big-endian unsigned 32-bit integer per prefix, from the
    empty one to the whole text, in characters (code points).  ``tokenizer`` is the
    path of a BPE file whose words are composed, in lower case and marked at their
    ends.  No begin or end token is counted; an added token written out in a text is
    one.  A null text counts as empty.  A prefix that would part a letter from an
    accent that the tokenizer joins to it has no count.  A column named
    ``counts_col`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = docs.drop(*{counts_col} - {text_col})
    names = [c for c in rest.columns if c != text_col]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts, others = batch.column(batch.schema.get_field_index(text_col)), batch.select(names)
            first, found, size = 0, [], 0
            for k, text in enumerate(texts):
                found.append(counter.prefixes(text.as_py() or ""))
                size += len(found[-1])
                if size > 4 * SLICE_CHARS or k == len(texts) - 1:
                    rows = others.slice(first, len(found))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], [*names, counts_col])
                    first, found, size = k + 1, [], 0

    schema = rest.select(*names, F.lit(None).cast("binary").alias(counts_col)).schema
    return rest.mapInArrow(releasing(work), schema)


def tokens_within(counts: Column, chars: Column | None = None) -> Column:
    """Tokens of the first ``chars`` characters, or of the whole text; null where that prefix has no count."""
    start = F.octet_length(counts) - 3 if chars is None else F.least(4 * chars + 1, F.octet_length(counts) - 3)
    found = F.conv(F.hex(F.substring(counts, start, F.lit(4))), 16, 10).cast("long")
    return F.nullif(found, F.lit(TORN))


@F.pandas_udf(LongType())
def _longest(counts: pd.Series, budget: pd.Series) -> pd.Series:
    # A longer prefix can have fewer tokens, as when a word gets its last letter, so the last that fits is sought.
    return pd.Series(
        [None if c is None else int(np.flatnonzero(np.frombuffer(c, ">u4") <= max(0, b))[-1]) for c, b in zip(counts, budget)], dtype="Int64"
    )


def longest_within(counts: Column, budget: Column) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return _longest(counts, budget.cast("long"))
