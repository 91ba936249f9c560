"""Filter audit, infilling and token counts against plain evaluation on small made-up texts."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from taskpulse.llm import queries
from taskpulse.llm.filter_audit import COUNTS, SLICE_BYTES, filter_interactions, judge_texts
from taskpulse.llm.infilling import PIECE_BYTES, fill_in_middle, joined_texts, restored_digests, restored_pieces
from taskpulse.llm.token_counts import TORN, longest_within, prefix_counts, tokens_within

DOCS = "doc_id long, text string, source string, row string, part string, words long"
# Made-up texts with odd cases: null, empty, white space, copies, marks, long lines, capitals, symbols, rare letters.
TEXTS = [
    None, "", " \n", "one line", "one line", "a\nb\r\n\nc", "\n\n\n", "with <P> a mark\nin it\n", "x" * (2 * PIECE_BYTES + 5) + "\nshort\nend\n",
    "été\nñandú 日本語\n🎉 end", "SHOUTING IS\nNOT fine", "price: 5$ & more", " ".join(f"w{k}" for k in range(60)), " ".join(["same"] * 60),
    "".join(f"line {k}\n" for k in range(5000)), "same text", None, "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "own", "own", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def failures(texts):
    """The letters that each text fails, by the definitions alone."""
    seen = set()
    for text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        yield "".join(k for k, failed in tests.items() if failed)


def test_texts_fail_the_filters_they_should(docs, none):
    found = {r.id: (r.part, r.fails) for r in judge_texts(docs).collect()}
    assert found == {k: (f"s{k % 3}" if k % 5 else "", f) for k, f in enumerate(failures(TEXTS))}
    assert judge_texts(none).count() == 0


def test_repeated_and_missing_ids_have_no_smaller_one(spark):
    rows = [(None, "t"), (4, "t"), (4, "t"), (5, "t"), (None, "t")]
    judged = judge_texts(spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], DOCS))
    assert sorted((r.id or 0, "E" in r.fails) for r in judged.collect()) == [(0, False), (0, False), (4, False), (4, False), (5, True)]


def test_words_of_a_long_text_are_all_counted(spark):
    text = "".join(f"w{k % 150_000} " for k in range(230_000))
    assert len(text) > SLICE_BYTES
    long, less = (spark.createDataFrame([(1, t, None, None, None, None)], DOCS) for t in (text, text + "w1 " * 1000))
    assert judge_texts(long).first().fails == "" and judge_texts(less).first().fails == "B"


def test_interactions_equal_one_run_per_order(spark):
    sets = ["", "A", "AB", "ABE", "BCDE", "ABCDE", "D", "AB", "E", ""]
    rows = [(f"p{k % 2}", f, k % 3 == 0, None if k % 4 else True) for k, f in enumerate(sets)]
    found = filter_interactions(spark.createDataFrame(rows, "part string, fails string, good boolean, toxic boolean"))
    wanted, by_filter = {}, Counter()
    for order in permutations("ABCDE"):
        left = rows
        for step, letter in enumerate(order, start=1):
            gone = [r for r in left if letter in r[1]]
            earlier = set(order[: step - 1])
            left = [r for r in left if letter not in r[1]]
            for part in ("p0", "p1"):
                own = [r for r in gone if r[0] == part]
                by_filter[part, letter] += len(own)
                wanted[part, "".join(order), step] = [
                    sum(r[0] == part for r in left), len(own),
                    sum(r[0] == part and letter in r[1] and bool(earlier & set(r[1])) for r in rows),
                    sum(r[0] == part and r[1] == letter for r in rows), sum(r[2] for r in own), sum(bool(r[3]) for r in own),
                ]
    rows = found.collect()
    assert len(rows) == len(wanted) == 1200
    for r in rows:
        assert [r[c] for c in COUNTS] == [*wanted[r.part, r.filter_order, r.step], by_filter[r.part, r.filter_order[r.step - 1]]]


def infilled(doc_id, text, percent, spm_percent):
    """Form, sizes and output of one text, by whole-text operations."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, kind = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    first, second = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (lines[:first], lines[first:second], lines[second:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= percent:
        return len(lines), "plain", None, None, text
    if kind % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (60, 0)])
def test_infilling_equals_whole_text_operations(docs, none, percent, spm_percent):
    pieces = fill_in_middle(docs, percent=percent, spm_percent=spm_percent)
    outputs = {r.id: r.text for r in joined_texts(pieces).collect()}
    rows = restored_digests(restored_pieces(pieces)).collect()
    assert len(rows) == len(outputs) == len(TEXTS)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        text = TEXTS[r.id] or ""
        *cut, output = infilled(r.id, text, percent, spm_percent)
        assert outputs[r.id] == output
        assert tuple(r) == (r.id, *cut, sha(output), sha(text))
    assert {r.text for r in joined_texts(restored_pieces(pieces)).collect()} == {t or "" for t in TEXTS}
    assert restored_digests(restored_pieces(fill_in_middle(none))).count() == 0


def test_rows_with_equal_or_no_ids_are_rearranged_apart(spark):
    rows = [(i, "a\nb\n", None, None, None, None) for i in (1, 1, None, None)]
    found = restored_digests(restored_pieces(fill_in_middle(spark.createDataFrame(rows, DOCS)))).collect()
    assert len(found) == 4 and {r.restored_sha256 for r in found} == {hashlib.sha256(b"a\nb\n").hexdigest()}


# Made-up texts for prefixes: short forms, joined accents, final letters, added tokens whole and cut short.
PREFIX_TEXTS = [
    None, "", "It's we're THE'RE 're 'r x'LL 'v", "a" * 300, "é é École", "ΑΣ ΟΔΟΣ", "İstanbul ǅ", "日本語 🎉🎉 한국어 한",
    "x<|endoftext|> y!!<|startoftext|><|endof", "<|ENDOFTEXT|>", "tabs\tand\r\n \x1c\x85 end　x", "½ ² 12:30 unbelievably",
]


def test_every_prefix_has_the_count_of_the_library(spark):
    library = tokenizers.Tokenizer.from_file(queries.word_tokenizer())
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    frame = spark.createDataFrame([(k, t, "old") for k, t in enumerate(PREFIX_TEXTS)], "doc_id long, text string, prefix_tokens string")
    counted = prefix_counts(frame, queries.word_tokenizer())
    chars, budget = F.lit(7), F.lit(5)
    rows = counted.select(
        "*", tokens_within(F.col("prefix_tokens")).alias("n"), tokens_within(F.col("prefix_tokens"), chars).alias("begin"),
        longest_within(F.col("prefix_tokens"), budget).alias("fits"),
    ).collect()
    assert len(rows) == len(PREFIX_TEXTS)
    for r in rows:
        text = PREFIX_TEXTS[r.doc_id] or ""
        exact = [count(text[:k]) for k in range(len(text) + 1)]
        found = np.frombuffer(r.prefix_tokens, ">u4").tolist()
        assert len(found) == len(exact) and all(f in (e, TORN) for f, e in zip(found, exact)), text
        # Only a letter that the tokenizer joins from parts leaves prefixes without a count.
        assert found.count(TORN) == {4: 1, 7: 2}.get(r.doc_id, 0)
        assert r.n == exact[-1] and r.begin == exact[min(7, len(text))]
        assert r.fits == max(k for k, n in enumerate(found) if n <= 5)
