"""Corpus operators on small made-up rows, against brute force, the tokenizer library or exact round trips."""

import base64
import gzip
import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from taskpulse.llm.byte_pair import decode_texts, encode_texts
from taskpulse.llm.fuzzy_hash import fingerprint_report, fingerprints, likeness, spliced
from taskpulse.llm.html_text import extract_text, visible_text
from taskpulse.llm.language_model import backoff_scores
from taskpulse.llm.mixing import fair_schedule, in_mixed_order, mix_sources, size_weights, with_written_place
from taskpulse.llm.neighbours import nearest_vectors, search_block
from taskpulse.llm.quality import line_features, line_marginals, score_quality, train_quality_model
from taskpulse.llm.queries import default_tokenizer
from taskpulse.llm.tables import stored
from taskpulse.llm.url_lists import judge_captures
from taskpulse.llm.warc import read_archives, write_archives
from taskpulse.session import scratch_path

# Made-up texts with odd cases: null, empty, white space, repeats, long words, rare letters, a written-out special token.
TEXTS = [
    None, "", " ", "\n\n", "Hello world, it's 12:30!", "Hello world, it's 12:30!", "a" * 3000, "été ñandú straße", "日本語 テキスト 🎉🎉",
    "x<|endoftext|> y", "tabs\tand\r\nlines \x1c\x85 end", "word " * 5000, "unbelievably antidisestablishmentarianism'll do",
]
DOCS = "doc_id long, text string, score string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", f"s{i % 3}" if i % 4 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library(docs, none):
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    rows = decode_texts(encode_texts(docs, default_tokenizer()), default_tokenizer()).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text and row.score == "own"
    assert encode_texts(none, default_tokenizer()).count() == 0


def test_scores_equal_plain_counting(spark, none):
    texts = ["the cat sat", "The cat ran off", "a dog sat", "", None, "the cat sat", "unheard-of"]
    words = [(t or "").lower().split() for t in texts]

    def plain(i):
        rest = [w for k, w in enumerate(words) if k != i]
        one = Counter(w for d in rest for w in d)
        two = Counter(p for d in rest for p in zip(d, d[1:]))
        total, score = sum(one.values()), 0.0
        for k, w in enumerate(words[i]):
            pair = (words[i][k - 1], w) if k else None
            if two[pair]:
                score += math.log(two[pair] / one[pair[0]])
            else:
                score += math.log((one[w] or 0.4) / total) + (math.log(0.4) if pair else 0)
        return score

    rows = backoff_scores(spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.n_words == len(words[r.doc_id]) and math.isclose(r.log_score, plain(r.doc_id), abs_tol=1e-9), texts[r.doc_id]
        assert (r.mean_log_score is None) == (r.n_words == 0)
    assert backoff_scores(none).count() == 0


def owed(blocks, weights, time):
    """What each source is owed by then, by halving the virtual time in which sources advance at their weights."""
    low, high = 0.0, float((blocks / weights).max())
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if np.minimum(blocks, weights * middle).sum() < time else (low, middle)
    return np.minimum(blocks, weights * high)


def test_every_slot_is_less_than_a_block_from_what_is_owed():
    for seed in range(25):
        rng = np.random.default_rng(seed)
        blocks = rng.integers(1, 120, int(rng.integers(1, 15)))
        weights = rng.random(len(blocks)) + 0.01 if seed % 3 else np.full(len(blocks), 0.1)
        given = np.zeros(len(blocks), int)
        for slot, (source, block, release, due) in enumerate(zip(*fair_schedule(blocks, weights))):
            assert block == given[source] and release <= slot < due
            given[source] += 1
            assert np.abs(given - owed(blocks, weights, slot + 1)).max() < 1 + 1e-5
        assert (given == blocks).all()


def test_any_number_of_sources_can_be_mixed(spark):
    rows = spark.range(300_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'big', string(id)) AS source", "1 AS unit")
    mixed = mix_sources(rows, size_weights(rows))
    figures = mixed.agg(F.count_distinct("doc_id"), F.count(F.lit(1)), F.max("mix_slot")).first()
    assert figures[0] == figures[1] == 300_000 and mixed.columns[:3] == rows.columns
    # The one large source weighs as little as its root beside 200,000 single rows.
    assert mixed.where(f"mix_slot < {figures[2] // 4} AND source = 'big'").count() < 1000


def test_a_schedule_made_in_stretches_is_the_whole_schedule():
    rng = np.random.default_rng(3)
    for count in (1, 4, 40):
        blocks, weights = rng.integers(1, 200, count), rng.random(count) + 0.01
        given, parts = np.zeros(count, np.int64), []
        while given.sum() < blocks.sum():
            parts.append(fair_schedule(blocks, weights, given, 17))
            given = given + np.bincount(parts[-1][0], minlength=count)
        for whole, pieces in zip(fair_schedule(blocks, weights), zip(*parts)):
            assert whole.tolist() == np.concatenate(pieces).tolist()


def test_blocks_are_as_full_in_large_tables_as_in_small_ones(spark, monkeypatch):
    monkeypatch.setattr("taskpulse.llm.mixing.STRETCH", 1000)
    for size in (20_000, 100_000):
        # One source of 640 rows, and one row in ten is a source of its own.
        source = "CASE WHEN id < 640 THEN 'small' WHEN id % 10 = 0 THEN string(id) ELSE 'big' END"
        rows = spark.range(size).selectExpr("id AS doc_id", f"{source} AS source")
        slots = mix_sources(rows, size_weights(rows)).groupBy("mix_slot").agg(F.count(F.lit(1)).alias("rows"), F.min("source").alias("source"))
        assert slots.where("source = 'small'").count() == 20
        assert slots.agg(F.max("rows")).first()[0] == 32 and slots.count() < size / 32 * 1.1 + 1000


def test_mix_places_every_row_once(spark, docs, none):
    mixed = mix_sources(docs, size_weights(docs), block_rows=2)
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(len(TEXTS)))
    assert max(Counter(r.mix_slot for r in mixed.collect()).values()) <= 2
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2700, "big").otherwise("small").alias("source"))
    equal = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    first = mix_sources(even, equal, block_rows=10).where("mix_slot < 40").groupBy("source").count()
    assert {r["source"]: r["count"] for r in first.collect()} == {"big": 200, "small": 200}
    assert in_mixed_order(docs, size_weights(docs)).columns == docs.columns
    assert in_mixed_order(none, size_weights(none)).count() == 0


def test_encoded_documents_keep_their_place_in_the_mix(spark):
    # Eight files in order, the later ones larger: readers take the largest first.
    ids = [i for i in range(6000) if i % (8 - i // 750) == 0]
    rows = spark.range(0, 6000, 1, 8).where("id % (8 - id div 750) = 0").selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), 9) AS text")
    files = stored(rows, "uneven")
    assert len(files.inputFiles()) == 8 and [r.doc_id for r in files.collect()] != ids
    assert [r.doc_id for r in with_written_place(files).orderBy("mix_position").collect()] == ids
    docs = files.withColumn("source", F.when(F.pmod(F.hash("doc_id"), F.lit(10)) > 0, "big").otherwise("small"))
    mixed = stored(corpus_pipeline.mix_by_source(spark, docs, ""), "mixed")
    encoded = corpus_pipeline.encode_documents(spark, mixed, "").select("mix_position", "source").collect()
    assert sorted(r.mix_position for r in encoded) == list(range(len(ids)))
    # The larger source is owed about three rows to one of the smaller, give or take a block.
    assert abs(sum(r.source == "small" for r in encoded if r.mix_position < 400) - 100) <= 32


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((700, 24)) * rng.uniform(0.5, 2, (700, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1020, [], 1), (1040, [0.0] * 24, 1), (1060, [float("nan")] * 24, 1), (1080, [None] + [1.0] * 23, 1), (1100, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 700, 20))
    hits = 0
    for q, answers in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(700), -scores.round(9)))[:5].tolist()
        assert sorted(answers) == [1, 2, 3, 4, 5]
        hits += len(set(best) & {i for i, _ in answers.values()})
        assert all(math.isclose(scores[i], s, abs_tol=1e-9) for i, s in answers.values())
    assert hits >= 0.9 * 5 * len(found)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_archives_hold_each_payload_once(spark):
    pages = [(5, "http://a/", "same"), (3, None, "same"), (9, "http://b/ c\r\nd", None), (7, "http://c", ""), (8, "u", "é\r\n\r\nWARC/1.1\r\n\r\n"), (4, "v", "same")]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, "2026-01-01T00:00:00Z")
    rows = {r.id: r for r in read_archives(spark, path).collect()}
    firsts = {3: None, 4: 3, 5: 3, 7: None, 9: 7, 8: None}
    assert {i: r.refers_to for i, r in rows.items()} == firsts
    for i, _, html in pages:
        data = (html or "").encode()
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and rows[i].payload_bytes == len(data)
        assert rows[i].payload == (data if firsts[i] is None else None)
    records = gzip.decompress(b"".join(r.content for r in spark.read.format("binaryFile").load(path).collect())).decode()
    for head in records.split("WARC-Type: response")[1:]:
        message, _, rest = head.partition("\r\n\r\n")[2].partition("\r\n\r\n")
        length = int(re.search(r"\r\nContent-Length: (\d+)", head)[1])
        body = int(re.search(r"Content-Length: (\d+)", message)[1])
        assert message.startswith("HTTP/1.1 200 OK\r\n") and length == len(message) + 4 + body and rest.encode()[body:].startswith(b"\r\n\r\n")
    empty = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty, "2026-01-01T00:00:00Z")


def test_damaged_payloads_are_noticed(spark, tmp_path):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([(1, "u", "payload")], "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    content = gzip.decompress(spark.read.format("binaryFile").load(path).first().content)
    # Deliberately damaged for the test: one letter of the payload is another.
    (tmp_path / "damaged.gz").write_bytes(gzip.compress(content.replace(b"payload\r", b"paiload\r")))
    with pytest.raises(Exception, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_urls_are_judged_as_of_fetch_time(spark):
    changes = spark.createDataFrame(
        [
            ("ads", "domain", "Bad.example", True, "2026-01-10"), ("ads", "domain", "bad.example", False, "2026-03-01"),
            ("ads", "domain", "bad.example", True, "2026-05-01"), ("pages", "url", "https://ok.example/x#top", True, "2026-01-01"),
            ("ads", "domain", None, True, "2026-01-01"), ("ads", "domain", "ok.example", True, "some day"),
        ],
        "list_name string, kind string, value string, added boolean, changed_at string",
    )
    cases = [
        ("http://bad.example/", "2026-01-09", []), ("http://bad.example/", "2026-01-10", ["ads"]), ("http://user@WWW.bad.example:80/a?b", "2026-02-28", ["ads"]),
        ("http://bad.example", "2026-03-01", []), ("http://bad.example", "2027-01-01", ["ads"]), ("http://notbad.example/", "2026-02-01", []),
        ("http://ok.example/x", "2026-02-01", ["pages"]), ("http://ok.example/x/y", "2026-02-01", []), (None, "2026-02-01", []), ("http://bad.example/", None, []), ("", "2026-02-01", []),
        ("http://bad.example/", "no time", []),
    ]
    rows = spark.createDataFrame([(i, u, t, "own") for i, (u, t, _) in enumerate(cases)], "id int, url string, fetched_at string, entry string")
    got = {r.id: r.blocked_by for r in judge_captures(rows, changes).collect()}
    assert got == {i: lists for i, (_, _, lists) in enumerate(cases)}
    assert judge_captures(rows.limit(0), changes).count() == 0


def test_quality_is_learnt_and_holds_on_other_texts(spark, none):
    rng = random.Random(2)
    # Made-up prose and made-up junk lines.
    good = lambda: " ".join(rng.choices(["the", "river", "runs", "past", "quiet", "towns", "and", "fields."], k=12)).capitalize()
    bad = lambda: " ".join(rng.choices(["BUY!!", "CLICK!!", "###", "$$$", "win|win"], k=12))
    rows = [(i, "\n".join((good if i % 2 else bad)() for _ in range(1 + i % 7)), None, "s") for i in range(400)] + [(1000, None, None, None), (1001, "", None, None)]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, train_quality_model(table, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 400)) >= 195
    assert train_quality_model(none, labels) is None and score_quality(table, None).where("score = 1").count() == len(rows)


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(1)
    scores, agree = rng.standard_normal(5), rng.standard_normal((2, 2))
    weights = {}
    for code in range(32):
        line = [code >> k & 1 for k in range(5)]
        weights[tuple(line)] = math.exp(sum(s * y for s, y in zip(scores, line)) + sum(agree[a, b] for a, b in zip(line, line[1:])))
    expected = [sum(w for line, w in weights.items() if line[k]) / sum(weights.values()) for k in range(5)]
    assert np.allclose(line_marginals(scores, agree, np.array([0, 5]))[0], expected)


def test_every_text_has_a_line():
    texts = [b"", b"one\ntwo\n", b"", b"", b"x", b"\n", b""]
    data = np.frombuffer(b"".join(texts), np.uint8)
    _, sizes, at = line_features(data, np.cumsum([0, *map(len, texts)]))
    assert np.diff(at).tolist() == [1, 2, 1, 1, 1, 1, 1] and sizes.tolist() == [0, 4, 4, 0, 0, 1, 1, 0]


def test_fingerprints(docs, none):
    texts = dict(enumerate(t or "" for t in TEXTS))
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprint_report(docs).collect()}
    assert set(rows) == set(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        edited = spliced(texts[i], texts[following])
        assert rows[i].n_chars == len(texts[i]) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [rows[i].fingerprint, rows[i].edited_fingerprint] == fingerprints([texts[i], edited])
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert fingerprint_report(none).count() == 0
    rng = random.Random(4)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400)) for _ in range(2))
    same, moved, other = likeness(fingerprints([a] * 3), fingerprints([a, "new start " + a[:1500] + a[1600:], b]))
    assert same == 1 and moved > 0.7 and other < 0.2


def test_page_text(spark):
    page = """<html><head><title>no</title><script>var a = "</p>";</script></head><body>Some <b>bold</b> text<p>One<p>Two &amp; three<br>next
    <ul><li>a<li>b<ol><li>c</ol></ul><div style="display: none">gone<div>too</div></div><table><tr><th>Name<th>n<tr><td>pear tree<td>2</table><pre> x
  y</pre>"""
    expected = "Some bold text\n\nOne\n\nTwo & three\nnext\n\n- a\n- b\n  1. c\n\nName       n\npear tree  2\n\n x\n  y"
    assert visible_text(page) == expected
    odd = [page, None, "", "<", "<td>loose</td></table></ul>", "<div>" * 20000 + "deep", "<p hidden>no", "&#0;&bogus; <3"]
    rows = extract_text(spark.createDataFrame([(i, h, "own") for i, h in enumerate(odd)], "page_id int, html string, text string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert texts[0] == expected and [texts[i] for i in (1, 2, 5, 6)] == ["", "", "deep", ""] and "loose" in texts[4]


def test_a_head_ends_without_its_end_tag():
    assert visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<html><head><meta charset=utf-8>\n<title>T</title>\n<style>p {}</style> Hello <b>you</b>") == "Hello you"
    assert visible_text("<head><noscript><img src=x>no</noscript><script>no</script><title>no</title></head>\n<body>Hello") == "Hello"


def test_end_tags_close_elements_at_any_depth():
    assert visible_text("<datalist>" + "<option>no" * 600 + "</datalist>after") == "after"
    assert visible_text("<div hidden>" + "<b>no" * 5000 + "</div>after") == "after"
    assert visible_text("<ul><li>a" + "<i>" * 5000 + "<li>b</ul>") == "- a\n- b"


def test_formulas_drawings_and_forms_show_their_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>no</annotation></semantics></math>"
    assert visible_text(f"<p>So {formula}.") == "So x=1."
    drawing = "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/><text>May</text><text>June</text></svg>"
    assert visible_text(f"Sales {drawing} <svg display=none><text>no</text></svg>end") == "Sales\nMay\nJune\nend"
    assert visible_text("Code<textarea rows=2>\n<b>a</b> &amp;amp;\n b</textarea>end") == "Code <b>a</b> &amp;\n b end"
    assert visible_text("<textarea>open <i>") == "open <i>" and visible_text("<textarea/><b>a</b>") == "a"
    assert visible_text("Size<select>no<option disabled>no<option>M<option>L</select>now") == "Size M now"
    assert visible_text("<select><option>no<option selected hidden>Pick  one<optgroup label=no><option>no</select>") == "Pick one"
    assert visible_text("<select multiple><optgroup label=Fruit><option>pear<option hidden>no<option label=fig>no</select>") == "Fruit\npear\nfig"


@pytest.mark.parametrize("html, text", [
    ("<pre><span>line1</span>\n<span>line2</span></pre>", "line1\nline2"),
    ("a<pre>\n  x\r\n\n\n<b>y</b>\n    z\n\n</pre>b", "a\n\n  x\n\n\ny\n    z\n\nb"),
    ("<table><tr><td colspan=2>wide one<td>c<tr><td>1<td>2<td>3</table>", "wide one  c\n1  2  3"),
    ("<table><tr><td rowspan=2>side<td>a<tr><td>b<tr><td>x<td>y</table>", "side  a\n      b\nx     y"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
    ("<div style='display:none'>no<b style='visibility: visible'>no</b></div>", ""),
    ("<form><input type=submit><input type=button value=Go><input value=typed><input type=hidden value=no></form>", "Submit Go typed"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<details>no<summary>More</summary>no<p>no</details><details open><summary>Less</summary>yes</details>", "More\nLess\nyes"),
    ("seen<!-- a comment without end <p>no", "seen"), ("seen<a href='x' no", "seen"),
])
def test_layout_and_visibility(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("piece", ["<!--", "<a ", "</a ", "<!x ", "<? ", "<b>", "<", "<td>", "<a href='", "&", "<!-- -", "<pre>\n"])
def test_time_grows_with_the_page(piece):
    start = time.process_time()
    visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10
