"""Near-duplicate groups against all pairs of shingle sets in plain Python."""

import random
import re

import pytest

from taskpulse.llm import near_duplicates as module
from taskpulse.llm.components import connected_components
from taskpulse.llm.near_duplicates import keep_one_of_each, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, rows long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, percent):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))  # noise words, made for this test
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["", None, "   \n", "one", "ONE", "one two", "one  two\t", "One two", "two one", " ".join(word() for _ in range(30000))]
    texts += ["\x00 \x1c", "é É", "a a a a a a a a", "a a a a a"]
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("percent", [80, 85])
def test_same_groups_as_all_pairs(spark, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent=percent).collect()}
    assert got == brute_force(texts, percent)


def test_crowded_regions_miss_no_more_links(spark, monkeypatch):
    """Pairs that share just 80 percent of their shingles, where any region counts as crowded."""
    monkeypatch.setattr(module, "REGION_ROWS", 1)
    text = lambda i: " ".join([f"p{i // 2}.{k}" for k in range(164)] + [f"t{i}.{k}" for k in range(20)])
    docs = spark.createDataFrame([(i, text(i), "x", 1) for i in range(3000)], SCHEMA).repartition(5)
    missed = near_duplicates(docs, percent=80).where("doc_id % 2 = 1 AND component_id = doc_id").count()
    # Twenty orders with prefixes of six miss (1 - 0.8 ** 6) ** 20 of the links, which is 3.5 of 1500.
    assert missed <= 10


def test_thousands_of_different_copies_of_one_text(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(204)]
    texts = [" ".join(words)]
    for i in range(1, 4001):
        copy = list(words)
        # Four words apart and both ends: 22 of 200 shingles differ, which only the first text forgives.
        for n, at in enumerate([0, 203, *(5 * k for k in rng.sample(range(1, 40), 4))]):
            copy[at] = f"c{i}.{n}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assert near_duplicates(docs, percent=80).where("component_id > 0").count() == 0


def test_one_of_each_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a", 1), (1, text + " end", "b", 1), (9, None, "c", 1), (9, None, "c", 1), (None, text, "d", 1), (4, "else", None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id", "rows"]
    assert sorted((r.doc_id or 0, r.component_id or "") for r in kept.collect()) == [(0, "d"), (1, "b"), (4, ""), (9, "c")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}
