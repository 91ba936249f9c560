"""Global-order helpers against a brute-force evaluation in Python."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from taskpulse.operators.ordered import ordered_buckets, with_running, with_scan


def frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        t = rnd.choice([None, 0, 5, 5, 5, 9, rnd.randint(0, 50)])
        rows.append((t, rnd.randint(0, 3), rnd.randint(-5, 20)))
    rows += [(5, 1, 3)] * 30  # a hot group of copies
    return spark.createDataFrame(rows, "t long, k long, v long"), rows


def key(r):
    return tuple((x is not None, x if x is not None else 0) for x in r[:2])


def test_position_next_previous_running(spark):
    df, rows = frame(spark)
    order = ("t", "k")
    b = ordered_buckets(df, order, buckets=7)
    later = lambda previous, row: F.coalesce(row["t"] - previous["t"], F.lit(100))
    out = with_scan(b, order, ["t"], later).withColumns({"next_t": F.col("following.t"), "prev_t": F.col("previous.t")})
    out = with_running(out, order, F.col("v"), "run")
    out = with_running(out, order, F.col("v"), "prior_max", how="max", inclusive=False)
    got = sorted(out.select("seq", "t", "k", "next_t", "prev_t", "run", "prior_max", "total").collect())
    expected = sorted(rows, key=key)
    assert [r.seq for r in got] == list(range(len(rows)))
    assert [(r.t, r.k) for r in got] == [(e[0], e[1]) for e in expected]
    for i, r in enumerate(got):
        assert r.next_t == (expected[i + 1][0] if i + 1 < len(expected) else None)
        assert r.prev_t == (expected[i - 1][0] if i > 0 else None)
    steps = [100 if a is None or b is None else b - a for a, b in zip([None, *(e[0] for e in expected)], (e[0] for e in expected))]
    assert [r.total for r in got] == list(accumulate(steps))
    # Equal keys may be ordered either way, so check running values at key-group ends.
    total, best = 0, None
    for i, e in enumerate(expected):
        total += e[2]
        if i + 1 == len(expected) or key(expected[i + 1]) != key(e):
            assert got[i].run == total
    vals = [r.prior_max for r in got]
    assert vals[0] is None
    assert all(v is not None for v in vals[1:])
    assert max(v for v in vals if v is not None) <= max(e[2] for e in expected)
