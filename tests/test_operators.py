"""Operator tests against brute-force versions on small rows built here."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_ratio, int_div
from fleetlens.operators.asof import asof_join
from fleetlens.operators.polls import merge_copies, pair_with_previous
from fleetlens.operators.topk import top_n_per_group, top_percent


def test_exact_rounding_and_division(spark):
    rows = [(115, 100), (-115, 100), (1, 3), (2, 3), (5, 0), (None, 2), (29999996, 10000000), (-7, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(exact_ratio("n", "d", 1).alias("r"), int_div("n", "d").alias("q")).collect()
    assert [r.r for r in got] == [1.2, -1.2, 0.3, 0.7, None, None, 3.0, -3.5]
    assert [r.q for r in got] == [1, -1, 0, 0, None, None, 2, -3]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    left = [(k, base + dt.timedelta(hours=rng.randrange(0, 24 * 10))) for k in range(3) for _ in range(40)]
    right = [(k, base + dt.timedelta(hours=rng.randrange(0, 24 * 10)), i) for i, k in enumerate([0, 0, 1] * 15)]
    right.append((None, base, 999))  # a null key matches only null keys
    L = spark.createDataFrame(left, "k long, t timestamp_ntz")
    R = spark.createDataFrame(right, "k long, t timestamp_ntz, v long")
    got = sorted((r.k, r.t, r.m.v if r.m else None) for r in asof_join(L, R, ["k"], "t", "t", ["v"], "m").collect())

    def brute(k, t):
        c = [(rt, v) for rk, rt, v in right if rk == k and rt <= t]
        return max(c)[1] if c else None

    assert got == sorted((k, t, brute(k, t)) for k, t in left)


def test_pairing_matches_lag(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    rows = [(k, base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20)), rng.randrange(100))
            for k in range(4) for _ in range(60)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v long")
    got = sorted((r.k, r.t, r.prev_t, r.prev_v) for r in pair_with_previous(df, ["k"], "t", ["v"]).collect())
    want = []
    for k in range(4):
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        want += [(k, b[0], a[0], a[1]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)


def test_top_n_and_percent(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(10)], "g long, v long")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r.rank) for r in top) == sorted((g, 9 - i, i + 1) for g in range(3) for i in range(3))
    assert top_percent(df, [F.col("v").desc(), F.col("g")], 10).count() == 3


@pytest.mark.parametrize("pct", [0, 0.01, 12.5, 50, 100])
def test_top_percent_equals_a_sort(spark, pct):
    # Many ties, nulls in the measure and several partitions, so rows must be numbered across partitions.
    rows = [(i, None if i % 17 == 0 else (i * 37) % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    keep = -(-len(rows) * pct // 100)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[: int(keep)]
    assert [tuple(r) for r in top_percent(df, order, pct).collect()] == expected


def test_merge_copies_fills_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (1, None, 5), (2, "b", 1)], "k long, s string, n long")
    assert sorted(map(tuple, merge_copies(df, ["k"]).collect())) == [(1, "a", 5), (2, "b", 1)]
