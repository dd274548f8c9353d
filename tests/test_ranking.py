"""Global ranks and positions computed in ranges agree with a brute-force ranking."""

import random

import pytest
from pyspark.sql import functions as F

from postgauge.operators.ranking import (
    global_positions,
    key_batches,
    percent_rank_approx,
    percent_rank_exact,
    top_k_per_group,
)


def brute_percentiles(values):
    n = len(values)
    return [0.0 if n == 1 else sum(1 for w in values if w < v) / (n - 1) for v in values]


def test_ties_share_the_lower_rank(spark):
    df = spark.createDataFrame([("t", "a", 1.0), ("t", "b", 2.0), ("t", "c", 2.0), ("t", "d", 3.0),
                                ("u", "e", 5.0), ("t", "x", None)], "g string, k string, v double")
    got = {r["k"]: r["percentile"] for r in percent_rank_exact(df, ["g"], "v").collect()}
    assert got == {"a": 0.0, "b": pytest.approx(1 / 3), "c": pytest.approx(1 / 3), "d": 1.0, "e": 0.0}


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
def test_exact_ranks_with_a_hot_value(spark, n_ranges):
    rng = random.Random(3)
    # A third of the values are one repeated value.
    values = [round(rng.random(), 3) for _ in range(600)] + [0.5] * 300
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "g string, k int, v double")
    spark.conf.set("spark.sql.shuffle.partitions", str(n_ranges))
    try:
        got = {r["k"]: r["percentile"] for r in percent_rank_exact(df, ["g"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = brute_percentiles(values)
    assert all(got[i] == pytest.approx(expected[i]) for i in range(len(values)))


def test_approximate_ranks_stay_within_a_hundredth(spark):
    rng = random.Random(5)
    values = [round(rng.gauss(0, 1), 4) for _ in range(3000)] + [0.0] * 500
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "g string, k int, v double")
    got = {r["k"]: r["percentile"] for r in percent_rank_approx(df, ["g"], "v").collect()}
    expected = brute_percentiles(values)
    assert max(abs(got[i] - expected[i]) for i in range(len(values))) <= 0.01
    by_value = sorted(zip(values, (got[i] for i in range(len(values)))))
    assert all(a[1] <= b[1] for a, b in zip(by_value, by_value[1:]))
    assert all(0.0 <= p <= 1.0 for p in got.values())


def test_approximate_ranks_of_tiny_groups(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 1.0), ("b", 3, 2.0), ("c", 4, 1.0), ("c", 5, 2.0),
                                ("c", 6, 3.0)], "g string, k int, v double")
    got = {r["k"]: r["percentile"] for r in percent_rank_approx(df, ["g"], "v").collect()}
    exact = {1: 0.0, 2: 0.0, 3: 1.0, 4: 0.0, 5: 0.5, 6: 1.0}
    assert all(abs(got[k] - v) <= 0.01 for k, v in exact.items())


def test_global_positions_follow_the_order(spark):
    keys = [f"{i:03d}" for i in random.Random(1).sample(range(1000), 250)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["position"] for r in global_positions(df, [F.col("k").desc()], n_ranges=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys, reverse=True))}


def test_key_batches_hold_every_key_once(spark):
    keys = [str(i) for i in range(1, 251)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    from postgauge.functions.text import digit_sort_key

    out = sorted(key_batches(df, "k", [digit_sort_key(F.col("k"))], 100).collect(), key=lambda r: r["batch_no"])
    assert [(r["batch_no"], r["n_keys"]) for r in out] == [(0, 100), (1, 100), (2, 50)]
    assert out[0]["keys"].split(",")[:3] == ["1", "2", "3"]
    assert ",".join(r["keys"] for r in out).split(",") == keys


def test_top_k_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("a", "3", 1.0), ("a", "1", 1.0), ("a", "2", 0.5), ("a", "4", 2.0), ("b", "9", 1.0)],
                               "g string, id string, s double")
    out = top_k_per_group(df, ["g"], [F.col("s"), F.col("id")], 3).collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in out) == [("a", 1, "2"), ("a", 2, "1"), ("a", 3, "3"),
                                                                 ("b", 1, "9")]
