"""The approximate jobs stay within their stated error of the exact answers on the tables."""

import os

import pytest
from pyspark.sql import functions as F

from postgauge.plans import posts, scores


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_theme_authors_within_five_percent(spark, data_dir):
    approx = {r["topic"]: r for r in posts.approx_theme_authors(spark, data_dir).collect()}
    p = posts.timeline_posts(spark, data_dir)
    per_post = p.select("post_id", "author_id", F.explode(F.array_distinct("topics")).alias("topic"))
    exact = {r["topic"]: r for r in per_post.groupBy("topic").agg(
        F.countDistinct("author_id").alias("a"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for topic, r in exact.items():
        assert approx[topic]["n_posts"] == r["n"]
        assert abs(approx[topic]["n_authors"] - r["a"]) <= 0.05 * r["a"]


def test_post_percentiles_within_a_hundredth(spark, data_dir):
    key = ["task", "user_id", "tweet_id"]
    exact = {tuple(r[k] for k in key): r for r in scores.post_percentiles(spark, data_dir).collect()}
    approx = {tuple(r[k] for k in key): r for r in scores.approx_post_percentiles(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    assert max(abs(approx[k]["percentile"] - exact[k]["percentile"]) for k in exact) <= 0.01
    by_task = {}
    for k, r in approx.items():
        by_task.setdefault(k[0], []).append((r["score"], r["percentile"]))
    for values in by_task.values():
        values.sort()
        assert all(a[1] <= b[1] for a, b in zip(values, values[1:]))
        same = {}
        for s, pct in values:
            same.setdefault(s, set()).add(pct)
        assert all(len(v) == 1 for v in same.values())
