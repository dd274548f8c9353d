"""Laws the jobs promise, checked on the given tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgauge.plans import scores, scoring, tokens


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scaled_columns_have_mean_zero_and_unit_deviation(spark, data_dir):
    df = scores.standardize_author_scores(spark, data_dir).toPandas()
    for c in scores.SCALED_COLUMNS:
        x = df[c].dropna().to_numpy()
        assert abs(x.mean()) < 1e-9
        assert x.std() == pytest.approx(1.0) or np.allclose(x, 0.0)


def test_class_probabilities_sum_to_one(spark, data_dir):
    s = scoring.score_sentiment(spark, data_dir).where(F.col("negative").isNotNull())
    sums = [r[0] for r in s.select(F.col("negative") + F.col("neutral") + F.col("positive")).collect()]
    assert sums and all(abs(x - 1.0) < 1e-9 for x in sums)
    e = scoring.score_emotion_classes(spark, data_dir).groupBy("task", "post_id").agg(F.sum("probability").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in e.collect())


def test_binary_scores_are_probabilities(spark, data_dir):
    s = scoring.score_posts_binary(spark, data_dir).where(F.col("score").isNotNull())
    lo, hi = s.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_token_count_is_spaces_plus_one(spark, data_dir):
    t = tokens.alnum_tokens(spark, data_dir).join(
        scoring.timeline_posts(spark, data_dir).select("post_id", "text"), "post_id"
    ).where(F.col("text").isNotNull())
    bad = t.where(F.size("tokens") != F.length(F.col("text")) - F.length(F.regexp_replace("text", " ", "")) + 1)
    assert bad.count() == 0
