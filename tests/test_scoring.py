"""The linear stand-in model against a NumPy computation, and the scoring job's rules."""

import math
import re

import pytest
from pyspark.sql import functions as F
from postgauge.plans import scoring

# An invented two-task model: a NULL term holds a class bias.
WEIGHTS = [
    ("hate", 0, None, 0.5), ("hate", 1, None, -0.5), ("hate", 1, "idiot", 2.0), ("hate", 0, "thanks", 1.0),
    ("sentiment", 0, None, 0.0), ("sentiment", 1, None, 0.2), ("sentiment", 2, None, 0.1),
    ("sentiment", 2, "thanks", 1.5), ("sentiment", 0, "idiot", 1.0),
    ("irony", 0, None, 0.0), ("irony", 1, None, 0.0), ("offensive", 0, None, 0.3), ("offensive", 1, None, 0.0),
]
# Made-up posts for the test.
POSTS = [
    ("1", "a", "Thanks, IDIOT idiot!"), ("2", "a", ""), ("3", "b", None), ("4", "b", "1234 ..."),
    ("5", "c", "thanks thanks"), ("6", "c", "plain words"),
]


def weights(spark):
    return spark.createDataFrame(WEIGHTS, "task string, class_id int, term string, weight double")


def posts(spark):
    return spark.createDataFrame(POSTS, "post_id string, author_id string, text string")


def expected_probs(task, text):
    if text is None:
        return None
    tokens = re.findall("[a-z]+", text.lower())
    classes = sorted({c for t, c, _, _ in WEIGHTS if t == task})
    logits = []
    for c in classes:
        bias = sum(w for t, k, term, w in WEIGHTS if t == task and k == c and term is None)
        logits.append(bias + sum(w for tok in tokens for t, k, term, w in WEIGHTS if t == task and k == c and term == tok))
    m = max(logits)
    e = [math.exp(x - m) for x in logits]
    return [x / sum(e) for x in e]


def test_binary_scores_keep_null_text_null(spark):
    out = {(r["task"], r["post_id"]): r["score"] for r in scoring.binary_scores(posts(spark), weights(spark)).collect()}
    assert out[("hate", "3")] is None
    assert out[("hate", "2")] == pytest.approx(expected_probs("hate", "")[0])
    assert out[("hate", "4")] == out[("hate", "2")]


def test_task_names_are_checked_before_any_work(spark):
    assert scoring.resolve_tasks("IRONY") == ["irony"]
    assert scoring.resolve_tasks("all") == ["hate", "irony", "offensive"]
    with pytest.raises(ValueError):
        scoring.resolve_tasks("sarcasm")
    with pytest.raises(ValueError):
        scoring.score_report(posts(spark).drop("post_id"), weights(spark), "hate")


def test_report_mean_and_evidence(spark):
    rep = {r["author_id"]: r for r in scoring.score_report(posts(spark), weights(spark), "hate").collect()}
    # Empty and NULL texts are not scorable; author b keeps only post 4.
    assert rep["b"]["n_posts"] == 1
    scores = {p: expected_probs("hate", t)[0] for p, _, t in POSTS if t}
    assert rep["c"]["score"] == round((scores["5"] + scores["6"]) / 2, 4)
    ev = rep["c"]["evidence"]
    assert [e["post_id"] for e in ev] == sorted(["5", "6"], key=lambda p: (scores[p], p))
    assert ev[0]["text"] in ("thanks thanks", "plain words")


def test_report_writes_partitioned_outputs(spark, scratch):
    out = scoring.score_report_job(posts(spark), weights(spark), scratch, "hate", n_buckets=4)
    expected = scoring.score_report(posts(spark), weights(spark), "hate")
    assert sorted(map(repr, out.collect())) == sorted(map(repr, expected.collect()))
    stored = spark.read.option("header", True).csv(f"{scratch}/post_scores")
    assert set(stored.columns) >= {"task", "bucket", "post_id", "score"}
    again = scoring.score_report_job(posts(spark), weights(spark), scratch, "hate", n_buckets=4)
    assert again.count() == 3
    assert spark.read.option("header", True).csv(f"{scratch}/post_scores").count() == 4


def test_sentiment_segments_break_ties_to_neutral(spark):
    df = spark.createDataFrame([("a", 0.5, 0.1, 0.4), ("b", 0.4, 0.2, 0.4), ("c", 0.1, 0.2, 0.7)],
                               "author_id string, negative double, neutral double, positive double")
    got = {r["author_id"]: r["segment"] for r in scoring.segments(df).collect()}
    assert got == {"a": "negative", "b": "neutral", "c": "positive"}


def test_rater_gap_without_pairs_matches_pairs(spark):
    ratings = [("p", "real", 1, 0.0), ("p", "real", 2, 0.5), ("p", "real", 3, 1.0), ("p", "real", 3, 1.0),
               ("q", "real", 1, 0.25), ("q", "real", 2, 0.25), ("r", "real", 1, 1.0), ("p", "real", 4, None)]
    df = spark.createDataFrame(ratings, "post_id string, task string, rater_id bigint, rating double")
    row = scoring.rater_gap(df.withColumn("rated_at", F.current_timestamp())).first()
    pairs = [0.5, 1.0, 0.5, 0.0]
    assert row["n_pairs"] == 4
    assert row["mean_abs_gap"] == pytest.approx(sum(pairs) / 4)


def test_report_median_option(spark):
    import statistics

    rep = {r["author_id"]: r for r in scoring.score_report(posts(spark), weights(spark), "hate", stat="median").collect()}
    scores = [expected_probs("hate", t)[0] for p, a, t in POSTS if a == "c" and t]
    low = min(scores)
    assert rep["c"]["score"] == round(low, 4) or rep["c"]["score"] == round(statistics.median(scores), 4)
    with pytest.raises(ValueError):
        scoring.score_report(posts(spark), weights(spark), "hate", stat="mode").collect()
