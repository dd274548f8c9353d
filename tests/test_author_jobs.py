"""Influence, dashboard, score reconciliation and the learned truth model, on rows made up for the tests."""

import datetime

import numpy as np
import pytest

from postgauge.operators.neural import dense_forward
from postgauge.operators.training import fit_networks, gradients
from postgauge.plans import dashboard, influence, truth_model
from postgauge.sources import snapshots

DAY = datetime.datetime(2023, 1, 1)


def expected_ranks(names, weights):
    n = len(names)
    rank = np.full(n, 1 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        for a, name in enumerate(names):
            out = {b: w for (x, b), w in weights.items() if x == name}
            for b in range(n):
                new[b] += 0.85 * rank[a] * (out.get(names[b], 0) / sum(out.values()) if out else 1 / n)
        rank = new
    return dict(zip(names, rank))


def test_influence_of_mentions(spark):
    profiles = spark.createDataFrame([("1", "Ann"), ("2", "bob"), ("3", "Cy"), ("4", "dee"), ("5", None)], "id string, username string")
    posts = [("1", ["BOB", "bob", "Cy"]), ("1", ["bob", "ann"]), ("2", ["ANN", "nobody"]), ("3", ["cy"]), ("4", ["ann"]), ("4", None), ("4", [None, "bob"]), ("9", ["ann"]), (None, ["ann"])]
    got = {r.author_id: r for r in influence.influence_of(spark.createDataFrame(posts, "author_id string, mentions array<string>"), profiles).collect()}
    want = expected_ranks(list("12345"), {("1", "2"): 2, ("1", "3"): 1, ("2", "1"): 1, ("4", "1"): 1, ("4", "2"): 1})
    assert {k: r.influence for k, r in got.items()} == pytest.approx(want, rel=1e-6)
    assert {k: (r.n_mentions, r.n_mentioning) for k, r in got.items()} == {"1": (2, 2), "2": (3, 2), "3": (1, 1), "4": (0, 0), "5": (0, 0)}


def test_no_influence_without_profiles(spark):
    none = spark.createDataFrame([], "id string, username string")
    assert influence.influence_of(spark.createDataFrame([("1", ["a"])], "author_id string, mentions array<string>"), none).count() == 0


def test_every_status_of_stored_scores(spark):
    posts = [("hate", u, s) for u, s in [("same", 0.5), ("near", 0.5), ("off", 0.5), ("off", 0.7), ("new", 0.1), ("null", None), ("half", None), (None, 0.3)]]
    stored = [("same", "a", 2, 0.5), ("near", "a", 2, 0.5001), ("off", "b", 2, 0.6), ("off", "b", 10, 0.5), ("off", "a", 99, 0.6), ("gone", "a", 2, 0.4), ("null", "a", 2, None), ("half", "a", 2, 0.2), (None, "a", 3, 0.2)]
    got = dashboard.reconcile(
        spark.createDataFrame(posts, "task string, user_id string, score double"),
        spark.createDataFrame([("hate", *x) for x in stored], "task string, user_id string, path string, row_no int, score double"),
    )
    assert {r.user_id: tuple(r)[2:] for r in got.collect()} == {
        "same": (0.5, 1, 0.5, 1, "agrees"), "near": (0.5, 1, 0.5001, 1, "agrees"), "off": (0.6, 2, 0.5, 3, "differs"), "new": (0.1, 1, None, 0, "not_stored"),
        "gone": (None, 0, 0.4, 1, "no_posts"), "null": (None, 1, None, 1, "agrees"), "half": (None, 1, 0.2, 1, "differs"),
    }


def test_dashboard_rows_and_failed_publishing(spark, scratch, monkeypatch):
    scores = [("hate", "1", "10", 0.2), ("hate", "1", "11", 0.4), ("hate", "2", "20", 0.9), ("irony", "1", "10", 0.5), ("hate", "8", "80", 0.1)]
    posts = spark.createDataFrame([(p, DAY, f"text {p}") for p in ("10", "11", "20")], "post_id string, created_at timestamp, text string")
    profiles = spark.createDataFrame([("1", "Ann", "A", 1, 1), ("2", "bob", "B", 1, 1)], "id string, username string, name string, followers_count long, following_count long")
    meta = spark.createDataFrame([("ANN", "R"), ("ann", "D"), ("ann", None)], "handle string, party string")
    rows = dashboard.dashboard_rows(spark.createDataFrame(scores, "task string, user_id string, tweet_id string, score double"), posts, profiles, meta)
    table = f"{scratch}/dashboard"
    got = {(r.task, r.user_id): r for r in dashboard.publish(rows, table).collect()}
    ann = got["hate", "1"]
    assert set(got) == {("hate", "1"), ("hate", "2"), ("irony", "1")} and (ann.party, got["hate", "2"].party) == ("D", None)
    assert (ann.score, ann.percentile, ann.position, ann.distribution) == (0.3, 0.5, 2, [0, 0, 0, 1, 0, 0, 1, 0, 0, 0])
    assert [tuple(e) for e in ann.evidence] == [(0.2, "10", "text 10"), (0.4, "11", "text 11")]

    write = snapshots.write_parquet

    def written_then_lost(*args):
        write(*args)
        raise OSError("lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(snapshots, "write_parquet", written_then_lost)
        dashboard.publish(rows.where("user_id = '2'"), table)
    assert dashboard.read_snapshot(spark, table).count() == 3
    assert [r.user_id for r in dashboard.publish(rows.where("user_id = '2'"), table).collect()] == ["2"]


def test_gradients_equal_differences():
    r = np.random.default_rng(0)
    x, y = r.normal(size=(7, 3)), r.random(7)
    w = {"W0": r.normal(size=(3, 4)), "b0": r.normal(size=4), "W1": r.normal(size=(4, 1)), "b1": r.normal(size=1)}

    def loss(w):
        p = dense_forward(x, w)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()

    for name, slope in gradients(x, y, w).items():
        for place in np.ndindex(slope.shape):
            up, down = ({k: v.copy() for k, v in w.items()} for _ in range(2))
            up[name][place] += 1e-6
            down[name][place] -= 1e-6
            assert (loss(up) - loss(down)) / 2e-6 == pytest.approx(slope[place], abs=1e-4)


def test_networks_learn_what_ratings_say(spark):
    r = np.random.default_rng(1)
    x = r.normal(0, 0.5, (3000, 4))
    y = 1 / (1 + np.exp(-5 * x[:, 0]))
    rows = [(k % 2, [float(v) for v in x[k]], float(y[k])) for k in range(2000)]
    networks = fit_networks(spark.createDataFrame(rows, "fold int, vector array<double>, target double").repartition(3), 2, 4)
    assert all(((dense_forward(x[2000:], w) - y[2000:]) ** 2).mean() < 0.5 * y.var() for w in networks)
    assert fit_networks(spark.createDataFrame(rows[:1], "fold int, vector array<double>, target double"), 2, 4)[0] is None


def test_predictions_ignore_own_ratings(spark, scratch):
    vectors = spark.createDataFrame([(f"w{k}", [float(k % 3), float(k % 2)]) for k in range(20)], "word string, vector array<float>")
    posts = spark.createDataFrame([(f"p{k}", f"w{k % 20} w{k % 7}") for k in range(60)] + [("none", None), ("same", "w1 w1"), ("unknown", "?")], "post_id string, text string")

    def predicted(own):
        ratings = [(f"p{k}", "real", 1, k % 5 / 4 if k != 1 else own) for k in range(40)] + [("same", "real", 1, 0.5)]
        return truth_model.with_predictions(posts, vectors, spark.createDataFrame(ratings, "post_id string, task string, rater_id long, rating double"), 2)

    (low, weights), (high, _) = predicted(0.0), predicted(1.0)
    low, high = ({r.post_id: r for r in x.collect()} for x in (low, high))
    assert len(low) == 62 and low["p1"].predicted == pytest.approx(high["p1"].predicted) and low["p50"].predicted != high["p50"].predicted
    assert low["p50"].fold is None and low["p1"].fold == low["same"].fold is not None
    truth_model.save_weights(spark, weights, f"{scratch}/weights")
    assert {k: v.tolist() for k, v in truth_model.load_weights(spark, f"{scratch}/weights").items()} == {k: v.tolist() for k, v in weights.items()}
    nothing = truth_model.with_predictions(posts, vectors, spark.createDataFrame([], "post_id string, task string, rater_id long, rating double"), 2)
    assert nothing[1] is None and nothing[0].where("predicted is not null").count() == 0
