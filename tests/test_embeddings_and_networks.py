"""Word vectors, lemmas and the neural scorers, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgauge.functions.text import alnum_tokens
from postgauge.operators import embeddings as E
from postgauge.operators import neural as N
from tests.helpers import physical_plan, rows


def vectors(spark, dim=4):
    # Made-up four-value word vectors.
    rows = [("vote", [1.0, 0.0, 0.0, 0.0]), ("roads", [0.0, 2.0, 0.0, 0.0]), ("road", [0.0, 0.0, 3.0, 0.0])]
    return spark.createDataFrame(rows, "word string, vector array<float>")


def tokens(spark):
    rows = [("p1", ["vote", "Vote", "", "roads", "vote"]), ("p2", []), ("p3", None), ("p4", ["nothing"])]
    return spark.createDataFrame(rows, "post_id string, tokens array<string>")


def test_token_vectors_in_order_with_zeros(spark):
    out = sorted(E.token_vectors(tokens(spark), vectors(spark), 4).collect(), key=lambda r: (r["post_id"], r["position"]))
    p1 = [(r["position"], r["token"], list(r["vector"])) for r in out if r["post_id"] == "p1"]
    assert p1[0] == (0, "vote", [1.0, 0.0, 0.0, 0.0])
    assert p1[1][2] == [0.0] * 4 and p1[2][2] == [0.0] * 4
    assert [r["post_id"] for r in out].count("p2") == 0 and [r["post_id"] for r in out].count("p4") == 1


def test_tokens_are_made_once_for_their_vectors(spark):
    # Made-up texts; a post ID that repeats, and one that is missing.
    posts = spark.createDataFrame([("p1", "vote, no!"), ("p1", "vote"), (None, "vote"), ("p2", None), ("p3", "")], "post_id string, text string")
    made = E.token_vectors(posts.select("post_id", alnum_tokens(F.col("text")).alias("tokens")), vectors(spark), 4)
    assert rows(made.select("post_id", "position", "token")) == sorted(
        [("p1", 0, "vote"), ("p1", 1, "no"), ("p1", 0, "vote"), (None, 0, "vote"), ("p3", 0, "")], key=repr
    )
    assert physical_plan(made).count("[^A-Za-z0-9") == 1
    missing = spark.createDataFrame([("p1", ["vote", None])], "post_id string, tokens array<string>")
    assert rows(E.token_vectors(missing, vectors(spark), 4)) == [("p1", 0, "vote", (1.0, 0.0, 0.0, 0.0)), ("p1", 1, None, (0.0,) * 4)]


def test_mean_vectors_weight_repeats(spark):
    got = {r["post_id"]: r for r in E.mean_vectors(tokens(spark), vectors(spark), 4).collect()}
    assert got["p1"]["n_known"] == 3
    assert got["p1"]["vector"] == pytest.approx([2 / 3, 2 / 3, 0.0, 0.0])
    assert got["p4"]["vector"] is None and got["p3"]["vector"] is None and got["p2"]["n_known"] == 0


def test_posts_on_one_theme_lie_closer(spark):
    # Made-up word vectors: two themes around different directions, and words that all posts use.
    r = np.random.default_rng(0)
    themes = {"a": [1.0, 0.0, 0.0, 0.2], "b": [0.0, 1.0, 0.0, 0.2], "the": [0.0, 0.0, 0.2, 1.0]}
    vectors = [(f"{t}{k}", [float(x) for x in np.array(v) + r.normal(0, 0.2, 4)]) for t, v in themes.items() for k in range(12)]
    posts = [(f"{t}-{p}", [f"{t}{r.integers(12)}" for _ in range(6)] + [f"the{r.integers(4)}" for _ in range(8)]) for t in "ab" for p in range(6)]
    table = spark.createDataFrame([*posts, ("none", ["?"]), ("empty", []), ("null", None)], "post_id string, tokens array<string>")
    found = {x.post_id: x for x in E.infer_document_vectors(table, spark.createDataFrame(vectors, "word string, vector array<float>"), 4, noise_words=4).collect()}
    assert len(found) == 15 and all(found[k].vector is None and found[k].n_known == 0 for k in ("none", "empty", "null"))

    def cosine(x, y):
        x, y = np.array(found[x].vector), np.array(found[y].vector)
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y)

    same = [cosine(x, y) for x, _ in posts for y, _ in posts if x < y and x[0] == y[0]]
    other = [cosine(x, y) for x, _ in posts for y, _ in posts if x[0] < y[0]]
    assert np.mean(same) > np.mean(other) + 0.3


def test_lemmas_from_a_vocabulary(spark):
    vocab = spark.createDataFrame([("roads",), ("road",), ("votes",), ("voting",), ("vote",), ("bus",)], "word string")
    lem = dict((r["form"], r["lemma"]) for r in E.suffix_lemmas(vocab).collect())
    assert lem["roads"] == "road" and lem["votes"] == "vote" and "bus" not in lem
    out = {r["post_id"]: r["tokens"] for r in E.lemmatize(tokens(spark), E.suffix_lemmas(vocab)).collect()}
    assert out["p1"] == ["vote", "Vote", "", "road", "vote"]
    assert out["p2"] == [] and out["p3"] is None


def test_lstm_scores_whole_sequences(spark):
    w = N.seeded_lstm_weights(dim=4, hidden=3)
    seqs = [np.array([[1, 0, 0, 0], [0, 1, 0, 0]], float), np.array([[1, 0, 0, 0], [0, 0, 5, 0]], float), None]
    full = N.lstm_forward(seqs, w)
    first = N.lstm_forward([s if s is None else s[:1] for s in seqs], w)
    assert full[0] != pytest.approx(full[1])
    assert first[0] == pytest.approx(first[1])
    assert np.isnan(full[2])
    single = [N.lstm_forward([s], w)[0] for s in seqs[:2]]
    assert single == pytest.approx(list(full[:2]))


def test_long_sequences_do_not_change_others(monkeypatch):
    w = N.seeded_lstm_weights(dim=4, hidden=3)
    seqs = [np.full((n, 4), n / 50) for n in (3, 0, 90, 1, 7, 7, 40)]
    together = N.lstm_forward(seqs, w)
    monkeypatch.setattr(N, "STEPS_AT_ONCE", 16)
    assert N.lstm_forward(seqs, w) == pytest.approx(together, nan_ok=True)


def test_lstm_udf_matches_numpy(spark):
    w = N.seeded_lstm_weights(dim=4, hidden=3)
    from pyspark.sql import functions as F

    df = E.token_sequences(tokens(spark), vectors(spark), 4)
    got = {r["post_id"]: r["s"] for r in df.select("post_id", N.lstm_score(F.col("seq"), w).alias("s")).collect()}
    seq = [[1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0], [0, 2, 0, 0], [1, 0, 0, 0]]
    assert got["p1"] == pytest.approx(N.lstm_forward([np.array(seq, float)], w)[0])


def test_dense_network(spark):
    w = N.seeded_dense_weights(dim=4)
    x = np.array([[1.0, 2.0, 0.0, -1.0]])
    h = np.maximum(x @ w["W0"] + w["b0"], 0)
    h = np.maximum(h @ w["W1"] + w["b1"], 0)
    expected = 1 / (1 + np.exp(-(h @ w["W2"] + w["b2"])))[0, 0]
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", [1.0, 2.0, 0.0, -1.0]), ("b", None)], "k string, v array<double>")
    got = {r["k"]: r["s"] for r in df.select("k", N.dense_score(F.col("v"), w).alias("s")).collect()}
    assert got["a"] == pytest.approx(expected) and got["b"] is None


def test_fitted_vectors_cover_the_frequent_words(spark):
    from postgauge.plans.tokens import fit_vectors

    # Made-up token arrays.
    rows = [(f"p{i}", ["vote", "roads", "vote", "tax"] if i % 2 else ["tax", "roads", "rare" + str(i)]) for i in range(40)]
    df = spark.createDataFrame(rows, "post_id string, tokens array<string>")
    got = {r["word"]: r["vector"] for r in fit_vectors(df, dim=8, min_count=2, partitions=3).collect()}
    assert {"vote", "roads", "tax"} <= set(got) and not any(w.startswith("rare") for w in got)
    assert all(len(v) == 8 for v in got.values())


def test_fitted_vectors_tell_topics_apart_and_stay_distributed(spark):
    from postgauge.plans.tokens import fit_vectors

    # Made-up texts: each mixes words of one of two topics with a few common ones.
    draw = np.random.default_rng(3)
    rows = [([f"{'ab'[i % 2]}{draw.integers(8)}" if draw.random() < 0.7 else f"the{draw.integers(4)}" for _ in range(12)],) for i in range(800)]
    rows += [(["alone", ""],), ([""],), (None,)]
    fitted = fit_vectors(spark.createDataFrame(rows, "tokens array<string>"), dim=16, partitions=3)
    assert "LocalRelation" not in fitted._jdf.queryExecution().optimizedPlan().toString()
    got = {r["word"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in fitted.collect()}
    assert set(got) == {f"{t}{i}" for t in "ab" for i in range(8)} | {f"the{i}" for i in range(4)} | {"alone"}
    topical = [w for w in got if w[0] in "ab" and w != "alone"]
    for w in topical:
        assert max((v for v in topical if v != w), key=lambda v: got[w] @ got[v])[0] == w[0]


def test_each_text_gets_its_own_vectors_in_many_groups(spark, monkeypatch):
    # Made-up texts; a group holds about two of them.
    monkeypatch.setattr(E, "GROUP_TOKENS", 8)
    rows = [(f"p{i}", ["road", "vote", f"rare{i}", "roads"][i % 3 :]) for i in range(40)]
    table = spark.createDataFrame([*rows, (None, ["vote"]), ("twice", ["road", None]), ("twice", None)], "post_id string, tokens array<string>")
    known = {r["word"]: r["vector"] for r in vectors(spark).collect()}
    got = {r["post_id"]: r["seq"] for r in E.token_sequences(table, vectors(spark), 4).collect()}
    assert got == {k: [known.get(w, [0.0] * 4) for w in words] for k, words in [*rows, (None, ["vote"]), ("twice", ["road", None])]}
    fitted = E.infer_document_vectors(table, vectors(spark), 4).collect()
    assert len(fitted) == 43 and [r.n_known for r in fitted if r.post_id == "twice"] == [1, 1]
    assert all(r.n_known == sum(w in known for w in dict(rows)[r.post_id]) for r in fitted if r.post_id in dict(rows))
    assert [r.vector for r in fitted if r.post_id is None] == [None]


def test_word_vectors_are_not_shuffled_once_per_token(spark):
    # A made-up text repeats one word: its vector is sent to the text's group once.
    table = spark.createDataFrame([("p", ["vote"] * 1000)], "post_id string, tokens array<string>")
    plan = E.token_sequences(table, vectors(spark), 4)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan
