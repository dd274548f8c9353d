"""Z-scores, correlations and k-means, against NumPy."""

import numpy as np
import pytest
from postgauge.plans.scores import pair_correlations


def test_pair_correlations(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=50)
    b = 2 * a + rng.normal(size=50)
    df = spark.createDataFrame([(float(x), float(y), 1.0) for x, y in zip(a, b)], "a double, b double, c double")
    got = {(r["model_a"], r["model_b"]): r for r in pair_correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")]["correlation"] == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert got[("a", "c")]["correlation"] is None
    assert got[("a", "b")]["n_authors"] == 50


def planted(spark, seed=1):
    rng = np.random.default_rng(seed)
    centers = np.array([[-5, -5, 0], [5, 5, 0], [-5, 5, 3], [5, -5, -3]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.3, size=(25, 3)) for c in centers])
    labels = np.repeat(np.arange(4), 25)
    rows = [(f"u{i}", *map(float, p)) for i, p in enumerate(pts)] + [("missing", None, 1.0, 1.0)]
    return spark.createDataFrame(rows, "user_id string, f1 double, f2 double, f3 double"), pts, labels


def test_elbow_is_repeatable_and_exact_at_one(spark):
    from postgauge.plans.scores import CLUSTER_FEATURES, elbow

    df, pts, _ = planted(spark)
    feats = df.select(*[df[c].alias(n) for c, n in zip(["f1", "f2", "f3"], CLUSTER_FEATURES)])
    a = dict((r["k"], r["cost"]) for r in elbow(feats, range(1, 6)).collect())
    b = dict((r["k"], r["cost"]) for r in elbow(feats, range(1, 6)).collect())
    assert a == b and sorted(a) == [1, 2, 3, 4, 5]
    assert a[1] == pytest.approx(((pts - pts.mean(axis=0)) ** 2).sum())
    assert a[4] < a[2] < a[1]
