"""A caller-supplied model: batched and one-row scoring agree, NULL text stays NULL."""

import numpy as np
import pytest

from postgauge.operators.batch_model import score_with_model


def make_predictor():
    # A stand-in model for the test: logits from the text length and its number of 'a's.
    def predict(texts: np.ndarray) -> np.ndarray:
        return np.array([[len(t) / 10.0, t.count("a") * 1.0] for t in texts])

    return predict


def test_batches_agree_with_single_rows(spark):
    texts = [("1", "banana"), ("2", "kiwi"), ("3", None), ("4", "")] + [(str(i), "a" * (i % 7)) for i in range(5, 60)]
    df = spark.createDataFrame(texts, "post_id string, text string")
    big = {r["post_id"]: (r["benign"], r["other"]) for r in score_with_model(df, make_predictor, ["benign", "other"], batch_size=16).collect()}
    one = {r["post_id"]: (r["benign"], r["other"]) for r in score_with_model(df, make_predictor, ["benign", "other"], batch_size=1).collect()}
    assert big.keys() == one.keys()
    for k in big:
        if big[k][0] is None:
            assert one[k][0] is None
        else:
            assert big[k] == pytest.approx(one[k])
            assert sum(big[k]) == pytest.approx(1.0)
    assert big["3"] == (None, None)
    z = np.array([0.6, 3.0])
    e = np.exp(z - z.max())
    assert big["1"] == pytest.approx(tuple(e / e.sum()))
