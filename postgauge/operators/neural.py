"""Small neural scorers run as Arrow-batched pandas UDFs on the executors.

The networks take caller-supplied weights (NumPy arrays, shipped with the function and
reused for every batch). Each batch is scored with vectorized NumPy: sequences are padded
to the batch's longest and masked, so the recurrent network steps over the whole batch at
once instead of one post at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# The scoring functions travel to the Python workers by value, so executors need NumPy
# and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seeded_lstm_weights(seed: int = 7, dim: int = 50, hidden: int = 16) -> dict[str, np.ndarray]:
    """Deterministic LSTM weights for trials and tests (gates stacked i, f, g, o)."""
    rng = np.random.default_rng(seed)
    s = 1.0 / np.sqrt(hidden)
    return {
        "W": rng.uniform(-s, s, (dim, 4 * hidden)),
        "U": rng.uniform(-s, s, (hidden, 4 * hidden)),
        "b": np.zeros(4 * hidden),
        "w_out": rng.uniform(-s, s, hidden),
        "b_out": np.zeros(1),
    }


def seeded_dense_weights(seed: int = 11, dim: int = 50, layers: tuple[int, ...] = (20, 5)) -> dict[str, np.ndarray]:
    """Deterministic weights for a ReLU network of the given widths with a sigmoid output."""
    rng = np.random.default_rng(seed)
    sizes = [dim, *layers, 1]
    out = {}
    for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        out[f"W{i}"] = rng.normal(0.0, np.sqrt(2.0 / a), (a, b))
        out[f"b{i}"] = np.zeros(b)
    return out


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


#: Sequences are padded and scored together up to about this many steps in all.
STEPS_AT_ONCE = 1 << 16


def lstm_forward(seqs: list[np.ndarray], w: dict[str, np.ndarray]) -> np.ndarray:
    """Final-state score of each sequence (shape (steps, dim)); NaN for empty ones. Sequences of
    like length are scored together, so one long post does not pad a whole batch."""
    lengths = np.array([0 if s is None else len(s) for s in seqs], dtype=int)
    order = np.argsort(-lengths, kind="stable")
    scores = np.empty(len(seqs))
    first = 0
    while first < len(seqs):
        some = order[first : first + max(1, STEPS_AT_ONCE // max(1, int(lengths[order[first]])))]
        scores[some] = _lstm_padded([seqs[i] for i in some], lengths[some], w)
        first += len(some)
    return scores


def _lstm_padded(seqs: list[np.ndarray], lengths: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    hidden = w["U"].shape[0]
    n, steps = len(seqs), int(lengths.max(initial=0))
    dim = w["W"].shape[0]
    x = np.zeros((n, steps, dim))
    for i, s in enumerate(seqs):
        if lengths[i]:
            x[i, : lengths[i]] = np.asarray(list(s), dtype=float)
    h = np.zeros((n, hidden))
    c = np.zeros((n, hidden))
    for t in range(steps):
        z = x[:, t] @ w["W"] + h @ w["U"] + w["b"]
        i_g, f_g = _sigmoid(z[:, :hidden]), _sigmoid(z[:, hidden : 2 * hidden])
        g_g, o_g = np.tanh(z[:, 2 * hidden : 3 * hidden]), _sigmoid(z[:, 3 * hidden :])
        c_new = f_g * c + i_g * g_g
        h_new = o_g * np.tanh(c_new)
        live = (t < lengths)[:, None]
        c = np.where(live, c_new, c)
        h = np.where(live, h_new, h)
    score = _sigmoid(h @ w["w_out"] + w["b_out"][0])
    return np.where(lengths > 0, score, np.nan)


def dense_forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    n_layers = len([k for k in w if k.startswith("W")])
    h = x
    for i in range(n_layers):
        h = h @ w[f"W{i}"] + w[f"b{i}"]
        h = np.maximum(h, 0.0) if i < n_layers - 1 else _sigmoid(h)
    return h[:, 0]


def lstm_score(seq: Column, weights: dict[str, np.ndarray]) -> Column:
    """Truthfulness from the recurrent network over a post's word vectors in order."""

    @pandas_udf("double")
    def score(seqs: pd.Series) -> pd.Series:
        out = lstm_forward(list(seqs), weights)
        return pd.Series(out).where(~np.isnan(out), None)

    return score(seq)


def dense_score(vector: Column, weights: dict[str, np.ndarray]) -> Column:
    """Truthfulness from the dense network over a post's document vector (NULL stays NULL)."""

    @pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        present = vectors.notna().to_numpy()
        out = np.full(len(vectors), np.nan)
        if present.any():
            x = np.stack([np.asarray(v, dtype=float) for v in vectors[present]])
            out[present] = dense_forward(x, weights)
        return pd.Series(out).where(~np.isnan(out), None)

    return score(vector)
