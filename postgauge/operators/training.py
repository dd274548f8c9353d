"""Fitting small dense networks to rated rows, with gradients summed over the cluster.

Several networks are fitted side by side for cross-validation: one for each fold, which never sees the
fold's rows, and one on all rows. A step is one job: every task adds up the gradients of its rows for
all networks, and only their sums reach the driver, which holds the weights.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgauge.operators.neural import seeded_dense_weights

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Weights = dict[str, np.ndarray]


def gradients(x: np.ndarray, y: np.ndarray, w: Weights) -> Weights:
    """Summed gradients of the cross-entropy between ``y`` (0 to 1) and the network's sigmoid output."""
    n_layers = len(w) // 2
    inputs, h = [], x
    for k in range(n_layers):
        inputs.append(h)
        h = h @ w[f"W{k}"] + w[f"b{k}"]
        h = np.maximum(h, 0) if k < n_layers - 1 else 1 / (1 + np.exp(-h))
    back, out = h - y[:, None], {}
    for k in reversed(range(n_layers)):
        out[f"W{k}"], out[f"b{k}"] = inputs[k].T @ back, back.sum(axis=0)
        back = (back @ w[f"W{k}"].T) * (inputs[k] > 0)
    return out


def _flat(w: Weights) -> np.ndarray:
    return np.concatenate([w[name].ravel() for name in sorted(w)])


def _shaped(values: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([like[name].size for name in sorted(like)])
    return {name: part.reshape(like[name].shape) for name, part in zip(sorted(like), np.split(values, ends[:-1]))}


def fit_networks(rated: DataFrame, folds: int, dim: int, layers: tuple[int, ...] = (20, 5), steps: int = 25, rate: float = 0.02, prior: int = 30, seed: int = 11) -> list[Weights | None]:
    """``folds + 1`` networks with rectified ``layers`` and a sigmoid output, from ``fold, vector, target``.

    Network k is fitted on all rows but those of fold k, the last one on all; None where no row is left.
    Each starts near the mean target of its rows and takes ``steps`` full steps (Adam). The weights decay
    as if ``prior`` rows spoke for that mean, so a few ratings move it little and many decide alone.
    Results do not depend on how rows are spread, apart from rounding.
    """
    rated = rated.select("fold", "vector", "target").persist()
    sums = {r.fold: (r.n, r.total) for r in rated.groupBy("fold").agg(F.count("*").alias("n"), F.sum("target").alias("total")).collect()}
    start = seeded_dense_weights(seed, dim, layers)
    last = len(layers)
    start[f"W{last}"] = start[f"W{last}"] * 0.1
    sizes, begin = [], []
    for k in range(folds + 1):
        n, total = (sum(v[i] for fold, v in sums.items() if fold != k) for i in (0, 1))
        mean = min(max(total / n, 0.01), 0.99) if n else 0.5
        sizes.append(n)
        begin.append(_flat(start | {f"b{last}": np.array([np.log(mean / (1 - mean))])}))
    now = np.stack(begin)
    first, second, used = np.zeros_like(now), np.zeros_like(now), np.maximum(np.array(sizes), 1)[:, None]

    def summed(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(weights)
            for batch in batches:
                fold, y = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                x = batch.column(1).flatten().to_numpy().reshape(len(y), dim)
                for k in range(folds + 1):
                    total[k] += _flat(gradients(x[fold != k], y[fold != k], _shaped(weights[k], start)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = rated.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(weights.size)
        total[found["place"].to_numpy()] = found["value"].to_numpy()
        return total.reshape(weights.shape)

    for step in range(1, steps + 1 if sums else 1):
        slope = summed(now) / used
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        now = now - rate * (first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6))
        now = np.where(_flat({name: np.full(w.shape, name[0] == "W") for name, w in start.items()}), now * used / (used + prior), now)
    rated.unpersist()
    return [_shaped(w, start) if n else None for w, n in zip(now, sizes)]
