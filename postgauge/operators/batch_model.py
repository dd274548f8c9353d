"""Scoring with a caller-supplied model, batched on the executors.

A real classifier (a transformer behind ONNX Runtime or any Python library) plugs in as a
function that, once per Python worker, loads the model and returns a batch predictor from
an array of texts to an array of logits (one row per text, one column per class). Spark's
``predict_batch_udf`` feeds it Arrow batches of ``batch_size`` texts and caches the loaded
model per worker; the softmax and the class selection then run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgauge.functions.probability import softmax

Predictor = Callable[[np.ndarray], np.ndarray]


def logits_column(text: Column, make_predictor: Callable[[], Predictor], batch_size: int = 64) -> Column:
    """Logits of each text from the supplied model (NULL text gives NULL)."""
    predict = predict_batch_udf(make_predictor, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    return F.when(text.isNotNull(), predict(F.coalesce(text, F.lit(""))))


def score_with_model(
    posts: DataFrame,
    make_predictor: Callable[[], Predictor],
    class_names: list[str],
    text: str = "text",
    batch_size: int = 64,
) -> DataFrame:
    """Add one probability column per class name (softmax over the model's logits)."""
    # The logits are a column of their own first: a Python UDF may not sit inside the
    # higher-order functions of the softmax.
    logits = posts.withColumn("_logits", logits_column(F.col(text), make_predictor, batch_size))
    out = logits.withColumn("_probs", softmax(F.col("_logits"))).drop("_logits")
    for i, name in enumerate(class_names):
        out = out.withColumn(name, F.try_element_at(F.col("_probs"), F.lit(i + 1)))
    return out.drop("_probs")
