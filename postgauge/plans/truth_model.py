"""The dense truth model, learned from human ratings and tested on ratings it has not seen."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.operators import embeddings as E
from postgauge.operators.neural import dense_score
from postgauge.operators.training import Weights, fit_networks
from postgauge.plans.posts import timeline_posts
from postgauge.plans.scoring import rater_values
from postgauge.plans.tokens import VECTOR_DIM, content_token_table, vectors_of
from postgauge.session import cut_lineage, run_folder
from postgauge.tables import read_table

log = logging.getLogger(__name__)

FOLDS = 5
SEED = 11


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Store a network: a row per layer array, with its shape."""
    rows = [(name, list(w.shape), [float(x) for x in w.ravel()]) for name, w in weights.items()]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """A stored network, as ``score_dense_truth`` takes it."""
    return {r.name: np.array(r["values"]).reshape(r.shape) for r in spark.read.parquet(path).collect()}


def with_predictions(posts: DataFrame, vectors: DataFrame, ratings: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, Weights | None]:
    """``post_id, human, fold, predicted`` of every post with a text, and the weights learned from all ratings.

    ``human`` is the mean of the raters' values. Posts with equal texts share a fold. A rated post gets
    its score from the network that has seen no rating of its fold, an unrated one from the last network."""
    posts = posts.where(F.col("text").isNotNull())
    human = rater_values(ratings).groupBy("post_id").agg(F.avg("rating").alias("human"))
    documents = E.mean_vectors(content_token_table(posts), vectors, dim)
    fold = F.when(F.col("human").isNotNull(), F.pmod(F.xxhash64("text", F.lit(SEED)), F.lit(FOLDS)).cast("int"))
    rows = posts.select("post_id", "text").join(human, "post_id", "left").join(documents, "post_id", "left")
    rows = cut_lineage(rows.select("post_id", "human", fold.alias("fold"), F.coalesce("vector", E.zeros(dim, "double")).alias("vector")))
    networks = fit_networks(rows.where("human is not null").select("fold", "vector", F.col("human").alias("target")), FOLDS, dim, seed=SEED)
    score = F.lit(None).cast("double")
    for k, weights in enumerate(networks):
        if weights is not None:
            score = F.when(F.coalesce("fold", F.lit(FOLDS)) == k, dense_score(F.col("vector"), weights)).otherwise(score)
    return rows.select("post_id", "human", "fold", score.alias("predicted")), networks[-1]


def held_out_errors(predicted: DataFrame) -> DataFrame:
    """Over the rated posts: their number, and the mean squared error of the predictions and of always
    guessing the mean human value."""
    rated = predicted.where("human is not null and predicted is not null")
    return rated.agg(F.count("*").alias("n_posts"), F.avg((F.col("predicted") - F.col("human")) ** 2).alias("model_error"), F.var_pop("human").alias("constant_error"))


def train_truth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the truth model from the ratings, store its weights and its held-out error, and score every post."""
    out = run_folder(spark, "truth_model")
    ratings = read_table(spark, data_dir, "ratings").where("task = 'real'")
    predicted, weights = with_predictions(timeline_posts(spark, data_dir, "text"), vectors_of(spark, data_dir), ratings)
    predicted.write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    if weights is not None:
        save_weights(spark, weights, f"{out}/weights")
    held_out_errors(scores).write.parquet(f"{out}/errors")
    errors = spark.read.parquet(f"{out}/errors").first()
    log.info("squared error on %d held-out ratings: %s, of a constant guess: %s", errors.n_posts, errors.model_error, errors.constant_error)
    return scores
