"""Per-author roll-ups of post scores: rounded means and lowest-scoring evidence posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgauge.operators.ranking import top_k_per_group


def lowest_posts(
    scores: DataFrame,
    group_cols: list[str],
    score: str = "score",
    post_id: str = "post_id",
    k: int = 3,
    rank: str = "rank",
) -> DataFrame:
    """Each group's k lowest-scoring rows, ties by post ID, NULL scores left out."""
    return top_k_per_group(
        scores.where(F.col(score).isNotNull()), group_cols, [F.col(score).asc(), F.col(post_id).asc()], k, rank
    )


def author_report(
    scores: DataFrame,
    group_cols: list[str],
    score: str = "score",
    post_id: str = "post_id",
    text: str = "text",
    k: int = 3,
    decimals: int = 4,
    stat: str = "mean",
) -> DataFrame:
    """Per group without a NULL key: ``score`` = mean post score rounded half-up, ``n_posts`` = scored posts,
    ``evidence`` = the k lowest posts (score, post_id, text), ascending.

    ``stat="median"`` reports the median instead, from Spark's mergeable quantile sketch
    (relative rank error 1e-4), so a very large group still needs bounded memory.

    The mean is a map-side combined aggregate and the evidence a group limit that runs
    before the shuffle as well, so an author with a tenth of all posts is never one task's
    whole input. The two results meet in a join on the group key, whose sides arrive
    partitioned the same way.
    """
    if stat == "mean":
        center = F.avg(score)
    elif stat == "median":
        center = F.percentile_approx(score, 0.5, 10000)
    else:
        raise ValueError(f"unknown statistic {stat!r}; use 'mean' or 'median'")
    scored = scores.where(F.col(score).isNotNull()).dropna(subset=group_cols)
    means = scored.groupBy(*group_cols).agg(
        F.round(center, decimals).alias("score"), F.count(F.lit(1)).alias("n_posts")
    )
    low = lowest_posts(scored, group_cols, score, post_id, k, "_rank")
    evidence = low.groupBy(*group_cols).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("_rank"),
                        F.col(score).alias("score"),
                        F.col(post_id).alias("post_id"),
                        F.col(text).alias("text"),
                    )
                )
            ),
            lambda e: F.struct(e["score"].alias("score"), e["post_id"].alias("post_id"), e["text"].alias("text")),
        ).alias("evidence")
    )
    return means.join(evidence, group_cols, "left")
