"""How much attention authors get from each other: PageRank over their mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.plans.posts import current_profiles, timeline_posts
from postgauge.session import cut_lineage


def mention_counts(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """``author_id, mentioned, n``: in how many of their posts authors with a profile mention another one
    by username, ignoring case. A post counts once for each author it mentions."""
    names = profiles.select(F.lower("username").alias("name"), F.col("id").alias("mentioned"))
    said = posts.where(F.col("author_id").isNotNull()).select("author_id", F.explode(F.array_distinct(F.transform("mentions", F.lower))).alias("name"))
    known = said.join(names, "name").where("author_id != mentioned")
    known = known.join(profiles.select(F.col("id").alias("author_id")), "author_id", "left_semi")
    return known.groupBy("author_id", "mentioned").agg(F.count("*").alias("n"))


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 3e-7, rounds_at_once: int = 5) -> DataFrame:
    """``id, influence`` of every node (``id``, unique) for the weighted ``edges`` (``author_id, mentioned, n``).

    A round passes every node's rank along its edges in proportion to their weights. What nodes without
    outgoing edges hold is shared by all alike, which is the same as scaling the ranks to a sum of 1
    at the end. Rounds end when no rank can be further than the relative ``error`` from the solution:
    changes shrink by ``damping`` each round, and no rank falls below its fixed share, here 1.
    """
    outgoing = edges.groupBy("author_id").agg(F.sum("n").alias("all"))
    shares = cut_lineage(edges.join(outgoing, "author_id").select("author_id", F.col("mentioned").alias("to"), (damping * F.col("n") / F.col("all")).alias("share")))
    fixed = nodes.select("id", F.lit(1.0).alias("rank"))
    # The mean rank without silent nodes: only differences between nodes are left to settle.
    ranks, left = nodes.select("id", F.lit(1 / (1 - damping)).alias("rank")), damping**rounds_at_once
    while True:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(rounds_at_once):
            passed = shares.join(ranks, F.col("author_id") == F.col("id")).select("to", F.col("rank") * F.col("share"))
            ranks = fixed.union(passed).groupBy("id").agg(F.sum("rank").alias("rank"))
        ranks = cut_lineage(ranks)
        change, total = ranks.join(before, "id").agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first()
        if (change or 0) * left / (1 - left) <= error:
            return ranks.select("id", (F.col("rank") / F.lit(total)).alias("influence"))


def influence_of(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile: how many posts of other authors mention it, by how many authors, and its rank."""
    edges = cut_lineage(mention_counts(posts, profiles))
    authors = cut_lineage(profiles.select("id", "username"))
    counts = edges.groupBy(F.col("mentioned").alias("id")).agg(F.sum("n").alias("n_mentions"), F.count("*").alias("n_mentioning"))
    ranked = authors.join(page_rank(authors.select("id"), edges), "id").join(counts, "id", "left")
    return ranked.select(F.col("id").alias("author_id"), "username", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_mentions", "n_mentioning")], "influence")


def rank_author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by the attention that other authors give them in their posts."""
    return influence_of(timeline_posts(spark, data_dir, "author_id", "mentions"), current_profiles(spark, data_dir))
