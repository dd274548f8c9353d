"""What the dashboard shows, and a check of the stored author scores behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.operators.ranking import percent_rank_exact
from postgauge.plans import scores as S
from postgauge.plans.authors import opted_out, remove_authors
from postgauge.plans.posts import current_profiles, timeline_posts
from postgauge.session import cut_lineage, run_folder
from postgauge.sources.score_files import author_score_rows, post_score_rows
from postgauge.sources.snapshots import bucket_versions, read_snapshot, replace_rows
from postgauge.tables import read_table

BUCKETS = 10


def dashboard_rows(post_scores: DataFrame, posts: DataFrame, profiles: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per task and ranked author: place, percentile, how their latest posts are spread over the
    tenths of all posts, and the three lowest posts with their texts."""
    scores = cut_lineage(post_scores.select("task", "user_id", "tweet_id", "score"))
    means = cut_lineage(S.author_means(scores))
    places = S.leaderboard(S.combine(means), profiles).select("user_id", "name", "username", "scores_summed", "position")
    percentiles = percent_rank_exact(means.where("score is not null"), ["task"], "score").select("task", "user_id", "score", "percentile")
    parties = meta.groupBy(F.lower("handle").alias("_handle")).agg(F.min("party").alias("party"))
    ranked = percentiles.join(places, "user_id").join(parties, F.lower("username") == F.col("_handle"), "left")
    spread = S.distribution(percent_rank_exact(scores, ["task"], "score"), posts.select("post_id", "created_at"), buckets=BUCKETS)
    counts = F.array(*[F.coalesce(F.sum(F.when(F.col("bucket") == k + 1, F.col("n_posts"))), F.lit(0)) for k in range(BUCKETS)])
    spread = spread.groupBy("task", "user_id").agg(counts.alias("distribution"))
    low = S.evidence_posts(scores, posts.select("post_id", "text"))
    low = low.groupBy("task", "user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "tweet_id", "text"))).alias("_low"))
    low = low.select("task", "user_id", F.transform("_low", lambda x: F.struct(x["score"].alias("score"), x["tweet_id"].alias("tweet_id"), x["text"].alias("text"))).alias("evidence"))
    rows = ranked.join(spread, ["task", "user_id"], "left").join(low, ["task", "user_id"], "left")
    nothing = F.array_repeat(F.lit(0).cast("long"), BUCKETS)
    return rows.select(
        "task", "user_id", "name", "username", "party", "score", "percentile", "scores_summed", "position",
        F.coalesce("distribution", nothing).alias("distribution"), "evidence",
    )


def publish(rows: DataFrame, table: str) -> DataFrame:
    """Put ``rows`` in the place of the published dashboard table. Readers see the earlier rows until all
    new ones are there, and keep seeing them if the write fails."""
    spark = rows.sparkSession
    replace_rows(rows, table, bucket_versions(spark, table)[0] + 1, ["user_id"], 16, whole=True)
    stored = read_snapshot(spark, table)
    return rows.limit(0) if stored is None else stored


def author_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's rows, published. Authors who opted out are taken out of every input first."""
    profiles = cut_lineage(current_profiles(spark, data_dir))
    handles, ids = opted_out(read_table(spark, data_dir, "opt_outs"), profiles)
    ids = cut_lineage(ids)
    rows = dashboard_rows(
        remove_authors(S.post_scores(spark, data_dir), handles, ids, "user_id", None),
        cut_lineage(remove_authors(timeline_posts(spark, data_dir, "author_id", "created_at", "text"), handles, ids, name_col=None)),
        remove_authors(profiles, handles, ids.select(F.col("author_id")), "id", None),
        read_table(spark, data_dir, "author_meta"),
    )
    return publish(rows, run_folder(spark, "dashboard"))


def reconcile(post_scores: DataFrame, author_scores: DataFrame, tolerance: float = 0.00015) -> DataFrame:
    """Author scores computed from post scores beside the stored ones (``task, user_id, path, row_no, score``).

    ``status`` is ``not_stored`` or ``no_posts`` where a side has no row, ``agrees`` if both scores are NULL
    or less than ``tolerance`` apart, else ``differs``. Of several stored rows the last one counts."""
    computed = S.author_means(post_scores).select("task", "user_id", F.col("score").alias("computed_score"), "n_posts")
    stored = author_scores.where(F.col("user_id").isNotNull()).groupBy("task", "user_id")
    stored = stored.agg(F.max_by("score", F.struct("path", "row_no")).alias("stored_score"), F.count("*").alias("n_stored"))
    close = F.abs(F.col("computed_score") - F.col("stored_score")) < tolerance
    status = (
        F.when(F.col("n_stored").isNull(), "not_stored")
        .when(F.col("n_posts").isNull(), "no_posts")
        .when(close | (F.col("computed_score").isNull() & F.col("stored_score").isNull()), "agrees")
        .otherwise("differs")
    )
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_posts", "n_stored")}
    return computed.join(stored, ["task", "user_id"], "full").select(
        "task", "user_id", "computed_score", counts["n_posts"], "stored_score", counts["n_stored"], status.alias("status")
    )


def reconcile_author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored author scores that no longer match their post scores, and those that do."""
    loaded = S.loaded_scores(spark, data_dir)
    return reconcile(post_score_rows(loaded), author_score_rows(loaded))


# --- reference SQL (DuckDB) over the raw tables --------------------------------------------

RECONCILE_AUTHOR_SCORES_SQL = "WITH " + S.ROUTED_CTE + """,
_computed AS (
  SELECT task, user_id, round(avg(score), 4) AS computed_score, count(*) AS n_posts
  FROM _loaded WHERE table_name LIKE 'tweets_%' AND user_id IS NOT NULL GROUP BY task, user_id
),
_stored AS (
  SELECT task, user_id, last(score ORDER BY path, row_no) AS stored_score, count(*) AS n_stored
  FROM _loaded WHERE table_name LIKE 'users_%' AND user_id IS NOT NULL GROUP BY task, user_id
)
SELECT task, user_id, computed_score, coalesce(n_posts, 0) AS n_posts, stored_score, coalesce(n_stored, 0) AS n_stored,
       CASE WHEN n_stored IS NULL THEN 'not_stored' WHEN n_posts IS NULL THEN 'no_posts'
            WHEN computed_score IS NULL AND stored_score IS NULL OR abs(computed_score - stored_score) < 0.00015 THEN 'agrees'
            ELSE 'differs' END AS status
FROM _computed FULL JOIN _stored USING (task, user_id)
"""
