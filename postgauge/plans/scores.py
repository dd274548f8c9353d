"""Jobs over the landed score tables: author means, evidence, leaderboard, clusters,
percentiles and distributions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.functions.text import digit_sort_key
from postgauge.operators.clustering import assign_clusters, cost, distinct_points, fit_kmeans, single_cluster_cost
from postgauge.operators.ranking import global_positions, percent_rank_approx, percent_rank_exact, top_k_per_group
from postgauge.operators.reports import lowest_posts
from postgauge.operators.standardize import standardize
from postgauge.plans.posts import DECODED_POSTS_CTE, PROFILES_CTE, current_profiles, timeline_posts
from postgauge.schemas import BINARY_TASKS, TASK_SCORE_COLUMN
from postgauge.session import cut_lineage, run_folder
from postgauge.sources import score_files as SF
from postgauge.sources.sinks import export_csv
from postgauge.tables import read_table

SCORE_COLUMNS = [TASK_SCORE_COLUMN[t] for t in sorted(BINARY_TASKS, key=lambda t: TASK_SCORE_COLUMN[t])]
SCALED_COLUMNS = [f"scaled_{c}" for c in SCORE_COLUMNS]


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed score-file rows."""
    return read_table(spark, data_dir, "score_files")


def loaded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six score tables loaded from the landed files."""
    return SF.load_score_rows(landed(spark, data_dir))


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-level score rows of the loaded tables."""
    return SF.post_score_rows(loaded_scores(spark, data_dir))


def author_means(post_rows: DataFrame) -> DataFrame:
    """Per task and author: rows, rows with a score, and the mean score to four places."""
    return (
        post_rows.where(F.col("user_id").isNotNull())
        .groupBy("task", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count("score").alias("n_scored"),
            F.round(F.avg("score"), 4).alias("score"),
        )
    )


def combine(means: DataFrame) -> DataFrame:
    """One row per author, one column per model's author score (NULL where missing)."""
    wide = means.groupBy("user_id").pivot("task", BINARY_TASKS).agg(F.first("score"))
    return wide.select("user_id", *[F.col(t).alias(TASK_SCORE_COLUMN[t]) for t in BINARY_TASKS]).select(
        "user_id", *SCORE_COLUMNS
    )


def combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author with one column per model's mean score."""
    return combine(author_means(post_scores(spark, data_dir)))


def leaderboard(combined_scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Author scores joined to profiles (IDs as 64-bit integers), standardized over the
    joined rows, summed into ``scores_summed`` (NULL as 0) and numbered by position."""
    p = profiles.select(
        F.col("id").try_cast("bigint").alias("_key"), "name", "username", "followers_count", "following_count"
    )
    joined = combined_scores.join(p, F.col("user_id").try_cast("bigint") == F.col("_key")).drop("_key")
    scaled = standardize(joined, SCORE_COLUMNS)
    summed = scaled.withColumn("scores_summed", sum(F.coalesce(F.col(c), F.lit(0.0)) for c in SCALED_COLUMNS))
    order = [F.col("scores_summed").desc(), digit_sort_key(F.col("user_id")).asc()]
    ranked = global_positions(summed, order, "position").withColumn("position", F.col("position").cast("int"))
    return ranked.select(
        "user_id", "name", "username", "followers_count", "following_count", *SCORE_COLUMNS, *SCALED_COLUMNS,
        "scores_summed", "position",
    )


def ranked_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard rows: scores joined to profiles, standardized, summed and numbered."""
    return leaderboard(combined(spark, data_dir), current_profiles(spark, data_dir))


def leaderboard_job(ranked: DataFrame, out_dir: str) -> DataFrame:
    """Write the feature table for clustering and export the leaderboard (name and
    composite, in position order) as headered CSV. Returns the stored feature table."""
    spark = ranked.sparkSession
    ranked.write.mode("overwrite").parquet(f"{out_dir}/features")
    features = spark.read.parquet(f"{out_dir}/features")
    export_csv(features.orderBy("position").select("name", "scores_summed"), f"{out_dir}/leaderboard")
    return features


# --- named jobs ---------------------------------------------------------------------------


def route_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed path with the table it loads (or 'other'), its landings and latest landing."""
    return SF.route_files(landed(spark, data_dir))


def load_score_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six score tables: latest landing of each file, header skipped, fields bound by position."""
    return loaded_scores(spark, data_dir)


def score_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data rows that cannot be loaded: unrouted files and unparseable scores."""
    return SF.quarantine_rows(landed(spark, data_dir))


def author_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored author score across the re-landings of its file, numbered by version."""
    return SF.author_score_history(landed(spark, data_dir))


def author_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's mean post score per task, rounded to four places."""
    return author_means(post_scores(spark, data_dir))


def evidence_posts(post_rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Each author's three lowest-scoring posts per task, with the decoded text."""
    low = lowest_posts(post_rows.where(F.col("user_id").isNotNull()), ["task", "user_id"], "score", "tweet_id", 3)
    texts = posts.select(F.col("post_id").alias("tweet_id"), "text")
    return low.join(texts, "tweet_id", "left").select(
        "task", "user_id", F.col("rank").cast("int"), "tweet_id", "score", "text"
    )


def lowest_scoring_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's three lowest-scoring posts per task, with the decoded text."""
    return evidence_posts(post_scores(spark, data_dir), timeline_posts(spark, data_dir, "text"))


def combine_author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author with one column per model's mean score."""
    return combined(spark, data_dir)


def standardize_author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined author scores with population z-scores added."""
    return standardize(combined(spark, data_dir), SCORE_COLUMNS).select("user_id", *SCORE_COLUMNS, *SCALED_COLUMNS)


def rank_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aggregation job: leaderboard rows, stored as the clustering feature table with
    the leaderboard exported beside it."""
    return leaderboard_job(ranked_authors(spark, data_dir), run_folder(spark, "rank_authors"))


def pair_correlations(wide: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation (population form) for each pair of columns, over rows where
    both are present; NULL when a deviation is 0 or fewer than two rows. One aggregate."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"n{i}"),
            F.covar_pop(xa, xb).alias(f"c{i}"),
            F.stddev_pop(xa).alias(f"sa{i}"),
            F.stddev_pop(xb).alias(f"sb{i}"),
        ]
    stats = wide.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("model_a"),
            F.lit(b).alias("model_b"),
            F.col(f"n{i}").alias("n_authors"),
            F.when(
                (F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") != 0) & (F.col(f"sb{i}") != 0),
                F.col(f"c{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}")),
            ).alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return stats.select(F.inline(F.array(*rows)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of author-level model scores."""
    return pair_correlations(combined(spark, data_dir), ["non_irony", "not_hate", "not_offensive"])


def author_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, each author's percentile among all authors' mean scores."""
    means = author_mean_scores(spark, data_dir).where(F.col("score").isNotNull())
    return percent_rank_exact(means, ["task"], "score").select("task", "user_id", "score", "percentile")


def post_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, each post's percentile among all post scores (exact, ranked in ranges)."""
    rows = post_scores(spark, data_dir).select("task", "user_id", "tweet_id", "score")
    return percent_rank_exact(rows, ["task"], "score").select("task", "user_id", "tweet_id", "score", "percentile")


def approx_post_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, each post's percentile from a quantile sketch, within 0.01 of exact."""
    rows = post_scores(spark, data_dir).select("task", "user_id", "tweet_id", "score")
    return percent_rank_approx(rows, ["task"], "score").select("task", "user_id", "tweet_id", "score", "percentile")


def distribution(percentiles: DataFrame, posts: DataFrame, n_latest: int = 100, buckets: int = 10) -> DataFrame:
    """Per task and author: how many of their latest posts fall in each percentile tenth."""
    dated = percentiles.join(posts.select(F.col("post_id").alias("tweet_id"), "created_at"), "tweet_id")
    latest = top_k_per_group(
        dated, ["task", "user_id"], [F.col("created_at").desc_nulls_last(), digit_sort_key(F.col("tweet_id")).desc()],
        n_latest,
    )
    bucket = F.least(F.floor(F.col("percentile") * buckets) + 1, F.lit(buckets)).cast("int")
    return latest.groupBy("task", "user_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_posts"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and task, their latest 100 posts counted per tenth of the percentile range."""
    return distribution(post_percentiles(spark, data_dir), timeline_posts(spark, data_dir, "created_at"))


def party_summary(ranked: DataFrame, meta: DataFrame) -> DataFrame:
    """Composite scores by party; an author's party is the smallest non-NULL party of the
    metadata rows matching their username ignoring case."""
    parties = meta.groupBy(F.lower("handle").alias("_h")).agg(F.min("party").alias("party"))
    with_party = ranked.join(parties, F.lower(F.col("username")) == F.col("_h"), "left")
    return with_party.groupBy("party").agg(
        F.count(F.lit(1)).alias("n_authors"),
        F.avg("scores_summed").alias("mean_scores_summed"),
        F.min("scores_summed").alias("min_scores_summed"),
        F.max("scores_summed").alias("max_scores_summed"),
    )


def party_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard composite scores summarized by party."""
    return party_summary(ranked_authors(spark, data_dir), read_table(spark, data_dir, "author_meta"))


# --- clusters of authors ---------------------------------------------------------------------

CLUSTER_FEATURES = ["scaled_non_irony", "scaled_not_hate", "scaled_not_offensive"]
CLUSTER_SEED = 42


def cluster_features(features: DataFrame, k: int = 4, seed: int = CLUSTER_SEED) -> DataFrame:
    """The feature table with a ``cluster`` column (NULL for rows missing a feature)."""
    centers = fit_kmeans(features, CLUSTER_FEATURES, k, seed)
    return assign_clusters(features, CLUSTER_FEATURES, centers)


def cluster_job(features_path: str, spark: SparkSession, k: int = 4, seed: int = CLUSTER_SEED) -> DataFrame:
    """Cluster the stored feature table and write the cluster column back into it. The
    result is checkpointed first so the table it was read from can be replaced."""
    features = spark.read.parquet(features_path)
    clustered = cut_lineage(cluster_features(features, k, seed))
    clustered.write.mode("overwrite").parquet(features_path)
    return spark.read.parquet(features_path)


def clustered_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table with the k-means cluster written back into it."""
    out = run_folder(spark, "clusters")
    leaderboard_job(ranked_authors(spark, data_dir), out)
    return cluster_job(f"{out}/features", spark)


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ranked author's k-means cluster (k = 4) over the three scaled scores."""
    return clustered_authors(spark, data_dir).select("user_id", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with a known name per cluster (NULL cluster included)."""
    return clustered_authors(spark, data_dir).groupBy("cluster").agg(F.count("name").alias("n_names"))


def elbow(features: DataFrame, ks=range(1, 10), seed: int = CLUSTER_SEED, parallel_fits: int = 4) -> DataFrame:
    """Within-cluster sum of squares for each k up to the number of distinct points.

    The fits for different k are independent, so up to ``parallel_fits`` of them run as
    concurrent Spark jobs over the same cached features; each is seeded, so the result does
    not depend on the order they finish in.
    """
    cores = features.sparkSession.sparkContext.defaultParallelism
    data = features.select(*CLUSTER_FEATURES).coalesce(cores).persist()
    try:
        n = distinct_points(data, CLUSTER_FEATURES)
        wanted = [k for k in ks if k <= n]

        def one(k: int) -> tuple[int, float]:
            if k == 1:
                return 1, single_cluster_cost(data, CLUSTER_FEATURES)
            return k, cost(data, CLUSTER_FEATURES, fit_kmeans(data, CLUSTER_FEATURES, k, seed))

        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            rows = list(pool.map(one, wanted))
    finally:
        data.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, cost double")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k from 1 to 9 over the scaled author scores."""
    return elbow(ranked_authors(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

ROUTED_CTE = """
_routed AS (
  SELECT *, CASE
    WHEN contains(path, 'tweets_score_hate') THEN 'tweets_score_hate'
    WHEN contains(path, 'tweets_score_irony') THEN 'tweets_score_irony'
    WHEN contains(path, 'tweets_score_offensive') THEN 'tweets_score_offensive'
    WHEN contains(path, 'users_score_hate') THEN 'users_score_hate'
    WHEN contains(path, 'users_score_irony') THEN 'users_score_irony'
    WHEN contains(path, 'users_score_offensive') THEN 'users_score_offensive'
    ELSE 'other' END AS table_name
  FROM score_files
),
_latest AS (
  SELECT r.* FROM _routed r
  JOIN (SELECT path, max(landed_at) AS landed_at FROM score_files GROUP BY path) m USING (path, landed_at)
),
_loaded AS (
  SELECT table_name, split_part(table_name, '_', 3) AS task, path, row_no, c1 AS user_id,
         CASE WHEN table_name LIKE 'tweets_%' THEN c2 END AS tweet_id,
         CASE WHEN regexp_full_match(CASE WHEN table_name LIKE 'tweets_%' THEN c3 ELSE c2 END,
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN (CASE WHEN table_name LIKE 'tweets_%' THEN c3 ELSE c2 END)::DOUBLE END AS score,
         CASE WHEN table_name LIKE 'users_%' THEN c3 END AS evidence
  FROM _latest WHERE table_name <> 'other' AND row_no > 1
),
_post_rows AS (SELECT * FROM _loaded WHERE table_name LIKE 'tweets_%'),
_means AS (
  SELECT task, user_id, count(*) AS n_posts, count(score) AS n_scored, round(avg(score), 4) AS score
  FROM _post_rows WHERE user_id IS NOT NULL GROUP BY task, user_id
),
_combined AS (
  SELECT user_id,
         max(CASE WHEN task = 'irony' THEN score END) AS non_irony,
         max(CASE WHEN task = 'hate' THEN score END) AS not_hate,
         max(CASE WHEN task = 'offensive' THEN score END) AS not_offensive
  FROM _means GROUP BY user_id
)
"""

ROUTE_SCORE_FILES_SQL = "WITH " + ROUTED_CTE + """
SELECT path, any_value(table_name) AS table_name, count(DISTINCT landed_at) AS landings, max(landed_at) AS latest_landed_at
FROM _routed GROUP BY path
"""

LOAD_SCORE_TABLES_SQL = "WITH " + ROUTED_CTE + "SELECT * FROM _loaded"

SCORE_FILE_QUARANTINE_SQL = "WITH " + ROUTED_CTE + """
SELECT path, row_no, CASE WHEN table_name = 'other' THEN 'unrouted' ELSE 'bad_score' END AS reason
FROM _latest
WHERE row_no > 1 AND (table_name = 'other' OR NOT coalesce(regexp_full_match(
  CASE WHEN table_name LIKE 'tweets_%' THEN c3 ELSE c2 END,
  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
"""

AUTHOR_SCORE_HISTORY_SQL = "WITH " + ROUTED_CTE + """
SELECT path, landed_at, split_part(table_name, '_', 3) AS task, c1 AS user_id,
       CASE WHEN regexp_full_match(c2, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN c2::DOUBLE END AS score,
       row_number() OVER (PARTITION BY path ORDER BY landed_at)::INTEGER AS version
FROM _routed WHERE row_no = 2 AND table_name LIKE 'users_%'
"""

AUTHOR_MEAN_SCORES_SQL = "WITH " + ROUTED_CTE + "SELECT * FROM _means"

COMBINE_AUTHOR_SCORES_SQL = "WITH " + ROUTED_CTE + "SELECT * FROM _combined"

STANDARDIZE_AUTHOR_SCORES_SQL = "WITH " + ROUTED_CTE + """,
_st AS (SELECT avg(non_irony) AS m1, stddev_pop(non_irony) AS s1, avg(not_hate) AS m2, stddev_pop(not_hate) AS s2,
               avg(not_offensive) AS m3, stddev_pop(not_offensive) AS s3 FROM _combined)
SELECT user_id, non_irony, not_hate, not_offensive,
       CASE WHEN non_irony IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (non_irony - m1) / s1 END AS scaled_non_irony,
       CASE WHEN not_hate IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (not_hate - m2) / s2 END AS scaled_not_hate,
       CASE WHEN not_offensive IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (not_offensive - m3) / s3 END
         AS scaled_not_offensive
FROM _combined, _st
"""

MODEL_AGREEMENT_SQL = "WITH " + ROUTED_CTE + """,
_pairs AS (
  SELECT 'non_irony' AS model_a, 'not_hate' AS model_b, non_irony AS a, not_hate AS b FROM _combined
  UNION ALL SELECT 'non_irony', 'not_offensive', non_irony, not_offensive FROM _combined
  UNION ALL SELECT 'not_hate', 'not_offensive', not_hate, not_offensive FROM _combined
)
SELECT model_a, model_b, count(*) AS n_authors,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) <> 0 AND stddev_pop(b) <> 0
            THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS correlation
FROM _pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY model_a, model_b
"""

AUTHOR_PERCENTILES_SQL = "WITH " + ROUTED_CTE + """
SELECT task, user_id, score,
       CASE WHEN count(*) OVER (PARTITION BY task) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY task ORDER BY score) - 1) / (count(*) OVER (PARTITION BY task) - 1) END
         AS percentile
FROM _means WHERE score IS NOT NULL
"""

POST_PERCENTILES_SQL = "WITH " + ROUTED_CTE + """
SELECT task, user_id, tweet_id, score,
       CASE WHEN count(*) OVER (PARTITION BY task) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY task ORDER BY score) - 1) / (count(*) OVER (PARTITION BY task) - 1) END
         AS percentile
FROM _post_rows WHERE score IS NOT NULL
"""

PENDING_AUTHORS_SQL = "WITH " + ROUTED_CTE + "," + DECODED_POSTS_CTE + """,
_authors AS (SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL AND text IS NOT NULL AND text <> ''),
_tasks AS (SELECT unnest(['hate', 'irony', 'offensive']) AS task)
SELECT t.task, a.author_id FROM _authors a JOIN _tasks t ON true
WHERE NOT EXISTS (
  SELECT 1 FROM _loaded l WHERE l.table_name LIKE 'users_%' AND l.task = t.task AND l.user_id = a.author_id)
"""

LOWEST_SCORING_POSTS_SQL = "WITH " + ROUTED_CTE + "," + DECODED_POSTS_CTE + """,
_r AS (
  SELECT task, user_id, row_number() OVER (PARTITION BY task, user_id ORDER BY score, tweet_id)::INTEGER AS rank,
         tweet_id, score
  FROM _post_rows WHERE score IS NOT NULL AND user_id IS NOT NULL
)
SELECT r.task, r.user_id, r.rank, r.tweet_id, r.score, p.text
FROM _r r LEFT JOIN posts p ON p.post_id = r.tweet_id WHERE r.rank <= 3
"""

SCORE_DISTRIBUTION_SQL = "WITH " + ROUTED_CTE + "," + DECODED_POSTS_CTE + """,
_pct AS (
  SELECT task, user_id, tweet_id, score,
         CASE WHEN count(*) OVER (PARTITION BY task) = 1 THEN 0.0
              ELSE (rank() OVER (PARTITION BY task ORDER BY score) - 1) / (count(*) OVER (PARTITION BY task) - 1) END
           AS percentile
  FROM _post_rows WHERE score IS NOT NULL
),
_newest AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.task, c.user_id ORDER BY p.created_at DESC NULLS LAST,
         length(ltrim(c.tweet_id, '0')) DESC, ltrim(c.tweet_id, '0') DESC, c.tweet_id DESC) AS rn
  FROM _pct c JOIN posts p ON p.post_id = c.tweet_id
)
SELECT task, user_id, least(floor(percentile * 10) + 1, 10)::INTEGER AS bucket, count(*) AS n_posts
FROM _newest WHERE rn <= 100 GROUP BY 1, 2, 3
"""

RANKED_AUTHORS_CTE = ROUTED_CTE + "," + PROFILES_CTE + """,
_j AS (
  SELECT c.user_id, pr.name, pr.username, pr.followers_count, pr.following_count, c.non_irony, c.not_hate,
         c.not_offensive
  FROM _combined c JOIN profiles pr ON try_cast(c.user_id AS BIGINT) = try_cast(pr.id AS BIGINT)
),
_jst AS (
  SELECT avg(non_irony) AS m1, stddev_pop(non_irony) AS s1, avg(not_hate) AS m2, stddev_pop(not_hate) AS s2,
         avg(not_offensive) AS m3, stddev_pop(not_offensive) AS s3 FROM _j
),
_z AS (
  SELECT _j.*,
         CASE WHEN non_irony IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (non_irony - m1) / s1 END AS scaled_non_irony,
         CASE WHEN not_hate IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (not_hate - m2) / s2 END AS scaled_not_hate,
         CASE WHEN not_offensive IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (not_offensive - m3) / s3 END
           AS scaled_not_offensive
  FROM _j, _jst
),
ranked AS (
  SELECT *, coalesce(scaled_non_irony, 0) + coalesce(scaled_not_hate, 0) + coalesce(scaled_not_offensive, 0)
           AS scores_summed
  FROM _z
)
"""

RANK_AUTHORS_SQL = "WITH " + RANKED_AUTHORS_CTE + """
SELECT *, row_number() OVER (ORDER BY scores_summed DESC, length(ltrim(user_id, '0')), ltrim(user_id, '0'),
                             user_id)::INTEGER AS position
FROM ranked
"""

PARTY_SCORE_SUMMARY_SQL = "WITH " + RANKED_AUTHORS_CTE + """,
_party AS (SELECT lower(handle) AS h, min(party) AS party FROM author_meta GROUP BY 1)
SELECT p.party, count(*) AS n_authors, avg(r.scores_summed) AS mean_scores_summed,
       min(r.scores_summed) AS min_scores_summed, max(r.scores_summed) AS max_scores_summed
FROM ranked r LEFT JOIN _party p ON p.h = lower(r.username) GROUP BY p.party
"""
