"""Scoring jobs: model probabilities per post and the author reports built on them.

Scores come from the linear stand-in model of ``term_weights``; any model that turns a
text column into logits could take its place (see ``operators.linear_model``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgauge.functions.text import mask_mentions_links as mask_expr
from postgauge.operators.linear_model import class_probabilities, class_probability, one_label_each, task_columns
from postgauge.operators.reports import author_report
from postgauge.operators.standardize import attach_totals, standardize
from postgauge.plans.posts import DECODED_POSTS_CTE, PROFILES_CTE, current_profiles, timeline_posts
from postgauge.schemas import BINARY_TASKS, TASK_SCORE_COLUMN
from postgauge.session import checkpoint_root, cut_lineage, run_folder
from postgauge.sources.labels import parse_class_labels
from postgauge.sources.score_files import author_score_rows, load_score_rows
from postgauge.sources.sinks import append_table, author_bucket, export_csv, read_csv, replace_table, write_bucketed
from postgauge.tables import read_table

SENTIMENT_CLASSES = ["negative", "neutral", "positive"]


def binary_scores(posts: DataFrame, weights: DataFrame, tasks: list[str] = BINARY_TASKS) -> DataFrame:
    """One row per task and post: ``score`` = probability of class 0, the benign class."""
    probs = class_probabilities(posts.select("post_id", "author_id", "text"), weights, tasks)
    return probs.select("task", "post_id", "author_id", class_probability("class_ids", "probabilities", 0).alias("score"))


def labelled_probabilities(posts: DataFrame, weights: DataFrame, labels: DataFrame, tasks: list[str]) -> DataFrame:
    """Class probabilities with the class names of each task attached as ``labels``."""
    probs = class_probabilities(posts, weights, tasks)
    names = one_label_each(labels.where(F.col("task").isin(tasks))).groupBy("task").agg(
        F.map_from_entries(F.collect_list(F.struct("class_id", "label"))).alias("_names")
    )
    return probs.join(F.broadcast(names), "task", "left").withColumn(
        "labels", F.transform("class_ids", lambda c: F.try_element_at(F.col("_names"), c))
    ).drop("_names")


def _prob_of_label(label: str):
    pos = F.array_position(F.col("labels"), F.lit(label))
    return F.when(pos > 0, F.try_element_at(F.col("probabilities"), pos.cast("int")))


def sentiment_scores(posts: DataFrame, weights: DataFrame, labels: DataFrame) -> DataFrame:
    """``negative``, ``neutral`` and ``positive`` probabilities per post."""
    probs = labelled_probabilities(posts.select("post_id", "author_id", "text"), weights, labels, ["sentiment"])
    return probs.select("post_id", "author_id", *[_prob_of_label(c).alias(c) for c in SENTIMENT_CLASSES])


def named_class_scores(posts: DataFrame, weights: DataFrame, labels: DataFrame, tasks: list[str]) -> DataFrame:
    """One row per task, post with text and class: ``class_id``, ``label``, ``probability``."""
    probs = labelled_probabilities(posts.where(F.col("text").isNotNull()).select("post_id", "text"), weights, labels, tasks)
    return probs.select(
        "task",
        "post_id",
        F.inline(
            F.arrays_zip(
                F.col("class_ids").alias("class_id"), F.col("labels").alias("label"), F.col("probabilities").alias("probability")
            )
        ),
    ).select("task", "post_id", F.col("class_id").cast("int"), "label", "probability")


def score_sheet(posts: DataFrame, weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Every model score of every post in one wide row. All six models are scored in one
    pass: the tokens meet a single term table holding every model's weights, and one
    aggregation per post gives all logits. Posts need a ``post_id``, by which texts are joined back."""
    tasks = BINARY_TASKS + ["sentiment", "real"]
    wide = task_columns(posts.select("post_id", "author_id", "created_at", "text"), weights, tasks, labels)
    wide = wide.join(posts.select("post_id", "text"), "post_id")

    def by_label(task: str, label: str):
        pos = F.array_position(F.col(f"labels_{task}"), F.lit(label))
        return F.when(pos > 0, F.try_element_at(F.col(f"probs_{task}"), pos.cast("int")))

    def by_class(task: str, class_id: int):
        pos = F.array_position(F.col(f"ids_{task}"), F.lit(class_id))
        return F.when(pos > 0, F.try_element_at(F.col(f"probs_{task}"), pos.cast("int")))

    return wide.select(
        "post_id",
        "author_id",
        "created_at",
        "text",
        *[by_class(t, 0).alias(TASK_SCORE_COLUMN[t]) for t in BINARY_TASKS],
        *[by_label("sentiment", c).alias(c) for c in SENTIMENT_CLASSES],
        by_label("real", "real").alias("real"),
    )


def model_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decoded posts, the term-weight model and the class labels of a data folder."""
    posts = timeline_posts(spark, data_dir, "author_id", "created_at", "text")
    weights = read_table(spark, data_dir, "term_weights")
    labels = parse_class_labels(read_table(spark, data_dir, "class_labels"))
    return posts, weights, labels


# --- the scoring job: validation, post scores, author means and evidence -----------------

REQUIRED_COLUMNS = ["post_id", "author_id", "text"]


def resolve_tasks(tasks) -> list[str]:
    """Task names compared ignoring case, or 'all'; anything else is an error."""
    names = [tasks] if isinstance(tasks, str) else list(tasks)
    wanted = []
    for name in names:
        key = str(name).strip().lower()
        if key == "all":
            wanted.extend(BINARY_TASKS)
        elif key in BINARY_TASKS:
            wanted.append(key)
        else:
            raise ValueError(f"unknown task {name!r}; use one of {BINARY_TASKS} or 'all'")
    if not wanted:
        raise ValueError("no task requested")
    return [t for t in BINARY_TASKS if t in wanted]


def validate_posts(posts: DataFrame) -> None:
    missing = [c for c in REQUIRED_COLUMNS if c not in posts.columns]
    if missing:
        raise ValueError(f"posts lack required columns {missing}")


def scorable(posts: DataFrame) -> DataFrame:
    """Posts whose text is neither NULL nor empty."""
    return posts.where(F.col("text").isNotNull() & (F.col("text") != ""))


def author_scores(post_scores: DataFrame, posts: DataFrame, stat: str = "mean") -> DataFrame:
    """Each author's rounded mean per task and the three lowest posts with their text.

    The text of the (at most three per author) evidence posts is looked up in ``posts``, which
    has one row per post, after the evidence is chosen.
    """
    report = author_report(post_scores.withColumn("text", F.lit(None).cast("string")),
                           ["task", "author_id"], "score", "post_id", "text", 3, 4, stat)
    flat = report.select("task", "author_id", F.posexplode("evidence").alias("_pos", "_e"))
    texts = flat.join(posts.select(F.col("post_id").alias("_pid"), F.col("text").alias("_text")),
                      F.col("_e.post_id") == F.col("_pid"), "left")
    evidence = texts.groupBy("task", "author_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", "_e.score", "_e.post_id", "_text"))),
            lambda e: F.struct(e["score"].alias("score"), e["post_id"].alias("post_id"), e["_text"].alias("text")),
        ).alias("evidence")
    )
    return report.drop("evidence").join(evidence, ["task", "author_id"], "left").select(
        "task", "author_id", "score", "n_posts", "evidence"
    )


def scored_once(posts: DataFrame, weights: DataFrame, tasks: list[str]) -> DataFrame:
    """Scores of every scorable post, computed once and checkpointed into
    the shared checkpoint folder: the mean and the evidence both read them, so the model
    runs once per post however many roll-ups follow."""
    base = scorable(posts).select("post_id", "author_id", "text")
    return cut_lineage(binary_scores(base, weights, tasks))


def score_report(posts: DataFrame, weights: DataFrame, tasks="all", stat: str = "mean") -> DataFrame:
    """Validate the request, then score every scorable post and report per author (the
    mean post score, or the median with ``stat="median"``)."""
    if stat not in ("mean", "median"):
        raise ValueError(f"unknown statistic {stat!r}; use 'mean' or 'median'")
    wanted = resolve_tasks(tasks)
    validate_posts(posts)
    checkpoint_root(posts.sparkSession)
    return author_scores(scored_once(posts, weights, wanted), posts, stat)


# Author buckets of the stored score files; part of their layout, so fixed rather than
# derived from the session (a changed count would leave two layouts side by side).
REPORT_BUCKETS = 16


def score_report_job(
    posts: DataFrame, weights: DataFrame, out_dir: str, tasks="all", n_buckets: int = REPORT_BUCKETS
) -> DataFrame:
    """The scoring job with its outputs: post scores per task, then author scores per task
    with the evidence as a JSON text column, both as headered CSV laid out by task and
    author bucket. Rewriting replaces only the buckets written; the model runs once per
    post. Returns the stored author scores."""
    spark = posts.sparkSession
    wanted = resolve_tasks(tasks)
    validate_posts(posts)
    checkpoint_root(spark)
    scores = scored_once(posts, weights, wanted)
    write_bucketed(scores.withColumn("bucket", author_bucket("author_id", n_buckets)),
                   f"{out_dir}/post_scores", ["task", "bucket"], fmt="csv")
    report = author_scores(scores, posts)
    evidence_type = report.schema["evidence"].dataType
    as_text = report.withColumn("evidence", F.to_json("evidence")).withColumn(
        "bucket", author_bucket("author_id", n_buckets)
    )
    write_bucketed(as_text, f"{out_dir}/author_scores", ["task", "bucket"], fmt="csv")
    stored = read_csv(spark, f"{out_dir}/author_scores", AUTHOR_SCORE_FILE_SCHEMA)
    return stored.where(F.col("task").isin(wanted)).select(
        "task", "author_id", "score", "n_posts", F.from_json("evidence", evidence_type).alias("evidence")
    )


# Columns of the stored author-score files; task and bucket come from the folder names.
AUTHOR_SCORE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("author_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("evidence", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def report_with_profiles(report: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flat report rows (author_id, name, score, rank, post_id) for authors with a profile.

    The author ID and profile ID are compared as 64-bit integers; IDs that are not numbers
    never join.
    """
    p = profiles.select(F.col("id").try_cast("bigint").alias("_key"), "name")
    flat = report.select("author_id", "score", F.posexplode("evidence").alias("_pos", "_e")).select(
        "author_id",
        "score",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.post_id").alias("post_id"),
    )
    joined = flat.join(p, F.col("author_id").try_cast("bigint") == F.col("_key"))
    return joined.select("author_id", "name", "score", "rank", "post_id")


# --- named jobs --------------------------------------------------------------------------


def score_posts_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign-class probability of every decoded post for hate, irony and offensiveness."""
    posts, weights, _ = model_inputs(spark, data_dir)
    return binary_scores(posts, weights, BINARY_TASKS)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment probabilities, also replacing the stored sentiment table (the three
    probabilities cast to double, the other columns kept as they are)."""
    posts, weights, labels = model_inputs(spark, data_dir)
    table = run_folder(spark, "sentiment")
    replace_table(sentiment_scores(posts, weights, labels), table, {c: "double" for c in SENTIMENT_CLASSES})
    return spark.read.parquet(table)


def score_emotion_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post with text: probability of every emotion and truth class, with names."""
    posts, weights, labels = model_inputs(spark, data_dir)
    return named_class_scores(posts, weights, labels, ["emotion", "real"])


def ranked_labels(sentiment: DataFrame, labels: DataFrame) -> DataFrame:
    """Each post's sentiment classes by descending rounded probability, ties by class."""
    names = labels.where((F.col("task") == "sentiment") & F.col("label").isin(SENTIMENT_CLASSES))
    names = names.groupBy("label").agg(F.min("class_id").alias("class_id")).groupBy().agg(
        F.map_from_entries(F.collect_list(F.struct("label", "class_id"))).alias("_ids")
    )
    rows = sentiment.where(F.col("negative").isNotNull() & F.col("neutral").isNotNull() & F.col("positive").isNotNull())
    rows = attach_totals(rows, names)
    entries = F.array(
        *[
            F.struct(
                (-F.round(F.col(c), 4)).alias("neg_p"),
                F.try_element_at(F.col("_ids"), F.lit(c)).alias("class_id"),
                F.lit(c).alias("label"),
                F.round(F.col(c), 4).alias("probability"),
            )
            for c in SENTIMENT_CLASSES
        ]
    )
    ranked = rows.select("post_id", F.posexplode(F.array_sort(entries)).alias("_pos", "_e"))
    return ranked.select(
        "post_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.label").alias("label"),
        F.col("_e.probability").alias("probability"),
    )


def rank_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's sentiment classes ranked by rounded probability, with names."""
    posts, weights, labels = model_inputs(spark, data_dir)
    return ranked_labels(sentiment_scores(posts, weights, labels), labels)


def scored_posts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score sheet, exported as quoted headered CSV (no index column) and read back."""
    posts, weights, labels = model_inputs(spark, data_dir)
    sheet = score_sheet(posts, weights, labels)
    out = run_folder(spark, "scored_posts")
    export_csv(sheet, out)
    return read_csv(spark, out, sheet.schema)


def score_author_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job for all tasks: post scores and author reports written, author reports returned."""
    posts = timeline_posts(spark, data_dir, "author_id", "text")
    weights = read_table(spark, data_dir, "term_weights")
    return score_report_job(posts, weights, run_folder(spark, "score_report"), "all")


def author_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: mean benign hate score and the three lowest posts, with profile name.
    Authors without a profile never reach the report, so their posts are not scored: the
    posts are semi-joined to the profile IDs (as 64-bit integers) first."""
    posts = timeline_posts(spark, data_dir, "author_id", "text")
    weights = read_table(spark, data_dir, "term_weights")
    profiles = current_profiles(spark, data_dir)
    keys = profiles.select(F.col("id").try_cast("bigint").alias("_key")).where(F.col("_key").isNotNull())
    with_profile = posts.join(keys, F.col("author_id").try_cast("bigint") == F.col("_key"), "left_semi")
    scores = scored_once(with_profile, weights, ["hate"]).withColumn("text", F.lit(None).cast("string"))
    return report_with_profiles(author_report(scores, ["task", "author_id"]), profiles)


def append_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's post scores to a stored post-score table and read it back."""
    posts, weights, _ = model_inputs(spark, data_dir)
    table = run_folder(spark, "post_scores")
    append_table(binary_scores(posts, weights, BINARY_TASKS), table)
    return spark.read.parquet(table)


def scoring_authors(posts: DataFrame) -> DataFrame:
    """Distinct authors with at least one scorable post, and how many such posts."""
    return scorable(posts).where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def authors_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least one scorable post, with how many."""
    return scoring_authors(timeline_posts(spark, data_dir, "author_id", "text"))


def pending(posts: DataFrame, author_scores_loaded: DataFrame, tasks: list[str] = BINARY_TASKS) -> DataFrame:
    """Per task, authors with scorable posts and no committed author score for it."""
    authors = scorable(posts).where(F.col("author_id").isNotNull()).select("author_id").distinct()
    per_task = authors.withColumn("task", F.explode(F.array(*[F.lit(t) for t in tasks])))
    done = author_scores_loaded.select("task", F.col("user_id").alias("author_id")).where(F.col("author_id").isNotNull())
    return per_task.join(done, ["task", "author_id"], "left_anti").select("task", "author_id")


def pending_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, authors with scorable posts and no committed author score."""
    loaded = author_score_rows(load_score_rows(read_table(spark, data_dir, "score_files")))
    return pending(timeline_posts(spark, data_dir, "author_id", "text"), loaded)


def mask_mentions_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with mentions masked as '@user' and links as 'http'."""
    return timeline_posts(spark, data_dir, "text").select("post_id", mask_expr(F.col("text")).alias("masked_text"))


def segments(sentiment: DataFrame) -> DataFrame:
    """Each author's mean class probabilities and the name of the largest; ties are
    'neutral'."""
    rows = sentiment.where(F.col("author_id").isNotNull())
    rows = rows.where(F.col("negative").isNotNull() & F.col("neutral").isNotNull() & F.col("positive").isNotNull())
    means = rows.groupBy("author_id").agg(*[F.avg(c).alias(c) for c in SENTIMENT_CLASSES])
    top = F.greatest(*[F.col(c) for c in SENTIMENT_CLASSES])
    n_top = sum((F.col(c) == top).cast("int") for c in SENTIMENT_CLASSES)
    seg = (
        F.when(n_top > 1, F.lit("neutral"))
        .when(F.col("negative") == top, F.lit("negative"))
        .when(F.col("positive") == top, F.lit("positive"))
        .otherwise(F.lit("neutral"))
    )
    return means.withColumn("segment", seg)


def sentiment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's mean sentiment probabilities and the segment they fall in."""
    posts, weights, labels = model_inputs(spark, data_dir)
    return segments(sentiment_scores(posts, weights, labels))


COMPOSITE_SCORES = ["not_hate", "non_irony", "not_offensive", "positive", "real"]


def post_composites(sheet: DataFrame, cols: list[str] = COMPOSITE_SCORES, signs: dict[str, float] | None = None):
    """Standardize each post score over all posts, sum the signed z-values per post (NULL
    if all are NULL) and average the post composites per author."""
    signs = signs or {}
    z = standardize(sheet, cols, prefix="_z_")
    terms = [F.col(f"_z_{c}") * F.lit(float(signs.get(c, 1.0))) for c in cols]
    any_value = F.greatest(*[F.col(f"_z_{c}").isNotNull() for c in cols])
    total = sum(F.coalesce(t, F.lit(0.0)) for t in terms)
    per_post = z.withColumn("_composite", F.when(any_value, total))
    return (
        per_post.where(F.col("author_id").isNotNull() & F.col("_composite").isNotNull())
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("_composite").alias("composite"))
    )


def post_composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other composite; the score sheet is checkpointed because the standardization
    reads it twice (statistics, then values)."""
    posts, weights, labels = model_inputs(spark, data_dir)
    checkpoint_root(spark)
    return post_composites(cut_lineage(score_sheet(posts, weights, labels)))


# --- agreement with human raters -----------------------------------------------------------

RATED_COLUMN = {"not_hate": "not_hate", "positive": "positive", "real": "real"}


def rater_values(ratings: DataFrame) -> DataFrame:
    """One value per post, task and rater: identical rows once, NULLs ignored, the mean of
    the rest."""
    return (
        ratings.distinct()
        .where(F.col("rating").isNotNull())
        .groupBy("post_id", "task", "rater_id")
        .agg(F.avg("rating").alias("rating"))
    )


def model_gap(ratings: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per rated quantity: posts with both values and the mean |model - human|."""
    human = rater_values(ratings).groupBy("post_id", "task").agg(F.avg("rating").alias("human"))
    model = sheet.select(
        "post_id",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("task"), F.col(c).alias("model")) for t, c in RATED_COLUMN.items()])
        ).alias("_m"),
    ).select("post_id", "_m.task", "_m.model")
    both = human.join(model, ["post_id", "task"]).where(F.col("model").isNotNull())
    return both.groupBy("task").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg(F.abs(F.col("model") - F.col("human"))).alias("mean_abs_gap")
    )


def human_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated quantity: mean absolute difference between model scores and human ratings.
    Only rated posts are scored: the posts are semi-joined to the rated IDs first."""
    posts, weights, labels = model_inputs(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    rated = posts.join(ratings.select("post_id").distinct(), "post_id", "left_semi")
    return model_gap(ratings, score_sheet(rated, weights, labels))


def rater_gap(ratings: DataFrame) -> DataFrame:
    """Per rated quantity: rater pairs (two raters of the same post and task) and the mean
    absolute difference of their values.

    Pairs are never formed. Raters sharing a value are counted together, and for values
    v_1 < ... < v_d of one post with counts c_k, the sum over pairs of |difference| is
    sum_k v_k * c_k * (raters below - raters above). The window runs over the distinct
    values of one post, not over its raters.
    """
    values = rater_values(ratings).groupBy("post_id", "task", "rating").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("post_id", "task")
    below = Window.partitionBy("post_id", "task").orderBy("rating").rowsBetween(Window.unboundedPreceding, -1)
    with_counts = values.select(
        "post_id",
        "task",
        "rating",
        "c",
        F.sum("c").over(w).alias("m"),
        F.coalesce(F.sum("c").over(below), F.lit(0)).alias("n_below"),
    )
    n_above = F.col("m") - F.col("n_below") - F.col("c")
    contrib = with_counts.select(
        "post_id", "task", "m", (F.col("rating") * F.col("c") * (F.col("n_below") - n_above)).alias("s")
    )
    per_post = contrib.groupBy("post_id", "task").agg(F.first("m").alias("m"), F.sum("s").alias("s"))
    per_task = per_post.groupBy("task").agg(
        F.sum(F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("n_pairs"), F.sum("s").alias("s")
    )
    return per_task.where(F.col("n_pairs") > 0).select("task", "n_pairs", (F.col("s") / F.col("n_pairs")).alias("mean_abs_gap"))


def inter_rater_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated quantity: mean absolute difference between pairs of human raters."""
    return rater_gap(read_table(spark, data_dir, "ratings"))


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

RATER_VALUES_CTE = """
_rv AS (
  SELECT post_id, task, rater_id, avg(rating) AS rating
  FROM (SELECT DISTINCT * FROM ratings) WHERE rating IS NOT NULL
  GROUP BY post_id, task, rater_id
)
"""

INTER_RATER_GAP_SQL = "WITH " + RATER_VALUES_CTE + """
SELECT a.task, count(*) AS n_pairs, avg(abs(a.rating - b.rating)) AS mean_abs_gap
FROM _rv a JOIN _rv b ON a.post_id = b.post_id AND a.task = b.task AND a.rater_id < b.rater_id
GROUP BY a.task
"""


MODEL_CTE = DECODED_POSTS_CTE + """,
_labels AS (
  SELECT task, split_part(line, chr(9), 1)::INTEGER AS class_id, split_part(line, chr(9), 2) AS label
  FROM class_labels
  WHERE len(string_split(line, chr(9))) >= 2 AND regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+')
),
_w AS (
  SELECT task, class_id, term, any_value(weight) AS weight FROM term_weights WHERE class_id IS NOT NULL
  GROUP BY task, class_id, term
),
_classes AS (
  SELECT task, class_id, coalesce(sum(weight) FILTER (WHERE term IS NULL), 0.0) AS bias FROM _w GROUP BY task, class_id
),
_tok AS (SELECT post_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM posts WHERE text IS NOT NULL),
_sum AS (
  SELECT t.post_id, w.task, w.class_id, sum(w.weight) AS s FROM _tok t JOIN _w w ON w.term = t.term
  GROUP BY t.post_id, w.task, w.class_id
),
_logit AS (
  SELECT p.post_id, c.task, c.class_id, c.bias + coalesce(s.s, 0.0) AS logit
  FROM posts p JOIN _classes c ON true
  LEFT JOIN _sum s ON s.post_id = p.post_id AND s.task = c.task AND s.class_id = c.class_id
  WHERE p.text IS NOT NULL
),
_mx AS (SELECT *, max(logit) OVER (PARTITION BY post_id, task) AS _m FROM _logit),
probs AS (
  SELECT post_id, task, class_id, exp(logit - _m) / sum(exp(logit - _m)) OVER (PARTITION BY post_id, task) AS p
  FROM _mx
),
_binary AS (
  SELECT t.task, p.post_id, p.author_id, p.text, pr.p AS score
  FROM posts p JOIN (SELECT unnest(['hate', 'irony', 'offensive']) AS task) t ON true
  LEFT JOIN probs pr ON pr.post_id = p.post_id AND pr.task = t.task AND pr.class_id = 0
),
_sentiment AS (
  SELECT p.post_id, p.author_id,
         max(CASE WHEN l.label = 'negative' THEN pr.p END) AS negative,
         max(CASE WHEN l.label = 'neutral' THEN pr.p END) AS neutral,
         max(CASE WHEN l.label = 'positive' THEN pr.p END) AS positive
  FROM posts p
  LEFT JOIN probs pr ON pr.post_id = p.post_id AND pr.task = 'sentiment'
  LEFT JOIN _labels l ON l.task = 'sentiment' AND l.class_id = pr.class_id
  GROUP BY p.post_id, p.author_id
),
_real AS (
  SELECT pr.post_id, max(pr.p) AS real FROM probs pr JOIN _labels l ON l.task = pr.task AND l.class_id = pr.class_id
  WHERE pr.task = 'real' AND l.label = 'real' GROUP BY pr.post_id
),
_sheet AS (
  SELECT p.post_id, p.author_id, p.created_at, p.text,
         h.score AS not_hate, i.score AS non_irony, o.score AS not_offensive,
         s.negative, s.neutral, s.positive, r.real
  FROM posts p
  LEFT JOIN _binary h ON h.post_id = p.post_id AND h.task = 'hate'
  LEFT JOIN _binary i ON i.post_id = p.post_id AND i.task = 'irony'
  LEFT JOIN _binary o ON o.post_id = p.post_id AND o.task = 'offensive'
  LEFT JOIN _sentiment s ON s.post_id = p.post_id
  LEFT JOIN _real r ON r.post_id = p.post_id
),
_report AS (
  SELECT task, author_id, round(avg(score), 4) AS score, count(*) AS n_posts,
         list(struct_pack(score := score, post_id := post_id, text := text) ORDER BY score, post_id)[1:3] AS evidence
  FROM _binary WHERE text IS NOT NULL AND text <> '' AND score IS NOT NULL
  GROUP BY task, author_id
)
"""

SCORE_POSTS_BINARY_SQL = "WITH " + MODEL_CTE + "SELECT task, post_id, author_id, score FROM _binary"

SCORE_SENTIMENT_SQL = "WITH " + MODEL_CTE + "SELECT * FROM _sentiment"

SCORE_EMOTION_CLASSES_SQL = "WITH " + MODEL_CTE + """
SELECT pr.task, pr.post_id, pr.class_id, l.label, pr.p AS probability
FROM probs pr LEFT JOIN _labels l ON l.task = pr.task AND l.class_id = pr.class_id
WHERE pr.task IN ('emotion', 'real')
"""

RANK_CLASS_LABELS_SQL = "WITH " + MODEL_CTE + """,
_u AS (
  SELECT s.post_id, l.class_id, l.label, round(CASE l.label WHEN 'negative' THEN s.negative
                                                        WHEN 'neutral' THEN s.neutral ELSE s.positive END, 4) AS probability
  FROM _sentiment s JOIN _labels l ON l.task = 'sentiment' AND l.label IN ('negative', 'neutral', 'positive')
  WHERE s.negative IS NOT NULL AND s.neutral IS NOT NULL AND s.positive IS NOT NULL
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY probability DESC, class_id)::INTEGER AS rank,
       label, probability
FROM _u
"""

SCORED_POSTS_EXPORT_SQL = "WITH " + MODEL_CTE + "SELECT * FROM _sheet"

SCORE_AUTHOR_REPORT_SQL = "WITH " + MODEL_CTE + "SELECT * FROM _report"

AUTHORS_TO_SCORE_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT author_id, count(*) AS n_posts FROM posts
WHERE author_id IS NOT NULL AND text IS NOT NULL AND text <> '' GROUP BY author_id
"""

MASK_MENTIONS_LINKS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT post_id, array_to_string(list_transform(string_split(text, ' '), lambda x:
         CASE WHEN starts_with(x, '@') AND length(x) > 1 THEN '@user'
              WHEN starts_with(x, 'http') THEN 'http' ELSE x END), ' ') AS masked_text
FROM posts
"""

SENTIMENT_SEGMENTS_SQL = "WITH " + MODEL_CTE + """,
_m AS (
  SELECT author_id, avg(negative) AS negative, avg(neutral) AS neutral, avg(positive) AS positive
  FROM _sentiment WHERE negative IS NOT NULL AND neutral IS NOT NULL AND positive IS NOT NULL GROUP BY author_id
)
SELECT *, CASE
  WHEN (negative = greatest(negative, neutral, positive))::INT + (neutral = greatest(negative, neutral, positive))::INT
       + (positive = greatest(negative, neutral, positive))::INT > 1 THEN 'neutral'
  WHEN negative = greatest(negative, neutral, positive) THEN 'negative'
  WHEN positive = greatest(negative, neutral, positive) THEN 'positive'
  ELSE 'neutral' END AS segment
FROM _m
"""

POST_COMPOSITE_SCORES_SQL = "WITH " + MODEL_CTE + """,
_st AS (
  SELECT avg(not_hate) m1, stddev_pop(not_hate) s1, avg(non_irony) m2, stddev_pop(non_irony) s2,
         avg(not_offensive) m3, stddev_pop(not_offensive) s3, avg(positive) m4, stddev_pop(positive) s4,
         avg(real) m5, stddev_pop(real) s5
  FROM _sheet
),
_z AS (
  SELECT author_id,
         CASE WHEN s1 = 0 THEN 0.0 ELSE (not_hate - m1) / s1 END AS z1,
         CASE WHEN s2 = 0 THEN 0.0 ELSE (non_irony - m2) / s2 END AS z2,
         CASE WHEN s3 = 0 THEN 0.0 ELSE (not_offensive - m3) / s3 END AS z3,
         CASE WHEN s4 = 0 THEN 0.0 ELSE (positive - m4) / s4 END AS z4,
         CASE WHEN s5 = 0 THEN 0.0 ELSE (real - m5) / s5 END AS z5,
         not_hate, non_irony, not_offensive, positive, real
  FROM _sheet, _st
),
_c AS (
  SELECT author_id, CASE WHEN coalesce(not_hate, non_irony, not_offensive, positive, real) IS NULL THEN NULL
    ELSE coalesce(CASE WHEN not_hate IS NOT NULL THEN z1 END, 0) + coalesce(CASE WHEN non_irony IS NOT NULL THEN z2 END, 0)
       + coalesce(CASE WHEN not_offensive IS NOT NULL THEN z3 END, 0) + coalesce(CASE WHEN positive IS NOT NULL THEN z4 END, 0)
       + coalesce(CASE WHEN real IS NOT NULL THEN z5 END, 0) END AS composite
  FROM _z
)
SELECT author_id, count(*) AS n_posts, avg(composite) AS composite
FROM _c WHERE author_id IS NOT NULL AND composite IS NOT NULL GROUP BY author_id
"""

HUMAN_MODEL_GAP_SQL = "WITH " + MODEL_CTE + "," + RATER_VALUES_CTE + """,
_h AS (SELECT post_id, task, avg(rating) AS human FROM _rv GROUP BY post_id, task),
_m AS (
  SELECT post_id, 'not_hate' AS task, not_hate AS model FROM _sheet
  UNION ALL SELECT post_id, 'positive', positive FROM _sheet
  UNION ALL SELECT post_id, 'real', real FROM _sheet
)
SELECT h.task, count(*) AS n_posts, avg(abs(m.model - h.human)) AS mean_abs_gap
FROM _h h JOIN _m m ON m.post_id = h.post_id AND m.task = h.task WHERE m.model IS NOT NULL GROUP BY h.task
"""

AUTHOR_PROFILE_REPORT_SQL = "WITH " + MODEL_CTE + "," + PROFILES_CTE + """,
_evid AS (
  SELECT author_id, score, unnest(evidence) AS e, unnest(generate_series(1, len(evidence))) AS rank
  FROM _report WHERE task = 'hate'
)
SELECT f.author_id, pr.name, f.score, f.rank::INTEGER AS rank, f.e.post_id AS post_id
FROM _evid f JOIN profiles pr ON try_cast(f.author_id AS BIGINT) = try_cast(pr.id AS BIGINT)
"""

RESUME_SCORING_SQL = "WITH " + MODEL_CTE + """
SELECT task, post_id, author_id, score FROM _binary WHERE text IS NOT NULL AND text <> ''
"""
