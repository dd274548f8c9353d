"""Jobs over the decoded API posts and profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgauge.functions.text import digit_sort_key
from postgauge.functions.times import parse_utc, utc_month, utc_year
from postgauge.operators.ranking import top_k_per_group
from postgauge.plans.exports import DEDUPLICATED_EXPORTS_CTE, clean_exports, post_ids
from postgauge.session import cut_lineage, run_folder
from postgauge.sources import dumps as D
from postgauge.sources.sinks import read_ndjson, write_ndjson
from postgauge.tables import read_table

log = logging.getLogger(__name__)


def timeline_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Decoded posts of the timeline dumps, one row per post: all columns, or ``post_id`` and those
    named, so that nothing else is shuffled."""
    return D.ingest_timeline(read_table(spark, data_dir, "timeline_dumps"), *columns)


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per author from the profile dumps."""
    return D.latest_profiles(D.ingest_profiles(read_table(spark, data_dir, "profile_dumps")))


def timeline_ingest_job(dumps: DataFrame, out_dir: str) -> DataFrame:
    """Decode timeline dumps: quarantine rejected dumps with their reason, write the
    decoded posts as NDJSON keeping NULL fields, and log pages whose post count differs
    from their stated count. Returns the written posts, read back."""
    spark = dumps.sparkSession
    classified = dumps.transform(D.classify_dumps).persist()
    classified.where(F.col("reject_reason").isNotNull()).select(
        "path", "fetched_at", F.col("reject_reason").alias("reason")
    ).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    pages = D.pages_of(classified, D.POST_PAGE)
    mismatches = D.page_count_mismatches(pages)
    mismatches.write.mode("overwrite").parquet(f"{out_dir}/page_count_mismatches")
    posts = D.latest_copy(D.flatten_posts(pages)).select(*D.POST_COLUMNS)
    write_ndjson(posts, f"{out_dir}/posts")
    classified.unpersist()
    n_bad = spark.read.parquet(f"{out_dir}/page_count_mismatches").count()
    if n_bad:
        log.warning("%d timeline pages hold a different number of posts than they state", n_bad)
    return read_ndjson(spark, f"{out_dir}/posts", posts.schema)


def profile_ingest_job(dumps: DataFrame, out_dir: str) -> DataFrame:
    """Decode profile dumps and write the profiles as NDJSON keeping NULL fields."""
    profiles = D.ingest_profiles(dumps)
    write_ndjson(profiles, f"{out_dir}/profiles")
    return read_ndjson(dumps.sparkSession, f"{out_dir}/profiles", profiles.schema)


def merge_profiles(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert fetched profiles into a stored profile table keyed by id: a newer fetch
    replaces an older one and an older fetch never replaces a newer one."""
    merged = incoming if stored is None else stored.unionByName(incoming, allowMissingColumns=True)
    return D.latest_profiles(merged)


def upsert_profile_table(spark: SparkSession, table_path: str, incoming: DataFrame, exists: bool) -> DataFrame:
    """Merge ``incoming`` into the Parquet profile table at ``table_path``.

    The merged result is checkpointed first, which cuts its lineage to the stored files,
    so the table can then be overwritten in place.
    """
    stored = spark.read.parquet(table_path) if exists else None
    merged = cut_lineage(merge_profiles(stored, incoming))
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


LATEST_PROFILE_COLUMNS = [
    "id", "username", "name", "created_at", "verified", "followers_count", "following_count",
    "tweet_count", "listed_count", "fetched_at",
]


# --- named jobs ------------------------------------------------------------------------


def ingest_timeline_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the timeline dumps into one row per distinct post; writes posts, quarantine and page-count report."""
    return timeline_ingest_job(read_table(spark, data_dir, "timeline_dumps"), run_folder(spark, "timeline_ingest"))


def ingest_profile_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the profile dumps into one row per fetched profile and write them as NDJSON."""
    return profile_ingest_job(read_table(spark, data_dir, "profile_dumps"), run_folder(spark, "profile_ingest"))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current-profile table after upserting every fetched profile."""
    incoming = D.ingest_profiles(read_table(spark, data_dir, "profile_dumps")).select(*D.PROFILE_COLUMNS)
    table = upsert_profile_table(spark, run_folder(spark, "profiles"), incoming, exists=False)
    return table.select(*LATEST_PROFILE_COLUMNS)


def hydrate(posts: DataFrame, ids: DataFrame) -> DataFrame:
    """Full decoded records for a list of IDs; unknown IDs drop out, repeats count once."""
    return posts.join(ids.select("post_id"), "post_id", "left_semi")


def hydrate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full decoded records of the post IDs in the cleaned export; unknown IDs drop out."""
    ids = post_ids(clean_exports(read_table(spark, data_dir, "post_exports")))
    return hydrate(timeline_posts(spark, data_dir, "author_id", "created_at", "text"), ids).select("post_id", "author_id", "created_at", "text")


def newest_posts(posts: DataFrame, n: int = 100) -> DataFrame:
    """Each author's newest n posts, like one timeline page per author."""
    ranked = top_k_per_group(
        posts.where(F.col("author_id").isNotNull()),
        ["author_id"],
        [F.col("created_at").desc_nulls_last(), digit_sort_key(F.col("post_id")).desc()],
        n,
    )
    return ranked.select("author_id", "rank", "post_id", "created_at")


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's newest 100 decoded posts, ranked."""
    return newest_posts(timeline_posts(spark, data_dir, "author_id", "created_at"), 100)


def first_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable preview: the first n posts by creation time (NULL last), then ID."""
    order = [F.col("created_at").asc_nulls_last(), F.col("post_id").asc()]
    head = posts.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "post_id", "author_id", "created_at", "text"
    )


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 decoded posts by creation time, then ID: a repeatable trial sample."""
    return first_posts(timeline_posts(spark, data_dir, "author_id", "created_at", "text"), 20)


def time_slice(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Posts created within the inclusive range [start, end] (UTC text)."""
    lo, hi = parse_utc(F.lit(start)), parse_utc(F.lit(end))
    return posts.where(F.col("created_at").between(lo, hi))


def time_slice_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts created in the first half of 2023 (UTC, inclusive)."""
    return time_slice(timeline_posts(spark, data_dir, "author_id", "created_at", "text"), "2023-01-01 00:00:00", "2023-06-30 23:59:59").select(
        "post_id", "author_id", "created_at", "text"
    )


def attach_authors(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each post with its author's current profile (NULL fields without one)."""
    p = profiles.select(F.col("id").alias("author_id"), "username", "name", "followers_count")
    return posts.join(p, "author_id", "left")


def posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded post with its author's current profile fields."""
    return attach_authors(timeline_posts(spark, data_dir, "author_id", "created_at"), current_profiles(spark, data_dir)).select(
        "post_id", "author_id", "created_at", "username", "name", "followers_count"
    )


EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def unify_posts(exports_clean: DataFrame, api_posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One post table from exports and API posts, one row per post ID, preferring the API
    copy. Export rows find their author through the profile username, ignoring case."""
    by_name = profiles.groupBy(F.lower("username").alias("_u")).agg(F.min("id").alias("_author_id"))
    export_rows = (
        exports_clean.where(F.col("post_id").isNotNull())
        .join(by_name, F.lower(F.col("username")) == F.col("_u"), "left")
        .select(
            "post_id",
            F.col("_author_id").alias("author_id"),
            "username",
            parse_utc(F.col("created_at"), EXPORT_TIME_FORMAT).alias("created_at"),
            "text",
            F.lit(1).alias("_pref"),
        )
    )
    api_rows = api_posts.join(
        profiles.select(F.col("id").alias("author_id"), "username"), "author_id", "left"
    ).select("post_id", "author_id", "username", "created_at", "text", F.lit(0).alias("_pref"))
    both = api_rows.unionByName(export_rows)
    best = both.groupBy("post_id").agg(
        F.min(F.struct("_pref", "username", "created_at", "text", "author_id")).alias("_r")
    )
    return best.select(
        "post_id",
        F.col("_r.author_id").alias("author_id"),
        F.col("_r.username").alias("username"),
        F.col("_r.created_at").alias("created_at"),
        F.col("_r.text").alias("text"),
        F.when(F.col("_r._pref") == 0, F.lit("api")).otherwise(F.lit("export")).alias("origin"),
    )


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and API posts as one table, one row per post ID, the API copy preferred."""
    return unify_posts(
        clean_exports(read_table(spark, data_dir, "post_exports")),
        timeline_posts(spark, data_dir, "author_id", "created_at", "text"),
        current_profiles(spark, data_dir),
    )


def unified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and API posts as one table, one row per post ID, the API copy preferred."""
    return unified(spark, data_dir)


def posting_rate_of(posts: DataFrame) -> DataFrame:
    """Average posts per author and UTC calendar year, over author-years with a post."""
    per_year = (
        posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("author_id", utc_year(F.col("created_at")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_year.agg(
        F.count(F.lit(1)).alias("n_author_years"),
        F.avg("n").alias("avg_posts_per_author_year"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_posts"),
    )


def posting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average posts per author and UTC calendar year over the unified posts."""
    return posting_rate_of(unified(spark, data_dir))


def _ranked_counts(counts: DataFrame, key: str, k: int, group: list[str] | None = None) -> DataFrame:
    group = group or []
    return top_k_per_group(counts, group, [F.col("n_posts").desc(), F.col(key).asc()], k)


def theme_counts(posts: DataFrame) -> DataFrame:
    """Posts per topic, each post counting each distinct topic once."""
    return (
        posts.select("post_id", F.explode(F.array_distinct("topics")).alias("topic"))
        .where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def top_themes_of(posts: DataFrame, k: int = 10) -> DataFrame:
    return _ranked_counts(theme_counts(posts), "topic", k).select("rank", "topic", "n_posts")


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten topics carried by most decoded posts."""
    return top_themes_of(timeline_posts(spark, data_dir, "topics"), 10)


def top_subjects_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """Most referenced accounts (mentions, case-folded) and named entities."""
    mentions = posts.select(
        F.lit("mention").alias("kind"), F.explode(F.array_distinct(F.transform("mentions", F.lower))).alias("subject")
    )
    entities = posts.select(F.lit("entity").alias("kind"), F.explode(F.array_distinct("annotations")).alias("subject"))
    counts = (
        mentions.unionByName(entities)
        .where(F.col("subject").isNotNull())
        .groupBy("kind", "subject")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    return _ranked_counts(counts, "subject", k, ["kind"]).select("kind", "rank", "subject", "n_posts")


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned accounts and the ten most referenced named entities."""
    return top_subjects_of(timeline_posts(spark, data_dir, "mentions", "annotations"), 10)


def theme_authors_approx(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: an estimate of distinct authors (HyperLogLog++) and exact post count."""
    per_post = posts.select("post_id", "author_id", F.explode(F.array_distinct("topics")).alias("topic")).where(
        F.col("topic").isNotNull()
    )
    return per_post.groupBy("topic").agg(
        F.approx_count_distinct("author_id", rsd).alias("n_authors"), F.count(F.lit(1)).alias("n_posts")
    )


def approx_theme_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: estimated distinct authors (HyperLogLog++) and exact post count."""
    return theme_authors_approx(timeline_posts(spark, data_dir, "author_id", "topics"))


POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)


def quarantine_of(timeline: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every timeline or profile dump that does not decode, with the reason."""
    t = D.rejected_dumps(timeline).withColumn("dump", F.lit("timeline"))
    p = D.rejected_dumps(profiles).withColumn("dump", F.lit("profile"))
    return t.unionByName(p).select("dump", "path", "fetched_at", "reason")


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline and profile dumps that do not decode, with the reason."""
    return quarantine_of(read_table(spark, data_dir, "timeline_dumps"), read_table(spark, data_dir, "profile_dumps"))


def page_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline pages whose number of posts differs from the count the page states."""
    return D.page_count_mismatches(D.post_pages(read_table(spark, data_dir, "timeline_dumps")))


def monthly_activity(posts: DataFrame) -> DataFrame:
    """Posts per author and UTC calendar month, split by where the copy came from."""
    rows = posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy("author_id", utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("origin") == "api", F.lit(1))).alias("n_api"),
        F.count(F.when(F.col("origin") == "export", F.lit(1))).alias("n_export"),
    )


def author_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author and UTC month over the unified posts, by source."""
    return monthly_activity(unified(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

# Decodes the dumps independently of Spark: the same literal-splitting rule, DuckDB's JSON
# functions for both decoding steps, then the newest copy of each post.
DECODED_POSTS_CTE = """
_lit AS (
  SELECT path, fetched_at, body,
         '[' || replace(body, '}""{', '}","{') || ']' AS _arr,
         1 + (length(body) - length(replace(body, '}""{', ''))) // 4 AS _n
  FROM timeline_dumps
),
_accepted AS (
  SELECT path, fetched_at, from_json(_arr, '["VARCHAR"]') AS _pages
  FROM _lit
  WHERE body IS NOT NULL AND starts_with(body, '"') AND json_valid(_arr)
    AND json_array_length(_arr::JSON) = _n
),
_ok AS (
  SELECT * FROM _accepted
  WHERE list_bool_and(list_transform(_pages, lambda s: json_valid(s) AND json_type(s) = 'OBJECT'))
),
_page AS (SELECT path, fetched_at, unnest(_pages) AS page FROM _ok),
_copy AS (SELECT path, fetched_at, unnest(json_extract(page, '$.data[*]')) AS p FROM _page),
_flat AS (
  SELECT json_extract_string(p, '$.id') AS post_id,
         json_extract_string(p, '$.author_id') AS author_id,
         json_extract_string(p, '$.conversation_id') AS conversation_id,
         json_extract_string(p, '$.in_reply_to_user_id') AS in_reply_to_user_id,
         try_cast(json_extract_string(p, '$.created_at') AS TIMESTAMPTZ) AS created_at,
         json_extract_string(p, '$.lang') AS lang,
         json_extract_string(p, '$.text') AS text,
         coalesce(json_extract_string(p, '$.entities.mentions[*].username'), []) AS mentions,
         coalesce(json_extract_string(p, '$.entities.hashtags[*].tag'), []) AS hashtags,
         coalesce(json_extract_string(p, '$.entities.urls[*].expanded_url'), []) AS urls,
         coalesce(json_extract_string(p, '$.context_annotations[*].entity.name'), []) AS topics,
         coalesce(json_extract_string(p, '$.entities.annotations[*].normalized_text'), []) AS annotations,
         fetched_at, path
  FROM _copy
),
_posts_full AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, path ASC) AS _rn
    FROM _flat WHERE post_id IS NOT NULL)
  WHERE _rn = 1
),
posts AS (
  SELECT post_id, author_id, conversation_id, in_reply_to_user_id, created_at, lang, text,
         mentions, hashtags, urls, topics, fetched_at, path
  FROM _posts_full
)
"""

PROFILES_CTE = """
_plit AS (
  SELECT path, fetched_at, body,
         '[' || replace(body, '}""{', '}","{') || ']' AS _arr,
         1 + (length(body) - length(replace(body, '}""{', ''))) // 4 AS _n
  FROM profile_dumps
),
_paccepted AS (
  SELECT path, fetched_at, from_json(_arr, '["VARCHAR"]') AS _pages
  FROM _plit
  WHERE body IS NOT NULL AND starts_with(body, '"') AND json_valid(_arr) AND json_array_length(_arr::JSON) = _n
),
_pok AS (
  SELECT * FROM _paccepted
  WHERE list_bool_and(list_transform(_pages, lambda s: json_valid(s) AND json_type(s) = 'OBJECT'))
),
_ppage AS (SELECT path, fetched_at, unnest(_pages) AS page FROM _pok),
_prec AS (SELECT path, fetched_at, unnest(json_extract(page, '$.data[*]')) AS r FROM _ppage),
profiles_all AS (
  SELECT json_extract_string(r, '$.id') AS id,
         json_extract_string(r, '$.username') AS username,
         json_extract_string(r, '$.name') AS name,
         try_cast(json_extract_string(r, '$.created_at') AS TIMESTAMPTZ) AS created_at,
         json_extract_string(r, '$.description') AS description,
         json_extract_string(r, '$.location') AS location,
         json_extract_string(r, '$.url') AS url,
         json_extract_string(r, '$.profile_image_url') AS profile_image_url,
         json_extract_string(r, '$.pinned_tweet_id') AS pinned_tweet_id,
         try_cast(json_extract(r, '$.verified') AS BOOLEAN) AS verified,
         json_extract_string(r, '$.verified_type') AS verified_type,
         try_cast(json_extract(r, '$.protected') AS BOOLEAN) AS protected,
         try_cast(json_extract(r, '$.public_metrics.followers_count') AS BIGINT) AS followers_count,
         try_cast(json_extract(r, '$.public_metrics.following_count') AS BIGINT) AS following_count,
         try_cast(json_extract(r, '$.public_metrics.tweet_count') AS BIGINT) AS tweet_count,
         try_cast(json_extract(r, '$.public_metrics.listed_count') AS BIGINT) AS listed_count,
         fetched_at, path
  FROM _prec
),
profiles AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, path DESC) AS _rn
    FROM profiles_all WHERE id IS NOT NULL)
  WHERE _rn = 1
)
"""

INGEST_TIMELINE_DUMPS_SQL = "WITH " + DECODED_POSTS_CTE + "SELECT * FROM posts"

INGEST_PROFILE_DUMPS_SQL = "WITH " + PROFILES_CTE + "SELECT * FROM profiles_all"

LATEST_PROFILES_SQL = "WITH " + PROFILES_CTE + """
SELECT id, username, name, created_at, verified, followers_count, following_count, tweet_count, listed_count,
       fetched_at
FROM profiles
"""

TIME_SLICE_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT post_id, author_id, created_at, text FROM posts
WHERE created_at BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00+00' AND TIMESTAMPTZ '2023-06-30 23:59:59+00'
"""

LATEST_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT * FROM (
  SELECT author_id, row_number() OVER (
      PARTITION BY author_id ORDER BY created_at DESC NULLS LAST,
      length(ltrim(post_id, '0')) DESC, ltrim(post_id, '0') DESC, post_id DESC)::INTEGER AS rank,
    post_id, created_at
  FROM posts WHERE author_id IS NOT NULL)
WHERE rank <= 100
"""

PREVIEW_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT row_number() OVER (ORDER BY created_at ASC NULLS LAST, post_id ASC)::INTEGER AS position,
       post_id, author_id, created_at, text
FROM posts ORDER BY created_at ASC NULLS LAST, post_id ASC LIMIT 20
"""

POSTS_WITH_AUTHORS_SQL = "WITH " + DECODED_POSTS_CTE + "," + PROFILES_CTE + """
SELECT p.post_id, p.author_id, p.created_at, pr.username, pr.name, pr.followers_count
FROM posts p LEFT JOIN profiles pr ON pr.id = p.author_id
"""

UNIFIED_POSTS_CTE = """,
_exp AS (
  SELECT c.post_id,
         (SELECT min(id) FROM profiles pr WHERE lower(pr.username) = lower(c.username)) AS author_id,
         c.username, try_strptime(c.created_at, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' AS created_at,
         c.text
  FROM _clean c WHERE c.post_id IS NOT NULL
),
_exp_best AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY username NULLS FIRST, created_at NULLS FIRST, text NULLS FIRST, author_id NULLS FIRST) AS _rn
    FROM _exp)
  WHERE _rn = 1
),
_api AS (
  SELECT p.post_id, p.author_id, pr.username, p.created_at, p.text
  FROM posts p LEFT JOIN profiles pr ON pr.id = p.author_id
),
unified AS (
  SELECT post_id, author_id, username, created_at, text, 'api' AS origin FROM _api
  UNION ALL
  SELECT post_id, author_id, username, created_at, text, 'export' AS origin FROM _exp_best
  WHERE post_id NOT IN (SELECT post_id FROM _api)
)
"""

TOP_THEMES_SQL = "WITH " + DECODED_POSTS_CTE + """,
_t AS (SELECT post_id, unnest(list_distinct(topics)) AS topic FROM posts),
_c AS (SELECT topic, count(*) AS n_posts FROM _t WHERE topic IS NOT NULL GROUP BY topic)
SELECT row_number() OVER (ORDER BY n_posts DESC, topic ASC)::INTEGER AS rank, topic, n_posts
FROM _c ORDER BY n_posts DESC, topic ASC LIMIT 10
"""

TOP_SUBJECTS_SQL = "WITH " + DECODED_POSTS_CTE + """,
_s AS (
  SELECT 'mention' AS kind, post_id, unnest(list_distinct(list_transform(mentions, lambda m: lower(m)))) AS subject
  FROM _posts_full
  UNION ALL
  SELECT 'entity', post_id, unnest(list_distinct(annotations)) FROM _posts_full
),
_c AS (SELECT kind, subject, count(*) AS n_posts FROM _s WHERE subject IS NOT NULL GROUP BY kind, subject)
SELECT * FROM (
  SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n_posts DESC, subject ASC)::INTEGER AS rank,
         subject, n_posts
  FROM _c)
WHERE rank <= 10
"""

HYDRATE_POSTS_SQL = "WITH " + DEDUPLICATED_EXPORTS_CTE + "," + DECODED_POSTS_CTE + """
SELECT post_id, author_id, created_at, text FROM posts
WHERE post_id IN (SELECT post_id FROM _clean WHERE post_id IS NOT NULL)
"""

UNIFIED_POSTS_SQL = (
    "WITH " + DEDUPLICATED_EXPORTS_CTE + "," + DECODED_POSTS_CTE + "," + PROFILES_CTE + UNIFIED_POSTS_CTE
    + "SELECT * FROM unified"
)

POSTING_RATE_SQL = (
    "WITH " + DEDUPLICATED_EXPORTS_CTE + "," + DECODED_POSTS_CTE + "," + PROFILES_CTE + UNIFIED_POSTS_CTE
    + """,
_ay AS (
  SELECT author_id, year(created_at AT TIME ZONE 'UTC') AS y, count(*) AS n
  FROM unified WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT count(*) AS n_author_years, avg(n) AS avg_posts_per_author_year, coalesce(sum(n), 0)::BIGINT AS n_posts
FROM _ay
"""
)

DUMP_QUARANTINE_SQL = """
WITH _d AS (
  SELECT 'timeline' AS dump, path, fetched_at, body FROM timeline_dumps
  UNION ALL SELECT 'profile', path, fetched_at, body FROM profile_dumps
),
_l AS (
  SELECT *, '[' || replace(body, '}""{', '}","{') || ']' AS _arr,
         1 + (length(body) - length(replace(body, '}""{', ''))) // 4 AS _n
  FROM _d
),
_r AS (
  SELECT dump, path, fetched_at, CASE
    WHEN body IS NULL OR body = '' THEN 'empty body'
    WHEN NOT starts_with(body, '"') OR NOT json_valid(_arr) OR json_array_length(_arr::JSON) <> _n
      THEN 'not a run of JSON string literals'
    WHEN NOT list_bool_and(list_transform(from_json(_arr, '["VARCHAR"]'),
                                          lambda s: json_valid(s) AND json_type(s) = 'OBJECT'))
      THEN 'a literal does not hold a JSON object'
    END AS reason
  FROM _l
)
SELECT * FROM _r WHERE reason IS NOT NULL
"""

PAGE_COUNT_MISMATCHES_SQL = "WITH " + DECODED_POSTS_CTE + """,
_pg AS (
  SELECT path, generate_subscripts(_pages, 1) - 1 AS page_no, unnest(_pages) AS page FROM _ok
),
_c AS (
  SELECT path, page_no::INTEGER AS page_no, coalesce(json_array_length(json_extract(page, '$.data')), 0)::INTEGER
           AS n_records,
         try_cast(json_extract(page, '$.meta.result_count') AS BIGINT) AS result_count
  FROM _pg
)
SELECT * FROM _c WHERE n_records <> result_count
"""

AUTHOR_MONTHLY_ACTIVITY_SQL = (
    "WITH " + DEDUPLICATED_EXPORTS_CTE + "," + DECODED_POSTS_CTE + "," + PROFILES_CTE + UNIFIED_POSTS_CTE
    + """
SELECT author_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_posts,
       count(*) FILTER (WHERE origin = 'api') AS n_api, count(*) FILTER (WHERE origin = 'export') AS n_export
FROM unified WHERE author_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""
)
