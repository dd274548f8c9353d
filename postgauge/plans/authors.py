"""Jobs over rosters, profiles, the metadata sheet and opt-out requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.operators.ranking import key_batches, percent_rank_exact
from postgauge.plans.scores import author_means, combine, leaderboard, loaded_scores
from postgauge.sources.score_files import post_score_rows
from postgauge.plans.exports import DEDUPLICATED_EXPORTS_CTE, clean_exports
from postgauge.plans.posts import (
    DECODED_POSTS_CTE,
    PROFILES_CTE,
    UNIFIED_POSTS_CTE,
    current_profiles,
    timeline_posts,
    unify_posts,
)
from postgauge.sources.sinks import replace_table
from postgauge.sources.rosters import audit_files, clean_roster_lines
from postgauge.session import run_folder
from postgauge.tables import read_table

log = logging.getLogger(__name__)


def roster_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean handles of every non-hidden roster file."""
    return clean_roster_lines(read_table(spark, data_dir, "roster_lines"))


def load_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster line as a clean handle: BOM and trailing CR removed, blank lines and
    hidden files skipped, letter case and repeats kept."""
    return roster_handles(spark, data_dir)


def audit_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster file: lines, byte-order mark, carriage-return lines, control characters, hidden name."""
    return audit_files(read_table(spark, data_dir, "roster_lines"))


def handle_batches(handles: DataFrame, size: int = 100) -> DataFrame:
    """Distinct handles (case-sensitive) by code point, in lookup batches of at most 100."""
    distinct = handles.select("handle").distinct()
    return key_batches(distinct, "handle", [F.col("handle").asc()], size)


def lookup_handle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster handles by code point, in comma-joined profile-lookup batches of at most 100."""
    return handle_batches(roster_handles(spark, data_dir))


def resolve_handles(handles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster handles to author IDs and profiles, matching ignoring letter case; each
    distinct lower-cased handle once per matching profile."""
    keys = handles.select(F.lower("handle").alias("handle_key")).distinct()
    p = profiles.select(F.lower("username").alias("handle_key"), F.col("id").alias("author_id"), "username", "name")
    return keys.join(p, "handle_key")


def unmatched_handles(handles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roster handles that match no profile, for the lookup report."""
    p = profiles.select(F.lower("username").alias("handle_key"))
    return handles.withColumn("handle_key", F.lower("handle")).join(p, "handle_key", "left_anti")


def resolve_roster_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster handles matched to current profiles ignoring case; handles without a profile drop out and are
    written to a report of their own."""
    handles = roster_handles(spark, data_dir)
    profiles = current_profiles(spark, data_dir)
    report = f"{run_folder(spark, 'roster_handles')}/without_profile"
    unmatched_handles(handles, profiles).select("handle").distinct().write.parquet(report)
    missing = spark.read.parquet(report).count()
    if missing:
        log.warning("%d roster handles match no profile; they are listed in %s", missing, report)
    return resolve_handles(handles, profiles)


def attach_metadata(profiles: DataFrame, meta: DataFrame) -> DataFrame:
    """Each profile with party, office, state and district of the metadata rows whose
    handle matches its username ignoring case; identical metadata rows count once."""
    m = meta.distinct().select("handle", "party", "office", "state", "district")
    m = m.withColumn("_h", F.lower("handle")).drop("handle")
    joined = profiles.join(m, F.lower(F.col("username")) == F.col("_h"), "left")
    return joined.select("id", "username", "name", "party", "office", "state", "district")


def authors_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current profile with party, office, state and district from the metadata sheet."""
    return attach_metadata(current_profiles(spark, data_dir), read_table(spark, data_dir, "author_meta"))


def opted_out(opt_outs: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The opted-out handles (lower case) and the author IDs they belong to. Export rows
    find their author through the same lower-cased username, so the profiles name them."""
    handles = opt_outs.select(F.lower("handle").alias("_h")).distinct()
    by_profile = profiles.join(handles, F.lower(F.col("username")) == F.col("_h"), "left_semi").select(
        F.col("id").alias("author_id")
    )
    return handles, by_profile.distinct()


def remove_authors(posts: DataFrame, handles: DataFrame, author_ids: DataFrame, id_col: str = "author_id",
                   name_col: str | None = "username") -> DataFrame:
    """Drop every row of the given authors: by ID, or by handle (ignoring case)."""
    ids = author_ids.select(F.col("author_id").alias(id_col))
    kept = posts.join(ids, id_col, "left_anti")
    if name_col:
        kept = kept.join(handles, F.lower(F.col(name_col)) == F.col("_h"), "left_anti")
    return kept


def remove_opted_out(opt_outs: DataFrame, profiles: DataFrame, exports_clean: DataFrame, api_posts: DataFrame):
    """The unified post table without the posts of authors who asked to be removed."""
    handles, ids = opted_out(opt_outs, profiles)
    posts = unify_posts(exports_clean, api_posts, profiles)
    return remove_authors(posts, handles, ids).select("post_id", "author_id", "username", "created_at", "text", "origin")


def remove_from_scores(loaded: DataFrame, opt_outs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Loaded score rows without the opted-out authors; z-scores and percentiles computed
    from the result no longer count them."""
    handles, ids = opted_out(opt_outs, profiles)
    return remove_authors(loaded, handles, ids, id_col="user_id", name_col=None)


def purge_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Remove opted-out authors everywhere before reports are built: the unified posts,
    the loaded score tables, and the z-scores (leaderboard) and post percentiles computed
    again from what remains. Each result is written below ``out_dir``; returns the posts."""
    opt_outs = read_table(spark, data_dir, "opt_outs")
    profiles = current_profiles(spark, data_dir)
    exports_clean = clean_exports(read_table(spark, data_dir, "post_exports"))
    remove_opted_out(opt_outs, profiles, exports_clean, timeline_posts(spark, data_dir, "author_id", "created_at", "text")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/posts")
    remove_from_scores(loaded_scores(spark, data_dir), opt_outs, profiles).write.mode("overwrite").parquet(
        f"{out_dir}/score_tables"
    )
    kept = spark.read.parquet(f"{out_dir}/score_tables")
    post_rows = post_score_rows(kept)
    leaderboard(combine(author_means(post_rows)), profiles).write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    percent_rank_exact(post_rows.select("task", "user_id", "tweet_id", "score"), ["task"], "score").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/post_percentiles")
    return spark.read.parquet(f"{out_dir}/posts")


def remove_opted_out_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without opted-out authors; the purge also rewrites the score tables and the
    z-scores and percentiles derived from them (see :func:`purge_job`)."""
    return purge_job(spark, data_dir, run_folder(spark, "opt_out_purge"))


def rescored(tables: DataFrame) -> DataFrame:
    """Score tables with ``scaled_score`` (population z-score, 0 if all scores are equal) and
    ``percentile`` among the scores of the same table; both NULL where the score is."""
    figures = tables.groupBy("table_name").agg(
        F.avg("score").alias("_mean"), F.stddev_pop("score").alias("_deviation"), (F.min("score") == F.max("score")).alias("_equal")
    )
    scaled = F.when(F.col("_equal"), F.col("score") * 0.0).otherwise((F.col("score") - F.col("_mean")) / F.col("_deviation"))
    with_scores = percent_rank_exact(tables, ["table_name"], "score").select(*tables.columns, "percentile")
    every = with_scores.unionByName(tables.where("score IS NULL").withColumn("percentile", F.lit(None).cast("double")))
    return every.join(figures, "table_name").select(*tables.columns, scaled.alias("scaled_score"), "percentile")


def purge_opted_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored score tables by those without opted-out authors, and return them with
    z-scores and percentiles computed again from what remains."""
    profiles = current_profiles(spark, data_dir)
    loaded = loaded_scores(spark, data_dir)
    kept = remove_from_scores(loaded, read_table(spark, data_dir, "opt_outs"), profiles).select(loaded.columns)
    stored = f"{run_folder(spark, 'purged_scores')}/score_tables"
    replace_table(kept, stored)
    return rescored(spark.read.parquet(stored))


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

ROSTER_HANDLES_CTE = """
_nobom AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS _l
  FROM roster_lines
  WHERE NOT starts_with(string_split(file_name, '/')[-1], '.')
),
_handles AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(_l, chr(13)) THEN substr(_l, 1, length(_l) - 1) ELSE _l END AS handle
  FROM _nobom
)
"""

LOAD_ROSTERS_SQL = "WITH " + ROSTER_HANDLES_CTE + "SELECT * FROM _handles WHERE handle IS NOT NULL AND handle <> ''"

AUDIT_ROSTER_FILES_SQL = """
SELECT file_name, count(*) AS n_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
       coalesce(bool_or(regexp_matches(
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
         '[\\x00-\\x1f]')), false) AS has_control,
       starts_with(string_split(file_name, '/')[-1], '.') AS hidden
FROM roster_lines GROUP BY file_name
"""

LOOKUP_HANDLE_BATCHES_SQL = "WITH " + ROSTER_HANDLES_CTE + """,
_distinct AS (SELECT DISTINCT handle FROM _handles WHERE handle IS NOT NULL AND handle <> ''),
_pos AS (SELECT handle, row_number() OVER (ORDER BY handle) AS p FROM _distinct)
SELECT ((p - 1) // 100)::BIGINT AS batch_no, count(*)::INTEGER AS n_keys, string_agg(handle, ',' ORDER BY p) AS keys
FROM _pos GROUP BY 1
"""

RESOLVE_ROSTER_HANDLES_SQL = "WITH " + ROSTER_HANDLES_CTE + "," + PROFILES_CTE + """
SELECT k.handle_key, pr.id AS author_id, pr.username, pr.name
FROM (SELECT DISTINCT lower(handle) AS handle_key FROM _handles WHERE handle IS NOT NULL AND handle <> '') k
JOIN profiles pr ON lower(pr.username) = k.handle_key
"""

AUTHORS_WITH_METADATA_SQL = "WITH " + PROFILES_CTE + """,
_meta AS (SELECT DISTINCT * FROM author_meta)
SELECT pr.id, pr.username, pr.name, m.party, m.office, m.state, m.district
FROM profiles pr LEFT JOIN _meta m ON lower(m.handle) = lower(pr.username)
"""

REMOVE_OPTED_OUT_AUTHORS_SQL = (
    "WITH " + DEDUPLICATED_EXPORTS_CTE + "," + DECODED_POSTS_CTE + "," + PROFILES_CTE + UNIFIED_POSTS_CTE
    + """,
_oh AS (SELECT DISTINCT lower(handle) AS h FROM opt_outs),
_oid AS (SELECT id FROM profiles WHERE lower(username) IN (SELECT h FROM _oh))
SELECT post_id, author_id, username, created_at, text, origin FROM unified
WHERE NOT coalesce(author_id IN (SELECT id FROM _oid), false)
  AND NOT coalesce(lower(username) IN (SELECT h FROM _oh), false)
"""
)
