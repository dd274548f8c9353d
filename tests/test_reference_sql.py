"""Every job with a reference SQL statement gives the same rows as DuckDB running that
statement over the same Parquet tables (the copy with NULLs, repeated rows and keys)."""

import os

import duckdb
import pytest

from postgauge.plans import analyst, authors, dashboard, exports, posts, scores, scoring, tokens
from tests.helpers import duck_rows, rows

CASES = {
    "clean_post_exports": (exports.clean_post_exports, exports.CLEAN_POST_EXPORTS_SQL),
    "export_clean_audit": (exports.export_clean_audit, exports.EXPORT_CLEAN_AUDIT_SQL),
    "post_id_list": (exports.post_id_list, exports.POST_ID_LIST_SQL),
    "lookup_batches": (exports.lookup_batches, exports.LOOKUP_BATCHES_SQL),
    "route_score_files": (scores.route_score_files, scores.ROUTE_SCORE_FILES_SQL),
    "load_score_tables": (scores.load_score_tables, scores.LOAD_SCORE_TABLES_SQL),
    "score_file_quarantine": (scores.score_file_quarantine, scores.SCORE_FILE_QUARANTINE_SQL),
    "author_score_history": (scores.author_score_history, scores.AUTHOR_SCORE_HISTORY_SQL),
    "author_mean_scores": (scores.author_mean_scores, scores.AUTHOR_MEAN_SCORES_SQL),
    "combine_author_scores": (scores.combine_author_scores, scores.COMBINE_AUTHOR_SCORES_SQL),
    "standardize_author_scores": (scores.standardize_author_scores, scores.STANDARDIZE_AUTHOR_SCORES_SQL),
    "model_agreement": (scores.model_agreement, scores.MODEL_AGREEMENT_SQL),
    "author_percentiles": (scores.author_percentiles, scores.AUTHOR_PERCENTILES_SQL),
    "post_percentiles": (scores.post_percentiles, scores.POST_PERCENTILES_SQL),
    "pending_authors": (scoring.pending_authors, scores.PENDING_AUTHORS_SQL),
    "lowest_scoring_posts": (scores.lowest_scoring_posts, scores.LOWEST_SCORING_POSTS_SQL),
    "score_distribution": (scores.score_distribution, scores.SCORE_DISTRIBUTION_SQL),
    "rank_authors": (scores.rank_authors, scores.RANK_AUTHORS_SQL),
    "party_score_summary": (scores.party_score_summary, scores.PARTY_SCORE_SUMMARY_SQL),
    "load_rosters": (authors.load_rosters, authors.LOAD_ROSTERS_SQL),
    "audit_roster_files": (authors.audit_roster_files, authors.AUDIT_ROSTER_FILES_SQL),
    "lookup_handle_batches": (authors.lookup_handle_batches, authors.LOOKUP_HANDLE_BATCHES_SQL),
    "resolve_roster_handles": (authors.resolve_roster_handles, authors.RESOLVE_ROSTER_HANDLES_SQL),
    "authors_with_metadata": (authors.authors_with_metadata, authors.AUTHORS_WITH_METADATA_SQL),
    "remove_opted_out_authors": (authors.remove_opted_out_authors, authors.REMOVE_OPTED_OUT_AUTHORS_SQL),
    "inter_rater_gap": (scoring.inter_rater_gap, scoring.INTER_RATER_GAP_SQL),
    "read_class_labels": (analyst.read_class_labels, analyst.READ_CLASS_LABELS_SQL),
    "ingest_timeline_dumps": (posts.ingest_timeline_dumps, posts.INGEST_TIMELINE_DUMPS_SQL),
    "ingest_profile_dumps": (posts.ingest_profile_dumps, posts.INGEST_PROFILE_DUMPS_SQL),
    "latest_profiles": (posts.latest_profiles, posts.LATEST_PROFILES_SQL),
    "time_slice_posts": (posts.time_slice_posts, posts.TIME_SLICE_POSTS_SQL),
    "latest_posts": (posts.latest_posts, posts.LATEST_POSTS_SQL),
    "preview_posts": (posts.preview_posts, posts.PREVIEW_POSTS_SQL),
    "posts_with_authors": (posts.posts_with_authors, posts.POSTS_WITH_AUTHORS_SQL),
    "top_themes": (posts.top_themes, posts.TOP_THEMES_SQL),
    "top_subjects": (posts.top_subjects, posts.TOP_SUBJECTS_SQL),
    "hydrate_posts": (posts.hydrate_posts, posts.HYDRATE_POSTS_SQL),
    "unified_posts": (posts.unified_posts, posts.UNIFIED_POSTS_SQL),
    "posting_rate": (posts.posting_rate, posts.POSTING_RATE_SQL),
    "dump_quarantine": (posts.dump_quarantine, posts.DUMP_QUARANTINE_SQL),
    "page_count_mismatches": (posts.page_count_mismatches, posts.PAGE_COUNT_MISMATCHES_SQL),
    "author_monthly_activity": (posts.author_monthly_activity, posts.AUTHOR_MONTHLY_ACTIVITY_SQL),
    "alnum_tokens": (tokens.alnum_tokens, tokens.ALNUM_TOKENS_SQL),
    "normalize_tokens": (tokens.normalize_tokens, tokens.NORMALIZE_TOKENS_SQL),
    "content_tokens": (tokens.content_tokens, tokens.CONTENT_TOKENS_SQL),
    "strip_links_greedy": (tokens.strip_links_greedy, tokens.STRIP_LINKS_GREEDY_SQL),
    "embed_post_words": (tokens.embed_post_words, tokens.EMBED_POST_WORDS_SQL),
    "embed_posts_mean": (tokens.embed_posts_mean, tokens.EMBED_POSTS_MEAN_SQL),
    "score_posts_binary": (scoring.score_posts_binary, scoring.SCORE_POSTS_BINARY_SQL),
    "append_post_scores": (scoring.append_post_scores, scoring.SCORE_POSTS_BINARY_SQL),
    "score_sentiment": (scoring.score_sentiment, scoring.SCORE_SENTIMENT_SQL),
    "score_emotion_classes": (scoring.score_emotion_classes, scoring.SCORE_EMOTION_CLASSES_SQL),
    "rank_class_labels": (scoring.rank_class_labels, scoring.RANK_CLASS_LABELS_SQL),
    "scored_posts_export": (scoring.scored_posts_export, scoring.SCORED_POSTS_EXPORT_SQL),
    "score_author_report": (scoring.score_author_report, scoring.SCORE_AUTHOR_REPORT_SQL),
    "author_profile_report": (scoring.author_profile_report, scoring.AUTHOR_PROFILE_REPORT_SQL),
    "authors_to_score": (scoring.authors_to_score, scoring.AUTHORS_TO_SCORE_SQL),
    "mask_mentions_links": (scoring.mask_mentions_links, scoring.MASK_MENTIONS_LINKS_SQL),
    "sentiment_segments": (scoring.sentiment_segments, scoring.SENTIMENT_SEGMENTS_SQL),
    "post_composite_scores": (scoring.post_composite_scores, scoring.POST_COMPOSITE_SCORES_SQL),
    "human_model_gap": (scoring.human_model_gap, scoring.HUMAN_MODEL_GAP_SQL),
    "reconcile_author_scores": (dashboard.reconcile_author_scores, dashboard.RECONCILE_AUTHOR_SCORES_SQL),
    "validate_sql_query": (analyst.validate_sql_query, analyst.AUTHOR_OVERVIEW_REFERENCE_SQL),
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, odd_dir, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    columns, expected = duck_rows(duck, sql)
    assert df.columns == columns
    assert rows(df) == expected
