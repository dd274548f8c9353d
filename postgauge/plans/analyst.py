"""Ad-hoc analyst queries over the standard views: posts, profiles and score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgauge.plans.posts import DECODED_POSTS_CTE, PROFILES_CTE, current_profiles, timeline_posts
from postgauge.plans.scores import ROUTED_CTE, loaded_scores
from postgauge.sources.labels import parse_class_labels
from postgauge.sources.sql import query_tables
from postgauge.tables import read_table

# An example analyst question: per author, posts in the dump, profile name and the mean
# stored benign hate score of their posts.
AUTHOR_OVERVIEW_SQL = """
SELECT p.author_id,
       pr.name,
       COUNT(DISTINCT p.post_id) AS n_posts,
       ROUND(AVG(s.score), 4) AS mean_not_hate
FROM posts p
LEFT JOIN profiles pr ON pr.id = p.author_id
LEFT JOIN scores s ON s.tweet_id = p.post_id AND s.table_name = 'tweets_score_hate'
WHERE p.author_id IS NOT NULL
GROUP BY p.author_id, pr.name
"""


def standard_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The views analyst SQL may use: posts, profiles and the loaded score tables."""
    return {
        "posts": timeline_posts(spark, data_dir),
        "profiles": current_profiles(spark, data_dir),
        "scores": loaded_scores(spark, data_dir),
    }


def validate_sql_query(spark: SparkSession, data_dir: str, sql: str = AUTHOR_OVERVIEW_SQL) -> DataFrame:
    """Check the analyst's SQL against the standard views without running it, then run it."""
    return query_tables(spark, sql, **standard_views(spark, data_dir))


def read_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-name lines of every task as (task, class_id, label); malformed lines dropped."""
    return parse_class_labels(read_table(spark, data_dir, "class_labels"))


# --- reference SQL (DuckDB) over the raw table, used to check the job above ---------------

READ_CLASS_LABELS_SQL = """
SELECT task, split_part(line, chr(9), 1)::INTEGER AS class_id, split_part(line, chr(9), 2) AS label
FROM class_labels
WHERE len(string_split(line, chr(9))) >= 2 AND regexp_full_match(split_part(line, chr(9), 1), '[+-]?[0-9]+')
"""

AUTHOR_OVERVIEW_REFERENCE_SQL = "WITH " + ROUTED_CTE + "," + DECODED_POSTS_CTE + "," + PROFILES_CTE + """
SELECT p.author_id, pr.name, count(DISTINCT p.post_id) AS n_posts, round(avg(s.score), 4) AS mean_not_hate
FROM posts p
LEFT JOIN profiles pr ON pr.id = p.author_id
LEFT JOIN _loaded s ON s.tweet_id = p.post_id AND s.table_name = 'tweets_score_hate'
WHERE p.author_id IS NOT NULL
GROUP BY p.author_id, pr.name
"""
