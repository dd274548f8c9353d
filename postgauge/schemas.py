"""Schemas of the nested API pages and of the stored score tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_DOMAIN = _struct(("id", _S), ("name", _S), ("description", _S))

POST_RECORD = _struct(
    ("id", _S),
    ("author_id", _S),
    ("conversation_id", _S),
    ("in_reply_to_user_id", _S),
    ("created_at", _S),
    ("lang", _S),
    ("text", _S),
    ("edit_history_tweet_ids", T.ArrayType(_S)),
    ("attachments", _struct(("media_keys", T.ArrayType(_S)))),
    ("context_annotations", T.ArrayType(_struct(("domain", _DOMAIN), ("entity", _DOMAIN)))),
    (
        "entities",
        _struct(
            ("mentions", T.ArrayType(_struct(("start", _L), ("end", _L), ("username", _S), ("id", _S)))),
            ("hashtags", T.ArrayType(_struct(("start", _L), ("end", _L), ("tag", _S)))),
            (
                "annotations",
                T.ArrayType(
                    _struct(
                        ("start", _L), ("end", _L), ("probability", _D), ("type", _S), ("normalized_text", _S)
                    )
                ),
            ),
            (
                "urls",
                T.ArrayType(
                    _struct(
                        ("start", _L), ("end", _L), ("url", _S), ("expanded_url", _S), ("display_url", _S),
                        ("media_key", _S), ("unwound_url", _S), ("status", _L), ("title", _S),
                        ("description", _S),
                    )
                ),
            ),
        ),
    ),
)

PAGE_META = _struct(("result_count", _L), ("newest_id", _S), ("oldest_id", _S))

POST_PAGE = _struct(("data", T.ArrayType(POST_RECORD)), ("meta", PAGE_META))

PROFILE_RECORD = _struct(
    ("id", _S),
    ("username", _S),
    ("name", _S),
    ("created_at", _S),
    ("description", _S),
    ("location", _S),
    ("url", _S),
    ("profile_image_url", _S),
    ("pinned_tweet_id", _S),
    ("verified", _B),
    ("verified_type", _S),
    ("protected", _B),
    (
        "public_metrics",
        _struct(("followers_count", _L), ("following_count", _L), ("tweet_count", _L), ("listed_count", _L)),
    ),
)

PROFILE_PAGE = _struct(
    ("data", T.ArrayType(PROFILE_RECORD)),
    ("errors", T.ArrayType(_struct(("value", _S), ("detail", _S), ("title", _S)))),
    ("meta", PAGE_META),
)

# The six stored score tables, in routing order: a landed file belongs to the first
# table whose name occurs in its path.
SCORE_TABLES = [
    "tweets_score_hate",
    "tweets_score_irony",
    "tweets_score_offensive",
    "users_score_hate",
    "users_score_irony",
    "users_score_offensive",
]

# The column names each score table carries when loaded on its own (legacy names).
SCORE_TABLE_COLUMNS = {
    "tweets_score_hate": ["user_id", "tweet_id", "not_hate"],
    "tweets_score_irony": ["user_id", "tweet_id", "not_irony"],
    "tweets_score_offensive": ["user_id", "tweet_id", "not_offensive"],
    "users_score_hate": ["user_id", "hate_score", "top_3_hate_tweets"],
    "users_score_irony": ["user_id", "irony_score", "top_3_irony_tweets"],
    "users_score_offensive": ["user_id", "offensive_score", "top_3_offensive_tweets"],
}


def score_table_schema(table: str) -> T.StructType:
    """Positional schema of one stored score table: ids as strings, the score as a double."""
    a, b, c = SCORE_TABLE_COLUMNS[table]
    if table.startswith("tweets_"):
        return _struct((a, _S), (b, _S), (c, _D))
    return _struct((a, _S), (b, _D), (c, _S))


# The three binary tasks and the wide column name each task's author score takes.
BINARY_TASKS = ["hate", "irony", "offensive"]
TASK_SCORE_COLUMN = {"hate": "not_hate", "irony": "non_irony", "offensive": "not_offensive"}
