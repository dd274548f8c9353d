"""Text preparation and embedding jobs over the decoded posts."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.functions import text as TX
from postgauge.operators import embeddings as E
from postgauge.operators import neural as N
from postgauge.plans.posts import DECODED_POSTS_CTE, timeline_posts
from postgauge.tables import read_table

VECTOR_DIM = 50


# Spark's standard English stop list (the 181 words of StopWordsRemover's "english" list),
# in its own order.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself it
its itself they them their theirs themselves what which who whom this that these those am is are was were be been
being have has had having do does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on off over under again further
then once here there when where why how all any both each few more most other some such no nor not only own same so
than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't
hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's
ought that's there's what's when's where's who's why's would
""".split()


def english_stop_words() -> list[str]:
    """The engine's standard English stop list (181 words)."""
    return list(ENGLISH_STOP_WORDS)


def engine_stop_words() -> list[str]:
    """The same list as loaded from Spark MLlib (needs an active session)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def alnum_token_table(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", TX.alnum_tokens(F.col("text")).alias("tokens"))


def normalized_token_table(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", TX.normalize_tokens(F.col("text")).alias("tokens"))


def content_token_table(posts: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    words = english_stop_words() if stop_words is None else stop_words
    return normalized_token_table(posts).select("post_id", TX.remove_words(F.col("tokens"), words).alias("tokens"))


def vectors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-vector table."""
    return read_table(spark, data_dir, "word_vectors")


# --- named jobs ------------------------------------------------------------------------


def alnum_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split tokens of every post, each reduced to ASCII letters and digits."""
    return alnum_token_table(timeline_posts(spark, data_dir, "text"))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, punctuation-free, space-split tokens of every post."""
    return normalized_token_table(timeline_posts(spark, data_dir, "text"))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tokens without English stop words."""
    return content_token_table(timeline_posts(spark, data_dir, "text"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content tokens with word forms replaced by lemmas. The lemma table is derived from
    the vocabulary of the word-vector table and of the posts themselves by suffix rules."""
    tokens = content_token_table(timeline_posts(spark, data_dir, "text"))
    vocab = tokens.select(F.explode("tokens").alias("word")).unionByName(vectors_of(spark, data_dir).select("word"))
    return E.lemmatize(tokens, E.suffix_lemmas(vocab.where(F.col("word") != "")))


def embed_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One word vector per token position of every post (zeros for unknown words)."""
    tokens = alnum_token_table(timeline_posts(spark, data_dir, "text"))
    return E.token_vectors(tokens, vectors_of(spark, data_dir), VECTOR_DIM)


def embed_posts_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per post: the mean vector of its known content tokens."""
    tokens = content_token_table(timeline_posts(spark, data_dir, "text"))
    return E.mean_vectors(tokens, vectors_of(spark, data_dir), VECTOR_DIM)


def infer_post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One paragraph vector per post, fitted to tell its content tokens from common words."""
    tokens = content_token_table(timeline_posts(spark, data_dir, "text"))
    return E.infer_document_vectors(tokens, vectors_of(spark, data_dir), VECTOR_DIM)


def score_lstm_truth(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    """Truthfulness per post from the recurrent network over its word vectors in order.
    Without caller weights, seeded trial weights are used."""
    w = weights or N.seeded_lstm_weights(dim=VECTOR_DIM)
    posts = timeline_posts(spark, data_dir, "author_id", "text")
    seqs = E.token_sequences(alnum_token_table(posts), vectors_of(spark, data_dir), VECTOR_DIM)
    scored = seqs.select("post_id", N.lstm_score(F.col("seq"), w).alias("score"))
    return posts.select("post_id", "author_id").join(scored, "post_id", "left")


def score_dense_truth(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    """Truthfulness per post from the dense network (ReLU 20, ReLU 5, sigmoid) over its
    mean content-word vector. Without caller weights, seeded trial weights are used."""
    w = weights or N.seeded_dense_weights(dim=VECTOR_DIM)
    posts = timeline_posts(spark, data_dir, "author_id", "text")
    docs = E.mean_vectors(content_token_table(posts), vectors_of(spark, data_dir), VECTOR_DIM)
    scored = docs.select("post_id", N.dense_score(F.col("vector"), w).alias("score"))
    return posts.select("post_id", "author_id").join(scored, "post_id", "left")


def fit_vectors(
    tokens: DataFrame, dim: int = VECTOR_DIM, min_count: int = 1, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Learn word vectors from token arrays with Word2Vec: ``(word, vector)``, for every word seen
    at least ``min_count`` times.

    Texts train in ``partitions`` groups, by default as many as their tokens ask for. MLlib's
    Word2Vec is not used: it gathers the vocabulary and all vectors in the driver, and every new
    link or handle in the posts is a new word.
    """
    data = tokens.select(F.filter("tokens", lambda t: t != "").alias("tokens"))
    return E.fit_word_vectors(data, dim, min_count, seed, partitions)


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors learned with Word2Vec from all tokens of the posts."""
    return fit_vectors(normalized_token_table(timeline_posts(spark, data_dir, "text")))


def greedy_links(posts: DataFrame) -> DataFrame:
    return posts.select(
        "post_id",
        TX.first_link(F.col("text"), "greedy").alias("url"),
        TX.strip_links(F.col("text"), "greedy").alias("text"),
    )


def strip_links_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links found and stripped with the legacy greedy pattern."""
    return greedy_links(timeline_posts(spark, data_dir, "text"))


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

_PUNCT_SQL = "[!\"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"
_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

TOKEN_TABLES_CTE = DECODED_POSTS_CTE + f""",
_alnum AS (
  SELECT post_id, list_transform(string_split(text, ' '), lambda x: regexp_replace(x, '[^A-Za-z0-9]', '', 'g'))
    AS tokens
  FROM posts
),
_norm AS (
  SELECT post_id, string_split(regexp_replace(lower(text), '{_PUNCT_SQL}', '', 'g'), ' ') AS tokens FROM posts
),
_content AS (
  SELECT post_id, list_filter(tokens, lambda t: NOT list_contains({_STOP_SQL}, t)) AS tokens FROM _norm
)
"""

ALNUM_TOKENS_SQL = "WITH " + TOKEN_TABLES_CTE + "SELECT * FROM _alnum"
NORMALIZE_TOKENS_SQL = "WITH " + TOKEN_TABLES_CTE + "SELECT * FROM _norm"
CONTENT_TOKENS_SQL = "WITH " + TOKEN_TABLES_CTE + "SELECT * FROM _content"

STRIP_LINKS_GREEDY_SQL = "WITH " + DECODED_POSTS_CTE + """
SELECT post_id, nullif(regexp_extract(text, '{p}'), '') AS url, regexp_replace(text, '{p}', '', 'g') AS text
FROM posts
""".replace("{p}", TX.LINK_GREEDY)

EMBED_POST_WORDS_SQL = "WITH " + TOKEN_TABLES_CTE + """,
_pos AS (
  SELECT post_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position, unnest(tokens) AS token
  FROM _alnum WHERE tokens IS NOT NULL
)
SELECT p.post_id, p.position, p.token,
       coalesce(v.vector, list_transform(range(50), lambda i: 0.0::FLOAT)) AS vector
FROM _pos p LEFT JOIN word_vectors v ON v.word = p.token
"""

EMBED_POSTS_MEAN_SQL = "WITH " + TOKEN_TABLES_CTE + """,
_tok AS (SELECT post_id, unnest(tokens) AS token FROM _content),
_known AS (SELECT t.post_id, v.vector FROM _tok t JOIN word_vectors v ON v.word = t.token),
_n AS (SELECT post_id, count(*)::INTEGER AS n_known FROM _known GROUP BY post_id),
_el AS (
  SELECT post_id, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x FROM _known
),
_mean AS (
  SELECT post_id, list(m ORDER BY i) AS vector FROM (SELECT post_id, i, avg(x) AS m FROM _el GROUP BY post_id, i)
  GROUP BY post_id
)
SELECT c.post_id, coalesce(n.n_known, 0)::INTEGER AS n_known, m.vector
FROM _content c LEFT JOIN _n n USING (post_id) LEFT JOIN _mean m USING (post_id)
"""
