"""Decoding of the platform's double-encoded dump files.

A dump file holds one line: one or more JSON string literals written back to back, each
literal being a JSON-encoded page ``{"data": [...], "meta": {...}}``. Writing the escaped
backslashes and quotes of a body as ``\\u005c`` and ``\\u0022`` leaves only the quotes around
literals, so two adjacent quotes are where one literal ends and the next begins. Spark's own
JSON reader then decodes the literals as an array, and each page after that. Everything runs
in the JVM, one dump row at a time, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgauge.functions.times import parse_iso_utc
from postgauge.schemas import POST_PAGE, PROFILE_PAGE
from postgauge.tables import spread


def _bare_quotes(body: Column) -> Column:
    """``body`` with no quotes left but those around its literals."""
    no_backslashes = F.replace(body, F.lit("\\\\"), F.lit("\\u005c"))
    return F.replace(no_backslashes, F.lit('\\"'), F.lit("\\u0022"))


def _is_object(page: Column) -> Column:
    """Whether a text is one JSON object and nothing else. Spark's JSON functions ignore what follows
    the first value, so the text is read inside an array and inside an object: whatever could close
    one of them early is an error in the other."""
    alone = F.json_array_length(F.concat(F.lit("["), page, F.lit("]"))) == 1
    as_field = F.size(F.json_object_keys(F.concat(F.lit('{"page":'), page, F.lit("}")))) == 1
    return F.coalesce(page.rlike(r"^[ \t\r\n]*\{") & alone & as_field, F.lit(False))


def classify_dumps(dumps: DataFrame, body: str = "body") -> DataFrame:
    """Add ``pages`` (decoded page texts, NULL when rejected) and ``reject_reason``.

    A body is accepted when it is one or more JSON string literals with nothing between
    them and each literal holds a JSON object.
    """
    quoted, literals = F.col("_quoted"), F.col("_literals")
    only_literals = F.regexp_replace(quoted, '"[^"]*+"', "") == ""
    n_literals = (F.length(quoted) - F.length(F.replace(quoted, F.lit('"'), F.lit("")))) / 2
    reason = (
        F.when(F.col(body).isNull() | (F.col(body) == ""), F.lit("empty body"))
        .when(
            ~only_literals | literals.isNull() | (F.size(literals) != n_literals),
            F.lit("not a run of JSON string literals"),
        )
        .when(~F.forall(literals, _is_object), F.lit("a literal does not hold a JSON object"))
    )
    # Columns of their own: a text used in several conditions would be decoded anew for each.
    in_array = F.concat(F.lit("["), F.replace(quoted, F.lit('""'), F.lit('","')), F.lit("]"))
    decoded = spread(dumps).withColumn("_quoted", _bare_quotes(F.col(body)))
    decoded = decoded.withColumn("_literals", F.from_json(in_array, "array<string>"))
    return (
        decoded.withColumn("reject_reason", reason)
        .withColumn("pages", F.when(F.col("reject_reason").isNull(), literals))
        .drop("_quoted", "_literals")
    )


def rejected_dumps(dumps: DataFrame) -> DataFrame:
    """The quarantine list: every dump that does not decode, with its path and reason."""
    return (
        classify_dumps(dumps)
        .where(F.col("reject_reason").isNotNull())
        .select("path", "fetched_at", F.col("reject_reason").alias("reason"))
    )


def pages_of(classified: DataFrame, page_schema) -> DataFrame:
    """One row per page of every accepted dump: ``path, fetched_at, page_no, page``.

    Rejected dumps have NULL ``pages`` and explode to nothing, so no filter on the
    decoded value is needed; the outer generators add no inferred filters either, so
    each JSON text is parsed exactly once, after the rows have been spread.
    """
    return (
        classified.select("path", "fetched_at", F.posexplode_outer("pages").alias("page_no", "page_json"))
        .where(F.col("page_json").isNotNull())
        .select("path", "fetched_at", "page_no", F.from_json("page_json", page_schema).alias("page"))
    )


def decode_pages(dumps: DataFrame, page_schema) -> DataFrame:
    return pages_of(classify_dumps(dumps), page_schema)


def post_pages(dumps: DataFrame) -> DataFrame:
    return decode_pages(dumps, POST_PAGE)


def profile_pages(dumps: DataFrame) -> DataFrame:
    return decode_pages(dumps, PROFILE_PAGE)


def page_count_mismatches(pages: DataFrame) -> DataFrame:
    """Pages whose number of records differs from the count the page itself states; pages that
    state none are left out."""
    n = F.coalesce(F.size("page.data"), F.lit(0))
    return (
        pages.select(
            "path",
            "page_no",
            F.when(F.col("page.data").isNull(), F.lit(0)).otherwise(n).alias("n_records"),
            F.col("page.meta.result_count").alias("result_count"),
        )
        .where(F.col("n_records") != F.col("result_count"))
    )


def _names(arr: Column, field) -> Column:
    return F.coalesce(F.transform(arr, field), F.array().cast("array<string>"))


def flatten_posts(pages: DataFrame) -> DataFrame:
    """Every post copy of every page; pages without ``data`` yield nothing.

    Nested entities become arrays of names, in stored order with repeats, empty when
    absent; ``annotations`` keeps the named-entity texts for subject counts.
    """
    p = F.col("post")
    records = pages.select("path", "fetched_at", F.explode_outer("page.data").alias("post"))
    return records.where(F.col("post").isNotNull()).select(
        p["id"].alias("post_id"),
        p["author_id"].alias("author_id"),
        p["conversation_id"].alias("conversation_id"),
        p["in_reply_to_user_id"].alias("in_reply_to_user_id"),
        parse_iso_utc(p["created_at"]).alias("created_at"),
        p["lang"].alias("lang"),
        p["text"].alias("text"),
        _names(p["entities"]["mentions"], lambda m: m["username"]).alias("mentions"),
        _names(p["entities"]["hashtags"], lambda h: h["tag"]).alias("hashtags"),
        _names(p["entities"]["urls"], lambda u: u["expanded_url"]).alias("urls"),
        _names(p["context_annotations"], lambda a: a["entity"]["name"]).alias("topics"),
        _names(p["entities"]["annotations"], lambda a: a["normalized_text"]).alias("annotations"),
        "fetched_at",
        "path",
    )


POST_COLUMNS = [
    "post_id",
    "author_id",
    "conversation_id",
    "in_reply_to_user_id",
    "created_at",
    "lang",
    "text",
    "mentions",
    "hashtags",
    "urls",
    "topics",
    "fetched_at",
    "path",
]


def latest_copy(copies: DataFrame, key: str = "post_id", columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the copy fetched last, ties to the smallest path. Only ``columns``, if
    named, are carried through the shuffle.

    ``min_by`` aggregates map-side before the shuffle, so a post copied into very many
    dumps costs one row per input partition, not one task holding all its copies.
    """
    cols = [c for c in columns or copies.columns if c != key]
    order = F.struct(-F.unix_micros("fetched_at"), F.col("path"))
    return (
        copies.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), order).alias("_row"))
        .select(key, *[F.col("_row")[c].alias(c) for c in cols])
    )


def ingest_timeline(dumps: DataFrame, *columns: str) -> DataFrame:
    """One flat row per distinct post id of the timeline dumps: its ``post_id`` and the named
    ``columns``, or all of ``POST_COLUMNS``."""
    wanted = ["post_id", *[c for c in columns if c != "post_id"]] if columns else POST_COLUMNS
    return latest_copy(flatten_posts(post_pages(dumps)), columns=tuple(wanted)).select(*wanted)


PROFILE_COLUMNS = [
    "id",
    "username",
    "name",
    "created_at",
    "description",
    "location",
    "url",
    "profile_image_url",
    "pinned_tweet_id",
    "verified",
    "verified_type",
    "protected",
    "followers_count",
    "following_count",
    "tweet_count",
    "listed_count",
    "fetched_at",
    "path",
]


def flatten_profiles(pages: DataFrame) -> DataFrame:
    """Every profile record of every page, public metrics lifted to top-level columns."""
    r = F.col("r")
    m = r["public_metrics"]
    records = pages.select("path", "fetched_at", F.explode_outer("page.data").alias("r"))
    return records.where(F.col("r").isNotNull()).select(
        r["id"].alias("id"),
        r["username"].alias("username"),
        r["name"].alias("name"),
        parse_iso_utc(r["created_at"]).alias("created_at"),
        r["description"].alias("description"),
        r["location"].alias("location"),
        r["url"].alias("url"),
        r["profile_image_url"].alias("profile_image_url"),
        r["pinned_tweet_id"].alias("pinned_tweet_id"),
        r["verified"].alias("verified"),
        r["verified_type"].alias("verified_type"),
        r["protected"].alias("protected"),
        m["followers_count"].alias("followers_count"),
        m["following_count"].alias("following_count"),
        m["tweet_count"].alias("tweet_count"),
        m["listed_count"].alias("listed_count"),
        "fetched_at",
        "path",
    )


def ingest_profiles(dumps: DataFrame) -> DataFrame:
    """One row per fetched profile record; repeated fetches of an author are kept."""
    return flatten_profiles(profile_pages(dumps))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile per id: the latest fetch, ties to the greatest path.

    The reduction is commutative and associative, so merging an older fetch after a
    newer one changes nothing.
    """
    cols = [c for c in profiles.columns if c != "id"]
    return (
        profiles.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "path")).alias("_row"))
        .select("id", *[F.col("_row")[c].alias(c) for c in cols])
    )
