"""Clean-up of the historical CSV post exports.

The export clean-up keeps one row per ``source``, drops header lines repeated inside the
data, extracts the post ID and first link and strips links from the text. It shuffles once,
for the deduplication, which is combined map-side.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postgauge.functions.text import digit_sort_key, first_link, strip_links, trailing_digits
from postgauge.operators.ranking import key_batches
from postgauge.session import run_folder
from postgauge.sources.sinks import export_csv, read_ndjson, write_ndjson
from postgauge.tables import read_table

log = logging.getLogger(__name__)

# Header names of an export file and the column each binds to.
EXPORT_HEADER = {
    "Source": "source",
    "Organization Name": "organization_name",
    "Username": "username",
    "Address": "address",
    "Created": "created",
    "Hashtags": "hashtags",
    "Homepage": "homepage",
    "Text": "text",
    "Org Type": "org_type",
    "EIN": "ein",
    "Post Type": "post_type",
}
EXPORT_COLUMNS = list(EXPORT_HEADER.values())
# The columns that decide which copy of a source is kept, in priority order.
ORDER_FIELDS = EXPORT_COLUMNS[1:]
HEADER_NAME = "Organization Name"

CLEAN_COLUMNS = ["post_id", "name", "username", "state", "created_at", "hashtags", "homepage", "text", "url"]


def bind_export_columns(df: DataFrame) -> DataFrame:
    """Bind columns by header name (file headers or their column names) as strings."""
    by_name = {**EXPORT_HEADER, **{c: c for c in EXPORT_COLUMNS}}
    found = {by_name[c]: c for c in df.columns if c in by_name}
    return df.select(
        *[
            (F.col(f"`{found[c]}`").cast("string") if c in found else F.lit(None).cast("string")).alias(c)
            for c in EXPORT_COLUMNS
        ]
    )


def read_post_export(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV exports with every field as a string, bound by header name."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    return bind_export_columns(raw)


def dedup_by_source(exports: DataFrame) -> DataFrame:
    """One row per source (NULL sources form one group): the smallest by the other
    columns, NULL first. ``_copies`` counts the rows each kept row stands for."""
    return (
        exports.groupBy("source")
        .agg(F.min(F.struct(*ORDER_FIELDS)).alias("_r"), F.count(F.lit(1)).alias("_copies"))
        .select("source", "_copies", *[F.col("_r")[c].alias(c) for c in ORDER_FIELDS])
    )


def is_header_row():
    """True for a repeated header line; a NULL name is never a header."""
    return F.coalesce(F.col("organization_name") == HEADER_NAME, F.lit(False))


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove header lines repeated inside the data; rows with a NULL name stay."""
    return df.where(~is_header_row())


def finish_export_rows(df: DataFrame, link_mode: str = "strict", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename to the nine output columns, extract the post ID and first link, strip links.
    Columns named in ``keep`` are carried after them."""
    return df.select(
        trailing_digits(F.col("source")).alias("post_id"),
        F.col("organization_name").alias("name"),
        "username",
        F.col("address").alias("state"),
        F.col("created").alias("created_at"),
        "hashtags",
        "homepage",
        strip_links(F.col("text"), link_mode).alias("text"),
        first_link(F.col("text"), link_mode).alias("url"),
        *keep,
    )


def clean_exports(exports: DataFrame, link_mode: str = "strict") -> DataFrame:
    """The whole export clean-up, in order: deduplicate, drop headers, extract, strip."""
    return (
        bind_export_columns(exports)
        .transform(dedup_by_source)
        .transform(drop_header_rows)
        .transform(lambda d: finish_export_rows(d, link_mode))
    )


def export_audit(exports: DataFrame) -> DataFrame:
    """Row counts at each clean-up stage and non-NULL counts per output column, from one
    aggregation over the deduplicated rows."""
    groups = dedup_by_source(bind_export_columns(exports))
    keep = ~is_header_row()
    out = {
        "post_id": trailing_digits(F.col("source")),
        "name": F.col("organization_name"),
        "username": F.col("username"),
        "state": F.col("address"),
        "created_at": F.col("created"),
        "hashtags": F.col("hashtags"),
        "homepage": F.col("homepage"),
        "text": F.col("text"),
        "url": first_link(F.col("text")),
    }
    totals = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("input"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count(F.when(keep, F.lit(1))).alias("headers_dropped"),
        *[F.count(F.when(keep, e)).alias(f"c_{c}") for c, e in out.items()],
    )
    entries = [F.struct(F.lit(s).alias("stage"), F.lit("*").alias("column_name"), F.col(s).alias("n"))
               for s in ["input", "deduplicated", "headers_dropped"]]
    entries.append(F.struct(F.lit("output").alias("stage"), F.lit("*").alias("column_name"),
                            F.col("headers_dropped").alias("n")))
    entries += [F.struct(F.lit("output").alias("stage"), F.lit(c).alias("column_name"), F.col(f"c_{c}").alias("n"))
                for c in out]
    return totals.select(F.inline(F.array(*entries))).select("stage", "column_name", F.col("n").cast("long"))


def clean_exports_job(exports: DataFrame, out_path: str) -> DataFrame:
    """Clean the exports, write them as newline-delimited JSON keeping NULL fields, and log
    row and column counts before and after. Returns the cleaned rows."""
    before, after = Observation("export_rows_in"), Observation("export_rows_out")
    observed = exports.observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_exports(observed).observe(after, F.count(F.lit(1)).alias("rows"))
    write_ndjson(cleaned, out_path)
    log.info(
        "export clean-up: %s rows x %s columns in, %s rows x %s columns out",
        before.get["rows"], len(exports.columns), after.get["rows"], len(CLEAN_COLUMNS),
    )
    return cleaned


def post_ids(cleaned: DataFrame) -> DataFrame:
    """The distinct non-NULL post IDs of the cleaned export."""
    return cleaned.where(F.col("post_id").isNotNull()).select("post_id").distinct()


# --- named jobs over a folder of input tables ---------------------------------------


def clean_post_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned export table (nine columns), also written as NDJSON to a run folder."""
    exports = read_table(spark, data_dir, "post_exports")
    out = run_folder(spark, "clean_post_exports")
    clean_exports_job(exports, out)
    return read_ndjson(spark, out, clean_exports(exports).schema)


def export_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each export clean-up stage and non-NULL counts per output column."""
    return export_audit(read_table(spark, data_dir, "post_exports"))


def post_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post IDs of the cleaned export, written as headered one-column CSV and read back."""
    ids = post_ids(clean_exports(read_table(spark, data_dir, "post_exports")))
    out = run_folder(spark, "post_id_list")
    export_csv(ids, out, quote_all=False)
    return spark.read.option("header", True).schema("post_id string").csv(out)


def lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post IDs in numeric order, in comma-joined lookup batches of at most 100."""
    ids = post_ids(clean_exports(read_table(spark, data_dir, "post_exports")))
    return key_batches(ids, "post_id", [digit_sort_key(F.col("post_id"))], size=100)


# --- reference SQL (DuckDB) over the raw tables, used to check the jobs above -------------

LINK_SQL_PATTERN = r"\b(https?|ftp|file)://[-A-Za-z0-9+&@#/%?=~_|!:,.;]*[-A-Za-z0-9+&@#/%=~_|]"

DEDUPLICATED_EXPORTS_CTE = """
_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source
    ORDER BY organization_name NULLS FIRST, username NULLS FIRST, address NULLS FIRST, created NULLS FIRST,
             hashtags NULLS FIRST, homepage NULLS FIRST, text NULLS FIRST, org_type NULLS FIRST,
             ein NULLS FIRST, post_type NULLS FIRST) AS _rn,
    count(*) OVER (PARTITION BY source) AS _copies
  FROM post_exports
),
_dedup AS (SELECT * FROM _ranked WHERE _rn = 1),
_kept AS (SELECT * FROM _dedup WHERE organization_name IS DISTINCT FROM 'Organization Name'),
_clean AS (
  SELECT nullif(regexp_extract(source, '[0-9]+$'), '') AS post_id,
         organization_name AS name, username, address AS state, created AS created_at, hashtags, homepage,
         regexp_replace(text, '{link}', '', 'g') AS text,
         nullif(regexp_extract(text, '{link}'), '') AS url
  FROM _kept
)
""".replace("{link}", LINK_SQL_PATTERN)

CLEAN_POST_EXPORTS_SQL = "WITH " + DEDUPLICATED_EXPORTS_CTE + "SELECT * FROM _clean"

EXPORT_CLEAN_AUDIT_SQL = "WITH " + DEDUPLICATED_EXPORTS_CTE + """
SELECT 'input' AS stage, '*' AS column_name, (SELECT count(*) FROM post_exports) AS n
UNION ALL SELECT 'deduplicated', '*', (SELECT count(*) FROM _dedup)
UNION ALL SELECT 'headers_dropped', '*', (SELECT count(*) FROM _kept)
UNION ALL SELECT 'output', '*', (SELECT count(*) FROM _clean)
UNION ALL SELECT 'output', 'post_id', (SELECT count(post_id) FROM _clean)
UNION ALL SELECT 'output', 'name', (SELECT count(name) FROM _clean)
UNION ALL SELECT 'output', 'username', (SELECT count(username) FROM _clean)
UNION ALL SELECT 'output', 'state', (SELECT count(state) FROM _clean)
UNION ALL SELECT 'output', 'created_at', (SELECT count(created_at) FROM _clean)
UNION ALL SELECT 'output', 'hashtags', (SELECT count(hashtags) FROM _clean)
UNION ALL SELECT 'output', 'homepage', (SELECT count(homepage) FROM _clean)
UNION ALL SELECT 'output', 'text', (SELECT count(text) FROM _clean)
UNION ALL SELECT 'output', 'url', (SELECT count(url) FROM _clean)
"""

POST_ID_LIST_SQL = "WITH " + DEDUPLICATED_EXPORTS_CTE + "SELECT DISTINCT post_id FROM _clean WHERE post_id IS NOT NULL"

LOOKUP_BATCHES_SQL = "WITH " + DEDUPLICATED_EXPORTS_CTE + """,
_ids AS (SELECT DISTINCT post_id FROM _clean WHERE post_id IS NOT NULL),
_pos AS (
  SELECT post_id, row_number() OVER (
    ORDER BY length(ltrim(post_id, '0')), ltrim(post_id, '0'), post_id) AS p
  FROM _ids
)
SELECT ((p - 1) // 100)::BIGINT AS batch_no, count(*)::INTEGER AS n_keys, string_agg(post_id, ',' ORDER BY p) AS keys
FROM _pos GROUP BY 1
"""
