"""Incremental jobs: each reads a folder of arriving Parquet files as a stream, processes
the new files in micro-batches with ``foreachBatch`` and keeps stored tables current.

Progress lives in the query's checkpoint, so a restarted query skips committed files, and
every write is idempotent per batch, so a replayed batch changes nothing. Posts, export rows,
post scores and author scores are stored as snapshots that hold each key once; the ID of the last
batch merged is their version, so a query that starts over with a new checkpoint needs a new
output folder, too. Each job runs
with ``availableNow``: it processes what has arrived and stops, ready to be started again
when more files land. Bucket counts are fixed defaults rather than derived from the
session, because a stored table's bucket layout must not change between restarts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgauge.plans.exports import (
    CLEAN_COLUMNS,
    EXPORT_COLUMNS,
    ORDER_FIELDS,
    bind_export_columns,
    drop_header_rows,
    finish_export_rows,
)
from postgauge.plans.scores import author_means
from postgauge.plans.scoring import author_scores, binary_scores, scorable
from postgauge.schemas import BINARY_TASKS, SCORE_TABLES
from postgauge.session import cut_lineage
from postgauge.sources import dumps as D
from postgauge.sources import score_files as SF
from postgauge.sources.sinks import replace_table
from postgauge.sources.snapshots import BUCKETS, bucket_of, merge_rows, read_if_exists, read_snapshot, replace_rows
from postgauge.streaming.store import earlier_batches, replace_partitions, write_batch_rows

log = logging.getLogger(__name__)

SCORE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("c1", T.StringType()),
        T.StructField("c2", T.StringType()),
        T.StructField("c3", T.StringType()),
    ]
)
DUMP_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
# The fixed columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
# Columns of a loaded score table; a row with a NULL path marks a table rebuilt empty.
_LOADED_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [("table_name", T.StringType()), ("task", T.StringType()),
                                      ("path", T.StringType()), ("row_no", T.LongType()),
                                      ("user_id", T.StringType()), ("tweet_id", T.StringType()),
                                      ("score", T.DoubleType()), ("evidence", T.StringType())]]
)


def arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file that has arrived, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- score files: refresh the six tables and the author means ------------------------------


def refresh_score_tables(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, n_buckets: int = 64,
    files_per_batch: int | None = None,
) -> None:
    """Rebuild the matching score table whenever score files land.

    Raw rows are stored by routed table, path bucket and batch ID; every landing of a path
    falls in the same path bucket. Each batch reports its unrouted files and rebuilds only
    the (table, path bucket) partitions it touched, from all rows landed there so far: the
    latest landing of each path, header skipped, fields bound by position. A partition
    rebuilt empty gets a marker row that readers leave out.
    """
    raw, tables, report = f"{out_dir}/_landed", f"{out_dir}/tables", f"{out_dir}/unrouted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("table_name", SF.route(F.col("path")))
        routed = routed.withColumn("pbucket", bucket_of(["path"], n_buckets)).persist()
        write_batch_rows(routed, raw, batch_id, ("table_name", "pbucket"))
        unrouted = routed.where(F.col("table_name") == "other").select("path", "landed_at").distinct()
        write_batch_rows(unrouted, report, batch_id)
        pairs = routed.where(F.col("table_name") != "other").select("table_name", "pbucket").distinct()
        touched = sorted((r["table_name"], int(r["pbucket"])) for r in pairs.collect())
        routed.unpersist()
        if not touched:
            return
        pairs = spark.createDataFrame(touched, "table_name string, pbucket int")
        rows = (
            spark.read.parquet(raw)
            .where(F.col("table_name").isin(sorted({t for t, _ in touched}))
                   & F.col("pbucket").isin(sorted({b for _, b in touched})))
            .join(F.broadcast(pairs), ["table_name", "pbucket"], "left_semi")
            .select(*SCORE_FILE_SCHEMA.fieldNames())
        )
        loaded = SF.load_score_rows(rows).withColumn("pbucket", bucket_of(["path"], n_buckets))
        markers = pairs.select(
            "table_name", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _LOADED_SCHEMA.fields[1:]], "pbucket"
        )
        replace_partitions(loaded.unionByName(markers), tables, ["table_name", "pbucket"])
        log.info("batch %d rebuilt %d table partitions", batch_id, len(touched))

    run_available(arrivals(spark, landing, SCORE_FILE_SCHEMA, files_per_batch), handle, checkpoint)


def stored_score_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    tables = read_if_exists(spark, f"{out_dir}/tables")
    if tables is None:
        return spark.createDataFrame([], "table_name string, task string, path string, row_no bigint, "
                                         "user_id string, tweet_id string, score double, evidence string")
    return tables.where(F.col("path").isNotNull()).select(*SF.LOADED_COLUMNS)


def _merge_landing_index(rows: DataFrame) -> DataFrame:
    """One row per path: its latest landing and the user buckets that landing's rows fall
    in (a landing split over several batches unions its buckets)."""
    per_landing = rows.groupBy("path", "landed_at", "table_name").agg(
        F.array_distinct(F.flatten(F.collect_list("ubuckets"))).alias("ubuckets")
    )
    latest = per_landing.groupBy("path").agg(
        F.max_by(F.struct("landed_at", "table_name", "ubuckets"), F.col("landed_at")).alias("_l")
    )
    return latest.select("path", "_l.landed_at", "_l.table_name", "_l.ubuckets")


def _touched_pairs(index: DataFrame | None, paths: DataFrame) -> set[tuple[str, int]]:
    """(table, user bucket) pairs of the given paths' current landings in the index."""
    if index is None:
        return set()
    hit = index.join(paths, "path", "left_semi").select("table_name", F.explode("ubuckets").alias("ubucket"))
    return {(r["table_name"], int(r["ubucket"])) for r in hit.distinct().collect()}


def stream_author_means(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, n_buckets: int = 64,
    files_per_batch: int | None = None,
) -> None:
    """Keep each author's mean post score per task current as score files land.

    Raw post-score rows are stored by table, user bucket and batch. A small landing index
    keeps, per path, its latest landing and the user buckets that landing touches. A batch
    recomputes only the buckets of its new landings and of the landings they replace
    (which retracts the replaced rows), from the current post scores, never from rounded
    means, and rewrites just those partitions of the stored table. A bucket left without
    authors is rewritten with a marker row, so nothing stale survives.
    """
    raw, index_path, means = f"{out_dir}/_landed", f"{out_dir}/_landings", f"{out_dir}/author_means"

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("table_name", SF.route(F.col("path")))
        routed = routed.where(F.startswith(F.col("table_name"), F.lit("tweets_")))
        routed = routed.withColumn("ubucket", bucket_of(["c1"], n_buckets)).persist()
        write_batch_rows(routed, raw, batch_id, ("table_name", "ubucket"))
        landings = routed.groupBy("path", "landed_at", "table_name").agg(F.collect_set("ubucket").alias("ubuckets"))
        paths = landings.select("path").distinct()
        known = earlier_batches(spark, index_path, batch_id)
        known = None if known is None else _merge_landing_index(known)
        merged = landings if known is None else known.unionByName(landings)
        merged = cut_lineage(_merge_landing_index(merged))
        touched = _touched_pairs(known, paths) | _touched_pairs(merged, paths)
        if not touched:
            routed.unpersist()
            return
        pairs = spark.createDataFrame(sorted(touched), "table_name string, ubucket int")
        tables = sorted({t for t, _ in touched})
        buckets = sorted({b for _, b in touched})
        rows = (
            spark.read.parquet(raw)
            .where(F.col("table_name").isin(tables) & F.col("ubucket").isin(buckets))
            .join(F.broadcast(pairs), ["table_name", "ubucket"], "left_semi")
        )
        current = rows.join(merged.select("path", "landed_at"), ["path", "landed_at"], "left_semi").select(*SCORE_FILE_SCHEMA.fieldNames())
        fresh = author_means(SF.post_score_rows(SF.load_score_rows(current)))
        fresh = fresh.withColumn("ubucket", bucket_of(["user_id"], n_buckets))
        markers = pairs.select(
            F.element_at(F.split("table_name", "_"), -1).alias("task"),
            F.lit(None).cast("string").alias("user_id"),
            F.lit(0).cast("long").alias("n_posts"),
            F.lit(0).cast("long").alias("n_scored"),
            F.lit(None).cast("double").alias("score"),
            "ubucket",
        )
        replace_partitions(fresh.unionByName(markers), means, ["task", "ubucket"])
        # Last: a replay after a failure must still find which buckets the replaced landings touched.
        write_batch_rows(landings, index_path, batch_id)
        routed.unpersist()

    run_available(arrivals(spark, landing, SCORE_FILE_SCHEMA, files_per_batch), handle, checkpoint)


def stored_author_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored means, marker rows of empty buckets left out."""
    stored = spark.read.parquet(f"{out_dir}/author_means").where(F.col("user_id").isNotNull())
    return stored.select("task", "user_id", "n_posts", "n_scored", "score")


# --- timeline dumps: keep the decoded post table current -----------------------------------


def _newest_posts(copies: DataFrame) -> DataFrame:
    return D.latest_copy(copies, columns=tuple(D.POST_COLUMNS)).select(*D.POST_COLUMNS)


def stream_timeline(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, n_buckets: int = BUCKETS, files_per_batch: int | None = None
) -> None:
    """Decode dumps as they arrive: quarantine rejected dumps and merge the posts into the stored
    table, of each the copy fetched last, however late an older one arrives."""
    quarantine, posts = f"{out_dir}/quarantine", f"{out_dir}/posts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = D.classify_dumps(batch).drop("body").persist()
        rejected = classified.where(F.col("reject_reason").isNotNull()).select(
            "path", "fetched_at", F.col("reject_reason").alias("reason")
        )
        write_batch_rows(rejected, quarantine, batch_id)
        pages = D.pages_of(classified, D.POST_PAGE)
        merge_rows(_newest_posts(D.flatten_posts(pages)), posts, batch_id, ["post_id"], _newest_posts, n_buckets)
        classified.unpersist()

    run_available(arrivals(spark, landing, DUMP_SCHEMA, files_per_batch), handle, checkpoint)


def stored_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored posts, one row per post ID."""
    return read_snapshot(spark, f"{out_dir}/posts")


# --- export rows: keep the cleaned export table current ------------------------------------


def _keep_smallest(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("source")
        .agg(F.min(F.struct(*ORDER_FIELDS)).alias("_r"))
        .select("source", *[F.col("_r")[c].alias(c) for c in ORDER_FIELDS])
    )


def stream_exports(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, n_buckets: int = BUCKETS, files_per_batch: int | None = None
) -> None:
    """Merge arriving export rows into the stored ones, of each source only the smallest by the
    clean-up order, so arrival order does not matter."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_rows(bind_export_columns(batch), f"{out_dir}/kept_by_source", batch_id, ["source"], _keep_smallest, n_buckets)

    run_available(arrivals(spark, landing, EXPORT_SCHEMA, files_per_batch), handle, checkpoint)


def stored_clean_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned export table: one row per source, header lines dropped, links extracted."""
    kept = read_snapshot(spark, f"{out_dir}/kept_by_source")
    return finish_export_rows(drop_header_rows(kept)).select(*CLEAN_COLUMNS)


# --- scoring that survives restarts ---------------------------------------------------------

def resume_scoring(
    spark: SparkSession, landing: str, weights: DataFrame, out_dir: str, checkpoint: str,
    tasks: list[str] = BINARY_TASKS, n_buckets: int = BUCKETS, files_per_batch: int | None = None,
) -> None:
    """Score decoded posts as they arrive and keep the author results beside the post scores.

    Posts that an earlier batch has scored are skipped. Scores and texts lie in buckets of authors,
    and the means and evidence of the authors in a batch's buckets are computed anew from all of
    their stored post scores."""
    scores, texts, authors = (f"{out_dir}/{name}" for name in ("post_scores", "post_texts", "author_scores"))
    schema = T.StructType(
        [T.StructField(c, t) for c, t in [("post_id", T.StringType()), ("author_id", T.StringType()),
                                          ("created_at", T.TimestampType()), ("text", T.StringType())]]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = scorable(batch).where(F.col("post_id").isNotNull())
        posts = posts.groupBy("post_id").agg(F.min(F.struct("author_id", "text")).alias("_p")).select("post_id", "_p.*")
        done = read_snapshot(spark, scores, before=batch_id)
        if done is not None:
            posts = posts.join(done.select("post_id").distinct(), "post_id", "left_anti")
        posts = cut_lineage(posts)
        merge_rows(posts, texts, batch_id, ["author_id"], n_buckets=n_buckets)
        merge_rows(binary_scores(posts, weights, tasks), scores, batch_id, ["author_id"], n_buckets=n_buckets)
        touched = [r.bucket for r in posts.select(bucket_of(["author_id"], n_buckets).alias("bucket")).distinct().collect()]
        if touched:
            fresh = author_scores(read_snapshot(spark, scores, buckets=touched), read_snapshot(spark, texts, buckets=touched))
            replace_rows(fresh, authors, batch_id, ["author_id"], n_buckets)

    run_available(arrivals(spark, landing, schema, files_per_batch), handle, checkpoint)


def stored_post_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored post scores, one row per task and post."""
    return read_snapshot(spark, f"{out_dir}/post_scores").select("task", "post_id", "author_id", "score")


def stored_author_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored means and evidence of every author with a scored post."""
    return read_snapshot(spark, f"{out_dir}/author_scores")


# --- score files landing as CSV files in a bucket folder -----------------------------------


def refresh_on_arrival(
    spark: SparkSession, bucket_root: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Reload a score table whenever one of its CSV files lands below ``bucket_root``.

    A ``binaryFile`` stream lists the new files (paths and times only; contents are not
    read). Each batch routes the paths, reports the unrouted ones, and replaces every
    touched table once with the whole of its folder, read with its positional schema. The
    file source notices new paths only, so a file that is rewritten must land under a new
    name to be seen again.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    reader = reader.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(bucket_root).select("path", "modificationTime")
    report = f"{out_dir}/unrouted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("table_name", SF.route(F.col("path"))).persist()
        write_batch_rows(routed.where(F.col("table_name") == "other"), report, batch_id)
        touched = {r["table_name"] for r in routed.select("table_name").distinct().collect()}
        routed.unpersist()
        for table in [t for t in SCORE_TABLES if t in touched]:
            replace_table(SF.read_score_csvs(spark, bucket_root, table), f"{out_dir}/{table}")
            log.info("batch %d reloaded %s", batch_id, table)

    run_available(files, handle, checkpoint)
