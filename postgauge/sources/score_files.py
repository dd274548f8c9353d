"""Landed score files: routing to tables, positional binding and quarantine.

A landed score file arrives as rows ``(path, landed_at, row_no, c1, c2, c3)``: the CSV
fields by position, row 1 being the header. A path may land again later; the latest
landing replaces the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgauge.schemas import SCORE_TABLES, score_table_schema

# A score is plain decimal text, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def route(path: Column) -> Column:
    """The first table whose name occurs in the path (case-sensitive), else 'other'."""
    expr = F.lit("other")
    for table in reversed(SCORE_TABLES):
        expr = F.when(F.contains(path, F.lit(table)), F.lit(table)).otherwise(expr)
    return expr


def parse_score(text: Column) -> Column:
    """Decimal text as a double; 'nan', '', NULL or any other text gives NULL."""
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))


def route_files(landed: DataFrame) -> DataFrame:
    """One row per distinct path: its table, number of landings and latest landing."""
    return landed.groupBy("path").agg(
        F.count_distinct("landed_at").alias("landings"), F.max("landed_at").alias("latest_landed_at")
    ).select("path", route(F.col("path")).alias("table_name"), "landings", "latest_landed_at")


def latest_landing(landed: DataFrame) -> DataFrame:
    """Only the rows of each path's latest landing, with ``table_name`` added.

    The latest landing time per path is a small aggregate (one row per path) that is
    joined back; Catalyst broadcasts it when it is small and shuffles otherwise.
    """
    latest = landed.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    return landed.join(latest, ["path", "landed_at"], "left_semi").withColumn("table_name", route(F.col("path")))


def unrouted_files(landed: DataFrame) -> DataFrame:
    """Files that match no table, reported instead of loaded."""
    return route_files(landed).where(F.col("table_name") == "other")


LOADED_COLUMNS = ["table_name", "task", "path", "row_no", "user_id", "tweet_id", "score", "evidence"]


def load_score_rows(landed: DataFrame) -> DataFrame:
    """The six score tables in one long table: latest landing of each file, header
    skipped, fields bound by position. Files routed to 'other' are not loaded."""
    rows = latest_landing(landed).where((F.col("table_name") != "other") & (F.col("row_no") > 1))
    is_post = F.startswith(F.col("table_name"), F.lit("tweets_"))
    return rows.select(
        "table_name",
        F.element_at(F.split("table_name", "_"), -1).alias("task"),
        "path",
        "row_no",
        F.col("c1").alias("user_id"),
        F.when(is_post, F.col("c2")).alias("tweet_id"),
        parse_score(F.when(is_post, F.col("c3")).otherwise(F.col("c2"))).alias("score"),
        F.when(~is_post, F.col("c3")).alias("evidence"),
    )


def post_score_rows(loaded: DataFrame) -> DataFrame:
    """The post-level rows (``tweets_score_*``) of the loaded tables."""
    return loaded.where(F.startswith(F.col("table_name"), F.lit("tweets_")))


def author_score_rows(loaded: DataFrame) -> DataFrame:
    """The author-level rows (``users_score_*``) of the loaded tables."""
    return loaded.where(F.startswith(F.col("table_name"), F.lit("users_")))


def quarantine_rows(landed: DataFrame) -> DataFrame:
    """Data rows that cannot be loaded: in an unrouted file, or with a score that does
    not parse. Only each path's latest landing counts; headers are never listed."""
    rows = latest_landing(landed).where(F.col("row_no") > 1)
    is_post = F.startswith(F.col("table_name"), F.lit("tweets_"))
    field = F.when(is_post, F.col("c3")).otherwise(F.col("c2"))
    reason = F.when(F.col("table_name") == "other", F.lit("unrouted")).when(
        parse_score(field).isNull(), F.lit("bad_score")
    )
    return rows.select("path", "row_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def author_score_history(landed: DataFrame) -> DataFrame:
    """How each stored author score changed across re-landings of its file."""
    rows = landed.where(F.col("row_no") == 2).withColumn("table_name", route(F.col("path")))
    rows = rows.where(F.startswith(F.col("table_name"), F.lit("users_")))
    w = Window.partitionBy("path").orderBy("landed_at")
    return rows.select(
        "path",
        "landed_at",
        F.element_at(F.split("table_name", "_"), -1).alias("task"),
        F.col("c1").alias("user_id"),
        parse_score(F.col("c2")).alias("score"),
        F.row_number().over(w).alias("version"),
    )


def read_score_csvs(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read every CSV below ``<root>/<table>`` with that table's positional schema.

    Headers differ between files, so they are skipped and fields bound by position. The
    quote character doubles as the escape so quoted evidence with commas stays whole.
    """
    return (
        spark.read.schema(score_table_schema(table))
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("nanValue", "nan")
        .csv(f"{root.rstrip('/')}/{table}")
    )
