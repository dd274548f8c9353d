"""Roster files: one account handle per line, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.functions.text import BOM, last_path_segment, strip_bom_and_cr


def is_hidden(file_name) -> F.Column:
    return F.startswith(last_path_segment(file_name), F.lit("."))


def clean_roster_lines(lines: DataFrame) -> DataFrame:
    """Rows ``(file_name, line_no, line)`` to handles: hidden files skipped, one leading
    byte-order mark and one trailing carriage return removed, empty lines dropped. Case and
    repeats stay."""
    return (
        lines.where(~is_hidden(F.col("file_name")))
        .select("file_name", "line_no", strip_bom_and_cr(F.col("line")).alias("handle"))
        .where(F.col("handle").isNotNull() & (F.col("handle") != ""))
    )


def read_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Read every handle file below a folder as ``(file_name, line_no, line)`` rows.

    Files are read whole, one row per file, and split into lines on executors, so line
    numbers are exact; hidden files are dropped by :func:`clean_roster_lines`.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    files = files.select(F.col("_metadata.file_path").alias("file_name"), F.split(F.col("value"), "\n", -1).alias("_l"))
    lines = files.select("file_name", F.size("_l").alias("_n"), F.posexplode("_l").alias("_i", "line"))
    # A file ending in a line break has no line after it.
    lines = lines.where(~((F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")))
    return lines.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def audit_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, byte-order mark, carriage-return lines, control characters, hidden."""
    no_cr = F.regexp_replace(F.col("line"), F.lit("\r\\z"), F.lit(""))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(
            F.bool_or(F.when(F.col("line_no") == 1, F.startswith(F.col("line"), F.lit(BOM)))), F.lit(False)
        ).alias("has_bom"),
        F.count(F.when(F.endswith(F.col("line"), F.lit("\r")), F.lit(1))).alias("crlf_lines"),
        F.coalesce(F.bool_or(F.regexp_like(no_cr, F.lit("[\\x00-\\x1f]"))), F.lit(False)).alias("has_control"),
    ).withColumn("hidden", is_hidden(F.col("file_name")))
