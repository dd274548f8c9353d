"""Byte-level audit of input files: the traits that break naive text readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.tables import read_table

#: Byte-order marks of UTF-8 and UTF-16 in either order, and of UTF-32 with the high byte first. That of
#: UTF-32 with the low byte first begins with the one of UTF-16.
BYTE_ORDER_MARKS = ("EFBBBF", "FEFF", "FFFE", "0000FEFF")


def _bytes_equal_to(content: Column, byte: str) -> Column:
    """How often an ASCII ``byte`` occurs. Text functions compare bytes, so broken characters do no harm."""
    rest = F.replace(content.cast("string"), F.lit(byte), F.lit(""))
    return (F.octet_length(content) - F.octet_length(rest)).cast("long")


def byte_traits(files: DataFrame) -> DataFrame:
    """Traits of the raw ``content`` of each file (``path, content``): ``n_bytes``, whether all of it is
    well-formed UTF-8, whether a byte-order mark leads it, and its carriage returns and NUL bytes."""
    content = F.col("content")
    marks = [F.startswith(content, F.unhex(F.lit(mark))) for mark in BYTE_ORDER_MARKS]
    return files.select(
        "path",
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.is_valid_utf8(content.cast("string")).alias("valid_utf8"),
        F.greatest(*marks).alias("has_bom"),
        _bytes_equal_to(content, "\r").alias("carriage_returns"),
        _bytes_equal_to(content, "\x00").alias("nul_bytes"),
    )


def audit_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The traits of every file below ``folder``; Spark's file scan passes over empty ones."""
    return byte_traits(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder))


def audit_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traits of every raw input file, hidden ones included."""
    return byte_traits(read_table(spark, data_dir, "raw_files"))
