"""Stored tables that readers only ever see whole, each row once.

The rows of a table lie in buckets, by a hash of their key. A change writes the buckets it touches to
new folders and then a manifest, a single small file that names the folder of every bucket. Readers
follow the newest manifest, so a change cut short anywhere leaves the earlier version in force, and
repeating it replaces what it had written. Folders that no manifest in use names may be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(columns: list[str], n_buckets: int):
    """The bucket of a row, from a hash of its key columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(n_buckets)).cast("int")


def write_parquet(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df``, replacing only the partitions that it holds. Rows are brought together by partition
    first: a partition gets as many files as its size asks for, however many tasks made its rows."""
    if partition_cols:
        df = df.hint("rebalance", *[F.col(c) for c in partition_cols])
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def bucket_versions(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, dict[int, int]]:
    """The newest version of a table (older than ``before``, if given), and which version wrote each of its
    buckets; -1 and nothing if there is none. Folder names tell the versions, so only one manifest is read."""
    manifests = read_if_exists(spark, f"{path}/manifests", "bucket int, written long, version long")
    versions = [int(re.search(r"/version=(\d+)/[^/]*$", f)[1]) for f in manifests.inputFiles()] if manifests is not None else []
    newest = max((v for v in versions if before is None or v < before), default=-1)
    if newest < 0:
        return -1, {}
    return newest, {r.bucket: r.written for r in manifests.where(F.col("version") == newest).collect()}


def read_snapshot(spark: SparkSession, path: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
    """The rows of the newest version (older than ``before``), of all buckets or those named; None without any."""
    return _read_buckets(spark, path, bucket_versions(spark, path, before)[1], buckets)


def _read_buckets(spark: SparkSession, path: str, written: dict[int, int], buckets: list[int] | None) -> DataFrame | None:
    folders = [f"{path}/rows/written={v}/bucket={b}" for b, v in written.items() if buckets is None or b in buckets]
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop("written", "bucket") if folders else None


def merge_rows(
    rows: DataFrame, path: str, version: int, key: list[str], merge: Callable[[DataFrame], DataFrame] | None = None, n_buckets: int = BUCKETS
) -> None:
    """Add ``rows`` to the table as ``version``. ``merge`` makes one set of rows out of a bucket's stored rows
    and the new ones, and must keep some row of every bucket; without it, all are kept. Repeating a
    version that readers see already changes nothing."""
    spark = rows.sparkSession
    newest, written = bucket_versions(spark, path)
    if newest >= version:
        return
    rows = rows.persist()
    touched = [r.bucket for r in rows.select(bucket_of(key, n_buckets).alias("bucket")).distinct().collect()]
    stored = _read_buckets(spark, path, written, touched)
    both = rows if stored is None else stored.unionByName(rows)
    if touched:
        _write_version(merge(both) if merge else both, path, version, key, n_buckets, touched, written)
    rows.unpersist()


def replace_rows(rows: DataFrame, path: str, version: int, key: list[str], n_buckets: int = BUCKETS, whole: bool = False) -> None:
    """Put ``rows`` in the place of the buckets they fall in, or, if ``whole``, of the whole table."""
    spark = rows.sparkSession
    newest, written = bucket_versions(spark, path)
    if newest >= version:
        return
    rows = rows.persist()
    touched = [r.bucket for r in rows.select(bucket_of(key, n_buckets).alias("bucket")).distinct().collect()]
    if touched:
        _write_version(rows, path, version, key, n_buckets, touched, {} if whole else written)
    rows.unpersist()


def _write_version(rows: DataFrame, path: str, version: int, key: list[str], n_buckets: int, touched: list[int], written: dict[int, int]) -> None:
    write_parquet(rows.withColumn("bucket", bucket_of(key, n_buckets)), f"{path}/rows/written={version}", ("bucket",))
    manifest = sorted((written | dict.fromkeys(touched, version)).items())
    write_parquet(rows.sparkSession.createDataFrame(manifest, "bucket int, written long").coalesce(1), f"{path}/manifests/version={version}")
