"""Rows that streaming batches add to stored Parquet tables, and tables derived from them.

Rows are written once, under the ID of their batch. A batch that is replayed after a failure
replaces its own rows only, so no write can lose the rows of another batch. Tables derived from
such rows are rewritten partition by partition; a rewrite cut short is made good by the replay,
which derives the partition again. Tables that must hold each key once are snapshots (see
``sources.snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.session import cut_lineage
from postgauge.sources import snapshots


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The stored rows of all batches but ``batch_id``; None if nothing is stored."""
    stored = snapshots.read_if_exists(spark, path)
    return None if stored is None else stored.where(F.col("batch_id") != batch_id).drop("batch_id")


def write_batch_rows(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Store one micro-batch's rows under ``batch_id``; a replay replaces them."""
    snapshots.write_parquet(df.withColumn("batch_id", F.lit(int(batch_id))), path, (*partition_cols, "batch_id"))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Rewrite the partitions present in ``df`` after cutting its lineage."""
    snapshots.write_parquet(cut_lineage(df), path, tuple(partition_cols))
