"""Row and non-NULL counts of a job's stages, for logging a pipeline's shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_counts(stage: str, df: DataFrame) -> DataFrame:
    """One aggregate over ``df``: ``(stage, column_name, n)`` for ``*`` (rows) and every
    column (non-NULL values; empty strings count as values)."""
    counts = df.agg(F.count(F.lit(1)).alias("*"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n"))
               for c in ["*", *df.columns]]
    return counts.select(F.inline(F.array(*entries)))


def table_audit(stages: dict[str, DataFrame]) -> DataFrame:
    """Counts of every stage, as one union of per-stage aggregates (each is partial per
    partition, then merged), so the audit runs as a single job."""
    return reduce(DataFrame.unionByName, [stage_counts(name, df) for name, df in stages.items()])
