"""Global ranks, positions and per-group top-k without funnelling data into one task.

A window with no partition (or partitioned only by a handful of tasks) sorts everything in
one task. The operators here instead split the ordered values into ranges, rank within each
range in parallel, and add the size of all earlier ranges, which comes from a small table of
per-range counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgauge.session import cut_lineage, default_splits


def _n_ranges(df: DataFrame, n_ranges: int | None) -> int:
    return n_ranges or default_splits(df.sparkSession)


def ranged_prefix(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    weight: str | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``_before`` (summed weight of all earlier rows of the same group, by the order)
    and ``_group_total``. Rows must be distinct in (group, order).

    The rows are range-partitioned on (group, order) and checkpointed with their range
    number, so the running sums and the range totals read the same stored ranges instead
    of computing and sampling the input twice. Each range gets its local running sum with a
    window over that range only, and a small (ranges x groups) table of range totals gives
    each range its offset. That table grows with the number of groups, so it carries no
    broadcast hint: adaptive execution broadcasts it when its measured size is small and
    shuffles it otherwise.
    """
    w = F.col(weight) if weight else F.lit(1)
    keyed = df.withColumn("_w", w.cast("long"))
    ranged = keyed.repartitionByRange(_n_ranges(df, n_ranges), *[F.col(g) for g in group_cols], *order_cols)
    ranged = cut_lineage(ranged.withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum("_w").alias("_range_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_range",
        F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy(*group_cols)).alias("_group_total"),
    )
    return (
        ranged.join(offsets, [*group_cols, "_range"])
        .withColumn("_before", F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset", "_w")
    )


def percent_rank_exact(df: DataFrame, group_cols: list[str], value: str, out: str = "percentile") -> DataFrame:
    """``percent_rank`` per group: (r - 1) / (n - 1) with r = 1 + values strictly smaller,
    0 when the group has one value, ties sharing the lower rank. NULL values are left out.

    Equal values are first counted together (map-side combined, so a value held by a third
    of the rows is one row per partition), then the distinct values get their ranks with
    :func:`ranged_prefix`, and the rows pick their rank up by an equi-join on the value.
    """
    rows = df.where(F.col(value).isNotNull())
    counts = rows.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = ranged_prefix(counts, group_cols, [F.col(value)], weight="_c").select(
        *group_cols,
        value,
        F.when(F.col("_group_total") <= 1, F.lit(0.0))
        .otherwise(F.col("_before") / (F.col("_group_total") - 1))
        .alias(out),
    )
    return rows.join(ranked, [*group_cols, value])


def percent_rank_approx(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    out: str = "percentile",
    points: int = 1000,
    accuracy: int = 20000,
) -> DataFrame:
    """Approximate ``percent_rank`` in one aggregation pass, for data too large to rank.

    Each group's ``points + 1`` quantiles come from Spark's mergeable quantile sketch
    (combined map-side). A value's share of smaller values is the share of quantile points
    below it, scaled from n to n - 1 and clipped to [0, 1]. The estimate depends on the
    value alone, so ties agree and larger values never get smaller percentiles; its error
    is at most about 2 * (1 / points + 1 / accuracy).
    """
    rows = df.where(F.col(value).isNotNull())
    probs = F.array(*[F.lit(i / points) for i in range(points + 1)])
    sketch = rows.groupBy(*group_cols).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    )
    below = F.size(F.filter("_q", lambda q: q < F.col(value))) / F.lit(float(points + 1))
    scaled = below * F.col("_n") / (F.col("_n") - 1)
    est = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), scaled)))
    # One sketch per group: broadcast by adaptive execution when the groups are few.
    return rows.join(sketch, group_cols).withColumn(out, est).drop("_q", "_n")


def global_positions(df: DataFrame, order_cols: list[Column], out: str = "position", n_ranges: int | None = None):
    """Number the rows 1..n in the given order (which must be a total order)."""
    pos = ranged_prefix(df, [], order_cols, n_ranges=n_ranges)
    return pos.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before", "_group_total")


def key_batches(keys: DataFrame, key: str, order_cols: list[Column], size: int = 100) -> DataFrame:
    """A request manifest: keys in the given order, in groups of at most ``size``.

    Returns ``batch_no`` (0-based), ``n_keys`` and ``keys`` joined by ','. Every group is
    bounded by ``size``, so collecting a group's keys is safe.
    """
    numbered = global_positions(keys, order_cols, "_p")
    batched = numbered.withColumn("batch_no", F.floor((F.col("_p") - 1) / size).cast("long"))
    return batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_keys"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_p", F.col(key).alias("k")))), lambda s: s["k"]),
            ",",
        ).alias("keys"),
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, out: str = "rank"):
    """The first k rows of each group by the given (total) order, numbered 1..k.

    A ``row_number`` filter is planned as a group limit that also runs before the shuffle,
    so a very large group sends at most k rows per input partition. Without groups the
    top k come from a distributed ``orderBy().limit()`` and only those k rows are numbered.
    """
    if not group_cols:
        head = df.orderBy(*order_cols).limit(k)
        return head.withColumn(out, F.row_number().over(Window.orderBy(*order_cols)))
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
