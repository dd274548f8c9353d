"""Mixing the sources of a corpus to target weights.

Every source gets a target in words; the source's repetition rate is its target over its size. Each
document is taken floor(rate) times, plus once more by a hash-seeded coin that falls with a
probability of the rate's fraction. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgauge.llm.frames import broadcast_small, word_count
from postgauge.session import cut_lineage
from postgauge.tables import read_table

WEIGHTS = (3, 1, 2)
#: Coins are thrown with this many seeds, and each source keeps the seed that brings it nearest its target.
SEEDS = 16


def source_targets(sizes: DataFrame, total: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets for ``sizes`` (``source, source_size``, a row per source).

    Sources in code-point order, null last, take the ``weights`` in turn and share ``total`` times
    the corpus. No source gets more than ``most`` times its own size; what it leaves is shared by
    weight among the others. Capped sources are those with the smallest room per weight, so one
    ordered pass finds the share per weight of all others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    room = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    room = room.withColumn("room", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    from_here = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total - F.sum("room").over(everything) + F.sum("room").over(from_here)
    shared = room.withColumn("share", left / F.sum("weight").over(from_here))
    target = F.least("room", F.max("share").over(everything) * F.col("weight"))
    return shared.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def _extra(doc_id: Column, seed: Column | int, fraction: Column) -> Column:
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return (F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) < fraction * float(1 << 40)).cast("long")


def mixing_rates(sized: DataFrame) -> DataFrame:
    """``source, source_size, target, rate, seed`` for stored rows of ``doc_id, source, size``."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = cut_lineage(source_targets(sizes).withColumn("rate", rate))
    fraction = F.col("rate") - F.floor("rate")
    rated = sized.join(broadcast_small(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
    tries = [F.sum(F.col("size") * _extra(F.col("doc_id"), k, fraction)).alias(f"try{k}") for k in range(SEEDS)]
    drawn = rated.groupBy("source", "source_size", "target", "rate").agg(*tries)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"try{k}") - wanted).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    return drawn.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))


def _rated(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its size, its source's figures and ``copies``."""
    sized = docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size"))
    rates = cut_lineage(mixing_rates(cut_lineage(sized))).withColumnRenamed("source", "name")
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"))
    rated = rows.join(broadcast_small(rates), F.col("row.source").eqNullSafe(F.col("name")))
    copies = F.floor("rate") + _extra(F.col("row.doc_id").cast("long"), F.col("seed"), F.col("rate") - F.floor("rate"))
    return rated.withColumn("copies", copies.cast("int"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, each as often as the mix takes it: 0, 1 or 2 times.

    Null texts have no words and no part in the targets; a null source is a source of its own. The
    same rows always give the same mix. Repeated rows share their coin.
    """
    return _rated(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def documents_in_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    rated = _rated(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return rated.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
