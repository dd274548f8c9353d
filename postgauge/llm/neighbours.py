"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a unit vector are quantized by their own centroids, so k centroids each give k * k
cells. A query walks the cells by the sum of its two distances, from a heap, until the cells passed
hold the wanted share of the corpus; their vectors are then ranked by exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgauge.session import cut_lineage
from postgauge.tables import read_table

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector`` of the rows with a vector that has a direction: not null, not zero, and
    without null or non-finite components. Other columns are ignored."""
    v = F.col(vector_column).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("vector"))
    return rows.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    chosen = np.random.default_rng(0).permutation(len(points))[:k]
    centres = points[chosen]
    for _ in range(rounds):
        own = _distances(points, centres).argmin(axis=1)
        members = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, j], len(centres)) for j in range(points.shape[1])], axis=1) if points.shape[1] else centres
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


class MultiIndex:
    """The two codebooks, and the number of indexed vectors in each cell."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        units = _unit(sample)
        self.books = [_centroids(part, centroids) for part in self.halves(units)]
        self.sizes: dict[int, int] = {}

    def halves(self, units: np.ndarray) -> list[np.ndarray]:
        return [units[:, : self.half], units[:, self.half :]]

    def cells(self, units: np.ndarray) -> np.ndarray:
        first, second = (_distances(p, b).argmin(axis=1) for p, b in zip(self.halves(units), self.books))
        return first * len(self.books[1]) + second

    def walk(self, units: np.ndarray, wanted: float) -> list[list[int]]:
        """For each query the non-empty cells in order of distance that together hold ``wanted`` vectors."""
        tables = [_distances(p, b) for p, b in zip(self.halves(units), self.books)]
        orders = [np.argsort(t, axis=1, kind="stable") for t in tables]
        return [self._walk(*(t[q][o[q]] for t, o in zip(tables, orders)), *(o[q] for o in orders), wanted) for q in range(len(units))]

    def _walk(self, near_a, near_b, cell_a, cell_b, wanted) -> list[int]:
        passed, held, heap, seen = [], 0, [(near_a[0] + near_b[0], 0, 0)], {(0, 0)}
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(cell_a[i]) * len(cell_b) + int(cell_b[j])
            if cell in self.sizes:
                passed.append(cell)
                held += self.sizes[cell]
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(cell_a) and b < len(cell_b) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (near_a[a] + near_b[b], a, b))
        return passed


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best (query id, vector id, cosine) of every query among ``vectors``, itself excluded,
    ties to the smaller id. A matrix product finds who may be among them; their cosines are then
    computed one by one, so equal vectors get equal scores."""
    units, norms = _unit(vectors), np.sqrt((vectors**2).sum(axis=1))
    for a in range(0, len(queries), 256):
        rough = _unit(queries[a : a + 256]) @ units.T
        for row, q, query_id in zip(rough, queries[a : a + 256], query_ids[a : a + 256]):
            row[ids == query_id] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -2.0
            near = np.flatnonzero(row >= max(least, -2.0) - 1e-9)
            scores = (vectors[near] * q).sum(axis=1) / (norms[near] * np.sqrt((q**2).sum()))
            for i in np.lexsort((ids[near], -scores))[:k]:
                yield int(query_id), int(ids[near[i]]), float(scores[i])


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    share: float = 0.75,
    centroids: int = 16,
    sample_rows: int = 20_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest found for every query among all other ``vectors`` (``vec_id, vector``).

    ``is_query`` marks the queries. The codebooks are fitted on about ``sample_rows`` vectors; every
    vector is indexed. ``share`` is the part of the corpus that a query's cells must hold before its
    walk ends; vectors without cluster structure need a large one for good recall. Vectors of
    another length than most take no part. Cells are dealt out in blocks of about ``block_rows``
    vectors and as many queries, so a cell holding much of the corpus is many tasks' work. Returns ``query_id, rank,
    vec_id, score``; without any usable vector, no rows.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == lengths[0]["n"])
    total = lengths[0]["count"]
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / total))
    sample = vectors.where(chosen).select("vector").toArrow()["vector"]
    if not len(sample):
        sample = vectors.limit(sample_rows).select("vector").toArrow()["vector"]
    index = MultiIndex(_matrix(sample), centroids)

    @F.pandas_udf("long")
    def cell(column: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_unit(np.stack(column))) if len(column) else [], dtype="int64")

    indexed = cut_lineage(vectors.withColumn("cell", cell("vector")))
    index.sizes = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}

    @F.pandas_udf("array<long>")
    def route(column: pd.Series) -> pd.Series:
        return pd.Series(index.walk(_unit(np.stack(column)), max(share * total, k + 1)) if len(column) else [], dtype=object)

    # Blocks bound what a task holds: a cell's vectors are split over blocks, all queries over parts.
    parts = -(-indexed.where(is_query).count() // block_rows) or 1
    blocks = F.ceil(F.element_at(F.create_map(*[F.lit(x) for c, n in index.sizes.items() for x in (c, n)]), F.col("cell")) / block_rows)
    salt = F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 20))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    dealt = indexed.select("cell", F.pmod(salt, blocks).alias("block"), every_part, "vec_id", "vector")
    routed = indexed.where(is_query).select(F.explode(route("vector")).alias("cell"), "vec_id", "vector")
    routed = routed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    routed = routed.withColumn("part", F.pmod(salt, F.lit(parts)).cast("int"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = list(nearest_in_block(_matrix(left["vector"]), left["vec_id"].to_numpy(), _matrix(right["vector"]), right["vec_id"].to_numpy(), k))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = routed.groupBy("cell", "block", "part").cogroup(dealt.groupBy("cell", "block", "part")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth embedding, by cosine."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
