"""Short codes for vectors: every part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by k-means in whole numbers, so a result does not depend on how the rows
are spread. Most distances are never computed: each part keeps a lower bound of its distance to all
entries but its own, with the round in which the bound was taken. From the history of codebooks
follows how far the entries have moved since, net of detours, and only parts whose own entry is not
surely the nearest are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.frames import broadcast_small
from postgauge.session import cut_lineage
from postgauge.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Whole components must stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 28
STATE = {"codes": "array<short>", "rounds": "array<short>", "bounds": "array<double>", "error": "long"}


def whole_vector(vector: Column) -> Column:
    """``vector`` in whole numbers, or null if it is null or has a null or non-finite component."""
    v = vector.cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(v, lambda x: F.floor(x * SCALE)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def assign_part(x: np.ndarray, code: np.ndarray, taken: np.ndarray, bound: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Bring ``code`` (each row's nearest entry, ties to the lower index) up to date with the last codebook
    of ``history`` (round, entry, component) and return the squared distances. ``bound`` is at most the
    distance to any other entry of the codebook of round ``taken``; both are renewed where they fail."""
    book = history[-1]
    own = ((x - book[code]) ** 2).sum(axis=1)
    moved = np.sqrt(((history - book) ** 2).sum(axis=2).astype(float))
    others = np.stack([np.delete(moved, k, axis=1).max(axis=1, initial=0) for k in range(len(book))], axis=1)
    # The small share of the bound covers rounding in the roots.
    sure = np.sqrt(own) + 1e-9 * bound < bound - others[taken, code]
    again = np.flatnonzero(~sure)
    distances = ((x[again, None] - book) ** 2).sum(axis=2)
    code[again] = nearest = distances.argmin(axis=1)
    every = np.arange(len(again))
    own[again] = distances[every, nearest]
    distances[every, nearest] = np.iinfo(np.int64).max
    bound[again], taken[again] = np.sqrt(distances.min(axis=1)), len(history) - 1
    return own


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with codes for the last codebooks of ``history`` (round, part, entry, component)."""
    (parts, width), names = history.shape[1::2], state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"vector components must stay below {LARGEST // SCALE}")
            codes, taken, bounds = (_matrix(batch[name], parts).copy() for name in ("codes", "rounds", "bounds"))
            error = sum(assign_part(x[:, p], codes[:, p], taken[:, p], bounds[:, p], history[:, p]) for p in range(parts))
            columns = [batch[name] for name in ("vec_id", "label", "vector")]
            yield pa.RecordBatch.from_arrays([*columns, _lists(codes), _lists(taken), _lists(bounds), pa.array(error)], names)

    return state.mapInArrow(assign, state.schema)


def _means(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The next codebooks: each entry the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, width + 1, entries), np.int64)
        for batch in batches:
            x = _matrix(batch["vector"], parts * width).reshape(-1, parts, width)
            codes = _matrix(batch["codes"], parts)
            for p in range(parts):
                for k in range(width):  # exact: a batch's sums stay far below 2^53
                    sums[p, k] += np.bincount(codes[:, p], x[:, p, k], entries).astype(np.int64)
                sums[p, width] += np.bincount(codes[:, p], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    added = state.select("vector", "codes").mapInArrow(add, "place long, total long")
    totals = added.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = np.zeros(parts * (width + 1) * entries, object)
    for row in totals:
        sums[row.place] = int(row.total)
    sums = sums.reshape(parts, width + 1, entries)
    held = sums[:, width, :, None] > 0
    means = sums[:, :width].transpose(0, 2, 1) // np.maximum(sums[:, width, :, None], 1)
    return np.where(held, means, book).astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, error`` of every vector, and the codebooks (part, entry, component).

    ``vectors`` holds ``vec_id, label, vector``, the last in whole numbers. Each codebook starts as the
    parts of the vectors with the smallest ids (fewer than ``entries`` vectors: as many entries) and is
    refitted ``rounds`` times. ``error`` is the squared distance between a vector and what its codes
    stand for. Null vectors, and those of another length than most, take no part. Repeated rows count
    each; rows without id start no codebook before others. Without vectors the codebooks are empty.
    """
    vectors = vectors.select("vec_id", "label", "vector").where("vector is not null")
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0]["n"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == length)
    blank = {"codes": F.lit(0), "rounds": F.lit(0), "bounds": F.lit(0.0)}
    state = vectors.withColumns({name: F.array_repeat(x, parts).cast(STATE[name]) for name, x in blank.items()}).withColumn("error", F.lit(0).cast("long"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, length // parts)
    history = start.transpose(1, 0, 2)[None]
    if not first:
        return state.select("vec_id", "label", "codes", "error"), history[-1]
    before = None
    for _ in range(rounds):
        # Kept for one round; a lost part is computed again from the table, with the same result.
        state = _assigned(state, history).persist()
        history = np.concatenate([history, _means(state, history[-1])[None]])
        if before is not None:
            before.unpersist()
        before = state
    return _assigned(state, history).select("vec_id", "label", "codes", "error"), history[-1]


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codes of sixteen entries, with its error and that of its label."""
    table = read_table(spark, data_dir, "embeddings")
    coded, books = compress_vectors(table.select("vec_id", "label", whole_vector(F.col("embedding")).alias("vector")))
    coded = cut_lineage(coded)
    labels = coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    entries = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(broadcast_small(cut_lineage(labels)), F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", entries.alias("codebooks_sha256")
    )
