"""Packing documents into fixed-length token sequences along a space-filling curve.

Similar documents lie near each other on the curve, so a sequence holds related texts. Each
document becomes a vector of hashed byte pairs, projected to three dimensions; the Hilbert key of
that point orders the corpus. Texts are shuffled once, by ranges of the key, and encoded where they
are packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.vocab import encode_whole, load_encoder, vocabulary_path
from postgauge.tables import read_table

DIMENSIONS = 3
#: Bits for each dimension of the curve; the key of 3 x 16 bits fits a long.
BITS = 16
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (rows, one column per dimension, each below 2^bits) on a
    Hilbert curve: neighbours on the curve differ by one in one coordinate."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # from the largest cube down, undo each cube's turn and mirror
        bit, below = 1 << level, (1 << level) - 1
        for k in range(n):
            set_ = (x[k] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = (key << 1) | ((x[k] >> level) & 1)
    return key


_DIRECTIONS = np.random.default_rng(5).standard_normal((DIMENSIONS, 1 << 16)).astype(np.float32)


def _project(text: str | None) -> list[float]:
    """Mean direction of a text's byte pairs: the projection of its hashed count vector."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(raw) < 2:
        return [0.0] * DIMENSIONS
    sums = np.zeros(DIMENSIONS)
    for a in range(0, len(raw) - 1, 1 << 20):
        part = raw[a : a + (1 << 20) + 1].astype(np.uint16)
        pairs = (part[:-1] << 8) | part[1:]
        sums += [d[pairs].sum(dtype=np.float64) for d in _DIRECTIONS]
    return list(sums / (len(raw) - 1))


def curve_key(text: Column) -> Column:
    """The Hilbert key of each text; null and one-byte texts share the curve's middle."""

    @F.pandas_udf("long")
    def key(texts: pd.Series) -> pd.Series:
        points = np.array([_project(t) for t in texts]).reshape(-1, DIMENSIONS)
        cells = np.clip((points + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1)
        return pd.Series(hilbert_keys(cells), dtype="int64")

    return key(text)


def pack_documents(docs: DataFrame, path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``length`` tokens.

    Every document is encoded whole, followed by ``end_id``; documents follow each other along the
    curve and are cut only where a sequence is full, so only the last sequence of a task has
    padding. Returns one row per piece: ``doc_id, start`` (the document's tokens before the piece),
    ``length, ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens, sequence_id, offset``.
    Null and empty texts are documents of the end token alone; repeated rows are packed each.
    Further columns of ``docs`` are ignored.
    """
    columns = [c.strip().split(" ")[0] for c in PIECE_SCHEMA.split(",")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        sequence, used = TaskContext.get().partitionId() << 40, 0
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode_whole(encode, text.as_py()), end_id).astype("<u4")
                at = 0
                while at < len(ids):
                    take = min(length - used, len(ids) - at)
                    rows.append((doc_id, at, take, ids[at : at + take].tobytes(), len(ids), sequence, used))
                    at, used = at + take, used + take
                    if used == length:
                        sequence, used = sequence + 1, 0
                held += len(ids)
                if held > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    types = [pa.binary() if c == "ids" else pa.int64() for c in columns]
    keyed = docs.select(F.col("doc_id").cast("long"), "text", curve_key(F.col("text")).alias("key"))
    # The id and a hash of the text split a group of copies over many ranges.
    order = ["key", "doc_id", F.xxhash64("text")]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
