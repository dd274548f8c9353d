"""Cross-entropy difference: how much more a text resembles a target corpus than the whole corpus.

Two bigram models with the same vocabulary and smoothing are counted over the corpus, one on trusted
documents, one on all. A document's score is the mean over its tokens of the background loss less the
target loss, in nats: above zero, the target model predicts the text better.

Every pair of neighbouring tokens is counted exactly. Texts are encoded once and stored in blocks. A block
sends each of its distinct pairs once to be summed over the corpus, and gets the sums back, so no
machine holds the whole table of pairs and a pair found everywhere is one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.frames import broadcast_small
from postgauge.llm.vocab import encode_spliced, load_encoder, vocabulary_path
from postgauge.session import cut_lineage, run_folder
from postgauge.tables import read_table

#: Smoothing takes the vocabulary to have this many tokens, or more if higher ids occur.
VOCABULARY = 1 << 16
#: Pairs are summed in at least so many buckets, and in one for so many tokens of the corpus.
BUCKETS, BUCKET_TOKENS = 256, 1 << 23


def store_blocks(docs: DataFrame, path: str, block_tokens: int) -> DataFrame:
    """The encoded texts of ``docs`` (``doc_id, text, is_target``), stored in rows of about ``block_tokens``.

    A text is one piece or, if long, several; ``row`` tells whose they are. ``ids`` holds for each piece
    the token before it (0 at a text's start), then its own ``sizes`` tokens, all ids raised by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        pieces, ids, held, id_type = [], [], 0, pa.null()

        def block() -> pa.RecordBatch:
            rows, doc_ids, targets, sizes = map(list, zip(*pieces))
            packed = pa.compress(np.concatenate(ids).astype("<u4").tobytes(), "zstd", asbytes=True)
            lists = [pa.array([rows], pa.list_(pa.int64())), pa.array([doc_ids], pa.list_(id_type)), pa.array([targets], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*lists, pa.array([packed], pa.binary())], ["row", "doc_id", "is_target", "sizes", "ids"])

        for batch in batches:
            id_type = batch.schema.field(1).type
            for row, doc_id, is_target, text in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                text, last = text.as_py(), 0
                for own in encode_spliced(encode, text) if text else [np.empty(0, np.uint32)]:
                    own = own.astype(np.int64) + 1
                    pieces.append((row, doc_id, is_target, len(own)))
                    ids += [np.array([last]), own]
                    last, held = own[-1] if len(own) else last, held + len(own) + 1
                    if held >= block_tokens:
                        yield block()
                        pieces, ids, held = [], [], 0
        if pieces:
            yield block()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "is_target", "text")
    packed = rows.mapInArrow(pack, f"row array<long>, doc_id array<{kind}>, is_target array<boolean>, sizes array<long>, ids binary")
    folder = run_folder(docs.sparkSession, "token-blocks")
    packed.select(F.monotonically_increasing_id().alias("block"), "*").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _tokens(sizes: np.ndarray, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each token of a block, and the one before it."""
    ids = np.frombuffer(pa.decompress(packed, 4 * int((sizes + 1).sum()), "zstd"), "<u4")
    inner = np.ones(len(ids), bool)
    inner[np.cumsum(sizes + 1) - sizes - 1] = False
    at = np.flatnonzero(inner)
    return ids[at], ids[at - 1]


def _distinct_pairs(own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the distinct pairs, and each token's place among them. An odd factor maps pairs
    one to one to keys, and spreads them evenly."""
    return np.unique((before.astype(np.uint64) << np.uint64(32) | own) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``block, is_target, sizes, ids`` of stored blocks, a block at a time."""
    for batch in batches:
        for block, targets, sizes, packed in zip(*(batch.column(k) for k in range(4))):
            yield block.as_py(), targets.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy(), packed.as_py()


def count_tokens(blocks: DataFrame) -> np.ndarray:
    """How often each token occurs in the target and in everything; at 0, the number of texts with tokens.
    At most one row per token of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, VOCABULARY), np.int64)
        for _, targets, sizes, packed in _rows(batches):
            own, before = _tokens(sizes, packed)
            good = np.repeat(targets, sizes)
            sums = np.pad(sums, ((0, 0), (0, max(0, int(own.max(initial=0)) + 1 - sums.shape[1]))))
            for k, chosen in enumerate((good, slice(None))):
                sums[k] += np.bincount(own[chosen], minlength=sums.shape[1])
                sums[k, 0] += np.count_nonzero(before[chosen] == 0)
        used = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["token", "target", "everything"])

    counted = blocks.select("block", "is_target", "sizes", "ids").mapInArrow(count, "token long, target long, everything long")
    found = counted.groupBy("token").agg(F.sum("target").alias("target"), F.sum("everything").alias("everything")).toArrow()
    tokens = found["token"].to_numpy()
    counts = np.zeros((2, max(VOCABULARY, int(tokens.max(initial=0)) + 1)))
    counts[0, tokens], counts[1, tokens] = found["target"].to_numpy(), found["everything"].to_numpy()
    return counts


def _joined(column: pa.ChunkedArray, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_pairs(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket the corpus-wide counts of the block's distinct pairs, by key
    (``block, bucket, target, everything``). ``buckets`` is a power of two."""
    width = np.uint64((1 << 64) // buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, targets, sizes, packed in _rows(batches):
            keys, places = _distinct_pairs(*_tokens(sizes, packed))
            good = np.bincount(places, np.repeat(targets, sizes), len(keys)).astype("<i8")
            everything = np.bincount(places, minlength=len(keys)).astype("<i8")
            cuts = [0, *np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * width), len(keys)]
            used = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
            parts = [pa.array([x[cuts[k] : cuts[k + 1]].tobytes() for k in used], pa.binary()) for x in (keys, good, everything)]
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(used), pa.int64()), pa.array(used, pa.int64()), *parts], ["block", "bucket", "keys", "target", "everything"])

    def add(found: pa.Table) -> pa.Table:
        places = np.unique(_joined(found["keys"], "<u8"), return_inverse=True)[1]
        ends = np.cumsum([len(x) // 8 for x in found["keys"].to_pylist()])[:-1]
        sums = [np.bincount(places, _joined(found[name])).astype("<i8")[places] for name in ("target", "everything")]
        parts = [pa.array([x.tobytes() for x in np.split(s, ends)], pa.binary()) for s in sums]
        return pa.table([found["block"], found["bucket"], *parts], ["block", "bucket", "target", "everything"])

    counted = blocks.select("block", "is_target", "sizes", "ids").mapInArrow(count, "block long, bucket long, keys binary, target binary, everything binary")
    return counted.groupBy("bucket").applyInArrow(add, "block long, bucket long, target binary, everything binary")


def score_documents(docs: DataFrame, trusted: DataFrame, path: str, strength: float = 5.0, block_tokens: int = 1 << 20) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` for every row of ``docs``.

    ``trusted`` lists the ``doc_id`` of the target's documents. Losses are means per token. Texts
    without tokens, and null texts, have losses and score 0. Without any trusted document the target
    model knows nothing and the score only tells how common a text's tokens are. Other columns are
    ignored. Pairs are smoothed by single tokens, which weigh as much as ``strength`` occurrences.
    """
    chosen = cut_lineage(trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct())
    marked = docs.select("doc_id", "text").join(broadcast_small(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    blocks = store_blocks(marked.select("doc_id", "text", F.col("trusted_id").isNotNull().alias("is_target")), path, block_tokens)
    counts = count_tokens(blocks)
    totals = counts[:, 1:].sum(axis=1, keepdims=True)
    single = (counts + 0.1) / (totals + 0.1 * counts.shape[1])
    buckets = max(BUCKETS, 1 << int(totals[1, 0] // BUCKET_TOKENS).bit_length())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def losses(block: pa.Table, pairs: pa.Table) -> pa.Table:
        row, doc_id, sizes = (block[name].combine_chunks().flatten() for name in ("row", "doc_id", "sizes"))
        n = sizes.to_numpy()
        own, before = _tokens(n, block["ids"][0].as_py())
        places, pairs = _distinct_pairs(own, before)[1], pairs.sort_by("bucket")
        piece, sums = np.repeat(np.arange(len(n)), n), []
        for k, name in enumerate(("target", "everything")):
            loss = -np.log((_joined(pairs[name])[places] + strength * single[k, own]) / (counts[k, before] + strength))
            sums.append(pa.array(np.bincount(piece, loss, len(n))))
        return pa.table([row, doc_id, sizes, *sums], ["row", "doc_id", "n", "target", "background"])

    pieces = blocks.select("block", "row", "doc_id", "sizes", "ids").groupBy("block").cogroup(count_pairs(blocks, buckets).groupBy("block")).applyInArrow(losses, f"row long, doc_id {kind}, n long, target double, background double")
    whole = pieces.groupBy("row").agg(F.first("doc_id").alias("doc_id"), *[F.sum(x).alias(x) for x in ("n", "target", "background")])
    mean = [(F.col(x) / F.greatest("n", F.lit(1))).alias(f"{x}_loss") for x in ("target", "background")]
    return whole.select("doc_id", F.col("n").alias("n_tokens"), *mean).withColumn("score", F.col("background_loss") - F.col("target_loss"))


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document resembles those rated good than the whole corpus."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, good, vocabulary_path("byte_bpe_50k.json"))
