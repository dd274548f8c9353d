"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in at most two bits.

If two fingerprints differ in two bits or fewer, their upper halves differ in at most one bit or
their lower halves are equal. Every fingerprint is therefore entered under both halves and looks up
the small Hamming ball around its upper half, and those that meet no other fingerprint there are
done. The rest are verified over all 64 bits: two of them are linked exactly if some value lies
within one bit of both. Such a value has at most 65 fingerprints around it, all linked with each
other, so a large group of near copies never has to be compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from postgauge.llm.frames import broadcast_small
from postgauge.llm.similar_texts import connected
from postgauge.session import cut_lineage
from postgauge.tables import read_table

SEED = 42
#: Shingles are counted in stretches of this many, which bounds the working arrays.
STRETCH = 1 << 16


def fingerprint_of(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number: each bit is set that is set in the hashes
    of more than half of all ``width``-word shingles. 0 for texts without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(width, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for a in range(0, len(ends), STRETCH):
        spans = zip(starts[a : a + STRETCH].tolist(), ends[a : a + STRETCH].tolist())
        hashes = np.frombuffer(b"".join([xxh64_digest(line[s:e], SEED) for s, e in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row; a task unpacks one text at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint_of(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, fingerprint long")


def _flipped(value: Column, bits: int) -> Column:
    """``value`` with each of its lower ``bits`` bits changed in turn."""
    return F.array(*[value.bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(bits)])


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``prints`` (``fingerprint``) that differ in one or
    two bits: each group around a value is linked through its smallest member."""
    upper, lower = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))
    # Of two halves that differ in one bit, the one that has it finds the other.
    ball = F.filter(_flipped(upper, 32), lambda x: x < upper)
    own = [F.struct(F.lit(half).alias("half"), x.alias("value"), F.lit(True).alias("entered")) for half, x in enumerate((upper, lower))]
    looked_up = F.transform(ball, lambda x: F.struct(F.lit(0).alias("half"), x.alias("value"), F.lit(False).alias("entered")))
    places = prints.select("fingerprint", F.inline(F.concat(F.array(*own), looked_up)))
    shared = places.groupBy("half", "value").agg(F.count("*").alias("n"), F.max("entered").alias("entered")).where("n > 1 and entered")
    met = places.join(broadcast_small(cut_lineage(shared.select("half", "value"))), ["half", "value"], "left_semi")
    near = met.select("fingerprint").distinct()
    around = near.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), _flipped(F.col("fingerprint"), 64))).alias("value"))
    groups = around.groupBy("value").agg(F.array_sort(F.collect_set("fingerprint")).alias("group")).where(F.size("group") > 1)
    return groups.select(F.col("group")[0].alias("a"), F.explode(F.slice("group", 2, 64)).alias("b")).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. Rows without ``doc_id`` are grouped
    but never give a group its name. Repeated rows return each; further columns are ignored.
    """
    members = cut_lineage(fingerprints(docs))
    prints = cut_lineage(members.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    found = connected(close_fingerprints(prints.select("fingerprint")))
    groups = prints.join(found, F.col("fingerprint") == F.col("node"), "left").where("copies > 1 or node is not null")
    groups = cut_lineage(groups.select(F.col("fingerprint").alias("of"), "first", F.coalesce("component", "fingerprint").alias("group")))
    names = groups.groupBy("group").agg(F.min("first").alias("name"))
    named = broadcast_small(cut_lineage(groups.join(names, "group").select("of", "name")))
    return members.join(named, F.col("fingerprint") == F.col("of"), "left").select("doc_id", "fingerprint", F.coalesce("name", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and the group of near copies it is in."""
    groups = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
