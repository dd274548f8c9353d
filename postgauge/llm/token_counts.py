"""Token counts of whole texts for a public vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.vocab import encode_spliced, load_encoder, vocabulary_path
from postgauge.tables import read_table


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each text under the vocabulary file ``path``; 0 for null and empty texts.

    Long texts are encoded in overlapping chunks joined at places where both encodings must agree,
    so the count equals that of one call while memory stays bounded by a chunk.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = load_encoder(path)
        for texts in batches:
            yield pd.Series([sum(map(len, encode_spliced(encode, t))) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``, repeated rows included.

    Null texts count as empty. Further columns of ``docs`` are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
