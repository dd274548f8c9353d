"""From raw documents to packed training sequences, stage by stage.

Every stage but the last takes and returns the columns of ``documents``. Stages are written as
Parquet and read again, so a failed run loses one stage at most and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgauge.llm.languages import keep_identified
from postgauge.llm.mixing import mix_documents
from postgauge.llm.packing import pack_documents
from postgauge.llm.secret_scan import mask_live_secrets
from postgauge.llm.similar_texts import keep_one_of_each_group
from postgauge.llm.vocab import vocabulary_path
from postgauge.session import run_folder
from postgauge.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group alike in 80 % of their five-word shingles."""
    return keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials in the texts."""
    return mask_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack neighbours into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
