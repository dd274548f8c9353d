"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings every job here assumes (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName("postgauge")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep a stored table between runs write below this
    folder. It must be set by whoever starts the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session has no shared storage to name: its own scratch folder is the shared one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postgauge-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and return it with its lineage
    cut: recomputation after a lost executor starts from the stored copy, and the source
    files it was built from may then be rewritten."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_splits(spark: SparkSession) -> int:
    """How many ranges or buckets to cut data into when the caller does not say: the
    shuffle partition count, but no more than four per core of the cluster."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(shuffle, 4 * spark.sparkContext.defaultParallelism))
