"""Quality rules over whole documents, and a verdict by a hashed n-gram log-likelihood ratio.

Words and word pairs fall into hashed buckets. Two multinomials over the buckets are counted, one on
trusted documents, one on the whole corpus; a document's score is the mean log ratio of its n-grams,
so its length does not matter. Everything is DataFrame code on the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postgauge.llm.frames import BLANKS, broadcast_small
from postgauge.session import cut_lineage
from postgauge.tables import read_table

BUCKETS = 1 << 16
#: A repeated window is this many words long; ``_repeated_words`` doubles its hashes up to it.
WINDOW = 8


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of each element with the one ``step`` places on."""
    n = F.size(hashes) - step
    return F.when(n > 0, F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, step + 1, n), lambda a, b: F.xxhash64(a, b))).otherwise(
        F.array().cast("array<long>")
    )


def _repeated_words(windows: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more. Documents without any such
    window, nearly all, are settled by counting distinct hashes."""
    n = F.size(windows)
    placed = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(1), n).alias("at")))
    neighbours = F.zip_with(
        F.slice(placed, 1, n - 1),
        F.slice(placed, 2, n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(neighbours)))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words"), at.alias("last")),
        lambda acc: acc["words"],
    )
    return F.when(F.size(F.array_distinct(windows)) == n, 0).otherwise(covered)


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """``docs`` with the hashes of its words and of its word pairs."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"[{BLANKS}]+"), "")
    hashed = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    return hashed.withColumn("_pairs", _joined(F.col("_words"), 1))


def _bucket(x: Column) -> Column:
    return F.pmod(x, F.lit(BUCKETS))


def _known_ids(trusted: DataFrame) -> DataFrame:
    """A stored table of the distinct ``trusted_id``, a quarter of them marked as ``held_out``."""
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    return cut_lineage(ids.withColumn("held_out", F.pmod(F.xxhash64("trusted_id", F.lit(5)), F.lit(4)) == 0))


def bucket_weights(docs: DataFrame, chosen: DataFrame, smoothing: float = 1.0) -> list[float]:
    """Log ratio of each bucket's share among ``chosen`` documents (``trusted_id``) and among all ``docs``.

    Every row is counted. At most one row per bucket reaches the driver. Without chosen documents
    all weights are 0.
    """
    marked = docs.select("doc_id", "text").join(broadcast_small(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    grams = _with_ngrams(marked.select("text", F.col("trusted_id").isNotNull().cast("long").alias("good")))
    each = grams.select("good", F.explode(F.concat("_words", "_pairs")).alias("gram"))
    counts = each.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    good, everything = sum(r["good"] for r in counts), sum(r["n"] for r in counts)
    weights = [0.0] * BUCKETS
    if good:
        at_rest = smoothing * BUCKETS
        for r in counts:
            weights[r["bucket"]] = math.log((r["good"] + smoothing) / (good + at_rest)) - math.log((r["n"] + smoothing) / (everything + at_rest))
    return weights


def judge_documents(docs: DataFrame, trusted: DataFrame, lost_share: float = 0.01) -> DataFrame:
    """Quality counts, score and verdict for every row of ``docs`` (``doc_id, text``).

    ``base_failed`` is set for texts under 20 words and for those with more than 30 % of their words
    in repeated windows of eight. Other documents are kept from the least score on that leaves out only
    ``lost_share`` of good ones: how far scores spread depends on the size of the corpus, so no fixed
    limit fits. That score is found on a quarter of the trusted documents. The weights are learned from
    the others, since documents learned from score higher than equally good ones that are not. If no
    trusted document in that quarter passes the base rules, the score rejects none.
    Null texts have no words. Further columns are ignored.
    """
    chosen = _known_ids(trusted)
    weights = bucket_weights(docs, chosen.where("not held_out"))
    # One literal of fixed size; the optimizer parses it once.
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    rows = _with_ngrams(docs.select("doc_id", text.alias("text"))).withColumn("_fours", _joined(F.col("_pairs"), 2))
    rows = rows.withColumn("_windows", _joined(F.col("_fours"), 4)).withColumn("_lines", lines)

    def add(grams: str) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(table, _bucket(g).cast("int")))

    judged = rows.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"[{BLANKS}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
        ((add("_words") + add("_pairs")) / F.greatest(F.size("_words") + F.size("_pairs"), F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = cut_lineage(judged.withColumn("base_failed", failed))
    examples = judged.where("not base_failed").join(broadcast_small(chosen.where("held_out")), F.col("doc_id") == F.col("trusted_id"), "left_semi")
    least_score = examples.agg(F.percentile_approx("score", lost_share, 10_000)).first()[0]
    kept = ~F.col("base_failed") & (F.col("score") >= F.lit(-math.inf if least_score is None else least_score))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged against those rated good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_documents(read_table(spark, data_dir, "documents"), good)
