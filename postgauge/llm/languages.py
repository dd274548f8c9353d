"""Language identification with n-gram filters that hold a bitmask of languages.

A Bloom filter per language tells which four-byte n-grams the language uses. The filters are stored
bit-sliced: one table of slots whose bits are languages, so a look-up returns all languages of an
n-gram at once. A text's hits per language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgauge.tables import read_table

UNKNOWN = "und"
#: Texts are looked up in stretches of about this many bytes, which bounds the working arrays.
STRETCH = 1 << 18
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Letters in lower case; digits, punctuation and blanks all count as one blank. Other bytes belong to letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngrams(data: bytes) -> np.ndarray:
    """The four-byte n-gram that starts at each byte, but for the last three."""
    raw = np.frombuffer(data.translate(_FOLD), np.uint8).astype(np.uint32)
    return raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]


def stretches(texts: list[str | None]) -> Iterator[tuple[list[int], bytes, list[int]]]:
    """The texts' bytes in stretches of bounded length: whose they are, the bytes, where each begins.
    Blanks between texts keep n-grams from reaching into the next one."""
    owners, parts, begins, size = [], [], [], 0
    for k, text in enumerate(texts):
        raw = b" " * bool(text) + (text or "").encode("utf-8", "replace")
        for a in range(0, len(raw), STRETCH):
            part = raw[a : a + STRETCH + 3] + b"   " * (a + STRETCH + 3 >= len(raw))
            if size and size + len(part) > STRETCH:
                yield owners, b"".join(parts), begins
                owners, parts, begins, size = [], [], [], 0
            owners.append(k)
            begins.append(size)
            parts.append(part)
            size += len(part)
    if parts:
        yield owners, b"".join(parts), begins


class LanguageFilters:
    """The bit-sliced filters of any number of languages, which are listed with the most common first. Every
    64 languages have a table of masks."""

    def __init__(self, languages: list[str], grams: np.ndarray, owners: np.ndarray, slots_log2: int = 19):
        self.languages, self.shift = languages, 64 - slots_log2
        self.masks = np.zeros((-(-len(languages) // 64), 1 << slots_log2), np.uint64)
        for slots in self._slots(grams):
            np.bitwise_or.at(self.masks, (owners // 64, slots), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = np.array([((self.masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(languages))])
        self.false_positives = filled ** len(_MULTIPLIERS)

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for m in _MULTIPLIERS:
            yield ((grams.astype(np.uint64) + np.uint64(1)) * np.uint64(m)) >> np.uint64(self.shift)

    def hits(self, texts: list[str | None]) -> np.ndarray:
        """Per text and language the n-grams that the language contains, without false positives."""
        counts, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owners, data, begins in stretches(texts):
            first, second = self._slots(ngrams(data))
            begins = np.minimum(begins, len(first) - 1)
            np.add.at(seen, owners, np.diff(np.append(begins, len(first))))
            for k in range(len(self.languages)):
                if k % 64 == 0:
                    found = self.masks[k // 64][first] & self.masks[k // 64][second]
                bits = ((found >> np.uint64(k % 64)) & np.uint64(1)).astype(np.uint8)
                np.add.at(counts[:, k], owners, np.add.reduceat(bits, begins, dtype=np.int64))
        wrong = self.false_positives
        return np.maximum((counts - seen[:, None] * wrong) / np.maximum(1 - wrong, 1e-9), 0)

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Per text the language with most hits (ties and no hits: the more common one) and its
        share of all languages' hits."""
        hits = self.hits(texts)
        best = hits.argmax(axis=1)
        totals = hits.sum(axis=1)
        share = hits[np.arange(len(texts)), best] / np.maximum(totals, 1e-9)
        return [self.languages[b] for b in best], np.where(totals > 0, np.minimum(share, 1), 0.0)


def fit_filters(labelled: DataFrame, sample_rows: int = 8_000, least_share: float = 2e-5) -> LanguageFilters | None:
    """Filters from ``labelled`` (``doc_id, text, lang``); rows without text or language teach nothing.

    Each language is learned from about ``sample_rows`` of its rows, chosen by a hash of their id. A
    language contains an n-gram that makes up ``least_share`` of its text, which leaves out what
    passages in other languages bring along. Returns None if there is nothing to learn from.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return None
    coin = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(11)), F.lit(1 << 30))
    chosen = F.lit(False)
    for language in languages:
        chosen = chosen | ((F.col("lang") == language) & (coin < int((1 << 30) * min(1.0, sample_rows / sizes[language]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for language in set(names):
                texts = [t for t, own in zip(batch.column(0).to_pylist(), names == language) if own]
                for _, data, _ in stretches(texts):
                    grams, n = np.unique(ngrams(data), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = usable.where(chosen).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    sums = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.sum("n").over(Window.partitionBy("lang"))
    kept = sums.withColumn("share", F.col("n") / totals).where(F.col("share") >= least_share).select("lang", "gram").toArrow()
    codes = {x: k for k, x in enumerate(languages)}
    return LanguageFilters(languages, kept["gram"].to_numpy(), np.array([codes[x] for x in kept["lang"].to_pylist()], dtype=np.int64))


def predicted_language(text: Column, filters: LanguageFilters | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text; ``und`` and 0 for null texts and
    texts without a letter, or if no language was learned."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if filters is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        names, scores = filters.decide(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    # Marked so that a filter on the result does not make Spark predict every text twice.
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decide.asNondeterministic()(text)).otherwise(nothing)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has an identifiable language, all columns kept. A row that does
    not state its ``lang`` gets the predicted one. The rows that state theirs are learned from."""
    found = predicted_language(F.col("text"), fit_filters(docs)).alias("found")
    rows = docs.select(F.struct("*").alias("row"), found).where(F.col("found.lang") != UNKNOWN)
    return rows.select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter of all, by id. False for null ids."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    filters = fit_filters(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
