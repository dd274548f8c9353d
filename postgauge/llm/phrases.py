"""Collocations: phrases whose words occur together more often than their parts suggest.

Frequent phrases are mined as relations (SETM). A relation lists the occurrences of phrases of one
length, sorted by position and stored. It is merge-joined with the words at the next position, the
longer phrases are counted over the corpus, and only occurrences of frequent ones are kept and
extended again. A row of a relation holds the occurrences of a block of texts as sorted arrays, so
that positions are joined inside a block while counts are summed over all blocks. Phrases are told
apart by 64-bit hashes until they are frequent. Scores are then computed with plain joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postgauge.llm.shingles import mix, word_hashes
from postgauge.operators.ranking import ranged_prefix
from postgauge.session import run_folder
from postgauge.tables import read_table

UNKNOWN = "und"
#: Texts are stored in blocks of about this many bytes.
BLOCK = 1 << 22
#: Phrases are counted in at least so many buckets, and in one for so many words of the corpus.
BUCKETS, BUCKET_WORDS = 256, 1 << 22

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: A block's distinct words are listed by language, the most frequent first (``names``, of each of ``langs``
#: so many as ``sizes`` says). ``codes`` are its occurrences and ``at`` their positions: one apart within a
#: piece, two between pieces. ``starts`` tells where the phrases found so far begin.
RELATION = {"langs": "array<string>", "sizes": "array<bigint>", "names": "binary", "codes": "binary", "at": "binary", "starts": "binary"}
FOUND = "found array<struct<lang: string, phrase: string, total: bigint>>"
COUNTS = "block long, bucket long, keys binary, totals binary, first binary"


def _packed(x: np.ndarray, kind: str, rising: bool = False) -> bytes:
    """Compressed numbers, byte by byte: first the lowest of all, then the next ones. Of ``rising`` ones the steps."""
    values = np.ascontiguousarray(np.diff(x, prepend=x.dtype.type(0)) if rising else x, kind)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(x: bytes, kind: str, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(x), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64 if kind == "<u8" else np.int64) if rising else values


def portions(raw: bytes) -> Iterator[bytes]:
    """A text in portions of about ``BLOCK`` bytes, cut only where a piece ends."""
    while len(raw) > BLOCK:
        ends = np.flatnonzero(_ENDS_PIECE[np.frombuffer(raw, np.uint8, BLOCK)])
        cut = int(ends[-1]) + 1 if len(ends) else next((k + 1 for k in range(BLOCK, len(raw)) if _ENDS_PIECE[raw[k]]), len(raw))
        yield raw[:cut]
        raw = raw[cut:]
    yield raw


def _keys(hashes: np.ndarray, langs: list[str], each: np.ndarray) -> np.ndarray:
    """Hashes of words that tell languages apart, too; the words of each language follow each other."""
    return mix(hashes ^ np.repeat(np.array([xxh64_intdigest(x) for x in langs], np.uint64), each), 5)


def _relation(texts: list[tuple[str, bytes]]) -> dict:
    """The words of some texts (language, bytes) as one row, with the number of words per language."""
    texts = sorted(texts, key=lambda x: x[0])
    data = b"\n".join(raw for _, raw in texts) + b"\n"
    letters = np.frombuffer(data, np.uint8)
    starts, hashes = word_hashes(letters, _ENDS_WORD)
    words = Counter()
    for (lang, _), n in zip(texts, np.diff(np.searchsorted(starts, np.cumsum([0] + [len(raw) + 1 for _, raw in texts]))).tolist()):
        words[lang] += n
    langs, n = list(words), np.array(list(words.values()))
    _, firsts, codes, counts = np.unique(_keys(hashes, langs, n), return_index=True, return_inverse=True, return_counts=True)
    lang = np.searchsorted(np.cumsum(n), firsts, "right")
    order = np.lexsort((-counts, lang))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    stops = np.flatnonzero(_ENDS_WORD[letters])
    begins = starts[firsts[order]]
    ends = stops[np.searchsorted(stops, begins)]
    lower = data.lower()
    pieces = np.searchsorted(np.flatnonzero(_ENDS_PIECE[letters]), starts)
    at = _packed(np.arange(len(starts)) + np.cumsum(np.diff(pieces, prepend=0) > 0), "<u4", rising=True)
    return {
        "words": list(words.items()),
        "langs": langs,
        "sizes": np.bincount(lang, minlength=len(langs)).tolist(),
        "names": zstandard.compress(b"".join(lower[a : b] + b"\n" for a, b in zip(begins.tolist(), ends.tolist()))),
        "codes": _packed(place[codes], "<u4"),
        "at": at,
        "starts": at,
    }


def store_words(docs: DataFrame) -> DataFrame:
    """The first relation of ``docs`` (``lang, text``): every word follows an empty phrase."""
    schema = ", ".join(["words array<struct<lang: string, n: bigint>>", *(f"{k} {v}" for k, v in RELATION.items())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                for raw in portions((text.as_py() or "").encode()):
                    texts.append((lang.as_py(), raw))
                    size += len(raw)
                    if size >= BLOCK:
                        yield _rows([_relation(texts)], kinds)
                        texts, size = [], 0
        if texts:
            yield _rows([_relation(texts)], kinds)

    kinds = _arrow_kinds(docs.sparkSession, schema)
    stored = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(read, schema)
    return _stored(stored.select(F.monotonically_increasing_id().alias("block"), "*"), "words")


def _arrow_kinds(spark: SparkSession, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def _rows(rows: list[dict], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, kinds)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


class Occurrences:
    """One row of a relation of phrases of ``length`` words, unpacked."""

    def __init__(self, row: dict, length: int):
        self.length, self.langs, self.sizes = length, row["langs"], np.array(row["sizes"], np.int64)
        self.names = zstandard.decompress(row["names"])
        self.keys = _keys(word_hashes(np.frombuffer(self.names, np.uint8), _ENDS_WORD)[1], self.langs, self.sizes)
        self.codes, self.at, self.starts = _unpacked(row["codes"], "<u4"), _unpacked(row["at"], "<u4", True), _unpacked(row["starts"], "<u4", True)

    def extended(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge join with the words at the next position: places and hashes of phrases a word longer."""
        nexts = self.starts + self.length
        last = np.searchsorted(self.at, nexts)
        last = last[self.at[np.minimum(last, len(self.at) - 1)] == nexts] if len(nexts) else last
        groups = np.zeros(len(last), np.uint64)
        for k in range(self.length, -1, -1):
            groups = mix(groups * _STEP + self.keys[self.codes[last - k]], 2)
        return last - self.length, groups


def count_phrases(relation: DataFrame, length: int, least: int, buckets: int) -> DataFrame:
    """The phrases of ``length + 1`` words found ``least`` times in the corpus, for each block that holds
    them: sorted hashes, totals, and whether the block is the first to hold a phrase."""
    width = (1 << 64) // buckets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, n = np.unique(Occurrences(row, length).extended()[1], return_counts=True)
                cuts = [0, *np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * np.uint64(width)), len(keys)]
                used = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
                parts = [pa.array([_packed(x[cuts[b] : cuts[b + 1]], kind, kind == "<u8") for b in used], pa.binary()) for x, kind in ((keys, "<u8"), (n, "<u4"))]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(used), pa.int64()), pa.array(used, pa.int64()), *parts], ["block", "bucket", "keys", "n"])

    def add(found: pa.Table) -> pa.Table:
        found = found.sort_by("block")  # a repeated task must name the same first blocks
        keys = [_unpacked(x, "<u8", rising=True) for x in found["keys"].to_pylist()]
        each = np.concatenate([_unpacked(x, "<u4") for x in found["n"].to_pylist()])
        _, firsts, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(places, each).astype("<i8")[places]
        first = np.zeros(len(places), bool)
        first[firsts] = True
        rows, at = [], 0
        for block, bucket, own in zip(found["block"].to_pylist(), found["bucket"].to_pylist(), keys):
            part = slice(at, at + len(own))
            kept = totals[part] >= least
            at += len(own)
            if kept.any():
                rows.append((block, bucket, own[kept].tobytes(), totals[part][kept].tobytes(), first[part][kept].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)], ["block", "bucket", "keys", "totals", "first"])

    return relation.select("block", *RELATION).mapInArrow(count, "block long, bucket long, keys binary, n binary").groupBy("bucket").applyInArrow(add, COUNTS)


def frequent_phrases(relation: DataFrame, length: int, least: int, buckets: int) -> DataFrame:
    """The relation of phrases a word longer, as far as they are found ``least`` times; ``found`` lists each
    such phrase in one block, with its total. Words outside of all of them are left out."""
    schema = ", ".join(["block bigint", *(f"{k} {v}" for k, v in RELATION.items()), FOUND])
    kinds = _arrow_kinds(relation.sparkSession, schema)

    def keep(block: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(counts):
            return kinds.empty_table()
        row = block.to_pylist()[0]
        old, counts = Occurrences(row, length), counts.sort_by("bucket")
        known, totals, first = (np.frombuffer(b"".join(counts[c].to_pylist()), kind) for c, kind in (("keys", "<u8"), ("totals", "<i8"), ("first", "?")))
        places, groups = old.extended()
        frequent = known[np.minimum(np.searchsorted(known, groups), len(known) - 1)] == groups
        places, groups = places[frequent], groups[frequent]
        used = np.zeros(len(old.at), bool)
        for k in range(length + 1):
            used[places + k] = True
        words, codes = np.unique(old.codes[used], return_inverse=True)
        names, lang = old.names.decode().split("\n"), np.repeat(old.langs, old.sizes)
        shown = old.codes[places[np.unique(groups, return_index=True)[1][first]][:, None] + np.arange(length + 1)].tolist()
        return pa.Table.from_batches([_rows([{
            "block": row["block"],
            "langs": old.langs,
            "sizes": np.diff(np.searchsorted(words, np.cumsum([0, *old.sizes]))).tolist(),
            "names": zstandard.compress("".join(names[k] + "\n" for k in words).encode()),
            "codes": _packed(codes, "<u4"),
            "at": _packed(old.at[used], "<u4", rising=True),
            "starts": _packed(old.at[places], "<u4", rising=True),
            "found": [{"lang": lang[own[0]], "phrase": " ".join(names[k] for k in own), "total": n} for own, n in zip(shown, totals[first].tolist())],
        }], kinds)])

    counted = count_phrases(relation, length, least, buckets)
    kept = relation.select("block", *RELATION).groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(keep, schema)
    return _stored(kept, "phrases")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored_phrases(found: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of 2 to ``longest`` words in ``found`` (``lang, phrase,
    total``, single words included): the parts' totals and the score of the cut that scores lowest."""
    words = F.split("phrase", " ")
    cuts = found.where(F.size(words) > 1).select("lang", "phrase", F.col("total").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    for side, part in (("l", _part(F.col("words"), 1, F.col("cut"))), ("r", _part(F.col("words"), F.col("cut") + 1, F.size("words") - F.col("cut")))):
        totals = found.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("total").alias(side))
        cuts = cuts.join(totals, (F.col("lang") == F.col("_lang")) & (part == F.col("_part"))).drop("_lang", "_part")
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("CAST(1000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "low.l", "low.r", "low.score")


def uncovered(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` without the phrases that mostly occur inside one longer phrase: in ``percent`` of cases."""
    words = F.split("phrase", " ")
    longer = scored.where(F.size(words) > 2).select("lang", "a", words.alias("words"), F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("n"))
    inner = longer.select("lang", "a", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("start"))
    inner = inner.groupBy(F.col("lang").alias("_lang"), _part(F.col("words"), F.col("start"), F.col("n")).alias("_part")).agg(F.max("a").alias("longer"))
    covers = (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_part")) & (100 * F.col("longer") >= percent * F.col("a"))
    return scored.join(inner, covers, "left_anti")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` needs ``lang`` and ``text``. Words end at blanks and tabs, phrases also at punctuation and
    line ends; ``A-Z`` count as ``a-z``. A phrase has 2 to ``longest`` words and is found ``a`` times,
    at least ``least``. Cut in two, its parts are found ``l`` and ``r`` times, which scores a million
    times a * a / (l * r), rounded down; the lowest-scoring cut counts. ``n`` are all words of the
    language. Phrases of which ``percent`` per cent lie inside one longer phrase are left out. Ties go
    to the more frequent phrase, then by bytes. Null texts are empty, a null language is ``und``,
    repeated rows count each. Without frequent phrases there are no rows.
    """
    relation = store_words(docs)
    sizes = relation.select(F.inline("words")).groupBy("lang").agg(F.sum("n").alias("n"))
    total = relation.select(F.inline("words")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(BUCKETS, 1 << int(total // BUCKET_WORDS).bit_length())
    found = []
    for length in range(longest):
        relation = frequent_phrases(relation, length, least, buckets)
        found.append(relation.select(F.inline("found")))
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    kept = uncovered(scored_phrases(everything, longest), percent)
    ranked = ranged_prefix(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")])
    ranked = ranked.withColumn("rank", F.col("_before") + 1).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
