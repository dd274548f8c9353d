"""Word and document vectors from a vector table, as joins rather than in-memory lookups.

Token arrays are exploded with their positions and joined to the vector table by word.
Catalyst broadcasts the vector table when it is small and shuffles both sides by word
otherwise; adaptive execution splits the very frequent words. Where a whole text needs its
vectors at once, texts are taken in groups, and a group gets the vector of each of its words
once, however often the word occurs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgauge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens in a group of whole texts, on average.
GROUP_TOKENS = 1 << 16
#: Tokens in a group of texts that train word vectors together, on average.
TRAINING_TOKENS = 1 << 18
#: Fewest and most tokens whose vectors move at once in training, and random words that they are told from.
BATCH_TOKENS, NOISE_WORDS = (128, 2048), 64


def zeros(dim: int, dtype: str = "float"):
    return F.array_repeat(F.lit(0.0).cast(dtype), dim)


def token_vectors(tokens: DataFrame, vectors: DataFrame, dim: int = 50, key: str = "post_id") -> DataFrame:
    """One row per token position (0-based) of each post with non-NULL tokens: the vector
    of the word equal to the token (case-sensitive), else ``dim`` zeros."""
    # Catalyst filters on the array below an inner posexplode, which would make the tokens anew for each condition.
    exploded = tokens.select(key, F.posexplode_outer("tokens").alias("position", "token")).where(F.col("position").isNotNull())
    v = vectors.select(F.col("word").alias("token"), F.col("vector").alias("_v"))
    joined = exploded.join(v, "token", "left")
    return joined.select(
        key, F.col("position").cast("int"), "token", F.coalesce(F.col("_v"), zeros(dim)).alias("vector")
    )


def _component_sums(vector, dim: int) -> F.Column:
    """An aggregate: the element-wise sum of many vectors. It keeps one running sum per component, so
    vectors are added up before the shuffle and never gathered."""
    return F.array(*[F.sum(F.get(vector, F.lit(k)).cast("double")) for k in range(dim)])


def mean_vectors(tokens: DataFrame, vectors: DataFrame, dim: int = 50, key: str = "post_id") -> DataFrame:
    """One row per post: ``n_known`` = token occurrences with a vector, ``vector`` = their
    element-wise mean (repeats weighted); NULL when none is known or tokens are NULL."""
    exploded = tokens.select(key, F.explode_outer("tokens").alias("token"))
    v = vectors.select(F.col("word").alias("token"), F.col("vector").alias("_v"))
    sums = exploded.join(v, "token", "left").groupBy(key).agg(
        F.count("_v").cast("int").alias("n_known"), _component_sums(F.col("_v"), dim).alias("_sum")
    )
    mean = F.transform("_sum", lambda x: x / F.col("n_known"))
    return sums.select(key, "n_known", F.when(F.col("n_known") > 0, mean).alias("vector"))


def _by_text(tokens: DataFrame, vectors: DataFrame, compute: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compute`` for groups of whole texts: it gets a group's stored ``tokens`` (``key, tokens``) and the
    vectors of its words (``word, vector``)."""
    total = tokens.agg(F.sum(F.greatest(F.size("tokens"), F.lit(0)))).first()[0] or 0
    group = F.pmod(F.xxhash64("key"), F.lit(total // GROUP_TOKENS + 1)).alias("group")
    texts = tokens.select(group, "key", "tokens").repartition("group")
    words = texts.select("group", F.explode("tokens").alias("word")).distinct()
    known = words.join(vectors.where("vector is not null").select("word", "vector"), "word").select(F.col("group").alias("of_group"), "word", "vector")
    return texts.groupBy("group").cogroup(known.groupBy("of_group")).applyInArrow(compute, schema)


def _vector_rows(texts: pa.Table, known: pa.Table, dim: int) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The keys of the texts, the vectors followed by zeros, and for every token its key's number, its
    position and the row of its vector; -1, the zeros, for unknown words. A word with several vectors has them all."""
    keys = texts["key"].combine_chunks().dictionary_encode("encode")
    tokens = texts["tokens"].combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
    words = tokens.flatten().dictionary_encode("encode")
    table = np.zeros((len(known) + 1, dim))
    if len(known):
        table[:-1] = known["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    word = pc.index_in(known["word"].combine_chunks().cast(pa.string()), words.dictionary).to_numpy()
    rows = np.append(np.lexsort((*table[:-1].T, word)), -1)
    copies = np.bincount(word, minlength=len(words.dictionary))
    first = np.where(copies > 0, np.cumsum(copies) - copies, len(rows) - 1)
    token = words.indices.to_numpy()
    n = np.maximum(copies, 1)[token]
    row = rows[np.repeat(first[token], n) + _places(n)]
    return keys, table, np.repeat(np.repeat(keys.indices.to_numpy(), sizes), n), np.repeat(_places(sizes), n), row


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run of the given size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _fitted(units: np.ndarray, noise: np.ndarray, sizes: np.ndarray, row: np.ndarray, n: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Vectors of texts, given how many distinct words each has (``sizes``), the words' rows in ``units``
    and how often they occur."""
    text, starts, words = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes, units[row]
    total = np.add.reduceat(n, starts)[:, None]
    found = np.add.reduceat(words * n[:, None], starts) / total
    for _ in range(steps):
        pull = n / (np.exp(np.einsum("ij,ij->i", found[text], words)) + 1)
        push = 1 / (len(noise) * (np.exp(-found @ noise.T) + 1))
        found = found + rate * (np.add.reduceat(words * pull[:, None], starts) / total - push @ noise)
    return found


def infer_document_vectors(
    tokens: DataFrame, vectors: DataFrame, dim: int = 50, key: str = "post_id", steps: int = 4, rate: float = 2.0, noise_words: int = 20
) -> DataFrame:
    """Paragraph vectors for given word vectors: ``key, n_known, vector``.

    A document's vector is fitted so that it predicts the document's words and not ``noise_words``
    common ones: it climbs the log-likelihood of telling them apart by the dot product with the
    word's unit vector. It starts at the mean of the words' vectors and takes ``steps`` steps.
    NULL for documents without a known word.
    """
    length = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda total, x: total + x * x))
    units = vectors.select("word", F.col("vector").cast("array<double>").alias("_v"))
    units = cut_lineage(units.where(length > 0).select("word", F.transform("_v", lambda x: x / length).alias("vector")))
    kind = tokens.schema[key].dataType.simpleString()
    tokens = cut_lineage(tokens.select(F.col(key).alias("key"), "tokens"))
    counts = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("_n"))
    common = counts.join(units.select("word"), "word", "left_semi").orderBy(F.desc("_n"), "word").limit(noise_words)
    noise = np.array([r["vector"] for r in common.join(units, "word").orderBy("word").collect()], float)

    def fit(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, table, text, _, row = _vector_rows(texts, known, dim)
        used = (row >= 0) & keys.dictionary.is_valid().to_numpy(zero_copy_only=False)[text]
        pairs, n = np.unique(text[used] * len(table) + row[used], return_counts=True)
        text, row = np.divmod(pairs, len(table))
        n_known = np.bincount(text, n, len(keys.dictionary)).astype(np.int32)
        found = np.zeros((len(n_known), dim))
        if len(pairs):
            found[n_known > 0] = _fitted(table, noise, np.unique(text, return_counts=True)[1], row, n, steps, rate)
        at = keys.indices.to_numpy()
        flat = pa.array(found[at].ravel())
        vector = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * dim), flat, mask=pa.array(n_known[at] == 0))
        return pa.table([texts["key"], pa.array(n_known[at]), vector], ["key", "n_known", "vector"])

    found = _by_text(tokens, units, fit, f"key {kind}, n_known int, vector array<double>")
    return found.withColumnRenamed("key", key)


def _step(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, pulls: np.ndarray, rate: float) -> None:
    """Move the given rows of ``table`` by their summed pulls, less far the more they were pulled before."""
    order = np.argsort(rows, kind="stable")
    rows, starts = np.unique(rows[order], return_index=True)
    pulls = np.add.reduceat(pulls[order], starts)
    squares[rows] += (pulls**2).mean(1)
    table[rows] += rate * pulls / np.sqrt(squares[rows])[:, None]


def _train(text: np.ndarray, word: np.ndarray, table: np.ndarray, context: np.ndarray, window: int, noise: int, rate: float, seed: int) -> None:
    """One pass of skip-gram with negative sampling over tokens, given by the number of their text and the row of
    their word: each word's vector learns to tell the words around it from words drawn at random."""
    rng = np.random.default_rng(seed)
    drawable = np.cumsum(np.bincount(word, minlength=len(table)) ** 0.75)
    reach = rng.integers(1, window + 1, len(word))
    squares = np.full((2, len(table)), 1e-8, np.float32)
    size = int(np.clip(len(word) // 64, *BATCH_TOKENS))
    for start in range(0, len(word), size):
        batch = slice(start, start + size + window)  # the last tokens only end pairs that begin before them
        of, at, far = text[batch], word[batch], reach[batch]
        own, near = table[at], context[at]
        own_pull, near_pull, pairs = np.zeros_like(own), np.zeros_like(near), np.zeros(len(at), np.float32)
        for k in range(1, min(window, len(at) - 1) + 1):
            together = (of[:-k] == of[k:]) & (np.arange(len(at) - k) < size)
            for a, b in ((slice(None, -k), slice(k, None)), (slice(k, None), slice(None, -k))):
                seen = (together & (far[a] >= k)).astype(np.float32)
                pull = (seen / (1 + np.exp(np.einsum("ij,ij->i", own[a], near[b]))))[:, None]
                own_pull[a] += pull * near[b]
                near_pull[b] += pull * own[a]
                pairs[a] += seen
        drawn = np.searchsorted(drawable, rng.random(NOISE_WORDS) * drawable[-1], side="right")
        push = (noise / NOISE_WORDS * pairs)[:, None] / (1 + np.exp(-own @ context[drawn].T))
        own_pull -= push @ context[drawn]
        _step(context, squares[1], np.append(at, drawn), np.concatenate([near_pull, -push.T @ own]), rate)
        _step(table, squares[0], at, own_pull, rate)


def fit_word_vectors(
    tokens: DataFrame, dim: int = 50, min_count: int = 1, seed: int = 42, groups: int | None = None,
    passes: int = 3, window: int = 5, noise: int = 5, rate: float = 0.05,
) -> DataFrame:
    """Learn word vectors from token arrays (``tokens``) with Word2Vec's skip-gram model: ``word, vector``, for every
    word seen at least ``min_count`` times.

    Texts are dealt into groups. In each pass a group gets the vectors of its own words, trains them on its
    texts against ``noise`` random words of the group for each pair of neighbours, and a word's vector becomes
    the mean of what its groups made of it. So no process holds the whole vocabulary.
    """
    texts = cut_lineage(tokens.select("tokens").where(F.size("tokens") > 0).withColumn("place", F.rand(seed)))
    total = texts.agg(F.sum(F.size("tokens"))).first()[0] or 0
    n = groups or total // TRAINING_TOKENS + 1
    texts = texts.select((F.col("place") * n).cast("int").alias("group"), "tokens")
    words = texts.select("group", F.explode("tokens").alias("word")).groupBy("group", "word").agg(F.count("*").alias("_n"))
    words = cut_lineage(words)
    known = words.groupBy("word").agg(F.sum("_n").alias("_n")).where((F.col("_n") >= min_count) & F.col("word").isNotNull())
    start = F.array(*[((F.pmod(F.xxhash64("word", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / (1 << 20) - 0.5) / dim).cast("float") for k in range(dim)])
    vectors = known.select("word", start.alias("vector"), zeros(dim).alias("context"))

    def trainer(number: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def train(texts: pa.Table, known: pa.Table) -> pa.Table:
            lists, names = texts["tokens"].combine_chunks(), known["word"].combine_chunks()
            row = pc.fill_null(pc.index_in(lists.flatten(), names), -1).to_numpy()
            text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())[row >= 0]
            table, context = (known[c].combine_chunks().flatten().to_numpy().reshape(-1, dim).copy() for c in ("vector", "context"))
            if len(text):
                _train(text, row[row >= 0], table, context, window, noise, rate / number, seed + number)
            ends = pa.array(np.arange(len(names) + 1, dtype=np.int32) * dim)
            return pa.table([names, *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (table, context))], ["word", "vector", "context"])

        return train

    for number in range(1, passes + 1):
        given = words.select("group", "word").join(vectors, "word").withColumnRenamed("group", "of_group")
        trained = texts.groupBy("group").cogroup(given.groupBy("of_group")).applyInArrow(
            trainer(number), "word string, vector array<float>, context array<float>"
        )
        sums = trained.groupBy("word").agg(
            F.count("*").alias("_n"), *[_component_sums(F.col(c), dim).alias(c) for c in ("vector", "context")]
        )
        means = [F.transform(c, lambda x: (x / F.col("_n")).cast("float")).alias(c) for c in ("vector", "context")]
        vectors = cut_lineage(sums.select("word", *means))
    return vectors.select("word", "vector")


def token_sequences(tokens: DataFrame, vectors: DataFrame, dim: int = 50, key: str = "post_id") -> DataFrame:
    """One row per post with tokens: its token vectors in order, as an array of arrays; ``dim`` zeros for
    unknown words."""
    kind, vector = tokens.schema[key].dataType.simpleString(), vectors.schema["vector"].dataType.simpleString()
    tokens = cut_lineage(tokens.where(F.size("tokens") > 0).select(F.col(key).alias("key"), "tokens"))
    number = np.float32 if "float" in vector else np.float64

    def line_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, table, text, place, row = _vector_rows(texts, known, dim)
        row = row[np.lexsort((place, text))]
        values = pa.array(table.astype(number)[row].ravel())
        each = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * dim), values)
        ends = np.cumsum(np.bincount(text, minlength=len(keys.dictionary)), dtype=np.int32)
        return pa.table([keys.dictionary, pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), each)], ["key", "seq"])

    return _by_text(tokens, vectors, line_up, f"key {kind}, seq array<{vector}>").withColumnRenamed("key", key)


def suffix_lemmas(vocabulary: DataFrame, word: str = "word") -> DataFrame:
    """A lemma table ``(form, lemma)`` derived from a vocabulary by English suffix rules:
    a form maps to a shorter word of the same vocabulary obtained by removing a plural,
    past or gerund ending (``-ies``->``-y``, ``-es``, ``-s``, ``-ed``, ``-ing``). The rule
    with the longest ending wins."""
    rules = [("ies", "y"), ("es", ""), ("s", ""), ("ied", "y"), ("ed", ""), ("ing", "")]
    words = vocabulary.select(F.col(word).alias("form")).where(F.length("form") > 3).distinct()
    candidates = words.select(
        "form",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(len(end)).alias("_len"),
                        F.when(
                            F.endswith(F.col("form"), F.lit(end)),
                            F.concat(F.expr(f"substring(form, 1, length(form) - {len(end)})"), F.lit(add)),
                        ).alias("lemma"),
                    )
                    for end, add in rules
                ]
            )
        ).alias("_c"),
    ).select("form", "_c._len", "_c.lemma").where(F.col("lemma").isNotNull() & (F.length("lemma") >= 2))
    known = vocabulary.select(F.col(word).alias("lemma")).distinct()
    matched = candidates.join(known, "lemma", "left_semi")
    return matched.groupBy("form").agg(F.max_by("lemma", F.struct(F.col("_len"), F.col("lemma"))).alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame, key: str = "post_id") -> DataFrame:
    """Replace every token that has a lemma by it; order, repeats and other tokens stay.
    NULL tokens stay NULL."""
    has_tokens = F.col("tokens").isNotNull() & (F.size("tokens") > 0)
    exploded = tokens.where(has_tokens).select(key, F.posexplode("tokens").alias("_pos", "form"))
    mapped = exploded.join(lemmas.select("form", "lemma"), "form", "left").select(
        key, "_pos", F.coalesce("lemma", "form").alias("_t")
    )
    regrouped = mapped.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_t"))), lambda s: s["_t"]).alias("tokens")
    )
    untouched = tokens.where(~has_tokens | F.col("tokens").isNull()).select(key, "tokens")
    return regrouped.unionByName(untouched)
