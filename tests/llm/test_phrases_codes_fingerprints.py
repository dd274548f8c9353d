"""Collocations, vector codes and fingerprints against plain computations on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postgauge.llm import phrases, simhash, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, longest, least, percent, top):
    """Language, rank, phrase, a, l, r, n and score, counted phrase by phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[a : a + k]) for a in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = [b for q, b in frequent.items() if len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
            if not any(100 * b >= percent * a for b in inside):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def texts(spark):
    r = np.random.default_rng(1)
    words = ["New", "york", "city", "é", "the", "a-b", "X", "of", "日本", "red"]
    rows = [(k, ("en", "fr", None)[k % 3], "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(60))) for k in range(40)]
    rows += [(50, "en", None), (51, "fr", ""), (52, None, " .\n"), (53, "en", "word " * 700), rows[0]]
    return spark.createDataFrame([(*x, "n", 1) for x in rows], "doc_id long, lang string, text string, word string, at int")


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7)])
def test_collocations_equal_a_plain_count(texts, monkeypatch, longest, top):
    want = best_phrases([(r.lang, r.text) for r in texts.collect()], longest, 10, 50, top)
    got = phrases.collocations(texts, longest, top=top).collect()
    assert sorted(map(tuple, got)) == want and len({x[0] for x in want}) == 3


def test_no_collocations_without_frequent_phrases(texts):
    assert phrases.collocations(texts.where("false")).count() == phrases.collocations(texts.limit(1), least=1000).count() == 0


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 10)
    raw = b"one two, three. " + b"x" * 30 + b"! four"
    parts = list(phrases.portions(raw))
    assert b"".join(parts) == raw and all(p[-1:] in b",.!" for p in parts[:-1]) and len(parts) == 4


def codes_by_full_search(vectors, parts, entries, rounds):
    whole = {k: np.floor(np.array(v, float) * 4096).astype(int).reshape(parts, -1) for k, v in vectors}
    books = [[whole[k][p] for k in sorted(whole)[:entries]] for p in range(parts)]
    for left in range(rounds, -1, -1):
        codes = {k: [min(range(len(b)), key=lambda j: (((x - b[j]) ** 2).sum(), j)) for x, b in zip(v, books)] for k, v in whole.items()}
        if left:
            own = [[[whole[k][p] for k in whole if codes[k][p] == j] for j in range(len(books[p]))] for p in range(parts)]
            books = [[sum(m) // len(m) if m else b[j] for j, m in enumerate(own[p])] for p, b in enumerate(books)]
    return {k: (codes[k], int(sum(((whole[k][p] - books[p][c]) ** 2).sum() for p, c in enumerate(codes[k])))) for k in whole}, books


@pytest.mark.parametrize("rows", [3, 150])
def test_codes_equal_a_full_search(spark, rows):
    r = np.random.default_rng(rows)
    vectors = [(k * 3 + 1, [float(x) for x in np.round(r.normal(0, 0.01, 8) + k % 5 / 40, 3)]) for k in range(rows)]
    odd = [(0, None), (2, [1.0, float("nan")] * 4), (5, [1.0, None] * 4), (8, [float("inf")] * 8), (11, [1.0])]
    table = spark.createDataFrame([(k, v, k % 4 or None, 9) for k, v in vectors + odd], "vec_id long, v array<double>, label int, codes int").repartition(3)
    coded, books = vector_codes.compress_vectors(table.select("*", vector_codes.whole_vector(F.col("v")).alias("vector")), parts=4, entries=5, rounds=6)
    want, want_books = codes_by_full_search(vectors, 4, 5, 6)
    assert {x.vec_id: (list(x.codes), x.error) for x in coded.collect()} == want
    assert books.tolist() == [[list(e) for e in b] for b in want_books]


def test_bounds_spare_most_searches():
    r = np.random.default_rng(2)
    x = np.concatenate([r.integers(0, 9, (50, 4)) + 1000 * k for k in range(4)])
    history = np.array([[[1000 * k] * 4 for k in range(4)]])
    code, taken, bound = np.zeros(200, np.int16), np.zeros(200, np.int16), np.zeros(200)
    vector_codes.assign_part(x, code, taken, bound, history)
    vector_codes.assign_part(x, code, taken, bound, np.concatenate([history, history + 3]))
    assert code.tolist() == [k for k in range(4) for _ in range(50)] and not taken.any()


def test_no_codes_without_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, vector array<long>, label int")
    assert vector_codes.compress_vectors(empty)[0].count() == 0


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRETCH", 50)
    for text in [None, "", " \n", "One", "one TWO", "É é\x0bx  a", "a b c " * 9, " ".join(f"w{k * k % 97}" for k in range(400))]:
        assert simhash.fingerprint_of(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_of_prints_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = [int(x) for x in r.integers(0, 1 << 62, 6)]
    prints = {c ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(d)) for c in centres for a, b, d in r.integers(0, 64, (60, 3))} | {0, 3, (1 << 64) - 1}
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected(links).collect()}
    parts = defaultdict(set)
    for p, s in signed.items():
        parts[found.get(s, s)].add(p)
    wanted = defaultdict(set)
    for p, g in group.items():
        wanted[g].add(p)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, wanted.values())) and len(found) > 50


def test_near_copies_share_a_component(spark):
    base = " ".join(f"w{k * 7 % 501}" for k in range(510))
    rows = [(4, base), (2, base.upper()), (9, base + " tail"), (7, "other words here"), (8, None), (3, " "), (None, base), (7, "other words here")]
    got = simhash.fingerprint_groups(spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, text string, first string"))
    ids = {4: 2, 2: 2, 9: 2, 7: 7, 8: 3, 3: 3, None: 2}
    assert (simhash.fingerprint_of(base) ^ simhash.fingerprint_of(base + " tail")).bit_count() <= 2
    assert sorted((str(r.doc_id), r.component_id) for r in got.collect()) == sorted((str(k), ids[k]) for k, _ in rows)
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
