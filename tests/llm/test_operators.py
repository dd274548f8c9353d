"""Every operator of the package against a brute-force computation on small rows, odd ones included.

All texts, credentials and pages here are made up for the tests.
"""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgauge.llm import languages, lm_scores, mixing, neighbours, packing, quality, secret_scan, similar_texts, token_counts, vocab, warc
from postgauge.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, row string, found string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in r.integers(0, 400, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [base, base, base.replace(" w", "  W", 9), base + " tail", prose(2, 60), None, "", " \n\t", "one two", "ONE  two", "x", prose(3, 3000)]
    texts += [f"{prose(9, 50)} {prose(k, 200)}" for k in range(20, 26)]  # a passage that many texts quote
    rows = [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", "r", "f") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA)


def expected_groups(rows, width, percent):
    sets = []
    for _, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = [i for i, _ in rows]
    return sorted((str(ids[k]), len(s), str(min((ids[j] for j in range(len(rows)) if group[j] == group[k] and ids[j] is not None), default=None))) for k, s in enumerate(sets))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(docs, width, percent):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = similar_texts.similar_groups(docs, width, percent).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == expected_groups(rows, width, percent)


def test_texts_without_an_id_keep_their_links(spark):
    text = prose(5, 260).split(" ")
    rows = [(k if k != 1 else None, " ".join(text[12 * k : 12 * k + 200])) for k in range(3)]  # only the middle one links the others
    docs = spark.createDataFrame([*rows, rows[1], (7, prose(6, 200))], "doc_id long, text string")
    got = similar_texts.similar_groups(docs).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in got) == expected_groups([*rows, rows[1], (7, prose(6, 200))], 5, 80)
    assert {r["doc_id"]: r["component_id"] for r in got} == {0: 0, 2: 0, 7: 7, None: 0}
    assert similar_texts.similar_groups(docs.limit(0)).count() == 0


def test_near_copies_are_not_compared_with_each_other(spark, monkeypatch):
    base, given, links = prose(11, 200).split(" "), [], similar_texts._links
    copies = [" ".join([*base[: 4 * k], f"changed{k}", *base[4 * k + 1 :]]) for k in range(40)]
    quotes = [" ".join(base[:100]) + " " + prose(100 + k, 100) for k in range(40)]  # alike, but not enough
    monkeypatch.setattr(similar_texts, "_links", lambda pairs, *rest: given.append(pairs.count()) or links(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate([*copies, *quotes])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_texts.similar_groups(docs).collect()}
    assert got == {k: 0 if k < 40 else k for k in range(80)}
    assert sum(given) <= 120


def test_sketches_differ_no_more_than_sets():
    r = np.random.default_rng(3)
    for size in (1, 60, 130, 700, 9000):
        a = r.integers(0, 2**63, size).astype(np.uint64)
        b = np.append(a[size // 10 :], r.integers(0, 2**63, size // 10).astype(np.uint64))
        bits = np.unpackbits((similar_texts._sketch(a) ^ similar_texts._sketch(b)).view(np.uint8)).sum()
        assert bits <= 2 * (size // 10) and (size < 60 or bits > 0)


def test_one_text_of_each_group_stays(docs):
    kept = similar_texts.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = {r[0] for r in similar_texts.similar_groups(docs).select("component_id").collect()}
    assert sorted(str(r[0]) for r in kept.select("doc_id").collect()) == sorted(map(str, groups))


def test_token_counts_and_pieces_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = vocab.vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids for r in docs.collect()}
    assert all(r.n_tokens == len(ids[r.doc_id]) for r in token_counts.count_tokens(docs, path).collect())
    covered, sequences = {}, {}
    for r in packing.pack_documents(docs, path, length=256).collect():
        whole = np.array([*ids[r.doc_id], 1], "<u4")
        assert bytes(r.ids) == whole[r.start : r.start + r.length].tobytes() and r.doc_tokens == len(whole)
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {k: (len(v) + 1) * (2 if k == 4 else 1) for k, v in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 256


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_equal_one_call(name):
    encode = vocab.load_encoder(vocab.vocabulary_path(name))
    parts = ["a", "b ", "é", "\n", "  ", "word", "'s", " 日本", "<|endoftext|>", "x" * 90, "!? "]
    for seed in range(40):
        text = "".join(np.random.default_rng(seed).choice(parts, 200))
        assert np.concatenate(list(vocab.encode_spliced(encode, text, 40, 8))).tolist() == encode(text)[0].tolist()


@pytest.mark.parametrize("run", [" ", "\n", "ab"])
def test_very_long_runs_equal_the_library(run):
    from tokenizers import Tokenizer

    path = vocab.vocabulary_path("byte_bpe_50k.json")
    text = "start" + run * 1_000_000 + "end."
    assert vocab.encode_whole(vocab.load_encoder(path), text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_small_tables_return_every_candidate(spark):
    rows = [(k, [1.0, float(k), 1.0, -float(k)]) for k in range(6)]
    table = neighbours.usable_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    assert neighbours.nearest_neighbours(table, F.col("vec_id") == 0).count() == 5


def test_curve_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 100, "b": 5, "c": 900, "d": 40, None: 10, "e": 0}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    names = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2.0 * sizes[s]
        open_ -= set(over)
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    assert got == pytest.approx(want)


def test_mix_keeps_columns_and_agrees_with_itself(docs):
    first, second = (sorted(map(str, mixing.mix_documents(docs).collect())) for _ in range(2))
    assert first == second and mixing.mix_documents(docs).columns == docs.columns


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": "ka lo mi ru te".split(), "bb": "sch ein ung ber der".split()}
    rows = []
    for k in range(80):
        lang = "aa" if k % 2 else "bb"
        r = np.random.default_rng(k)
        rows.append((k, " ".join("".join(r.choice(syllables[lang], 3)) for _ in range(30)), lang if k < 60 else None))
    table = spark.createDataFrame([*rows, (98, None, "aa"), (99, "12 !?", "aa")], "doc_id long, text string, lang string")
    found = table.select("doc_id", languages.predicted_language(F.col("text"), languages.fit_filters(table)).alias("p"))
    got = {r.doc_id: r.p.lang for r in found.collect()}
    assert got == {k: "aa" if k % 2 else "bb" for k in range(80)} | {98: "und", 99: "und"}
    assert languages.fit_filters(table.where("lang = 'none'")) is None


def test_a_hundred_languages():
    words = [f"{chr(97 + k // 10)}{chr(107 + k % 10)}" * 12 for k in range(100)]  # one repeated syllable for each
    found = [np.unique(languages.ngrams(f" {w}   ".encode())) for w in words]
    owners = np.repeat(np.arange(100), [len(f) for f in found])
    filters = languages.LanguageFilters([f"l{k}" for k in range(100)], np.concatenate(found), owners)
    names, scores = filters.decide([*words, None])
    assert names[:100] == filters.languages and scores[:100].min() > 0.5 and scores[100] == 0


def test_quality_counts_equal_a_plain_count(docs):
    extra = docs.sparkSession.createDataFrame([(50, "a b c d e f g h\n" * 3 + "#x$", None, None, None, None)], SCHEMA)
    table = docs.union(extra)
    texts = {r[0]: r[1] or "" for r in table.collect()}
    for r in quality.judge_documents(table, table.where("doc_id < 5")).collect():
        words, lines = WORD.findall(texts[r.doc_id]), [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_verdict_on_held_out_labels(spark, data_root, size):
    labels, docs = (read_table(spark, f"{data_root}/{size}", name) for name in ("labels", "documents"))
    known = (F.col("quality") == 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0)
    judged = quality.judge_documents(docs, labels.where(known)).where("not base_failed")
    kept = {r.quality: r.share for r in judged.join(labels.where(~known), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.2


def test_secrets_by_owner(spark):
    example, live = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "Q7R8S9T0" * 2
    rows = [(k, f"é key {example} end", f"s{k}") for k in range(4)] + [(9, f"{live} password: short, token='abcdef12'", "s1"), (10, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan.scan_documents(table).collect()}
    assert (got[9].n_assign, got[9].n_access, got[9].n_hex) == (1, 1, 0) and got[9].spans.startswith("access:0:20,assign:")
    assert got[0].base_sha256 == hashlib.sha256(b"access:6:26").hexdigest() and got[10].spans == ""
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(table).collect()}
    assert masked[0] == rows[0][1] and live not in masked[9] and masked[10] is None


def test_masks_cover_only_what_was_found(spark):
    # Made up for the test: none of these is a real credential or page.
    key = "q7Rz/K2mVb9+XtL4wPn8sHd3Yc6G"
    texts = {
        "see https://example.com/News/2021/05/Long-title-here now": None,
        "é token: someone asks someone, awesomeones": "é token: [secret] asks someone, awesomeones",
        f"é {key} and secret={key}.x end": "é [secret] and secret=[secret] end",
    }
    table = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(table).collect()}
    assert got == {k: want or text for k, (text, want) in enumerate(texts.items())}


def test_neighbours_equal_brute_force_when_all_cells_are_walked(spark):
    r = np.random.default_rng(4)
    vectors = {k: [float(x) for x in r.integers(-3, 4, 6)] for k in range(90)} | {90: None, 91: [0.0] * 6, 92: [float("nan")] * 6, 93: [1.0, None, 1.0, 1.0, 1.0, 1.0]}
    table = neighbours.usable_vectors(spark.createDataFrame(list(vectors.items()), "id long, v array<double>"), "id", "v")
    got = {}
    for x in neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, share=1.0, centroids=3, block_rows=20).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(round(x.score, 9))
    usable = {k: np.array(v) for k, v in vectors.items() if k < 90 and any(v)}
    for q, scores in got.items():
        all_ = [round(float(usable[q] @ v / np.linalg.norm(usable[q]) / np.linalg.norm(v)), 9) for k, v in usable.items() if k != q]
        assert scores == pytest.approx(sorted(all_, reverse=True)[:5])
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    rows = [(1, "http://a/", page), (2, "http://b/\r\nx", page), (3, None, "short"), (4, "http://c/", None), (5, "http://d/", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert bytes(got["<urn:page:1>"].payload).decode() == page and bytes(got["<urn:page:4>"].payload) == b""
    assert got["<urn:page:2>"].record_type == "revisit" and got["<urn:page:2>"].refers_to == "<urn:page:1>"
    assert got["<urn:page:2>"].payload_bytes == len(page.encode()) and got["<urn:page:5>"].record_type == "response"
    only = warc.read_archives(spark, f"{scratch}/archives").where("record_type = 'revisit'").collect()
    assert [r.record_id for r in only] == ["<urn:page:2>"]


def test_language_model_prefers_target_like_texts(spark):
    rows = [(k, prose(k, 80) if k % 2 else " ".join(f"q{x}" for x in range(k, k + 80)), None) for k in range(40)] + [(99, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in lm_scores.score_documents(table, table.where("doc_id % 4 = 1"), vocab.vocabulary_path("byte_bpe_50k.json")).collect()}
    assert min(scores[k] for k in range(1, 40, 2)) > max(scores[k] for k in range(0, 40, 2)) and scores[99] == 0


def test_language_model_losses_equal_an_exact_count(spark):
    path = vocab.vocabulary_path("byte_bpe_50k.json")
    encode = vocab.load_encoder(path)
    texts = {k: prose(k, 900) for k in range(60)} | {60: None, 61: "", 62: prose(62, 30_000)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    ids = {k: [-1, *vocab.encode_whole(encode, t).tolist()] for k, t in texts.items()}
    want = {k: [] for k in texts}
    for known in ([k for k in texts if k % 4 == 1], list(texts)):
        single, pairs = Counter(), Counter()
        for k in known:
            single.update(ids[k] if len(ids[k]) > 1 else [])
            pairs.update(zip(ids[k], ids[k][1:]))
        total = sum(single.values()) - single[-1]
        for k, own in ids.items():
            p = [(pairs[a, b] + 5 * (single[b] + 0.1) / (total + 6553.6)) / (single[a] + 5) for a, b in zip(own, own[1:])]
            want[k].append(-sum(np.log(p)) / max(len(p), 1))
    for r in lm_scores.score_documents(table, table.where("doc_id % 4 = 1"), path, block_tokens=5000).collect():
        assert r.n_tokens == len(ids[r.doc_id]) - 1
        assert [r.target_loss, r.background_loss] == pytest.approx(want.pop(r.doc_id), abs=1e-9)
    assert not want
