"""File formats round-trip: exports, rosters, score CSVs, label files, NDJSON and CSV sinks."""

import datetime
import os

from pyspark.sql import functions as F

from postgauge.plans.exports import clean_exports, read_post_export
from postgauge.sources.rosters import clean_roster_lines, read_roster
from postgauge.sources.score_files import read_score_csvs
from postgauge.sources.sql import query_tables


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)


def test_export_csv_binds_by_header_name(spark, scratch):
    # Invented export rows: a name with a comma, a repeated header line, a duplicate source.
    write(f"{scratch}/ex/a.csv",
          'Text,Source,Organization Name,Username,Address,Created,Hashtags,Homepage,Org Type,EIN,Post Type\n'
          '"hi, http://a.example/x, there",https://s.example/u/status/11,"Doe, Jane",jdoe,TX,2023-01-01 00:00:00,,,'
          'Politician,,Tweet\n'
          'Text,Source,Organization Name,Username,Address,Created,Hashtags,Homepage,Org Type,EIN,Post Type\n'
          '"second\nline",https://s.example/u/status/11,"Doe, Jane",jdoe,TX,2023-01-02 00:00:00,,,Politician,,Tweet\n')
    rows = read_post_export(spark, f"{scratch}/ex")
    assert rows.count() == 3
    out = clean_exports(rows).collect()
    assert [(r["post_id"], r["name"], r["url"], r["text"]) for r in out] == [
        ("11", "Doe, Jane", "http://a.example/x", "hi, , there")
    ]


def test_roster_files(spark, scratch):
    # Made-up handles; the hidden file holds junk bytes on purpose.
    write(f"{scratch}/users/a.csv", "\ufeffRepA\r\nrepb\r\n\r\n")
    write(f"{scratch}/users/b.csv", "RepC\nRepA")
    write(f"{scratch}/users/batch/.DS_Store", "\x00\x00junk")
    handles = clean_roster_lines(read_roster(spark, f"{scratch}/users")).collect()
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["handle"]) for r in handles)
    assert got == [("a.csv", 1, "RepA"), ("a.csv", 2, "repb"), ("b.csv", 1, "RepC"), ("b.csv", 2, "RepA")]


def test_score_csv_keeps_quoted_evidence_whole(spark, scratch):
    # Invented author-score file: the evidence cell holds commas, doubled quotes and a line break.
    write(f"{scratch}/scores/users_score_hate/u1.csv",
          'user_id,not-hate,top_3\n1,0.25,"[[0.1, \'a, b\'], [0.2, ""say """"hi"""""", \'x\ny\']]"\n')
    df = read_score_csvs(spark, f"{scratch}/scores", "users_score_hate").collect()
    assert len(df) == 1
    assert df[0]["hate_score"] == 0.25
    assert df[0]["top_3_hate_tweets"].startswith("[[0.1, 'a, b']") and "\n" in df[0]["top_3_hate_tweets"]


def test_sql_is_checked_before_it_runs(spark):
    posts = spark.createDataFrame([("1", "a")], "post_id string, author_id string")
    ok = query_tables(spark, "SELECT author_id, count(*) AS n FROM posts GROUP BY author_id", posts=posts)
    assert ok.collect()[0]["n"] == 1
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        query_tables(spark, "SELECT missing_column FROM posts", posts=posts)


# Contents made up for the test: well-formed text, every byte-order mark, and everything that is not UTF-8.
RAW_FILES = {
    "empty": b"",
    "plain": "é\r\nb\r\x00".encode(),
    "highest": "\U0010ffff\ud7ff\ue000".encode(),
    "mark-utf8": b"\xef\xbb\xbfa",
    "mark-utf16-high": b"\xfe\xff\x00a\x00\r",
    "mark-utf16-low": b"\xff\xfea\x00\r\x00",
    "mark-utf32-high": b"\x00\x00\xfe\xff\x00\x00\x00a",
    "mark-utf32-low": b"\xff\xfe\x00\x00a\x00\x00\x00",
    "mark-later": b"a\xef\xbb\xbf",
    "half-mark": b"\xef\xbb",
    "overlong": b"\xc0\xaf",
    "overlong-three": b"\xe0\x80\xaf",
    "overlong-four": b"\xf0\x80\x80\xaf",
    "surrogates": b"\xed\xa0\xbd\xed\xb8\x80",
    "too-high": b"\xf4\x90\x80\x80",
    "cut-off": "a\r😀".encode()[:-1],
    "latin": b"caf\xe9\r\r",
    "lone-continuation": b"\x80\r",
}


def traits(content):
    try:
        content.decode("utf-8")
        valid = True
    except UnicodeDecodeError:
        valid = False
    return len(content), valid, content.startswith((b"\xef\xbb\xbf", b"\xfe\xff", b"\xff\xfe", b"\0\0\xfe\xff")), content.count(b"\r"), content.count(b"\0")


def test_encoding_audit(spark, scratch):
    from postgauge.sources.encodings import audit_folder, byte_traits

    want = {name: traits(content) for name, content in RAW_FILES.items()}
    table = spark.createDataFrame([(name, bytearray(content), 1) for name, content in RAW_FILES.items()], "path string, content binary, n_bytes int")
    assert {r[0]: tuple(r)[1:] for r in byte_traits(table).collect()} == want
    os.makedirs(f"{scratch}/enc/inner")
    for name, content in RAW_FILES.items():
        with open(f"{scratch}/enc/inner/{name}", "wb") as f:
            f.write(content)
    del want["empty"]
    assert {os.path.basename(r[0]): tuple(r)[1:] for r in audit_folder(spark, f"{scratch}/enc").collect()} == want


def test_encoding_audit_of_given_files(spark, data_root):
    from postgauge.sources.encodings import audit_encodings

    folder = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(f"{folder}/raw_files.parquet").collect()
    assert {r[0]: tuple(r)[1:] for r in audit_encodings(spark, folder).collect()} == {r.path: traits(bytes(r.content)) for r in files}


def test_purge_removes_opted_out_authors_everywhere(spark, data_root, scratch):
    from postgauge.plans.authors import purge_job

    d = os.path.join(data_root, "sf0.001")
    posts = purge_job(spark, d, scratch)
    handles = {r["handle"].lower() for r in spark.read.parquet(f"{d}/opt_outs.parquet").collect()}
    assert not [r for r in posts.collect() if r["username"] and r["username"].lower() in handles]
    board = spark.read.parquet(f"{scratch}/leaderboard")
    assert not [r for r in board.collect() if r["username"] and r["username"].lower() in handles]
    scaled = [r["scaled_not_hate"] for r in board.collect() if r["scaled_not_hate"] is not None]
    assert abs(sum(scaled) / len(scaled)) < 1e-9


def test_table_audit(spark):
    from postgauge.operators.audit import table_audit

    raw = spark.createDataFrame([("a", None), ("b", ""), (None, "x")], "k string, v string")
    got = {(r["stage"], r["column_name"]): r["n"] for r in table_audit(
        {"input": raw, "kept": raw.where(F.col("k").isNotNull())}).collect()}
    assert got == {("input", "*"): 3, ("input", "k"): 2, ("input", "v"): 2,
                   ("kept", "*"): 2, ("kept", "k"): 2, ("kept", "v"): 1}
