"""Streaming jobs fed with invented arrivals: restarts and replays give the batch result."""

import datetime
import glob
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postgauge.plans.exports import clean_exports
from postgauge.sources import dumps as D
from postgauge.sources import snapshots
from postgauge.sources.score_files import load_score_rows
from postgauge.streaming import jobs as J
from tests.helpers import rows

T = datetime.datetime


def land(spark, rows_, schema, folder):
    spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(folder)


SCORE_SCHEMA = "path string, landed_at timestamp, row_no bigint, c1 string, c2 string, c3 string"

# Invented score-file landings: a file that lands again with new content (arriving before
# the older landing), an unrouted file and a score that does not parse.
FIRST = [
    ("tweets_score_hate/u1.csv", T(2024, 1, 5), 1, "user_id", "tweet_id", "not-hate"),
    ("tweets_score_hate/u1.csv", T(2024, 1, 5), 2, "1", "10", "0.9"),
    ("tweets_score_hate/u1.csv", T(2024, 1, 5), 3, "1", "11", "0.7"),
    ("scratch/notes.csv", T(2024, 1, 5), 2, "a", "b", "c"),
]
SECOND = [
    ("tweets_score_hate/u1.csv", T(2024, 1, 1), 1, "user_id", "tweet_id", "not-hate"),
    ("tweets_score_hate/u1.csv", T(2024, 1, 1), 2, "1", "10", "0.1"),
    ("tweets_score_irony/u2.csv", T(2024, 1, 2), 2, "2", "20", "nan"),
    ("tweets_score_irony/u2.csv", T(2024, 1, 2), 3, "2", "21", "0.4"),
    ("users_score_hate/u1.csv", T(2024, 1, 3), 2, "1", "0.5", "[[0.1, 'x, y']]"),
]


def test_score_tables_refresh_across_restarts(spark, scratch):
    land(spark, FIRST, SCORE_SCHEMA, f"{scratch}/landing")
    J.refresh_score_tables(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    land(spark, SECOND, SCORE_SCHEMA, f"{scratch}/landing")
    J.refresh_score_tables(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    J.refresh_score_tables(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    expected = load_score_rows(spark.createDataFrame(FIRST + SECOND, SCORE_SCHEMA))
    assert rows(J.stored_score_tables(spark, f"{scratch}/out")) == rows(expected)
    unrouted = spark.read.parquet(f"{scratch}/out/unrouted").select("path").distinct().collect()
    assert [r["path"] for r in unrouted] == ["scratch/notes.csv"]


def test_author_means_follow_replaced_files(spark, scratch):
    for part in (FIRST, SECOND):
        land(spark, part, SCORE_SCHEMA, f"{scratch}/landing")
        J.stream_author_means(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", files_per_batch=1)
    got = {(r["task"], r["user_id"]): (r["n_posts"], r["n_scored"], r["score"])
           for r in J.stored_author_means(spark, f"{scratch}/out").collect()}
    assert got == {("hate", "1"): (2, 2, 0.8), ("irony", "2"): (2, 1, 0.4)}


def dump(page_posts, fetched):
    return json.dumps(json.dumps({"data": page_posts}))


def test_timeline_stream_keeps_newest_copy(spark, scratch):
    # Made-up dumps; one body is deliberately truncated.
    schema = "path string, fetched_at timestamp, body string"
    new = [("b.json", T(2024, 3, 1), dump([{"id": "1", "text": "new"}, {"id": "2", "text": "two"}], None))]
    old = [("a.json", T(2024, 1, 1), dump([{"id": "1", "text": "old"}], None)), ("bad.json", T(2024, 1, 1), '"{')]
    land(spark, new, schema, f"{scratch}/landing")
    J.stream_timeline(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    land(spark, old, schema, f"{scratch}/landing")
    land(spark, new, schema, f"{scratch}/landing")
    J.stream_timeline(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    got = {r["post_id"]: r["text"] for r in J.stored_posts(spark, f"{scratch}/out").collect()}
    assert got == {"1": "new", "2": "two"}
    expected = D.ingest_timeline(spark.createDataFrame(new + old, schema))
    assert rows(J.stored_posts(spark, f"{scratch}/out")) == rows(expected)
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["bad.json"]


def test_decoded_dumps_are_kept_without_their_bodies(spark, scratch, monkeypatch):
    # One made-up dump; its text is kept decoded, not a second time as it came.
    kept, pages_of = [], D.pages_of

    def pages(classified, schema):
        kept.append((classified.is_cached, classified.columns))
        return pages_of(classified, schema)

    monkeypatch.setattr(D, "pages_of", pages)
    land(spark, [("a.json", T(2024, 1, 1), dump([{"id": "1", "text": "one"}], None))], "path string, fetched_at timestamp, body string", f"{scratch}/landing")
    J.stream_timeline(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", n_buckets=4)
    assert kept == [(True, ["path", "fetched_at", "reject_reason", "pages"])]
    assert rows(J.stored_posts(spark, f"{scratch}/out").select("post_id", "text")) == [("1", "one")]


def test_export_stream_equals_batch_clean_up(spark, scratch):
    # Made-up export rows, with a repeated header line and a NULL source.
    cols = ["source", "organization_name", "username", "address", "created", "hashtags", "homepage", "text",
            "org_type", "ein", "post_type"]
    schema = ", ".join(f"{c} string" for c in cols)
    a = [("s/1", "Zed", "z", None, None, None, None, "late big http://x.example/a", None, None, None),
         ("Source", "Organization Name", "Username", "Address", "Created", "Hashtags", "Homepage", "Text",
          "Org Type", "EIN", "Post Type")]
    b = [("s/1", "Amy", "a", None, None, None, None, "small", None, None, None),
         (None, None, "n", None, None, None, None, "no source", None, None, None)]
    for part in (a, b, a):
        land(spark, part, schema, f"{scratch}/landing")
        J.stream_exports(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")
    expected = clean_exports(spark.createDataFrame(a + b, schema))
    assert rows(J.stored_clean_exports(spark, f"{scratch}/out")) == rows(expected)


def test_a_batch_of_export_rows_is_merged_once(spark, scratch, monkeypatch):
    # Made-up export rows: a source and a missing source that repeat within a batch and in the next one.
    schema, merged, keep = ", ".join(f"{c} string" for c in J.EXPORT_COLUMNS), [], J._keep_smallest

    def counted(both):
        merged.append(both)
        return keep(both)

    monkeypatch.setattr(J, "_keep_smallest", counted)
    batches = [[("s/1", "b"), ("s/1", "a"), (None, "d"), (None, None)], [("s/1", "0"), ("s/1", "c"), (None, "a"), ("s/2", None)]]
    batches = [[tuple({"source": s, "text": t}.get(c) for c in J.EXPORT_COLUMNS) for s, t in batch] for batch in batches]
    for k, batch in enumerate(batches, 1):
        land(spark, batch, schema, f"{scratch}/landing")
        J.stream_exports(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", n_buckets=4)
        assert len(merged) == k
    assert rows(J.stored_clean_exports(spark, f"{scratch}/out")) == rows(clean_exports(spark.createDataFrame(sum(batches, []), schema)))


def test_resumed_scoring_has_each_post_once(spark, scratch):
    # A made-up model and made-up posts.
    weights = spark.createDataFrame([("hate", 0, None, 0.2), ("hate", 1, "bad", 1.0), ("irony", 0, None, 0.0),
                                     ("irony", 1, None, 0.0), ("offensive", 0, None, 0.0),
                                     ("offensive", 1, None, 0.1)], "task string, class_id int, term string, weight double")
    schema = "post_id string, author_id string, created_at timestamp, text string"
    p1 = [("1", "a", T(2023, 1, 1), "bad day"), ("2", "a", T(2023, 1, 2), "good day"), ("3", "b", None, "")]
    p2 = [("4", "b", T(2023, 2, 1), "bad bad")]
    for part in (p1, p2, p1):
        land(spark, part, schema, f"{scratch}/landing")
        J.resume_scoring(spark, f"{scratch}/landing", weights, f"{scratch}/out", f"{scratch}/cp")
    scores = J.stored_post_scores(spark, f"{scratch}/out")
    assert scores.count() == 9
    assert scores.groupBy("task", "post_id").count().where(F.col("count") > 1).count() == 0
    from postgauge.plans.scoring import score_report

    posts = spark.createDataFrame(p1 + p2, schema)
    expected = score_report(posts, weights, "all")
    assert rows(J.stored_author_scores(spark, f"{scratch}/out")) == rows(expected)


def test_replaced_file_leaves_no_stale_author(spark, scratch):
    # A file first lands with one author's rows, then lands again with another author's.
    first = [("tweets_score_hate/x.csv", T(2024, 1, 1), 2, "7", "70", "0.2")]
    second = [("tweets_score_hate/x.csv", T(2024, 2, 1), 2, "8", "80", "0.6")]
    for part in (first, second):
        land(spark, part, SCORE_SCHEMA, f"{scratch}/landing")
        J.stream_author_means(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", n_buckets=4)
        J.refresh_score_tables(spark, f"{scratch}/landing", f"{scratch}/out2", f"{scratch}/cp2")
    got = [(r["user_id"], r["score"]) for r in J.stored_author_means(spark, f"{scratch}/out").collect()]
    assert got == [("8", 0.6)]
    tables = J.stored_score_tables(spark, f"{scratch}/out2").collect()
    assert [(r["user_id"], r["score"]) for r in tables] == [("8", 0.6)]


def fail_after_write(monkeypatch, k):
    """Make the batch raise right after its ``k``-th write to a stored table."""
    done, write = [], snapshots.write_parquet

    def written(*args):
        write(*args)
        done.append(write)
        if len(done) == k:
            raise OSError("lost")

    monkeypatch.setattr(snapshots, "write_parquet", written)


def interrupted(monkeypatch, k, update):
    """Run ``update`` so that it fails after write ``k``, then start it again."""
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        fail_after_write(patched, k)
        update()
    update()


@pytest.mark.parametrize("k", [1, 2, 3])
def test_score_files_survive_a_failed_batch(spark, scratch, monkeypatch, k):
    # Invented rows: a file lands again with another author, and that batch fails.
    def means():
        J.stream_author_means(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp", n_buckets=4)

    def tables():
        J.refresh_score_tables(spark, f"{scratch}/landing", f"{scratch}/out2", f"{scratch}/cp2", n_buckets=4)

    land(spark, [("tweets_score_hate/x.csv", T(2024, 1, 1), 2, "7", "70", "0.2")], SCORE_SCHEMA, f"{scratch}/landing")
    means()
    tables()
    land(spark, [("tweets_score_hate/x.csv", T(2024, 2, 1), 2, "8", "80", "0.6")], SCORE_SCHEMA, f"{scratch}/landing")
    interrupted(monkeypatch, k, means)
    interrupted(monkeypatch, k, tables)
    for stored in (J.stored_author_means(spark, f"{scratch}/out"), J.stored_score_tables(spark, f"{scratch}/out2")):
        assert [(r["user_id"], r["score"]) for r in stored.collect()] == [("8", 0.6)]


@pytest.mark.parametrize("k", [1, 2, 3])
def test_posts_survive_a_failed_batch(spark, scratch, monkeypatch, k):
    # Made-up dumps; the second arrival is interrupted.
    def timeline():
        J.stream_timeline(spark, f"{scratch}/dumps", f"{scratch}/out", f"{scratch}/cp", n_buckets=4)

    for n in ("1", "2"):
        land(spark, [(f"{n}.json", T(2024, 1, int(n)), dump([{"id": n, "text": n}, {"id": "9", "text": n}], None))], "path string, fetched_at timestamp, body string", f"{scratch}/dumps")
        if n == "1":
            timeline()
    interrupted(monkeypatch, k, timeline)
    assert rows(J.stored_posts(spark, f"{scratch}/out").select("post_id", "text")) == [("1", "1"), ("2", "2"), ("9", "2")]


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5, 6])
def test_scores_survive_a_failed_batch(spark, scratch, monkeypatch, k):
    # Made-up posts and a made-up model; the second arrival is interrupted.
    weights = spark.createDataFrame([("hate", 0, None, 0.2), ("hate", 1, "bad", 1.0)], "task string, class_id int, term string, weight double")

    def scoring():
        J.resume_scoring(spark, f"{scratch}/posts", weights, f"{scratch}/out", f"{scratch}/cp", ["hate"], n_buckets=4)

    for n in ("1", "2"):
        land(spark, [(n, "a", None, "bad day"), ("9", "a", None, "good day")], "post_id string, author_id string, created_at timestamp, text string", f"{scratch}/posts")
        if n == "1":
            scoring()
    interrupted(monkeypatch, k, scoring)
    assert rows(J.stored_post_scores(spark, f"{scratch}/out").select("post_id")) == [("1",), ("2",), ("9",)]
    author = J.stored_author_scores(spark, f"{scratch}/out").collect()
    assert [(r.author_id, r.n_posts, [e.post_id for e in r.evidence]) for r in author] == [("a", 3, ["1", "2", "9"])]


def test_snapshots_keep_untouched_buckets_and_ignore_repeats(spark, scratch):
    path, schema = f"{scratch}/table", "id int, n int"
    for version, new in enumerate([[(1, 1), (2, 1)], [(2, 5), (3, 1)], [(3, 9)]]):
        for _ in range(2):
            snapshots.merge_rows(spark.createDataFrame(new, schema), path, version, ["id"], lambda both: both.groupBy("id").agg(F.sum("n").cast("int").alias("n")), 3)
    assert rows(snapshots.read_snapshot(spark, path)) == [(1, 1), (2, 6), (3, 10)]
    assert rows(snapshots.read_snapshot(spark, path, before=1)) == [(1, 1), (2, 1)]
    snapshots.replace_rows(spark.createDataFrame([(7, 7)], schema), path, 3, ["id"], 3, whole=True)
    assert rows(snapshots.read_snapshot(spark, path)) == [(7, 7)]
    assert snapshots.read_snapshot(spark, path, before=0) is snapshots.read_snapshot(spark, f"{path}-none") is None


def test_only_the_newest_manifest_is_read(spark, scratch):
    path = f"{scratch}/table"
    for version in (9, 10):
        snapshots.merge_rows(spark.createDataFrame([(version,)], "id int"), path, version, ["id"], n_buckets=3)
    for name in glob.glob(f"{path}/manifests/version=9/*.parquet"):
        write_file(name, "deliberately damaged for this test")
    for name in glob.glob(f"{path}/manifests/version=9/.*.crc"):
        os.remove(name)
    assert snapshots.bucket_versions(spark, path)[0] == 10
    assert {r.id for r in snapshots.read_snapshot(spark, path).collect()} == {9, 10}


@pytest.mark.parametrize("k", [1, 2])
def test_export_rows_survive_a_failed_batch(spark, scratch, monkeypatch, k):
    # Made-up export rows.
    schema = ", ".join(f"{c} string" for c in J.EXPORT_COLUMNS)

    def update():
        J.stream_exports(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp")

    both = [tuple(v if c in ("source", "text") else None for c in J.EXPORT_COLUMNS) for v in ("s/1", "s/2")]
    land(spark, both[:1], schema, f"{scratch}/landing")
    update()
    land(spark, both[1:], schema, f"{scratch}/landing")
    interrupted(monkeypatch, k, update)
    assert rows(J.stored_clean_exports(spark, f"{scratch}/out")) == rows(clean_exports(spark.createDataFrame(both, schema)))


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_tables_reload_as_csv_files_land(spark, scratch):
    from postgauge.sources.score_files import read_score_csvs

    bucket = f"{scratch}/bucket"
    # Invented score files: two tables and one file that matches no table.
    write_file(f"{bucket}/tweets_score_hate/t1.csv", "user_id,tweet_id,not-hate\n1,10,0.5\n1,11,nan\n")
    write_file(f"{bucket}/users_score_hate/u1.csv", 'user_id,hate_score,top\n1,0.5,"[[0.5, \'a, b\']]"\n')
    write_file(f"{bucket}/scratch/notes.csv", "a,b\n1,2\n")
    J.refresh_on_arrival(spark, bucket, f"{scratch}/out", f"{scratch}/cp")
    write_file(f"{bucket}/tweets_score_hate/t2.csv", "user_id,tweet_id,not_hate\n2,20,0.25\n")
    J.refresh_on_arrival(spark, bucket, f"{scratch}/out", f"{scratch}/cp")
    got = rows(spark.read.parquet(f"{scratch}/out/tweets_score_hate"))
    assert got == rows(read_score_csvs(spark, bucket, "tweets_score_hate"))
    assert len(got) == 3 and (("1", "11", None) in got)
    users = spark.read.parquet(f"{scratch}/out/users_score_hate").collect()
    assert users[0]["top_3_hate_tweets"] == "[[0.5, 'a, b']]"
    unrouted = [r["path"] for r in spark.read.parquet(f"{scratch}/out/unrouted").collect()]
    assert len(unrouted) == 1 and unrouted[0].endswith("scratch/notes.csv")
