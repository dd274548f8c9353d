"""Decoding of double-encoded dump files, against Python's own JSON decoder."""

import datetime
import json
import os


from postgauge.sources import dumps as D
from tests.helpers import physical_plan

T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)
T1 = datetime.datetime(2024, 2, 1, 12, 0, 0)


def literal(page: dict) -> str:
    return json.dumps(json.dumps(page))


def dumps_df(spark, rows):
    return spark.createDataFrame(rows, "path string, fetched_at timestamp, body string")


# Invented posts; the texts hold quotes, emoji, line breaks, backslashes and the literal
# boundary sequence itself.
TRICKY = 'he said "hi" 👋\nnew line \\ back }""{ inside'


def test_joined_pages_empty_page_and_tricky_text(spark):
    page1 = {"data": [{"id": "1", "author_id": "9", "text": TRICKY, "created_at": "2023-05-01T10:00:00.000Z",
                       "entities": {"mentions": [{"username": "Ann"}, {"username": "ann"}]},
                       "context_annotations": [{"entity": {"name": "Energy"}}]}],
             "meta": {"result_count": 1}}
    page2 = {"meta": {"result_count": 0}}
    body = literal(page1) + literal(page2)
    posts = D.ingest_timeline(dumps_df(spark, [("a.json", T0, body)])).collect()
    assert len(posts) == 1
    p = posts[0]
    assert p["text"] == TRICKY
    assert p["mentions"] == ["Ann", "ann"]
    assert p["topics"] == ["Energy"]
    assert p["hashtags"] == [] and p["urls"] == []
    assert p["created_at"] == datetime.datetime(2023, 5, 1, 10, 0, 0)
    assert p["conversation_id"] is None


def test_rejected_bodies(spark):
    # Deliberately corrupted bodies, made up for the test.
    good = literal({"data": [{"id": "1"}]})
    rows = [
        ("truncated.json", T0, good[:-5]),
        ("empty.json", T0, ""),
        ("spaced.json", T0, good + " " + good),
        ("number.json", T0, good + ",5"),
        ("not_object.json", T0, json.dumps("[1, 2]")),
        ("raw_object.json", T0, '{"data": []}'),
        ("ok.json", T0, good),
    ]
    rejected = {r["path"]: r["reason"] for r in D.rejected_dumps(dumps_df(spark, rows)).collect()}
    assert set(rejected) == {"truncated.json", "empty.json", "spaced.json", "number.json", "not_object.json",
                             "raw_object.json"}
    assert D.ingest_timeline(dumps_df(spark, rows)).count() == 1


def test_only_whole_runs_of_objects_are_accepted(spark):
    # Deliberately odd bodies, made up for the test.
    page = '{"data": [{"id": "1"}]}'
    good = json.dumps(page)
    bad = [good + "] junk", good + '""', '""' + good, json.dumps(page + " junk"), json.dumps(page + "] junk"),
           json.dumps(page + "} junk"), json.dumps(page + "," + page), json.dumps(page + ',"x":1'), json.dumps("")]
    fine = [good, json.dumps(page + "\n") + json.dumps("\t " + page), good.replace("{", "\\u007b") + good]
    found = D.classify_dumps(dumps_df(spark, [(f"{k:02}", T0, b) for k, b in enumerate(bad + fine)])).orderBy("path")
    assert [None if r["pages"] is None else len(r["pages"]) for r in found.collect()] == [None] * len(bad) + [1, 2, 2]


def test_literals_are_decoded_once(spark):
    found = D.classify_dumps(dumps_df(spark, [("a.json", T0, None), ("a.json", T0, None)]))
    assert [(r["reject_reason"], r["pages"]) for r in found.collect()] == [("empty body", None)] * 2
    assert found.columns == ["path", "fetched_at", "body", "reject_reason", "pages"]
    assert physical_plan(found).count("from_json(") == 1


def test_latest_fetch_wins_then_smallest_path(spark):
    # Made-up copies of one post.
    old = literal({"data": [{"id": "5", "text": "old"}]})
    new = literal({"data": [{"id": "5", "text": "new"}]})
    rows = [("b.json", T1, new), ("a.json", T1, new), ("c.json", T0, old)]
    p = D.ingest_timeline(dumps_df(spark, rows)).collect()
    assert [(r["text"], r["path"]) for r in p] == [("new", "a.json")]


def test_page_count_mismatch_report(spark):
    body = literal({"data": [{"id": "1"}, {"id": "2"}], "meta": {"result_count": 3}}) + literal({"meta": {"result_count": 0}})
    out = D.page_count_mismatches(D.post_pages(dumps_df(spark, [("x.json", T0, body)]))).collect()
    assert [(r["page_no"], r["n_records"], r["result_count"]) for r in out] == [(0, 2, 3)]


def test_profiles_without_data_give_nothing(spark):
    body = literal({"errors": [{"value": "gone", "detail": "not found"}]}) + literal(
        {"data": [{"id": "7", "username": "Rep", "public_metrics": {"followers_count": 3}}]}
    )
    out = D.ingest_profiles(dumps_df(spark, [("u.json", T0, body)])).collect()
    assert [(r["id"], r["followers_count"], r["verified"]) for r in out] == [("7", 3, None)]


def test_latest_profiles_is_order_independent(spark):
    p_old = literal({"data": [{"id": "7", "username": "a", "public_metrics": {"followers_count": 1}}]})
    p_new = literal({"data": [{"id": "7", "username": "a", "public_metrics": {"followers_count": 2}}]})
    one = D.latest_profiles(D.ingest_profiles(dumps_df(spark, [("1.json", T1, p_new), ("2.json", T0, p_old)])))
    two = D.latest_profiles(D.ingest_profiles(dumps_df(spark, [("2.json", T0, p_old), ("1.json", T1, p_new)])))
    assert one.collect()[0]["followers_count"] == two.collect()[0]["followers_count"] == 2


def test_matches_python_decoder_on_the_tables(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "timeline_dumps.parquet")
    raw = spark.read.parquet(path).collect()
    decoder = json.JSONDecoder()
    expected = {}
    for r in raw:
        i, body = 0, r["body"]
        while i < len(body):
            s, i = decoder.raw_decode(body, i)
            for post in json.loads(s).get("data", []):
                key = (r["fetched_at"], r["path"])
                best = expected.get(post["id"])
                if best is None or (-key[0].timestamp(), key[1]) < (-best[0][0].timestamp(), best[0][1]):
                    expected[post["id"]] = (key, post["text"])
    got = {r["post_id"]: r["text"] for r in D.ingest_timeline(spark.read.parquet(path)).collect()}
    assert got == {k: v[1] for k, v in expected.items()}


def test_quarantine_and_mismatches_match_reference_sql(spark, scratch):
    import duckdb

    from postgauge.plans import posts as P
    from tests.helpers import duck_rows, rows

    # Made-up dumps, some deliberately corrupted.
    good = literal({"data": [{"id": "1"}, {"id": "2"}], "meta": {"result_count": 3}})
    empty = literal({"meta": {"result_count": 0}})
    timeline = [("t1.json", T0, good + empty), ("t2.json", T0, good[:-4]), ("t3.json", T0, ""),
                ("t4.json", T0, json.dumps("[1]")), ("t5.json", T0, good + " " + good)]
    profiles = [("p1.json", T1, literal({"errors": [{"value": "x"}]})), ("p2.json", T1, "not json")]
    schema = "path string, fetched_at timestamp, body string"
    spark.createDataFrame(timeline, schema).write.parquet(f"{scratch}/timeline_dumps.parquet")
    spark.createDataFrame(profiles, schema).write.parquet(f"{scratch}/profile_dumps.parquet")
    con = duckdb.connect()
    for t in ("timeline_dumps", "profile_dumps"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scratch}/{t}.parquet/*.parquet')")
    for job, sql in [(P.dump_quarantine, P.DUMP_QUARANTINE_SQL), (P.page_count_mismatches, P.PAGE_COUNT_MISMATCHES_SQL)]:
        df = job(spark, scratch)
        cols, expected = duck_rows(con, sql)
        assert df.columns == cols
        assert rows(df) == expected and expected
