"""Small cases with results worked out by hand. All rows are made up for the tests."""

import pytest

from postgauge.operators.reports import author_report
from postgauge.plans.authors import attach_metadata, purge_opted_out_scores, rescored
from postgauge.plans.scoring import segments


def test_posts_without_an_author_are_in_no_report(spark):
    scores = spark.createDataFrame([("a", "1", 0.5, "x"), (None, "2", 0.1, "y")], "author_id string, post_id string, score double, text string")
    assert [r.author_id for r in author_report(scores, ["author_id"]).collect()] == ["a"]
    classes = spark.createDataFrame([("a", 0.1, 0.2, 0.7), (None, 0.7, 0.2, 0.1)], "author_id string, negative double, neutral double, positive double")
    assert [(r.author_id, r.segment) for r in segments(classes).collect()] == [("a", "positive")]


def test_metadata_rows_that_differ_in_name_both_count(spark):
    meta = [("H", "Ann", "D", "House", "NY", "1"), ("H", "Ann B.", "D", "House", "NY", "1"), ("H", "Ann", "D", "House", "NY", "1")]
    profiles = spark.createDataFrame([("1", "h", "Ann")], "id string, username string, name string")
    table = spark.createDataFrame(meta, "handle string, full_name string, party string, office string, state string, district string")
    assert attach_metadata(profiles, table).count() == 2


def test_rescored_tables(spark):
    rows = [("t", 1, 1.0), ("t", 2, 3.0), ("t", 3, 3.0), ("t", 4, None), ("u", 5, 2.0)]
    got = {r.row_no: (r.scaled_score, r.percentile) for r in rescored(spark.createDataFrame(rows, "table_name string, row_no int, score double")).collect()}
    assert got[1] == (pytest.approx(-(2**0.5)), 0.0) and got[2] == got[3] == (pytest.approx(0.5**0.5), 0.5)
    assert got[4] == (None, None) and got[5] == (0.0, 0.0)


def test_purge_keeps_the_columns_in_order(spark, data_root):
    purged = purge_opted_out_scores(spark, f"{data_root}/sf0.001")
    assert purged.columns == ["table_name", "task", "path", "row_no", "user_id", "tweet_id", "score", "evidence", "scaled_score", "percentile"]
    assert purged.count() > 0
