"""Edge cases of the per-row text rules, on invented rows."""

import pytest
from pyspark.sql import functions as F

from postgauge.functions import text as TX


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "source, expected",
    [("https://a.example/status/42", "42"), ("none", None), (None, None), ("x/007", "007"), ("12abc", None),
     ("line 9\n", None)],
)
def test_trailing_digits(spark, source, expected):
    assert one(spark, source, TX.trailing_digits) == expected


def test_links_strict_and_greedy(spark):
    text = "see https://a.example/x and vote today. It's on"
    assert one(spark, text, lambda c: TX.strip_links(c, "strict")) == "see  and vote today. It's on"
    assert one(spark, text, lambda c: TX.strip_links(c, "greedy")) == "see 's on"
    assert one(spark, text, lambda c: TX.first_link(c, "strict")) == "https://a.example/x"
    assert one(spark, "no link here", TX.first_link) is None
    assert one(spark, "a ftp://h.example/f, b", TX.first_link) == "ftp://h.example/f"
    assert one(spark, "x file:///tmp/a.txt.", TX.strip_links) == "x ."
    assert one(spark, "", TX.strip_links) == ""
    assert one(spark, None, TX.strip_links) is None
    # A line break ends a greedy link.
    assert one(spark, "go http://a.example/b c\nnext", lambda c: TX.strip_links(c, "greedy")) == "go \nnext"


def test_mask_mentions_links(spark):
    assert one(spark, "@a: hi @ httpd .@c", TX.mask_mentions_links) == "@user hi @ http .@c"
    assert one(spark, "a  b ", TX.mask_mentions_links) == "a  b "
    assert one(spark, "RT\n@x yes", TX.mask_mentions_links) == "RT\n@x yes"
    assert one(spark, "RT\n@x yes", lambda c: TX.mask_mentions_links(c, flatten_lines=True)) == "RT @user yes"
    assert one(spark, None, TX.mask_mentions_links) is None


def test_alnum_tokens_keep_empty_pieces(spark):
    assert one(spark, "Hi, you  2day! ", TX.alnum_tokens) == ["Hi", "you", "", "2day", ""]
    assert one(spark, "", TX.alnum_tokens) == [""]
    assert one(spark, None, TX.alnum_tokens) is None


def test_normalize_tokens(spark):
    assert one(spark, "Don't STOP, it's 👏 Café!", TX.normalize_tokens) == ["dont", "stop", "its", "👏", "café"]
    assert one(spark, "a\nb c", TX.normalize_tokens) == ["a\nb", "c"]


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "vote", "the", "dont", "vote", ""],)], "t array<string>")
    out = df.select(TX.remove_words(F.col("t"), ["the", "a"]).alias("r")).first()["r"]
    assert out == ["vote", "dont", "vote", ""]


def test_letter_runs(spark):
    assert one(spark, "Vote4Change!! NOW", TX.letter_runs) == ["vote", "change", "now"]
    assert one(spark, "123 ...", TX.letter_runs) == []


def test_bom_and_carriage_return(spark):
    assert one(spark, "\ufeffRepA\r", TX.strip_bom_and_cr) == "RepA"
    assert one(spark, "RepB\r\r", TX.strip_bom_and_cr) == "RepB\r"
    assert one(spark, "\ufeff\ufeffX", TX.strip_bom_and_cr) == "\ufeffX"


def test_digit_sort_key_orders_numerically(spark):
    df = spark.createDataFrame([("10",), ("9",), ("0011",), ("100",)], "v string")
    got = [r["v"] for r in df.orderBy(TX.digit_sort_key(F.col("v"))).collect()]
    assert got == ["9", "10", "0011", "100"]


def test_text_rules_run_in_the_jvm(spark):
    import contextlib
    import io

    df = spark.createDataFrame([("@a http://x.example/y z",)], "v string")
    out = df.select(TX.mask_mentions_links(F.col("v")), TX.strip_links(F.col("v")), TX.normalize_tokens(F.col("v")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    assert "Project" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_times_do_not_depend_on_the_session_zone(spark):
    from postgauge.functions.times import parse_utc, utc_month, utc_year

    df = spark.createDataFrame([("2023-12-31 23:30:00",)], "v string")
    out = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            r = df.select(
                F.unix_seconds(parse_utc(F.col("v"))).alias("s"),
                utc_year(parse_utc(F.col("v"))).alias("y"),
                utc_month(parse_utc(F.col("v"))).alias("m"),
            ).first()
            out.append((r["s"], r["y"], r["m"]))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [(1704065400, 2023, "2023-12")] * 3


def test_iso_text_without_zone_is_utc(spark):
    from postgauge.functions.times import parse_iso_utc

    df = spark.createDataFrame([("2023-05-01T10:00:00.000Z",), ("2023-05-01T10:00:00",), ("2023-05-01T12:00:00+02:00",),
                                ("junk",)], "v string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_iso_utc(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1682935200, 1682935200, 1682935200, None]
