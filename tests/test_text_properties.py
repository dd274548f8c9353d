"""The JVM-side text rules agree with plain Python versions on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postgauge.functions import text as TX

# Generated strings mix letters, digits, punctuation, spaces, line breaks, '@', link
# prefixes and an emoji, so every rule has something to act on.
PIECES = st.sampled_from(["a", "Z", "7", " ", "  ", "\n", "@", "@x", "http", "https://h.example/p?q=1", ",", ".",
                          "'", "#", "ftp://f.example/x,", "é", "👍", "RT", "do", "n't", "Café"])
TEXTS = st.lists(PIECES, max_size=25).map("".join)

SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def collect(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def py_mask(t):
    def piece(p):
        if p.startswith("@") and len(p) > 1:
            return "@user"
        if p.startswith("http"):
            return "http"
        return p

    return " ".join(piece(p) for p in t.split(" "))


def py_normalize(t):
    return re.sub(r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]""", "", t.lower()).split(" ")


def py_alnum(t):
    return [re.sub("[^A-Za-z0-9]", "", p) for p in t.split(" ")]


# Python's \b is Unicode-aware like Java's; the link classes are ASCII only.
PY_LINK = re.compile(r"\b(?:https?|ftp|file)://[-A-Za-z0-9+&@#/%?=~_|!:,.;]*[-A-Za-z0-9+&@#/%=~_|]")


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_mask_normalize_and_alnum(spark, texts):
    assert collect(spark, texts, TX.mask_mentions_links) == [py_mask(t) for t in texts]
    assert collect(spark, texts, TX.normalize_tokens) == [py_normalize(t) for t in texts]
    assert collect(spark, texts, TX.alnum_tokens) == [py_alnum(t) for t in texts]


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_links_and_letter_runs(spark, texts):
    assert collect(spark, texts, TX.strip_links) == [PY_LINK.sub("", t) for t in texts]
    firsts = [m.group(0) if (m := PY_LINK.search(t)) else None for t in texts]
    assert collect(spark, texts, TX.first_link) == firsts
    assert collect(spark, texts, TX.letter_runs) == [re.findall("[a-z]+", t.lower()) for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet="ab/09 x\n", max_size=12), min_size=1, max_size=20))
def test_trailing_digits(spark, values):
    expected = [m.group(0) if (m := re.search(r"[0-9]+\Z", v)) else None for v in values]
    assert collect(spark, values, TX.trailing_digits) == expected
