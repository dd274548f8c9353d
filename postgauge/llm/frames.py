"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What ends a word in every operator here: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"


def broadcast_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a shuffled join.
    Counting runs a job, so ``df`` should be stored already."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def word_count(text: Column) -> Column:
    """Number of words of each text, 0 for null."""
    each = F.regexp_replace(F.concat(text, F.lit(" ")), rf"[{BLANKS}]*+[^{BLANKS}]++[{BLANKS}]++", "x")
    return F.when(text.rlike(rf"[^{BLANKS}]"), F.length(each)).otherwise(0).cast("long")
