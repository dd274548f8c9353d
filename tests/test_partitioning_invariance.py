"""Results do not depend on how many partitions the shuffles use."""

import os

import pytest

from postgauge.plans import authors, exports, posts, scores, scoring
from tests.helpers import rows

JOBS = {
    "clean_post_exports": lambda s, d: exports.clean_exports(exports.read_table(s, d, "post_exports")),
    "lookup_batches": exports.lookup_batches,
    "post_percentiles": scores.post_percentiles,
    "rank_authors": scores.ranked_authors,
    "score_report": lambda s, d: scoring.score_report(posts.timeline_posts(s, d), scoring.read_table(s, d, "term_weights")),
    "lookup_handle_batches": authors.lookup_handle_batches,
    "latest_posts": posts.latest_posts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_for_any_partition_count(spark, data_root, name):
    d = os.path.join(data_root, "sf0.001")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows(JOBS[name](spark, d)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] and results[0]
