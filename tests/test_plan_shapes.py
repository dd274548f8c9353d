"""Plan checks: global ranks and positions never pass post-sized data through a single
partition, filters and column pruning reach the scans, and per-group limits run before the
shuffle."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from postgauge.plans import exports, posts, scores, scoring
from postgauge.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_percentiles_use_ranges_not_one_partition(spark, data_dir):
    plan = plan_of(scores.post_percentiles(spark, data_dir))
    assert "SinglePartition" not in plan
    assert "percent_rank" not in plan


def single_partition_inputs(plan: str) -> list[str]:
    """The input columns of every exchange into a single partition in a formatted plan."""
    nodes = plan.split("\n\n(")
    return [n for n in nodes if n.split("\n", 1)[0].strip().endswith("Exchange") and "SinglePartition" in n]


def test_batches_number_rows_in_ranges(spark, data_dir):
    plan = plan_of(exports.lookup_batches(spark, data_dir))
    singles = single_partition_inputs(plan)
    # Only the small table of per-range totals (one row per range) meets in one partition.
    assert singles and all("_range_total" in n and "post_id" not in n for n in singles)


def test_report_limits_groups_before_the_shuffle(spark, data_dir):
    report = scoring.score_report(posts.timeline_posts(spark, data_dir), read_table(spark, data_dir, "term_weights"))
    plan = plan_of(report)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark, data_dir):
    plan = plan_of(posts.time_slice_posts(spark, data_dir))
    assert "ReadSchema: struct<path:string,fetched_at:timestamp,body:string>" in plan
    loaded = scores.author_mean_scores(spark, data_dir)
    plan = plan_of(loaded)
    assert "ReadSchema: struct<path:string,landed_at:timestamp" in plan
    plan = plan_of(read_table(spark, data_dir, "score_files").where(F.col("row_no") > 1).select("path"))
    assert "PushedFilters: [IsNotNull(row_no), GreaterThan(row_no,1)]" in plan


def test_only_used_post_columns_are_shuffled(spark, data_dir):
    for job, unused in [(scoring.authors_to_score, ("topics", "urls", "mentions")), (posts.top_themes, ("text", "urls", "mentions"))]:
        exchanges = [n for n in plan_of(job(spark, data_dir)).split("\n\n(") if "Exchange" in n.split("\n", 1)[0]]
        aggregates = [n for n in plan_of(job(spark, data_dir)).split("\n\n(") if "partial_min_by" in n]
        assert exchanges and aggregates and not any(f"{c}," in n or f"{c}#" in n for n in aggregates for c in unused)
