"""Test that deduplication shuffles full rows only for duplicate candidates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railtally.analytics.journeys import summarize_journeys
from railtally.operators.repeats import BLOOM_FILTER_WORDS, split_duplicate_candidates
from tests.support import row_multiset, create_df
from tests.task_metrics import measured
from tests.wide_reports import REMARK_BYTES, make_wide_reports


@pytest.mark.parametrize("words", [1, 16, BLOOM_FILTER_WORDS])
def test_no_false_negatives_at_any_bloom_filter_size(spark, words):
    duplicate_keys = [None, *range(100)]
    df = create_df(
        spark, enumerate([*range(1_000), None, *duplicate_keys]), "place long, key long"
    )

    unique_rows, candidate_rows = (
        row_multiset(part)
        for part in split_duplicate_candidates(df, "key", words=words)
    )

    assert unique_rows + candidate_rows == row_multiset(df)
    assert not {key for _, key in unique_rows} & set(duplicate_keys)


def test_summarize_journeys_deduplicates_full_rows_with_bounded_shuffle(spark):
    reports_df = make_wide_reports(spark, 2_000)
    duplicate_df = make_wide_reports(spark, 1)
    df = reports_df.unionByName(duplicate_df).unionByName(
        duplicate_df.withColumn("route", F.lit(""))
    )

    with measured(spark) as metrics:
        counts = row_multiset(summarize_journeys(df), "train_id", "report_count")

    assert counts == {("A", 2_001): 1}
    assert metrics.shuffled_bytes < 2_000 * REMARK_BYTES / 4
