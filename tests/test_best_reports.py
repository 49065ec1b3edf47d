"""Test that rebuilding the events table avoids shuffling full rows for events with a single report."""

from __future__ import annotations

from pyspark.sql import functions as F

from railtally.jobs.events import rebuild_events
from tests.support import row_multiset
from tests.task_metrics import measured
from tests.wide_reports import REMARK_BYTES, make_wide_reports


def test_shuffles_full_rows_only_for_events_with_multiple_reports(spark, lake):
    reports_df = make_wide_reports(spark, 2_000)
    correction_df = make_wide_reports(spark, 1).withColumn(
        "correction_ind", F.lit("true")
    )

    with measured(spark) as metrics:
        events_df = rebuild_events(lake, reports_df.unionByName(correction_df))

    assert row_multiset(events_df, "corrected", "report_count") == {
        (True, 2): 1,
        (False, 1): 1_999,
    }
    assert row_multiset(events_df, "planned_timestamp", "platform") == row_multiset(
        reports_df, "planned_timestamp", "platform"
    )
    assert metrics.shuffled_bytes < 2_000 * REMARK_BYTES / 4
