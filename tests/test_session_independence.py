"""Results do not depend on the caller's session time zone or ANSI setting."""

from __future__ import annotations

import pytest

from tagtide.plans import batches, feed, trending


def _epoch_rows(rows):
    return sorted(tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in row) for row in rows)


@pytest.mark.parametrize("key,value", [("spark.sql.session.timeZone", "America/New_York"),
                                       ("spark.sql.ansi.enabled", "false")])
def test_jobs_ignore_session_settings(spark, sf_small, key, value):
    jobs = [trending.trending_hashtags_job, feed.parse_created_at_job, batches.batch_counts_job,
            feed.tumbling_batches_job]
    before = [_epoch_rows(job(spark, sf_small).collect()) for job in jobs]
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        after = [_epoch_rows(job(spark, sf_small).collect()) for job in jobs]
    finally:
        spark.conf.set(key, previous)
    assert before == after
