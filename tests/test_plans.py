"""Physical plans keep the properties the jobs are built for."""

from __future__ import annotations

import contextlib
import io

from tagtide.plans import feed, stages, trending


def _plan(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_leaderboard_limits_before_shuffle_and_prunes_scan(spark, sf_small):
    plan = _plan(trending.trending_hashtags_job(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan and "partial_sum" in plan
    formatted = _plan(trending.trending_hashtags_job(spark, sf_small), "formatted")
    assert "EqualTo(routing_key,load)" in formatted
    assert "ReadSchema: struct<routing_key:string,value:binary,ingest_ts:timestamp>" in formatted


def test_each_line_is_parsed_once(spark, sf_small):
    jobs = [feed.reject_summary_job, feed.device_counts_job, feed.parse_json_job, feed.raw_to_json_job,
            feed.hashtag_counts_job, trending.trending_hashtags_event_time_job, trending.trending_hashtags_job]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        assert plan.count("parseJson") == 1, job.__name__


def test_hashtag_jobs_skip_lines_without_hash_in_the_scan(spark, sf_small):
    formatted = _plan(feed.hashtag_counts_job(spark, sf_small), "formatted")
    assert "StringContains(value,#)" in formatted


def test_global_top_k_is_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(feed.hashtags_top10_job(spark, sf_small))


def test_routing_broadcasts_small_bindings(spark, sf_small):
    assert "BroadcastHashJoin" in _plan(stages.queue_depths_job(spark, sf_small))
