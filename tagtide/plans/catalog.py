"""Named jobs: every job of the library, each a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import archive_jobs, batches, feed, stages, trending

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "project_text": feed.project_text_job,
    "tokenize": feed.tokenize_job,
    "filter_hashtags": feed.filter_hashtags_job,
    "filter_latin": feed.filter_latin_job,
    "hashtag_counts": feed.hashtag_counts_job,
    "hashtags_sorted": feed.hashtags_sorted_job,
    "hashtags_top10": feed.hashtags_top10_job,
    "tumbling_batches": feed.tumbling_batches_job,
    "sliding_hashtag_counts": feed.sliding_hashtag_counts_job,
    "parse_json": feed.parse_json_job,
    "classify_device": feed.classify_device_job,
    "formalize_posts": feed.formalize_posts_job,
    "enrich_device": feed.enrich_device_job,
    "device_counts": feed.device_counts_job,
    "reject_quarantine": feed.reject_quarantine_job,
    "reject_summary": feed.reject_summary_job,
    "parse_created_at": feed.parse_created_at_job,
    "raw_to_json": feed.raw_to_json_job,
    "typed_to_json": feed.typed_to_json_job,
    "audience_profiles": feed.audience_profiles_job,
    "related_hashtags": feed.related_hashtags_job,
    "hashtag_reach": feed.hashtag_reach_job,
    "profile_history": feed.profile_history_job,
    "influential_accounts": feed.influential_accounts_job,
    "rising_hashtags": feed.rising_hashtags_job,
    "trending_hashtags": trending.trending_hashtags_job,
    "trending_hashtags_event_time": trending.trending_hashtags_event_time_job,
    "archive_trending_backfill": trending.archive_trending_backfill_job,
    "batch_counts": batches.batch_counts_job,
    "skip_empty_batches": batches.skip_empty_batches_job,
    "pending_counts": batches.pending_counts_job,
    "size_triggered_chunks": batches.size_triggered_chunks_job,
    "chunk_feed_lines": batches.chunk_feed_lines_job,
    "union_batches": batches.union_batches_job,
    "topic_consume": stages.topic_consume_job,
    "payload_utf8": stages.payload_utf8_job,
    "topic_route": stages.topic_route_job,
    "queue_depths": stages.queue_depths_job,
    "transform_posts": stages.transform_posts_job,
    "load_text": stages.load_text_job,
    "topic_publish": stages.topic_publish_job,
    "extract_queue_trending": stages.extract_queue_trending_job,
    "ingest_posts": stages.ingest_posts_job,
    "end_to_end_trending": stages.end_to_end_trending_job,
    "archive_inventory": stages.archive_inventory_job,
    "packed_chunks": stages.packed_chunks_job,
    "archive_write": archive_jobs.archive_write_job,
    "trending_hashtags_approx": feed.trending_hashtags_approx_job,
}
