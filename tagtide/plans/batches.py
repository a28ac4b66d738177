"""Jobs over ingest micro-batches and the size-triggered archive chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators import batches as B
from tagtide.session import work_dir
from tagtide.sources.tables import read_table


def batch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per 1-second ingest batch: (batch_ms, n)."""
    return B.batch_counts(read_table(spark, tables_dir, "feed_lines"))


def skip_empty_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged batches that hold records: (stream_id, batch_ms, records)."""
    return B.skip_empty_batches(read_table(spark, tables_dir, "ingest_batches"))


def pending_counts_job(spark: SparkSession, tables_dir: str,
                       threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
    """Pending records after each non-empty batch: (stream_id, batch_ms, pending, flush)."""
    return B.pending_counts(skip_empty_batches_job(spark, tables_dir), threshold)


def size_triggered_chunks_job(spark: SparkSession, tables_dir: str,
                              threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
    """Archive chunks of the logged batches, per stream."""
    return B.size_triggered_chunks(skip_empty_batches_job(spark, tables_dir), threshold)


def feed_batches(lines: DataFrame) -> DataFrame:
    """The landing feed's 1-second batches as one stream: (stream_id, batch_ms, records)."""
    return B.batch_counts(lines).select(F.lit(0).cast("bigint").alias("stream_id"), "batch_ms",
                                        F.col("n").alias("records"))


def chunk_feed_lines_job(spark: SparkSession, tables_dir: str,
                         threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
    """Archive chunks the flush rule makes of the feed: one row per chunk."""
    lines = read_table(spark, tables_dir, "feed_lines").select("ingest_ts")
    summary = B.chunk_summary(B.assign_chunks(feed_batches(lines), threshold))
    return summary.select("chunk_ms", "first_batch_ms", "batches",
                          F.col("records").alias("lines"), "closed")


def lines_with_chunks(lines: DataFrame, threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
    """Tag every line with ``batch_ms`` and the ``chunk_ms`` of its archive chunk.

    The chunk rule runs over per-batch counts; the (batch_ms -> chunk_ms) map
    has one row per batch and is joined back to the lines.
    """
    tagged = B.with_batch_ms(lines)
    assigned = B.assign_chunks(feed_batches(tagged.select("ingest_ts")), threshold)
    return tagged.join(assigned.select("batch_ms", "chunk_ms", "closed"), "batch_ms")


def union_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed's 1-second batches into one pending buffer and read it back.

    The lines, tagged with their batch, are appended to a staging table under
    the checkpoint root - the buffer a stream fills one micro-batch at a time
    (``streaming.ingest.ChunkingIngest``) - and read back as one scan, the
    union of every staged batch; repeated lines stay repeated.  Returns
    (seq, value).
    """
    staging = f"{work_dir(spark, 'pending-buffer')}/batches"
    lines = B.with_batch_ms(read_table(spark, tables_dir, "feed_lines").select("seq", "ingest_ts", "value"))
    lines.write.mode("append").parquet(staging)
    return spark.read.parquet(staging).select("seq", "value")
