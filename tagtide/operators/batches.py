"""Ingest micro-batches: counts, empty-batch skipping and size-triggered chunks.

A chunk is a run of whole batches closed by the first batch that brings its
pending record count to at least a threshold; the next chunk starts from zero
(a batch is never split and the overshoot is not carried).  That reset makes
the rule a sequential scan, so each stream's per-batch counts - one small row
per batch, never the records themselves - pass through one task in time order,
which holds nothing but the pending count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.timefmt import bucket_end_ms

DEFAULT_THRESHOLD = 100_000


def batch_counts(lines: DataFrame, ts_col: str = "ingest_ts", batch_seconds: int = 1) -> DataFrame:
    """Lines per batch; ``batch_ms`` is the end of the bucket of ``ts_col``."""
    return (lines.select(bucket_end_ms(F.col(ts_col), batch_seconds).alias("batch_ms"))
            .groupBy("batch_ms").agg(F.count(F.lit(1)).alias("n")))


def with_batch_ms(lines: DataFrame, ts_col: str = "ingest_ts", batch_seconds: int = 1) -> DataFrame:
    """Tag each line with the end of its batch bucket in epoch ms."""
    return lines.withColumn("batch_ms", bucket_end_ms(F.col(ts_col), batch_seconds))


def skip_empty_batches(log: DataFrame) -> DataFrame:
    """One row per (stream_id, batch_ms) that holds records.

    A batch logged more than once counts by its entry with the greatest
    ``log_id``; ``max_by`` aggregates partially before the shuffle.
    """
    latest = (log.groupBy("stream_id", "batch_ms")
              .agg(F.max_by("records", "log_id").alias("records")))
    return latest.where(F.col("records") > 0)


def _numbered(threshold: int) -> Callable:
    """Add each batch's pending count, whether it closes its chunk, and the chunk's number in the stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, pending, chunk = None, 0, 0
        for batch in batches:
            totals, flushes, chunks = [], [], []
            for own, records in zip(batch["stream_id"].to_pylist(), batch["records"].to_pylist(), strict=True):
                if own != stream:
                    stream, pending, chunk = own, 0, 0
                pending += records
                totals.append(pending)
                flushes.append(pending >= threshold)
                chunks.append(chunk)
                if flushes[-1]:
                    pending, chunk = 0, chunk + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(totals, pa.int64()), pa.array(flushes, pa.bool_()), pa.array(chunks, pa.int64())],
                names=[*batch.schema.names, "pending", "flush", "chunk"])

    return run


def assign_chunks(batches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-batch chunk assignment for (stream_id, batch_ms, records) rows.

    Adds ``pending`` (records since the last flush, this batch included),
    ``flush`` (this batch closes a chunk), ``chunk_ms`` (the closing batch, or
    the last batch of the still-open tail) and ``closed``.  An empty batch
    belongs to the chunk that is open when it comes.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    rows = batches.select(*(F.col(c).cast("bigint").alias(c) for c in ("stream_id", "batch_ms", "records")))
    numbered = (rows.repartition("stream_id").sortWithinPartitions("stream_id", "batch_ms")
                .mapInArrow(_numbered(threshold), "stream_id long, batch_ms long, records long, "
                                                  "pending long, flush boolean, chunk long"))
    whole = Window.partitionBy("stream_id", "chunk")
    return numbered.select("stream_id", "batch_ms", "records", "pending", "flush",
                           F.max("batch_ms").over(whole).alias("chunk_ms"), F.max("flush").over(whole).alias("closed"))


def pending_counts(batches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(stream_id, batch_ms, pending, flush) after each non-empty batch."""
    return assign_chunks(batches, threshold).select("stream_id", "batch_ms", "pending", "flush")


def chunk_summary(assigned: DataFrame) -> DataFrame:
    """One row per chunk: first batch, batch count, records and closed flag."""
    return (assigned.groupBy("stream_id", "chunk_ms")
            .agg(F.min("batch_ms").alias("first_batch_ms"),
                 F.count(F.lit(1)).alias("batches"),
                 F.sum("records").cast("bigint").alias("records"),
                 F.first("closed").alias("closed")))


def size_triggered_chunks(batches: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(stream_id, chunk_ms, first_batch_ms, batches, records, closed)."""
    return chunk_summary(assign_chunks(batches, threshold)).select(
        "stream_id", "chunk_ms", "first_batch_ms", "batches", "records", "closed")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """The pending buffer: every batch appended, duplicates kept (UNION ALL)."""
    if not batches:
        raise ValueError("no batches")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch)
    return out
