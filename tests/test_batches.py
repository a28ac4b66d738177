"""Ingest batches: bucket rule, empty-batch skipping and size-triggered chunks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tagtide.operators import batches as B


def _brute_chunks(records, threshold):
    """Sequential rule: pending after each batch and the chunk index of each batch."""
    pending, chunk, out_pending, out_chunk, closes = 0, 0, [], [], []
    for i, r in enumerate(records):
        pending += r
        out_pending.append(pending)
        out_chunk.append(chunk)
        if pending >= threshold:
            closes.append(i)
            pending, chunk = 0, chunk + 1
    return closes, out_pending, out_chunk


def test_chunks_match_sequential_rule(spark):
    """Streams of made-up counts, empty batches and a very large one included."""
    rng = np.random.default_rng(7)
    streams = {i: rng.integers(0, 50, size=rng.integers(1, 60)).tolist() for i in range(40)}
    streams[0][-1] = 900
    rows = [(i, 1000 * k, n) for i, records in streams.items() for k, n in enumerate(records)]
    batches = spark.createDataFrame(rows, "stream_id long, batch_ms long, records long").repartition(7)
    for threshold in (1, 70, 10_000):
        want = []
        for i, records in streams.items():
            closes, pending, chunk = _brute_chunks(records, threshold)
            ends = [*closes, len(records) - 1]
            want += [(i, 1000 * k, n, pending[k], k in closes, 1000 * ends[chunk[k]], chunk[k] < len(closes))
                     for k, n in enumerate(records)]
        assert sorted(map(tuple, B.assign_chunks(batches, threshold).collect())) == want


def _log(spark, rows):
    return spark.createDataFrame(rows, "log_id long, stream_id long, batch_ms long, records long")


def test_size_triggered_chunks_with_skipped_empty_batch(spark):
    records = [4, 0, 4, 4, 9, 1, 25, 3]
    log = _log(spark, [(i, 1, 1000 * (i + 1), r) for i, r in enumerate(records)])
    batches = B.skip_empty_batches(log)
    pending = {r.batch_ms: (r.pending, r.flush) for r in B.pending_counts(batches, 10).collect()}
    assert 2000 not in pending
    assert [pending[ms] for ms in sorted(pending)] == [
        (4, False), (8, False), (12, True), (9, False), (10, True), (25, True), (3, False)]
    chunks = sorted(tuple(r) for r in B.size_triggered_chunks(batches, 10).collect())
    assert chunks == [(1, 4000, 1000, 3, 12, True), (1, 6000, 5000, 2, 10, True),
                      (1, 7000, 7000, 1, 25, True), (1, 8000, 8000, 1, 3, False)]


def test_duplicate_log_entries_keep_latest(spark):
    log = _log(spark, [(1, 5, 1000, 3), (2, 5, 1000, 3), (3, 5, 2000, 0), (4, 6, 1000, 7), (5, 6, 1000, 8)])
    rows = sorted(tuple(r) for r in B.skip_empty_batches(log).collect())
    assert rows == [(5, 1000, 3), (6, 1000, 8)]


def test_batch_bucket_end(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:00.4",), ("2026-03-02 00:00:01",), ("2026-03-02 00:00:00.999999",)],
                               "t string").select(F.col("t").cast("timestamp").alias("ingest_ts"))
    rows = sorted(tuple(r) for r in B.batch_counts(df).collect())
    assert rows == [(1772409601000, 2), (1772409602000, 1)]


def test_chunk_feed_lines_sum_to_feed(spark, sf_mid):
    from tagtide.plans import batches
    chunks = batches.chunk_feed_lines_job(spark, sf_mid, threshold=250).collect()
    total = spark.read.parquet(f"{sf_mid}/feed_lines.parquet").count()
    assert sum(r.lines for r in chunks) == total
    assert all(r.lines >= 250 for r in chunks if r.closed)
    assert sum(1 for r in chunks if not r.closed) <= 1


def test_union_batches_keeps_repeats(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, value string")
    second = spark.createDataFrame([(3, "a"), (4, "")], "seq long, value string")
    rows = sorted(tuple(r) for r in B.union_batches([first, second]).collect())
    assert rows == [(1, "a"), (2, "b"), (3, "a"), (4, "")]
