"""Sliding hashtag counts and leaderboards as Structured Streaming queries.

Counting is two chained stateful aggregations in append mode: occurrences per
5-second pane, then pane counts summed into each 300-second window.  The
watermark is declared on the incoming rows, before any filter, so rows
without hashtags advance event time too.  A window's counts are emitted once,
when the watermark passes its end; its leaderboard is computed in
``foreachBatch`` (a stream cannot rank rows itself), where all of a window's
rows arrive together, and written to a directory keyed by batch id so a
re-run batch replaces its own output instead of adding to it.

The watermark delay must cover how far rows arrive out of time order:
rows older than the watermark are dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions import text as T
from tagtide.operators import windows as W
from tagtide.streaming.batch_query import BatchQuery

DEFAULT_DELAY = "10 seconds"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming aggregation state in RocksDB (on local disk, checkpointed).

    Window state grows with the number of distinct hashtags per window; the
    default store keeps it on the JVM heap.  Takes effect for queries started
    afterwards; a query keeps the store it was first started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def sliding_counts_stream(texts: DataFrame, ts_col: str, delay: str = DEFAULT_DELAY,
                          window_seconds: int = W.WINDOW_SECONDS,
                          slide_seconds: int = W.SLIDE_SECONDS) -> DataFrame:
    """Streaming (window_end, hashtag, n) from a stream with ``text`` and ``ts_col``.

    ``texts`` must already carry the watermark on ``ts_col`` (see
    ``watermarked``); panes are gcd(window, slide) seconds wide, so every pane
    lies wholly inside or outside each window.
    """
    pane_seconds = gcd(window_seconds, slide_seconds)
    tags = texts.select(F.col(ts_col).alias("ts"), F.explode(T.hashtags(F.col("text"))).alias("hashtag"))
    panes = (tags.groupBy(F.window("ts", f"{pane_seconds} seconds").alias("pane"), "hashtag")
             .agg(F.count(F.lit(1)).alias("n")))
    # Window ends fall on multiples of the slide: starts are offset by -window mod slide.
    offset = (-window_seconds) % slide_seconds
    windows = (panes.groupBy(F.window(F.window_time("pane"), f"{window_seconds} seconds",
                                      f"{slide_seconds} seconds", f"{offset} seconds").alias("w"), "hashtag")
               .agg(F.sum("n").alias("n")))
    return windows.select(F.unix_seconds(F.col("w.end")).alias("window_end"), "hashtag",
                          F.col("n").cast("bigint").alias("n"))


def watermarked(stream: DataFrame, ts_col: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Declare the event-time watermark on the raw rows of a stream."""
    return stream.withWatermark(ts_col, delay)


def start_with_state_partitions(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state is split into ``state_partitions`` parts.

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint.  The setting is applied only while the query starts; the
    query runs on its own copy of the session settings.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def write_counts(counts: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append closed windows' counts to a Parquet sink (exactly once per window)."""
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return start_with_state_partitions(writer, counts.sparkSession, state_partitions)


def leaderboard_writer(sink: str, k: int = W.TOP_K,
                       console: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: rank each closed window and append its top k.

    With ``console`` every written row is also printed, window by window: at
    most k rows per window that closed in the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        board = W.leaderboard(batch, k).select("window_end", "hashtag", "n", "rank")
        target = f"{sink}/batch_id={batch_id}"
        board.write.mode("overwrite").parquet(target)
        if console:
            # Partition by partition: a backlog closes many windows at once.
            written = batch.sparkSession.read.parquet(target).orderBy("window_end", "rank")
            for row in written.toLocalIterator():
                print(row["window_end"], row["rank"], row["hashtag"], row["n"])
    return write


def write_leaderboard(counts: DataFrame, sink: str, checkpoint: str, k: int = W.TOP_K,
                      console: bool = False, trigger: dict | None = None,
                      state_partitions: int | None = None) -> BatchQuery:
    """Run the leaderboard of closed windows into ``sink``; resumable from ``checkpoint``."""
    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return BatchQuery(writer, leaderboard_writer(sink, k, console),
                      lambda w: start_with_state_partitions(w, counts.sparkSession, state_partitions))
