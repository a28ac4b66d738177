"""The ingest stream: publish every line and archive it in size-triggered chunks.

``ChunkingIngest`` is a ``foreachBatch`` function.  For each non-empty
micro-batch it stages the lines under ``staged/batch_id=<id>`` (durable, so
nothing pending is lost when the job stops), publishes them to the extract
queue as one batch of its producer, and adds them to the pending count.
When the count reaches the threshold, every pending batch is written as one
gzip chunk ``tweets/tweets_<ms>`` named by the closing batch (the next free
millisecond, where several chunks close in one second), and the count restarts
from zero.  Batches and chunks are renamed into place once, and the small pending
state is saved after them, so a re-run batch keeps what it had published.  A
chunk's name and batches are saved before it is written, and a restarted sink
first finishes that chunk.  So wherever the job stops, no line is lost or
archived twice.  ``flush``
archives what is still pending when the stream stops.
"""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.timefmt import bucket_end_ms
from tagtide.functions.utf8 import encode_utf8
from tagtide.operators.batches import DEFAULT_THRESHOLD
from tagtide.sources import archive, fs, topics
from tagtide.sources.manifest import Manifest
from tagtide.streaming.batch_query import BatchQuery


class ChunkingIngest:
    """``foreachBatch`` sink that publishes, stages and archives raw lines.

    Its state is a few numbers - where the pending batches start, how many
    records they hold, the last batch's and the last chunk's time - saved as a
    new small file each time; the chunks written are logged one small file each.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD,
                 producer: str = "live"):
        self.spark = spark
        self.root = root
        self.threshold = threshold
        self.producer = producer
        self.archive_root = f"{root}/archive"
        self.staged = f"{root}/staged"
        self.chunk_log = f"{root}/chunks"
        self.record = Manifest(spark, f"{root}/state", {
            "last_batch_id": -1, "last_chunk_ms": None, "first_pending": None, "last_pending": None, "pending_batches": 0,
            "pending_records": 0, "last_batch_ms": None, "writing": None})
        self.state = self.record.load()
        self._finish_chunk()

    def _save_state(self, batch_id: int) -> None:
        self.state["last_batch_id"] = batch_id
        self.record.save(self.state)

    # -- per batch -----------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.state["last_batch_id"]:
            return
        stats = batch.agg(F.count(F.lit(1)).alias("n"),
                          F.max(bucket_end_ms(F.col("ingest_ts"))).alias("batch_ms")).first()
        if stats["n"] == 0:
            self._save_state(batch_id)
            return
        batch_ms = int(stats["batch_ms"])
        staged = f"{self.staged}/batch_id={batch_id}"
        (batch.select("seq", "ingest_ts", "value").withColumn("batch_ms", F.lit(batch_ms))
         .write.mode("overwrite").parquet(staged))
        lines = self.spark.read.parquet(staged)
        messages = lines.select(F.col("seq").alias("msg_id"), encode_utf8(F.col("value")).alias("value"),
                                "ingest_ts")
        topics.publish_batch(topics.envelope(messages, "extract", self.producer), self.root, "extract", self.producer, batch_id)
        if self.state["first_pending"] is None:
            self.state["first_pending"] = batch_id
        self.state["pending_batches"] += 1
        self.state["pending_records"] += int(stats["n"])
        self.state["last_batch_ms"] = batch_ms
        self.state["last_pending"] = batch_id
        if self.state["pending_records"] >= self.threshold:
            self._close_chunk(closed=True)
        self._save_state(batch_id)
        self._finish_chunk()

    def _close_chunk(self, closed: bool) -> None:
        """Turn the pending batches into a chunk that is still to be written."""
        first = self.state["first_pending"]
        if first is None:
            return
        chunk_ms = max(self.state["last_batch_ms"], (self.state["last_chunk_ms"] or 0) + 1)
        self.state["writing"] = {"first": first, "last": self.state["last_pending"], "chunk_ms": chunk_ms, "closed": closed,
                                 "batches": self.state["pending_batches"], "lines": self.state["pending_records"]}
        self.state.update(last_chunk_ms=chunk_ms, first_pending=None, pending_batches=0, pending_records=0)

    def _finish_chunk(self) -> None:
        """Write the chunk that was closed, unless an earlier run has done so."""
        chunk = self.state["writing"]
        if chunk is None:
            return
        target = archive.chunk_dir(self.archive_root, chunk["chunk_ms"])
        if not fs.exists(self.spark, f"{target}/_SUCCESS"):
            # Only the chunk's own batches are read; empty batches have no folder.
            paths = [f"{self.staged}/batch_id={i}" for i in range(chunk["first"], chunk["last"] + 1)]
            paths = [p for p in paths if fs.exists(self.spark, p)]
            lines = self.spark.read.option("basePath", self.staged).parquet(*paths)
            archive.write_chunk(lines, self.archive_root, chunk["chunk_ms"], ceil(chunk["lines"] / archive.LINES_PER_FILE),
                                order_cols=("batch_ms", "seq"))
        record = {x: chunk[x] for x in ("chunk_ms", "batches", "lines", "closed")}
        fs.write_text(self.spark, f"{self.chunk_log}/{chunk['chunk_ms']}.json", json.dumps(record))
        self.state["writing"] = None
        self._save_state(self.state["last_batch_id"])

    def flush(self) -> None:
        """Archive the lines still pending as a last chunk named by its last batch."""
        self._close_chunk(closed=False)
        self._save_state(self.state["last_batch_id"])
        self._finish_chunk()

    def chunks(self) -> DataFrame:
        """(chunk_ms, batches, lines, closed) of every chunk written so far."""
        schema = "chunk_ms long, batches long, lines long, closed boolean"
        if not fs.exists(self.spark, self.chunk_log):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self.chunk_log).orderBy("chunk_ms")


def start_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                 threshold: int = DEFAULT_THRESHOLD, trigger: dict | None = None):
    """Start the ingest stream; return (sink, query).  ``sink.flush()`` after stopping."""
    sink = ChunkingIngest(spark, root, threshold)
    observed = stream.observe("ingest_batch", F.count(F.lit(1)).alias("lines"))
    writer = observed.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return sink, BatchQuery(writer, sink)


def run_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
               threshold: int = DEFAULT_THRESHOLD, flush_at_end: bool = False,
               trigger: dict | None = None) -> ChunkingIngest:
    """Run the ingest stream; flush pending lines when it ends, if asked.

    By default it processes what is available and stops; a processing-time
    ``trigger`` (one second in the original cadence) keeps it running until
    it is stopped.
    """
    # Lines per micro-batch are also reported in each progress event.
    sink, query = start_ingest(spark, stream, root, checkpoint, threshold, trigger)
    query.awaitTermination()
    if flush_at_end:
        sink.flush()
    return sink
