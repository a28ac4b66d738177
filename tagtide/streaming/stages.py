"""The transform and load stages as streaming queries between the queues.

Both are stateless: every message yields at most one output message.  They run
in ``foreachBatch`` and put each micro-batch on the next queue once, however
often it is tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.plans import stages as ST
from tagtide.plans import trending as TR
from tagtide.plans.archive_jobs import REPLAY_PRODUCER
from tagtide.sources import topics
from tagtide.streaming.batch_query import BatchQuery
from tagtide.streaming.sources import message_stream


def start_transform(spark: SparkSession, extract_path: str, root: str, checkpoint: str,
                    producer: str = "transformer", trigger: dict | None = None) -> BatchQuery:
    """Start the transform stage over the extract queue of ``extract_path``."""
    extract = topics.consume(message_stream(spark, extract_path), ST.EXTRACT)

    def stage(batch: DataFrame, batch_id: int) -> None:
        # A replayed line's arrival says nothing about when it was posted.
        arrival = F.when(F.col("producer") != REPLAY_PRODUCER, F.col("ingest_ts")).alias("fallback_ts")
        ST.transform_stage(batch.select("msg_id", "value", "ingest_ts", arrival), root, producer, batch_id)

    return BatchQuery(extract.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})), stage)


def transform_stream(spark: SparkSession, extract_path: str, root: str, checkpoint: str,
                     producer: str = "transformer") -> None:
    """Formalize and enrich the extract queue of ``extract_path`` into ``root``."""
    start_transform(spark, extract_path, root, checkpoint, producer).awaitTermination()


def start_load(spark: SparkSession, transform_path: str, root: str, checkpoint: str,
               producer: str = "loader", trigger: dict | None = None) -> BatchQuery:
    """Start the load stage: text records of the transform queue onto the load queue of ``root``."""
    transform = topics.consume(message_stream(spark, transform_path), ST.TRANSFORM)

    def stage(batch: DataFrame, batch_id: int) -> None:
        texts = TR.text_records(batch).select("msg_id", "ingest_ts", "event_ts", "text")
        topics.publish_batch(topics.envelope(ST.text_records_json(texts), ST.LOAD, producer), root, ST.LOAD, producer, batch_id)

    return BatchQuery(transform.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})), stage)


def load_stream(spark: SparkSession, transform_path: str, root: str, checkpoint: str,
                producer: str = "loader") -> None:
    """Reduce the transform queue of ``transform_path`` to text records on the load queue of ``root``."""
    start_load(spark, transform_path, root, checkpoint, producer).awaitTermination()
