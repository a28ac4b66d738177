"""File-backed topics: the stage queues as directories of message envelopes.

A topic directory holds Parquet files of the envelope
``(msg_id, routing_key, value BINARY, ingest_ts, event_ts, producer, persistent)``,
partitioned by ``routing_key``.  Each producer writes its own directory, so
a streaming writer and a batch backfill never share one sink, and a consumer
reads every producer's directory and keeps the rows whose key equals its queue
(partition pruning does that filter on the directory names).

The running stages share another layout, ``queues/<queue>/<producer>-<batch>``
(``publish_batch``): there several producers feed one queue while it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.sources import fs

ENVELOPE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("routing_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("producer", T.StringType()),
    T.StructField("persistent", T.BooleanType()),
])


def consume(messages: DataFrame, queue: str) -> DataFrame:
    """Messages whose routing key equals ``queue`` exactly (nulls never match)."""
    return messages.where(F.col("routing_key") == F.lit(queue))


def envelope(frame: DataFrame, routing_key: str, producer: str, persistent: bool = True) -> DataFrame:
    """Put rows with ``msg_id``, ``value`` (binary) and times into the envelope."""
    cols = set(frame.columns)
    return frame.select(
        F.col("msg_id").cast("bigint") if "msg_id" in cols else F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(routing_key).alias("routing_key"),
        F.col("value").cast("binary").alias("value"),
        (F.col("ingest_ts") if "ingest_ts" in cols else F.current_timestamp()).alias("ingest_ts"),
        (F.col("event_ts") if "event_ts" in cols else F.lit(None).cast("timestamp")).alias("event_ts"),
        F.lit(producer).alias("producer"),
        F.lit(persistent).alias("persistent"),
    )


def publish(messages: DataFrame, topic_root: str, producer: str, mode: str = "append") -> str:
    """Write enveloped messages into ``producer``'s own directory; return it."""
    path = f"{topic_root}/{producer}"
    messages.write.mode(mode).partitionBy("routing_key").parquet(path)
    return path


def queue_files(root: str, queue: str) -> str:
    """Where a queue's messages lie: one folder for each batch of each producer."""
    return f"{root}/queues/{queue}/*"


def publish_batch(messages: DataFrame, root: str, queue: str, producer: str, batch: int) -> None:
    """Put a producer's batch on a queue, whole or not at all; one that is there already is kept.

    Any number of producers may write to a queue while streams read it: batches
    appear by a rename, and no reader depends on another writer's commit log.
    """
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE]
    fs.write_once(messages.select(*columns), root, f"{root}/queues/{queue}/{producer}-{batch}")


def read_queue(spark: SparkSession, root: str, queue: str) -> DataFrame:
    """All messages that were put on a queue so far."""
    if not fs.exists(spark, f"{root}/queues/{queue}"):
        return spark.createDataFrame([], ENVELOPE)
    return spark.read.schema(ENVELOPE).parquet(queue_files(root, queue))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """The messages below ``path``; none where nothing was published."""
    return spark.read.schema(_partitioned_schema()).parquet(path)


def read_topic(spark: SparkSession, topic_root: str, producers: list[str]) -> DataFrame:
    """All messages of the given producers' directories, as one DataFrame."""
    frames = [read_path(spark, f"{topic_root}/{p}") for p in producers]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def consume_stream(spark: SparkSession, topic_root: str, producers: list[str], queue: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming consumer of ``queue`` over every producer's directory."""
    streams = []
    for producer in producers:
        reader = spark.readStream.schema(_partitioned_schema())
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(f"{topic_root}/{producer}"))
    out = streams[0]
    for stream in streams[1:]:
        out = out.unionByName(stream)
    return consume(out, queue)


def _partitioned_schema() -> T.StructType:
    """The envelope as read back: the partition column comes last."""
    return T.StructType([f for f in ENVELOPE.fields if f.name != "routing_key"]
                        + [T.StructField("routing_key", T.StringType())])


def route(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Pair each message with every queue bound to its routing key.

    A direct exchange: exact, case-sensitive key equality; null keys and
    unbound keys match nothing.  Spark chooses the join by the bindings' size.
    """
    keyed = bindings.select(F.col("routing_key").alias("_bound_key"), "queue")
    return messages.join(keyed, messages["routing_key"] == keyed["_bound_key"], "inner").drop("_bound_key")


def queue_depths(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Messages routed to each bound queue (0 when none), plus a null-queue row
    counting the messages no binding routes.

    Messages are counted by routing key first; an outer join of these few
    counts with the bindings gives an unrouted key a null queue.
    """
    keyed = bindings.select(F.col("routing_key").alias("_bound_key"), "queue")
    keys = messages.groupBy("routing_key").agg(F.count(F.lit(1)).alias("n"))
    routed = keys.join(keyed, keys["routing_key"] == keyed["_bound_key"], "left")
    counts = routed.groupBy("queue").agg(F.sum("n").alias("messages"))
    spark = messages.sparkSession
    queues = (bindings.select("queue").distinct()
              .unionByName(spark.createDataFrame([(None,)], "queue string")))
    return (queues.join(counts, queues["queue"].eqNullSafe(counts["queue"]), "left")
            .select(queues["queue"], F.coalesce(counts["messages"], F.lit(0)).cast("bigint").alias("messages")))
