"""Streaming sources: the landing feed and file-backed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.functions.timefmt import bucket_end_ms
from tagtide.functions.utf8 import decode_utf8
from tagtide.operators import posts as P
from tagtide.sources import topics

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines landing as Parquet files (seq, ingest_ts, value), oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def text_landing_stream(spark: SparkSession, landing: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSON lines landing as text files, stamped with their arrival time."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing).withColumn("ingest_ts", F.current_timestamp())


def stamp_batches(lines: DataFrame) -> DataFrame:
    """Add ``batch_ms``: the end of each line's 1-second ingest batch, in epoch ms."""
    return lines.withColumn("batch_ms", bucket_end_ms(F.col("ingest_ts")))


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of enveloped messages from one topic directory."""
    reader = spark.readStream.schema(topics.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def load_texts(messages: DataFrame) -> DataFrame:
    """Text records of the load queue in a message stream: adds ``text``."""
    load = topics.consume(messages, "load")
    decoded = load.withColumn("_body", decode_utf8(F.col("value")))
    return P.project_text(decoded, "_body").drop("_body")


def feed_texts(lines: DataFrame) -> DataFrame:
    """Texts of the lines of a feed stream that are JSON objects with a string text."""
    return P.project_text(lines)
