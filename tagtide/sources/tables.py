"""Reading the input tables of the post pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_lines", "topic_messages", "archive_lines", "ingest_batches", "queue_bindings")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame) -> DataFrame:
    """Round-robin ``frame`` over the cluster's cores when it has fewer partitions.

    A small table stored as one file is read by one task; the per-line JSON
    work that follows is CPU-bound, so it is spread first.  Large inputs
    already have more partitions than cores and pass through unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores)
    return frame
