"""Archive jobs: write a chunk, compact the archive, replay it to the extract queue."""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.timefmt import bucket_end_ms
from tagtide.functions.utf8 import decode_utf8, encode_utf8
from tagtide.session import work_dir
from tagtide.sources import archive, fs, topics
from tagtide.sources.tables import read_table

REPLAY_PRODUCER = "replay"


def archive_write_job(spark: SparkSession, tables_dir: str, chunk_ms: int | None = None,
                      num_files: int | None = None) -> DataFrame:
    """Write every feed line as one archive chunk and read the chunk back: (value).

    ``chunk_ms`` defaults to the closing batch of the lines: the end of the
    1-second batch of the latest ``ingest_ts``; ``num_files`` follows the number
    of lines.  Without lines there is no chunk.
    """
    lines = read_table(spark, tables_dir, "feed_lines").select("ingest_ts", "value")
    count, last = lines.agg(F.count(F.lit(1)), F.max(bucket_end_ms(F.col("ingest_ts")))).first()
    if not count:
        return lines.select("value")
    chunk_ms, num_files = chunk_ms or last, num_files or ceil(count / archive.LINES_PER_FILE)
    root = f"{work_dir(spark, 'archive-write')}/archive"
    target = archive.write_chunk(lines, root, int(chunk_ms), num_files)
    return archive.read_lines(spark, target)


def replay(spark: SparkSession, archive_root: str, topic_root: str) -> str:
    """Republish every archived line, unchanged, to the extract queue.

    Each line becomes one persistent message in the replay producer's own
    topic directory, keyed by its file and line number; nothing is parsed,
    filtered or deduplicated.  Returns the producer's topic path.
    """
    lines = archive.scan_archive(spark, archive_root)
    messages = lines.select(
        "path", "line_no",
        F.lit("extract").alias("routing_key"),
        encode_utf8(F.col("value")).alias("value"),
        F.current_timestamp().alias("ingest_ts"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(REPLAY_PRODUCER).alias("producer"),
        F.lit(True).alias("persistent"))
    return topics.publish(messages, topic_root, REPLAY_PRODUCER)


def replay_new(spark: SparkSession, archive_root: str, root: str) -> int:
    """Put the lines of all live archive folders that weren't replayed yet on the extract queue of ``root``.

    Each run first saves which folders it sends and then publishes them as one
    batch.  A run that was stopped in between is finished by the next one, so
    however often it is tried, each folder's lines are sent once.  A merged pack
    counts as replayed when all folders that it replaced were.  Returns how many
    folders were sent.
    """
    runs = f"{root}/replays"
    names = fs.list_children(spark, runs) if fs.exists(spark, runs) else []
    known = {int(n[:-5]): json.loads(fs.read_text(spark, f"{runs}/{n}")) for n in names if n.endswith(".json")}
    if known:
        _send(spark, archive_root, known[max(known)], root, max(known))
    done = {part for parts in known.values() for part in parts}
    sources = archive.merged_from(spark, archive_root)
    new = [p for p in archive.live_parts(spark, archive_root) if p not in done and not (p in sources and done.issuperset(sources[p]))]
    if new:
        run = max(known, default=-1) + 1
        fs.write_text(spark, f"{runs}/{run}.part", json.dumps(new))
        fs.rename(spark, f"{runs}/{run}.part", f"{runs}/{run}.json")
        _send(spark, archive_root, new, root, run)
    return len(new)


def _send(spark: SparkSession, archive_root: str, parts: list[str], root: str, run: int) -> None:
    lines = spark.read.option("lineSep", "\n").text([f"{archive_root}/{p}" for p in parts])
    topics.publish_batch(topics.envelope(lines.select(encode_utf8(F.col("value")).alias("value")), "extract", REPLAY_PRODUCER),
                         root, "extract", REPLAY_PRODUCER, run)


def merge_and_replay(spark: SparkSession, archive_root: str, root: str) -> DataFrame:
    """Merge the archive into one pack and replay it, once: (value, messages), the messages on the queue for each line."""
    archive.merge(spark, archive_root)
    replay_new(spark, archive_root, root)
    sent = topics.read_queue(spark, root, "extract").where(F.col("producer") == REPLAY_PRODUCER)
    return sent.groupBy(decode_utf8(F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("messages"))


def read_replayed(spark: SparkSession, topic_path: str) -> DataFrame:
    """Replayed messages: (path, line_no, routing_key, value)."""
    return spark.read.parquet(topic_path).select("path", "line_no", "routing_key", "value")


def compact_and_replay(spark: SparkSession, archive_root: str, root: str,
                       pack_ms: int | None = None) -> DataFrame:
    """Compact the archive into a separate root, then replay that pack.

    Returns the replayed message bodies decoded as UTF-8: (text).
    """
    pack_root = f"{root}/packs"
    archive.compact(spark, archive_root, pack_root, pack_ms=pack_ms)
    topic_path = replay(spark, pack_root, f"{root}/topics")
    return read_replayed(spark, topic_path).select(decode_utf8(F.col("value")).alias("text"))
