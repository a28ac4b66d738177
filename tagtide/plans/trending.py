"""Trending-hashtag leaderboards: top ten hashtags per sliding window.

All variants share one plan - hashtags, 5-second pane counts, sliding-window
sums, top ten per window - and differ only in where texts come from and which
clock times them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import may_hold_hashtag
from tagtide.functions.timefmt import parse_created_at
from tagtide.functions.utf8 import decode_utf8
from tagtide.operators import hashtags as H
from tagtide.operators import posts as P
from tagtide.operators import windows as W
from tagtide.sources import topics
from tagtide.sources.tables import read_table, spread

LOAD_QUEUE = "load"
EXTRACT_QUEUE = "extract"


def text_records(messages: DataFrame) -> DataFrame:
    """Messages whose decoded body is a JSON object with a string text.

    Keeps the message columns and adds ``text``.
    """
    decoded = messages.withColumn("_body", decode_utf8(F.col("value")))
    return P.project_text(decoded, "_body").drop("_body")


def leaderboard_from_texts(texts: DataFrame, ts_col: str, k: int = W.TOP_K,
                           window_seconds: int = W.WINDOW_SECONDS,
                           slide_seconds: int = W.SLIDE_SECONDS) -> DataFrame:
    """(window_end, hashtag, n, rank) from rows holding ``text`` and ``ts_col``."""
    tags = H.explode_hashtags(texts.select(ts_col, "text"))
    return W.trending(tags, ts_col, k, window_seconds, slide_seconds)


def text_records_with_hashtags(messages: DataFrame) -> DataFrame:
    """``text_records`` of the messages whose body can hold a hashtag at all."""
    decoded = messages.withColumn("_body", decode_utf8(F.col("value")))
    return P.project_text(decoded.where(may_hold_hashtag(F.col("_body"))), "_body").drop("_body")


def trending_hashtags(messages: DataFrame, k: int = W.TOP_K) -> DataFrame:
    """Leaderboard over the text records of the load queue, by arrival time."""
    load = text_records_with_hashtags(topics.consume(messages, LOAD_QUEUE))
    return leaderboard_from_texts(load, "ingest_ts", k)


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship leaderboard over ``topic_messages``."""
    messages = spread(read_table(spark, tables_dir, "topic_messages").select(
        "routing_key", "value", "ingest_ts"))
    return trending_hashtags(messages)


def event_time_trending(lines: DataFrame, k: int = W.TOP_K) -> DataFrame:
    """Leaderboard of valid posts timed by createdAt (else arrival)."""
    candidates = lines.where(may_hold_hashtag(F.col("value")))
    posts = P.with_event_time(P.formalize_posts(candidates))
    texts = posts.select("event_ts", F.col("post.text").alias("text"))
    return leaderboard_from_texts(texts, "event_ts", k)


def trending_hashtags_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard over the landing feed, timed by each post's createdAt."""
    lines = read_table(spark, tables_dir, "feed_lines").select("value", "ingest_ts")
    return event_time_trending(spread(lines.where(may_hold_hashtag(F.col("value")))))


def archive_backfill_trending(archive: DataFrame, k: int = W.TOP_K) -> DataFrame:
    """Leaderboard of archived valid posts at their parsed createdAt.

    Posts whose createdAt does not parse are skipped: an archive line has no
    arrival time to fall back to.
    """
    posts = P.formalize_posts(archive.select("value").where(may_hold_hashtag(F.col("value"))))
    timed = (posts.withColumn("created_ts", parse_created_at(F.col("post.createdAt")))
             .where(F.col("created_ts").isNotNull())
             .select("created_ts", F.col("post.text").alias("text")))
    return leaderboard_from_texts(timed, "created_ts", k)


def archive_trending_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past leaderboards rebuilt from the archive lines."""
    lines = read_table(spark, tables_dir, "archive_lines").select("value")
    return archive_backfill_trending(spread(lines.where(may_hold_hashtag(F.col("value")))))


def archive_backfill_from_files(spark: SparkSession, archive_root: str, k: int = W.TOP_K) -> DataFrame:
    """Past leaderboards rebuilt from the gzip files of an archive root.

    Every chunk and pack is read as text (a line stored twice counts twice);
    no line numbers are needed, so the files are read once.
    """
    from tagtide.sources.archive import ARCHIVE_GLOB
    lines = spark.read.option("lineSep", "\n").text(f"{archive_root}/{ARCHIVE_GLOB}")
    return archive_backfill_trending(lines.where(may_hold_hashtag(F.col("value"))), k)
