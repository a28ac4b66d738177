"""Jobs over the landing feed: texts, tokens, hashtags and their counts.

Each job takes ``(spark, tables_dir)`` and reads ``feed_lines`` from there.
Texts come from every line that is a JSON object with a string ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import may_hold_hashtag
from tagtide.operators import audience as A
from tagtide.operators import hashtags as H
from tagtide.operators import influence
from tagtide.operators import posts as P
from tagtide.operators import windows as W
from tagtide.session import work_dir
from tagtide.sources.tables import read_table, spread


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing feed, spread over the cores for per-line parsing."""
    return spread(read_table(spark, tables_dir, "feed_lines"))


def feed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, ingest_ts, text) of every line with a string text."""
    return P.project_text(feed_lines(spark, tables_dir)).select("seq", "ingest_ts", "text")


def feed_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, ingest_ts, hashtag): one row per counted hashtag occurrence.

    Lines that cannot hold a hashtag are dropped before they are parsed.
    """
    lines = read_table(spark, tables_dir, "feed_lines").where(may_hold_hashtag(F.col("value")))
    texts = P.project_text(spread(lines)).select("seq", "ingest_ts", "text")
    return H.explode_hashtags(texts)


def project_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the feed: (seq, text)."""
    return feed_texts(spark, tables_dir).select("seq", "text")


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens of every text: (seq, pos, token)."""
    return H.tokenize(feed_texts(spark, tables_dir).select("seq", "text")).select("seq", "pos", "token")


def filter_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that start with '#': (seq, pos, token).

    A line without '#' has no such token, so it is dropped before parsing;
    positions count every token of the remaining texts.
    """
    lines = read_table(spark, tables_dir, "feed_lines").where(may_hold_hashtag(F.col("value")))
    texts = P.project_text(spread(lines)).select("seq", "text")
    return H.filter_hashtags(H.tokenize(texts)).select("seq", "pos", "token")


def filter_latin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted hashtags with their positions: (seq, pos, token)."""
    return H.filter_latin(filter_hashtags_job(spark, tables_dir))


def hashtag_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each exact hashtag over the whole feed: (hashtag, n)."""
    return H.hashtag_counts(feed_hashtags(spark, tables_dir))


def hashtags_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hashtag counts with their gap-free rank: (hashtag, n, rank)."""
    return H.rank_by_count(hashtag_counts_job(spark, tables_dir)).select("hashtag", "n", "rank")


def hashtags_top10_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent hashtags of the feed: (hashtag, n, rank)."""
    return H.top_k(hashtag_counts_job(spark, tables_dir), k).select("hashtag", "n", "rank")


def tumbling_batches_job(spark: SparkSession, tables_dir: str, pane_seconds: int = 5) -> DataFrame:
    """Hashtags counted per 5-second pane of arrival time: (pane_end, hashtag, n)."""
    return W.pane_counts(feed_hashtags(spark, tables_dir), "ingest_ts", pane_seconds)


def sliding_hashtag_counts_job(spark: SparkSession, tables_dir: str,
                               window_seconds: int = W.WINDOW_SECONDS,
                               slide_seconds: int = W.SLIDE_SECONDS) -> DataFrame:
    """Hashtags counted per 300 s window sliding by 5 s: (window_end, hashtag, n)."""
    return W.sliding_counts(feed_hashtags(spark, tables_dir), "ingest_ts",
                            window_seconds, slide_seconds)


def parse_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient typed view of every line."""
    return P.parse_json(feed_lines(spark, tables_dir)).select(
        "seq", "is_object", "id", "text", "source", "user_id")


def classify_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device of every JSON object line with a string source: (seq, device)."""
    from tagtide.functions.device import classify_device
    parsed = P.parse_json(feed_lines(spark, tables_dir))
    return (parsed.where(F.col("is_object") & F.col("source").isNotNull())
            .select("seq", classify_device(F.col("source")).alias("device")))


def formalize_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed posts of the feed, flattened: seq plus the typed fields."""
    posts = P.formalize_posts(feed_lines(spark, tables_dir))
    return posts.select("seq", "post.*")


def enrich_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts labelled with their device: (seq, source, device)."""
    enriched = P.enrich_device(P.formalize_posts(feed_lines(spark, tables_dir)))
    return enriched.select("seq", F.col("post.source").alias("source"),
                           F.col("post.device").alias("device"))


def device_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts counted per device label: (device, n)."""
    return P.device_counts(P.enrich_device(P.formalize_posts(feed_lines(spark, tables_dir))))


def reject_quarantine_job(spark: SparkSession, tables_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Lines failing the typed schema, written to a rejects table: (seq, reason, field, value).

    With ``on_error="fail"`` the job stops at the first rejected line instead.
    """
    if on_error == "fail":
        checked = P.fail_on_reject(P.classify_lines(feed_lines(spark, tables_dir)))
        checked.write.format("noop").mode("overwrite").save()
        return spark.createDataFrame([], "seq long, reason string, field string, value string")
    if on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    path = f"{work_dir(spark, 'rejects')}/rejects"
    rejects = P.reject_quarantine(feed_lines(spark, tables_dir)).select("seq", "reason", "field", "value")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per (reason, field): (reason, field, n)."""
    return P.reject_summary(P.reject_quarantine(feed_lines(spark, tables_dir)))


def parse_created_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every valid post: (seq, created_ts, event_ts)."""
    posts = P.with_event_time(P.formalize_posts(feed_lines(spark, tables_dir)))
    return posts.select("seq", "created_ts", "event_ts")


def raw_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON object line re-serialized without null members: (seq, json)."""
    return P.raw_to_json(feed_lines(spark, tables_dir).select("seq", "value")).select("seq", "json")


def typed_to_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid post, enriched, as typed JSON: (seq, json)."""
    enriched = P.enrich_device(P.formalize_posts(feed_lines(spark, tables_dir)))
    return enriched.select("seq", P.typed_to_json(F.col("post")).alias("json"))


def trending_hashtags_approx_job(spark: SparkSession, tables_dir: str, k: int = 10,
                                 counters: int = 999) -> DataFrame:
    """Approximate top ten per sliding window of the feed, by arrival time."""
    from tagtide.operators.approx import approx_trending
    return approx_trending(feed_hashtags(spark, tables_dir), "ingest_ts", k, counters)


def audience_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each author posts: (user_id, posts, last_ts, devices, langs, hashtags)."""
    posts = P.with_event_time(P.enrich_device(P.formalize_posts(feed_lines(spark, tables_dir))))
    return A.audience_profiles(posts)


def related_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used in the same posts: (hashtag, related, n, similarity, rank)."""
    lines = read_table(spark, tables_dir, "feed_lines").where(may_hold_hashtag(F.col("value")))
    return A.related_hashtags(P.project_text(spread(lines.select("value"))))


def hashtag_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign report: (hashtag, posts, authors, reach, top_author_posts)."""
    return A.hashtag_reach(P.formalize_posts(feed_lines(spark, tables_dir)))


def profile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every author's profile: (user_id, from_id, until_id, and the profile's fields)."""
    return A.profile_history(P.formalize_posts(feed_lines(spark, tables_dir)))


def influential_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by who mentions them: (account, mentions, score)."""
    return influence.influential_accounts(P.formalize_posts(feed_lines(spark, tables_dir)))


def rising_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New trends, against the hour before each window: (window_end, hashtag, n, usual, score, rank)."""
    since = read_table(spark, tables_dir, "feed_lines").agg(F.min("ingest_ts")).scalar()
    return W.rising(feed_hashtags(spark, tables_dir), "ingest_ts", since)
