"""Tumbling panes, sliding windows and per-window leaderboards.

Sliding counts are built from panes ("No Pane, No Gain", Li et al., 2005):
occurrences are first counted per 5-second pane and hashtag, with partial
aggregation before the shuffle, and only those pane counts are fanned out to
the windows that contain them.  A 300-second window sliding by 5 seconds thus
copies one row per (pane, hashtag) sixty times instead of every occurrence.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.timefmt import bucket_end_seconds

WINDOW_SECONDS = 300
SLIDE_SECONDS = 5
TOP_K = 10


def pane_counts(tags: DataFrame, ts_col: str, pane_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences per half-open pane [pane_end - pane, pane_end) and hashtag."""
    return (tags.select(bucket_end_seconds(F.col(ts_col), pane_seconds).alias("pane_end"),
                        "hashtag")
            .groupBy("pane_end", "hashtag")
            .agg(F.count(F.lit(1)).alias("n")))


def windows_from_panes(panes: DataFrame, pane_seconds: int,
                       window_seconds: int = WINDOW_SECONDS,
                       slide_seconds: int = SLIDE_SECONDS, own_pane: bool = False) -> DataFrame:
    """Sum pane counts into every window [end - window, end) containing them.

    Window ends are multiples of ``slide_seconds``; a pane contributes to each
    window whose span covers it.  ``pane_seconds`` must divide the slide.
    ``own_pane`` adds ``pane_n``, the count of the pane that ends with the window.
    """
    if slide_seconds % pane_seconds or window_seconds % pane_seconds:
        raise ValueError("pane width must divide both window and slide")
    # Window ends covering pane [p - pane, p): the multiples of the slide in
    # [p, p - pane + window].
    first_end = F.col("pane_end") + F.pmod(-F.col("pane_end"), F.lit(slide_seconds))
    last_end = F.col("pane_end") - pane_seconds + window_seconds
    own = [F.sum(F.when(F.col("pane_end") == F.col("window_end"), F.col("n")).otherwise(0)).alias("pane_n")] if own_pane else []
    return (panes
            .select(F.explode(F.sequence(first_end, last_end, F.lit(slide_seconds).cast("bigint")))
                    .alias("window_end"), "hashtag", "n", *(["pane_end"] if own_pane else []))
            .groupBy("window_end", "hashtag")
            .agg(F.sum("n").cast("bigint").alias("n"), *own))


def sliding_counts(tags: DataFrame, ts_col: str,
                   window_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """(window_end, hashtag, n) for every window holding the hashtag."""
    pane = gcd(window_seconds, slide_seconds)
    return windows_from_panes(pane_counts(tags, ts_col, pane), pane,
                              window_seconds, slide_seconds)


def leaderboard(window_counts: DataFrame, k: int = TOP_K, count_col: str = "n") -> DataFrame:
    """Top ``k`` hashtags per window: count desc, ties by hashtag asc; rank 1..k.

    ``row_number() <= k`` lets Spark cut each window to k rows on the map side
    before the shuffle on ``window_end``.
    """
    order = Window.partitionBy("window_end").orderBy(F.col(count_col).desc(), F.col("hashtag").asc())
    return (window_counts
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("bigint")))


def trending(tags: DataFrame, ts_col: str, k: int = TOP_K,
             window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Leaderboard of hashtags per sliding window over ``ts_col``."""
    counts = sliding_counts(tags, ts_col, window_seconds, slide_seconds)
    return leaderboard(counts, k).select("window_end", "hashtag", "n", "rank")


def rising(tags: DataFrame, ts_col: str, since: Column, k: int = TOP_K, window_seconds: int = WINDOW_SECONDS,
           slide_seconds: int = SLIDE_SECONDS, windows_before: int = 12) -> DataFrame:
    """Hashtags used far more in a window than in the ``windows_before`` windows' time before it.

    ``usual`` is the count in that time per window, and ``score`` is what ``n``
    exceeds it by, over the square root of ``usual + 1``.  Returns the ``k``
    largest scores above 0 of each window: ``window_end``, ``hashtag``, ``n``,
    ``usual``, ``score``, ``rank``.  Windows whose time before begins earlier than
    ``since``, when the records start, are left out.

    Each pane also counts once, in the window that ends with it; running sums of
    these over a hashtag's windows give the count of any stretch of time as a
    difference.  A hashtag has one row per window there, however often it is used.
    """
    pane = gcd(window_seconds, slide_seconds)
    if pane != slide_seconds:
        raise ValueError("the slide must divide the window")
    counts = windows_from_panes(pane_counts(tags, ts_col, pane), pane, window_seconds, slide_seconds, own_pane=True)
    history = window_seconds * (windows_before + 1)
    by_time = Window.partitionBy("hashtag").orderBy("window_end")
    until = lambda seconds: F.coalesce(F.sum("pane_n").over(by_time.rangeBetween(Window.unboundedPreceding, -seconds)), F.lit(0))
    usual = (until(window_seconds) - until(history)) / F.lit(windows_before)
    scored = (counts.withColumn("usual", usual)
              .withColumn("score", F.round((F.col("n") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 6))
              .where((F.col("score") > 0) & (F.timestamp_seconds(F.col("window_end") - history) >= since)))
    return leaderboard(scored, k, "score").select("window_end", "hashtag", "n", "usual", "score", "rank")
