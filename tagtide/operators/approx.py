"""Approximate top-k hashtags per sliding window with bounded count error.

Each pane (the gcd of window and slide: 5 seconds by default) keeps a
Misra-Gries summary of ``counters`` entries: its exact hashtag counts minus
the (counters+1)-th largest count, positive entries only; the amount
subtracted is the pane's decrement.  Summaries are mergeable (Agarwal et al.,
"Mergeable Summaries", PODS 2012): a window sums the summaries of its panes
(60 of them by default) and trims to ``counters`` entries again.  For a
hashtag with true count n in a window of N occurrences, its summed counter
plus the window's total pane decrement is an estimate with
``n <= n_est <= n + N / (counters + 1)``.  Only ``counters + 1`` rows per
pane ever leave the pane stage, so window state does not grow with the
number of distinct hashtags.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators import windows as W

# One less than Spark's limit for cutting a ranked group before the shuffle, as the next count is needed too.
DEFAULT_COUNTERS = 999


def pane_summaries(panes: DataFrame, counters: int = DEFAULT_COUNTERS) -> tuple[DataFrame, DataFrame]:
    """(summary rows, pane decrements) from exact (pane_end, hashtag, n) counts."""
    order = Window.partitionBy("pane_end").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    ranked = panes.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= counters + 1)
    decrements = ranked.where(F.col("_r") == counters + 1).select("pane_end", F.col("n").alias("decrement"))
    summary = (ranked.where(F.col("_r") <= counters)
               .join(decrements, "pane_end", "left")
               .select("pane_end", "hashtag",
                       (F.col("n") - F.coalesce("decrement", F.lit(0))).alias("c"))
               .where(F.col("c") > 0))
    return summary, decrements


def _fan_out(frame: DataFrame, pane_seconds: int, window_seconds: int, slide_seconds: int) -> DataFrame:
    first_end = F.col("pane_end") + F.pmod(-F.col("pane_end"), F.lit(slide_seconds))
    last_end = F.col("pane_end") - pane_seconds + window_seconds
    ends = F.explode(F.sequence(first_end, last_end, F.lit(slide_seconds).cast("bigint")))
    return frame.select(ends.alias("window_end"), *[c for c in frame.columns if c != "pane_end"])


def approx_trending(tags: DataFrame, ts_col: str, k: int = W.TOP_K,
                    counters: int = DEFAULT_COUNTERS,
                    window_seconds: int = W.WINDOW_SECONDS,
                    slide_seconds: int = W.SLIDE_SECONDS) -> DataFrame:
    """(window_end, hashtag, n_est, rank): top ``k`` per window by estimated count."""
    pane = gcd(window_seconds, slide_seconds)
    panes = W.pane_counts(tags, ts_col, pane)
    summary, decrements = pane_summaries(panes, counters)
    summed = (_fan_out(summary, pane, window_seconds, slide_seconds)
              .groupBy("window_end", "hashtag").agg(F.sum("c").alias("c")))
    window_decrement = (_fan_out(decrements, pane, window_seconds, slide_seconds)
                        .groupBy("window_end").agg(F.sum("decrement").alias("decrement")))
    estimates = (summed.join(window_decrement, "window_end", "left")
                 .select("window_end", "hashtag",
                         (F.col("c") + F.coalesce("decrement", F.lit(0))).cast("bigint").alias("n_est")))
    return W.leaderboard(estimates, k, "n_est").select("window_end", "hashtag", "n_est", "rank")
