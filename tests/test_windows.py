"""Panes, sliding windows and leaderboards on hand-made posts."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tagtide.operators import approx
from tagtide.operators import hashtags as H
from tagtide.operators import windows as W

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

# Made-up posts: (seconds after T0, text).
POSTS = [(0, "#a #b"), (4, "#a"), (5, "#b #b"), (299, "#c"), (300, "#a")]


def _tags(spark, posts):
    df = spark.createDataFrame([(T0 + s, t) for s, t in posts], "sec long, text string")
    texts = df.select(F.timestamp_seconds("sec").alias("ts"), "text")
    return H.explode_hashtags(texts)


def test_sliding_counts_cover_sixty_windows(spark):
    counts = W.sliding_counts(_tags(spark, POSTS), "ts").collect()
    assert len(counts) == 241
    assert len({r.window_end for r in counts}) == 120
    assert sum(r.n for r in counts) == 60 * 7


def test_leaderboard_edges_and_ties(spark):
    board = W.trending(_tags(spark, POSTS), "ts").collect()
    by_end = collections.defaultdict(list)
    for r in sorted(board, key=lambda r: (r.window_end, r.rank)):
        by_end[r.window_end - T0].append((r.hashtag, r.n))
    assert by_end[5] == [("#a", 2), ("#b", 1)]
    assert by_end[10] == [("#b", 3), ("#a", 2)]
    assert by_end[300] == [("#b", 3), ("#a", 2), ("#c", 1)]
    assert by_end[305] == [("#b", 2), ("#a", 1), ("#c", 1)]
    assert by_end[310] == [("#a", 1), ("#c", 1)]
    assert by_end[600] == [("#a", 1)]
    assert max(by_end) == 600


def test_top_k_per_window_breaks_ties_by_code_point(spark):
    posts = [(0, " ".join(f"#t{i:02d}" for i in range(15)) + " #Z #é1a #b")]
    board = W.trending(_tags(spark, posts), "ts", k=10).where(F.col("window_end") == T0 + 5).orderBy("rank").collect()
    assert [r.rank for r in board] == list(range(1, 11))
    assert board[0].hashtag == "#Z"
    assert all(r.n == 1 for r in board)


def test_panes_sum_to_hashtag_counts(spark, sf_small):
    from tagtide.plans import feed
    panes = feed.tumbling_batches_job(spark, sf_small).groupBy("hashtag").agg(F.sum("n").alias("n"))
    counts = feed.hashtag_counts_job(spark, sf_small)
    assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, counts.collect()))


def test_global_rank_is_dense_and_ordered(spark, sf_mid):
    from tagtide.plans import feed
    rows = sorted(feed.hashtags_sorted_job(spark, sf_mid).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n, r.hashtag.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_approximate_top_k_error_bounds(spark):
    # Made-up skewed stream: one hot tag, a tail of rare ones, many panes.
    posts = []
    for s in range(0, 600, 3):
        posts.append((s, "#hot #hot #warm " + " ".join(f"#r{(s * 7 + j) % 97}" for j in range(6))))
    tags = _tags(spark, posts)
    counters = 4
    est = approx.approx_trending(tags, "ts", 10, counters).collect()
    exact = W.sliding_counts(tags, "ts").collect()
    n = {(r.window_end, r.hashtag): r.n for r in exact}
    total = collections.Counter()
    for r in exact:
        total[r.window_end] += r.n
    for r in est:
        true = n[(r.window_end, r.hashtag)]
        assert true <= r.n_est <= true + total[r.window_end] / (counters + 1)
    tops = collections.defaultdict(set)
    for r in est:
        tops[r.window_end].add(r.hashtag)
    per_window = collections.defaultdict(list)
    for (end, tag), c in n.items():
        per_window[end].append((c, tag))
    for end, items in per_window.items():
        items.sort(reverse=True)
        tenth = items[min(9, len(items) - 1)][0]
        for c, tag in items:
            if c > tenth + 2 * total[end] / (counters + 1):
                assert tag in tops[end]


def test_approximate_top_k_with_slide_not_dividing_window(spark):
    posts = [(s, "#a #b" if s % 2 else "#a") for s in range(0, 120, 3)]
    tags = _tags(spark, posts)
    est = {(r.window_end, r.hashtag): r.n_est for r in approx.approx_trending(tags, "ts", 10, 1000, 30, 7).collect()}
    exact = {(r.window_end, r.hashtag): r.n for r in W.sliding_counts(tags, "ts", 30, 7).collect()}
    assert est == exact
