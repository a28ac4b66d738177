"""Hashtag reach, profile versions, account influence and rising hashtags against plain Python."""

from __future__ import annotations

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from tagtide.operators import audience, influence, windows
from tagtide.plans import feed
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _last_posts(tables):
    """The valid posts in id order, each as it arrived last."""
    posts = {}
    for line in sorted(brute.rows(tables, "feed_lines"), key=lambda r: (r["ingest_ts"], r["seq"])):
        if brute.verdict(line["value"])[0] is None:
            post = brute.as_object(line["value"])
            posts[post["id"]] = post
    return [posts[k] for k in sorted(posts)]


def test_hashtag_reach(spark, tables):
    followers, uses = {}, collections.defaultdict(collections.Counter)
    for post in _last_posts(tables):
        user = post["user"]
        followers[user["id"]] = user["followersCount"]
        for tag in set(brute.hashtags(post["text"])):
            uses[tag][user["id"]] += 1
    want = {(t, c.total(), len(c), sum(followers[u] for u in c), max(c.values())) for t, c in uses.items()}
    got = feed.hashtag_reach_job(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def _versions(posts):
    """(user_id, from_id, until_id, *profile) of (user_id, id, profile) rows in id order."""
    own = collections.defaultdict(list)
    for user, post, profile in posts:
        if not own[user] or own[user][-1][1] != profile:
            own[user].append((post, profile))
    return sorted((u, a, b, *p) for u, runs in own.items()
                  for (a, p), (b, _) in zip(runs, [*runs[1:], (None, None)], strict=True))


def test_profile_history(spark, tables):
    names = [n for n, _, _ in brute.USER if n != "id"]
    want = _versions([(p["user"]["id"], p["id"], tuple(p["user"].get(n) for n in names)) for p in _last_posts(tables)])
    assert sorted((tuple(r) for r in feed.profile_history_job(spark, tables).collect()), key=lambda r: r[:2]) == want


@pytest.mark.parametrize("kept", [1, 7, 40, 1000])
def test_versions_of_a_busy_author_across_parts(spark, kept):
    """One author has most posts; its name changes every ``kept`` posts, or goes missing."""
    rows = [(1 if k % 5 else k, k, (f"n{k // kept % 3}" if k // kept % 3 else None,)) for k in range(600)]
    posts = spark.createDataFrame(rows, "user_id long, id long, profile struct<name:string>").select(
        F.struct("id", F.struct(F.col("user_id").alias("id"), "profile.name").alias("user")).alias("post"),
        F.lit(0).cast("timestamp").alias("ingest_ts"), F.col("id").alias("seq"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((tuple(r) for r in audience.profile_history(posts).collect()), key=lambda r: r[:2])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == _versions(rows)


def _influence(posts):
    """Power iteration over (author, text) with every account, the silent ones too."""
    accounts, named, gives = set(), collections.Counter(), collections.defaultdict(collections.Counter)
    for author, text in posts:
        author = author.lower()
        names = {x.lower() for x in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text)}
        accounts |= names | {author}
        named.update(names - {author})
        gives[author].update(names - {author})
    score = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(200):
        silent = sum(s for a, s in score.items() if not gives[a])
        new = dict.fromkeys(accounts, (0.15 + 0.85 * silent) / len(accounts))
        for author, to in gives.items():
            for account, n in to.items():
                new[account] += 0.85 * score[author] * n / to.total()
        score = new
    return {a: (named[a], pytest.approx(s, rel=1e-7)) for a, s in score.items()}


def test_influential_accounts(spark, tables):
    got = {r.account: (r.mentions, r.score) for r in feed.influential_accounts_job(spark, tables).collect()}
    assert got == _influence([(p["user"]["screenName"], p["text"]) for p in _last_posts(tables)])
    assert sum(s for _, s in got.values()) == pytest.approx(1)


def test_influence_goes_round_in_circles(spark):
    """Accounts and texts are made up: a circle, an own name, repeats, an address and a silent account."""
    rows = [("Ann", "@bob @bob hi"), ("bob", "@Cy and @ann"), ("cy", "(@ann) @cy"), ("cy", "mail a@bob.example"), ("dee", "@ @dee"), ("eve", "@ann @fay")]
    posts = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "seq long, name string, text string").select(
        "seq", F.lit(0).cast("timestamp").alias("ingest_ts"),
        F.struct(F.col("seq").alias("id"), "text", F.struct(F.col("name").alias("screenName")).alias("user")).alias("post"))
    got = influence.influential_accounts(posts).collect()
    assert {r.account: (r.mentions, r.score) for r in got} == _influence(rows)
    assert influence.influential_accounts(posts.limit(0)).count() == 0


def test_rising_hashtags(spark, tables):
    lines = [(brute.epoch(r["ingest_ts"]), brute.as_object(r["value"]) or {}) for r in brute.rows(tables, "feed_lines")]
    panes = collections.defaultdict(collections.Counter)
    for at, line in lines:
        if isinstance(line.get("text"), str):
            for tag in brute.hashtags(line["text"]):
                panes[tag][int(at // 5) * 5] += 1
    first, found = min(at for at, _ in lines), collections.defaultdict(list)
    for tag, counts in panes.items():
        for end in {start + 5 * k for start in counts for k in range(1, 61)}:
            n = sum(c for start, c in counts.items() if end - 300 <= start < end)
            usual = sum(c for start, c in counts.items() if end - 3900 <= start < end - 300) / 12
            score = round((n - usual) / (usual + 1) ** 0.5, 6)
            if score > 0 and end - 3900 >= first:
                found[end].append((-score, tag.encode(), tag, n, usual))
    want = {(end, tag): (n, pytest.approx(usual), pytest.approx(-s, abs=2e-6), k)
            for end, tags in found.items() for k, (s, _, tag, n, usual) in enumerate(sorted(tags)[:10], 1)}
    got = feed.rising_hashtags_job(spark, tables).collect()
    assert {(r.window_end, r.hashtag): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_a_hashtag_used_as_ever_does_not_rise(spark):
    """20 uses after 36 in the hour before score 8.5; steady use has no row."""
    uses = [("#steady", 10 * k) for k in range(420)] + [("#new", 300 + 100 * k) for k in range(36)] + [("#new", 3900 + k) for k in range(20)]
    tags = spark.createDataFrame(uses, "hashtag string, s long").select("hashtag", F.timestamp_seconds("s").alias("t"))
    got = windows.rising(tags, "t", F.timestamp_seconds(F.lit(0))).where("window_end = 4200").collect()
    assert [tuple(r) for r in got] == [(4200, "#new", 20, 3.0, 8.5, 1)]
