"""Author profiles, related hashtags and packed chunks against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import os

import pytest

from tagtide.plans import feed, stages
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _most_used(counter):
    return [x for x, _ in sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode()))]


def test_audience_profiles(spark, tables):
    devices = {r.seq: r.device for r in feed.enrich_device_job(spark, tables).collect()}
    times = {r.seq: r.event_ts for r in feed.parse_created_at_job(spark, tables).collect()}
    want = collections.defaultdict(lambda: [0, dt.datetime.min, *(collections.Counter() for _ in range(3))])
    for line in brute.rows(tables, "feed_lines"):
        if brute.verdict(line["value"])[0]:
            continue
        post, seq = brute.as_object(line["value"]), line["seq"]
        own = want[post["user"]["id"]]
        own[0] += 1
        own[1] = max(own[1], times[seq])
        own[2][devices[seq]] += 1
        own[3].update(x for x in [post.get("lang")] if x is not None)
        own[4].update(brute.hashtags(post["text"]))
    got = {r[0]: list(r)[1:] for r in feed.audience_profiles_job(spark, tables).collect()}
    assert got == {k: [n, last, _most_used(d), _most_used(x), _most_used(t)[:10]] for k, (n, last, d, x, t) in want.items()}


def test_related_hashtags(spark, tables):
    uses, both = collections.Counter(), collections.Counter()
    for line in brute.rows(tables, "feed_lines"):
        text = (brute.as_object(line["value"]) or {}).get("text")
        tags = set(brute.hashtags(text)) if isinstance(text, str) else set()
        uses.update(tags)
        both.update(itertools.permutations(tags, 2))
    related = collections.defaultdict(list)
    for (a, b), n in both.items():
        related[a].append((-n / (uses[a] + uses[b] - n), b.encode(), b, n))
    want = {(a, b, n, -s, k) for a, found in related.items() for k, (s, _, b, n) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in feed.related_hashtags_job(spark, tables).collect()} == want


def _packed(lines):
    packs, chunks = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for path, value in lines:
        folder = path.rsplit("/", 1)[0]
        (packs if "/tweets_pack_" in folder else chunks)[folder][value] += 1
    left = collections.Counter()
    for counts in packs.values():
        left |= counts
    out = set()
    for folder in sorted(chunks, key=lambda x: int(x.rsplit("_", 1)[1])):
        out.add((folder, chunks[folder].total(), (chunks[folder] - left).total()))
        left -= chunks[folder]
    return out


def test_packed_chunks(spark, tables):
    lines = [(r["path"], r["value"]) for r in brute.rows(tables, "archive_lines")]
    assert {tuple(r) for r in stages.packed_chunks_job(spark, tables).collect()} == _packed(lines)


def test_packed_chunks_takes_the_oldest_first(spark):
    copies = {"tweets_1": 1, "tweets_20": 2, "tweets_3": 1, "tweets_pack_4": 2, "tweets_pack_5": 1}
    lines = [(f"tweets/{name}/part-0", "a") for name, n in copies.items() for _ in range(n)]
    got = stages.packed_chunks(spark.createDataFrame(lines, "path string, value string"))
    assert {tuple(r) for r in got.collect()} == {("tweets/tweets_1", 1, 0), ("tweets/tweets_3", 1, 0), ("tweets/tweets_20", 2, 2)}
