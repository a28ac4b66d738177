"""Jobs compared with plain-Python versions over the sample tables, odd rows included."""

from __future__ import annotations

import collections
import os

import pytest

from tagtide.plans import batches, feed, stages, trending
from tests import brute
from tests.compare import as_multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_trending_hashtags(spark, tables):
    got = trending.trending_hashtags_job(spark, tables).collect()
    want = brute.leaderboard(brute.load_texts(tables))
    assert sorted(map(tuple, got)) == sorted(want)


def test_reject_quarantine(spark, tables):
    got = {r.seq: (r.reason, r.field) for r in feed.reject_quarantine_job(spark, tables).collect()}
    want = {}
    for line in brute.rows(tables, "feed_lines"):
        reason, field = brute.verdict(line["value"])
        if reason:
            want[line["seq"]] = (reason, field)
    assert got == want


def test_end_to_end_equals_valid_posts_at_arrival(spark, tables):
    got = stages.end_to_end_trending_job(spark, tables).collect()
    texts = []
    for line in brute.rows(tables, "feed_lines"):
        if brute.verdict(line["value"])[0] is None:
            texts.append((brute.epoch(line["ingest_ts"]), brute.as_object(line["value"])["text"]))
    assert sorted(map(tuple, got)) == sorted(brute.leaderboard(texts))


def test_extract_queue_trending(spark, tables):
    got = stages.extract_queue_trending_job(spark, tables).collect()
    texts = []
    for m in brute.rows(tables, "topic_messages"):
        if m["routing_key"] != "extract":
            continue
        body = m["value"].decode("utf-8", "replace")
        if brute.verdict(body)[0] is None:
            texts.append((brute.epoch(m["ingest_ts"]), brute.as_object(body)["text"]))
    assert sorted(map(tuple, got)) == sorted(brute.leaderboard(texts))


def test_parse_json(spark, tables):
    got = {r.seq: tuple(r)[1:] for r in feed.parse_json_job(spark, tables).collect()}
    for line in brute.rows(tables, "feed_lines"):
        obj = brute.as_object(line["value"])
        if obj is None:
            assert got[line["seq"]] == (False, None, None, None, None)
            continue
        def typed(v, kind):
            return v if v is not None and brute._kind_ok(v, kind) else None
        user = obj.get("user")
        want = (True, typed(obj.get("id"), int), typed(obj.get("text"), str), typed(obj.get("source"), str),
                typed(user.get("id"), int) if isinstance(user, dict) else None)
        assert got[line["seq"]] == want


def test_load_text(spark, tables):
    got = as_multiset(stages.load_text_job(spark, tables).collect(), ["msg_id", "text"])
    want = []
    for m in brute.rows(tables, "topic_messages"):
        if m["routing_key"] == "transform":
            obj = brute.as_object(m["value"].decode("utf-8", "replace"))
            if obj is not None and isinstance(obj.get("text"), str):
                want.append({"msg_id": m["msg_id"], "text": obj["text"]})
    assert got == as_multiset(want, ["msg_id", "text"])


def test_pending_counts(spark, tables):
    got = {(r.stream_id, r.batch_ms): (r.pending, r.flush)
           for r in batches.pending_counts_job(spark, tables, threshold=5000).collect()}
    latest = {}
    for r in brute.rows(tables, "ingest_batches"):
        key = (r["stream_id"], r["batch_ms"])
        if key not in latest or r["log_id"] > latest[key][0]:
            latest[key] = (r["log_id"], r["records"])
    streams = collections.defaultdict(list)
    for (sid, ms), (_, rec) in latest.items():
        if rec > 0:
            streams[sid].append((ms, rec))
    want = {}
    for sid, items in streams.items():
        pending = 0
        for ms, rec in sorted(items):
            pending += rec
            want[(sid, ms)] = (pending, pending >= 5000)
            if pending >= 5000:
                pending = 0
    assert got == want


def test_queue_depths_sum_to_messages(spark, tables):
    depths = stages.queue_depths_job(spark, tables).collect()
    assert sum(r.messages for r in depths) == len(brute.rows(tables, "topic_messages"))


def _strip_nulls(value):
    if isinstance(value, dict):
        return {k: _strip_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_strip_nulls(v) for v in value]
    return value


def _device(source):
    lowered = source.lower()
    for keyword in ("android", "iphone", "web"):
        if keyword in lowered:
            return keyword
    return ""


def test_raw_to_json(spark, tables):
    import json
    got = {r.seq: json.loads(r.json) for r in feed.raw_to_json_job(spark, tables).collect()}
    want = {}
    for line in brute.rows(tables, "feed_lines"):
        obj = brute.as_object(line["value"])
        if obj is not None:
            want[line["seq"]] = _strip_nulls(obj)
    assert got == want


def test_typed_to_json(spark, tables):
    import json
    got = {r.seq: json.loads(r.json) for r in feed.typed_to_json_job(spark, tables).collect()}
    want = {}
    for line in brute.rows(tables, "feed_lines"):
        if brute.verdict(line["value"])[0] is not None:
            continue
        obj = brute.as_object(line["value"])
        post = {k: obj.get(k) for k, _, _ in brute.POST}
        post["device"] = _device(obj["source"])
        post["user"] = {k: obj["user"].get(k) for k, _, _ in brute.USER}
        want[line["seq"]] = _strip_nulls(post)
    assert got == want


def test_devices(spark, tables):
    got = {r.seq: r.device for r in feed.classify_device_job(spark, tables).collect()}
    want = {}
    for line in brute.rows(tables, "feed_lines"):
        obj = brute.as_object(line["value"])
        if obj is not None and isinstance(obj.get("source"), str):
            want[line["seq"]] = _device(obj["source"])
    assert got == want


def test_payload_utf8(spark, tables):
    got = {r.msg_id: (r.text, r.valid) for r in stages.payload_utf8_job(spark, tables).collect()}
    want = {}
    for m in brute.rows(tables, "topic_messages"):
        body = m["value"]
        try:
            want[m["msg_id"]] = (body.decode("utf-8"), True)
        except UnicodeDecodeError:
            want[m["msg_id"]] = (body.decode("utf-8", "replace"), False)
    assert got == want


def test_parse_created_at(spark, tables):
    import datetime as dt
    import re
    shape = re.compile(r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4} "
                       r"(1[0-2]|[1-9]):[0-5][0-9]:[0-5][0-9] (AM|PM)\Z")
    got = {r.seq: (r.created_ts, r.event_ts) for r in feed.parse_created_at_job(spark, tables).collect()}
    want = {}
    for line in brute.rows(tables, "feed_lines"):
        if brute.verdict(line["value"])[0] is not None:
            continue
        created = brute.as_object(line["value"])["createdAt"]
        ts = None
        if shape.match(created):
            try:
                ts = dt.datetime.strptime(created, "%b %d, %Y %I:%M:%S %p")
            except ValueError:
                ts = None
        arrival = line["ingest_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        want[line["seq"]] = (ts, ts or arrival)
    assert got == want


def test_batch_counts(spark, tables):
    got = {r.batch_ms: r.n for r in batches.batch_counts_job(spark, tables).collect()}
    want = collections.Counter()
    for line in brute.rows(tables, "feed_lines"):
        want[(int(brute.epoch(line["ingest_ts"]) // 1) + 1) * 1000] += 1
    assert got == dict(want)


def test_approximate_leaderboard_bounds(spark, tables):
    approx = feed.trending_hashtags_approx_job(spark, tables).collect()
    exact = feed.sliding_hashtag_counts_job(spark, tables).collect()
    n = {(r.window_end, r.hashtag): r.n for r in exact}
    total = collections.Counter()
    for r in exact:
        total[r.window_end] += r.n
    for r in approx:
        true = n[(r.window_end, r.hashtag)]
        assert true <= r.n_est <= true + 0.001 * total[r.window_end]
    returned = collections.defaultdict(set)
    for r in approx:
        returned[r.window_end].add(r.hashtag)
    per_window = collections.defaultdict(list)
    for (end, tag), c in n.items():
        per_window[end].append((c, tag))
    for end, items in per_window.items():
        items.sort(reverse=True)
        tenth = items[min(9, len(items) - 1)][0]
        assert all(tag in returned[end] for c, tag in items if c > tenth + 0.002 * total[end])


def test_size_triggered_chunks(spark, tables):
    got = sorted(tuple(r) for r in batches.size_triggered_chunks_job(spark, tables, threshold=5000).collect())
    latest = {}
    for r in brute.rows(tables, "ingest_batches"):
        key = (r["stream_id"], r["batch_ms"])
        if key not in latest or r["log_id"] > latest[key][0]:
            latest[key] = (r["log_id"], r["records"])
    streams = collections.defaultdict(list)
    for (sid, ms), (_, rec) in latest.items():
        if rec > 0:
            streams[sid].append((ms, rec))
    want = []
    for sid, items in streams.items():
        first, count, records = None, 0, 0
        items.sort()
        for ms, rec in items:
            first = ms if first is None else first
            count, records = count + 1, records + rec
            if records >= 5000:
                want.append((sid, ms, first, count, records, True))
                first, count, records = None, 0, 0
        if count:
            want.append((sid, items[-1][0], first, count, records, False))
    assert got == sorted(want)
