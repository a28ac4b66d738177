"""Plain-Python versions of some jobs, written from their definitions, for tests."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq

POST = [("createdAt", str, True), ("id", int, True), ("text", str, True), ("source", str, True),
        ("device", str, False), ("lang", str, False)]
USER = [("id", int, True), ("name", str, True), ("screenName", str, True), ("location", str, False),
        ("url", str, False), ("description", str, False), ("followersCount", int, True),
        ("friendsCount", int, True), ("listedCount", int, True), ("favouritesCount", int, True),
        ("statusesCount", int, True), ("createdAt", str, True), ("lang", str, False),
        ("profileImageUrl", str, False)]


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def as_object(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _kind_ok(v, kind):
    if kind is int:
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, str)


def verdict(value):
    """(reason, field) of a raw line; (None, None) for a valid post."""
    obj = as_object(value)
    if obj is None:
        return "not_json", None
    for name, kind, required in POST:
        v = obj.get(name)
        if v is None:
            if required:
                return "missing_field", name
        elif not _kind_ok(v, kind):
            return "wrong_type", name
    user = obj.get("user")
    if user is None:
        return "missing_field", "user"
    if not isinstance(user, dict):
        return "wrong_type", "user"
    for name, kind, required in USER:
        v = user.get(name)
        if v is None:
            if required:
                return "missing_field", f"user.{name}"
        elif not _kind_ok(v, kind):
            return "wrong_type", f"user.{name}"
    return None, None


def hashtags(text):
    tokens = text.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    if text == "":
        tokens = [""]
    return [t for t in tokens if t.startswith("#")
            and any(c.isascii() and c.isalpha() for c in t)
            and not any(c in "\n\r\u0085\u2028\u2029" for c in t)]


def leaderboard(timed_texts, k=10):
    """timed_texts: iterable of (epoch seconds float, text)."""
    panes = collections.Counter()
    for sec, text in timed_texts:
        s = int(sec // 1)
        pane_end = s - s % 5 + 5
        for tag in hashtags(text):
            panes[(pane_end, tag)] += 1
    windows = collections.Counter()
    for (pane_end, tag), n in panes.items():
        for i in range(60):
            windows[(pane_end + 5 * i, tag)] += n
    per = collections.defaultdict(list)
    for (end, tag), n in windows.items():
        per[end].append((-n, tag.encode("utf-8"), tag, n))
    out = []
    for end, items in per.items():
        items.sort()
        for rank, (_, _, tag, n) in enumerate(items[:k], start=1):
            out.append((end, tag, n, rank))
    return out


def epoch(ts):
    return ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()


def load_texts(tables_dir):
    for m in rows(tables_dir, "topic_messages"):
        if m["routing_key"] != "load":
            continue
        obj = as_object(m["value"].decode("utf-8", "replace"))
        if obj is not None and isinstance(obj.get("text"), str):
            yield epoch(m["ingest_ts"]), obj["text"]
