"""The feed's health log against plain Python, in any order of lines and over stops."""

from __future__ import annotations

import collections
import math
import os

import pytest

from tagtide.plans import feed
from tagtide.sources.keyed import KeyedTable
from tagtide.streaming.health import HealthLog, start_health_log
from tagtide.streaming.sources import feed_stream
from tests import brute


def _want(spark, tables):
    """The log's rows, from all lines in order of arrival."""
    created = {r.seq: r.created_ts for r in feed.parse_created_at_job(spark, tables).collect()}
    own, seen = collections.defaultdict(lambda: [0, 0, 0, []]), set()
    for line in sorted(brute.rows(tables, "feed_lines"), key=lambda r: (r["ingest_ts"], r["seq"])):
        row = own[int(brute.epoch(line["ingest_ts"]) // 60) * 60]
        row[0] += 1
        if brute.verdict(line["value"])[0]:
            row[1] += 1
            continue
        post = brute.as_object(line["value"])["id"]
        row[2] += post in seen
        seen.add(post)
        if created[line["seq"]]:
            row[3].append(math.floor((brute.epoch(line["ingest_ts"]) - brute.epoch(created[line["seq"]])) * 1000 + 1e-4))
    at = lambda delays, percent: sorted(delays)[-(-len(delays) * percent // 100) - 1] if delays else None
    return {(m, n, bad, again, at(d, 50), at(d, 95)) for m, (n, bad, again, d) in own.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_in_any_order_and_over_stops(spark, data_dir, scratch_dir, folder):
    tables = os.path.join(data_dir, folder)
    lines = feed.feed_lines(spark, tables).select("seq", "ingest_ts", "value")
    parts = [lines.where(f"pmod(xxhash64(seq), 3) = {k}") for k in range(3)]
    log = HealthLog(spark, scratch_dir)
    log(parts[0], 0)
    # The job stops before each of the three tables is updated, and runs the batch again.
    for table in (log.log, log.firsts):
        update, table.upsert = table.upsert, _stop
        with pytest.raises(InterruptedError):
            log(parts[1], 1)
        table.upsert = update
    log = HealthLog(spark, scratch_dir)
    log(parts[1], 1)
    log(parts[1], 1)
    log(parts[2].limit(0), 2)
    log(parts[2], 3)
    got = log.read_log().collect()
    assert {tuple(r) for r in got} == _want(spark, tables) and len(got) == len({r.minute for r in got})


def _stop(*_):
    raise InterruptedError


def test_a_stream_parses_each_line_once(spark, scratch_dir, monkeypatch):
    session, read, update = spark.newSession(), {}, KeyedTable.upsert
    # Made-up lines: two that are no posts, one of them with a repeated key, and a null.
    rows = "values (1L, timestamp'2024-01-01 00:00:01', '{\"id\":1,\"id\":2}'), (2L, timestamp'2024-01-01 00:01:01', 'x'), (3L, timestamp'2024-01-01 00:01:02', null)"

    def upsert(table, frame, batch):
        leaves = frame._jdf.queryExecution().withCachedData().collectLeaves()
        read[os.path.basename(table.path), batch] = {leaves.apply(i).nodeName().split()[0] for i in range(leaves.length())}
        update(table, frame, batch)

    monkeypatch.setattr(KeyedTable, "upsert", upsert)
    for _ in range(2):
        session.sql(f"select col1 seq, col2 ingest_ts, col3 value from {rows}").write.mode("append").parquet(f"{scratch_dir}/landing")
        start_health_log(session, feed_stream(session, f"{scratch_dir}/landing"), f"{scratch_dir}/log", f"{scratch_dir}/checkpoint").awaitTermination()
    # All that a batch writes comes from what it keeps in memory and from the tables, never from the stream's lines.
    assert len(read) == 6 and {x for leaves in read.values() for x in leaves} <= {"InMemoryRelation", "LogicalRelation"}, read
    assert {tuple(r) for r in HealthLog(session, f"{scratch_dir}/log").read_log().collect()} == {
        (1704067200, 2, 2, 0, None, None), (1704067260, 4, 4, 0, None, None)}
