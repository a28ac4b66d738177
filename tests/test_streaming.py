"""Streams equal their batch forms across a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from tagtide.sources import archive, fs, topics
from tagtide.streaming.ingest import ChunkingIngest, run_ingest
from tagtide.streaming.sources import feed_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, landing, rows):
    df = spark.createDataFrame(rows, "seq long, ingest_ts timestamp, value string")
    df.coalesce(1).write.mode("append").parquet(landing)


def _post(seq, seconds, text):
    return (seq, T0 + dt.timedelta(seconds=seconds), json.dumps({"text": text}))


def test_ingest_stream_chunks_and_flushes(spark, scratch_dir):
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    batches = [[_post(i, s, f"t{i}") for i in range(s * 10, s * 10 + n)] for s, n in [(1, 4), (2, 4), (3, 4), (4, 9)]]
    for rows in batches[:3]:
        _land(spark, landing, rows)
    run_ingest(spark, feed_stream(spark, landing, 1), root, ckpt, threshold=10)
    for rows in batches[3:]:
        _land(spark, landing, rows)
    sink = run_ingest(spark, feed_stream(spark, landing, 1), root, ckpt, threshold=10, flush_at_end=True)
    chunks = [tuple(r) for r in sink.chunks().collect()]
    assert [(c[1], c[2], c[3]) for c in chunks] == [(3, 12, True), (1, 9, False)]
    from tagtide.sources import archive, topics
    archived = archive.scan_archive(spark, os.path.join(root, "archive")).count()
    published = topics.read_queue(spark, root, "extract").count()
    assert archived == published == 21


def test_transform_and_load_streams_chain(spark, scratch_dir):
    from tagtide.sources import topics
    from tagtide.streaming import stages as SS
    base = {"createdAt": "Mar 2, 2026 1:04:05 AM", "id": 1, "source": "web", "text": "#a #b",
            "user": {"id": 2, "name": "n", "screenName": "s", "followersCount": 1, "friendsCount": 1,
                     "listedCount": 1, "favouritesCount": 1, "statusesCount": 1, "createdAt": "x"}}
    # Made-up extract messages: two valid posts and one reject.
    bodies = [json.dumps(base), json.dumps({**base, "text": "#c"}), '{"text": "no user"}']
    rows = [(i, bytearray(b.encode()), T0 + dt.timedelta(seconds=i)) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "msg_id long, value binary, ingest_ts timestamp")
    extract_path = os.path.join(scratch_dir, "extract")
    topics.envelope(frame, "extract", "live").write.parquet(extract_path)
    root = os.path.join(scratch_dir, "stage")
    SS.transform_stream(spark, extract_path, root, os.path.join(scratch_dir, "ck1"))
    SS.transform_stream(spark, extract_path, root, os.path.join(scratch_dir, "ck1"))
    SS.load_stream(spark, topics.queue_files(root, "transform"), root, os.path.join(scratch_dir, "ck2"))
    texts = sorted(json.loads(bytes(r.value))["text"] for r in topics.read_queue(spark, root, "load").collect())
    assert texts == ["#a #b", "#c"]
    rejects = spark.read.parquet(os.path.join(root, "rejects")).collect()
    assert [(r.reason, r.field) for r in rejects] == [("missing_field", "createdAt")]


def test_text_landing_stream_stamps_arrival(spark, scratch_dir):
    from tagtide.streaming.sources import stamp_batches, text_landing_stream
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up raw lines, one of them empty and one cut off.
    with open(os.path.join(landing, "part-0.txt"), "w", encoding="utf-8") as out:
        out.write('{"text": "#a"}\n\n{"text": "日本\r"}\n{"cut\n')
    sink = os.path.join(scratch_dir, "sink")
    query = (stamp_batches(text_landing_stream(spark, landing)).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", os.path.join(scratch_dir, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted(r.value for r in rows) == sorted(['{"text": "#a"}', "", '{"text": "日本\r"}', '{"cut'])
    assert all(r.ingest_ts is not None and r.batch_ms % 1000 == 0 for r in rows)



def test_chunks_closing_in_one_second_keep_every_line(spark, scratch_dir):
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    for k in range(3):
        _land(spark, landing, [_post(i, 1, f"t{i}") for i in range(3 * k, 3 * k + 3)])
    sink = run_ingest(spark, feed_stream(spark, landing, 1), root, ckpt, threshold=3)
    assert len({r["chunk_ms"] for r in sink.chunks().collect()}) == 3
    lines = archive.scan_archive(spark, sink.archive_root)
    assert sorted(json.loads(r["value"])["text"] for r in lines.collect()) == [f"t{i}" for i in range(9)]


@pytest.mark.parametrize("stop_at", range(12))
def test_archive_equals_the_feed_after_a_stop_at_any_write(spark, scratch_dir, monkeypatch, stop_at):
    batches = [spark.createDataFrame([_post(3 * k + i, 1, f"t{3 * k + i}") for i in range(3)], "seq long, ingest_ts timestamp, value string")
               for k in range(2)]
    rename, renames = fs.rename, []

    def stopping(*args):  # made-up stop: everything before the rename is done, nothing after it
        renames.append(args)
        if len(renames) == stop_at + 1:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(fs, "rename", stopping)

    def run() -> None:
        sink = ChunkingIngest(spark, scratch_dir, threshold=4)
        for k, batch in enumerate(batches):
            sink(batch, k)
        sink.flush()

    try:
        run()
    except KeyboardInterrupt:
        run()
    texts = sorted(f"t{i}" for i in range(6))
    assert sorted(json.loads(r["value"])["text"] for r in archive.scan_archive(spark, f"{scratch_dir}/archive").collect()) == texts
    assert sorted(json.loads(bytes(r["value"]))["text"] for r in topics.read_queue(spark, scratch_dir, "extract").collect()) == texts
    assert ChunkingIngest(spark, scratch_dir).state["last_batch_id"] == 1


def test_batch_tried_again_publishes_and_archives_once(spark, scratch_dir):
    rows = spark.createDataFrame([_post(i, 1, f"t{i}") for i in range(3)], "seq long, ingest_ts timestamp, value string")
    # The first attempt stops after it has published and archived, before it saves its state.
    first = ChunkingIngest(spark, scratch_dir, threshold=3)
    first._save_state = lambda batch_id: None
    first(rows, 0)
    published = set(os.listdir(f"{scratch_dir}/queues/extract/live-0"))
    again = ChunkingIngest(spark, scratch_dir, threshold=3)
    again(rows, 0)
    assert set(os.listdir(f"{scratch_dir}/queues/extract/live-0")) == published
    assert archive.scan_archive(spark, again.archive_root).count() == 3
    assert ChunkingIngest(spark, scratch_dir).state["last_batch_id"] == 0
