"""Archive writes, scans, compaction and replay keep every line byte for byte."""

from __future__ import annotations

import os

import pytest

from tagtide.plans import archive_jobs
from tagtide.sources import archive

# Made-up archive lines: a repeat, non-ASCII text, an unknown key, an empty and a cut line.
LINES = ['{"text": "a #x"}', '{"text": "a #x"}', '{"text": "日本 café"}', '{"text": "b", "extra": [1, null]}',
         "", '{"text": "cut', "\t  "]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_chunk_write_scan_and_refuse_overwrite(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    archive.write_chunk(_lines(spark, LINES[:4]), root, 1000, num_files=2)
    archive.write_chunk(_lines(spark, LINES[4:]), root, 2000)
    scanned = archive.scan_archive(spark, root).collect()
    assert sorted(r.value for r in scanned) == sorted(LINES)
    by_file = {}
    for r in scanned:
        by_file.setdefault(r.path, []).append(r.line_no)
    assert all(sorted(v) == list(range(len(v))) for v in by_file.values())
    assert all(p.startswith("tweets/tweets_") for p in by_file)
    with pytest.raises(FileExistsError):
        archive.write_chunk(_lines(spark, LINES), root, 1000)


def test_compaction_keeps_multiset_and_refuses_inner_destination(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    archive.write_chunk(_lines(spark, LINES), root, 1000)
    with pytest.raises(ValueError):
        archive.compact(spark, root, os.path.join(root, "packs"))
    first = archive.compact(spark, root, os.path.join(scratch_dir, "packs1"), pack_ms=1)
    second = archive.compact(spark, root, os.path.join(scratch_dir, "packs2"), pack_ms=2)
    for pack in (first, second):
        assert sorted(r.value for r in archive.read_lines(spark, pack).collect()) == sorted(LINES)
    assert sorted(r.value for r in archive.scan_archive(spark, root).collect()) == sorted(LINES)


def test_replay_publishes_every_line_unchanged(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    archive.write_chunk(_lines(spark, LINES), root, 1000)
    topic = archive_jobs.replay(spark, root, os.path.join(scratch_dir, "topics"))
    rows = archive_jobs.read_replayed(spark, topic).collect()
    assert sorted(bytes(r.value).decode("utf-8") for r in rows) == sorted(LINES)
    assert {r.routing_key for r in rows} == {"extract"}
    assert spark.read.parquet(topic).where("persistent").count() == len(LINES)


def test_roundtrip_returns_archive_multiset(spark, scratch_dir):
    root = os.path.join(scratch_dir, "archive")
    archive.write_chunk(_lines(spark, LINES), root, 1000)
    texts = archive_jobs.compact_and_replay(spark, root, os.path.join(scratch_dir, "work"), pack_ms=5)
    assert sorted(r.text for r in texts.collect()) == sorted(LINES)


def test_write_chunks_names_directories_by_chunk(spark, scratch_dir):
    from pyspark.sql import functions as F
    df = _lines(spark, LINES).withColumn("chunk_ms", F.when(F.length("value") > 10, 7000).otherwise(8000))
    written = archive.write_chunks(df, os.path.join(scratch_dir, "a"))
    assert sorted(written) == [7000, 8000]
    scanned = archive.scan_archive(spark, os.path.join(scratch_dir, "a")).collect()
    assert sorted(r.value for r in scanned) == sorted(LINES)


def test_backfill_from_files_equals_backfill_from_lines(spark, scratch_dir):
    from tagtide.plans import trending
    # Made-up archived posts: one valid, repeated; one with an unparsable createdAt; one invalid.
    user = ('{"id": 1, "name": "n", "screenName": "s", "followersCount": 1, "friendsCount": 1, "listedCount": 1,'
            ' "favouritesCount": 1, "statusesCount": 1, "createdAt": "x"}')
    good = ('{"createdAt": "Mar 2, 2026 1:04:05 AM", "id": 1, "text": "#a #b", "source": "web", "user": '
            + user + "}")
    junk_time = good.replace("Mar 2, 2026 1:04:05 AM", "junk")
    lines = [good, good, junk_time, '{"text": "#a"}']
    root = os.path.join(scratch_dir, "archive")
    archive.write_chunk(_lines(spark, lines), root, 1000)
    from_files = sorted(map(tuple, trending.archive_backfill_from_files(spark, root).collect()))
    from_rows = sorted(map(tuple, trending.archive_backfill_trending(_lines(spark, lines)).collect()))
    assert from_files == from_rows
    assert len(from_files) == 120 and all(r[2] == 2 for r in from_files)


def test_ingest_resumes_without_losing_or_repeating_lines(spark, scratch_dir):
    import datetime as dt
    from tagtide.plans import stages
    from tagtide.sources import fs
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up raw lines over 40 seconds, two per second, one of them repeated.
    rows = [(i, t0 + dt.timedelta(seconds=i // 2), f'{{"text": "#t{i % 5}"}}') for i in range(80)] + \
           [(80, t0 + dt.timedelta(seconds=39), '{"text": "#t1"}')]
    lines = spark.createDataFrame(rows, "seq long, ingest_ts timestamp, value string")
    root = os.path.join(scratch_dir, "ingest")
    first = sorted(map(tuple, stages.ingest(lines, root, threshold=10).collect()))
    chunks = archive.existing_chunks(spark, os.path.join(root, "archive"))
    assert len(chunks) == 8
    # Lose two chunks, as if the job had died before writing them, and run again.
    for ms in chunks[:2]:
        fs.delete_own(spark, archive.chunk_dir(os.path.join(root, "archive"), ms))
    again = sorted(map(tuple, stages.ingest(lines, root, threshold=10).collect()))
    assert again == first
    scanned = sorted(r.value for r in archive.scan_archive(spark, os.path.join(root, "archive")).collect())
    assert scanned == sorted(r[2] for r in rows)
    assert spark.read.parquet(os.path.join(root, "topics", "live")).count() == len(rows)


def test_archive_inventory_counts_files_and_lines(spark):
    from tagtide.plans.stages import archive_inventory
    # Made-up archive paths: a chunk with two part files and a pack.
    paths = (["tweets/tweets_1000/part-00000.gz"] * 3 + ["tweets/tweets_1000/part-00001.gz"]
             + ["tweets/tweets_pack_2000/part-00000.gz"] * 2)
    rows = sorted(tuple(r) for r in archive_inventory(spark.createDataFrame([(p,) for p in paths], "path string"))
                  .collect())
    assert rows == [("tweets/tweets_1000", False, 1000, 2, 4), ("tweets/tweets_pack_2000", True, 2000, 1, 2)]


def test_a_chunk_of_one_file_is_sorted_without_a_shuffle(spark, scratch_dir):
    numbers = spark.range(40, numPartitions=4).selectExpr("pmod(id * 7, 40) seq", "if(seq = 3, null, concat('line ', seq)) value")
    spark.sparkContext.setJobGroup(scratch_dir, "one chunk")
    target = archive.write_chunk(numbers, scratch_dir, 1000, order_cols=("seq",))
    archive.write_chunk(numbers.where("seq < 0"), scratch_dir, 2000, order_cols=("seq",))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(scratch_dir)] == [1, 1]
    assert [r.value for r in spark.read.text(target).collect()] == ["" if i == 3 else f"line {i}" for i in range(40)]
