"""Properties over generated inputs: nothing is lost, added or changed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.operators import hashtags as H
from tagtide.operators import posts as P
from tagtide.operators import windows as W
from tagtide.plans import archive_jobs
from tagtide.sources import archive

# Archive lines never contain a line feed; everything else may appear.
LINE = st.text(alphabet=st.characters(blacklist_characters="\n", blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=6, deadline=None)
@given(st.lists(LINE, min_size=1, max_size=40))
def test_archive_roundtrip_keeps_multiset(spark, lines):
    root = tempfile.mkdtemp(prefix="tagtide-prop-")
    frame = spark.createDataFrame([(v,) for v in lines], "value string")
    archive.write_chunk(frame, os.path.join(root, "a"), 1000, num_files=2)
    scanned = sorted(r.value for r in archive.scan_archive(spark, os.path.join(root, "a")).collect())
    replayed = sorted(r.text for r in archive_jobs.compact_and_replay(
        spark, os.path.join(root, "a"), os.path.join(root, "w"), pack_ms=1).collect())
    assert scanned == replayed == sorted(lines)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(LINE, st.just('{"text": "x"}'), st.just("null")), max_size=30))
def test_valid_and_rejected_cover_input(spark, lines):
    frame = spark.createDataFrame(list(enumerate(lines)), "seq long, value string")
    checked = P.classify_lines(frame)
    assert P.formalize_posts(frame).count() + P.reject_quarantine(frame).count() == len(lines)
    assert checked.where(F.col("valid") == F.col("reason").isNotNull()).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3600), st.text(alphabet=st.sampled_from(list("#ab \n1")), max_size=15)),
                max_size=25))
def test_window_counts_sum_to_sixty_per_tag(spark, posts):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(seconds=s), text) for s, text in posts]
    frame = spark.createDataFrame(rows, "ts timestamp, text string")
    tags = H.explode_hashtags(frame)
    counts = W.sliding_counts(tags, "ts").agg(F.sum("n")).first()[0] or 0
    assert counts == 60 * tags.count()
