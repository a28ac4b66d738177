"""Typed posts: validation verdicts, devices, JSON serialization, UTF-8 and time."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tagtide.functions.device import classify_device
from tagtide.functions.utf8 import decode_utf8, encode_utf8, is_valid_utf8
from tagtide.operators import posts as P

# A made-up raw post used as the base of every case below.
BASE = {
    "createdAt": "Jan 1, 2024 12:00:00 AM", "id": 9007199254740993, "text": "hello #Spark",
    "source": "App for Android", "retweetCount": 3,
    "user": {"id": 7, "name": "Sample", "screenName": "user_7", "followersCount": 1,
             "friendsCount": 2, "listedCount": 0, "favouritesCount": 4, "statusesCount": 5,
             "createdAt": "Jan 1, 2020 12:00:00 AM", "verified": False},
}


def _variant(change):
    post = json.loads(json.dumps(BASE))
    change(post)
    return json.dumps(post, ensure_ascii=False)


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")


def _verdicts(spark, values):
    rows = P.classify_lines(_lines(spark, values)).select("seq", "reason", "field").collect()
    return {r.seq: (r.reason, r.field) for r in rows}


def test_valid_post_keeps_exact_id_and_drops_extra_keys(spark):
    enriched = P.enrich_device(P.formalize_posts(_lines(spark, [json.dumps(BASE)])))
    row = enriched.select(P.typed_to_json(F.col("post")).alias("json")).first()
    out = json.loads(row.json)
    assert out["id"] == 9007199254740993
    assert out["device"] == "android"
    assert "retweetCount" not in out and "verified" not in out["user"]
    assert "lang" not in out and "location" not in out["user"]


def test_incoming_device_is_overwritten(spark):
    value = _variant(lambda p: p.update(device="web"))
    row = P.enrich_device(P.formalize_posts(_lines(spark, [value]))).select("post.device").first()
    assert row.device == "android"


def test_reject_reasons_and_first_field(spark):
    cases = {
        "ok": (json.dumps(BASE), (None, None)),
        "no text": (_variant(lambda p: p.pop("text")), ("missing_field", "text")),
        "no user": (_variant(lambda p: p.pop("user")), ("missing_field", "user")),
        "no screen name": (_variant(lambda p: p["user"].pop("screenName")), ("missing_field", "user.screenName")),
        "Text key": (_variant(lambda p: p.update(Text=p.pop("text"))), ("missing_field", "text")),
        "null source": (_variant(lambda p: p.update(source=None)), ("missing_field", "source")),
        "string id": (_variant(lambda p: p.update(id="7")), ("wrong_type", "id")),
        "float id": (_variant(lambda p: p.update(id=7.5)), ("wrong_type", "id")),
        "count as string": (_variant(lambda p: p["user"].update(listedCount="0")), ("wrong_type", "user.listedCount")),
        "user not object": (_variant(lambda p: p.update(user="u")), ("wrong_type", "user")),
        "numeric lang": (_variant(lambda p: p.update(lang=5)), ("wrong_type", "lang")),
        "two failures": (_variant(lambda p: (p.pop("source"), p.update(id="x"))), ("wrong_type", "id")),
        "junk createdAt": (_variant(lambda p: p.update(createdAt="junk")), (None, None)),
        "bad json": ("{bad", ("not_json", None)),
        "empty": ("", ("not_json", None)),
        "blank": ("   ", ("not_json", None)),
        "array": ("[]", ("not_json", None)),
        "null": ("null", ("not_json", None)),
        "number": ("42", ("not_json", None)),
        "trailing": (json.dumps(BASE) + " x", ("not_json", None)),
        "text only": ('{"text": "a"}', ("missing_field", "createdAt")),
    }
    names = list(cases)
    got = _verdicts(spark, [cases[n][0] for n in names])
    for i, name in enumerate(names):
        assert got[i] == cases[name][1], name


def test_valid_and_rejected_partition_the_input(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/feed_lines.parquet")
    valid = P.formalize_posts(lines).count()
    rejected = P.reject_quarantine(lines).count()
    assert valid + rejected == lines.count()


def test_project_text_accepts_any_object_with_string_text(spark):
    values = ['{"text": "a"}', '{"text": ""}', '{"text": 5}', '{"Text": "a"}', '["a"]', '{"text": null}',
              '{"text": " \\t\\n"}']
    rows = P.project_text(_lines(spark, values)).select("seq", "text").collect()
    assert {r.seq: r.text for r in rows} == {0: "a", 1: "", 6: " \t\n"}


def test_parse_json_types_fields_leniently(spark):
    values = ['{"id": 1, "text": "t", "source": 2, "user": {"id": "9"}}', "{cut", '{"id": "1", "user": 3}']
    rows = {r.seq: r for r in P.parse_json(_lines(spark, values)).collect()}
    assert (rows[0].is_object, rows[0].id, rows[0].text, rows[0].source, rows[0].user_id) == (True, 1, "t", None, None)
    assert (rows[1].is_object, rows[1].id, rows[1].text) == (False, None, None)
    assert (rows[2].is_object, rows[2].id, rows[2].user_id) == (True, None, None)


def test_classify_device_priority_and_case(spark):
    cases = [("App for Android", "android"), ("IPHONE", "iphone"), ("Web Client", "web"),
             ("Web iPhone ANDROID bridge", "android"), ("web for iPhone", "iphone"),
             ('<a href="https://webhooks.example.com">Bot</a>', "web"), ("App for iPad", ""), ("", "")]
    df = spark.createDataFrame([(s,) for s, _ in cases], "source string")
    got = [r.d for r in df.select(classify_device(F.col("source")).alias("d")).collect()]
    assert got == [d for _, d in cases]


def test_raw_to_json_removes_null_members_at_any_depth(spark):
    # Made-up record with nulls at several depths, a key outside the schema and a 64-bit id.
    value = ('{"a": null, "id": 9223372036854775807, "s": "x\\":null,\\"y", "u": {"b": null, "c": 1},'
             ' "l": [null, {"d": null}], "z": null}')
    out = P.raw_to_json(_lines(spark, [value])).first().json
    assert json.loads(out) == {"id": 9223372036854775807, "s": 'x":null,"y', "u": {"c": 1}, "l": [None, {}]}


def test_payload_utf8_replaces_maximal_subparts(spark):
    bodies = [bytes([0x61, 0xFF, 0x62]), b"", "é日".encode(), bytes([0xE2, 0x82]), bytes([0xF0, 0x9F, 0x98, 0x41])]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "value binary")
    rows = df.select(decode_utf8(F.col("value")).alias("t"), is_valid_utf8(F.col("value")).alias("ok"),
                     encode_utf8(decode_utf8(F.col("value"))).alias("back")).collect()
    for body, row in zip(bodies, rows):
        assert row.t == body.decode("utf-8", "replace")
        assert row.ok == (row.t == body.decode("utf-8", "ignore") and b"\xef\xbf\xbd" not in body
                          and body.decode("utf-8", "replace") == body.decode("utf-8", "ignore"))
        if row.ok:
            assert bytes(row.back) == body


def test_created_at_parses_as_utc_or_falls_back(spark):
    values = [_variant(lambda p: p.update(createdAt="Mar 2, 2026 1:04:05 PM")),
              _variant(lambda p: p.update(createdAt="2026-03-02T13:04:05Z")),
              _variant(lambda p: p.update(createdAt="")),
              _variant(lambda p: p.update(createdAt="MAR 2, 2026 1:04:05 pm")),
              _variant(lambda p: p.update(createdAt="Feb 30, 2026 1:04:05 PM")),
              _variant(lambda p: p.update(createdAt="Dec 31, 2025 12:59:59 AM"))]
    lines = _lines(spark, values).withColumn("ingest_ts", F.lit("2026-03-02 00:00:00").cast("timestamp"))
    rows = {r.seq: r for r in P.with_event_time(P.formalize_posts(lines))
            .select("seq", F.unix_seconds("created_ts").alias("c"), F.unix_seconds("event_ts").alias("e")).collect()}
    assert rows[0].c == 1772456645 and rows[0].e == 1772456645
    assert rows[1].c is None and rows[1].e == 1772409600
    assert rows[2].c is None
    assert rows[3].c is None and rows[4].c is None
    assert rows[5].c == 1767142799


def test_fail_on_reject_stops_the_job(spark):
    import pytest
    good = P.fail_on_reject(P.classify_lines(_lines(spark, [json.dumps(BASE)])))
    assert good.count() == 1
    bad = P.fail_on_reject(P.classify_lines(_lines(spark, [json.dumps(BASE), "{bad"])))
    with pytest.raises(Exception, match="rejected line: not_json"):
        bad.collect()
