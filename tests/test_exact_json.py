"""A line is one JSON object, whatever it looks like at its ends; long values don't slow the patterns down."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from tagtide.functions.text import tokens
from tagtide.operators import posts as P
from tagtide.operators.posts import raw_to_json
from tagtide.sources import topics


@pytest.mark.parametrize(("line", "reason"), [
    ('{"a":1}{"a":2}', "not_json"), ('{"a":1},{"a":2}', "not_json"), ('{"a":1} junk }', "not_json"), ("[{}]", "not_json"),
    (' {"a":1} ', "missing_field"), ('{"a":1,"a":2}', "missing_field")])
def test_exactly_one_object(spark, line, reason):
    got = P.classify_lines(spark.createDataFrame([(line,)], "value string")).first()
    assert got["reason"] == reason


def test_long_strings(spark):
    # Made-up lines: a very long string in an array, and a text with very many spaces inside.
    line = '{"a":["x","' + "y" * 1_000_000 + '"],"b":null}'
    start = time.time()
    got = P.raw_to_json(spark.createDataFrame([(line,)], "value string")).first()["json"]
    assert got == line.replace(',"b":null', "")
    text = "a" + " " * 100_000 + "b"
    assert spark.createDataFrame([(text,)], "text string").select(F.size(tokens(F.col("text")))).first()[0] == 100_001
    assert time.time() - start < 30


def test_queue_without_messages(spark, scratch_dir):
    empty = spark.createDataFrame([], "msg_id long, value binary")
    topics.publish(topics.envelope(empty, "extract", "live"), scratch_dir, "live")
    assert topics.read_topic(spark, scratch_dir, ["live"]).count() == 0


def test_null_members_go_and_strings_stay(spark):
    """Made-up objects whose strings look like members, with quotes, backslashes and control characters."""
    rng = random.Random(11)
    pieces = ['"', "\\", ",", ":null", "{", "}", ":", "a", "\x01", "\x02", "\n", '":null,"', "é"]
    word = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(6)))

    def value(depth: int):
        kind = rng.randrange(6 if depth else 4)
        if kind == 4:
            return {word(): value(depth - 1) for _ in range(3)}
        return [value(depth - 1) for _ in range(3)] if kind == 5 else (None, None, rng.randrange(9), word())[kind]

    def without_nulls(x):
        if isinstance(x, dict):
            return {k: without_nulls(v) for k, v in x.items() if v is not None}
        return [without_nulls(v) for v in x] if isinstance(x, list) else x

    objects = [{word(): value(3) for _ in range(4)} for _ in range(3000)] + [{"text": '\\"' * 50_000, "x": None}]
    lines = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(objects)], "seq long, value string")
    got = {x["seq"]: json.loads(x["json"]) for x in raw_to_json(lines).collect()}
    assert got == {i: without_nulls(x) for i, x in enumerate(objects)}
