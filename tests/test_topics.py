"""Direct-exchange routing, queue depths and exact-key consumption."""

from __future__ import annotations

from tagtide.sources import topics

# Made-up bindings and messages, including stray and null keys.
BINDINGS = [("extract", "x", "direct", "extract", True), ("transform", "x", "direct", "transform", True),
            ("load", "x", "direct", "load", True), ("audit", "x", "direct", "load", True)]
MESSAGES = [(1, "extract"), (2, "extract "), (3, "EXTRACT"), (4, None), (5, "load"), (6, "load"), (7, "")]


def _frames(spark):
    bindings = spark.createDataFrame(
        BINDINGS, "queue string, exchange string, exchange_type string, routing_key string, durable boolean")
    messages = spark.createDataFrame(MESSAGES, "msg_id long, routing_key string")
    return messages, bindings


def test_route_matches_exact_keys_only(spark):
    messages, bindings = _frames(spark)
    rows = sorted(tuple(r) for r in topics.route(messages, bindings).select("msg_id", "queue").collect())
    assert rows == [(1, "extract"), (5, "audit"), (5, "load"), (6, "audit"), (6, "load")]


def test_queue_depths_count_unrouted(spark):
    messages, bindings = _frames(spark)
    depths = {r.queue: r.messages for r in topics.queue_depths(messages, bindings).collect()}
    assert depths == {"extract": 1, "transform": 0, "load": 2, "audit": 2, None: 4}


def test_consume_is_case_and_space_sensitive(spark):
    messages, _ = _frames(spark)
    assert [r.msg_id for r in topics.consume(messages, "extract").collect()] == [1]
