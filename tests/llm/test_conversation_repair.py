"""Conversation repair against trying every edit, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

from tagtide.llm import conversation_repair as repair_module
from tagtide.llm.conversation_repair import Conversation, reports

SCHEMA = "conv_id long, turn long, role string, text string, edit int"


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """(cost, edits, roles) of the best repair, from all edits of (role, fault) rows that cost no more than deleting all."""
    best = [(2 * len(rows), "D" * len(rows), "")]

    def go(i: int, cost: int, audit: str, roles: str) -> None:
        if cost > best[0][0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit, roles))
        for role in "ua":
            go(i, cost + 5, audit + "I", roles + role)
        if i < len(rows):
            role, fault = rows[i]
            more = 5 * (fault == "truncated")
            go(i + 1, cost + 2, audit + "D", roles)
            if fault in (None, "truncated"):
                go(i + 1, cost + more, audit + "K", roles + (role[:1] or "?"))
                for other in "ua":
                    go(i + 1, cost + 1 + more, audit + "R", roles + other)

    go(0, 0, "", "")
    return best[0]


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    texts = {None: "Fine.", "truncated": "cut off", "blank": " \t"}
    for k in range(1500):
        rows = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice([None, None, None, "truncated", "blank"]))
                for _ in range(rng.randrange(7))]
        conversation = Conversation(k)
        found = [x for i, (role, fault) in enumerate(rows) for x in conversation.read(i, role, texts[fault], False)]
        found += conversation.end()
        roles = "".join(x[4][:1] for x in found if x[2] != "D")
        assert (sum(x[7] for x in found), "".join(x[2] for x in found), roles) == cheapest(rows), rows


def test_edits_are_given_out_early():
    conversation = Conversation(1)
    for i in range(10_000):
        for _ in conversation.read(i, "user" if i % 2 else "assistant", f"{i}.", False):
            pass
        assert len(conversation.waiting) < 3 * repair_module._SETTLE


def test_reports_on_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 4, "user", "Hello."), (1, 5, "assistant", "Yes!"),
            (2, None, None, None), (2, 3, "assistant", "é" * 5000), (3, 1, "user", "One."), (3, 1, "assistant", "Two."),
            (None, 1, "user", "no conversation"), (5, 7, "user", "a.\n"), (5, 7, "user", "a.\n")]
    turns = spark.createDataFrame([(*x, 1) for x in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(x,) for x in (1, 2, 3, 4, 5, 5, None)], "conv_id long")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {x["conv_id"]: tuple(x)[1:] for x in reports(turns, ids).collect()}
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.\nuser:Hello.\nassistant:Yes!")),
        2: (0, 1, 0, 1, 1, 4, "DD", digest("")),
        # equal turn numbers are ordered by role
        3: (0, 0, 0, 0, 0, 2, "RR", digest("user:Two.\nassistant:One.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        5: (0, 0, 1, 0, 1, 4, "DD", digest("")),
    }


def test_empty_tables(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_module.repair(turns).count() == 0 and reports(turns, turns).count() == 0
