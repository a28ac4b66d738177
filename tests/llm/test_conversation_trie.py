"""The prefix trie against a plain one, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tagtide.llm.conversation_trie import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, code string, owner string"


def plain(turns: list[tuple], ids: set[int]) -> set[tuple]:
    conversations = {x: () for x in ids}
    for key, turn, role, text in sorted(turns, key=lambda x: (x[0] or 0, x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        if key is not None:
            conversations[key] += ((role or "", text or ""),)
    members, children = defaultdict(list), defaultdict(set)
    for key, found in conversations.items():
        for d in range(len(found) + 1):
            members[found[:d]].append(key)
            if d:
                children[found[:d - 1]].add(found[:d])

    def below(node: tuple) -> tuple[int, int]:
        sums = [below(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(x for x, _ in sums) if sums else 1, own + sum(x for _, x in sums)

    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]), *below(node),
             hashlib.sha256(",".join(str(x) for x in sorted(found) if conversations[x] == node).encode()).hexdigest())
            for node, found in list(members.items())}


def check(spark, turns: list[tuple], ids: set[int]) -> None:
    frame = spark.createDataFrame([(*x, 1, "x", "y") for x in turns], SCHEMA).repartition(3)
    got = prefixes(frame, spark.createDataFrame([(x,) for x in ids], "conv_id long")).collect()
    want = plain(turns, ids)
    assert len(got) == len(want) and {tuple(x) for x in got} == want


def test_against_a_plain_trie(spark):
    rng = random.Random(9)
    turns = []
    for key in range(60):
        common = rng.randrange(13)
        turns += [(key, t, "user" if t % 2 else "assistant", f"é{t}" if t < common else f"{rng.randrange(2)}") for t in range(rng.randrange(14))]
    turns += [(k, t, "user", f"{t}") for k in range(100, 112) for t in range(40)]  # copies
    turns += [(200 + k, t, "user", f"{t}" if t < 3 * k else "end") for k in range(12) for t in range(3 * k + 1)]  # each longer than the last
    check(spark, turns, set(range(62)) | {x[0] for x in turns})


@pytest.mark.parametrize("turns, ids", [
    ([], set()), ([], {4, 2}), ([(1, None, None, None), (1, 0, "a", "x" * 50_000), (1, 0, "a", "b"), (None, 1, "a", "b")], {1}),
])
def test_odd_rows(spark, turns, ids):
    check(spark, turns, ids)
