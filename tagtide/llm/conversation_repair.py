"""Repair the structure of conversations with generalised LR parsing.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  An LR automaton of this grammar reads the roles
while edits compete: keep a turn, delete it, give it the role of the other side,
or insert an empty turn.  All parses that are still possible share their stacks
in one graph; those with the same stack are merged, and only the one with the
least (cost, edits) stays.  What all remaining parses agree on is given out at
once, so a task holds few turns of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.workers import releasing

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs to leave a cut-off turn in the conversation.
TRUNCATED_COST = 5
#: No parse wins that costs more than another by this much: the other can insert a turn to come to the same place in a
#: pair, and delete a system turn that only the first could keep.
HOPELESS = COST[INSERT] + COST[DELETE]
#: Roles by their initials, the terminals of the grammar.
ROLES = {"u": "user", "a": "assistant"}
#: Pairs of initials that may stand side by side.
FITTING = {"su", "ua", "au"}

# LR automaton of: conversation = [s] pairs | nothing; pairs = u a | pairs u a.
# State 0 is the start, 1 follows s, 4 and 5 hold pairs without and with s before them.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
#: Symbols of the rule that is complete in a state, and where its pairs lead from the state below.
REDUCE, GOTO = {3: 2, 7: 3}, {0: 4, 1: 5}
ACCEPTING = {0, 4, 5}

NOT_SPACE = r"[^ \t-\r]"
EDITS = ("conv_id long, step long, edit string, turn long, role string, text string, fault string, cost long, "
         "misfit boolean, new_turn boolean")
_BATCH_CHARS, _SETTLE = 1_000_000, 64

Stack = tuple[int, "Stack | None"]


@cache
def shifted(stack: Stack, symbol: str) -> Stack | None:
    """The stack after reading ``symbol`` and applying complete rules; None if the grammar doesn't allow it.

    Stacks are linked nodes that share their lower parts.  The rules recurse on
    the left, so there are only a few different ones.
    """
    state = SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


class Parses:
    """All cheapest ways to repair the turns read so far, one for each stack."""

    def __init__(self) -> None:
        self.tops: dict[Stack, tuple[int, str]] = {(0, None): (0, "")}
        self._insert()

    def _insert(self) -> None:
        """Add the parses that insert turns here."""
        waiting = deque(self.tops)
        while waiting:
            stack = waiting.popleft()
            cost, audit = self.tops[stack]
            for symbol in ROLES:
                after, found = shifted(stack, symbol), (cost + COST[INSERT], audit + INSERT)
                if after is not None and (after not in self.tops or found < self.tops[after]):
                    self.tops[after] = found
                    waiting.append(after)

    def read(self, initial: str, fault: str | None) -> None:
        """Read one turn: its role's initial, and what is wrong with it."""
        more = TRUNCATED_COST if fault == "truncated" else 0
        found: dict[Stack, tuple[int, str]] = {}

        def offer(stack: Stack | None, cost: int, audit: str) -> None:
            if stack is not None and (stack not in found or (cost, audit) < found[stack]):
                found[stack] = cost, audit

        for stack, (cost, audit) in self.tops.items():
            offer(stack, cost + COST[DELETE], audit + DELETE)
            if fault in (None, "truncated"):
                offer(shifted(stack, initial), cost + COST[KEEP] + more, audit + KEEP)
                for symbol in ROLES:
                    offer(shifted(stack, symbol), cost + COST[REROLE] + more, audit + REROLE)
        limit = min(found.values())[0] + HOPELESS
        self.tops = {stack: x for stack, x in found.items() if x[0] <= limit}
        self._insert()

    def settled(self) -> str:
        """Take out the edits that all parses begin with."""
        common = os.path.commonprefix([audit for _, audit in self.tops.values()])
        self.tops = {stack: (cost, audit[len(common):]) for stack, (cost, audit) in self.tops.items()}
        return common

    def best(self) -> str:
        """The remaining edits of the cheapest whole conversation, the least in ASCII order among equals."""
        return min(found for stack, found in self.tops.items() if stack[0] in ACCEPTING)[1]


class Conversation:
    """The edits of one conversation, given out as soon as they are certain."""

    def __init__(self, key: int) -> None:
        self.key, self.parses, self.waiting = key, Parses(), deque()
        self.step, self.read_since, self.last_initial, self.last_turn, self.kept = 0, 0, None, None, ""

    def read(self, turn: int | None, role: str, text: str, again: bool) -> Iterator[tuple]:
        """Read a turn; ``again`` says that the same role and text came before."""
        ends = re.search(rf"({NOT_SPACE})[ \t-\r]*\Z", text)
        fault = "blank" if ends is None else "duplicate" if again else None if ends[1] in ".!?" else "truncated"
        initial = role[:1]
        misfit = self.last_initial is not None and self.last_initial + initial not in FITTING
        self.waiting.append((turn, role, text, fault, misfit, turn is not None and turn != self.last_turn))
        self.last_initial, self.last_turn = initial, turn
        self.parses.read(initial, fault)
        self.read_since += 1
        if self.read_since >= _SETTLE:
            self.read_since = 0
            yield from self._rows(self.parses.settled())

    def end(self) -> Iterator[tuple]:
        yield from self._rows(self.parses.best())

    def _rows(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault, misfit, new_turn = (None, "", "", None, False, False) if edit == INSERT else self.waiting.popleft()
            if edit in (INSERT, REROLE):
                role = ROLES["a" if self.kept == "u" else "u"]
            if edit != DELETE:
                self.kept = role[:1]
            cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            yield self.key, self.step, edit, turn, role, text, fault, cost, misfit, new_turn
            self.step += 1


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    A conversation's turns are taken by ``turn``, null first, equal ones by role
    and text; a null role or text counts as empty, and rows without a
    ``conv_id`` are left out.  Blank turns and repeats of an earlier role and
    text must go; a turn that doesn't end in ``.``, ``!`` or ``?`` is cut off and
    costs more to keep.  Of equally cheap repairs the one whose edits come first
    in ASCII order is taken.

    Returns one row per edit, in order: ``edit`` (K keep, R other role, D delete,
    I insert), the ``role`` it leaves, the turn's ``text``, its ``fault``, whether
    its role was a ``misfit`` after the turn before it, and whether it began a
    ``new_turn`` number.  Rows of one conversation follow each other in one
    partition.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))).where("conv_id is not null")
    # Both sorts run on one exchange.  It is by a hash of its own: Spark leaves out a repartition by conv_id where a union
    # below claims to have it, and may then merge the union's partitions unevenly, which would part a conversation.
    same = Window.partitionBy("by", "conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (rows.withColumn("by", F.xxhash64("conv_id")).repartition("by").withColumn("again", F.row_number().over(same) > 1)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again").drop("by"))
    return ordered.mapInArrow(releasing(_edits), EDITS)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + sum(len(x) for x in row if isinstance(x, str))
        if chars > _BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


_EDIT_ROWS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("fault", pa.string()), ("cost", pa.int64()), ("misfit", pa.bool_()), ("new_turn", pa.bool_())])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current = None
        for batch in batches:
            for key, *turn in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if current is None or current.key != key:
                    if current is not None:
                        yield from current.end()
                    current = Conversation(key)
                yield from current.read(*turn)
        if current is not None:
            yield from current.end()

    yield from _batches(rows(), _EDIT_ROWS)


FAULTS = ("blank", "duplicate", "truncated")
_REPORT = pa.schema([("conv_id", pa.int64()), *((x, pa.int64()) for x in ("gaps", *FAULTS, "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current, digest, audit = None, None, []
        counts: dict[str, int] = {}

        def report() -> tuple:
            gaps = counts["last"] - counts["first"] + 1 - counts["turns"] if counts["turns"] else 0
            return (current, gaps, *(counts[x] for x in FAULTS), counts["illegal"], counts["cost"], "".join(audit), digest.hexdigest())

        for batch in batches:
            for key, _, edit, turn, role, text, fault, cost, misfit, new_turn in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if key != current:
                    if current is not None:
                        yield report()
                    current, digest, audit, before = key, hashlib.sha256(), [], ""
                    counts = dict.fromkeys(("turns", "illegal", "cost", *FAULTS), 0)
                audit.append(edit)
                counts["cost"] += cost
                counts["illegal"] += misfit
                if fault:
                    counts[fault] += 1
                if new_turn:
                    counts.setdefault("first", turn)
                    counts["last"] = turn
                    counts["turns"] += 1
                if edit != DELETE:
                    digest.update(f"{before}{role}:{text}".encode())
                    before = "\n"
        if current is not None:
            yield report()

    yield from _batches(rows(), _REPORT)


def reports(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conv_ids``, and how ``repair`` mends its ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` the neighbours whose roles don't fit; ``audit`` holds the edits'
    letters; ``repaired_sha256`` is the digest of the repaired ``role:text``
    lines.  A conversation without turns has zeros, no edits and the digest of an
    empty text.
    """
    # The edits of a conversation follow each other, so they are summed up as they come.
    found = repair(turns).mapInArrow(_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                               "illegal long, cost long, audit string, repaired_sha256 string")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
            .select("conv_id", *(F.coalesce(x, F.lit(empty.get(x, 0))).alias(x) for x in found.columns[1:])))
