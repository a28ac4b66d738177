"""Documents whose sets of word n-grams overlap, found with a prefix-tree join.

Two documents link when the Jaccard similarity of their sets reaches the
threshold; the join is exact.  Its steps:

1. One pass over the texts turns each into a set of 64-bit n-gram codes.  Equal
   sets form one class.  A fixed share of the code space is looked up in the
   whole corpus: a set with more n-grams of its own than the threshold leaves
   room for can link with nothing and is done.
2. The n-grams of the other sets get one global order, rare ones first.  Linked
   sets must share one of their first few n-grams.
3. Sets of near size that share such an n-gram meet in the block of the one with
   the smallest code, their head.  First all are compared with the head; then
   those outside the block's largest component are compared with all others.  So
   many near copies cost one comparison each, and no pairs are ever listed.
4. A block's sets lie in prefix trees, common n-grams at the top.  A tree is
   walked depth first with the overlaps so far, which sets with the same
   beginning share, and a branch is left when what remains of a set can't reach
   the overlap that it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import textcodes
from tagtide.llm.tables import components, position_filter, stored
from tagtide.llm.workers import releasing, releasing_group

#: N-grams that a map task holds before it sends them on.  Sorting them takes about a hundred bytes for each.
FLUSH = 500_000
#: Sets in one prefix tree, about.
TREE = 256
#: Positions of the filter that finds the texts to read again.
POSITIONS = 1 << 23


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` is the number of distinct runs of ``n`` words (all words as
    one run, where there are fewer); words are split at white space and A-Z
    lower-cased.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, the row's own included.  A null, empty or blank text has no n-grams
    and links with nothing.  Rows with equal ids are judged each by its text; a
    null id stays null and never names a component.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    share = min(1.0, (100 - percent) / 100 * 1.3)
    facts = stored(_facts(texts, n, share), "sets")
    rows = facts.where("size is not null")
    need = _ceil(percent, "size", 100)
    classes = (facts.groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"),
                    F.max("sampled").alias("sampled"), F.sum("shared").alias("shared"))
               .where((F.col("size") > 0) & (F.col("sampled") - F.coalesce("shared", F.lit(0)) <= F.col("size") - need)))
    sets = _ordered(texts, classes.where("doc_id is not null"), n, percent)
    links = _links(sets, percent)
    labelled = rows.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "set_id")))
    names = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _ceil(times: int, column: str, by: int):
    """``ceil(times * column / by)`` in whole numbers."""
    return F.expr(f"({times} * {column} + {by - 1}) div {by}")


# -- 1: sets, classes and the n-grams that only one class has

_FACTS = "set_id long, doc_id long, size int, sampled int, shared long"
_SENT = f"bucket int, {_FACTS}, grams binary, owners binary"


def _facts(texts: DataFrame, n: int, share: float) -> DataFrame:
    """A row per document with its set, and rows with how many looked-up n-grams a set shares."""
    # Two for each part of the input: a bucket is sorted in memory.
    buckets = 2 * max(texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism)
    return (texts.mapInArrow(releasing(_describe(n, share, buckets)), _SENT)
            .groupBy("bucket").applyInArrow(releasing_group(_shared), _FACTS))


def sets_of(batch: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram codes of each text, in ascending order."""
    codes, first, _, _ = textcodes.words(*textcodes.utf8(batch.column("text")))
    grams, at = textcodes.ngrams(codes, first, n)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield np.unique(grams[start:end])


def set_id(grams: np.ndarray) -> int:
    """A code of the whole set, never zero for one that has members."""
    total = textcodes.mixed(textcodes.mixed(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))
    return int(total.view(np.int64)[0]) or 1


def _describe(n: int, share: float, buckets: int) -> Callable:
    below = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        owners: dict[int, int] = {}
        count = 0
        for whole in batches:
            for batch in textcodes.slices(whole):
                ids, sizes, sampled = [], [], []
                for grams in sets_of(batch, n):
                    mine = grams[:np.searchsorted(grams, below)]
                    ids.append(set_id(grams) if len(grams) else 0)
                    sizes.append(len(grams))
                    sampled.append(len(mine))
                    if len(mine) and ids[-1] not in owners:
                        owners[ids[-1]] = len(mine)
                        held.append(mine)
                        count += len(mine)
                # By id as well: copies of one text would else all meet in one bucket.
                keys = np.array(ids, np.int64) ^ pc.fill_null(batch.column("doc_id"), 0).to_numpy()
                yield _sent(bucket=(textcodes.mixed(keys) % np.uint64(buckets)).astype(np.int32), set_id=ids, doc_id=batch.column("doc_id"),
                            size=sizes, sampled=sampled)
                if count >= FLUSH:
                    yield from _send(held, owners, buckets)
                    held, owners, count = [], {}, 0
        if held:
            yield from _send(held, owners, buckets)

    return run


def _send(held: list[np.ndarray], owners: dict[int, int], buckets: int) -> Iterator[pa.RecordBatch]:
    """N-grams with their sets, by bucket.

    Of one that several sets here have, a single copy without owner is sent and
    its sets are told at once, so a very common n-gram is one row per task.
    """
    ids = np.fromiter(owners, np.int64, len(owners))
    own = np.repeat(ids, [len(x) for x in held])
    grams = np.concatenate(held)
    order = np.argsort(grams)
    grams, own = grams[order], own[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    alone = new & np.concatenate([new[1:], [True]])
    told, times = np.unique(own[~alone], return_counts=True)
    if len(told):
        yield _sent(bucket=told % buckets, set_id=told, shared=times)
    grams, own = grams[new], np.where(alone, own, 0)[new]
    to = (textcodes.mixed(grams) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    grams, own = grams[order], own[order]
    used, at = np.unique(to[order], return_index=True)
    ends = [*at[1:].tolist(), len(grams)]
    yield _sent(bucket=used, grams=[grams[a:b].tobytes() for a, b in zip(at, ends, strict=True)],
                owners=[own[a:b].tobytes() for a, b in zip(at, ends, strict=True)])


_ARROW = pa.schema([("bucket", pa.int32()), ("set_id", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int32()),
                    ("sampled", pa.int32()), ("shared", pa.int64()), ("grams", pa.binary()), ("owners", pa.binary())])
_FACTS_SCHEMA = pa.schema([f for f in _ARROW if f.name not in ("bucket", "grams", "owners")])


def _sent(**columns) -> pa.RecordBatch:
    rows = len(columns["bucket"])
    return pa.RecordBatch.from_arrays(
        [x.cast(f.type) if isinstance(x := columns.get(f.name), pa.Array)
         else pa.array(x, f.type) if x is not None else pa.nulls(rows, f.type) for f in _ARROW], schema=_ARROW)


def _shared(rows: pa.Table) -> pa.Table:
    """Pass the documents on, and count for each set its n-grams here that other sets have too."""
    sent = pc.is_valid(rows["grams"])
    out = rows.filter(pc.invert(sent)).select(_FACTS_SCHEMA.names)
    rows = rows.filter(sent)
    if not rows.num_rows:
        return out
    grams = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint64)
    own = np.frombuffer(b"".join(rows["owners"].to_pylist()), np.int64)
    order = np.argsort(grams)
    grams, own = grams[order], own[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    several = (np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)) | (
        np.logical_or.reduceat(own == 0, starts))
    common = np.repeat(several, np.diff([*starts, len(grams)])) & (own != 0)
    told, times = np.unique(own[common], return_counts=True)
    found = {"set_id": told, "shared": times}
    return pa.concat_tables([out, pa.table(
        [pa.array(found[f.name], f.type) if f.name in found else pa.nulls(len(told), f.type) for f in _FACTS_SCHEMA],
        schema=_FACTS_SCHEMA)])


# -- 2: one order of all n-grams

def _ordered(texts: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """``set_id``, ``size`` and ``grams``: a set's n-grams that other sets have too, rare ones first."""

    bits = position_filter(classes, "doc_id", POSITIONS)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits).astype(bool)
        for whole in batches:
            ids = pc.fill_null(whole.column("doc_id"), 0).to_numpy()
            for batch in textcodes.slices(whole.filter(pa.array(wanted[ids % POSITIONS]))):
                found = list(sets_of(batch, n))
                at = np.cumsum([0, *map(len, found)])
                ids = np.array([set_id(x) if len(x) else 0 for x in found], np.int64)
                values = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.diff(at).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))],
                    names=["set_id", "size", "grams"])

    sets = stored(
        texts.mapInArrow(releasing(full), "set_id long, size int, grams array<long>")
        .join(classes.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "grams")
    each = sets.select("set_id", "size", F.explode("grams").alias("gram"))
    common = each.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return stored(
        each.join(common, "gram").groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).getField("gram").alias("grams"))
        .where(F.size("grams") >= _ceil(percent, "size", 100)), "ordered")


# -- 3: which sets to compare

def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that give the same components as all links would."""
    own = F.col("size") - F.size("grams")
    probe = F.col("size") - _ceil(percent, "size", 100) + 1 - own
    # Sizes of linked sets differ by one step at most: of two ladders with rungs of two steps, they share a rung of one.
    step = F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent))
    laid = stored(
        sets.where(probe > 0)
        .select("set_id", step.alias("step"), F.explode(F.slice("grams", F.lit(1), probe.cast("int"))).alias("gram"))
        .select("set_id", "gram", F.explode(F.array(
            F.floor(F.col("step") / 2) * 2, F.floor((F.col("step") + 1) / 2) * 2 + 1)).alias("rung")), "entries")
    heads = laid.groupBy("gram", "rung").agg(F.min("set_id").alias("block"), F.max("set_id").alias("last")).where("block <> last")
    blocks = stored(laid.join(heads, ["gram", "rung"]).select("block", "set_id").distinct(), "blocks")
    trees = blocks.groupBy("block").agg((F.count(F.lit(1)) / TREE + 1).cast("int").alias("trees"))
    blocks = blocks.join(trees, "block")
    first = blocks.where("block = set_id").select("block", "set_id", "trees")
    links = stored(_compared(sets, blocks.withColumn("root", F.col("set_id")), first, percent), "links")
    placed = stored(
        blocks.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("block", "set_id", "trees", F.coalesce("root", "set_id").alias("root")), "placed")
    sizes = placed.groupBy("block", "root").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("block").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    split = placed.join(main.where("roots > 1"), "block")
    outside = split.where("root <> main").select("block", "set_id", "trees")
    return links.union(_compared(sets, split.select("block", "set_id", "trees", "root"), outside, percent))


# -- 4: the prefix trees

def _compared(sets: DataFrame, leaves: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Compare the ``heads`` of each block with its ``leaves``: one link for each head, tree and root that it reaches."""
    down = sets.select("set_id", "size", F.reverse("grams").alias("grams"))
    leaves = leaves.select("block", F.expr("int(pmod(set_id, trees))").alias("tree"), "set_id", "root")
    heads = heads.select("block", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), "set_id",
                         F.lit(None).cast("long").alias("root"))
    return (heads.union(leaves).join(down, "set_id").repartition("block", "tree")
            .sortWithinPartitions("block", "tree", F.col("root").isNotNull(), "grams")
            .select("block", "tree", "set_id", "root", "size", "grams").mapInArrow(releasing(_walk(percent)), "a long, b long"))


class _Heads:
    """The sets with which a tree is compared."""

    def __init__(self, ids: list[int], sizes: list[int], grams: list[np.ndarray]) -> None:
        self.ids, self.sizes = ids, np.array(sizes)
        owner = np.repeat(np.arange(len(ids)), [len(x) for x in grams])
        joined = np.concatenate(grams)
        order = np.argsort(joined, kind="stable")
        self.grams, self.owner = joined[order], owner[order]
        self.path, self.overlaps = np.empty(0, np.int64), np.zeros((1, len(ids)), np.int32)

    def hits(self, part: np.ndarray) -> np.ndarray:
        """Overlaps with each head after each n-gram of ``part``."""
        out = np.zeros((len(part), len(self.ids)), np.int32)
        low, high = np.searchsorted(self.grams, part), np.searchsorted(self.grams, part, side="right")
        times = high - low
        row = np.repeat(np.arange(len(part)), times)
        out[row, self.owner[np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)]] = 1
        return np.cumsum(out, axis=0, out=out)

    def walk(self, grams: np.ndarray, size: int, percent: int) -> list[int]:
        """The heads that link with the next leaf of the tree.  It begins where it leaves the branch before it."""
        need = -(-percent * (self.sizes + size) // (100 + percent))
        least = min(len(self.path), len(grams))
        differ = np.flatnonzero(self.path[:least] != grams[:least])
        depth = int(differ[0]) if len(differ) else least
        known = [self.overlaps[:depth + 1]]
        overlap = known[0][-1]
        while depth < len(grams) and (overlap + len(grams) - depth >= need).any():
            part = grams[depth:depth + 128]
            known.append(self.hits(part) + overlap)
            overlap, depth = known[-1][-1], depth + len(part)
        self.path = grams[:depth].copy()
        self.overlaps = np.concatenate(known) if len(known) > 1 else known[0]
        return np.flatnonzero(overlap >= need).tolist() if depth == len(grams) else []


def _walk(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_tree, reading, waiting, groups = None, False, [], []
        done: set[tuple[int, int]] = set()
        for batch in batches:
            column = batch.column("grams")
            values, at = column.values.to_numpy(), column.offsets.to_numpy()
            found: list[tuple[int, int]] = []
            columns = (batch.column(x).to_pylist() for x in ("block", "tree", "set_id", "root", "size"))
            for k, (block, tree, own, root, size) in enumerate(zip(*columns, strict=True)):
                grams = values[at[k]:at[k + 1]]
                if (block, tree) != at_tree:
                    at_tree, reading, waiting, groups, done = (block, tree), True, [], [], set()
                if root is None:
                    waiting.append((own, size, grams.copy()))
                    continue
                if reading:  # the heads come first; a few at a time keep the tables of overlaps small
                    groups = [_Heads(*map(list, zip(*waiting[i:i + 32], strict=True))) for i in range(0, len(waiting), 32)]
                    reading, waiting = False, []
                for group in groups:
                    for i in group.walk(grams, size, percent):
                        if group.ids[i] != own and (group.ids[i], root) not in done:
                            done.add((group.ids[i], root))
                            found.append((group.ids[i], own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run
