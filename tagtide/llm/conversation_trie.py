"""A prefix trie of conversations, built as a z-fast trie.

Only compacted nodes are kept: each stands for an edge, the turns from one
branching place to the next.  An edge is hashed at its handle, the code of the
prefix whose length is the two-fattest number on the edge, that is the one with
the most trailing zero bits.  A conversation finds its exit edge with a binary
search over handles, so it takes few lookups however long it is.

Conversations are inserted in batches.  Of those that leave the trie at the same
place with the same next turn, one, drawn by its hash, is inserted and the others
search again, so that a group as large as a third of the table takes few batches.
At last the edges are expanded to one node for each number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.tables import stored
from tagtide.llm.workers import releasing

NO_IDS = hashlib.sha256().hexdigest()
_CODE_BYTES, _BATCH_ROWS, _BATCH_TURNS = 16, 2000, 100_000


def coded(turns: DataFrame) -> DataFrame:
    """(conv_id, n, codes, sizes): a code for each prefix of a conversation, and the bytes of each text.

    The codes are 128-bit digests, so equal ones stand for equal turns.  A task
    holds the codes of one conversation, not its texts.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))).where("conv_id is not null")
    # By a hash of its own: Spark leaves out a repartition by conv_id where a union below claims to have it, and may then
    # merge the union's partitions unevenly, which would part a conversation.
    ordered = (rows.withColumn("by", F.xxhash64("conv_id")).repartition("by")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").drop("turn", "by"))
    return ordered.mapInArrow(releasing(_codes), "conv_id long, n long, codes array<binary>, sizes array<long>")


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n", "codes", "sizes"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    done, held, current, codes, sizes = [], 0, None, [], []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for key, role, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if key != current:
                if codes:
                    done.append((current, len(codes), codes, sizes))
                    held += len(codes)
                current, codes, sizes = key, [], []
                if len(done) >= _BATCH_ROWS or held >= _BATCH_TURNS:
                    yield out()
                    done, held = [], 0
            data = text.encode()
            before = codes[-1] if codes else b""
            codes.append(hashlib.blake2b(b"%s%d:%s%s" % (before, len(role), role.encode(), data), digest_size=_CODE_BYTES).digest())
            sizes.append(len(data))
    if codes:
        done.append((current, len(codes), codes, sizes))
    if done:
        yield out()


def fattest(low: str, high: str) -> Column:
    """The number between two columns, in ``(low, high]`` with the most trailing zero bits."""
    return F.expr(f"{high} & -shiftleft(1L, length(bin({low} ^ {high})) - 1)")


def _edges(paths: DataFrame, cuts: DataFrame) -> DataFrame:
    """The compacted nodes of the inserted ``paths``, which are cut where others branch off or end."""
    cut = cuts.groupBy("owner").agg(F.collect_set("depth").alias("cuts"))  # no more than the path has turns
    ends = F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<long>")), F.array("n")))
    return (paths.join(cut, "owner", "left").withColumn("ends", ends)
            .select("owner", "codes", F.explode(F.arrays_zip(F.concat(F.array("lo"), F.expr("slice(ends, 1, size(ends) - 1)")).alias("low"),
                                                             F.col("ends").alias("high"))).alias("edge"))
            .select("owner", "edge.low", "edge.high", "codes").select(
                F.col("owner").alias("e_owner"), F.col("low").alias("e_low"), F.col("high").alias("e_high"),
                F.element_at("codes", fattest("low", "high").cast("int")).alias("handle"),
                F.element_at("codes", (F.col("low") + 1).cast("int")).alias("first"),
                F.element_at("codes", F.col("high").cast("int")).alias("extent"),
                F.expr("slice(codes, int(low + 1), int(high - low))").alias("part")))


def _located(waiting: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Where each conversation leaves the trie: after ``at`` turns, on the path of ``owner`` (null at the root)."""
    kept = waiting.columns
    edge = ["e_owner", "e_low", "e_high", "part"]
    found = waiting.select("*", F.lit(0).cast("long").alias("low"), F.col("n").alias("high"), F.lit(None).cast("long").alias("owner"),
                           F.lit(None).cast("struct<e_owner:long,e_low:long,e_high:long,part:array<binary>>").alias("exit"))
    handles = edges.drop("first")
    for _ in range(longest.bit_length()):
        probe = F.when(F.col("exit").isNull() & (F.col("low") < F.col("high")), fattest("low", "high"))
        probed = found.withColumn("probe", probe).withColumn("key", F.expr("get(codes, int(probe - 1))"))
        hit = F.col("handle").isNotNull()
        # The whole edge is a prefix of the conversation: go on behind it.  Otherwise this is the exit edge.
        passed = hit & F.coalesce(F.expr("get(codes, int(e_high - 1)) = extent"), F.lit(False))
        found = probed.join(handles, probed["key"] == handles["handle"], "left").select(
            *kept, F.when(passed, F.col("e_high")).otherwise(F.col("low")).alias("low"),
            F.when(F.col("probe").isNotNull() & ~hit, F.col("probe") - 1).otherwise(F.col("high")).alias("high"),
            F.when(passed, F.col("e_owner")).otherwise(F.col("owner")).alias("owner"),
            F.when(hit & ~passed, F.struct(*edge)).otherwise(F.col("exit")).alias("exit"))
    # The rest stops at a node, or on an edge below it before the edge's handle.
    firsts = edges.select("first", F.struct(*edge).alias("below"))
    found = found.withColumn("key", F.when(F.col("exit").isNull(), F.expr("get(codes, int(low))")))
    found = found.join(firsts, found["key"] == firsts["first"], "left").withColumn("exit", F.coalesce("exit", "below"))
    differs = F.expr("array_position(zip_with(slice(codes, int(exit.e_low + 1), size(exit.part)), exit.part, (a, b) -> a = b), false)")
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.col("n") - F.col("exit.e_low"), F.size("exit.part")))
    return found.select(*kept, F.coalesce("exit.e_owner", "owner").alias("owner"),
                        F.coalesce(F.col("exit.e_low") + shared, F.col("low")).cast("long").alias("at"))


def _insert_all(classes: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Insert distinct conversations in batches.

    Returns the paths that each batch added, and the conversations that end on
    another one's path.
    """
    longest = classes.agg(F.max("n")).first()[0]
    waiting, batches, ended = classes, [], []
    while longest:
        if batches:
            paths = reduce(DataFrame.unionByName, batches)
            cuts = paths.where("up is not null").select(F.col("up").alias("owner"), F.col("lo").alias("depth"))
            for frame in ended:
                cuts = cuts.unionByName(frame.select("owner", F.col("n").alias("depth")))
            found = _located(waiting, stored(_edges(paths, cuts.distinct()), "edges"), longest)
        else:
            found = waiting.select("*", F.lit(None).cast("long").alias("owner"), F.lit(0).cast("long").alias("at"))
        found = stored(found, "exits")
        leaving = found.where("at < n")
        drawn = (leaving.groupBy(F.expr("get(codes, int(at))").alias("next"))
                 .agg(F.min(F.struct(F.xxhash64("conv_id").alias("h"), "conv_id"))["conv_id"].alias("conv_id")).select("conv_id"))
        drawn = stored(drawn, "drawn")
        ended.append(found.where("at = n"))
        if drawn.isEmpty():
            break
        batches.append(leaving.join(drawn, "conv_id", "left_semi").select(
            F.col("conv_id").alias("owner"), F.col("at").alias("lo"), "n", F.col("owner").alias("up"), "copies", "codes", "sizes"))
        waiting = leaving.join(drawn, "conv_id", "left_anti").select(*classes.columns)
    return batches, reduce(DataFrame.unionByName, ended) if ended else None


def _expanded(paths: DataFrame, events: DataFrame) -> DataFrame:
    """One row per turn of each path, with the sums over everything that hangs on the path from there on."""
    events = events.groupBy("owner", "depth").agg(
        *(F.sum(x).alias(f"x_{x}") for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.min("conv_id").alias("x_conv_id"))
    turn = F.explode(F.expr("transform(sequence(lo + 1, n), d -> struct(d as depth, codes[int(d - 1)] as code, sizes[int(d - 1)] as size))"))
    rows = (paths.select("owner", "lo", "n", "up", "copies", turn.alias("t")).select("owner", "lo", "n", "up", "copies", "t.*")
            .join(events, ["owner", "depth"], "left"))
    after = Window.partitionBy("owner").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    last, more = F.col("depth") == F.col("n"), lambda x: F.coalesce(f"x_{x}", F.lit(0))
    rows = rows.select(
        "owner", "depth", "lo", "up", "code", "size", more("saved_tokens").alias("x_saved"),
        F.sum(more("n_convs") + F.when(last, F.col("copies")).otherwise(0)).over(after).alias("n_convs"),
        F.min(F.least("x_conv_id", F.when(last, F.col("owner")))).over(after).alias("conv_id"),
        (more("n_children") + F.when(last, 0).otherwise(1)).alias("n_children"),
        F.sum(more("n_leaves") + F.when(last & (more("n_children") == 0), 1).otherwise(0)).over(after).alias("n_leaves"))
    return rows.select("*", F.sum((F.col("n_convs") - 1) * F.col("size") + F.col("x_saved")).over(after).alias("saved_tokens"),
                       F.lead("conv_id").over(Window.partitionBy("owner").orderBy(F.desc("depth"))).alias("parent_conv_id")).drop("size", "x_saved")


def _ids_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), (pa.binary(), pa.string()), strict=True)],
                                          names=["code", "ends_sha256"])

    for batch in batches:
        for code, key in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if code == current:
                digest.update(b",%d" % key)
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = code, hashlib.sha256(b"%d" % key)
            if len(done) >= _BATCH_TURNS:
                yield out()
                done = []
    if digest is not None:
        done.append((current, digest.hexdigest()))
        yield out()


def prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns in ``turns`` (conv_id, turn, role, text), as a node of the trie.

    ``conv_ids`` lists all conversations; those without turns end at the root.
    Turns are taken by ``turn``, null first, equal ones by role and text; a null
    role or text counts as empty, and rows without a ``conv_id`` are left out.
    Without conversations there are no nodes.

    Returns ``conv_id`` and ``depth``, which name a node by the smallest
    conversation that begins with it and its number of turns; the parent's
    ``parent_conv_id``; ``n_convs``, ``n_children`` and ``n_leaves`` below it;
    ``saved_tokens``, the bytes of text that need not be read again if every
    shared turn in its subtree is read once; and ``ends_sha256``, the digest of
    the ids of the conversations that end there.  A digest takes its ids in one
    order, so those of one node pass through one task, which keeps none of them.
    """
    convs = stored(coded(turns), "coded")
    ids = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    ends = ids.join(convs.select("conv_id", F.element_at("codes", -1).alias("code")), "conv_id", "left").select(
        F.coalesce("code", F.lit(b"")).alias("code"), "conv_id")
    ends = stored(ends, "ends")
    classes = ends.where("code <> X''").groupBy("code").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")).drop("code")
    batches, ended = _insert_all(stored(classes.join(convs, "conv_id"), "conversations"))
    names = ["owner", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    zero = F.lit(0).cast("long")
    levels, tops = [], []
    for paths in reversed(batches):
        here = ended.select("owner", F.col("n").alias("depth"), "conv_id", F.col("copies").alias("n_convs"),
                            zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"))
        for top in tops:
            here = here.unionByName(top.where("up is not null").select(
                F.col("up").alias("owner"), F.col("lo").alias("depth"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
                "n_leaves", "saved_tokens").select(*names))
        levels.append(stored(_expanded(paths, here), "nodes"))
        tops.append(levels[-1].where("depth = lo + 1"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    shape = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "code"]
    if not levels:
        nodes = root.select("conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
                            zero.alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"), F.lit(b"").alias("code"))
    else:
        nodes = reduce(DataFrame.unionByName, levels)
        below = nodes.where("up is null and depth = 1").agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")).first()
        smallest, n_convs = root.first()
        spark = turns.sparkSession
        root = spark.createDataFrame(
            [(smallest, 0, None, n_convs, *below, bytearray())],
            "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, code binary")
        parents = nodes.select(F.col("owner").alias("up"), F.col("depth").alias("lo"), F.col("conv_id").alias("above"))
        branches = nodes.where("depth = lo + 1 and up is not null").drop("parent_conv_id").join(parents, ["up", "lo"]).withColumnRenamed("above", "parent_conv_id")
        nodes = (nodes.where("depth > lo + 1").select(*shape).unionByName(branches.select(*shape)).unionByName(root)
                 .unionByName(nodes.where("depth = 1 and up is null").withColumn("parent_conv_id", F.lit(smallest)).select(*shape)))
    digests = ends.repartition("code").sortWithinPartitions("code", "conv_id").mapInArrow(_ids_digests, "code binary, ends_sha256 string")
    return nodes.join(digests, "code", "left").select(
        *shape[:-1], F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
