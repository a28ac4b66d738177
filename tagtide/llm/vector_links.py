"""Near-duplicate embeddings with a pivot-permutation index.

Each vector is described by its nearest pivots, which are vectors drawn from the
table, no two of them close to each other, seen from the middle of them all: where all
vectors point roughly the same way, they still have different nearest pivots.  Vectors close to each other have mostly
the same nearest pivots, so pairs are looked up in the pivots' inverted lists, must
share at least ``SHARED`` pivots, and are then verified by their cosine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tables import components, stored

#: Nearest pivots that describe a vector, and how many of them a pair must share.
NEAREST, SHARED = 10, 3
MAX_PIVOTS = 8192
#: Cosine, seen from the middle, from which a drawn pivot is too close to another one.
APART = 0.9
#: Vectors compared at once.  A longer inverted list is cut into blocks.
BLOCK = 512


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows link when their labels are equal and the cosine of their embeddings, in
    double precision, is at least ``cosine``.  A null label, a null or zero
    vector, or one with a null or non-finite component links with nothing.
    ``component_id`` is the smallest ``vec_id`` reachable over links and ``kept``
    marks that row.  Rows with equal ids count as rows of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall("embedding", lambda x: x == 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & ~zero
    keyed = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Equal vectors form one class, so that only different ones are compared.
    classes = stored(keyed.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = stored(_compare(classes, cosine), "near")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    told = (classes.join(links, "id", "left").join(roots.withColumnRenamed("node", "id").withColumnRenamed("root", "c"), "id", "left")
            .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                    F.coalesce("c", "id").alias("c")))
    return (keyed.join(told.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _compare(classes: DataFrame, cosine: float) -> DataFrame:
    """``(id, n, root)``: rows linked to a class in one block, and a class of its component there."""
    total = classes.count()
    count = min(MAX_PIVOTS, max(16, 2 * math.isqrt(total)))
    drawn = classes.select("embedding", F.xxhash64("id").alias("h")).orderBy("h").limit(count).toArrow()
    if not drawn.num_rows:
        return classes.select("id", F.col("copies").alias("n"), F.col("id").alias("root"))
    width = classes.agg(F.max(F.size("embedding"))).first()[0]
    # First without near copies, or a large group of them would be the middle and its members in no direction from it.
    pivots = _apart(_unit(drawn["embedding"].combine_chunks(), width), 2 * cosine - 1)
    middle = pivots.mean(axis=0)
    pivots -= middle
    pivots = _apart(pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-12), APART)
    listed = stored(classes.select("id", "copies", "label", "embedding").mapInArrow(
        _describe(pivots, middle, width),
        f"id long, copies long, part string, nearest array<int>, vector binary"), "pivots")
    # Of the shared pivots the smallest one is among the first of both; there the pair is compared.
    lists = listed.withColumn("pivot", F.explode(F.slice("nearest", 1, max(1, min(NEAREST, len(pivots)) - SHARED + 1))))
    blocks = lists.groupBy("part", "pivot").agg((F.count(F.lit(1)) / BLOCK + 1).cast("int").alias("blocks"))
    lists = (lists.join(blocks, ["part", "pivot"])
             .withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")))
    return (lists.select("part", "pivot", "x", "y", "block", "id", "copies", "nearest", "vector")
            .groupBy("part", "pivot", "x", "y").applyInArrow(_verify(cosine), "id long, n long, root long"))


def _unit(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of length one; shorter ones are filled with zeros."""
    at = column.offsets.to_numpy()
    sizes = np.diff(at)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
    out /= np.abs(out).max(axis=1, keepdims=True)  # no overflow of the squares
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _apart(drawn: np.ndarray, cosine: float) -> np.ndarray:
    """The drawn vectors without those that have at least this cosine to an earlier one.

    Many near copies would else bring many pivots of their own, all about equally
    near, and each copy would have other ones among its nearest.
    """
    close = np.zeros(len(drawn), bool)
    for k in range(len(drawn)):
        if not close[k]:
            close[k + 1:] |= drawn[k + 1:] @ drawn[k] >= cosine
    return drawn[~close]


def _describe(pivots: np.ndarray, middle: np.ndarray, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                column = batch.column("embedding")
                unit = _unit(column, width)
                k = min(NEAREST, len(pivots))
                near = np.sort(np.argpartition(-((unit - middle) @ pivots.T), k - 1, axis=1)[:, :k], axis=1).astype(np.int32)
                sizes = np.diff(column.offsets.to_numpy())
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "copies": batch.column("copies"),
                    "part": pa.array([f"{a}/{b}" for a, b in zip(batch.column("label").to_pylist(), sizes, strict=True)], pa.string()),
                    "nearest": pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * k, pa.int32()), pa.array(near.ravel())),
                    "vector": pa.array([x.tobytes() for x in unit], pa.binary())})

    return run


def _verify(cosine: float) -> Callable:
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        _, pivot, x, y = (k.as_py() for k in key)
        rows = rows.sort_by("id")
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        near = np.array(rows["nearest"].to_pylist(), np.int32)
        unit = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(ids), -1)
        left, right = (np.flatnonzero(block == k) for k in (x, y))
        a, b = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if x == y else (a, b)
        shared, least = np.zeros(len(a), np.int8), np.full(len(a), np.iinfo(np.int32).max)
        for k in range(near.shape[1]):
            same = (near[a] == near[b, k][:, None]).any(axis=1)
            shared += same
            np.minimum(least, near[b, k], out=least, where=same)
        held = (shared >= min(SHARED, near.shape[1])) & (least == pivot)
        a, b = a[held], b[held]
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while len(a):
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if (root == before).all():
                break
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some].astype(np.int64), "root": ids[root[some]]})

    return run
