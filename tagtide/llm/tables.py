"""Intermediate tables of the corpus operators, and connected components of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under ``spark.checkpoint.dir`` and read it from there.

    This cuts the lineage: a lost executor costs only its own tasks.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused(name: str, frame: DataFrame) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``.

    Returns ``(node, root)`` for each node that isn't the smallest of its
    component; ``root`` is that smallest node.  Alternates two steps until
    every node points at its root: each node's larger neighbours are linked to
    its smallest one, then its smaller neighbours are.  The number of rounds
    grows with the logarithm of the component size, and no task gathers a
    node's neighbours.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Row count and a checksum of the links, equal for equal sets of links."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def position_filter(keys: DataFrame, column: str, positions: int) -> np.ndarray:
    """A filter of fixed size for whole numbers: packed bits, set at each key modulo ``positions``.

    What doesn't pass isn't among the keys; a few other numbers pass as well, so
    a join must follow.  However many keys there are, the filter doesn't grow.
    """
    used = keys.select(F.pmod(column, F.lit(positions)).cast("int").alias("p")).distinct().toArrow()["p"]
    wanted = np.zeros(positions, bool)
    wanted[used.to_numpy()] = True
    return np.packbits(wanted)
