"""Shards of near-equal size with a histogram sort.

Documents are ordered by ``doc_id``.  To cut that order into shards of equal bytes, the
exact bytes in equal-width cells of the key range are counted; the cell in which a
boundary falls is cut into cells again, until each boundary is within the tolerance
of its target.  Only then are the documents exchanged, once, and each shard is written
to a folder of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm.tables import stored, unused
from tagtide.session import work_dir

#: Cells into which a counted range is cut.
CELLS = 1024
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int = 40, tolerance: float = 0.0005, folder: str | None = None) -> DataFrame:
    """Write every document to a shard from 0 to ``shards - 1``, in ``doc_id`` order.

    ``folder`` is a new folder that all executors reach; by default one under
    ``spark.checkpoint.dir``.  Shard k is in its subfolder ``shard=k``, as Parquet
    files that follow each other by name.

    Returns the documents as read from there, with ``size`` (UTF-8 bytes of
    ``text`` plus 16; null has no bytes), ``text_crc32``, ``shard`` and ``slot``,
    the document's place in its shard, without gaps from 0.  Columns of these
    names in the input are replaced.  A boundary misses its target by
    ``tolerance`` of a shard or by half a row.  Rows with equal ids may be split
    over shards, so an id that holds many rows doesn't make a shard large.  Null
    ids come first.  ``docs`` is read more than once.
    """
    spark, folder = docs.sparkSession, folder or work_dir(docs.sparkSession, "shards")
    docs = docs.drop("shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long")
    # The key is the id with a number below it that tells rows of one id apart.
    tie, key = unused("tie", docs), unused("key", docs)
    rows = docs.withColumn(tie, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 32)))
    rows = rows.withColumn(key, (
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).cast("decimal(20,0)") * F.lit(Decimal(1 << 32))
        + F.col(tie).cast("decimal(10,0)")).cast("decimal(38,0)"))
    bounds = _boundaries(stored(rows.select(F.col(key).alias("key"), size.alias("size")), "sizes"), shards, tolerance)
    shard = sum(((F.col(key) >= F.lit(b)).cast("int") for b in bounds), F.lit(0))
    (rows.withColumn("shard", shard).orderBy("shard", F.col("doc_id").cast("long"), tie).drop(tie, key)
     .write.partitionBy("shard").parquet(folder))
    written = spark.read.schema(T.StructType([*docs.schema, T.StructField("shard", T.IntegerType())])).parquet(folder)
    return _with_slots(written).withColumns({"size": size, "text_crc32": F.crc32(text)})


def _boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[Decimal]:
    """The first key of each shard but the first."""
    total, low, high = rows.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if total is None:
        return []
    near = total / shards * tolerance
    found: dict[int, Decimal] = {}
    # For each open boundary: the range of keys in which it lies, and the bytes below that range.
    todo = {k: (int(low), int(high) + 1, 0) for k in range(1, shards)}
    while todo:
        ranges = sorted({(a, b) for a, b, _ in todo.values()})
        counts: dict[tuple[int, int], list[tuple[int, int]]] = {r: [] for r in ranges}
        for r, cell, size in (rows.select("size", _cell(ranges).alias("at")).where("at is not null")
                              .groupBy("at").agg(F.sum("size").alias("size"))
                              .select(F.expr(f"at div {CELLS}"), F.expr(f"at % {CELLS}"), "size").orderBy("at").collect()):
            counts[ranges[r]].append((cell, size))
        for k, (a, b, below) in list(todo.items()):
            target, width = total * k / shards, _width(a, b)
            for cell, size in counts[a, b]:
                if below + size >= target:
                    break
                below += size
            start, end = a + cell * width, min(b, a + (cell + 1) * width)
            if min(target - below, below + size - target) <= near or width == 1:
                found[k] = Decimal(start if target - below < below + size - target else end)
                del todo[k]
            else:
                todo[k] = (start, end, below)
    return [found[k] for k in sorted(found)]


def _width(a: int, b: int) -> int:
    return -(-(b - a) // CELLS)


def _cell(ranges: list[tuple[int, int]]) -> Column:
    """The number of the range that holds the key, times ``CELLS``, plus the cell in it."""
    key, out = F.col("key"), F.lit(None).cast("long")
    for k, (a, b) in enumerate(ranges):
        cell = F.expr(f"(key - {a}BD) div {_width(a, b)}BD")
        out = F.when((key >= F.lit(Decimal(a))) & (key < F.lit(Decimal(b))), cell + k * CELLS).otherwise(out)
    return out


def _with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``: the row's place in its file, after the rows of the shard's earlier files."""
    file, before = unused("file", written), unused("before", written)
    place = written.metadataColumn("_metadata")
    rows = written.withColumns({file: place["file_name"], "slot": place["row_index"]})
    earlier = Window.partitionBy("shard").orderBy(F.length(file), file).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", file).agg(F.count(F.lit(1)).alias("n"))  # one row per file
    files = files.select("shard", file, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    return rows.join(F.broadcast(files), ["shard", file]).withColumn("slot", F.col("slot") + F.col(before)).drop(file, before)
