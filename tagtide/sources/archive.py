"""The post archive: gzip JSON lines in chunk and pack directories.

Layout under an archive root::

    tweets/tweets_<ms>/part-*        a chunk, named by its closing batch (epoch ms)
    tweets/tweets_pack_<ms>/part-*   a pack made by compaction, named by its run

Lines are raw posts kept byte for byte: nothing is parsed, deduplicated or
reordered on the way in or out.  Gzip is not splittable, so each part file is
read whole, in order, by one task; the number of part files written is a
parameter so that large chunks and packs still spread over many readers.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources import fs
from tagtide.sources.manifest import Manifest

ARCHIVE_GLOB = "tweets/tweets_*/part-*"
# Lines in one part file of a chunk, so that a large backlog is written and read by many tasks.
LINES_PER_FILE = 500_000
# Concurrent directory renames when publishing staged chunks.
RENAME_THREADS = 16


def chunk_dir(root: str, chunk_ms: int) -> str:
    return f"{root}/tweets/tweets_{chunk_ms}"


def pack_dir(root: str, pack_ms: int) -> str:
    return f"{root}/tweets/tweets_pack_{pack_ms}"


def scan_archive(spark: SparkSession, root: str, glob: str = ARCHIVE_GLOB) -> DataFrame:
    """Every line of every chunk and pack: (path, line_no, value).

    ``path`` is relative to ``root``.  Line numbers come from the order in
    which a task reads its file: each gzip file is read by a single task from
    its first line, so the line's position in the file is its row id minus
    the file's first row id.  The first ids form one small row per file.
    """
    lines = (spark.read.option("lineSep", "\n").text(f"{root}/{glob}")
             .select("value",
                     F.col("_metadata.file_path").alias("_file"),
                     F.monotonically_increasing_id().alias("_row")))
    firsts = lines.groupBy("_file").agg(F.min("_row").alias("_first"))
    relative = F.regexp_extract(F.col("_file"), r"(tweets/[^/]+/[^/]+)$", 1)
    return (lines.join(firsts, "_file")
            .select(relative.alias("path"),
                    (F.col("_row") - F.col("_first")).alias("line_no"),
                    "value"))


def write_chunk(lines: DataFrame, root: str, chunk_ms: int, num_files: int = 1,
                value_col: str = "value", order_cols: tuple[str, ...] = ()) -> str:
    """Write ``lines`` as the chunk ``tweets/tweets_<chunk_ms>``; return its path.

    The chunk appears whole or not at all, its part files each sorted by
    ``order_cols``.  Refuses to overwrite an existing chunk directory.
    """
    target = chunk_dir(root, chunk_ms)
    spark = lines.sparkSession
    if fs.exists(spark, target):
        raise FileExistsError(f"archive chunk already exists: {target}")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    rows = lines.select(F.col(value_col).alias("value"), *order_cols)
    # One task writes a single file anyway, so it reads the lines itself instead of having all of them shuffled to it.
    rows = rows.coalesce(1) if num_files == 1 else rows.repartition(num_files)
    if order_cols:
        rows = rows.sortWithinPartitions(*order_cols)
    rows.select("value").write.option("compression", "gzip").text(staging)
    fs.mkdirs(spark, f"{root}/tweets")
    fs.rename(spark, staging, target)
    return target


def existing_chunks(spark: SparkSession, root: str) -> list[int]:
    """Times of the complete chunk directories under ``root`` (those with ``_SUCCESS``)."""
    tweets = f"{root}/tweets"
    if not fs.exists(spark, tweets):
        return []
    names = [n for n in fs.list_children(spark, tweets) if n.startswith("tweets_") and n[7:].isdigit()]
    return [int(n[7:]) for n in names if fs.exists(spark, f"{tweets}/{n}/_SUCCESS")]


def write_chunks(lines: DataFrame, root: str, chunk_col: str = "chunk_ms",
                 order_cols: tuple[str, ...] = (), skip_existing: bool = False) -> list[int]:
    """Write lines tagged with ``chunk_col`` as one chunk directory per value.

    One job writes every chunk, partitioned by chunk into a staging folder;
    each chunk folder is then renamed to ``tweets/tweets_<ms>``.  A chunk's
    size is bounded by the flush threshold plus one batch, so one task per
    chunk writes one gzip file.  Existing chunk directories are never
    overwritten; with ``skip_existing`` the chunks already complete under
    ``root`` are left out of the write, so a restarted job adds only the
    missing ones.  Returns the chunk times written.
    """
    spark = lines.sparkSession
    if skip_existing:
        done = existing_chunks(spark, root)
        if done:
            finished = spark.createDataFrame([(ms,) for ms in done], f"{chunk_col} long")
            lines = lines.join(finished, chunk_col, "left_anti")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    ordered = (lines.select(F.col(chunk_col).alias("chunk_ms"), "value", *order_cols)
               .repartition("chunk_ms")
               .sortWithinPartitions("chunk_ms", *order_cols)
               .select("chunk_ms", "value"))
    ordered.write.partitionBy("chunk_ms").option("compression", "gzip").text(staging)
    fs.mkdirs(spark, f"{root}/tweets")
    if not fs.exists(spark, staging):
        return []
    chunks = sorted(int(name.split("=", 1)[1]) for name in fs.list_children(spark, staging)
                    if name.startswith("chunk_ms="))

    def publish(chunk_ms: int) -> int:
        target = chunk_dir(root, chunk_ms)
        if fs.exists(spark, target):
            raise FileExistsError(f"archive chunk already exists: {target}")
        # The staging job committed as a whole; mark the chunk complete before it appears.
        fs.write_text(spark, f"{staging}/chunk_ms={chunk_ms}/_SUCCESS", "")
        fs.rename(spark, f"{staging}/chunk_ms={chunk_ms}", target)
        return chunk_ms

    # Renames are metadata calls; issue many at once rather than one by one.
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        written = list(pool.map(publish, chunks))
    fs.delete_own(spark, staging)
    return written


def compact(spark: SparkSession, source_root: str, dest_root: str, num_files: int | None = None,
            pack_ms: int | None = None) -> str:
    """Merge every chunk and pack under ``source_root`` into one new pack.

    The pack is written to ``dest_root/tweets/tweets_pack_<ms>`` with the
    run's epoch milliseconds; a destination inside the source root is refused,
    so a pack never feeds the next compaction twice.  Input files are only
    read.  Every line is kept, repeats included.  ``num_files`` sets the part
    count (1 gives a single-file pack); by default the scan's file groups are
    kept, so no shuffle runs and no single task writes the whole archive.
    Returns the pack path.
    """
    if fs.is_inside(spark, dest_root, source_root):
        raise ValueError(f"destination {dest_root} lies inside the archive {source_root}")
    pack_ms = int(time.time() * 1000) if pack_ms is None else pack_ms
    target = pack_dir(dest_root, pack_ms)
    if fs.exists(spark, target):
        raise FileExistsError(f"pack already exists: {target}")
    lines = spark.read.option("lineSep", "\n").text(f"{source_root}/{ARCHIVE_GLOB}")
    if num_files is not None:
        lines = lines.repartition(num_files)
    lines.write.option("compression", "gzip").text(target)
    return target


def _live_record(spark: SparkSession, root: str) -> Manifest:
    return Manifest(spark, f"{root}/live", {"replaced": [], "packs": {}})


def live_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders under ``root`` that make up the archive: chunks and packs, but for those that ``merge`` replaced."""
    record = _live_record(spark, root).load()
    names = fs.list_children(spark, f"{root}/tweets") if fs.exists(spark, f"{root}/tweets") else []
    written = {f"tweets/{n}" for n in names if n.startswith("tweets_")}
    return sorted(written - {*record["replaced"]} | {*record["packs"]})


def merged_from(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders that each live pack of ``merge`` replaced."""
    return _live_record(spark, root).load()["packs"]


def merge(spark: SparkSession, root: str, pack_ms: int | None = None) -> None:
    """Make one new pack the only live part of the archive, with each line as often as it was archived.

    Packs repeat lines of chunks, so a line's number is the larger of its copies
    in all chunks together and its copies in the one pack with most of them.
    The pack is written to a folder that readers don't look at; then one small
    record names it and what it replaces, so a reader finds the old files or
    the new pack.  Old files stay as they are.  An archive that is one merged
    pack already stays, so running it again changes nothing.
    """
    record = _live_record(spark, root)
    packs, parts = record.load()["packs"], live_parts(spark, root)
    if not parts or parts == [*packs]:
        return
    lines = (spark.read.option("lineSep", "\n").text([f"{root}/{p}" for p in parts])
             .select("value", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)/[^/]+$", 1).alias("dir")))
    # What an earlier merge wrote stands for chunks that are gone; only other packs repeat lines of live chunks.
    pack = F.when(F.col("dir").startswith("tweets/tweets_pack_"), F.col("dir"))
    copies = (lines.groupBy("value", pack.alias("pack")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value").agg(F.max("n").alias("n")))
    # A line with very many copies, such as the empty one, is written by several tasks.
    block = 10_000
    blocks = copies.select("value", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / block))).alias("k"), "n")
    many = blocks.where("n > 10000").repartition("value", "k").unionByName(blocks.where("n <= 10000"))
    rows = many.select("value", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(block), F.col("n") - F.col("k") * block))).alias("copy"))
    target = f"merged/tweets_pack_{int(time.time() * 1000) if pack_ms is None else pack_ms}"
    rows.select("value").write.option("compression", "gzip").text(f"{root}/{target}")
    replaced = sorted({*record.load()["replaced"], *(p for p in parts if p not in packs)})
    record.save({"replaced": replaced, "packs": {target: parts}})


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """The lines of the part files of one chunk or pack directory."""
    return spark.read.option("lineSep", "\n").text(f"{directory}/part-*")
