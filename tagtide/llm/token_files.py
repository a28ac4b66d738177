"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents follow each other in ascending ``doc_id`` order, each closed by an end
id, and are cut into sequences of one length.  A file holds record batches with

- ``ids``: fixed-size lists of token ids (16 bits where the vocabulary allows),
- ``mask``: fixed-size lists that are true for ids and false for the padding of
  the file's last sequence,
- ``ends`` and ``doc_ids``: where in the sequence documents end, and which.

Files are uncompressed, so ``pyarrow.memory_map`` gives any sequence without a
copy: record batch ``k // SEQUENCES``, row ``k % SEQUENCES``.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.llm.tables import stored
from tagtide.llm.textcodes import slices
from tagtide.llm.workers import releasing
from tagtide.session import work_dir

#: Sequences in a record batch.
SEQUENCES = 64
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks(tokenizer: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE in the JSON of the ``tokenizers`` library, without its added tokens."""
    # The format writes each byte as a printable character: itself, or the next free one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    spec = json.loads(tokenizer)
    special = added(tokenizer)
    return {bytes(map(byte.__getitem__, x)): i for x, i in spec["model"]["vocab"].items() if x not in special}


def added(tokenizer: str) -> dict[str, int]:
    """Strings that are one id wherever they stand in a text, like the end-of-text mark."""
    return {x["content"]: x["id"] for x in json.loads(tokenizer)["added_tokens"]}


def write(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Write the ids of every ``text`` and return one row per file: ``part``, ``path``, ``n_ids``.

    ``folder`` is a URI that all executors reach; by default a new one under
    ``spark.checkpoint.dir``.  A null or empty text gives only the end id.
    Documents with equal ids follow each other in the order of their texts'
    hashes; null ids come first.  A task that is run again writes a new file and
    only the file of the run that ended is in the result.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "tokens")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = max(rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    keys = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return stored(ordered.mapInArrow(releasing(_writer(ranks(tokenizer), added(tokenizer), folder, length, end_id)),
                                     "part int, path string, n_ids long"), "token-files")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _writer(table: dict[bytes, int], special: dict[str, int], folder: str, length: int, end_id: int) -> Callable:
    kind = np.uint16 if max([*table.values(), *special.values()]) < 2**16 else np.uint32
    ranks64 = b"\n".join(base64.b64encode(k) + b" %d" % v for k, v in table.items())

    def batch(ids: np.ndarray, ends: np.ndarray, docs: list, used: int) -> pa.RecordBatch:
        """``ids`` fill whole sequences, of which ``used`` ids are no padding."""
        rows = len(ids) // length
        at = pa.array(np.searchsorted(ends, np.arange(rows + 1) * length), pa.int32())
        columns = {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), length),
            "ends": pa.ListArray.from_arrays(at, pa.array(ends % length, pa.int32())),
            "doc_ids": pa.ListArray.from_arrays(at, pa.array(docs, pa.int64())),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {base64.b64decode(k): int(v) for k, v in map(bytes.split, ranks64.split(b"\n"))}
        bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
        encode = partial(bpe.encode, allowed_special="all") if special else bpe.encode_ordinary
        part, writer, count, full = TaskContext.get().partitionId(), None, 0, SEQUENCES * length
        store, root = _store(folder)
        path = f"{root}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        held, ends, docs = np.empty(0, kind), np.empty(0, np.int64), []
        for whole in batches:
            for rows in slices(whole):
                found = [np.array([*encode(x or ""), end_id], kind) for x in rows.column("text").to_pylist()]
                ends = np.concatenate([ends, len(held) + np.cumsum([len(x) for x in found]) - 1])
                held = np.concatenate([held, *found])
                docs += rows.column("doc_id").to_pylist()
                while len(held) >= full:
                    n = int(np.searchsorted(ends, full))
                    now = batch(held[:full], ends[:n], docs[:n], full)
                    if writer is None:
                        store.create_dir(root, recursive=True)
                        sink = store.open_output_stream(path)
                        writer = pa.ipc.new_file(sink, now.schema)
                    writer.write_batch(now)
                    count += full
                    held, ends, docs = held[full:], ends[n:] - full, docs[n:]
        if len(held):
            padded = np.zeros(-(-len(held) // length) * length, kind)
            padded[:len(held)] = held
            now = batch(padded, ends, docs, len(held))
            if writer is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(path)
                writer = pa.ipc.new_file(sink, now.schema)
            writer.write_batch(now)
            count += len(held)
        if writer is not None:
            writer.close()
            sink.close()
            uri = path if "://" not in folder else f"{folder.split('://')[0]}://{path}"
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [uri], "n_ids": pa.array([count], pa.int64())})

    return run


def read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The documents in ``files``, as ``write`` returns them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, the document's ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    parts = max(1, files.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                store, path = _store(row["path"])
                with store.open_input_file(path) as source:
                    yield from _documents(pa.ipc.open_file(source), row["before"])

    return (placed.select("part", "path", "before").repartitionByRange(parts, "part")
            .mapInArrow(releasing(run), "doc_id long, start long, n_tokens long, ids binary"))


def _documents(file: pa.RecordBatchFileReader, start: int) -> Iterator[pa.RecordBatch]:
    open_ids: list[np.ndarray] = []  # of a document that began in an earlier batch
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        ids = batch.column("ids").flatten().to_numpy().astype("<u4")
        length = batch.column("ids").type.list_size
        counts = np.diff(batch.column("ends").offsets.to_numpy())
        ends = np.repeat(np.arange(len(counts)) * length, counts) + batch.column("ends").flatten().to_numpy()
        found, at = [], 0
        for end in ends.tolist():
            found.append(b"".join([*(x.tobytes() for x in open_ids), ids[at:end + 1].tobytes()]))
            open_ids, at = [], end + 1
        if at < len(ids):
            open_ids.append(ids[at:])
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_ids").flatten(), "start": pa.array(start + np.cumsum(sizes) - sizes),
            "n_tokens": pa.array(sizes), "ids": pa.array(found, pa.binary())})
        start += int(sizes.sum())
