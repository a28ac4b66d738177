"""SentencePiece encoding and decoding of whole texts with a table of distinct chunks.

In a model whose pieces never hold a white-space marker after another character,
no merge crosses the start of a marked word.  Each distinct marked word is
therefore segmented once per task and its ids are joined back by position, which
gives exactly the ids of segmenting the whole text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagtide.llm.textcodes import slices
from tagtide.llm.workers import releasing

MARKER = "▁"
#: A task's table starts anew beyond this many entries; longer chunks aren't kept.
TABLE_ENTRIES, CHUNK_CHARS = 200_000, 64


class ChunkTable:
    """Ids, as bytes of 32-bit integers, of chunks made of spaces and what follows them.

    The keys leave out a chunk's first space: the library puts one marker before what it is given.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model = model
        self.ids = self._new()

    def _new(self) -> dict[str, bytes]:
        return {"": array("i", [self.model.piece_to_id(MARKER)]).tobytes()}

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self.ids) > TABLE_ENTRIES:
            self.ids = self._new()
        new = [chunk for chunk in chunks if chunk not in self.ids]
        self.ids.update((chunk, array("i", ids).tobytes()) for chunk, ids in zip(new, self.model.encode(new, num_threads=1), strict=True))
        found = [self.ids[chunk] for chunk in chunks]
        for chunk in new:
            if len(chunk) > CHUNK_CHARS:
                del self.ids[chunk]
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text.  Its chunks are looked up once for the whole array and put back by position."""
        texts = pc.fill_null(texts, "")
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        # No text holds a marker any more, so one can stand for the first space of each run.
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, MARKER, " "), " ")
        parts = pc.split_pattern(pc.replace_substring_regex(spaced, " ( *)", MARKER + r"\1"), MARKER)
        at = parts.offsets.to_numpy()
        held = np.ones(at[-1], bool)
        held[at[:-1]] = False  # what stands before the first marker is always empty
        held[at[:-1][empty] + 1] = False
        chunks = parts.values.filter(pa.array(held)).dictionary_encode()
        found = self._look_up(chunks.dictionary.to_pylist())
        table = np.frombuffer(b"".join(found), np.int32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = chunks.indices.to_numpy()
        counts = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], counts) + np.arange(before[-1])
        first = np.concatenate([[0], np.cumsum(held)])[at]
        return pa.ListArray.from_arrays(pa.array(before[first], pa.int32()), pa.array(table[place]))


def loaded(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, if its pieces allow chunks; raises ``ValueError`` otherwise."""
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(found.id_to_piece, range(found.get_piece_size()))
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces) or found.encode("a  b ", out_type=str)[0] != "▁a" \
            or found.decode(found.encode(" a  b ")) != " a  b ":
        raise ValueError("the model joins words, or changes white space: its texts can't be cut into chunks")
    return found


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with a column ``ids``: the ids of the whole ``text``, without begin or end ids.

    A null or empty text has no ids.  An ``ids`` column of the input is replaced.
    """
    loaded(model)
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(releasing(_encoder(model)), schema)


def _encoder(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(sentencepiece.SentencePieceProcessor(model_proto=model))
        for whole in batches:
            for batch in slices(whole):
                ids = table.encode(batch.column("text").cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return run


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``; null ids give an empty text."""
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                column = batch.column("ids")
                values, at = column.values.to_numpy(), column.offsets.to_numpy()
                texts = [pieces.decode(values[a:b].tolist()) if a < b else "" for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(releasing(run), schema)
