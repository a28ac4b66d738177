"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

Merging pairs by rank gives each prefix of a word exactly one last token.  An
automaton over the vocabulary lists the tokens that end at each place, and the
right one is the one that may follow the last token of the prefix before it.
Whether one token may follow another depends on these two alone: merging the
bytes of both must leave the border between them.  Back-pointers from the end of
the word then give the ids of the merges, in time linear in the word's length.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from tagtide.llm.textcodes import slices
from tagtide.llm.token_files import SPLIT, added, ranks
from tagtide.llm.workers import releasing

#: A process's tables start anew beyond this many entries; longer words aren't kept.
TABLE_ENTRIES, WORD_CHARS = 400_000, 64
#: Words of a text handled at once.
BLOCK = 100_000

_NEVER = 1 << 60


class PairMerges:
    """The vocabulary and merges of a byte-level BPE in the JSON of the ``tokenizers`` library.

    Raises ``ValueError`` if the file asks for steps that change texts or split
    them in another way.
    """

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) \
                or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("not a plain byte-level BPE")
        self.special = added(tokenizer)
        found = {text.decode("latin-1"): i for text, i in ranks(tokenizer).items()}
        self.text_of = {i: text for text, i in found.items()}
        names = model["vocab"]
        self.merges: dict[tuple[int, int], int] = {}
        #: A merged token's rank and its two parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (names[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = found[self.text_of[left] + self.text_of[right]]
            self.merges[left, right] = rank
            self.made.setdefault(whole, (rank, left, right))
        # A token that the merges of its own bytes don't end in is never an id of a text.
        self.whole: dict[str, int] = {}
        reached = {i for i in found.values() if i not in self.made and len(self.text_of[i]) == 1}
        for i, (rank, left, right) in sorted(self.made.items(), key=lambda x: x[1][0]):
            if left in reached and right in reached and self.border_stays(left, right, rank):
                reached.add(i)
        self.ends = ahocorasick.Automaton()
        for i in reached:
            self.whole[self.text_of[i]] = i
            self.ends.add_word(self.text_of[i], (len(self.text_of[i]), i))
        self.ends.make_automaton()
        parts = "|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True))
        self.words = regex.compile(SPLIT)
        #: Characters that ``regex`` takes for letters or numbers and the library, with an older table, doesn't.
        self.newer, self.older_words = self._newer(Tokenizer.from_str(tokenizer).pre_tokenizer)
        self.marks = regex.compile(f"({parts})") if parts else None

    def _newer(self, splitter: PreTokenizer) -> tuple[frozenset[str], regex.Pattern]:
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        recent = [x for x in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(x) == "Cn"]
        newer = [ord(x) for x in recent if len(splitter.pre_tokenize_str(("1" if regex.match(r"\p{N}", x) else "a") + x)) > 1]
        if not newer:
            return frozenset(), self.words
        starts = [x for x, before in zip(newer, [-1, *newer], strict=False) if x != before + 1]
        ends = [x for x, after in zip(newer, [*newer[1:], -1], strict=True) if x != after - 1]
        ranges = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))
        older = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"(?:[{ranges}]|[^\s\p{{L}}\p{{N}}])")
        for kind in (r"\p{L}", r"\p{N}"):
            older = older.replace(f" ?{kind}+", f" ?(?:(?![{ranges}]){kind})+")
        return frozenset(map(chr, newer)), regex.compile(older)

    def border_stays(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before rank ``until`` joins bytes of ``left`` with bytes of ``right``.

        Follows the tokens that touch the border while both sides are merged:
        each lives from its own merge to that of the token it becomes a part of.
        Of equal merges the leftmost is first.
        """
        lefts, rights = [left], [right]
        while lefts[-1] in self.made:
            lefts.append(self.made[lefts[-1]][2])
        while rights[-1] in self.made:
            rights.append(self.made[rights[-1]][1])
        i, k = len(lefts) - 1, len(rights) - 1
        while True:
            left_end = self.made[lefts[i - 1]][0] if i else until
            right_end = self.made[rights[k - 1]][0] if k else until
            rank = self.merges.get((lefts[i], rights[k]), _NEVER)
            if rank < left_end and rank <= right_end and rank < until:
                return False
            if not i and not k:
                return True
            if i and (left_end <= right_end or not k):
                i -= 1
            else:
                k -= 1


@lru_cache(maxsize=1)
def loaded(tokenizer: str) -> PairMerges:
    """The merges of a tokenizer file, kept for the next task of the same process."""
    return PairMerges(tokenizer)


class WordTable:
    """Ids, as bytes of 32-bit integers, of the words that a process has met."""

    def __init__(self, merges: PairMerges) -> None:
        self.merges = merges
        self.ids: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}

    def word(self, word: str) -> bytes:
        """The ids of one word: the unique last token of each prefix, then the way back from the end."""
        text = word.encode().decode("latin-1")
        whole = self.merges.whole.get(text)
        if whole is not None:
            return array("i", [whole]).tobytes()
        last, sizes, follows = [-1] * (len(text) + 1), self.merges.text_of, self.follows
        known = follows.get
        for end, (size, token) in self.merges.ends.iter(text):
            if last[end + 1] >= 0:
                continue
            start = end + 1 - size
            if start:
                pair = last[start] << 32 | token
                fits = known(pair)
                if fits is None:
                    fits = follows[pair] = self.merges.border_stays(last[start], token)
                if not fits:
                    continue
            last[end + 1] = token
        ids, at = array("i"), len(text)
        while at:
            ids.append(last[at])
            at -= len(sizes[last[at]])
        ids.reverse()
        if len(follows) > TABLE_ENTRIES:
            follows.clear()
        return ids.tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        """The ids of a text without added tokens."""
        known = text.isascii() or self.merges.newer.isdisjoint(text)
        split = self.merges.words if known else self.merges.older_words
        blocks = [split.findall(text)] if len(text) < BLOCK else (
            [x[0] for x in block] for block in batched(split.finditer(text), BLOCK))
        for words in blocks:
            if len(self.ids) > TABLE_ENTRIES:
                self.ids.clear()
            new = set(words).difference(self.ids)
            self.ids.update((word, self.word(word)) for word in new)
            yield from map(self.ids.__getitem__, words)
            for word in new:
                if len(word) > WORD_CHARS:
                    del self.ids[word]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text.  An added token in it is its own id."""
        if not text:
            return b""
        if self.merges.marks is None:
            return b"".join(self._plain(text))
        found = []
        for k, part in enumerate(self.merges.marks.split(text)):
            if k % 2:
                found.append(array("i", [self.merges.special[part]]).tobytes())
            elif part:
                found += self._plain(part)
        return b"".join(found)


@lru_cache(maxsize=1)
def word_table(tokenizer: str) -> WordTable:
    """The words met so far, kept for the next task of the same process."""
    return WordTable(loaded(tokenizer))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column ``ids``: the ids of the whole ``text``, without begin or end ids.

    ``tokenizer`` is the content of the tokenizer's JSON file.  A null or empty
    text has no ids.  An ``ids`` column of the input is replaced.
    """
    loaded(tokenizer)
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for whole in batches:
            for batch in slices(whole):
                found = [table.encode(x) for x in batch.column("text").to_pylist()]
                at = array("i", [0])
                for ids in found:
                    at.append(at[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), at[-1], [None, pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)],
                                                 names=[*batch.schema.names, "ids"])

    return docs.mapInArrow(releasing(run), schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``, added tokens included.

    Null ids give an empty text; bytes that aren't UTF-8 become U+FFFD.
    """
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {i: text for text, i in ranks(tokenizer).items()} | {i: text.encode() for text, i in added(tokenizer).items()}
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                column = batch.column("ids")
                values, at = column.values.to_numpy(), column.offsets.to_numpy()
                texts = [b"".join(map(table.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")
                         for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(releasing(run), schema)
