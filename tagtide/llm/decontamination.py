"""Benchmark items in training texts: n-gram seeds, then Smith-Waterman alignment.

Every run of ``SEED`` words of every text is looked up among those of the items.
A passage that shares one with an item, and enough of its words to reach the
threshold, is aligned with it word by word, so edited and paraphrased copies score
as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import textcodes
from tagtide.llm.tables import position_filter, stored
from tagtide.llm.workers import releasing

SEED = 3
#: Positions of the filter through which the texts' n-grams pass first.
POSITIONS = 1 << 22
#: Scores of the alignment; a perfect copy of an item has ``MATCH`` times its words.
MATCH, MISMATCH, GAP = 2, -1, -1


def contaminated(docs: DataFrame, items: DataFrame, score: float = 0.5) -> DataFrame:
    """Pairs of a document and an item that it holds: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``last_word``.

    ``score`` is the best alignment's share of a perfect copy's; pairs below the
    threshold are left out.  Words are runs of letters and digits in
    lower case.  Null, empty and shorter texts of either table match nothing.
    One row per pair, the best; documents with equal ids count as one.
    """
    told = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.lower(F.col("text").cast("string")).alias("text"))
                  .where("text is not null").mapInArrow(releasing(_items), "item_id long, words array<long>"), "items")
    grams = stored(told.mapInArrow(releasing(_seeds), "gram long, item_id long").distinct(), "seeds")
    longest = told.agg(F.max(F.size("words"))).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    passages = stored(texts.mapInArrow(releasing(_passages(position_filter(grams, "gram", POSITIONS), longest)),
                                       "doc_id long, first int, words array<long>, grams array<long>"), "passages")
    passages = passages.withColumn("passage", F.xxhash64("words"))
    hits = passages.select("passage", F.explode("grams").alias("gram"))
    # Equal passages are aligned once.  However common a seed is, its pairs stay: an edited copy may have no other.
    pairs = hits.distinct().join(grams, "gram").select("passage", "item_id").distinct()
    texts_of = passages.select("passage", "words").dropDuplicates(["passage"])
    aligned = (pairs.join(texts_of, "passage").join(told.withColumnRenamed("words", "item"), "item_id")
               .select("passage", "item_id", "words", "item")
               .mapInArrow(releasing(_align(score)), "passage long, item_id long, score double, start int, end int").where(F.col("score") >= score))
    best = F.max_by(F.struct("score", (F.col("first") + F.col("start")).alias("first_word"),
                             (F.col("first") + F.col("end")).alias("last_word")), F.struct("score", -F.col("first")))
    return (passages.select("doc_id", "first", "passage").join(aligned, "passage")
            .groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*"))


_WORD = textcodes.LETTERS | ((np.arange(256) >= 48) & (np.arange(256) <= 57))


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    at = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in textcodes.slices(whole):
            codes, first, _, _ = textcodes.words(*textcodes.utf8(batch.column("text")), _WORD)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), _lists(np.split(codes, first[1:-1]))], names=["item_id", "words"])


def _runs(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of ``SEED`` words, and the word at which each starts."""
    grams, _ = textcodes.ngrams(codes, np.array([0, len(codes)]), SEED)
    if len(codes) < SEED:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    end = np.repeat(first[1:], np.diff(first))
    inside = np.flatnonzero(np.arange(len(grams)) + SEED <= end[:len(grams)])
    return grams[inside], inside


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.column("words").offsets.to_numpy()
        codes = batch.column("words").values.to_numpy()[at[0]:at[-1]].view(np.uint64)
        first = (at - at[0]).astype(np.int64)
        grams, start = _runs(codes, first)
        owner = np.searchsorted(first, start, side="right") - 1
        yield pa.RecordBatch.from_pydict({"gram": pa.array(grams.view(np.int64)), "item_id": batch.column("item_id").take(pa.array(owner))})


def _passages(bits: np.ndarray, longest: int) -> Callable:
    """Passages around possible seeds, wide enough for the longest item and an edit here and there."""
    reach = longest + longest // 4 + SEED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits).astype(bool)
        for whole in batches:
            for batch in textcodes.slices(whole):
                codes, first, _, _ = textcodes.words(*textcodes.utf8(batch.column("text")), _WORD)
                grams, start = _runs(codes, first)
                held = wanted[grams & np.uint64(POSITIONS - 1)]
                grams, start = grams[held], start[held]
                owner = np.searchsorted(first, start, side="right") - 1
                new = np.ones(len(start), bool)
                new[1:] = (np.diff(start) > reach) | (np.diff(owner) > 0)
                heads = np.flatnonzero(new)
                last = np.concatenate([heads[1:], [len(start)]])[:len(heads)]
                begin = np.maximum(start[heads] - reach, first[owner[heads]])
                end = np.minimum(start[last - 1] + reach, first[owner[heads] + 1]) if len(heads) else begin
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(owner[heads])), pa.array((begin - first[owner[heads]]).astype(np.int32)),
                    _lists([codes[a:b] for a, b in zip(begin, end, strict=True)]),
                    _lists([np.unique(grams[a:b]) for a, b in zip(heads, last, strict=True)])], names=["doc_id", "first", "words", "grams"])

    return run


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: the best local alignment's score and where in the passage it starts and ends."""
    n = len(passage)
    steps = np.arange(n + 1) * GAP
    above, from_above = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        row, start = above + GAP, from_above.copy()
        diagonal = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        better = diagonal > row[1:]
        row[1:][better], start[1:][better] = diagonal[better], from_above[:-1][better]
        fresh = row <= 0
        row[fresh], start[fresh] = 0, np.arange(n + 1)[fresh]
        # Gaps in the item: the best earlier cell of the row, less the way from it.
        level = row - steps
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, np.arange(n + 1), 0))
        row, start = top + steps, start[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), int(start[at]), at - 1)
        above, from_above = row, start
    return best


def _align(least: float) -> Callable:
    """Align each pair that can reach the score ``least``: its share can't exceed that of the item's words in the passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], []
            for k, (item, words) in enumerate(zip(batch.column("item"), batch.column("words"), strict=True)):
                item, words = item.values.to_numpy(), words.values.to_numpy()
                if np.isin(item, words).mean() >= least:
                    found.append((*alignment(item, words), len(item)))
                    held.append(k)
            score, start, end, size = (np.array([x[k] for x in found], np.int64) for k in range(4))
            kept = pa.array(held, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("passage").take(kept), batch.column("item_id").take(kept), pa.array(score / np.maximum(MATCH * size, 1)),
                pa.array(start, pa.int32()), pa.array(end, pa.int32())], names=["passage", "item_id", "score", "start", "end"])

    return run
