"""Language identification with language-bitmask filters of n-grams.

One Bloom filter per language, stored bit-sliced: each position holds a mask with
a bit for every language.  The masks at an n-gram's positions, joined with AND,
name all languages that have the n-gram.  For each language the n-grams of a text
that it has are counted, the share that its filter would report by chance is taken
out, and the language with the largest share left is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm.textcodes import LETTERS, mixed, slices, utf8
from tagtide.llm.workers import releasing

#: Bytes in an n-gram.  All but the first and last belong to letters.
GRAM = 5
#: Positions of the filters, and how many an n-gram has.
POSITIONS, HASHES = 1 << 20, 3
UNKNOWN = "und"

_SPACED = np.where(LETTERS, np.where(np.arange(256) < 128, np.arange(256) | 32, np.arange(256)), 32).astype(np.uint64)


@dataclass(frozen=True)
class LanguageFilters:
    """Languages 0 to 63 have their bits in ``masks[0]``, the next 64 in ``masks[1]``, and so on.

    ``masks[k // 64][p]`` has bit ``k % 64`` set if ``languages[k]`` has an n-gram at position p.
    """

    languages: tuple[str, ...]
    masks: np.ndarray

    def by_chance(self) -> np.ndarray:
        """The share of foreign n-grams that each language's filter reports."""
        return np.array([float(np.mean(self.masks[k // 64] >> (k % 64) & 1)) ** HASHES for k in range(len(self.languages))])


def grams_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the batch's texts, and the index of each text's first one."""
    data, at = utf8(batch.column("text"))
    if len(data) < GRAM:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    flat, n = _SPACED[data], len(data) - GRAM + 1
    codes, held = np.zeros(n, np.uint64), np.ones(n, bool)
    letters = flat != 32
    for k in range(GRAM):
        codes |= flat[k:k + n] << np.uint64(8 * k)
        if 0 < k < GRAM - 1:
            held &= letters[k:k + n]
    for edge in at[1:-1]:  # none across two texts
        held[max(0, edge - GRAM + 1):edge] = False
    kept = np.flatnonzero(held)
    return codes[kept], np.searchsorted(kept, at)


def positions(codes: np.ndarray) -> list[np.ndarray]:
    bits = mixed(codes)
    return [(bits >> np.uint64(21 * k)) & np.uint64(POSITIONS - 1) for k in range(HASHES)]


def fit(labelled: DataFrame, max_rows: int = 20_000, least: int = 3, share: float = 0.05) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang``, over about ``max_rows`` rows at most.

    The rows are drawn by a hash of the text.  A language gets the n-grams that
    it has ``least`` times and at least ``share`` times as often as the language
    that has them most often.  Rows without text or language are left out.
    """
    known = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    total = known.count()
    drawn = known if total <= max_rows else known.where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                codes, first = grams_of(batch)
                names, of = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
                owner = np.repeat(of, np.diff(first))
                for k, name in enumerate(names):
                    grams, times = np.unique(codes[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * len(grams), pa.string()), "gram": pa.array(grams.view(np.int64)),
                        "times": pa.array(times.astype(np.int64))})

    counts = (drawn.mapInArrow(releasing(count), "lang string, gram long, times long")
              .groupBy("gram", "lang").agg(F.sum("times").alias("times")).where(F.col("times") >= least)).toArrow()
    languages = tuple(sorted(r[0] for r in known.select("lang").distinct().collect()))
    masks = np.zeros((max(1, -(-len(languages) // 64)), POSITIONS), np.uint64)
    if counts.num_rows:
        lang = np.searchsorted(languages, counts["lang"].to_numpy())
        grams, of = np.unique(counts["gram"].to_numpy(), return_inverse=True)
        times = counts["times"].to_numpy()
        rate = times / np.bincount(lang, times, len(languages))[lang]
        most = np.zeros(len(grams))
        np.maximum.at(most, of, rate)
        held = rate >= share * most[of]
        for at in positions(grams[of[held]].view(np.uint64)):
            np.bitwise_or.at(masks, (lang[held] // 64, at.astype(np.int64)), np.uint64(1) << (lang[held] % 64).astype(np.uint64))
    return LanguageFilters(languages, masks)


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``n_grams``, judged by ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0.  One with
    letters but no n-gram that a filter knows gets the first language, also
    with score 0.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("lang_pred", "score", "n_grams")
    chance = filters.by_chance()
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("n_grams", T.LongType())])
    used = min(k for k in (8, 16, 32, 64) if k >= min(64, len(filters.languages)))
    masks = filters.masks.astype(f"u{used // 8}")
    names = np.array([*filters.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                codes, first = grams_of(batch)
                total, places = np.diff(first), positions(codes)
                share = np.zeros((len(total), len(names) - 1))
                for k in range(len(names) - 1):
                    if k % 64 == 0:
                        found = np.full(len(codes), -1, masks.dtype.str.replace("u", "i")).view(masks.dtype)
                        for at in places:
                            found &= masks[k // 64][at]
                    hits = np.concatenate([[0], np.cumsum(found >> (k % 64) & 1, dtype=np.int64)])
                    share[:, k] = (np.diff(hits[first]) / np.maximum(total, 1) - chance[k]) / max(1 - chance[k], 1e-9)
                best = share.argmax(1) if share.shape[1] else np.zeros(len(total), np.int64)
                score = np.clip(share.max(1, initial=0), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(total.astype(np.int64))],
                    names=[*batch.schema.names, "lang_pred", "score", "n_grams"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.mapInArrow(releasing(run), schema)
            .withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(letters, F.col("score")).otherwise(0.0)))
