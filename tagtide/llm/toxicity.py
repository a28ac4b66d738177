"""Toxicity grades with a cumulative-link ordinal regression on the terms of a text.

One weight per term moves a text along a single scale; ordered thresholds cut the
scale into grades.  The prediction is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm import textcodes
from tagtide.llm.tables import stored
from tagtide.llm.workers import releasing


#: Words are also looked at by their first bytes, so that forms of one word share a weight.
HEADS = (5, 7)


@dataclass(frozen=True)
class OrdinalModel:
    """``terms`` are sorted codes with a weight each; ``cuts`` are the ascending thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def expected(self, scale: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the chances of exceeding each threshold."""
        return _sigmoid(scale[:, None] - self.cuts).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts and the beginnings of them, and the text that each belongs to."""
    codes, first, _, _ = textcodes.words(*textcodes.utf8(batch.column("text")), textcodes.LETTERS, HEADS)
    return codes.ravel(), np.tile(np.repeat(np.arange(len(first) - 1), np.diff(first)), len(codes))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in textcodes.slices(whole):
            codes, owner = _terms(batch)
            order = np.lexsort((codes, owner))
            codes, owner = codes[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) > 0) | (codes[1:] != codes[:-1])])[:len(codes)])
            rows = pa.array(owner[new])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").take(rows), "grade": batch.column("grade").take(rows),
                "term": pa.array(codes[new].view(np.int64)), "times": pa.array(np.diff([*new, len(codes)]).astype(np.int32))})


def sample(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> DataFrame:
    """``row``, ``grade``, ``term`` and ``times`` of about ``max_rows`` labelled texts, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``grade``; rows with a null in either are left out.
    """
    known = labels.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    total = max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / total)))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.xxhash64("doc_id", "text").alias("row"), "grade", "text")
    return stored(rows.mapInArrow(releasing(_listed), "row long, grade int, term long, times int"), "terms")


def graded(terms: DataFrame, least: int = 5) -> DataFrame:
    """Turn grades 0 and 1 of ``sample`` into 0, 1 and 2.

    A toxic text is of grade 2 if it uses terms that nearly only toxic texts have
    more often than half of the toxic texts do.
    """
    n, hot = F.count(F.lit(1)), F.sum((F.col("grade") > 0).cast("int"))
    hostile = terms.groupBy("term").agg(n.alias("n"), hot.alias("hot")).where((F.col("n") >= least) & (F.col("hot") >= 0.9 * F.col("n")))
    used = terms.where("grade > 0").join(hostile.select("term"), "term").groupBy("row").agg(F.sum("times").alias("used"))
    half = used.agg(F.percentile("used", 0.5)).first()[0]
    severe = used.where(F.col("used") > F.lit(half)).select("row", F.lit(1).alias("more"))
    return terms.join(severe, "row", "left").withColumn("grade", F.col("grade") + F.coalesce("more", F.lit(0))).drop("more")


def fit(terms: DataFrame, max_terms: int = 4096, least: int = 5, steps: int = 600, ridge: float = 0.0003) -> OrdinalModel:
    """Fit on rows of ``sample``, with the ``max_terms`` terms that differ most between grade 0 and the rest.

    A term needs ``least`` texts.  Without texts of two grades the model has no
    terms and always expects the lowest grade.
    """
    rows = terms.groupBy("row").agg(F.max("grade").alias("grade")).toArrow().sort_by("row")
    ids, grade = rows["row"].to_numpy(), rows["grade"].to_numpy()
    top = int(grade.max(initial=0))
    if len(np.unique(grade)) < 2:
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.full(max(top, 1), 30.0))
    share = float(np.mean(grade > 0))
    hot, n = F.col("hot"), F.col("n")
    chosen = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("hot"))
              .where(n >= least).withColumn("gain", F.abs(hot - n * share) / F.sqrt(n * share * (1 - share)))
              .where("gain > 4").orderBy(F.desc("gain"), "term").limit(max_terms).select("term"))
    kept = terms.join(F.broadcast(chosen), "term").select("row", "term", "times").toArrow()
    vocabulary, column = np.unique(kept["term"].to_numpy().view(np.uint64), return_inverse=True)
    row, value = np.searchsorted(ids, kept["row"].to_numpy()), np.log1p(kept["times"].to_numpy())
    weights = np.zeros(len(vocabulary))
    above = grade[:, None] > np.arange(top)  # whether each threshold is exceeded
    rate = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    cuts = np.log((1 - rate) / rate)
    momentum, speed = np.zeros(len(weights) + top), np.zeros(len(weights) + top)
    for step in range(1, steps + 1):
        scale = np.bincount(row, value * weights[column], len(ids))
        # The chance of a grade is the difference between those of exceeding its two thresholds.
        over = np.hstack([np.ones((len(ids), 1)), _sigmoid(scale[:, None] - cuts), np.zeros((len(ids), 1))])
        slope = over * (1 - over)
        chance = np.maximum(np.take_along_axis(over, grade[:, None], 1) - np.take_along_axis(over, grade[:, None] + 1, 1), 1e-9)[:, 0]
        low, high = (np.take_along_axis(slope, grade[:, None] + k, 1)[:, 0] / chance for k in (0, 1))
        by_cut = np.array([(high[grade == k].sum() - low[grade == k + 1].sum()) for k in range(top)])
        gradient = np.concatenate([-np.bincount(column, value * (low - high)[row], len(weights)) / len(ids) + ridge * weights, -by_cut / len(ids)])
        momentum = 0.9 * momentum + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        move = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights -= move[:len(weights)]
        cuts = np.maximum.accumulate(cuts - move[len(weights):])
    return OrdinalModel(vocabulary, weights, cuts)


def predict(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade of the whole ``text``, and ``grade``, the nearest one.

    A term counts by the logarithm of how often it stands in a text.  A null or empty text
    is judged as one without terms.  Columns of these names in the input are replaced.
    """
    docs = docs.drop("severity", "grade")
    schema = T.StructType([*docs.schema, T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in textcodes.slices(whole):
                codes, owner = _terms(batch)
                scale = np.zeros(batch.num_rows)
                if len(model.terms) and len(codes):
                    place = np.minimum(np.searchsorted(model.terms, codes), len(model.terms) - 1)
                    held = model.terms[place] == codes
                    pairs, times = np.unique(owner[held] * len(model.terms) + place[held], return_counts=True)
                    scale = np.bincount(pairs // len(model.terms), np.log1p(times) * model.weights[pairs % len(model.terms)], batch.num_rows)
                severity = model.expected(scale)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(severity), pa.array(np.rint(severity).astype(np.int32))],
                                                 names=[*batch.schema.names, "severity", "grade"])

    return docs.mapInArrow(releasing(run), schema)
