"""Personal data in texts: patterns, and terms that reveal whose data it is.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Around each
of them, terms are judged by the corpus: the point-wise mutual information of term
and value, relative to the information of the value itself, says which share of the
value's identity the term gives away.  Terms beyond the threshold are removed too,
wherever they stand in a text with that value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtide.llm import textcodes
from tagtide.llm.tables import position_filter, stored, unused
from tagtide.llm.workers import releasing

KINDS = ("email", "ip", "card", "phone", "term")
#: What stands for removed text, in the order of ``KINDS``.
MASKS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[REDACTED]")
#: Terms looked at on each side of a value.
NEAR = 6
#: Positions of the filter that finds the terms to count.
POSITIONS = 1 << 20
#: Counts that a task holds before it sends them on.
FLUSH = 500_000

# A run of the first class that isn't followed by the rest can't begin a match anywhere: it is passed over whole.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TERM = re.compile("[A-Za-z\x80-\U0010ffff]+")

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of each value in code points, in order; kinds number ``KINDS``."""
    out: list[Span] = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _luhn(m[0])]
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping ones, replaced by the mask of its first kind."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], MASKS[kind]]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(docs: DataFrame, disclosure: float = 0.9, least: int = 3) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end; code points, end exclusive) and ``clean_text``.

    A term is removed from the texts with a value when it stands near that value in
    ``least`` different contexts and reveals at least the share ``disclosure`` of
    it.  Exact copies of a passage are one context, and those of a text one text.  A null text has no spans and stays
    null; columns of the two names in the input are replaced.
    """
    docs = docs.drop("spans", "clean_text")
    texts = docs.select(F.col("text").cast("string").alias("text"))
    key, terms = unused("text_key", docs), unused("terms", docs)
    found = _revealing(texts, disclosure, least).groupBy(F.col("text_key").alias(key)).agg(F.collect_set("term").alias(terms))
    joined = docs.withColumn(key, F.xxhash64(F.col("text").cast("string"))).join(found, key, "left").select(*docs.columns, terms)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema, T.StructField("spans", T.ArrayType(span)), T.StructField("clean_text", T.StringType())])
    return joined.mapInArrow(releasing(_clean), schema)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the spans and the clean text; the last column holds the terms to remove."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for whole in batches:
        for batch in textcodes.slices(whole):
            spans, clean = [], []
            for text, terms in zip(batch.column("text").to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                found = pattern_spans(text or "")
                if terms:
                    others = list(_terms(text, found))
                    held = np.isin(_codes([m[0] for m in others]), terms)
                    found = sorted([*found, *((others[k].start(), 4, others[k].end()) for k in np.flatnonzero(held))])
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                clean.append(masked(text, found) if found else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind), pa.array(clean, pa.string())],
                                             names=[*batch.schema.names[:-1], "spans", "clean_text"])


def _revealing(texts: DataFrame, disclosure: float, least: int) -> DataFrame:
    """``text_key`` and ``term``, a code, for each term that reveals a value of that text."""
    texts = texts.where("text is not null").withColumn("text_key", F.xxhash64("text"))
    copies = stored(texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")), "texts")
    total = copies.count()
    near = stored(texts.mapInArrow(releasing(_contexts), "value long, term long, context long, holder long"), "contexts")
    share = 1 - F.log(F.greatest(F.col("term_n") / F.col("both"), F.lit(1.0))) / F.log(F.lit(max(total, 2)) / F.col("value_n") + 1)
    pairs = stored(_likely(near, least, share >= disclosure), "pairs")
    # Filters of fixed size pass the terms in question, and a few others that the join drops.
    counted = _counted(position_filter(pairs, "term", POSITIONS), position_filter(copies.where("copies > 1"), "text_key", POSITIONS))
    once = F.when(F.col("text_key").isNull(), F.sum("n")).otherwise(F.lit(1))
    counts = (texts.mapInArrow(releasing(counted), "term long, text_key long, n long").groupBy("term", "text_key").agg(once.alias("n"))
              .groupBy("term").agg(F.sum("n").alias("term_n")))
    told = stored(pairs.join(counts, "term").where(share >= disclosure).select("value", "term"), "told")
    held = _held(position_filter(told.select(F.col("value").bitwiseXOR(F.col("term")).alias("pair")), "pair", POSITIONS))
    return stored(texts.mapInArrow(releasing(held), "text_key long, value long, term long").distinct()
                  .join(told, ["value", "term"]).select("text_key", "term"), "terms")


def _likely(near: DataFrame, least: int, revealing: Column) -> DataFrame:
    """Pairs of value and term that may be ``revealing``, with ``both`` and ``value_n``.

    The texts that have a term near any value are some of those that hold it.
    If they are already too many, as for usual words, the term reveals nothing
    and need not be counted in all texts.
    """
    pairs = near.groupBy("value", "term").agg(F.countDistinct("context").alias("both")).where(F.col("both") >= least)
    values = near.groupBy("value").agg(F.countDistinct("context").alias("value_n"))
    holders = near.groupBy("term").agg(F.countDistinct("holder").alias("term_n"))
    return pairs.join(values, "value").join(holders, "term").where(revealing).drop("term_n")


def _terms(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """The terms of a text outside its values."""
    at = 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if start > at:
            yield from _TERM.finditer(text, at, start)
        at = max(at, end)


def _held(bits: np.ndarray) -> Callable:
    """Values and terms that stand anywhere in the same text, of the pairs that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits).astype(bool)
        some = wanted.any()
        for whole in batches:
            for batch in textcodes.slices(whole) if some else ():
                keys, values, terms = [], [], []
                for text, key in zip(batch.column("text").to_pylist(), batch.column("text_key").to_pylist(), strict=True):
                    spans = pattern_spans(text)
                    if not spans:
                        continue
                    found = _codes(list({m[0] for m in _terms(text, spans)}))
                    for value in _whole(list({_value(text, span) for span in spans})):
                        held = found[wanted[(found ^ value) & (POSITIONS - 1)]]
                        keys += [key] * len(held)
                        values += [value] * len(held)
                        terms += held.tolist()
                yield pa.RecordBatch.from_pydict({
                    "text_key": pa.array(keys, pa.int64()), "value": pa.array(values, pa.int64()), "term": pa.array(terms, pa.int64())})

    return run


def _value(text: str, span: Span) -> str:
    start, kind, end = span
    return f"{kind}:{text[start:end].lower()}"


def _codes(words: list[str]) -> np.ndarray:
    """Codes of single terms, the same that ``textcodes.words`` gives in a text."""
    return textcodes.words(*textcodes.utf8(pa.array(words, pa.string())), textcodes.LETTERS)[0].view(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms beside each value of a text, with a code of the value and of its surroundings.

    ``holder`` is the text's key, or null for a part of a longer word.
    """
    for batch in batches:
        values, contexts, terms, holders = [], [], [], []
        for text, key in zip(batch.column("text"), batch.column("text_key"), strict=True):
            text = text.as_py()
            spans = pattern_spans(text)
            for span in spans:
                start, _, end = span
                left, right = max(0, start - 30 * NEAR), min(len(text), end + 30 * NEAR)
                near = [*list(_TERM.finditer(text, left, start))[-NEAR:], *list(_TERM.finditer(text, end, right))[:NEAR]]
                near = [m for m in near if all(m.end() <= a or m.start() >= b for a, _, b in spans)]
                for m in near:
                    values.append(_value(text, span))
                    contexts.append(" ".join(x[0] for x in near))
                    terms.append(m[0])
                    part = _TERM.match(text, m.end()) or (m.start() and _TERM.match(text, m.start() - 1))
                    holders.append(None if part else key.as_py())
        yield pa.RecordBatch.from_pydict({
            "value": pa.array(_whole(values)), "term": pa.array(_codes(terms)), "context": pa.array(_whole(contexts)),
            "holder": pa.array(holders, pa.int64())})


def _whole(texts: list[str]) -> np.ndarray:
    """One code for each whole text."""
    codes = textcodes.words(*textcodes.utf8(pa.array(texts, pa.string())), np.ones(256, bool))[0]
    return codes.view(np.int64)


def _counted(bits: np.ndarray, repeated: np.ndarray) -> Callable:
    """How many texts hold each term that passes the filter, summed over a task; those that may have copies are told one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, several = np.unpackbits(bits).astype(bool), np.unpackbits(repeated).astype(bool)
        counts: Counter[tuple[int, int | None]] = Counter()
        for whole in batches:
            for batch in textcodes.slices(whole):
                codes, first, _, _ = textcodes.words(*textcodes.utf8(batch.column("text")), textcodes.LETTERS)
                held = wanted[codes & np.uint64(POSITIONS - 1)]
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[held]
                terms, owner = np.unique(np.stack([codes[held].view(np.int64), owner]), axis=1)
                keys = batch.column("text_key").to_numpy()[owner]
                counts.update(zip(terms.tolist(), pa.array(keys, mask=~several[keys & (POSITIONS - 1)]).to_pylist(), strict=True))
                if len(counts) >= FLUSH:
                    yield _summed(counts)
                    counts.clear()
        yield _summed(counts)

    return run


def _summed(counts: Counter[tuple[int, int | None]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "term": pa.array([term for term, _ in counts], pa.int64()), "text_key": pa.array([key for _, key in counts], pa.int64()),
        "n": pa.array(counts.values(), pa.int64())})
