"""Tokens, hashtags and hashtag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions import text as T
from tagtide.session import checkpoint_root


def tokenize(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token of ``text_col`` with its 0-based ``pos`` and ``token``."""
    return (texts.select("*", F.posexplode(T.tokens(F.col(text_col))).alias("pos", "token"))
            .withColumn("pos", F.col("pos").cast("bigint"))
            .drop(text_col))


def filter_hashtags(tokens: DataFrame) -> DataFrame:
    """Tokens whose first character is '#'."""
    return tokens.where(T.is_hashtag(F.col("token")))


def filter_latin(tokens: DataFrame) -> DataFrame:
    """Hashtag tokens holding an ASCII letter and no line terminator."""
    return tokens.where(T.is_latin_hashtag(F.col("token")))


def explode_hashtags(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per counted hashtag of ``text_col`` (column ``hashtag``).

    Same rows as tokenize -> filter_hashtags -> filter_latin, but only hashtag
    tokens are ever materialized.
    """
    return (texts.select("*", F.explode(T.hashtags(F.col(text_col))).alias("hashtag"))
            .drop(text_col))


def hashtag_counts(tags: DataFrame) -> DataFrame:
    """Occurrences per exact hashtag (partial aggregation before the shuffle)."""
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def rank_by_count(counts: DataFrame, count_col: str = "n", key_col: str = "hashtag") -> DataFrame:
    """Add a dense, gap-free ``rank`` over all rows: count desc, then key asc.

    A global sort range-partitions the rows; each row's rank is the number of
    rows in earlier partitions plus its place in its own partition.  No single
    task ever holds more than one range, however many distinct keys exist.
    """
    checkpoint_root(counts.sparkSession)
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    sorted_rows = (counts.orderBy(*order)
                   .withColumn("_row_id", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright(F.col("_row_id"), 33))
                   .withColumn("_index", F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)))
                   .checkpoint())
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per sort partition: its size is bounded by the partition count.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn("rank", (F.col("_offset") + F.col("_index") + 1).cast("bigint"))
            .drop("_row_id", "_part", "_index", "_offset"))


def top_k(counts: DataFrame, k: int = 10, count_col: str = "n", key_col: str = "hashtag") -> DataFrame:
    """The ``k`` rows with the largest count, ties by key ascending, ranked 1..k.

    ``orderBy().limit(k)`` keeps k rows per partition before one task merges
    them, so only k rows per partition ever move.
    """
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    best = counts.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
