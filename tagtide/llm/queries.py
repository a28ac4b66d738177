"""Queries that apply each corpus operator to its whole table.

Each takes the session and the folder with one Parquet table per input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import (
    byte_pairs,
    decontamination,
    jaccard_join,
    language_id,
    personal_data,
    pieces,
    sharding,
    token_files,
    toxicity,
    url_filter,
    vector_links,
)
from tagtide.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of documents that share three quarters of their five-word runs."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them, as digests."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = pieces.encode(docs, model)
    return pieces.decode(ids.drop("text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's byte-pair ids and the text decoded from them, as digests."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    ids = byte_pairs.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return byte_pairs.decode(ids.drop("text"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the Arrow files of token ids, read back from them."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = token_files.write(read_table(spark, tables_dir, "documents"), tokenizer)
    return token_files.read(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), filters).select(
        "doc_id", "held_out", "lang_pred", "score", "n_grams")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in forty shards of near-equal bytes, read back from them."""
    return sharding.balanced_shards(read_table(spark, tables_dir, "documents"), 40).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


#: What the site rules say; the longest rule that fits a URL wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Kinds of unwanted sites and the usual words in their host names; they label URLs for training only.
UNWANTED_HOST_WORDS = {
    "gambling": "casino casinos bet bets betting gambling jackpot lottery poker roulette slots",
    "pharmacy": "cialis meds pharmacy pill pills viagra",
    "adult": "adult adults escort escorts porn sex xxx",
    "advertising": "ad ads adserver advert adverts banner banners popup popups",
    "spam": "spam spammer clickbait",
}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to block or allow each page, by its URL alone."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rule = url_filter.matched_rule([*SITE_RULES])
    words = "|".join(" ".join(UNWANTED_HOST_WORDS.values()).split())
    # Other hosts are clean only where a rule allows them.  A rule that blocks a whole site or language doesn't
    # tell what unwanted URLs look like, so those URLs have no label, as unclear hosts have none.
    blocked = F.when(F.col("host").rlike(rf"\b({words})\b"), 1).when(rule.isin([k for k, v in SITE_RULES.items() if v == "allow"]), 0)
    labelled = url_filter.with_parts(pages.where("url is not null")).withColumn("blocked", blocked)
    return url_filter.judge(pages, SITE_RULES, url_filter.train(labelled))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near duplicates of the same label."""
    return vector_links.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of it."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    kinds = personal_data.KINDS[:4]
    found = personal_data.sanitise(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), F.sha2(F.coalesce("clean_text", F.lit("")), 256).alias("clean_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected toxicity: 0 none, 1 toxic, 2 severely toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit(toxicity.graded(toxicity.sample(docs, labels)))
    return toxicity.predict(docs, model).select("doc_id", "severity", "grade", (F.col("severity") >= 0.4).alias("toxic"))
