"""Prepare a corpus of documents for language-model training.

    python -c "import corpus_pipeline as p; from tagtide.session import build_session; p.run(build_session(), 'TABLES').write.parquet('OUT')"

``STAGES`` run in order, each on what the one before it kept.  Each takes the
session, the documents and the folder of the other tables; all but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import decontamination, jaccard_join, language_id, personal_data, pieces
from tagtide.llm.queries import tokenizer_file
from tagtide.llm.tables import stored
from tagtide.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a language: null ones and those without a letter."""
    filters = language_id.fit(docs)
    return language_id.predict(docs, filters).where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Repeated rows are one document; rows without an id are never compared.
    """
    groups = jaccard_join.near_duplicates(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark`` or an edited copy of one."""
    leaks = decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal whose it is, with the name of its kind."""
    clean = personal_data.sanitise(docs)
    return clean.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(docs.schema["n_chars"].dataType)}
                             ).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Written in between: one stage with both steps would need twice as many Python workers at a time.
    # A digest stands for the text from there on, so that no task holds a batch of texts beside the decoded ones.
    encoded = pieces.encode(docs.select("doc_id", "lang", "source", "text"), model)
    encoded = stored(encoded.withColumn("digest", F.sha2("text", 256)).drop("text"), "ids")
    return pieces.decode(encoded, model).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
