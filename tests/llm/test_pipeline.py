"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tagtide.llm import pieces


def test_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = corpus_pipeline.run(spark, sf_small)
    assert 0.5 * docs.count() < got.count() < docs.count() and got.where("not exact").count() == 0


def test_each_stage_takes_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), sf_small).count() == 0


def test_pieces_are_decoded_without_the_texts(spark, monkeypatch):
    # The texts are made up; a text with the pieces' own marker doesn't come back.
    decode, columns = pieces.decode, []
    monkeypatch.setattr(pieces, "decode", lambda encoded, model: columns.extend(encoded.columns) or decode(encoded, model))
    docs = spark.createDataFrame([(1, "en", "a", "two words"), (2, "en", "a", "two▁words"), (3, "en", "a", None), (4, "en", "a", "")],
                                 "doc_id long, lang string, source string, text string")
    got = corpus_pipeline.encode_pieces(spark, docs, "").orderBy("doc_id").collect()
    assert [r["exact"] for r in got] == [True, False, None, True] and "ids" in columns and "text" not in columns
