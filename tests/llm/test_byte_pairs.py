"""Byte-pair ids by dynamic programming against the tokenizers library, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def texts(tokenizer: str) -> list[str]:
    """Runs of few characters, whose merges overlap, and tokens put side by side in any order."""
    rng = random.Random(3)
    pieces = list(byte_pairs.loaded(tokenizer).text_of.values())
    few = ["".join(rng.choice("aaab bcd  eE'st.,-\n12😀éß#<|>") for _ in range(rng.randrange(60))) for _ in range(3000)]
    odd = ["".join(rng.choice(pieces).encode("latin-1").decode("utf-8", "ignore") for _ in range(4)) for _ in range(3000)]
    newer = [f"a{chr(c)}1{chr(c)} {chr(c)}b" for c in (0x88F, 0xA7CE, 0x10940, 0x1C8A)]  # letters of recent Unicode versions
    return [*few, *odd, *newer, "a" * 70_000, "ab " * 50_000, " " * 3000, "a\x00b", "x<|endoftext|>y <|endoftext|>"]


def test_ids_equal_the_library(tokenizer):
    table, cases = byte_pairs.WordTable(byte_pairs.loaded(tokenizer)), texts(tokenizer)
    for text, want in zip(cases, Tokenizer.from_str(tokenizer).encode_batch(cases, add_special_tokens=False), strict=True):
        assert table.encode(text) == array("i", want.ids).tobytes(), text[:80]


def test_query_on_odd_rows(spark, tokenizer, scratch_dir):
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, "one two", None), (4, "é😀 <|endoftext|>", 5), (5, "word " * 200_000, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(f"{scratch_dir}/documents.parquet")
    library, digest = Tokenizer.from_str(tokenizer), lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    got = [tuple(x) for x in queries.byte_pair_round_trip(spark, scratch_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table_and_other_columns(spark, tokenizer):
    docs = spark.createDataFrame([("a b", "kept")], "text string, ids string").withColumn("decoded", F.lit(7))
    out = byte_pairs.decode(byte_pairs.encode(docs, tokenizer), tokenizer)
    assert out.columns == ["text", "ids", "decoded"] and out.first()["decoded"] == "a b"
    assert byte_pairs.encode(docs.where("false"), tokenizer).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with open(queries.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        byte_pairs.PairMerges(file.read())
