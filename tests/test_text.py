"""Tokens and hashtags: splitting on U+0020 only, exact hashtags, the letter test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import text as T
from tagtide.operators import hashtags as H

# Expected tokens per text (Java String.split(" ") semantics).
TOKEN_CASES = [
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a\tb\n", ["a\tb\n"]),
    ("", [""]),
    ("  ", []),
    ("a b c", ["a b", "c"]),
]

# Expected counted hashtags per text.
HASHTAG_CASES = [
    ("#Spark #spark #spark,", ["#Spark", "#spark", "#spark,"]),
    ("#a  #a ", ["#a", "#a"]),
    ("# #2024 #日本語 #é", []),
    ("#日本a #café ##a #a#b", ["#日本a", "#café", "##a", "#a#b"]),
    ("mid#word (#a) line\n#b", []),
    ("#a\t#b", ["#a\t#b"]),
    ("#a\n #b\nc #d\re #ok", ["#ok"]),
    ("#a\u2028 #b\u0085 #c\u2029 #x", ["#x"]),
    ("", []),
]


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, text string")


def test_tokens_split_on_space_only(spark):
    df = _texts(spark, [t for t, _ in TOKEN_CASES])
    got = {r.seq: r.toks for r in df.select("seq", T.tokens(F.col("text")).alias("toks")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want


def test_tokenize_positions_are_dense(spark):
    rows = H.tokenize(_texts(spark, ["a  b "])).orderBy("pos").collect()
    assert [(r.pos, r.token) for r in rows] == [(0, "a"), (1, ""), (2, "b")]


def test_hashtags_are_exact_and_latin(spark):
    df = _texts(spark, [t for t, _ in HASHTAG_CASES])
    got = {r.seq: r.tags for r in df.select("seq", T.hashtags(F.col("text")).alias("tags")).collect()}
    for i, (_, want) in enumerate(HASHTAG_CASES):
        assert got[i] == want, HASHTAG_CASES[i][0]


def test_filters_keep_positions(spark):
    tokens = H.tokenize(_texts(spark, ["x #a mid#b #2024 #b"]))
    tags = H.filter_latin(H.filter_hashtags(tokens)).orderBy("pos").collect()
    assert [(r.pos, r.token) for r in tags] == [(1, "#a"), (4, "#b")]


def _brute_hashtags(text: str) -> list[str]:
    tokens = text.split(" ")
    while tokens and tokens[-1] == "":
        tokens.pop()
    if text == "":
        tokens = [""]
    out = []
    for tok in tokens:
        if not tok.startswith("#"):
            continue
        if any("a" <= c.lower() <= "z" and c.isascii() for c in tok) and not any(
                c in "\n\r\u0085\u2028\u2029" for c in tok):
            out.append(tok)
    return out


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab# \t\n\u2028é1,")), max_size=12),
                min_size=1, max_size=20))
def test_direct_hashtags_equal_tokenize_then_filter(spark, texts):
    df = _texts(spark, texts)
    direct = {r.seq: r.tags for r in df.select("seq", T.hashtags(F.col("text")).alias("tags")).collect()}
    staged = H.filter_latin(H.filter_hashtags(H.tokenize(df))).orderBy("seq", "pos").collect()
    by_seq = {}
    for r in staged:
        by_seq.setdefault(r.seq, []).append(r.token)
    for i, text in enumerate(texts):
        assert direct[i] == by_seq.get(i, []) == _brute_hashtags(text)
