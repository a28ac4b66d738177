"""Corpus operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm import (
    decontamination,
    jaccard_join,
    language_id,
    personal_data,
    pieces,
    queries,
    sharding,
    textcodes,
    token_files,
    toxicity,
    url_filter,
    vector_links,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, root string"
RNG = random.Random(7)
WORDS = [f"{a}{b}" for a in "ka lo mi ne ru".split() for b in "ban dor fel gis hum jet".split()]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, and columns with names that the operators use themselves."""
    base = [prose(60) for _ in range(12)]
    texts = [None, "", "  \n", "One", "one", "é" * 3000, "a\x00b  c ", *base, base[0], base[0].upper()]
    for text in base[:4]:
        for _ in range(6):
            words = text.split()
            for _ in range(RNG.randrange(4)):
                words[RNG.randrange(60)] = "new"
            texts.append(" ".join(words))
    rows = [(i, t, "xx" if i % 2 else None, None, None, 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def plain_groups(rows: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a], changed = root[b], True
    return {(k, len(s), root[k]) for k, s in sets.items()}


def test_near_duplicates(docs):
    got = {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == plain_groups([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert jaccard_join.near_duplicates(docs.where("false")).count() == 0


def test_copies_of_a_text_are_spread_over_the_buckets():
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([*range(799), None], pa.int64()), "text": [prose(20)] * 400 + [""] * 400})
    sent = pa.Table.from_batches(jaccard_join._describe(5, 0.3, 8)([batch])).to_pylist()
    sizes = [sum(r["bucket"] == k and r["size"] is not None for r in sent) for k in range(8)]
    assert sum(sizes) == 800 and max(sizes) < 200


def test_pieces_round_trip(docs):
    with open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.decode(pieces.encode(docs, model), model).collect():
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["ids"])
    spaced = [None, "", " ", "  ", "a ", " a  b", "▁", "a▁▁b", "\n a\n", "   ", "a" * 100 + "  " + "b" * 100]
    table = pieces.ChunkTable(library)
    for _ in range(2):
        assert table.encode(pa.array(spaced, pa.string())).to_pylist() == [library.encode(x or "") for x in spaced]


def test_token_files(spark, docs):
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_str(spec)
    marked = docs.limit(1).selectExpr("100L doc_id", "'one<|endoftext|> two <|endoftext|>' text", *docs.columns[2:])
    docs = docs.union(marked)
    files = token_files.write(docs, spec, length=64)
    start = 0
    read = {r["doc_id"]: r for r in token_files.read(spark, files).collect()}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        assert (read[row["doc_id"]]["start"], np.frombuffer(read[row["doc_id"]]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_shards(docs):
    repeated = docs.union(docs.withColumn("doc_id", F.lit(3))).union(docs.withColumn("doc_id", F.lit(3)))
    got = sharding.balanced_shards(repeated, 4).collect()
    shards = {k: [r for r in got if r["shard"] == k] for k in range(4)}
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert len(got) == 3 * docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    assert all(sorted(r["slot"] for r in rows) == [*range(len(rows))] for rows in shards.values())
    assert all(r["text_crc32"] == zlib.crc32(b"") for r in got if r["size"] == sharding.ROW_BYTES)
    assert sharding.balanced_shards(docs.where("false"), 4).count() == 0


def test_shards_hold_whole_documents_in_order(spark, docs, scratch_dir):
    folder = os.path.join(scratch_dir, "shards")
    got = sharding.balanced_shards(docs, 4, folder=folder).orderBy("shard", "slot").collect()
    whole = sorted(tuple(r) for r in docs.select("doc_id", "text", "lang", "root").collect())
    assert [(r["doc_id"], r["text"], r["lang"], r["root"]) for r in got] == whole
    for k in range(4):
        files = spark.read.parquet(f"{folder}/shard={k}")
        assert files.columns == docs.columns
        assert {(r["doc_id"], r["text"]) for r in files.collect()} == {(r["doc_id"], r["text"]) for r in got if r["shard"] == k}


def test_language_grams_take_little_memory():
    """Tasks that run side by side each hold the n-grams of one slice of their texts."""
    batch = pa.RecordBatch.from_pydict({"text": [prose(400) for _ in range(2000)]})
    tracemalloc.start()
    for part in textcodes.slices(batch):
        codes, _ = language_id.grams_of(part)
        assert len(language_id.positions(codes)) == language_id.HASHES
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 4_000_000 and peak < 40_000_000


def test_url_rules(spark):
    urls = [None, "", "no url", "HTTP://A.Example.NET/en/x?y#z", "http://example.net", "http://badexample.com/de/", "http://x.org/fr/?a",
            "http://a.com/b://c.net/"]
    pages = url_filter.with_parts(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"))
    got = {r[0]: tuple(r[1:]) for r in pages.select("page_id", "host", "path", url_filter.matched_rule([*queries.SITE_RULES])).collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.example.net", "/en/x", "example.net/en/"),
                   4: ("example.net", "", None), 5: ("badexample.com", "/de/", None), 6: ("x.org", "/fr/", "org/fr/"), 7: ("a.com", "/b://c.net/", None)}


def test_url_trees_learn(spark):
    urls = [(i, f"http://{'win-big-' if i % 3 == 0 else 'page'}{i}.com/{i}", int(i % 3 == 0)) for i in range(300)]
    rows = url_filter.with_parts(spark.createDataFrame(urls, "page_id long, url string, blocked int"))
    judged = url_filter.judge(rows.where("page_id >= 200"), {}, url_filter.train(rows.where("page_id < 200")))
    assert all((r["verdict"] == "block") == (r["page_id"] % 3 == 0) for r in judged.collect())


def test_url_rates_cover_all_labelled_rows(spark):
    urls = [(i, f"http://www.site{i % 400}.com/{i}", int(i % 400 < 100)) for i in range(4000)]
    rows = url_filter.with_parts(spark.createDataFrame([*urls, (4000, "http://unclear.org/", None)], "page_id long, url string, blocked int"))
    _, (_, sites, _), overall = url_filter.train(rows, max_rows=200)
    assert overall == 0.25 and {(r["site"], r["site_rate"] > overall) for r in sites.collect()} == {(f"site{k}.com", k < 100) for k in range(400)}


def test_pages_of_unwanted_kinds_are_blocked(spark, scratch_dir):
    # The hosts are invented.
    names = ["casino-win", "free-bets", "cheap-pills", *(f"plain{k}" for k in range(12))]
    urls = [f"http://{name}.example.{top}/{lang}/{k}" for name in names for top in ("com", "org", "net") for lang in ("en", "fr") for k in range(5)]
    spark.createDataFrame([*enumerate(urls)], "page_id long, url string").write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    judged = queries.page_verdicts(spark, scratch_dir).where("rule is null").collect()
    assert len(judged) == 15 * 15 and all((r["verdict"] == "block") == ("-" in r["host"]) for r in judged)


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    rows, k = [(0, None, 1), (1, [0.0] * 16, 1), (2, [float("nan")] * 16, 1), (3, [1.0, None] * 8, 1)], 4
    for _ in range(150):
        center = rng.normal(size=16)
        for _ in range(rng.integers(1, 6)):
            rows.append((k, (center + rng.normal(size=16) * 0.05).tolist(), None if k % 50 == 0 else k % 2))
            k += 1
    rows.append((k, rows[20][1], rows[20][2]))
    got = {r["vec_id"]: r for r in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows[4:] if r[2] is not None]
    unit = np.array([r[1] for r in good], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    want = near.sum(1) - 1
    found = np.array([got[r[0]]["n_links"] for r in good])
    assert len(got) == len(rows) and (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(4))


def test_vector_links_in_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 64)).astype(np.float32)
    vectors[::3] = vectors[0] + rng.normal(size=(2000, 64)) * 0.1
    frame = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vector_links.linked_vectors(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[k]["n_links"] for k in range(6000)])
    assert want.sum() > 3_000_000 and (found <= want).all() and found.sum() >= 0.99 * want.sum()
    assert {got[k]["component_id"] for k in range(0, 6000, 3)} == {0}


@pytest.mark.parametrize("group", [0, 0.9])
def test_vector_links_where_all_point_the_same_way(spark, group):
    """Mean cosine 0.92, or one group of near copies with nine tenths of all rows: no links are lost, and few lists are long."""
    rng = np.random.default_rng(6)
    n = 3000
    if group:
        vectors = rng.normal(size=(n, 64))
        vectors[:int(group * n)] = vectors[0] + rng.normal(size=(int(group * n), 64)) * 0.1
    else:
        vectors = np.full(64, 1.0) + rng.normal(size=(n, 64)) * 0.295
        vectors[1::4] = vectors[::4] + rng.normal(size=(n // 4, 64)) * 0.13
    frame = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vector_links.linked_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[k] for k in range(n)])
    assert want.sum() >= n // 2 and (found <= want).all() and found.sum() >= 0.98 * want.sum()


def test_contaminated(spark):
    items = [(i, prose(30)) for i in range(8)] + [(8, None), (9, "")]
    edited = items[1][1].split()
    edited[5], edited[17] = "other", "words"
    del edited[25]
    texts = [f"{prose(40)} {items[0][1].upper()}! {prose(40)}", f"{prose(400)} {' '.join(edited)}", *(prose(300) for _ in range(20)), None, ""]
    got = decontamination.contaminated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1)}
    assert {r["doc_id"]: r["score"] for r in got}[0] == 1


def test_contaminated_by_many_copies_of_an_edited_item(spark):
    items = [(i, prose(38)) for i in range(3)]
    edited = " ".join("other" if k % 5 == 4 else word for k, word in enumerate(items[0][1].split()))
    texts = [f"{prose(40)} {edited} {prose(40)}" for _ in range(30)]
    got = decontamination.contaminated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, 0) for i in range(30)}


def test_alignment_equals_the_full_table():
    for _ in range(200):
        a, b = ([RNG.randrange(4) for _ in range(RNG.randrange(1, 9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if x == y else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert decontamination.alignment(np.array(a), np.array(b))[0] == table.max()


def test_personal_data(spark):
    # All values are invented.
    plain = "mail a.b@c-d.example.org, ip 10.0.0.7, card 4111 1111 1111 1111, call +49 (30) 1234567."
    texts = [plain, "300.1.1.1 4111 1111 1111 1112 a@b +12", None, "", "x@" * 5000, "9" * 50_000]
    texts += [f"{prose(8)} secretary Zulmira writes from box@site.example.com on {prose(8)}" for _ in range(5)]
    got = personal_data.sanitise(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[0]["clean_text"] == "mail [EMAIL], ip [IP], card [CARD], call [PHONE]."
    assert [r["spans"] for r in got[1:6]] == [[]] * 5 and [r["clean_text"] for r in got[1:6]] == texts[1:6]
    assert all("Zulmira" not in r["clean_text"] and "[EMAIL]" in r["clean_text"] for r in got[6:])


def test_personal_data_in_copies_and_far_from_the_value(spark):
    # The name and the address are invented.
    told = [f"{prose(8)} secretary Zulmira writes from box@site.example.com on {prose(8)}" for _ in range(5)]
    texts = [*told * 4, f"Zulmira {prose(60)} box@site.example.com", "Zulmira", *(prose(20) for _ in range(400))]
    got = personal_data.sanitise(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert all("Zulmira" not in r["clean_text"] and "[EMAIL]" in r["clean_text"] for r in got[:21])
    assert got[20]["clean_text"].startswith("[REDACTED] ") and [r["clean_text"] for r in got[21:]] == texts[21:]


def test_personal_data_removes_short_names_and_keeps_other_columns(spark):
    # The name and the address are invented.
    texts = [f"{prose(8)} Bo Li at box@site.example.com {prose(8)}" for _ in range(5)] + [f"{prose(20)} at {prose(9)}" for _ in range(400)]
    rows = [(k, f"key {k}", [k], text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text_key string, _terms array<int>, text string").withColumn("terms", F.lit("x"))
    got = personal_data.sanitise(docs).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == rows and {r["terms"] for r in got} == {"x"}
    assert all("[REDACTED] [REDACTED] at [EMAIL]" in r["clean_text"] for r in got[:5])
    assert [r["clean_text"] for r in got[5:]] == texts[5:]
    assert personal_data.sanitise(docs.where("false")).count() == 0


def test_personal_data_counts_only_what_may_reveal_a_value(spark):
    # The name and the addresses are invented.
    texts = [f"{prose(8)} Zulmira writes from box@site.example.com {prose(8)}" for _ in range(5)]
    texts += [f"{prose(8)} anyone writes from user{k % 100}@site.example.com {prose(8)}" for k in range(500)]
    docs = spark.createDataFrame([*enumerate(texts)], "text_key long, text string")
    near = docs.mapInArrow(personal_data._contexts, "value long, term long, context long, holder long")
    pairs = personal_data._likely(near, 3, F.col("term_n") <= 2 * F.col("both")).collect()
    assert [(r["term"], r["both"], r["value_n"]) for r in pairs] == [(personal_data._codes(["Zulmira"])[0], 5, 5)]


def test_personal_data_sums_the_texts_of_a_task():
    texts = [f"Zulmira {prose(2000)}" for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "text_key": pa.array(range(200), pa.int64())})
    assert len([*textcodes.slices(batch)]) > 3
    term = int(personal_data._codes(["zulmira"])[0])
    bits, repeated = np.zeros(personal_data.POSITIONS, bool), np.zeros(personal_data.POSITIONS, bool)
    bits[term % personal_data.POSITIONS] = repeated[7] = True
    counted = personal_data._counted(np.packbits(bits), np.packbits(repeated))
    got = [tuple(r.values()) for part in counted(iter([batch, batch])) for r in part.to_pylist()]
    assert sorted(got, key=str) == [(term, 7, 2), (term, None, 398)]


def test_toxicity(spark):
    # The insults are stand-ins; nothing here is taken from real texts.
    rows = []
    for i in range(300):
        grade = i % 3 if i % 4 == 0 else 0
        rows.append((i, " ".join([prose(30), *["vile"] * grade, *["fool"] * grade]), grade))
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit(toxicity.sample(frame.select("doc_id", "text"), frame.select("doc_id", "grade")))
    got = toxicity.predict(frame.withColumnRenamed("grade", "want"), model).collect()
    assert np.mean([r["grade"] == r["want"] for r in got]) > 0.97 and all(model.cuts == np.sort(model.cuts))
    empty = frame.where("false")
    none = toxicity.fit(toxicity.sample(empty, empty))
    assert toxicity.predict(frame, none).agg(F.max("severity")).first()[0] < 0.01


def test_languages(spark, sf_small):
    got = queries.document_languages(spark, sf_small).join(
        spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang", "text"), "doc_id").where("held_out and lang is not null")
    known = got.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in language_id.predict(odd, language_id.fit(odd.selectExpr("text", "'a' lang"))).collect()} == {"und"}


def test_two_hundred_languages(spark):
    """Made-up languages, each with its own words; one text of each is held out."""
    rng = random.Random(8)
    speech = {f"l{k}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for k in range(200)}
    rows = [(lang, " ".join(rng.choices(words, k=40))) for lang, words in speech.items() for _ in range(3)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    new = spark.createDataFrame([(lang, " ".join(rng.choices(words, k=30))) for lang, words in speech.items()], "lang string, text string")
    got = language_id.predict(new, language_id.fit(frame)).collect()
    assert len(got) == 200 and all(r["lang"] == r["lang_pred"] for r in got)


def test_url_filter_judges_words_not_hyphens(spark):
    """Made-up URLs: half of all wanted and unwanted hosts have a hyphen; the judged hosts are new."""
    rng, rows = random.Random(4), []
    for i in range(3000):
        bad, join = i % 3 == 0, "-" if i % 2 else ""
        host = f"{rng.choice(['casino', 'pills', 'bets'] if bad else WORDS)}.{rng.choice(WORDS)}{join}{rng.choice(WORDS)}.com"
        rows.append((i, f"https://{host}/{'win/' * (3 * bad)}{rng.randrange(999)}{'?a=1&b=2' * bad}", int(bad)))
    frame = spark.createDataFrame(rows, "page_id long, url string, blocked int")
    model = url_filter.train(url_filter.with_parts(frame))
    new = ["https://casino.plain.com/win/win/win/7?a=1&b=2", "https://my-casino.other.com/win/win/win/1?a=1&b=2", "https://new-york.site.com/5", "https://www.red-cross.org/12",
           None, ""]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(new)), "page_id long, url string"), {}, model).orderBy("page_id").collect()
    assert [x["verdict"] for x in got][:4] == ["block", "block", "allow", "allow"] and len(got) == len(new)
    assert url_filter.judge(frame.where("false"), {}, model).count() == 0
