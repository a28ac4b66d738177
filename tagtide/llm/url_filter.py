"""URL filter: host rules, and gradient-boosted trees on lexical features for the rest.

The features describe the string alone: lengths, depth, digits, the entropy of
its characters, its parameters, and how often URLs with the same host suffix, or
with the most suspicious word of the host, were blocked among the labelled ones.
How words are joined in a host, with hyphens or dots, says nothing about it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.tables import stored

FEATURES = ["url_chars", "host_chars", "host_labels", "depth", "digits", "entropy", "parameters",
            "fragment", "top_rate", "site_rate", "word_rate"]
#: Suffixes with fewer labelled URLs are drawn to the overall rate by this many.
PRIOR = 20
#: Into how many shares the rows of one host are split when the rates of its words are joined to them.
SHARES = 32


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty where the URL is null or has no ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def matched_rule(rules: Sequence[str]) -> Column:
    """The longest rule, like ``example.net/en/``, for ``host`` or a domain above it and the start of ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _with_words(urls: DataFrame) -> DataFrame:
    """Each host of ``urls``, with a row for each of its words; the top-level suffix is none."""
    words = F.split(F.regexp_replace("host", r"\.[^.]*$", ""), r"[^\p{L}]+")
    return urls.select("*", F.explode(F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))).alias("word"))


def _features(urls: DataFrame, rates: list[DataFrame], overall: float) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    count = lambda text, what: F.length(text) - F.length(F.regexp_replace(text, what, ""))
    total = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / total
    entropy = F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0),
                          lambda s, c: s - share(c) * F.log2(share(c)))
    out = urls.withColumns({
        "url_chars": F.length(url), "host_chars": F.length("host"), "host_labels": count(F.col("host"), r"\."),
        "depth": count(F.col("path"), "/"), "digits": count(url, "[0-9]") / total, "entropy": entropy, "parameters": count(url, "[?&]"), "fragment": F.contains(url, F.lit("#")).cast("int"),
        "top": _suffix(1), "site": _suffix(2)})
    *suffixes, words = rates
    for rate, name in zip(suffixes, ("top", "site"), strict=True):
        out = out.join(rate, name, "left")
    worst = _with_words(urls.select("host").distinct()).join(words, "word").groupBy("host").agg(F.max("word_rate").alias("word_rate"))
    # The rows of a very common host are dealt over several tasks; each has the host's rate.
    worst = worst.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    out = out.withColumn("share", F.pmod(F.xxhash64(*urls.columns), F.lit(SHARES)))
    return out.join(worst, ["host", "share"], "left").drop("share").fillna(overall, ["top_rate", "site_rate", "word_rate"])


def _rates(labelled: DataFrame, overall: float) -> list[DataFrame]:
    """The smoothed share of blocked URLs for each top-level suffix, each site and each word in a host."""
    rate = (F.sum("blocked") + PRIOR * overall) / (F.count(F.lit(1)) + PRIOR)
    return [labelled.groupBy(_suffix(k).alias(name)).agg(rate.alias(f"{name}_rate")) for k, name in ((1, "top"), (2, "site"))] + [
        _with_words(labelled).groupBy("word").agg(rate.alias("word_rate"))]


#: The trees, the rates of each top-level suffix, site and word, and the overall rate for those without label.
Model = tuple[GBTClassificationModel | None, list[DataFrame], float]


def train(labelled: DataFrame, max_rows: int = 20_000) -> Model:
    """Learn from ``url``, ``host``, ``path`` and ``blocked``: 0, 1, or null for a URL without label.

    The rates cover all labelled rows.  The trees are fitted on about ``max_rows``
    of them at most, drawn by a hash of the URL.  Without both classes there is no
    model, and ``judge`` gives each URL the one class that was seen.
    """
    labelled = labelled.where("blocked is not null")
    total, overall = labelled.agg(F.count(F.lit(1)), F.avg("blocked")).first()
    total, overall = max(1, total), overall or 0.0
    rates = [stored(x, "rates") for x in _rates(labelled, overall)]
    drawn = stored(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / total))), "urls")
    if drawn.select("blocked").distinct().count() < 2:
        return None, rates, overall
    rows = stored(_features(drawn, rates, overall).select(*FEATURES, F.col("blocked").cast("double").alias("blocked")), "features")
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=12, maxDepth=4, stepSize=0.3, seed=1, maxBins=32)
    return trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)), rates, overall


def judge(pages: DataFrame, rules: dict[str, str], model: Model) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for every row of ``pages``.

    ``rules`` maps a rule to its verdict, ``block`` or ``allow``; the trees decide
    where no rule fits.  A null or empty URL is judged like any other string.
    """
    trees, rates, overall = model
    rows = _features(with_parts(pages.select("page_id", "url")).withColumn("rule", matched_rule([*rules])), rates, overall)
    if trees is None:
        scored = rows.withColumn("block_score", F.col("top_rate"))
    else:
        scored = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
