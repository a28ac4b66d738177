"""Accounts ranked by who mentions them.

An account passes its score on to the accounts it mentions, and one that mentions
nobody passes it on to all evenly (PageRank; Brin and Page, 1998).  What goes to
all evenly only scales the scores, so it is left out while scores travel along the
mentions, and made up for at the end by scaling them to a sum of 1.  Scores then
travel only as far as chains of mentions reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagtide.operators.posts import last_arrivals
from tagtide.session import work_dir

# An '@' that no letter, digit or underscore precedes, and the name after it.
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def influential_accounts(posts: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``account`` (lower case), ``mentions`` (posts by others that mention it) and ``score``, which sum to 1.

    Accounts are the authors and all names they mention.  ``passed_on`` is the
    share of its score that an account passes on; the rest is spread evenly.
    Rounds end when what still travels is below the share ``tolerance`` of all
    scores.  Of a post that came several times the last arrival counts; an author
    who mentions the own name passes nothing on by it.
    """
    spark = posts.sparkSession
    root = work_dir(spark, "influence")
    names = F.array_distinct(F.transform(F.regexp_extract_all("post.text", F.lit(MENTION), 1), F.lower))
    last_arrivals(posts, F.lower("post.user.screenName").alias("author"), names.alias("names")).write.parquet(f"{root}/posts")
    known = spark.read.parquet(f"{root}/posts")
    pairs = (known.select("author", F.explode("names").alias("account")).where("author <> account")
             .groupBy("author", "account").agg(F.count(F.lit(1)).alias("n")))
    given = pairs.groupBy("author").agg(F.sum("n").alias("total"))
    pairs.join(given, "author").withColumn("share", F.col("n") / F.col("total")).write.parquet(f"{root}/mentions")
    mentions = spark.read.parquet(f"{root}/mentions")
    accounts = known.select(F.explode(F.concat(F.array("author"), "names")).alias("account")).distinct()

    def travel(moved: DataFrame, turn: int) -> float:
        """Write what each account is given in one round; returns its sum."""
        seen = Observation()
        moved.observe(seen, F.sum("score").alias("sum")).write.parquet(f"{root}/scores/turn={turn}")
        return seen.get["sum"] or 0.0

    turn, total = 0, travel(accounts.withColumn("score", F.lit(1.0)), 0)
    left = total
    while left * passed_on > tolerance * (1 - passed_on) * total:
        here = spark.read.schema("account string, score double").parquet(f"{root}/scores/turn={turn}").withColumnRenamed("account", "author")
        turn += 1
        left = travel(here.join(mentions, "author").groupBy("account").agg(
            F.sum(F.col("score") * F.col("share") * passed_on).alias("score")), turn)
        total += left
    scores = spark.read.schema("account string, score double").parquet(f"{root}/scores").groupBy("account").agg(F.sum("score").alias("score"))
    named = mentions.groupBy("account").agg(F.sum("n").alias("mentions"))
    return scores.join(named, "account", "left").select(
        "account", F.coalesce("mentions", F.lit(0)).alias("mentions"), (F.col("score") / total).alias("score"))
