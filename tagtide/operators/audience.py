"""What posts say about their authors, who uses a hashtag, and which hashtags go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.text import hashtags
from tagtide.operators.posts import last_arrivals
from tagtide.session import checkpoint_root


def audience_profiles(posts: DataFrame, top_hashtags: int = 10) -> DataFrame:
    """One row per author of enriched posts with ``event_ts``.

    Returns ``user_id``, ``posts``, ``last_ts`` and the distinct ``devices``,
    ``langs`` and ``hashtags`` (the most used ones), most frequent first.
    Everything an author used is counted per value before it is gathered, so a
    busy author is a few rows per task, and only the top hashtags are gathered.
    """
    post = F.col("post")
    used = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    values = F.concat(F.array(used("device", post["device"]), used("lang", post["lang"])),
                      F.transform(hashtags(post["text"]), lambda tag: used("hashtag", tag)))
    checkpoint_root(posts.sparkSession)
    counts = (posts.select(post["user"]["id"].alias("user_id"), "event_ts", F.explode(values).alias("used"))
              .groupBy("user_id", "used.kind", "used.value")
              .agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("last_ts")).checkpoint())
    order = Window.partitionBy("user_id").orderBy(F.desc("n"), "value")
    tags = (counts.where("kind = 'hashtag'").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= top_hashtags).drop("place"))

    def listed(kind: str):
        held = F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))
        return F.sort_array(F.collect_list(held))["value"].alias(f"{kind}s")

    return counts.where("kind <> 'hashtag'").unionByName(tags).groupBy("user_id").agg(
        F.sum(F.when(F.col("kind") == "device", F.col("n"))).alias("posts"), F.max("last_ts").alias("last_ts"),
        listed("device"), listed("lang"), listed("hashtag"))


def related_hashtags(texts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags most often used in the same texts as each hashtag.

    Returns ``hashtag``, ``related``, ``n`` (texts with both), ``similarity``
    (``n`` over the texts with at least one of them) and ``rank``.  Each pair is
    counted once, in one direction, and turned round only after the counting.
    """
    tags = texts.select(F.sort_array(F.array_distinct(hashtags(F.col("text")))).alias("tags"))
    uses = tags.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses"))
    pairs = (tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a"))
             .select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    known = (pairs.join(uses.select(F.col("hashtag").alias("a"), F.col("uses").alias("uses_a")), "a")
             .join(uses.select(F.col("hashtag").alias("b"), F.col("uses").alias("uses_b")), "b")
             .withColumn("similarity", F.col("n") / (F.col("uses_a") + F.col("uses_b") - F.col("n"))))
    way = lambda x, y: F.struct(F.col(x).alias("hashtag"), F.col(y).alias("related"))
    order = Window.partitionBy("hashtag").orderBy(F.desc("similarity"), "related")
    return (known.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"), "n", "similarity")
            .select("way.*", "n", "similarity").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("bigint")))


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """How far each hashtag gets: ``hashtag``, ``posts``, ``authors``, ``reach``, ``top_author_posts``.

    ``reach`` sums the followers of the authors who used it, each counted once
    with the number in the author's newest post.  ``top_author_posts`` is how many
    of the posts the busiest of them made, which shows a hashtag that one account
    drives.  Of a post that came several times the last arrival counts.  Uses are
    counted per hashtag and author before anything is joined, so a busy author is
    one row per hashtag.
    """
    checkpoint_root(posts.sparkSession)
    user = F.col("post.user")
    known = last_arrivals(posts, user["id"].alias("user_id"), user["followersCount"].alias("followers"),
                          F.array_distinct(hashtags(F.col("post.text"))).alias("tags")).checkpoint()
    followers = known.groupBy("user_id").agg(F.max_by("followers", "id").alias("followers"))
    uses = known.select("user_id", F.explode("tags").alias("hashtag")).groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return uses.join(followers, "user_id").groupBy("hashtag").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"), F.sum("followers").alias("reach"),
        F.max("n").alias("top_author_posts"))


def profile_history(posts: DataFrame) -> DataFrame:
    """Every version of every author's profile, and the posts it holds for.

    A version is an unbroken run of an author's posts, by id, with equal profiles.
    Returns ``user_id``, ``from_id`` (its first post), ``until_id`` (the first post
    of the next version, null for the current one) and the profile's other fields.

    Posts are ranged by author and id, so those of a busy author lie in several
    parts.  Runs are found in each part, and one row per author and part then
    tells which run only carries on the one before and where a part's last run
    ends.
    """
    checkpoint_root(posts.sparkSession)
    known = last_arrivals(posts, F.col("post.user").alias("user")).select(F.col("user.id").alias("user_id"), "id", "user")
    parts = known.repartitionByRange("user_id", "id").withColumn("part", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("user_id", "part").orderBy("id")
    starts = F.row_number().over(inside) == 1
    runs = (parts.withColumn("first", starts).withColumn("changed", starts | ~F.col("user").eqNullSafe(F.lag("user").over(inside)))
            .where("changed").withColumn("next", F.lead("id").over(inside)))
    edges = runs.groupBy("user_id", "part").agg(
        F.max_by(F.struct("user"), "id")["user"].alias("last"), F.min_by(F.struct("id", "user", "next"), "id").alias("run"))
    across = Window.partitionBy("user_id").orderBy("part")
    carried = F.coalesce(F.lag("part").over(across).isNotNull() & F.col("run.user").eqNullSafe(F.lag("last").over(across)), F.lit(False))
    seams = (edges.withColumn("carried", carried)
             .withColumn("begins", F.when(F.col("carried"), F.col("run.next")).otherwise(F.col("run.id")))
             .withColumn("after", F.first("begins", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)))
             .where("carried or after is not null").select("user_id", "part", "carried", "after"))
    profile = [F.col(f"user.{name}") for name in posts.schema["post"].dataType["user"].dataType.names if name != "id"]
    return (runs.join(seams, ["user_id", "part"], "left").where("not (first and coalesce(carried, false))")
            .select("user_id", F.col("id").alias("from_id"), F.coalesce("next", "after").alias("until_id"), *profile))
