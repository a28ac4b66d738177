"""The storage half of the load stage: tables of posts and of their authors.

The stream reads typed posts from the transform queue and keeps

- ``posts``: one row per post id, the message that arrived last;
- ``users``: one row per author, the profile in the author's newest post, that
  is the one with the greatest id among the posts that ``posts`` holds.

A replayed old post is an old post, whenever it arrives.  A post may even come
again with another author; the former author's profile is then taken from the
posts that are left.  Messages that are no valid posts go to ``rejects``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.records import POST_FIELDS, SPARK_TYPE, USER_FIELDS
from tagtide.functions.utf8 import decode_utf8
from tagtide.operators import posts as P
from tagtide.sources import fs, topics
from tagtide.sources.keyed import KeyedTable
from tagtide.streaming.batch_query import BatchQuery

USER = f"struct<{','.join(f'{n}:{SPARK_TYPE[k]}' for n, k, _ in USER_FIELDS)}>"
POST_COLUMNS = [n for n, _, _ in POST_FIELDS]
POSTS = ", ".join(f"{n} {SPARK_TYPE[k]}" for n, k, _ in POST_FIELDS) + f", user_id bigint, user {USER}, ingest_ts timestamp, msg_id bigint"


class PostStore:
    """``foreachBatch`` sink that keeps the two tables under ``root`` up to date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.posts = KeyedTable(spark, f"{root}/posts", POSTS, "id", ("ingest_ts", "msg_id"))
        #: A later batch knows all posts of the users it names, so its row is the newer one.
        self.users = KeyedTable(spark, f"{root}/users", f"user_id bigint, user {USER}, batch bigint", "user_id", ("batch",))

    def __call__(self, messages: DataFrame, batch: int) -> None:
        decoded = messages.select("msg_id", "ingest_ts", decode_utf8(F.col("value")).alias("value"))
        checked = P.classify_lines(decoded).persist(StorageLevel.MEMORY_AND_DISK)
        fs.write_once(checked.where(~F.col("valid")).select("msg_id", "ingest_ts", "reason", "field", "value"),
                      self.root, f"{self.root}/rejects/batch-{batch}")
        posts = checked.where("valid").select(*(F.col(f"post.{n}").alias(n) for n in POST_COLUMNS), F.col("post.user.id").alias("user_id"),
                                              F.col("post.user").alias("user"), "ingest_ts", "msg_id")
        # Whose newest post may have changed: authors of the batch, and those its posts had before.
        touched = f"{self.root}/touched/batch-{batch}"
        before = self.posts.read("user_id").join(posts.select("id").distinct(), "id", "left_semi")
        fs.write_once(posts.select("user_id").union(before.select("user_id")).distinct(), self.root, touched)
        self.posts.upsert(posts, batch)
        users = messages.sparkSession.read.schema("user_id bigint").parquet(touched)
        newest = self.posts.read("user_id", "user").join(users, "user_id").groupBy("user_id").agg(F.max_by("user", "id").alias("user"))
        self.users.upsert(users.join(newest, "user_id", "left").select("user_id", "user", F.lit(batch).cast("long").alias("batch")), batch)
        checked.unpersist()

    def read_posts(self) -> DataFrame:
        """The posts table: the typed fields of each post and its ``user_id``."""
        return self.posts.read().select("id", *(n for n in POST_COLUMNS if n != "id"), "user_id")

    def read_users(self) -> DataFrame:
        """The users table: the current profile of each author."""
        return self.users.read().where("user is not null").select("user.*")


def start_store(spark: SparkSession, transform: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> BatchQuery:
    """Store the posts of a stream of messages; started again with the same paths it resumes."""
    writer = (topics.consume(transform, "transform").writeStream.option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return BatchQuery(writer, PostStore(spark, root))
