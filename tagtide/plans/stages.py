"""Stage jobs between the queues, and the pipelines that chain them.

    feed -> ingest -> [extract] -> transform -> [transform] -> load -> [load] -> trending
               |
               +-> archive (gzip chunks)

Queues are file-backed topics (``tagtide.sources.topics``).  A stage job
(``transform_stage``, ``load_stage``) reads a topic and writes its output
topic under a work folder.  The batch chains (``publish_stages``,
``end_to_end``) classify each message once and write every stage's topic,
the rejects and the leaderboard from that one classification; the streaming
forms in ``tagtide.streaming`` run the stages as separate resumable queries.
A message keeps the arrival time it had on the extract queue through every
stage, so the leaderboard times posts by their arrival, as the running jobs do.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.timefmt import parse_created_at
from tagtide.functions.utf8 import decode_utf8, encode_utf8, is_valid_utf8
from tagtide.operators import posts as P
from tagtide.plans import batches as BJ
from tagtide.plans import trending as TR
from tagtide.session import work_dir
from tagtide.sources import archive, fs, topics
from tagtide.sources.tables import read_table, spread

EXTRACT, TRANSFORM, LOAD = "extract", "transform", "load"


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage queues' messages."""
    return read_table(spark, tables_dir, "topic_messages")


def topic_consume_job(spark: SparkSession, tables_dir: str, queue: str = EXTRACT) -> DataFrame:
    """Messages of one queue, from every producer: (msg_id, value, ingest_ts)."""
    return topics.consume(topic_messages(spark, tables_dir), queue).select("msg_id", "value", "ingest_ts")


def payload_utf8_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body decoded as UTF-8 with replacement: (msg_id, text, valid)."""
    messages = topic_messages(spark, tables_dir)
    return messages.select("msg_id", decode_utf8(F.col("value")).alias("text"),
                           is_valid_utf8(F.col("value")).alias("valid"))


def topic_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route messages by their key and write them partitioned by queue: (msg_id, queue)."""
    routed = topics.route(topic_messages(spark, tables_dir).select("msg_id", "routing_key"),
                          read_table(spark, tables_dir, "queue_bindings"))
    out = f"{work_dir(spark, 'route')}/queues"
    routed.select("msg_id", "queue").write.partitionBy("queue").parquet(out)
    return spark.read.schema("msg_id bigint, queue string").parquet(out)


def queue_depths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per bound queue plus the unrouted count: (queue, messages)."""
    return topics.queue_depths(topic_messages(spark, tables_dir).select("routing_key"),
                               read_table(spark, tables_dir, "queue_bindings"))


# ---------------------------------------------------------------- stages

def transform_stage(extract: DataFrame, root: str, producer: str = "transformer",
                    batch_id: int | None = None, on_error: str = "quarantine") -> tuple[str, str]:
    """Formalize and enrich extract messages; publish typed posts, quarantine rejects.

    Valid posts go to the transform topic as typed JSON with their device;
    every other message goes to ``root/rejects`` with its reason and field.
    With a ``batch_id`` (a stream's micro-batch) the posts go on the transform
    queue of ``root`` as one batch, and what an earlier attempt of that batch
    published is kept.
    A ``fallback_ts`` column times posts whose ``createdAt`` can't be read.
    With ``on_error="fail"`` the first rejected message fails the job instead.
    Returns (transform topic root, rejects path).
    """
    decoded = extract.withColumn("body", decode_utf8(F.col("value")))
    # Both outputs come from one classification; keep it for the second write.
    checked = P.enrich_device(P.classify_lines(decoded, "body"))
    if on_error == "fail":
        checked = P.fail_on_reject(checked)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    rejects_path = f"{root}/rejects"
    keyed = "" if batch_id is None else f"/batch_id={batch_id}"
    rejects = checked.where(~F.col("valid")).select("msg_id", "ingest_ts", "reason", "field", F.col("body").alias("value"))
    if keyed:
        fs.write_once(rejects, root, rejects_path + keyed)
    else:
        rejects.write.mode("append").parquet(rejects_path)
    created = parse_created_at(F.col("post.createdAt"))
    if "fallback_ts" in extract.columns:
        created = F.coalesce(created, "fallback_ts")
    posts = (checked.where(F.col("valid"))
             .select("msg_id", "ingest_ts", created.alias("event_ts"),
                      encode_utf8(P.typed_to_json(F.col("post"))).alias("value")))
    topic_root = f"{root}/topics"
    if keyed:
        topics.publish_batch(topics.envelope(posts, TRANSFORM, producer), root, TRANSFORM, producer, batch_id)
    else:
        topics.publish(topics.envelope(posts, TRANSFORM, producer), topic_root, producer)
    checked.unpersist()
    return topic_root, rejects_path


def transform_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the transform stage publishes for the extract queue: (msg_id, json), one typed post per valid message."""
    extract = spread(topics.consume(topic_messages(spark, tables_dir), EXTRACT).select(
        "msg_id", decode_utf8(F.col("value")).alias("value")))
    posts = P.enrich_device(P.classify_lines(extract)).where(F.col("valid"))
    return posts.select("msg_id", P.typed_to_json(F.col("post")).alias("json"))


def text_records_json(texts: DataFrame) -> DataFrame:
    """Text records as message bodies: ``{"text": ...}`` encoded as UTF-8."""
    return texts.withColumn("value", encode_utf8(F.to_json(F.struct("text"))))


def load_stage(transform: DataFrame, root: str, producer: str = "loader") -> str:
    """Reduce transform messages to text records and publish them to the load topic."""
    texts = TR.text_records(transform).select("msg_id", "ingest_ts", "event_ts", "text")
    topic_root = f"{root}/topics"
    topics.publish(topics.envelope(text_records_json(texts), LOAD, producer), topic_root, producer)
    return topic_root


def load_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records of the transform queue, published to the load topic: (msg_id, text)."""
    transform = spread(topics.consume(topic_messages(spark, tables_dir), TRANSFORM))
    root = work_dir(spark, "load")
    topic_root = load_stage(transform, root)
    published = topics.read_topic(spark, topic_root, ["loader"])
    return published.select("msg_id", F.get_json_object(decode_utf8(F.col("value")), "$.text").alias("text"))


def extract_queue_trending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard over the extract queue carried through transform and load."""
    extract = spread(topics.consume(topic_messages(spark, tables_dir), EXTRACT)
                     .select("msg_id", "ingest_ts", decode_utf8(F.col("value")).alias("value")))
    return publish_stages(extract, work_dir(spark, "extract-trending"))


# ---------------------------------------------------------------- ingest

def publish_lines(lines: DataFrame, topic_root: str, producer: str = "live", mode: str = "append") -> str:
    """Publish raw lines to the extract topic: one persistent message per line.

    ``event_ts`` is the parsed createdAt of valid posts, else null.
    """
    checked = P.classify_lines(lines.select("seq", "ingest_ts", "value"))
    messages = checked.select(
        F.col("seq").alias("msg_id"),
        encode_utf8(F.col("value")).alias("value"),
        "ingest_ts",
        F.when(F.col("valid"), parse_created_at(F.col("post.createdAt"))).alias("event_ts"))
    return topics.publish(topics.envelope(messages, EXTRACT, producer), topic_root, producer, mode)


def topic_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feed to the extract topic and read it back."""
    root = work_dir(spark, "publish")
    publish_lines(spread(read_table(spark, tables_dir, "feed_lines")), f"{root}/topics")
    published = topics.read_topic(spark, f"{root}/topics", ["live"])
    return published.select(F.col("msg_id").alias("seq"), "routing_key", "value", "ingest_ts", "event_ts")


def ingest(lines: DataFrame, root: str, threshold: int = BJ.B.DEFAULT_THRESHOLD) -> DataFrame:
    """Publish every raw line to the extract topic and archive it in its chunk.

    Lines are grouped into 1-second batches of ``ingest_ts``; chunks close at
    the first batch that brings their pending lines to ``threshold``, and the
    lines still pending at the end are flushed as a last chunk named by its
    last batch.  Returns (seq, chunk_ms, value) for every line.

    Run again over the same ``root`` after a failure, it resumes: a staged
    table or topic that completed is kept, and only the chunks missing from
    the archive are written, so no line is lost or archived twice.
    """
    spark = lines.sparkSession
    staged_path = f"{root}/staged"
    if not fs.exists(spark, f"{staged_path}/_SUCCESS"):
        tagged = BJ.lines_with_chunks(lines.select("seq", "ingest_ts", "value"), threshold)
        tagged.select("seq", "ingest_ts", "batch_ms", "chunk_ms", "value").write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if not fs.exists(spark, f"{root}/topics/live/_SUCCESS"):
        publish_lines(staged, f"{root}/topics", "live", mode="overwrite")
    archive.write_chunks(staged, f"{root}/archive", order_cols=("batch_ms", "seq"), skip_existing=True)
    return staged.select("seq", "chunk_ms", "value")


def ingest_posts_job(spark: SparkSession, tables_dir: str,
                     threshold: int = BJ.B.DEFAULT_THRESHOLD) -> DataFrame:
    """Ingest the landing feed: (seq, chunk_ms, value) of every archived line."""
    return ingest(spread(read_table(spark, tables_dir, "feed_lines")), work_dir(spark, "ingest"), threshold)


def publish_stages(messages: DataFrame, root: str, publish_extract: bool = False) -> DataFrame:
    """Transform, load and trending over (msg_id, ingest_ts, value) raw posts, parsing once.

    Every output derives from one classification of each message, kept for
    its several writes: the extract topic (when ``publish_extract``), the
    rejects, the transform and load topics, and the leaderboard, which is
    written to ``root/leaderboard`` and read back.
    """
    spark = messages.sparkSession
    checked = (P.enrich_device(P.classify_lines(messages))
               .withColumn("event_ts", F.when(F.col("valid"), parse_created_at(F.col("post.createdAt"))))
               .persist(StorageLevel.MEMORY_AND_DISK))
    topic_root = f"{root}/topics"
    if publish_extract:
        extract = checked.select("msg_id", encode_utf8(F.col("value")).alias("value"), "ingest_ts", "event_ts")
        topics.publish(topics.envelope(extract, EXTRACT, "live"), topic_root, "live")
    (checked.where(~F.col("valid"))
     .select("msg_id", "ingest_ts", "reason", "field", "value")
     .write.parquet(f"{root}/rejects"))
    valid = checked.where(F.col("valid")).select("msg_id", "ingest_ts", "event_ts", "post")
    typed = valid.select("msg_id", "ingest_ts", "event_ts", encode_utf8(P.typed_to_json(F.col("post"))).alias("value"))
    topics.publish(topics.envelope(typed, TRANSFORM, "transformer"), topic_root, "transformer")
    texts = valid.select("msg_id", "ingest_ts", "event_ts", F.col("post.text").alias("text"))
    topics.publish(topics.envelope(text_records_json(texts), LOAD, "loader"), topic_root, "loader")
    board_path = f"{root}/leaderboard"
    TR.leaderboard_from_texts(texts, "ingest_ts").write.parquet(board_path)
    checked.unpersist()
    return spark.read.parquet(board_path)


def end_to_end(lines: DataFrame, root: str, threshold: int = BJ.B.DEFAULT_THRESHOLD) -> DataFrame:
    """From the raw feed to the leaderboard: ingest, transform, load, trending.

    The batch form chains the stages on one classification of each line: the
    staged lines are parsed once, and the extract topic, rejects, transform and
    load topics and the leaderboard all derive from that one frame, which is
    kept for its several writes.  The leaderboard is written to
    ``root/leaderboard`` and read back.  ``tagtide.streaming.stage_chain`` runs
    the same stages as separate resumable streams.
    """
    spark = lines.sparkSession
    tagged = BJ.lines_with_chunks(lines.select("seq", "ingest_ts", "value"), threshold)
    staged_path = f"{root}/staged"
    tagged.select("seq", "ingest_ts", "batch_ms", "chunk_ms", "value").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    archive.write_chunks(staged, f"{root}/archive", order_cols=("batch_ms", "seq"))
    messages = staged.select(F.col("seq").alias("msg_id"), "ingest_ts", "value")
    return publish_stages(messages, root, publish_extract=True)


def end_to_end_trending_job(spark: SparkSession, tables_dir: str,
                            threshold: int = BJ.B.DEFAULT_THRESHOLD) -> DataFrame:
    """Leaderboard from the landing feed through every stage."""
    return end_to_end(spread(read_table(spark, tables_dir, "feed_lines")), work_dir(spark, "end-to-end"), threshold)


def archive_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive directories with kind, time, file and line counts."""
    lines = read_table(spark, tables_dir, "archive_lines").select("path")
    return archive_inventory(lines)


def archive_dirs(lines: DataFrame) -> DataFrame:
    """Add each line's archive directory: ``dir``, ``is_pack`` and ``dir_ms``."""
    name = F.regexp_extract("dir", r"([^/]*)$", 1)
    return lines.withColumn("dir", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).withColumns({
        "is_pack": name.startswith("tweets_pack_"), "dir_ms": F.regexp_extract(name, r"_([^_]*)$", 1).try_cast("bigint")})


def packed_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each archive chunk that no pack holds: (dir, lines, missing)."""
    return packed_chunks(read_table(spark, tables_dir, "archive_lines").select("path", "value"))


def packed_chunks(lines: DataFrame) -> DataFrame:
    """(dir, lines, missing) for each chunk; one with nothing missing can be dropped.

    A line's copies in the pack with most of them stand for its copies in the
    chunks, oldest chunk first.  Lines are compared by their SHA-256 digest, so
    whole lines are never shuffled, and are counted per directory first.
    """
    digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256))
    counts = (archive_dirs(lines.withColumn("line", digest).select("path", "line"))
              .groupBy("line", "dir", "is_pack", "dir_ms").agg(F.count(F.lit(1)).alias("n")))
    same = Window.partitionBy("line")
    packed = F.coalesce(F.max(F.when(F.col("is_pack"), F.col("n"))).over(same), F.lit(0))
    so_far = F.sum(F.when(F.col("is_pack"), 0).otherwise(F.col("n"))).over(
        same.orderBy("is_pack", "dir_ms", "dir").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    missing = F.least("n", F.greatest(F.col("so_far") - F.col("packed"), F.lit(0)))
    return (counts.withColumns({"packed": packed, "so_far": so_far}).where(~F.col("is_pack"))
            .groupBy("dir").agg(F.sum("n").alias("lines"), F.sum(missing).alias("missing")))


def archive_inventory(lines: DataFrame) -> DataFrame:
    """(dir, is_pack, dir_ms, files, lines) from archive (path) rows."""
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return archive_dirs(per_file).groupBy("dir", "is_pack", "dir_ms").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"))
