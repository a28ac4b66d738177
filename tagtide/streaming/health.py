"""A log of the feed's health, minute by minute, written while the ingest runs.

For each minute of arrival it tells how many lines came, how many were rejected,
how many posts had come before, and how late posts are.

A line may arrive in the stream long after its minute, and a post that was the
first of its id may turn out to be a repeat.  So three small tables are kept: the
first arrival of each post id, counts per minute and delay to which each batch
adds (or from which it takes, when a first arrival moves), and the log, whose rows
are worked out anew for the minutes that a batch touched.  They are updated in an
order in which a batch that stopped half-way does the rest when it runs again, so
neither the order of lines nor a restart changes the log.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.records import allow_repeated_keys
from tagtide.functions.timefmt import epoch_seconds
from tagtide.operators import posts as P
from tagtide.sources.keyed import KeyedTable, TallyTable
from tagtide.streaming.batch_query import BatchQuery

LOG = "minute bigint, lines bigint, rejected bigint, repeats bigint, median_ms bigint, p95_ms bigint, batch bigint"


def _minute(ts: Column) -> Column:
    second = epoch_seconds(ts)
    return second - F.pmod(second, F.lit(60))


class HealthLog:
    """``foreachBatch`` sink for raw lines (``seq``, ``ingest_ts``, ``value``) that keeps the log under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        # A stream's batches run in a copy of this session.  The setting is part of the plan that parses lines: unless
        # both have it, Spark doesn't know the lines that a batch keeps when they are joined with a table, and parses them again.
        allow_repeated_keys(spark)
        #: The arrival is stored negated: a keyed table keeps the greatest row.
        self.firsts = KeyedTable(spark, f"{root}/firsts", "id bigint, back_us bigint, back_seq bigint", "id", ("back_us", "back_seq"))
        #: ``kind`` is rejected, valid (with its delay) or first.
        self.counts = TallyTable(spark, f"{root}/counts", "minute bigint, kind string, delay_ms bigint")
        self.log = KeyedTable(spark, f"{root}/log", LOG, "minute", ("batch",))

    def __call__(self, lines: DataFrame, batch: int) -> None:
        delay = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("created_ts")) / 1000)
        checked = P.with_event_time(P.classify_lines(lines)).select(
            _minute(F.col("ingest_ts")).alias("minute"), F.when(F.col("valid"), "valid").otherwise("rejected").alias("kind"),
            F.when(F.col("valid"), delay).alias("delay_ms"), F.col("post.id").alias("id"),
            (-F.unix_micros("ingest_ts")).alias("back_us"), (-F.col("seq")).alias("back_seq")).persist(StorageLevel.MEMORY_AND_DISK)
        firsts = checked.where("kind = 'valid'").select("id", "back_us", "back_seq")
        tallied = checked.groupBy("minute", "kind", "delay_ms").agg(F.count(F.lit(1)).alias("n"))
        changes = tallied.unionByName(self._moved(firsts)).persist(StorageLevel.MEMORY_AND_DISK)
        self.counts.upsert(changes, batch)
        self.log.upsert(self._rows(changes.select("minute").distinct()).withColumn("batch", F.lit(batch).cast("long")), batch)
        # Last, because the changes are told from the first arrivals before this batch.
        self.firsts.upsert(firsts, batch)
        changes.unpersist()
        checked.unpersist()

    def _moved(self, posts: DataFrame) -> DataFrame:
        """Counts of first arrivals that the posts add to a minute or take from one."""
        low, high = posts.agg(F.min("id"), F.max("id")).first()
        # Ids rise with time, so the range spares reading most of the older parts.
        known = self.firsts.read().where(F.col("id").between(low, high)).select("id", F.struct("back_us", "back_seq").alias("old"))
        new = posts.groupBy("id").agg(F.max(F.struct("back_us", "back_seq")).alias("new"))
        change = lambda arrival, n: F.struct(_minute(F.timestamp_micros(-F.col(f"{arrival}.back_us"))).alias("minute"), F.lit(n).cast("long").alias("n"))
        changes = F.when(F.col("old").isNull(), F.array(change("new", 1))).otherwise(F.array(change("new", 1), change("old", -1)))
        return (new.join(known, "id", "left").where("old is null or new > old").select(F.explode(changes).alias("change"))
                .groupBy("change.minute").agg(F.sum("change.n").alias("n"))
                .select("minute", F.lit("first").alias("kind"), F.lit(None).cast("long").alias("delay_ms"), "n"))

    def _rows(self, minutes: DataFrame) -> DataFrame:
        """The log's rows of some minutes, from the counts."""
        counts = self.counts.read().join(minutes, "minute", "left_semi")
        known = F.col("delay_ms").isNotNull()
        by_delay = Window.partitionBy("minute", known).orderBy("delay_ms")
        # Integers, so that no rounding decides which delay is the one.
        below = counts.withColumn("upto", F.sum("n").over(by_delay)).withColumn("all", F.sum("n").over(Window.partitionBy("minute", known)))
        of = lambda *kinds: F.sum(F.when(F.col("kind").isin(*kinds), F.col("n")).otherwise(0))
        at = lambda percent: F.min(F.when(known & (F.col("upto") * 100 >= F.col("all") * percent), F.col("delay_ms")))
        return below.groupBy("minute").agg(
            of("valid", "rejected").alias("lines"), of("rejected").alias("rejected"), (of("valid") - of("first")).alias("repeats"),
            at(50).alias("median_ms"), at(95).alias("p95_ms"))

    def read_log(self) -> DataFrame:
        """One row per minute in which a line arrived, as of the last batch."""
        return self.log.read().drop("batch")


def start_health_log(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> BatchQuery:
    """Log the health of a stream of raw lines; started again with the same paths it resumes."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return BatchQuery(writer, HealthLog(spark, root))
