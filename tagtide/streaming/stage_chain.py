"""The whole pipeline as streams: ingest, transform, load and trending.

Each stage is its own streaming query with its own checkpoint, reading the queue
that the previous stage writes:

    landing -> ingest -> [extract] -> transform -> [transform] -> load -> [load] -> trending -> leaderboard
                  |          ^            |
               archive --> replay      rejects

``run_once`` processes what is available in every stage, in order; calling it
again resumes every stage from its checkpoint.  ``RunningStages`` runs all four
at the same time, while other producers, such as a replay of the archive, put
messages on the same queues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.batches import DEFAULT_THRESHOLD
from tagtide.plans.stages import EXTRACT, LOAD, TRANSFORM
from tagtide.sources import topics
from tagtide.streaming import jobs
from tagtide.streaming.ingest import run_ingest, start_ingest
from tagtide.streaming.sources import feed_stream, message_stream
from tagtide.streaming.stages import load_stream, start_load, start_transform, transform_stream


def run_once(spark: SparkSession, landing: str, root: str, threshold: int = DEFAULT_THRESHOLD,
             delay: str = jobs.FEED_DELAY, flush_archive: bool = False,
             state_partitions: int | None = None, max_files_per_trigger: int | None = None,
             time_col: str = "ingest_ts") -> str:
    """Run every stage over what has landed; return the leaderboard path.

    The leaderboard follows arrival time by default; ``time_col="event_ts"``
    times each post by its ``createdAt`` (arrival when that does not parse).
    """
    checkpoints = f"{root}/checkpoints"
    run_ingest(spark, feed_stream(spark, landing, max_files_per_trigger), root, f"{checkpoints}/ingest",
               threshold, flush_at_end=flush_archive)
    transform_stream(spark, topics.queue_files(root, EXTRACT), root, f"{checkpoints}/transform")
    load_stream(spark, topics.queue_files(root, TRANSFORM), root, f"{checkpoints}/load")
    board = f"{root}/leaderboard"
    jobs.trending_stream(spark, topics.queue_files(root, LOAD), board, f"{checkpoints}/trending", delay,
                         state_partitions=state_partitions, time_col=time_col)
    return board


def close_windows(spark: SparkSession, root: str, end: DataFrame, batch: int = 0) -> None:
    """Tell the leaderboard that nothing before ``end`` (one row, one timestamp) will follow.

    Puts an empty text of that time on the load queue, which moves the
    watermark; the earlier stages and the archive never see it.
    """
    time = F.col(end.columns[0]).cast("timestamp")
    message = end.select(F.lit(None).cast("long").alias("msg_id"), F.lit('{"text":""}').cast("binary").alias("value"),
                         time.alias("ingest_ts"), time.alias("event_ts"))
    topics.publish_batch(topics.envelope(message, LOAD, "end"), root, LOAD, "end", batch)


class RunningStages:
    """All four stages at work at the same time; start it again over the same ``root`` to resume them.

    The leaderboard times each post by its ``createdAt``.  A live post without a
    readable one counts when it arrived; a replayed one is left out.  ``delay``
    must cover how much older replayed posts may be than live ones.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, delay: str, threshold: int = DEFAULT_THRESHOLD,
                 state_partitions: int | None = None, interval: str = "1 second") -> None:
        trigger, checkpoints = {"processingTime": interval}, f"{root}/checkpoints"
        self.board = f"{root}/leaderboard"
        self.sink, ingest = start_ingest(spark, feed_stream(spark, landing), root, f"{checkpoints}/ingest", threshold, trigger)
        self.queries = [ingest]
        try:
            self.queries.append(start_transform(spark, topics.queue_files(root, EXTRACT), root, f"{checkpoints}/transform", trigger=trigger))
            self.queries.append(start_load(spark, topics.queue_files(root, TRANSFORM), root, f"{checkpoints}/load", trigger=trigger))
            texts = message_stream(spark, topics.queue_files(root, LOAD)).where("event_ts is not null")
            self.queries.append(jobs.start_trending(texts, self.board, f"{checkpoints}/trending", delay, time_col="event_ts",
                                                    state_partitions=state_partitions, trigger=trigger))
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Wait until everything that has landed or stands on a queue has passed all stages."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all stages, wherever they are."""
        for query in self.queries:
            query.stop()
