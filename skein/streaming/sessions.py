"""Posting sessions of every author, from the post stream.

First arrivals and late posts are told apart as for the trending hashtags, but
over all posts, whatever their text.  A session is a longest run of one
author's posts with less than 30 minutes between neighbours.

Posts of one author in the same half hour always share a session.  Each batch
sums them up first, so an author who never pauses gives one row per half hour.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.streaming import posts as P

PAUSE_SECONDS = 1800
SESSION_SCHEMA = "author STRING, session_start TIMESTAMP, session_end TIMESTAMP, posts BIGINT"


def half_hours(posts: DataFrame) -> DataFrame:
    """First post, last post and number of posts per author and half hour."""
    slot = F.floor(F.unix_micros("ts") / (PAUSE_SECONDS * 1_000_000))
    return posts.groupBy("author", slot.alias("slot")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("posts")).drop("slot")


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Join parts of sessions that are less than the pause apart."""
    earlier = Window.partitionBy("author").orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("session_start") - F.col("reached") >= PAUSE_SECONDS * 1_000_000, F.lit(True))
    numbered = parts.withColumn("reached", reached).withColumn("starts", starts.cast("int"))
    numbered = numbered.withColumn("session", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("author", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts")).drop("session")


def over_by(max_ts: int | None) -> F.Column:
    """Whether no further post can join a session once posts reach ``max_ts`` (microseconds)."""
    if max_ts is None:
        return F.lit(False)
    return F.unix_micros("session_end") <= max_ts - (PAUSE_SECONDS + P.LATENESS_SECONDS) * 1_000_000


def process_batch(batch: DataFrame, batch_id: int, st: P.TrendState) -> None:
    """Handle one batch of first arrivals; a repeated batch replaces its own output.

    The next batch may begin with posts that arrived together with this one's
    last.  They are judged by what arrived before, so only sessions that are
    over by then are final; the others stay in the state."""
    new = batch.where("_new").drop("_new")
    open_sessions, prior = P.latest_state(batch.sparkSession, st, batch_id)
    marked = P.mark_late(new, prior).persist(StorageLevel.MEMORY_AND_DISK)
    P.late_rows(marked).write.mode("overwrite").parquet(st.part("late", batch_id))
    progress = P.progress_after(marked, prior)
    parts = half_hours(marked.where("not late"))
    if open_sessions is not None:
        parts = parts.unionByName(open_sessions)
    sessions = joined_sessions(parts).persist(StorageLevel.MEMORY_AND_DISK)
    final = over_by(progress.max_ts_before)
    sessions.where(final).write.mode("overwrite").parquet(st.part("sessions", batch_id))
    sessions.where(~final).write.mode("overwrite").parquet(st.part("state_open", batch_id))
    batch.sparkSession.createDataFrame([progress], P.PROGRESS_SCHEMA).write.mode("overwrite").parquet(st.part("state_meta", batch_id))
    sessions.unpersist()
    marked.unpersist()


def run_session_stream(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Read everything new at ``source``, continuing where the last run on ``out_dir`` stopped."""
    # texts play no part here, so the state of first arrivals doesn't keep them
    stream = P.read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger).withColumn("text", F.lit(None).cast("string"))
    st = P.TrendState(out_dir)
    query = (
        P.new_first_arrivals(stream).writeStream.outputMode("update")
        .option("checkpointLocation", f"{st.out}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, st))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def reported_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions that are over by the latest post read."""
    final = P.read_output(spark, out_dir, "sessions", SESSION_SCHEMA)
    waiting, progress = P.latest_state(spark, P.TrendState(out_dir), sys.maxsize)
    if waiting is None:
        return final
    return final.unionByName(waiting.where(over_by(progress.max_ts)))
