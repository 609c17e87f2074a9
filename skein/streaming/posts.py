"""Trending hashtags over a keyword-filtered post stream.

Rules, shared by the streaming job and its batch backfill:

* a post is identified by ``post_id``; only its first arrival (smallest
  ``arrived_at``) counts, a redelivery is dropped however late it comes;
* a post is on topic when its text contains a keyword, ignoring case;
* posts are taken in arrival order, and an on-topic post is *late* when its
  event time ``ts`` is more than ``lateness`` before the largest ``ts`` of the
  on-topic posts that arrived strictly earlier; late posts go to a side table;
* tags are the tokens of the text split on the space character that start
  with '#', every occurrence counting;
* windows are ``[start, start + 10 minutes)`` for every start on a 2-minute
  grid from the epoch, so a post counts in five windows;
* a window is reported once, as soon as its end is at or before the largest
  kept ``ts`` minus ``lateness``; no kept post can fall into it afterwards, so
  the report does not depend on how the stream is cut into batches.

The streaming job keeps the first-arrival state in Spark's state store (a
streaming aggregation keyed by ``post_id``) and does the ordered late check
and the window bookkeeping per micro-batch in ``foreachBatch``.  Every batch
writes its outputs and its open-window state to folders named by batch id, so
a replayed batch overwrites its own output and a restart resumes exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from skein.functions.text import contains_any_keyword, space_tokens
from skein.operators.tabular import top_k_per_group

POST_SCHEMA = StructType([
    StructField("post_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("arrived_at", TimestampType()),
    StructField("author", StringType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

KEYWORDS = ("lunar",)
WINDOW = "10 minutes"
SLIDE = "2 minutes"
LATENESS_SECONDS = 120
TOP = 10


# ---- batch building blocks ---------------------------------------------------

def first_arrivals(posts: DataFrame) -> DataFrame:
    """One row per post_id: the columns of its earliest arrival."""
    first = F.min(F.struct("arrived_at", *[c for c in POST_COLUMNS if c not in ("arrived_at",)])).alias("f")
    return posts.groupBy("post_id").agg(first).select(*[F.col(f"f.{c}").alias(c) for c in POST_COLUMNS])


def keyword_posts(posts: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    return posts.where(contains_any_keyword(F.col("text"), list(keywords)))


def hashtag_occurrences(posts: DataFrame, *kept: str) -> DataFrame:
    """One row per '#' token: post_id, ts, token_index (0-based among all tokens), tag,
    and the post's columns named in ``kept``."""
    return (
        posts.select("post_id", "ts", *kept, F.posexplode(space_tokens(F.col("text"))).alias("token_index", "tag"))
        .where(F.col("tag").startswith("#"))
        .select("post_id", "ts", F.col("token_index").cast("int").alias("token_index"), "tag", *kept)
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str, blocks: int | None = None) -> DataFrame:
    """Adds the largest ``value_col`` over rows with a strictly smaller
    ``order_col`` (NULL for the first rows).

    Rows are cut into ordered blocks at approximate quantiles of
    ``order_col`` (a short list of bounds, fixed once, so every use of a row
    sees the same block and equal values share a block).  Each block's
    maximum is combined over earlier blocks (one row per block), and inside a
    block a running window adds the earlier rows.  No task holds more than
    one block, and blocks are balanced by the quantiles."""
    spark = df.sparkSession
    n = blocks or spark.sparkContext.defaultParallelism
    us = F.unix_micros(F.col(order_col))
    probs = [i / n for i in range(1, n)]
    keyed = df.withColumn("_us", us.cast("double"))
    bounds = sorted(set(keyed.approxQuantile("_us", probs, 0.001))) if n > 1 else []
    # block = number of bounds at or below the row's order value (binary search in the JVM)
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds, float("inf")]
    blocked = (
        Bucketizer(splits=splits, inputCol="_us", outputCol="_bucket", handleInvalid="keep")
        .transform(keyed)
        .withColumn("_block", F.col("_bucket").cast("int"))
        .drop("_bucket", "_us")
    )
    block_max = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    before = block_max.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    within = Window.partitionBy("_block").orderBy(us).rangeBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(F.broadcast(before), "_block", "left")  # at most ``n`` rows
        .withColumn("_in", F.max(value_col).over(within))
        .withColumn(name, F.greatest("_prev", "_in"))
        .drop("_block", "_prev", "_in")
    )


class Progress(NamedTuple):
    """How far the on-topic posts of all earlier batches reach, in microseconds
    since the epoch (so that no time zone can shift them)."""

    max_ts: int | None = None
    last_arrival: int | None = None
    #: Largest ts of the posts that arrived before ``last_arrival``: what a
    #: post of the next batch with that same arrival time is compared with.
    max_ts_before: int | None = None


PROGRESS_SCHEMA = "max_ts BIGINT, last_arrival BIGINT, max_ts_before BIGINT"


def _instant(micros: int | None) -> F.Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def mark_late(posts: DataFrame, prior: Progress = Progress(), lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Adds ``wm_ts`` (largest ts of the on-topic posts that arrived strictly
    earlier, those of earlier batches included) and ``late``."""
    df = running_max_before(posts, "arrived_at", "ts", "wm_ts")
    if prior.last_arrival is not None:
        later = F.col("arrived_at") > _instant(prior.last_arrival)
        earlier = F.when(later, _instant(prior.max_ts)).otherwise(_instant(prior.max_ts_before))
        df = df.withColumn("wm_ts", F.greatest("wm_ts", earlier))
    late = F.coalesce(F.col("ts") < F.col("wm_ts") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"), F.lit(False))
    return df.withColumn("late", late)


def progress_after(marked: DataFrame, prior: Progress) -> Progress:
    """``prior`` moved on by a batch that ``mark_late`` has marked."""
    arrival = F.unix_micros("arrived_at")
    batch = Progress(*marked.agg(
        F.max(F.unix_micros("ts")), F.max(arrival), F.max_by(F.unix_micros("wm_ts"), arrival)
    ).first())
    largest = lambda *values: max((v for v in values if v is not None), default=None)
    last = largest(prior.last_arrival, batch.last_arrival)
    before = batch.max_ts_before if last == batch.last_arrival else largest(prior.max_ts_before, batch.max_ts)
    return Progress(largest(prior.max_ts, batch.max_ts), last, before)


def late_rows(marked: DataFrame) -> DataFrame:
    return marked.where("late").select(
        "post_id", "ts", "arrived_at",
        ((F.unix_micros("wm_ts") - F.unix_micros("ts")) / F.lit(1e6)).alias("watermark_lag_s"),
    )


def window_counts(tags: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per (sliding window, further ``keys``, tag)."""
    return (
        tags.groupBy(F.window("ts", WINDOW, SLIDE).alias("w"), *keys, "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "tag", "n")
    )


def over_languages(counts: DataFrame) -> DataFrame:
    """Counts per (window, tag) from counts per (window, lang, tag)."""
    return counts.groupBy("window_start", "window_end", "tag").agg(F.sum("n").alias("n"))


def closed(max_ts: int, lateness_seconds: int = LATENESS_SECONDS) -> F.Column:
    """Whether a window ends early enough before ``max_ts`` (microseconds)."""
    return F.col("window_end") <= _instant(max_ts - lateness_seconds * 1_000_000)


def distinct_tags(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("distinct_tags"))


def trend_report(counts: DataFrame, k: int = TOP) -> DataFrame:
    """Top-k tags per window (n desc, tag asc) with the window's distinct tag count."""
    top = top_k_per_group(counts, "window_start", [F.col("n").desc(), F.col("tag").asc()], k)
    return top.join(distinct_tags(counts), ["window_start", "window_end"]).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "tag", "n", "distinct_tags"
    )


def language_report(counts: DataFrame, k: int = TOP) -> DataFrame:
    """Top-k tags per window and language, with the number of different tags there."""
    group = ["window_start", "window_end", "lang"]
    distinct = counts.withColumn("distinct_tags", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    top = top_k_per_group(distinct, group, [F.col("n").desc(), F.col("tag").asc()], k)
    return top.select(*group, F.col("rank").cast("int").alias("rank"), "tag", "n", "distinct_tags")


def report_lines(report: DataFrame) -> DataFrame:
    """Header line 0 and one line per rank, per window."""
    header = report.select("window_end", "distinct_tags").distinct().select(
        "window_end", F.lit(0).alias("line_no"),
        F.format_string("Top-10 popular topics in last 10 minutes (%d total):", F.col("distinct_tags")).alias("line"),
    )
    body = report.select(
        "window_end", F.col("rank").alias("line_no"), F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line")
    )
    return header.unionByName(body)


# ---- the streaming job -------------------------------------------------------

def read_post_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream from a folder of files (or one file, read from its
    folder with a name filter), with a fixed schema."""
    from skein.sources.storage import is_file

    reader = spark.readStream.schema(POST_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def new_first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming aggregation keyed by post_id that marks, in each batch, the
    posts whose first arrival is in that batch.

    The state (one row per post_id ever seen) lives in the state store.  The
    batch's trigger time stamps each arrival; a post is new in a batch when
    the stamp of its first arrival equals the stamp of the batch."""
    others = [c for c in POST_COLUMNS if c != "arrived_at"]
    stamped = stream.withColumn("_batch_ts", F.current_timestamp())
    agg = stamped.groupBy("post_id").agg(
        F.min(F.struct("arrived_at", "_batch_ts", *[c for c in others if c != "post_id"])).alias("f"),
        F.max("_batch_ts").alias("_last"),
    )
    return agg.select(
        "post_id", F.col("f.ts").alias("ts"), F.col("f.arrived_at").alias("arrived_at"),
        F.col("f.author").alias("author"), F.col("f.lang").alias("lang"), F.col("f.text").alias("text"),
        (F.col("f._batch_ts") == F.col("_last")).alias("_new"),
    )


class TrendState:
    """Folders of one trending-stream deployment under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def part(self, table: str, batch_id: int) -> str:
        return f"{self.out}/{table}/batch={batch_id:08d}"

    def table(self, table: str) -> str:
        return f"{self.out}/{table}"


def latest_state(spark: SparkSession, st: TrendState, batch_id: int):
    """(open window counts, progress) saved by the latest committed batch
    before ``batch_id``; (None, Progress()) before the first batch."""
    from skein.sources.storage import is_committed, list_subdirs

    def load(b):
        meta = spark.read.schema(PROGRESS_SCHEMA).parquet(st.part("state_meta", b)).first()
        return spark.read.parquet(st.part("state_open", b)), Progress(*meta)

    # batch ids are consecutive, so the previous batch is normally the one to read;
    # listing the folder is only the fallback
    if batch_id > 0 and is_committed(spark, st.part("state_meta", batch_id - 1)):
        return load(batch_id - 1)
    ids = []
    for name in list_subdirs(spark, st.table("state_meta")):
        if name.startswith("batch=") and name[6:].isdigit():
            b = int(name[6:])
            if b < batch_id and is_committed(spark, st.part("state_meta", b)):
                ids.append(b)
    if not ids:
        return None, Progress()
    return load(max(ids))


def process_batch(
    batch: DataFrame, batch_id: int, st: TrendState, keywords: Sequence[str] = KEYWORDS,
    lateness_seconds: int = LATENESS_SECONDS, k: int = TOP,
) -> None:
    """Handle one micro-batch of new first arrivals (idempotent per batch id)."""
    spark = batch.sparkSession
    new = batch.where("_new").drop("_new").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new.write.mode("overwrite").parquet(st.part("ingest", batch_id))
        open_counts, prior = latest_state(spark, st, batch_id)
        marked = mark_late(keyword_posts(new, keywords), prior, lateness_seconds).persist(StorageLevel.MEMORY_AND_DISK)
        late_rows(marked).write.mode("overwrite").parquet(st.part("late", batch_id))
        kept = marked.where(~F.col("late"))
        progress = progress_after(marked, prior)
        counts = window_counts(hashtag_occurrences(kept, "lang"), "lang")
        if open_counts is not None:
            counts = counts.unionByName(open_counts).groupBy("window_start", "window_end", "lang", "tag").agg(
                F.sum("n").alias("n"))
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        if progress.max_ts is not None:
            is_closed = closed(progress.max_ts, lateness_seconds)
            done, still_open = counts.where(is_closed), counts.where(~is_closed)
        else:
            done, still_open = counts.limit(0), counts
        language_report(done, k).write.mode("overwrite").parquet(st.part("language_report", batch_id))
        done = over_languages(done)
        done.write.mode("overwrite").parquet(st.part("window_counts", batch_id))
        report = trend_report(done, k).persist(StorageLevel.MEMORY_AND_DISK)
        report.write.mode("overwrite").parquet(st.part("report", batch_id))
        report_lines(report).write.mode("overwrite").parquet(st.part("report_lines", batch_id))
        report.unpersist()
        still_open.write.mode("overwrite").parquet(st.part("state_open", batch_id))
        spark.createDataFrame([progress], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            st.part("state_meta", batch_id))
        counts.unpersist()
        marked.unpersist()
    finally:
        new.unpersist()


def start_trending_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, keywords: Sequence[str] = KEYWORDS,
    max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str = "5 seconds",
):
    """Start the streaming job; returns the StreamingQuery."""
    st = TrendState(out_dir)
    stream = new_first_arrivals(read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: process_batch(df, bid, st, keywords))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All committed batch folders of one output table."""
    from skein.sources.storage import is_committed, list_subdirs

    st = TrendState(out_dir)
    paths = [f"{st.table(table)}/{n}" for n in list_subdirs(spark, st.table(table))
             if n.startswith("batch=") and is_committed(spark, f"{st.table(table)}/{n}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


REPORT_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, rank INT, tag STRING, n BIGINT, "
                 "distinct_tags BIGINT")
LANGUAGE_REPORT_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, lang STRING, rank INT, tag STRING, "
                          "n BIGINT, distinct_tags BIGINT")
COUNTS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, tag STRING, n BIGINT"
LATE_SCHEMA = "post_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, watermark_lag_s DOUBLE"
LINES_SCHEMA = "window_end TIMESTAMP, line_no INT, line STRING"
INGEST_SCHEMA = "post_id BIGINT, ts TIMESTAMP, arrived_at TIMESTAMP, author STRING, lang STRING, text STRING"
