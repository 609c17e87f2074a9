"""Trending hashtags over the post stream (keyword 'lunar').

The streaming job (``skein.streaming.posts``) reads the posts as a stream and
writes its tables under one output folder; the functions here run it to the
end of the available input and read those tables, or compute the batch
backfill directly from the stored posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.tables import load_table, table_path
from skein.streaming import posts as P
from skein.streaming.sessions import reported_sessions, run_session_stream


def posts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "posts").select(*P.POST_COLUMNS)


def keyword_filter_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.keyword_posts(posts(spark, root)).select("post_id", "ts", "arrived_at", "text")


def first_keyword_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.keyword_posts(P.first_arrivals(posts(spark, root)))


def hashtag_extract(spark: SparkSession, root: str) -> DataFrame:
    return P.hashtag_occurrences(first_keyword_posts(spark, root))


def hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_extract(spark, root).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("post_id").alias("posts"))


def trending_hashtags_batch(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: every first-arrival keyword post counts, every window is reported."""
    return P.trend_report(P.window_counts(hashtag_extract(spark, root)))


def run_stream(spark: SparkSession, source: str, out_dir: str | None = None, checkpoint: str | None = None,
               max_files_per_trigger: int | None = None) -> str:
    """Run the trending stream over everything available at ``source``; returns its output folder."""
    from skein.session import scratch_path

    out = out_dir or scratch_path(spark, "trending")
    ckpt = checkpoint or f"{out}/_checkpoint"
    q = P.start_trending_stream(spark, source, out, ckpt, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return out


def _streamed(spark: SparkSession, root: str) -> str:
    return run_stream(spark, table_path(root, "posts"))


def trending_hashtags_stream(spark: SparkSession, root: str) -> DataFrame:
    return P.read_output(spark, _streamed(spark, root), "report", P.REPORT_SCHEMA)


def window_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.read_output(spark, _streamed(spark, root), "window_counts", P.COUNTS_SCHEMA)


def trending_hashtags_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Top tags per closed window and post language; lateness is judged over all languages."""
    return P.read_output(spark, _streamed(spark, root), "language_report", P.LANGUAGE_REPORT_SCHEMA)


def distinct_tags_per_window(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_tags(window_tag_counts(spark, root))


def trend_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The text report lines the stream wrote once per closed window."""
    return P.read_output(spark, _streamed(spark, root), "report_lines", P.LINES_SCHEMA)


def late_posts_dropped(spark: SparkSession, root: str) -> DataFrame:
    return P.read_output(spark, _streamed(spark, root), "late", P.LATE_SCHEMA)


def post_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return P.read_output(spark, _streamed(spark, root), "ingest", P.INGEST_SCHEMA)


def author_sessions_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Closed posting sessions of every author; ``out_dir`` holds the stream's tables."""
    from skein.session import scratch_path

    out = out_dir or scratch_path(spark, "sessions")
    run_session_stream(spark, table_path(root, "posts"), out)
    return reported_sessions(spark, out)


def distinct_tags_per_window_approx(spark: SparkSession, root: str, bits: int = 14) -> DataFrame:
    """Estimated distinct tags per closed window (a HyperLogLog sketch of 2**bits registers), over the
    kept posts of the arrival-ordered late rule."""
    marked = P.mark_late(first_keyword_posts(spark, root))
    kept = marked.where(~F.col("late"))
    max_ts = kept.agg(F.max(F.unix_micros("ts"))).first()[0]
    tags = P.hashtag_occurrences(kept)
    est = (
        tags.groupBy(F.window("ts", P.WINDOW, P.SLIDE).alias("w"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tag", bits)).alias("distinct_tags_est"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "distinct_tags_est")
    )
    if max_ts is None:
        return est.limit(0)
    return est.where(P.closed(max_ts))


# ---- reference SQL (DuckDB) over the stored tables -------------------------

_FIRST_SQL = """
WITH firsts AS (
  SELECT post_id, arg_min(ts, arrived_at) AS ts, min(arrived_at) AS arrived_at,
         arg_min(text, arrived_at) AS text
  FROM posts GROUP BY post_id
), kw AS (SELECT * FROM firsts WHERE contains(lower(text), 'lunar')),
tags AS (
  SELECT post_id, ts, CAST(token_index AS INTEGER) AS token_index, tag FROM (
    SELECT post_id, ts, unnest(generate_series(0, len(string_split(text, ' ')) - 1)) AS token_index,
           unnest(string_split(text, ' ')) AS tag FROM kw)
  WHERE starts_with(tag, '#')
)"""

KEYWORD_FILTER_POSTS_SQL = """
SELECT post_id, ts, arrived_at, text FROM posts WHERE contains(lower(text), 'lunar')"""

HASHTAG_EXTRACT_SQL = _FIRST_SQL + "\nSELECT * FROM tags"

HASHTAG_TOTALS_SQL = _FIRST_SQL + "\nSELECT tag, count(*) AS n, count(DISTINCT post_id) AS posts FROM tags GROUP BY tag"

_WINDOWED_SQL = """,
occ AS (
  SELECT make_timestamp((epoch_us(ts) // 120000000 - k) * 120000000) AS window_start, tag
  FROM {src}, range(5) AS slides(k)
), counts AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, tag, count(*) AS n
  FROM occ GROUP BY window_start, tag
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_start) AS distinct_tags
  FROM counts {where}
)"""

TRENDING_HASHTAGS_BATCH_SQL = _FIRST_SQL + _WINDOWED_SQL.format(src="tags", where="") + """
SELECT window_start, window_end, rank, tag, n, distinct_tags FROM ranked WHERE rank <= 10"""

_KEPT_SQL = _FIRST_SQL.replace("), kw AS", "), kw0 AS").replace(
    "\ntags AS (", """
wm AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
         AS wm_ts FROM kw0
), kw AS (SELECT * FROM wm WHERE wm_ts IS NULL OR ts >= wm_ts - INTERVAL 2 MINUTE),
late AS (SELECT * FROM wm WHERE ts < wm_ts - INTERVAL 2 MINUTE),
tags AS (""", 1)

_CLOSED = "WHERE window_end <= (SELECT max(ts) FROM kw) - INTERVAL 2 MINUTE"

WINDOW_TAG_COUNTS_SQL = _KEPT_SQL + _WINDOWED_SQL.format(src="tags", where=_CLOSED) + """
SELECT window_start, window_end, tag, n FROM ranked"""

TRENDING_HASHTAGS_STREAM_SQL = _KEPT_SQL + _WINDOWED_SQL.format(src="tags", where=_CLOSED) + """
SELECT window_start, window_end, rank, tag, n, distinct_tags FROM ranked WHERE rank <= 10"""

DISTINCT_TAGS_PER_WINDOW_SQL = _KEPT_SQL + _WINDOWED_SQL.format(src="tags", where=_CLOSED) + """
SELECT DISTINCT window_start, window_end, distinct_tags FROM ranked"""

TRENDING_HASHTAGS_BY_LANG_SQL = _KEPT_SQL + f""",
spoken AS (
  SELECT make_timestamp((epoch_us(t.ts) // 120000000 - k) * 120000000) AS window_start, t.tag, f.lang
  FROM tags t JOIN (SELECT post_id, arg_min(lang, arrived_at) AS lang FROM posts GROUP BY post_id) f
    ON t.post_id = f.post_id, range(5) AS slides(k)
), counts AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, lang, tag, count(*) AS n
  FROM spoken GROUP BY window_start, lang, tag
)
SELECT window_start, window_end, lang,
       CAST(row_number() OVER (PARTITION BY window_start, lang ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n,
       count(*) OVER (PARTITION BY window_start, lang) AS distinct_tags
FROM counts {_CLOSED} QUALIFY rank <= 10"""

LATE_POSTS_DROPPED_SQL = _KEPT_SQL + """
SELECT post_id, ts, arrived_at, (epoch_us(wm_ts) - epoch_us(ts)) / 1e6 AS watermark_lag_s FROM late"""

TREND_REPORT_LINES_SQL = TRENDING_HASHTAGS_STREAM_SQL.replace(
    "\nSELECT window_start, window_end, rank, tag, n, distinct_tags FROM ranked WHERE rank <= 10", """
SELECT DISTINCT window_end, 0 AS line_no,
       'Top-10 popular topics in last 10 minutes (' || distinct_tags || ' total):' AS line FROM ranked
UNION ALL
SELECT window_end, rank, tag || ' (' || n || ' tweets)' FROM ranked WHERE rank <= 10""")

POST_STREAM_INGEST_SQL = """
SELECT post_id, arg_min(ts, arrived_at) AS ts, min(arrived_at) AS arrived_at, arg_min(author, arrived_at) AS author,
       arg_min(lang, arrived_at) AS lang, arg_min(text, arrived_at) AS text
FROM posts GROUP BY post_id"""

AUTHOR_SESSIONS_SQL = """
WITH firsts AS (
  SELECT post_id, arg_min(ts, arrived_at) AS ts, min(arrived_at) AS arrived_at, arg_min(author, arrived_at) AS author
  FROM posts GROUP BY post_id
), seen AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
  FROM firsts
), kept AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY author ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts
  FROM seen WHERE newest IS NULL OR ts >= newest - INTERVAL 2 MINUTE
), numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM kept)
SELECT author, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts FROM numbered GROUP BY author, session
HAVING max(ts) + INTERVAL 32 MINUTE <= (SELECT max(ts) FROM kept)"""
