"""Intermediate tables shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path

#: Rows of two or three numbers that a broadcast may hold: some 50 MB.
BROADCAST_ROWS = 1_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so
    that later steps neither recompute it nor depend on a live executor."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, size: str = "1m") -> None:
    """Let Spark hand texts to Python in batches of at most ``size``, instead of
    64 MB, in all later queries of the session; each task holds several copies
    of a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def broadcast_if_light(df: DataFrame, text: str, rows: int = BROADCAST_ROWS, text_bytes: int = 32 << 20) -> DataFrame:
    """Like broadcast_if_small, for rows with one string column ``text`` whose
    bytes are limited as well."""
    size = df.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text)).alias("bytes")).first()
    return F.broadcast(df) if size.rows <= rows and (size.bytes or 0) <= text_bytes else df.hint("merge")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a staged table of narrow rows if it has at most
    ``limit`` rows; a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.count() <= limit else df.hint("merge")
