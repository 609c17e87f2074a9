"""Partition-layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_scan(df: DataFrame, keys: list[str], min_partitions: int | None = None) -> DataFrame:
    """Hash-spread a scan that arrives in fewer partitions than the cluster has
    cores (one small file or one row group), so that the per-row parsing after
    it runs in parallel.  Hashing on ``keys`` avoids the local sort that a
    round-robin repartition does.  A large input already arrives in many
    splits and is returned unchanged, without a shuffle."""
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *keys)
