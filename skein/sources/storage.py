"""Small file-system helpers over Hadoop's FileSystem, so they work on any
storage the cluster is configured for (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import scratch_path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path`` (empty if it is absent)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and read
    it back: later steps neither compute it again nor depend on an executor."""
    return written(df, scratch_path(df.sparkSession, label))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the stored rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_file(df: DataFrame, label: str, files: int = 100_000) -> DataFrame:
    """Store a table of one short row per file for joining it with all lines.
    Up to ``files`` rows are sent to the lines, which then stay where they are."""
    df = stored(df, label)
    return F.broadcast(df) if df.count() <= files else df
