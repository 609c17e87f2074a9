"""Tables for all jobs from the original files.

Every function reads files of one kind and writes them as the tables that the
jobs take as input.  Paths may be files, folders or patterns on any storage
that Spark reads; gzip files are read directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skein.plans.incident_files import import_lines
from skein.plans.incidents import INCIDENT_COLUMNS
from skein.plans.keyed_table import CELLS
from skein.sources.files import read_csv_checked, read_numbered_lines, read_ratings_csv
from skein.sources.storage import written
from skein.sources.tables import table_path

Paths = str | Sequence[str]
MOVIE_COLUMNS = "movieId BIGINT, title STRING, genres STRING"


def import_links(spark: SparkSession, paths: Paths, tables_dir: str) -> None:
    """Tab-separated link files as ``link_lines``, comments and malformed lines included."""
    read_numbered_lines(spark, paths, "crawl_file").write.parquet(table_path(tables_dir, "link_lines"))


def import_ngrams(spark: SparkSession, paths: Paths, tables_dir: str) -> None:
    """Tab-separated 1-gram files as ``ngram_rows``.  A field that a line lacks is NULL."""
    fields = F.split("line", "\t", -1)
    cells = [F.get(fields, F.lit(k)).alias(c) for k, c in enumerate(CELLS)]
    read_numbered_lines(spark, paths, "source_file").select("source_file", "line_no", *cells).write.parquet(
        table_path(tables_dir, "ngram_rows"))


def import_incidents(spark: SparkSession, paths: Paths, tables_dir: str) -> None:
    """Yearly incident CSV files, whatever their column order, as
    ``incident_lines`` and, checked and typed, ``incidents``.  Lines that don't
    fit go to ``tables_dir``/checked_incidents/bad_lines."""
    lines = written(read_numbered_lines(spark, paths, "source_file"), table_path(tables_dir, "incident_lines"))
    good = import_lines(lines, f"{tables_dir.rstrip('/')}/checked_incidents")
    good.select(*INCIDENT_COLUMNS, "source_file").write.parquet(table_path(tables_dir, "incidents"))


def import_ratings(
    spark: SparkSession, paths: Paths, tables_dir: str, movies: Paths | None = None, header: bool = False
) -> None:
    """``user,movie,rating,timestamp`` files as ``ratings``, and the catalogue
    (``movieId,title,genres`` with a header line) as ``movies``.

    Without a catalogue every rated movie is known, with NULL title and genres."""
    ratings = written(read_ratings_csv(spark, paths, header), table_path(tables_dir, "ratings"))
    if movies:
        catalogue = read_csv_checked(spark, movies, MOVIE_COLUMNS).select(F.col("movieId").alias("movie_id"), "title", "genres")
    else:
        unknown = F.lit(None).cast("string")
        catalogue = ratings.select("movie_id").distinct().select("movie_id", unknown.alias("title"), unknown.alias("genres"))
    catalogue.write.parquet(table_path(tables_dir, "movies"))
