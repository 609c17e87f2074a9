"""The keyed word-count table: 1-gram TSV lines numbered into row keys,
bulk-loaded into 12 key ranges, edited by cell puts, fetched by key, scanned
by year and match count, and trimmed by deleting the scanned rows.

Input tables: ``ngram_rows`` (source_file, line_no and the four TSV fields as
text) and ``cell_puts`` (seq, row_key, column_name, value).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import numeral_value
from skein.operators import keyed as K
from skein.operators.tabular import top_k_per_group
from skein.session import scratch_path
from skein.sources.storage import stored, written
from skein.sources.tables import load_table

CELLS = ("bgram", "year", "match_count", "volume_count")
RANGES = 12
SCAN_YEAR = 1671
SCAN_MIN_MATCHES = 100


def load_tasks(spark: SparkSession) -> int:
    """Tasks that load or edit the table: the session's shuffle partitions,
    rounded up to the same number for each range."""
    return RANGES * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // RANGES)


def ngram_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ngram_rows").select("source_file", "line_no", *CELLS)


def bad_line(df: DataFrame) -> F.Column:
    cond = F.lit(False)
    for c in CELLS:
        cond = cond | F.col(c).isNull()
    return cond


def good_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with all four fields, unchanged."""
    df = ngram_rows(spark, root)
    return df.where(~bad_line(df))


def ngram_tsv_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Good lines with their four fields unchanged.  Lines missing a field are
    written to ``out_dir``/quarantine/lines, their number per file to
    ``out_dir``/quarantine/counts."""
    base = out_dir or scratch_path(spark, "ngram-lines")
    bad = written(ngram_quarantine(spark, root), f"{base}/quarantine/lines")
    bad.groupBy("source_file").agg(F.count(F.lit(1)).alias("bad_lines")).write.parquet(f"{base}/quarantine/counts")
    return good_lines(spark, root)


def ngram_quarantine(spark: SparkSession, root: str) -> DataFrame:
    df = ngram_rows(spark, root)
    return df.where(bad_line(df))


def ngram_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every line's 0-based position over all files in name order, as text."""
    pos = K.file_positions(ngram_rows(spark, root).select("source_file", "line_no"), "source_file", "line_no")
    return pos.select("source_file", "line_no", F.col("pos").cast("string").alias("row_key"))


def _once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)``, with the value worked out once however often it is used there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whole_number(cell: str) -> F.Column:
    """The value of a cell that holds a whole number, also written like '120.0'; else NULL."""
    return _once(numeral_value(F.col(cell)), lambda value: F.when(F.floor(value) == value, value.try_cast("bigint")))


def word_usage_history(spark: SparkSession, root: str) -> DataFrame:
    """Per word: first and last year in use, occurrences, and the (earliest)
    year in which it had its largest share of all words, with that share.

    Lines count if their year is a whole number and their match count a whole
    number above 0; '120.0' is 120.  A year beyond 32 bits doesn't count."""
    lines = good_lines(spark, root).select("bgram", whole_number("year").try_cast("int").alias("year"), whole_number("match_count").alias("n"))
    yearly = lines.where("year is not null and n > 0").groupBy("bgram", "year").agg(F.sum("n").alias("n"))
    totals = yearly.groupBy("year").agg(F.sum("n").alias("all_words"))
    share = F.struct((F.col("n") / F.col("all_words")).alias("share"), (-F.col("year")).alias("minus_year"))
    return (
        yearly.join(totals, "year").groupBy("bgram")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("n").alias("matches"),
             F.max(share).alias("peak"))
        .select("bgram", "first_year", "last_year", "matches", (-F.col("peak.minus_year")).alias("peak_year"),
                F.col("peak.share").alias("peak_share"))
    )


def words_of_the_decade(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per decade: the words whose share of all words has grown most since the
    decade before, in which a word may be missing.  Decades without an earlier
    neighbour give no rows.

    Lines count as in ``word_usage_history``, for the years 1 to 9999.  Growth is
    compared in whole numbers, so that ties don't depend on rounding."""
    decade = _once(whole_number("year"), lambda year: F.when(year.between(1, 9999), (year - year % 10).cast("int")))
    lines = good_lines(spark, root).select("bgram", decade.alias("decade"), whole_number("match_count").alias("n"))
    # read three times below
    counts = stored(lines.where("decade is not null and n > 0").groupBy("bgram", "decade").agg(F.sum("n").alias("n")), "decade-counts")
    totals = counts.groupBy("decade").agg(F.sum("n").alias("words"))
    earlier = totals.select((F.col("decade") + 10).alias("decade"), F.col("words").alias("words_before"))
    last = Window.partitionBy("bgram").orderBy("decade")
    followed = F.lag("decade").over(last) == F.col("decade") - 10
    # at most 1,000 decades, so their totals are sent to the words
    shares = (
        counts.withColumn("n_before", F.when(followed, F.lag("n").over(last)).otherwise(0))
        .join(F.broadcast(totals.join(earlier, "decade")), "decade")
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    growth = exact("n") * exact("words_before") - exact("n_before") * exact("words")
    grown = shares.withColumn("growth", growth).where("growth > 0")
    return top_k_per_group(grown, "decade", [F.desc("growth"), F.asc("bgram")], top).select(
        "decade", "rank", "bgram", (F.col("n") / F.col("words")).alias("share"), (F.col("n_before") / F.col("words_before")).alias("share_before"))


def row_keys_for_files(spark: SparkSession, paths, start: int = 0) -> DataFrame:
    """Raw 1-gram TSV files (gzip read directly) as keyed rows: each line's
    position over all files in name order, plus ``start``, is its row key.
    Lines missing a field keep their key but have NULL cells."""
    from skein.sources.files import read_numbered_lines

    lines = read_numbered_lines(spark, paths, file_col="source_file")
    parts = F.split(F.col("line"), "\t", -1)
    fields = lines.select("source_file", "line_no", *[F.get(parts, i).alias(c) for i, c in enumerate(CELLS)])
    keyed = K.dense_positions(fields, ["source_file", "line_no"])
    return keyed.select((F.col("pos") + F.lit(start)).cast("string").alias("row_key"), "source_file", "line_no", *CELLS)


def loaded_table(spark: SparkSession, root: str) -> DataFrame:
    """Good lines keyed by row_key, in key ranges sorted by key.

    Each source file is one load; a later file (in name order) would win a
    repeated cell.  Keys are unique here, so every good line appears once."""
    rows = ngram_rows(spark, root)
    keyed = K.file_positions(rows, "source_file", "line_no").withColumn("row_key", F.col("pos").cast("string"))
    good = keyed.where(~bad_line(keyed))
    # the load order is the file name order, so the name itself breaks ties
    cells = good.select("row_key", *CELLS, F.col("source_file").alias("_order"))
    return K.reduce_cells(cells, CELLS, "row_key", "_order", load_tasks(spark))


def ngram_bulk_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the loaded table as version 1 under ``out_dir``/table and the
    skipped lines to ``out_dir``/quarantine/lines; returns the stored version."""
    base = out_dir or scratch_path(spark, "keyed-table")
    ngram_quarantine(spark, root).write.parquet(f"{base}/quarantine/lines")
    return written(loaded_table(spark, root), f"{base}/table/v=0001")


def keyed_range_partition(spark: SparkSession, root: str) -> DataFrame:
    """Stores the loaded table in 12 key ranges, each apart, and describes them."""
    path = scratch_path(spark, "key-ranges")
    stored = K.store_key_ranges(loaded_table(spark, root), path, RANGES)
    return K.describe_key_ranges(stored).orderBy("part")


def cell_puts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "cell_puts").select("seq", "row_key", "column_name", "value")


def edited_table(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table after all puts, without storing a version."""
    return K.upsert_cells(loaded_table(spark, root), cell_puts(spark, root), CELLS, parts=load_tasks(spark))


def keyed_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Loads the table, applies all puts and writes the result as version 2;
    unusable puts go to ``out_dir``/quarantine/puts."""
    base = out_dir or scratch_path(spark, "keyed-table")
    loaded, puts = ngram_bulk_load(spark, root, base), cell_puts(spark, root)
    K.invalid_puts(puts, CELLS).write.parquet(f"{base}/quarantine/puts")
    return written(K.upsert_cells(loaded, puts, CELLS, parts=load_tasks(spark)), f"{base}/table/v=0002")


def put_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return K.invalid_puts(cell_puts(spark, root), CELLS)


def keyed_get(spark: SparkSession, root: str) -> DataFrame:
    return K.get_rows(edited_table(spark, root), cell_puts(spark, root))


def keyed_scan_numeric(spark: SparkSession, root: str) -> DataFrame:
    return K.scan_numeric(edited_table(spark, root), {"year": SCAN_YEAR}, {"match_count": SCAN_MIN_MATCHES})


def keyed_scan_binary(spark: SparkSession, root: str) -> DataFrame:
    return K.scan_binary(edited_table(spark, root), {"year": str(SCAN_YEAR)}, {"match_count": str(SCAN_MIN_MATCHES)})


def without_rows(spark: SparkSession, edited: DataFrame, found: DataFrame, base: str) -> DataFrame:
    """Writes the edited table without the found rows as version 3."""
    left = K.delete_rows(edited, found).repartitionByRange(load_tasks(spark), "row_key").sortWithinPartitions("row_key")
    return written(left, f"{base}/table/v=0003")


def keyed_delete_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Deletes the rows that the byte-comparing scan finds from the edited table."""
    base = out_dir or scratch_path(spark, "keyed-table")
    edited = keyed_upsert(spark, root, base)
    found = K.scan_binary(edited, {"year": str(SCAN_YEAR)}, {"match_count": str(SCAN_MIN_MATCHES)})
    return without_rows(spark, edited, found, base)


def keyed_table_session(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load, put, get, scan and delete, each step read from the version the
    previous step wrote.  Returns the final version."""
    base = out_dir or scratch_path(spark, "keyed-table")
    edited = keyed_upsert(spark, root, base)
    K.get_rows(edited, cell_puts(spark, root)).write.parquet(f"{base}/reports/get")
    found = K.scan_numeric(edited, {"year": SCAN_YEAR}, {"match_count": SCAN_MIN_MATCHES})
    return without_rows(spark, edited, written(found, f"{base}/reports/scan"), base)


def keyed_table_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every cell that an editing session changed: its text in the loaded table
    and in the session's final version, for checking and undoing the session."""
    base = out_dir or scratch_path(spark, "keyed-table")
    final = keyed_table_session(spark, root, base)
    return K.changed_cells(spark.read.parquet(f"{base}/table/v=0001"), final, CELLS)


# ---- reference SQL (DuckDB) over the stored tables -------------------------

_KEYS_SQL = """
WITH keyed AS (
  SELECT *, CAST(row_number() OVER (ORDER BY source_file, line_no) - 1 AS VARCHAR) AS row_key FROM ngram_rows
), loaded AS (
  SELECT row_key, bgram, year, match_count, volume_count FROM keyed
  WHERE bgram IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL AND volume_count IS NOT NULL
)"""

NGRAM_TSV_PARSE_SQL = """
SELECT source_file, line_no, bgram, year, match_count, volume_count FROM ngram_rows
WHERE bgram IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL AND volume_count IS NOT NULL"""

WORD_USAGE_HISTORY_SQL = """
WITH numbers AS (
  SELECT bgram, TRY_CAST(trim(year) AS DOUBLE) AS y, TRY_CAST(trim(match_count) AS DOUBLE) AS m FROM ngram_rows
  WHERE bgram IS NOT NULL AND volume_count IS NOT NULL
), yearly AS (
  SELECT bgram, CAST(y AS INTEGER) AS year, CAST(sum(m) AS BIGINT) AS n FROM numbers
  WHERE y = floor(y) AND m = floor(m) AND m > 0 GROUP BY 1, 2
), shares AS (SELECT *, n / sum(n) OVER (PARTITION BY year) AS share FROM yearly)
SELECT bgram, min(year) AS first_year, max(year) AS last_year, CAST(sum(n) AS BIGINT) AS matches,
       first(year ORDER BY share DESC, year) AS peak_year, max(share) AS peak_share
FROM shares GROUP BY bgram"""

NGRAM_ROW_KEYS_SQL = _KEYS_SQL + "\nSELECT source_file, line_no, row_key FROM keyed"

NGRAM_BULK_LOAD_SQL = _KEYS_SQL + "\nSELECT * FROM loaded"

_EDITED_SQL = _KEYS_SQL + """,
puts AS (
  SELECT row_key, column_name, arg_max(value, seq) AS value FROM cell_puts
  WHERE column_name IN ('bgram', 'year', 'match_count', 'volume_count') AND value IS NOT NULL
  GROUP BY row_key, column_name
), wide AS (
  SELECT row_key,
         max(value) FILTER (WHERE column_name = 'bgram') AS bgram,
         max(value) FILTER (WHERE column_name = 'year') AS year,
         max(value) FILTER (WHERE column_name = 'match_count') AS match_count,
         max(value) FILTER (WHERE column_name = 'volume_count') AS volume_count
  FROM puts GROUP BY row_key
), edited AS (
  SELECT coalesce(w.row_key, l.row_key) AS row_key,
         coalesce(w.bgram, l.bgram) AS bgram, coalesce(w.year, l.year) AS year,
         coalesce(w.match_count, l.match_count) AS match_count,
         coalesce(w.volume_count, l.volume_count) AS volume_count
  FROM loaded l FULL OUTER JOIN wide w ON l.row_key = w.row_key
), numeric_scan AS (
  SELECT * FROM edited
  WHERE CASE WHEN regexp_matches(trim(year), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(year) AS DOUBLE) END = 1671
    AND CASE WHEN regexp_matches(trim(match_count), '^[+-]?[0-9]+(\\.[0-9]+)?$')
             THEN CAST(trim(match_count) AS DOUBLE) END > 100
), binary_scan AS (
  SELECT * FROM edited
  WHERE (year IS NULL OR year = '1671') AND (match_count IS NULL OR match_count > '100')
)"""

KEYED_UPSERT_SQL = _EDITED_SQL + "\nSELECT * FROM edited"
KEYED_GET_SQL = _EDITED_SQL + "\nSELECT * FROM edited WHERE row_key IN (SELECT row_key FROM cell_puts)"
KEYED_SCAN_NUMERIC_SQL = _EDITED_SQL + "\nSELECT * FROM numeric_scan"
KEYED_SCAN_BINARY_SQL = _EDITED_SQL + "\nSELECT * FROM binary_scan"
KEYED_DELETE_ROWS_SQL = _EDITED_SQL + "\nSELECT * FROM edited WHERE row_key NOT IN (SELECT row_key FROM binary_scan)"
KEYED_TABLE_SESSION_SQL = _EDITED_SQL + "\nSELECT * FROM edited WHERE row_key NOT IN (SELECT row_key FROM numeric_scan)"

NGRAM_QUARANTINE_SQL = """
SELECT source_file, line_no, bgram, year, match_count, volume_count FROM ngram_rows
WHERE bgram IS NULL OR year IS NULL OR match_count IS NULL OR volume_count IS NULL"""

PUT_QUARANTINE_SQL = """
SELECT seq, row_key, column_name, value FROM cell_puts
WHERE column_name NOT IN ('bgram', 'year', 'match_count', 'volume_count') OR value IS NULL"""


KEYED_TABLE_CHANGES_SQL = _EDITED_SQL + """,
final AS (SELECT * FROM edited WHERE row_key NOT IN (SELECT row_key FROM numeric_scan)),
old_cells AS (UNPIVOT loaded ON bgram, year, match_count, volume_count INTO NAME column_name VALUE old_value),
new_cells AS (UNPIVOT final ON bgram, year, match_count, volume_count INTO NAME column_name VALUE new_value)
SELECT row_key, column_name, old_value, new_value
FROM old_cells FULL OUTER JOIN new_cells USING (row_key, column_name) WHERE old_value IS DISTINCT FROM new_value"""

WORDS_OF_THE_DECADE_SQL = """
WITH numbers AS (
  SELECT bgram, TRY_CAST(trim(year) AS DOUBLE) AS y, TRY_CAST(trim(match_count) AS DOUBLE) AS m FROM ngram_rows
  WHERE bgram IS NOT NULL AND volume_count IS NOT NULL
), counts AS (
  SELECT bgram, CAST(floor(y / 10) * 10 AS INTEGER) AS decade, CAST(sum(m) AS HUGEINT) AS n FROM numbers
  WHERE y = floor(y) AND y BETWEEN 1 AND 9999 AND m = floor(m) AND m > 0 GROUP BY 1, 2
), totals AS (SELECT decade, CAST(sum(n) AS HUGEINT) AS words FROM counts GROUP BY 1),
grown AS (
  SELECT c.decade, c.bgram, c.n, t.words, coalesce(b.n, 0) AS n_before, p.words AS words_before
  FROM counts c JOIN totals t USING (decade) JOIN totals p ON p.decade = c.decade - 10
  LEFT JOIN counts b ON b.bgram = c.bgram AND b.decade = c.decade - 10
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY n * words_before - n_before * words DESC, bgram) AS INTEGER) AS rank
  FROM grown WHERE n * words_before > n_before * words
)
SELECT decade, rank, bgram, n / words AS share, n_before / words_before AS share_before FROM ranked WHERE rank <= 10"""
