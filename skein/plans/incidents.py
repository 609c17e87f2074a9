"""Incident analytics over the yearly incident files.

The input is one table of all yearly files (``incidents_YYYY.csv``), one row
per incident record with its ``source_file``.  Values are compared exactly
(case and spaces matter), NULL is a group of its own unless a job says
otherwise, and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import utc_year
from skein.operators import tabular as T
from skein.operators.near_repeats import near_repeats
from skein.session import scratch_path
from skein.sources.files import reported
from skein.sources.storage import written
from skein.sources.tables import load_table

# the columns of every yearly file, in header order
INCIDENT_COLUMNS = (
    "ccn", "report_dat", "shift", "method", "offense", "block", "ward", "district", "psa",
    "start_date", "end_date", "latitude", "longitude",
)
YEARLY_FILE_PATTERN = r"^incidents_([0-9]{4})\.csv$"
FILE_2013 = "incidents_2013.csv"


def check_same_header(df: DataFrame, expected=INCIDENT_COLUMNS, file_col: str = "source_file") -> DataFrame:
    """Fail unless the table has exactly the yearly files' columns, in order,
    and every row names a yearly file.  The per-row check runs inside the scan."""
    actual = tuple(c for c in df.columns if c != file_col)
    if actual != tuple(expected):
        raise ValueError(f"incident files disagree on their header: expected {list(expected)}, got {list(actual)}")
    bad = ~F.coalesce(F.col(file_col).rlike(YEARLY_FILE_PATTERN), F.lit(False))
    return df.withColumn(
        file_col,
        F.when(bad, F.raise_error(F.concat(F.lit("not a yearly incident file: "), F.col(file_col).cast("string"))))
        .otherwise(F.col(file_col)),
    )


def with_file_year(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    return df.withColumn("file_year", F.regexp_extract(F.col(file_col), YEARLY_FILE_PATTERN, 1).try_cast("int"))


def incidents(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "incidents")


def file_2013(spark: SparkSession, root: str) -> DataFrame:
    return incidents(spark, root).where(F.col("source_file") == FILE_2013)


def _report(report: DataFrame, out_dir: str | None, name: str, *order: F.Column) -> DataFrame:
    """The rows of a report, also written as text to ``out_dir``/``name``, by
    default in a new folder in the checkpoint folder."""
    return reported(report, f"{out_dir or scratch_path(report.sparkSession, 'incidents')}/{name}", *order)


def incident_files_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every row of every yearly file, unchanged, with the file's year; written
    as a table to ``out_dir``/incidents_merged."""
    rows = with_file_year(check_same_header(incidents(spark, root)).select(*INCIDENT_COLUMNS, "source_file"))
    return written(rows, f"{out_dir or scratch_path(spark, 'incidents')}/incidents_merged")


def incident_extract_2013(spark: SparkSession, root: str) -> DataFrame:
    """The 2013 file cut down to what its reports use; prints the columns' types."""
    extract = file_2013(spark, root).select("ccn", "report_dat", "offense", "method", "end_date", "district")
    extract.printSchema()
    return extract


def offense_counts_2013(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    counts = T.count_by_keys(file_2013(spark, root), "offense")
    return _report(counts, out_dir, "offense_counts_2013", F.col("n").desc(), F.col("offense").asc_nulls_last())


def busiest_shift_2013(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(T.most_frequent(file_2013(spark, root), "shift"), out_dir, "busiest_shift_2013")


def offense_shift_modes_2013(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    modes = T.group_modes(file_2013(spark, root), "offense", "shift")
    order = F.col("n").desc(), F.col("offense"), F.col("shift").asc_nulls_last()
    return _report(modes, out_dir, "offense_shift_modes_2013", *order)


def gun_share_by_year(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each report year's share of all 'GUN' incidents (over all years)."""
    guns = incidents(spark, root).where(F.col("method") == "GUN")
    counts = T.count_by_keys(guns.select(utc_year(F.col("report_dat")).alias("year")), "year")
    return _report(T.share_of_total(counts, "n", "fraction"), out_dir, "gun_share_by_year", F.col("year"))


def method_frequency(spark: SparkSession, root: str) -> DataFrame:
    return T.frequency_table(incidents(spark, root), "method")


def offense_shift_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.count_by_keys(incidents(spark, root), ["offense", "shift"])


def offense_max_shift_count(spark: SparkSession, root: str) -> DataFrame:
    counts = T.count_by_keys(incidents(spark, root), ["offense", "shift"])
    return T.max_by_key(counts, "offense", "n", "max_n")


def method_reported_by_year(spark: SparkSession, root: str) -> DataFrame:
    return (
        incidents(spark, root)
        .groupBy(utc_year(F.col("report_dat")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("method").alias("n_method"))
    )


def district_share(spark: SparkSession, root: str) -> DataFrame:
    counts = T.count_by_keys(incidents(spark, root), "district")
    return T.share_of_total(counts, "n", "share")


def offense_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return T.count_by_keys(with_file_year(incidents(spark, root)), ["file_year", "offense"])


def offense_shift_modes_all_years(spark: SparkSession, root: str) -> DataFrame:
    return T.group_modes(incidents(spark, root), "offense", "shift")


def district_shift_modes(spark: SparkSession, root: str) -> DataFrame:
    return T.group_modes(incidents(spark, root), "district", "shift")


def incident_year_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cases per year for every offence and district, with subtotals by offence,
    by district and over all, and the change from the year before.

    A case (``ccn``) filed several times counts once in each group.  Records
    without a case number or report date don't count.  Every group has a row
    for each year from the first to the last, also without cases."""
    cases = incidents(spark, root).where("ccn is not null").select("ccn", "offense", "district", utc_year(F.col("report_dat")).alias("year"))
    return T.yearly_changes(cases.where("year is not null"), "year", "ccn", ["offense", "district"])


def near_repeat_incidents(spark: SparkSession, root: str, metres: float = 400, days: int = 14) -> DataFrame:
    """For every incident, how many cases of the same offence began close by in
    the two weeks before, and when the last of them did.  Incidents without a
    case number, offence, start or valid position are left out."""
    placed = incidents(spark, root).where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.col("ccn").alias("case"), F.col("offense").alias("kind"), F.col("start_date").alias("began"), "latitude", "longitude")
    return near_repeats(placed.dropna(), metres, days).withColumnsRenamed({"case": "ccn", "kind": "offense", "began": "start_date"})


def run_incident_report(spark: SparkSession, root: str, out_dir: str) -> None:
    """The incident job: merged table plus the tab-separated reports."""
    for step in (incident_files_merge, offense_counts_2013, busiest_shift_2013, offense_shift_modes_2013, gun_share_by_year):
        step(spark, root, out_dir)


# ---- reference SQL (DuckDB) over the stored tables -------------------------

INCIDENT_FILES_MERGE_SQL = """
SELECT ccn, report_dat, shift, method, offense, block, ward, district, psa, start_date, end_date,
       latitude, longitude, source_file,
       CAST(regexp_extract(source_file, 'incidents_([0-9]{4})\\.csv', 1) AS INTEGER) AS file_year
FROM incidents"""

INCIDENT_EXTRACT_2013_SQL = """
SELECT ccn, report_dat, offense, method, end_date, district FROM incidents WHERE source_file = 'incidents_2013.csv'"""

OFFENSE_COUNTS_2013_SQL = """
SELECT offense, count(*) AS n FROM incidents WHERE source_file = 'incidents_2013.csv'
GROUP BY offense ORDER BY n DESC, offense ASC NULLS LAST"""

BUSIEST_SHIFT_2013_SQL = """
SELECT shift, count(*) AS n FROM incidents WHERE source_file = 'incidents_2013.csv'
GROUP BY shift ORDER BY n DESC, shift ASC NULLS LAST LIMIT 1"""

OFFENSE_SHIFT_MODES_2013_SQL = """
WITH c AS (SELECT offense, shift, count(*) AS n FROM incidents
           WHERE source_file = 'incidents_2013.csv' AND offense IS NOT NULL GROUP BY offense, shift)
SELECT offense, shift, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.offense = c.offense)
ORDER BY n DESC, offense, shift NULLS LAST"""

GUN_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT CAST(year(report_dat AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n
           FROM incidents WHERE method = 'GUN' GROUP BY 1)
SELECT year, n, n / sum(n) OVER () AS fraction FROM c ORDER BY year NULLS FIRST"""

METHOD_FREQUENCY_SQL = """
SELECT method, count(*) AS n FROM incidents GROUP BY method ORDER BY n DESC, method ASC NULLS LAST"""

OFFENSE_SHIFT_COUNTS_SQL = """
SELECT offense, shift, count(*) AS n FROM incidents GROUP BY offense, shift"""

OFFENSE_MAX_SHIFT_COUNT_SQL = """
SELECT offense, max(n) AS max_n FROM (SELECT offense, shift, count(*) AS n FROM incidents GROUP BY 1, 2)
GROUP BY offense"""

METHOD_REPORTED_BY_YEAR_SQL = """
SELECT CAST(year(report_dat AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_rows, count(method) AS n_method
FROM incidents GROUP BY 1"""

DISTRICT_SHARE_SQL = """
SELECT district, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM incidents GROUP BY district"""

OFFENSE_COUNTS_BY_YEAR_SQL = """
SELECT CAST(regexp_extract(source_file, 'incidents_([0-9]{4})\\.csv', 1) AS INTEGER) AS file_year,
       offense, count(*) AS n
FROM incidents GROUP BY 1, 2"""

_MODES_SQL = """
WITH c AS (SELECT {g}, shift, count(*) AS n FROM incidents WHERE {g} IS NOT NULL GROUP BY {g}, shift)
SELECT {g}, shift, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.{g} = c.{g})"""

OFFENSE_SHIFT_MODES_ALL_YEARS_SQL = _MODES_SQL.format(g="offense")
DISTRICT_SHIFT_MODES_SQL = _MODES_SQL.format(g="district")

INCIDENT_YEAR_CHANGES_SQL = """
WITH cases AS (
  SELECT ccn, offense, district, CAST(year(report_dat AT TIME ZONE 'UTC') AS INTEGER) AS year FROM incidents
  WHERE ccn IS NOT NULL AND report_dat IS NOT NULL
), counts AS (
  SELECT year, offense, district, count(DISTINCT ccn) AS n,
         CASE GROUPING(offense, district) WHEN 0 THEN 'offense_district' WHEN 1 THEN 'offense' WHEN 2 THEN 'district' ELSE 'all' END AS level
  FROM cases GROUP BY GROUPING SETS ((year, offense, district), (year, offense), (year, district), (year))
), slots AS (
  SELECT * FROM (SELECT DISTINCT level, offense, district FROM counts),
                (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM counts)
), filled AS (
  SELECT s.year, s.level, s.offense, s.district, coalesce(c.n, 0) AS n
  FROM slots s LEFT JOIN counts c ON s.year = c.year AND s.level = c.level
    AND s.offense IS NOT DISTINCT FROM c.offense AND s.district IS NOT DISTINCT FROM c.district
), compared AS (SELECT *, lag(n) OVER (PARTITION BY level, offense, district ORDER BY year) AS n_before FROM filled)
SELECT *, (n - n_before) / nullif(n_before, 0)::DOUBLE AS change FROM compared"""

NEAR_REPEAT_INCIDENTS_SQL = """
WITH records AS (
  SELECT DISTINCT ccn, offense, start_date, latitude, longitude FROM incidents
  WHERE ccn IS NOT NULL AND offense IS NOT NULL AND start_date IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.*, b.ccn AS other, b.start_date AS other_start
  FROM records a JOIN records b ON a.offense = b.offense AND a.ccn <> b.ccn
    AND b.start_date < a.start_date AND b.start_date >= a.start_date - INTERVAL 336 HOUR
  WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 400
), found AS (
  SELECT ccn, offense, start_date, latitude, longitude, count(DISTINCT other) AS nearby_before, max(other_start) AS last_before
  FROM pairs GROUP BY ALL
)
SELECT r.*, coalesce(nearby_before, 0) AS nearby_before, last_before
FROM records r LEFT JOIN found USING (ccn, offense, start_date, latitude, longitude)"""
