"""The original yearly incident CSV files: one typed table and its report.

Files come as numbered lines (source_file, line_no, line), either stored as the
table ``incident_lines`` or read from the files themselves.  Line 1 of a file
is its header; the order of the columns differs between files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import utc_year
from skein.operators import tabular as T
from skein.plans.incidents import INCIDENT_COLUMNS
from skein.session import scratch_path
from skein.sources.files import read_numbered_lines, write_delimited
from skein.sources.storage import per_file
from skein.sources.tables import load_table

COLUMN_TYPES = {
    "ccn": "bigint", "report_dat": "timestamp", "shift": "string", "method": "string", "offense": "string",
    "block": "string", "ward": "int", "district": "int", "psa": "int", "start_date": "timestamp",
    "end_date": "timestamp", "latitude": "double", "longitude": "double",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
SECTIONS = "section string, offense string, shift string, year int, n bigint, fraction double"


def _fields(line: Column) -> Column:
    """The fields of a CSV line as an array, or NULL if their number is wrong."""
    names = [f"f{k}" for k in range(len(INCIDENT_COLUMNS))]
    schema = ", ".join(f"{n} string" for n in names) + ", broken string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "escape": '"', "maxCharsPerColumn": "-1"}
    text = F.regexp_replace(line, "\r$", "")
    row = F.from_csv(text, schema, options)
    return F.when((text != "") & row["broken"].isNull(), F.array(*(row[n] for n in names)))


def _typed(text: Column, kind: str) -> Column:
    """A field's value, NULL if it isn't of the type."""
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT)) if kind == "timestamp" else text.try_cast(kind)


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Every line after its file's header: source_file, line_no, line, the
    typed columns, and ``bad``, true if the number of fields is wrong or a
    value isn't of its column's type.  An empty field is NULL.

    Fails if a file has no header or one that names other columns."""
    expected = F.array(*(F.lit(c.upper()) for c in sorted(INCIDENT_COLUMNS)))
    fields = lines.select("source_file", "line_no", "line", _fields(F.col("line")).alias("fields"))
    headers = fields.where("line_no = 1").select("source_file", F.col("fields").alias("header"))
    agree = F.coalesce(F.sort_array("header") == expected, F.lit(False))
    failure = F.raise_error(F.concat(F.lit("the header names other columns: "), F.col("source_file")))
    header = F.when(agree, F.col("header")).otherwise(failure.cast("array<string>"))
    texts = {c: F.element_at("fields", F.array_position("header", F.lit(c.upper())).cast("int")) for c in COLUMN_TYPES}
    text = lambda c: F.when(texts[c] != "", texts[c])
    values = [_typed(text(c), kind).alias(c) for c, kind in COLUMN_TYPES.items()]
    wrong = F.col("fields").isNull()
    for c, kind in COLUMN_TYPES.items():
        wrong = wrong | (text(c).isNotNull() & _typed(text(c), kind).isNull())
    return (
        fields.join(per_file(headers, "file-headers"), "source_file", "left").withColumn("header", header)
        .where("line_no > 1 and header is not null")
        .select("source_file", "line_no", "line", *values, wrong.alias("bad"))
    )


def import_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes the typed rows to ``incidents`` and the bad lines to
    ``bad_lines`` under ``out_dir``; returns the written rows."""
    parsed = parse_incident_lines(lines)
    parsed.where("bad").select("source_file", "line_no", "line").write.parquet(f"{out_dir}/bad_lines")
    good = parsed.where("not bad").select("source_file", "line_no", *INCIDENT_COLUMNS)
    good.write.parquet(f"{out_dir}/incidents")
    return lines.sparkSession.read.schema(good.schema).parquet(f"{out_dir}/incidents")


def import_csv_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str) -> DataFrame:
    """The same from the CSV files at ``paths``."""
    return import_lines(read_numbered_lines(spark, paths, file_col="source_file"), out_dir)


def incident_files_import(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The rows of all stored yearly files."""
    return import_lines(load_table(spark, root, "incident_lines"), out_dir or scratch_path(spark, "incident-files"))


def report_sections(incidents: DataFrame) -> dict[str, DataFrame]:
    """Offence counts, busiest shift and busiest shifts per offence of the 2013
    files, and each year's share of the incidents with a gun."""
    of_2013 = incidents.where(F.col("source_file").endswith("-2013.csv"))
    guns = incidents.where("method = 'GUN'").select(utc_year(F.col("report_dat")).alias("year"))
    return {
        "offense_count": T.frequency_table(of_2013, "offense"),
        "busiest_shift": T.most_frequent(of_2013, "shift"),
        "offense_shift_mode": T.group_modes(of_2013, "offense", "shift"),
        "gun_share": T.share_of_total(T.count_by_keys(guns, "year"), "n", "fraction"),
    }


def incident_report_from_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All sections of the report in one table; each is also written as
    tab-separated text beside the imported rows."""
    out = out_dir or scratch_path(spark, "incident-report")
    report = spark.createDataFrame([], SECTIONS)
    for name, section in report_sections(incident_files_import(spark, root, out)).items():
        write_delimited(section, f"{out}/{name}")
        report = report.unionByName(section.withColumn("section", F.lit(name)), allowMissingColumns=True)
    return report
