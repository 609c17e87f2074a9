import csv
import datetime as dt

import pytest

from skein.plans import incident_files as IF
from skein.plans.incidents import INCIDENT_COLUMNS
from skein.sources.tables import load_table

HEADER = ",".join(c.upper() for c in INCIDENT_COLUMNS)
GOOD = '7,2013-05-01T17:30:00.000Z,DAY,GUN ,"A ""B"", C",,4,,401,,,38.5,-77.0'
LINES = [  # made up for the test
    HEADER,
    GOOD,
    GOOD.replace("7,", "PENDING,", 1),
    GOOD + ",more",
    "7,2013-05-01T17:30:00.000Z",
    "",
    GOOD.replace(",4,", ",N/A,") + "\r",
]


def _lines(spark, lines, file="x-2013.csv"):
    return spark.createDataFrame([(file, k, t) for k, t in enumerate(lines, 1)], "source_file string, line_no long, line string")


def test_fields_types_and_bad_lines(spark):
    rows = {r["line_no"]: r for r in IF.parse_incident_lines(_lines(spark, LINES)).collect()}
    assert {k: r["bad"] for k, r in rows.items()} == {2: False, 3: True, 4: True, 5: True, 6: True, 7: True}
    good = rows[2]
    assert (good["ccn"], good["method"], good["offense"], good["block"]) == (7, "GUN ", 'A "B", C', None)
    assert good["report_dat"] == dt.datetime(2013, 5, 1, 17, 30) and good["end_date"] is None
    assert (good["ward"], good["district"], good["psa"], good["latitude"]) == (4, None, 401, 38.5)


@pytest.mark.parametrize("header", [HEADER.replace("WARD", "ZONE"), HEADER + ",MORE", GOOD])
def test_other_header_fails(spark, header):
    both = _lines(spark, LINES).union(_lines(spark, [header, GOOD], "y-2014.csv"))
    with pytest.raises(Exception, match="names other columns: y-2014.csv"):
        IF.parse_incident_lines(both).collect()


def _expected(lines):
    """Good rows by Python's csv module, as (file, line) -> values in text."""
    time = lambda v: dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%fZ")
    kinds = {"bigint": int, "int": int, "double": float, "timestamp": time, "string": str}
    headers, rows = {}, {}
    for file, number, line in sorted(lines):
        fields = next(csv.reader([line.removesuffix("\r")]), [])
        if number == 1:
            headers[file] = [f.lower() for f in fields]
        elif len(fields) == len(headers[file]):
            named = dict(zip(headers[file], fields))
            try:
                rows[file, number] = tuple(kinds[k](named[c]) if named[c] else None for c, k in IF.COLUMN_TYPES.items())
            except ValueError:
                pass
    return rows


def test_import_matches_csv_module_and_keeps_every_line(spark, sf001, tmp_path):
    lines = [tuple(r) for r in load_table(spark, sf001, "incident_lines").select("source_file", "line_no", "line").collect()]
    got = IF.incident_files_import(spark, sf001, str(tmp_path)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == _expected(lines)
    bad = spark.read.parquet(f"{tmp_path}/bad_lines").count()
    assert bad > 0 and len(got) + bad + len({f for f, _, _ in lines}) == len(lines)


def test_report_from_raw_files_equals_report_from_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x-2013.csv").write_text("\n".join([HEADER, GOOD, GOOD.replace("DAY", "EVENING"), GOOD]) + "\n")
    rows = IF.import_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows.count() == 3
    sections = {k: [tuple(r) for r in s.collect()] for k, s in IF.report_sections(rows).items()}
    assert sections == {
        "offense_count": [('A "B", C', 3)], "busiest_shift": [("DAY", 2)],
        "offense_shift_mode": [('A "B", C', "DAY", 2)], "gun_share": [],
    }


def test_report_sections(spark, sf001, tmp_path):
    rows = IF.incident_report_from_files(spark, sf001, str(tmp_path)).collect()
    assert {r["section"] for r in rows} == {"offense_count", "busiest_shift", "offense_shift_mode", "gun_share"}
    assert sum(r["fraction"] for r in rows if r["section"] == "gun_share") == pytest.approx(1)
    written = (tmp_path / "busiest_shift").glob("part-*")
    busiest = next(r for r in rows if r["section"] == "busiest_shift")
    assert f"{busiest['shift']}\t{busiest['n']}" in "".join(p.read_text() for p in written)
