import pytest

from skein.plans import incidents as I
from tests.oracle import assert_same_rows, duck

CASES = [
    (I.incident_files_merge, I.INCIDENT_FILES_MERGE_SQL, False),
    (I.incident_extract_2013, I.INCIDENT_EXTRACT_2013_SQL, False),
    (I.offense_counts_2013, I.OFFENSE_COUNTS_2013_SQL, True),
    (I.busiest_shift_2013, I.BUSIEST_SHIFT_2013_SQL, True),
    (I.offense_shift_modes_2013, I.OFFENSE_SHIFT_MODES_2013_SQL, True),
    (I.gun_share_by_year, I.GUN_SHARE_BY_YEAR_SQL, True),
    (I.method_frequency, I.METHOD_FREQUENCY_SQL, True),
    (I.offense_shift_counts, I.OFFENSE_SHIFT_COUNTS_SQL, False),
    (I.offense_max_shift_count, I.OFFENSE_MAX_SHIFT_COUNT_SQL, False),
    (I.method_reported_by_year, I.METHOD_REPORTED_BY_YEAR_SQL, False),
    (I.district_share, I.DISTRICT_SHARE_SQL, False),
    (I.offense_counts_by_year, I.OFFENSE_COUNTS_BY_YEAR_SQL, False),
    (I.offense_shift_modes_all_years, I.OFFENSE_SHIFT_MODES_ALL_YEARS_SQL, False),
    (I.district_shift_modes, I.DISTRICT_SHIFT_MODES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, ordered, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql), ordered=ordered)


def _hand_table(spark):
    rows = [
        ("THEFT", "DAY", "GUN", "2012-03-01 10:00:00", "incidents_2012.csv"),
        ("THEFT", "DAY", "OTHERS", "2012-04-01 10:00:00", "incidents_2012.csv"),
        ("THEFT", "EVENING", "GUN", "2013-04-01 10:00:00", "incidents_2013.csv"),
        ("ARSON", "DAY", "GUN", "2013-05-01 10:00:00", "incidents_2013.csv"),
        ("ARSON", "MIDNIGHT", "KNIFE", "2013-06-01 10:00:00", "incidents_2013.csv"),
        (None, "DAY", "OTHERS", "2014-06-01 10:00:00", "incidents_2014.csv"),
        ("ROBBERY", None, "GUN", None, "incidents_2015.csv"),
    ]
    return spark.createDataFrame(rows, "offense string, shift string, method string, ts string, source_file string") \
        .selectExpr("offense", "shift", "method", "CAST(ts AS TIMESTAMP) AS report_dat", "source_file")


def test_group_modes_keep_ties_and_drop_null_group(spark):
    from skein.operators.tabular import group_modes

    got = sorted(tuple(r) for r in group_modes(_hand_table(spark), "offense", "shift").collect())
    assert got == sorted([("THEFT", "DAY", 2), ("ARSON", "DAY", 1), ("ARSON", "MIDNIGHT", 1), ("ROBBERY", None, 1)])


def test_gun_share_is_over_all_years(spark):
    from pyspark.sql import functions as F
    from skein.operators import tabular as T

    df = _hand_table(spark).where(F.col("method") == "GUN")
    counts = T.count_by_keys(df.select(F.year("report_dat").alias("year")), "year")
    got = {r["year"]: r["fraction"] for r in T.share_of_total(counts, "n", "fraction").collect()}
    assert got == {2012: 0.25, 2013: 0.5, None: 0.25}


def test_header_mismatch_fails(spark):
    df = _hand_table(spark)
    with pytest.raises(ValueError):
        I.check_same_header(df)
