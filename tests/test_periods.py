"""Reports by day, year and decade, and what a session changed, against SQL."""

import os

import pytest

from skein.operators import keyed as K
from skein.operators.activity import active_users, add_active_days
from skein.operators.tabular import yearly_changes
from skein.plans import incidents, keyed_table, ratings
from skein.plans.keyed_table import whole_number
from tests.oracle import assert_same_rows, duck

QUERIES = {
    "year changes": (incidents.incident_year_changes, incidents.INCIDENT_YEAR_CHANGES_SQL),
    "raters": (ratings.active_raters_by_day, ratings.ACTIVE_RATERS_BY_DAY_SQL),
    "decades": (keyed_table.words_of_the_decade, keyed_table.WORDS_OF_THE_DECADE_SQL),
    "changes": (keyed_table.keyed_table_changes, keyed_table.KEYED_TABLE_CHANGES_SQL),
}


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_report_matches_sql(spark, data_root, name, size):
    query, sql = QUERIES[name]
    root = os.path.join(data_root, size)
    assert_same_rows(query(spark, root), duck(root, sql))


def test_years_without_cases_and_repeated_cases(spark):
    rows = [(2010, 1, "a"), (2010, 1, "a"), (2010, 1, None), (2012, 2, "a"), (2012, 3, "a")]
    got = yearly_changes(spark.createDataFrame(rows, "year int, ccn long, kind string"), "year", "ccn", ["kind"]).collect()
    assert {(r.level, r.kind, r.year): (r.n, r.n_before, r.change) for r in got} == {
        ("all", None, 2010): (1, None, None), ("all", None, 2011): (0, 1, -1.0), ("all", None, 2012): (2, 0, None),
        ("kind", "a", 2010): (1, None, None), ("kind", "a", 2011): (0, 1, -1.0), ("kind", "a", 2012): (2, 0, None),
        ("kind", None, 2010): (1, None, None), ("kind", None, 2011): (0, 1, -1.0), ("kind", None, 2012): (0, 0, None),
    }


def test_active_days_add_up_in_any_order(spark, sf001, tmp_path):
    rated = ratings.raw_ratings(spark, sf001)
    for part in (2, 0, 1, 0):
        add_active_days(rated.where(f"pmod(hash(user_id, movie_id), 3) = {part}"), f"{tmp_path}/parts")
    whole = ratings.active_raters_by_day(spark, sf001, f"{tmp_path}/whole")
    assert active_users(spark, f"{tmp_path}/parts").exceptAll(whole).isEmpty()
    assert whole.where("not (1 <= users_1d and users_1d <= users_7d and users_7d <= users_30d)").isEmpty()


def test_changes_redo_and_undo_a_session(spark, sf001, tmp_path):
    changes = keyed_table.keyed_table_changes(spark, sf001, str(tmp_path))
    before, after = (spark.read.parquet(f"{tmp_path}/table/v={v}") for v in ("0001", "0003"))
    for start, end, undo in ((before, after, False), (after, before, True)):
        got = K.apply_changes(start, changes, keyed_table.CELLS, undo)
        end = end.dropna("all", subset=list(keyed_table.CELLS))
        assert got.exceptAll(end).isEmpty() and end.exceptAll(got).isEmpty()
    assert not changes.isEmpty()


def test_a_cell_is_read_once_however_often_its_value_is_used(spark, capsys):
    cells = spark.createDataFrame([(" 120.0 ",), ("1.5",), ("x",), (None,)], "cell string").select(whole_number("cell").alias("n"))
    cells.explain()
    assert 0 < capsys.readouterr().out.count("regexp_replace(") <= 2
    assert [r.n for r in cells.collect()] == [120, None, None, None]
