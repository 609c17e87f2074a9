"""Tables imported from original files equal the stored tables they came from."""

import csv
import gzip

import duckdb
import pytest

from skein.__main__ import main
from skein.plans import incidents as I
from skein.plans import keyed_table as KT
from skein.plans import linkgraph as L
from skein.plans import ratings as RP
from skein.sources.tables import load_table


def _rows(df):
    return sorted(df.collect(), key=repr)


@pytest.fixture(scope="module")
def raw(data_root, tmp_path_factory):
    """The stored tables of sf0.001 written back as the files they came from."""
    folder, root = tmp_path_factory.mktemp("raw"), f"{data_root}/sf0.001"
    table = lambda name, order: duckdb.sql(f"SELECT * FROM '{root}/{name}.parquet' ORDER BY {order}").fetchall()

    def lines(kind, rows, opener=open):
        (folder / kind).mkdir()
        files = {}
        for name, _, *fields in rows:
            files.setdefault(name, []).append("\t".join(f for f in fields if f is not None) + "\n")
        for name, texts in files.items():
            with opener(folder / kind / name, "wt", newline="") as out:
                out.writelines(texts)

    lines("links", table("link_lines", "crawl_file, line_no"))
    lines("incidents", table("incident_lines", "source_file, line_no"))
    lines("ngrams", table("ngram_rows", "source_file, line_no"), gzip.open)
    with open(folder / "ratings.csv", "w", newline="") as out:
        csv.writer(out).writerows(r for r in table("ratings", "ALL") if r[2] is not None)
    with open(folder / "movies.csv", "w", newline="") as out:
        csv.writer(out).writerows([("movieId", "title", "genres"), *table("movies", "ALL")])
    return folder


@pytest.fixture(scope="module")
def imported(spark, raw, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("imported") / "tables")
    main(["import", "--output", out, "--links", f"{raw}/links", "--ngrams", f"{raw}/ngrams/*.gz", "--incidents", f"{raw}/incidents",
          "--ratings", f"{raw}/ratings.csv", "--movies", f"{raw}/movies.csv"])
    return out


def test_links_and_their_jobs(spark, data_root, imported):
    root = f"{data_root}/sf0.001"
    assert _rows(L.edge_list_parse(spark, imported)) == _rows(L.edge_list_parse(spark, root))
    assert _rows(L.edge_quarantine(spark, imported).select("crawl_file", "line_no", "reason")) == _rows(
        L.edge_quarantine(spark, root).select("crawl_file", "line_no", "reason"))


def test_ngrams(spark, data_root, imported):
    # a missing field in the middle of a line can't be written to a file
    assert _rows(KT.good_lines(spark, imported)) == _rows(KT.good_lines(spark, f"{data_root}/sf0.001"))


def test_ratings_and_movies(spark, data_root, imported):
    root = f"{data_root}/sf0.001"
    assert _rows(load_table(spark, imported, "movies")) == _rows(load_table(spark, root, "movies"))
    assert _rows(RP.ratings_parse(spark, imported)) == _rows(RP.ratings_parse(spark, root))


def test_incidents_get_types_and_their_files(spark, imported):
    rows = I.incidents(spark, imported)
    assert rows.columns == [*I.INCIDENT_COLUMNS, "source_file"]
    bad = spark.read.parquet(f"{imported}/checked_incidents/bad_lines").count()
    files = rows.select("source_file").distinct().count()
    assert rows.count() + bad + files == load_table(spark, imported, "incident_lines").count()


def test_without_a_catalogue_every_rated_movie_is_known(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.5,100\n1,9,9.5,100\n")
    main(["import", "--output", f"{tmp_path}/t", "--ratings", f"{tmp_path}/r.csv", "--ratings-header"])
    assert [tuple(r) for r in RP.ratings_parse(spark, f"{tmp_path}/t").collect()] == [(1, 2, 3.5, 100)]
    assert [r["reason"] for r in RP.rating_quarantine(spark, f"{tmp_path}/t").collect()] == ["rating missing or out of range"]


def test_import_needs_files():
    with pytest.raises(SystemExit):
        main(["import", "--output", "unused"])


def test_earlier_output_is_never_replaced(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("a\tb\n")
    main(["import", "--output", f"{tmp_path}/t", "--links", f"{tmp_path}/a.tsv"])
    with pytest.raises(Exception, match="(?i)exist"):
        main(["import", "--output", f"{tmp_path}/t", "--links", f"{tmp_path}/a.tsv"])
    assert load_table(spark, f"{tmp_path}/t", "link_lines").count() == 1
