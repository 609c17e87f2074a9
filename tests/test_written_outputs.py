"""Queries store what they return, and what they reject, under a given folder."""

import pytest

from skein.plans import incidents as I
from skein.plans import keyed_table as KT
from skein.plans import linkgraph as L
from skein.plans import ratings as RP

TEXTS = [(I.offense_counts_2013, "offense_counts_2013"), (I.busiest_shift_2013, "busiest_shift_2013"),
         (I.offense_shift_modes_2013, "offense_shift_modes_2013"), (I.gun_share_by_year, "gun_share_by_year"),
         (RP.movie_recommend_top10, "top10")]
TABLES = [(I.incident_files_merge, "incidents_merged"), (KT.ngram_bulk_load, "table/v=0001"), (KT.keyed_upsert, "table/v=0002"),
          (KT.keyed_delete_rows, "table/v=0003"), (RP.ratings_parse, "clean_ratings"), (RP.recommend_all_users, "recommendations")]
REJECTED = [(L.edge_list_parse, L.edge_quarantine, "quarantine"), (KT.ngram_tsv_parse, KT.ngram_quarantine, "quarantine/lines"),
            (KT.keyed_upsert, KT.put_quarantine, "quarantine/puts"), (RP.ratings_parse, RP.rating_quarantine, "quarantine")]
name = lambda case: case[0].__name__


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("case", TEXTS, ids=name)
def test_text(spark, data_root, tmp_path, case):
    rows = case[0](spark, f"{data_root}/sf0.001", out_dir=str(tmp_path))
    text = spark.read.options(sep="\t", header=True).schema(rows.schema).csv(f"{tmp_path}/{case[1]}")
    assert rows.count() > 0 and _rows(text) == _rows(rows)


@pytest.mark.parametrize("case", TABLES, ids=name)
def test_table(spark, data_root, tmp_path, case):
    rows = case[0](spark, f"{data_root}/sf0.001", out_dir=str(tmp_path))
    assert rows.count() > 0 and _rows(spark.read.parquet(f"{tmp_path}/{case[1]}")) == _rows(rows)


@pytest.mark.parametrize("case", REJECTED, ids=name)
def test_rejected(spark, data_root, tmp_path, case):
    root = f"{data_root}/odd"
    case[0](spark, root, out_dir=str(tmp_path))
    assert _rows(spark.read.parquet(f"{tmp_path}/{case[2]}")) == _rows(case[1](spark, root))
