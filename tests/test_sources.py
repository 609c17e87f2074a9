import gzip

import pytest
from pyspark.sql import functions as F

from skein.plans.linkgraph import read_edge_files


def test_edge_files_with_crlf_comments_and_bad_lines(spark, tmp_path):
    p = tmp_path / "g1.tsv"
    p.write_bytes(b"# comment\r\na \t b\textra\r\na\r\na\t\r\n01\t1\r\n")
    rows = sorted((r["line_no"], r["kind"], r["src"], r["dst"]) for r in read_edge_files(spark, str(p)).collect())
    assert rows == [(1, "comment", None, None), (2, "edge", "a", "b"), (3, "rejected", None, None),
                    (4, "rejected", None, None), (5, "edge", "01", "1")]


def test_utc_year_ignores_session_zone(spark):
    from skein.functions.text import utc_year

    df = spark.createDataFrame([("2013-12-31 23:30:00",)], "s string").select(F.to_timestamp("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(F.to_timestamp(F.lit("2013-12-31 23:30:00")).alias("ts"))
        assert shifted.select(utc_year(F.col("ts"))).first()[0] == 2014
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(utc_year(F.col("ts"))).first()[0] == 2013
