"""The batch jobs run end to end and write their outputs."""

import os

from skein.__main__ import main


def _tables(path):
    return sorted(n for n in os.listdir(path) if not n.startswith("."))


def test_incident_and_pagerank_jobs(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    main(["incidents", "--input", root, "--output", str(tmp_path / "inc")])
    assert _tables(tmp_path / "inc") == ["busiest_shift_2013", "gun_share_by_year", "incidents_merged",
                                         "offense_counts_2013", "offense_shift_modes_2013"]
    main(["pagerank", "--input", root, "--output", str(tmp_path / "pr")])
    top = spark.read.option("sep", "\t").option("header", True).csv(str(tmp_path / "pr" / "top100"))
    assert top.columns == ["position", "id", "rank"] and 0 < top.count() <= 100


def test_keyed_and_trending_jobs(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    main(["keyed", "--input", root, "--output", str(tmp_path / "kt")])
    assert {"table", "reports", "quarantine"} <= set(_tables(tmp_path / "kt"))
    main(["trending", "--input", root, "--output", str(tmp_path / "tr")])
    assert {"report", "report_lines", "late", "ingest", "window_counts"} <= set(_tables(tmp_path / "tr"))
