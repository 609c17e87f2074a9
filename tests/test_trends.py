import datetime as dt
import os

import pytest

from skein.plans import trends as TR
from skein.streaming import posts as P
from tests.oracle import assert_same_rows, duck

BATCH = [
    (TR.keyword_filter_posts, TR.KEYWORD_FILTER_POSTS_SQL),
    (TR.hashtag_extract, TR.HASHTAG_EXTRACT_SQL),
    (TR.hashtag_totals, TR.HASHTAG_TOTALS_SQL),
    (TR.trending_hashtags_batch, TR.TRENDING_HASHTAGS_BATCH_SQL),
]

STREAMED = [
    (TR.trending_hashtags_stream, TR.TRENDING_HASHTAGS_STREAM_SQL),
    (TR.window_tag_counts, TR.WINDOW_TAG_COUNTS_SQL),
    (TR.late_posts_dropped, TR.LATE_POSTS_DROPPED_SQL),
    (TR.post_stream_ingest, TR.POST_STREAM_INGEST_SQL),
    (TR.distinct_tags_per_window, TR.DISTINCT_TAGS_PER_WINDOW_SQL),
    (TR.trend_report_lines, TR.TREND_REPORT_LINES_SQL),
    (TR.trending_hashtags_by_lang, TR.TRENDING_HASHTAGS_BY_LANG_SQL),
]


@pytest.mark.parametrize("fn,sql", BATCH + STREAMED, ids=[c[0].__name__ for c in BATCH + STREAMED])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql))


def test_approx_distinct_within_tolerance(spark, sf001):
    exact = {start.astimezone(dt.timezone.utc).replace(tzinfo=None): n
             for start, _end, n in duck(sf001, TR.DISTINCT_TAGS_PER_WINDOW_SQL).rows}
    est = {r["window_start"]: r["distinct_tags_est"] for r in TR.distinct_tags_per_window_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


# made-up posts for the test, delivered as three files in this order
DELIVERIES = [
    [(1, _t(0, 0, 30), "lunar #a #a #A #a,"), (2, _t(0, 2), "Lunar  #a # x#y #b\nc")],
    [(3, _t(1, 0), "lunar #flush"), (1, _t(0, 0, 30), "lunar #a #a #A #a,")],
    [(4, _t(0, 1), "lunar #late"), (5, _t(0, 3), "no topic #zzz")],
]


def _write_deliveries(spark, folder, deliveries, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(deliveries, start=first):
        rows = [(pid, ts, _t(2, 0, 0) + dt.timedelta(minutes=i), "u", "en", text) for pid, ts, text in batch]
        pdf = spark.createDataFrame(rows, P.INGEST_SCHEMA).toPandas()
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _report(spark, out):
    return sorted((r["window_end"], r["tag"], r["n"], r["distinct_tags"])
                  for r in P.read_output(spark, out, "report", P.REPORT_SCHEMA).collect())


def test_hand_stream_reports_closed_windows_once(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_deliveries(spark, src, DELIVERIES)
    out = TR.run_stream(spark, src, str(tmp_path / "out"), max_files_per_trigger=1)
    rep = _report(spark, out)
    ends = sorted({r[0] for r in rep})
    assert ends == [_t(0, m) for m in (2, 4, 6, 8, 10, 12)]
    first = {r[1]: (r[2], r[3]) for r in rep if r[0] == _t(0, 2)}
    assert first == {"#a": (2, 3), "#A": (1, 3), "#a,": (1, 3)}
    mid = {r[1]: (r[2], r[3]) for r in rep if r[0] == _t(0, 6)}
    assert mid == {"#a": (3, 5), "#": (1, 5), "#A": (1, 5), "#a,": (1, 5), "#b\nc": (1, 5)}
    last = {r[1]: r[2] for r in rep if r[0] == _t(0, 12)}
    assert last == {"#": 1, "#a": 1, "#b\nc": 1}
    late = P.read_output(spark, out, "late", P.LATE_SCHEMA).collect()
    assert [(r["post_id"], r["watermark_lag_s"]) for r in late] == [(4, 3540.0)]
    ingest = sorted(r["post_id"] for r in P.read_output(spark, out, "ingest", P.INGEST_SCHEMA).collect())
    assert ingest == [1, 2, 3, 4, 5]


def test_restart_from_checkpoint_equals_uninterrupted(spark, tmp_path):
    whole = str(tmp_path / "whole")
    _write_deliveries(spark, whole, DELIVERIES)
    expected = _report(spark, TR.run_stream(spark, whole, str(tmp_path / "o1"), max_files_per_trigger=1))

    src = str(tmp_path / "growing")
    out, ckpt = str(tmp_path / "o2"), str(tmp_path / "o2ckpt")
    _write_deliveries(spark, src, DELIVERIES[:1])
    TR.run_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert _report(spark, out) == []
    _write_deliveries(spark, src, DELIVERIES[1:], first=1)
    TR.run_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert _report(spark, out) == expected
    # a further restart with no new input changes nothing
    TR.run_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert _report(spark, out) == expected


def test_batch_boundaries_do_not_matter(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_deliveries(spark, src, DELIVERIES)
    one = _report(spark, TR.run_stream(spark, src, str(tmp_path / "a")))
    many = _report(spark, TR.run_stream(spark, src, str(tmp_path / "b"), max_files_per_trigger=1))
    assert one == many


def test_equal_arrivals_in_two_batches_are_no_later_than_in_one(spark, tmp_path):
    # made-up posts: 1 and 2 arrive at the same moment, so neither can make the other late; 3 comes after them
    src, arrival = str(tmp_path / "src"), _t(2, 0)
    os.makedirs(src)
    posts = [(1, _t(1, 0), arrival), (2, _t(0, 1), arrival), (3, _t(0, 2), arrival + dt.timedelta(seconds=1))]
    for pid, ts, arrived in posts:
        path = os.path.join(src, f"part-{pid}.parquet")
        spark.createDataFrame([(pid, ts, arrived, "u", "en", "lunar #x")], P.INGEST_SCHEMA).toPandas().to_parquet(
            path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + pid * 10, 1_700_000_000 + pid * 10))
    for name, files in (("one", None), ("many", 1)):
        out = TR.run_stream(spark, src, str(tmp_path / name), max_files_per_trigger=files)
        late = P.read_output(spark, out, "late", P.LATE_SCHEMA).collect()
        assert [(r["post_id"], r["watermark_lag_s"]) for r in late] == [(3, 3480.0)]


def test_progress_moves_on_with_equal_and_later_arrivals(spark):
    rows = [(5, 100, None), (7, 100, None), (6, 101, 7)]
    marked = spark.createDataFrame(rows, "t long, a long, w long").selectExpr(
        "timestamp_micros(t) ts", "timestamp_micros(a) arrived_at", "timestamp_micros(w) wm_ts")
    after = P.progress_after(marked, P.Progress())
    assert after == P.Progress(7, 101, 7)
    assert P.progress_after(marked.limit(0), after) == after


def test_first_arrival_wins_within_one_batch(spark, tmp_path):
    # made-up posts: post 7 is stored first with a later arrival, then its earlier first arrival
    src = str(tmp_path / "src")
    os.makedirs(src)
    rows = [(7, _t(0, 1), _t(0, 5), "u", "en", "lunar #second"), (7, _t(0, 1), _t(0, 2), "u", "en", "lunar #first"),
            (8, _t(1, 0), _t(1, 0, 1), "u", "en", "lunar #end")]
    spark.createDataFrame(rows, P.INGEST_SCHEMA).toPandas().to_parquet(os.path.join(src, "p.parquet"), index=False,
                                                                        coerce_timestamps="us")
    out = TR.run_stream(spark, src, str(tmp_path / "out"))
    ingest = {r["post_id"]: (r["arrived_at"], r["text"]) for r in P.read_output(spark, out, "ingest", P.INGEST_SCHEMA).collect()}
    assert ingest[7] == (_t(0, 2), "lunar #first")
    tags = {r["tag"] for r in P.read_output(spark, out, "window_counts", P.COUNTS_SCHEMA).collect()}
    assert tags == {"#first"}
