"""Author sessions against SQL, however the stream is cut."""

import datetime as dt
import os

import pytest

from skein.plans import trends
from skein.streaming.posts import POST_SCHEMA
from skein.streaming.sessions import reported_sessions, run_session_stream
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_sessions_match_sql(spark, data_root, size):
    root = os.path.join(data_root, size)
    assert_same_rows(trends.author_sessions_stream(spark, root), duck(root, trends.AUTHOR_SESSIONS_SQL))


def test_stream_cut_anywhere_and_restarted(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").orderBy("arrived_at").toPandas()
    cuts = [0, 700, 701, 2500, len(posts)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = spark.createDataFrame(posts.iloc[a:b].astype(object).where(posts.iloc[a:b].notna(), None), POST_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_session_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(reported_sessions(spark, f"{tmp_path}/out"), duck(sf001, trends.AUTHOR_SESSIONS_SQL))


def test_posts_that_arrive_together_in_two_batches(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 5, 6, 10) + dt.timedelta(minutes=minute)
    # made-up posts: the second file continues a session that the first one's last post seems to close
    files = [[(1, at(0), at(0), "a"), (2, at(40), at(41), "b")], [(3, at(20), at(41), "a"), (4, at(90), at(91), "b")]]
    for rows in files:
        part = spark.createDataFrame([(i, ts, seen, who, "en", None) for i, ts, seen, who in rows], POST_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_session_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    got = {(r.author, r.session_start, r.session_end, r.posts) for r in reported_sessions(spark, f"{tmp_path}/out").collect()}
    assert got == {("a", at(0), at(20), 2), ("b", at(40), at(40), 1)}
