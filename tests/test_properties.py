"""Scalable building blocks checked against brute force on random inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skein.operators import keyed as K
from skein.operators import tabular as T
from skein.streaming.posts import running_max_before


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_max_before_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    # many ties in the order column, values unrelated to it
    rows = [(i, base + dt.timedelta(seconds=rng.randint(0, 50)), base + dt.timedelta(seconds=rng.randint(0, 1000)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id int, arrived timestamp, v timestamp")
    got = {r["id"]: r["m"] for r in running_max_before(df, "arrived", "v", "m", blocks=7).collect()}
    for i, a, _ in rows:
        earlier = [v for _, a2, v in rows if a2 < a]
        assert got[i] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("seed", [4, 5])
def test_dense_positions_match_sorted_order(spark, seed):
    rng = random.Random(seed)
    keys = {(rng.choice(["a", "b", "b2", "c"]), rng.randint(0, 10**6)) for _ in range(3000)}
    df = spark.createDataFrame(list(keys), "f string, n bigint")
    got = {(r["f"], r["n"]): r["pos"] for r in K.dense_positions(df, ["f", "n"], parts=5).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_group_modes_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", None]), rng.choice(["D", "E", "M", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = sorted(tuple(r) for r in T.group_modes(df, "g", "v").collect())
    counts = {}
    for g, v in rows:
        if g is not None:
            counts[(g, v)] = counts.get((g, v), 0) + 1
    expected = []
    for g in {g for g, _ in counts}:
        best = max(n for (g2, _), n in counts.items() if g2 == g)
        expected += [(g, v, n) for (g2, v), n in counts.items() if g2 == g and n == best]
    assert got == sorted(expected, key=lambda t: tuple("" if x is None else str(x) for x in t)) or \
        sorted(got, key=str) == sorted(expected, key=str)


def test_shares_sum_to_one(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"))
    shares = T.share_of_total(T.count_by_keys(df, "k"), "n", "share").collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0, abs=1e-12)


def test_deleted_and_remaining_make_the_table(spark):
    t = spark.range(0, 200).select(F.col("id").cast("string").alias("row_key"), (F.col("id") % 3).cast("string").alias("c"))
    gone = t.where(F.col("c") == "1")
    left = K.delete_rows(t, gone)
    assert left.count() + gone.count() == t.count()
    assert left.join(gone, "row_key").count() == 0
    assert K.delete_rows(left, gone).count() == left.count()


@pytest.mark.parametrize("seed", [11, 12])
def test_upsert_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    cols = ("bgram", "year", "match_count", "volume_count")
    table = {str(k): [f"w{k}", "1671", str(k), "1"] for k in range(30)}
    puts = []
    for seq in rng.sample(range(10_000), 300):
        col = rng.choice(cols + ("Year", "CF:year"))
        value = rng.choice([None, str(rng.randint(0, 999))]) if rng.random() < 0.1 else str(rng.randint(0, 999))
        puts.append((seq, str(rng.randint(0, 45)), col, value))
    puts += puts[:20]  # repeated put rows act once
    expected = {k: list(v) for k, v in table.items()}
    for seq, key, col, value in sorted(set(puts)):
        if col in cols and value is not None:
            expected.setdefault(key, [None] * 4)[cols.index(col)] = value
    t = spark.createDataFrame([(k, *v) for k, v in table.items()],
                              "row_key string, bgram string, year string, match_count string, volume_count string")
    p = spark.createDataFrame(puts, "seq bigint, row_key string, column_name string, value string")
    got = {r["row_key"]: [r[c] for c in cols] for r in K.upsert_cells(t, p, cols, parts=4).collect()}
    assert got == expected
