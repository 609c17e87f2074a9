import pytest
from pyspark.sql import functions as F

from skein.operators import keyed as K
from skein.plans import keyed_table as KT
from tests.oracle import assert_same_rows, duck

CASES = [
    (KT.ngram_tsv_parse, KT.NGRAM_TSV_PARSE_SQL),
    (KT.ngram_row_keys, KT.NGRAM_ROW_KEYS_SQL),
    (KT.ngram_bulk_load, KT.NGRAM_BULK_LOAD_SQL),
    (KT.keyed_upsert, KT.KEYED_UPSERT_SQL),
    (KT.keyed_get, KT.KEYED_GET_SQL),
    (KT.keyed_scan_numeric, KT.KEYED_SCAN_NUMERIC_SQL),
    (KT.keyed_scan_binary, KT.KEYED_SCAN_BINARY_SQL),
    (KT.keyed_delete_rows, KT.KEYED_DELETE_ROWS_SQL),
    (KT.keyed_table_session, KT.KEYED_TABLE_SESSION_SQL),
    (KT.word_usage_history, KT.WORD_USAGE_HISTORY_SQL),
]

@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql))


def test_range_partition_laws(spark, sf001):
    ranges = KT.keyed_range_partition(spark, sf001).collect()
    total = KT.ngram_tsv_parse(spark, sf001).count()
    assert [r["part"] for r in ranges] == list(range(12))
    assert sum(r["rows"] for r in ranges) == total
    for a, b in zip(ranges, ranges[1:]):
        assert a["last_key"] < b["first_key"]
    assert all(0 < r["rows"] <= 2 * total / 12 for r in ranges)


@pytest.mark.parametrize("tasks_per_range", [1, 3])
def test_each_range_is_stored_apart_and_sorted(spark, tmp_path, tasks_per_range):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("row_key"), F.col("id").alias("v"))
    table = K.reduce_cells(keys.withColumn("o", F.lit(1)), ["v"], "row_key", "o", 12 * tasks_per_range)
    stored = K.store_key_ranges(table, str(tmp_path / "t"), 12)
    ranges = K.describe_key_ranges(stored).orderBy("part").collect()
    assert [r["part"] for r in ranges] == list(range(12)) and sum(r["rows"] for r in ranges) == 3000
    assert all(a["last_key"] < b["first_key"] for a, b in zip(ranges, ranges[1:]))
    for part in range(12):
        files = sorted((tmp_path / "t" / f"part={part}").glob("*.parquet"))
        read = [r["row_key"] for f in files for r in spark.read.parquet(str(f)).collect()]
        assert len(files) == tasks_per_range and read == sorted(read)


def test_few_keys_over_many_tasks_still_fill_every_range(spark, tmp_path):
    keys = spark.range(50).select(F.col("id").cast("string").alias("row_key"), F.col("id").alias("v"), F.lit(1).alias("o"))
    table = K.reduce_cells(keys, ["v"], "row_key", "o", 204)
    ranges = K.describe_key_ranges(K.store_key_ranges(table, str(tmp_path / "t"), 12)).collect()
    assert len(ranges) == 12 and sum(r["rows"] for r in ranges) == 50 and max(r["rows"] for r in ranges) <= 2 * 50 / 12
    none = K.store_key_ranges(table.limit(0), str(tmp_path / "none"), 12)
    assert K.describe_key_ranges(none).count() == 0


COLS = ("bgram", "year", "match_count", "volume_count")
TABLE = [("0", "ant", "1671", "99", "3"), ("1", "ape", "1671", "100", "4"), ("2", "arc", "1671", "101", "5"),
         ("3", "bat", "1671", "10", "1"), ("4", "bee", "1672", "500", "9"), ("10", "bog", "1671", None, "2")]


def _table(spark):
    return spark.createDataFrame(TABLE, "row_key string, bgram string, year string, match_count string, "
                                        "volume_count string")


def test_scans_both_modes(spark):
    t = _table(spark)
    num = sorted(r["row_key"] for r in K.scan_numeric(t, {"year": 1671}, {"match_count": 100}).collect())
    binary = sorted(r["row_key"] for r in K.scan_binary(t, {"year": "1671"}, {"match_count": "100"}).collect())
    assert num == ["2"]
    assert binary == ["0", "10", "2"]
    left = K.delete_rows(t, K.scan_binary(t, {"year": "1671"}, {"match_count": "100"}))
    assert sorted(r["row_key"] for r in left.collect()) == ["1", "3", "4"]


def test_upsert_latest_wins_and_is_idempotent(spark):
    t = _table(spark)
    puts = spark.createDataFrame([(1, "1", "match_count", "7"), (2, "1", "match_count", "8"), (3, "11", "bgram", "cat"),
                                  (4, "1", "Year", "2000"), (5, "3", "year", None)],
                                 "seq bigint, row_key string, column_name string, value string")
    once = K.upsert_cells(t, puts, COLS)
    got = {r["row_key"]: tuple(r[c] for c in COLS) for r in once.collect()}
    assert got["1"] == ("ape", "1671", "8", "4")
    assert got["11"] == ("cat", None, None, None)
    assert got["3"] == ("bat", "1671", "10", "1")
    twice = {r["row_key"]: tuple(r[c] for c in COLS) for r in K.upsert_cells(once, puts, COLS).collect()}
    assert twice == got


def test_numeral_reading(spark):
    from skein.functions.text import numeral_value

    vals = [" 1671", "120.0", "99", "", None, "1e3", "12a", "-5", "+7.25"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numeral_value(F.col("v"))).collect()]
    assert got == [1671.0, 120.0, 99.0, None, None, None, None, -5.0, 7.25]


def test_positions_do_not_depend_on_split(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 3).alias("n"))
    a = {(r["f"], r["n"]): r["pos"] for r in K.dense_positions(df, ["f", "n"], parts=3).collect()}
    b = {(r["f"], r["n"]): r["pos"] for r in K.dense_positions(df.repartition(11), ["f", "n"], parts=17).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))


def test_row_keys_from_raw_files_in_name_order(spark, tmp_path):
    import gzip

    for name, words in (("b.tsv.gz", ["bee", "bog"]), ("a.tsv.gz", ["ant", "ape", "arc"])):
        with gzip.open(tmp_path / name, "wt") as f:
            for w in words:
                f.write(f"{w}\t1671\t5\t2\n")
    got = [(r["row_key"], r["bgram"]) for r in KT.row_keys_for_files(spark, str(tmp_path), start=10)
           .orderBy(F.col("row_key").cast("int")).collect()]
    assert got == [("10", "ant"), ("11", "ape"), ("12", "arc"), ("13", "bee"), ("14", "bog")]


def test_later_load_wins_each_non_null_cell(spark):
    first = spark.createDataFrame([("1", "ant", "1671", "5", "2"), ("2", "bee", "1672", "6", "3")],
                                  "row_key string, bgram string, year string, match_count string, volume_count string")
    second = spark.createDataFrame([("1", None, "1700", None, "9"), ("3", "cat", None, None, None)],
                                   "row_key string, bgram string, year string, match_count string, volume_count string")
    got = {r["row_key"]: tuple(r[c] for c in COLS) for r in K.latest_cells([first, second], COLS).collect()}
    assert got == {"1": ("ant", "1700", "5", "9"), "2": ("bee", "1672", "6", "3"), "3": ("cat", None, None, None)}


def test_file_positions_fail_on_a_gap(spark):
    from pyspark.errors import PySparkException

    lines = [("b", 1), ("a", 2), ("a", 1), ("b", 2), ("b", 3)]
    df = spark.createDataFrame(lines, "f string, n bigint")
    assert {(r.f, r.n): r.pos for r in K.file_positions(df, "f", "n").collect()} == {
        ("a", 1): 0, ("a", 2): 1, ("b", 1): 2, ("b", 2): 3, ("b", 3): 4}
    with pytest.raises(PySparkException, match="without gaps"):
        K.file_positions(df.where("n <> 2"), "f", "n").collect()
