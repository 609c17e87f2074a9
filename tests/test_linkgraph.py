import pytest
from pyspark.sql import functions as F

from skein.operators import graph as G
from skein.plans import linkgraph as L
from tests.oracle import assert_same_rows, duck

CASES = [
    (L.edge_list_parse, L.EDGE_LIST_PARSE_SQL),
    (L.edge_dedup, L.EDGE_DEDUP_SQL),
    (L.out_degrees, L.OUT_DEGREES_SQL),
    (L.initial_ranks, L.INITIAL_RANKS_SQL),
    (L.adjacency_lists, L.ADJACENCY_LISTS_SQL),
    (L.rank_contributions, L.RANK_CONTRIBUTIONS_SQL),
    (L.link_graph_summary, L.LINK_GRAPH_SUMMARY_SQL),
    (L.pagerank_one_step, L.PAGERANK_ONE_STEP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql))


@pytest.fixture(scope="module")
def all_ranks_expected(sf001):
    return duck(sf001, L.PAGERANK_ALL_RANKS_SQL)


def test_pagerank_all_ranks(spark, sf001, all_ranks_expected):
    assert_same_rows(L.pagerank_all_ranks(spark, sf001), all_ranks_expected)


def test_pagerank_top100(spark, sf001):
    assert_same_rows(L.pagerank_top100(spark, sf001), duck(sf001, L.PAGERANK_TOP100_SQL), ordered=True)


@pytest.mark.parametrize("parts", [1, 5])
def test_partitioned_equals_unpartitioned(spark, sf001, parts):
    assert_same_rows(L.pagerank_partitioned_top100(spark, sf001, parts), duck(sf001, L.PAGERANK_TOP100_SQL),
                     ordered=True)


def test_resumed_equals_uninterrupted(spark, sf001, all_ranks_expected):
    assert_same_rows(L.pagerank_resumed(spark, sf001), all_ranks_expected)


# edges s->t, t->a, a->b (twice), a->d, b->a; ranks after 1, 2, 29 and 30 rounds
HAND = [("s", "t"), ("t", "a"), ("a", "b"), ("a", "b"), ("a", "d"), ("b", "a")]


@pytest.mark.parametrize("rounds,expected", [
    (1, {"t": 1.0, "a": 1.85, "b": 0.575, "d": 0.575}),
    (2, {"a": 1.48875, "b": 0.93625, "d": 0.93625}),
    (29, {"a": 0.434443182569, "b": 0.334638764349, "d": 0.334638764349}),
    (30, {"a": 0.434442949696, "b": 0.334638352592, "d": 0.334638352592}),
])
def test_hand_sized_rounds(spark, rounds, expected):
    edges = spark.createDataFrame(HAND, "src string, dst string")
    got = {r["id"]: r["rank"] for r in G.pagerank_ranks(edges, iterations=rounds).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_salted_hub_gives_same_ranks(spark):
    # one hub with many out-links, split into several salts by a tiny bucket size
    edges = [("hub", f"p{i}") for i in range(200)] + [(f"p{i}", "hub") for i in range(0, 200, 3)] + [("p1", "p2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    plain = {r["id"]: r["rank"] for r in G.pagerank_ranks(df, iterations=6, edges_per_task=10**9).collect()}
    salted = {r["id"]: r["rank"] for r in G.pagerank_ranks(df, iterations=6, edges_per_task=7).collect()}
    assert plain.keys() == salted.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], rel=1e-12)


def test_malformed_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "# comment\twith tab"), ("f", 2, "a \t b\textra\r"), ("f", 3, "a"), ("f", 4, "a\t"),
         ("f", 5, " \t b"), ("f", 6, "01\t1"), ("f", 7, " # not a comment\tx")],
        "crawl_file string, line_no bigint, line string")
    c = {r["line_no"]: (r["kind"], r["src"], r["dst"]) for r in G.classify_edge_lines(lines).collect()}
    assert c[1][0] == "comment"
    assert c[2] == ("edge", "a", "b")
    assert c[3][0] == c[4][0] == c[5][0] == "rejected"
    assert c[6] == ("edge", "01", "1")
    assert c[7] == ("edge", "# not a comment", "x")


def test_dense_id_fallback_equals_hashed_ids(spark):
    edges = spark.createDataFrame(HAND + [("01", "1"), ("1", "a")], "src string, dst string")
    hashed = {r["id"]: r["rank"] for r in G.pagerank_ranks(edges, iterations=7).collect()}
    dense = {r["id"]: r["rank"] for r in G.pagerank_ranks(edges, iterations=7, dense_ids=True).collect()}
    assert hashed.keys() == dense.keys()
    for k in hashed:
        assert dense[k] == pytest.approx(hashed[k], rel=1e-12)


def test_partition_sweep_reports_each_count_with_same_answer(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = L.pagerank_partition_sweep(spark, root, partitions=(1, 4)).collect()
    assert [r["partitions"] for r in rows] == [1, 4]
    assert all(r["seconds"] > 0 for r in rows)
    assert len({r["top_id"] for r in rows}) == 1
    assert rows[0]["top_rank"] == pytest.approx(rows[1]["top_rank"], rel=1e-9)


def test_summary_counts_vertices_without_holding_distinct_edges(spark, data_root):
    plan = L.link_graph_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    after = plan.split("Generate explode")
    assert len(after) > 1
    for part in after[1:]:
        assert "Aggregate" not in part.split("Relation")[0]
