"""Estimated distances against a search from every page; timed and resumed ranks."""

from collections import defaultdict

import pytest

from skein.operators import graph as G
from skein.plans import linkgraph as L


def exact_distances(edges):
    ahead, pages = defaultdict(set), {p for e in edges for p in e}
    for a, b in edges:
        ahead[a].add(b)
    at = defaultdict(int)
    for page in pages:
        seen, frontier, d = {page}, {page}, 0
        while frontier:
            frontier, d = set().union(*(ahead[p] for p in frontier)) - seen, d + 1
            seen |= frontier
            at[d] += len(frontier)
    pairs = sum(at.values())
    if not pairs:
        return len(pages), 0, None, None
    within, goal = 0, 0.9 * pairs
    for d in sorted(at):
        if within + at[d] >= goal:
            return len(pages), pairs, sum(d * n for d, n in at.items()) / pairs, d - 1 + (goal - within) / at[d]
        within += at[d]


def test_link_graph_distances(spark, data_root):
    root = f"{data_root}/sf0.001"
    edges = [tuple(r) for r in L.edge_dedup(spark, root).select("src", "dst").collect()]
    assert tuple(L.link_graph_distances(spark, root).first()) == pytest.approx(exact_distances(edges), rel=0.05)


def test_timed_ranks_and_written_report(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    timed = L.pagerank_top100_timed(spark, root, 2, f"{tmp_path}/timed").collect()
    plain = L.pagerank_top100(spark, root, out_dir=f"{tmp_path}/plain").collect()
    assert [r.id for r in timed] == [r.id for r in plain]
    assert [r["rank"] for r in timed] == pytest.approx([r["rank"] for r in plain], rel=1e-9)
    assert {len(r.round_seconds) for r in timed} == {29} and min(timed[0].round_seconds) > 0
    for name in ("timed", "plain"):
        lines = [r.value.split("\t") for r in spark.read.text(f"{tmp_path}/{name}/top100").collect()]
        assert {r.id for r in plain} <= {field for line in lines for field in line}
        assert spark.read.parquet(f"{tmp_path}/{name}/quarantine").count() == L.edge_quarantine(spark, root).count()


def test_accepted_links_are_stored_without_their_text(spark, data_root, tmp_path, monkeypatch):
    kept, stored = [], L.stored
    monkeypatch.setattr(L, "stored", lambda df, label: kept.append(stored(df, label)) or kept[-1])
    links = L.edge_list_parse(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert links.count() == kept[0].where("kind = 'edge'").count() > 0
    assert kept[0].where("kind = 'edge' and line is not null").isEmpty()
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert not rejected.isEmpty() and rejected.where("line is null").isEmpty()


def test_resuming_with_other_links_fails(spark, tmp_path):
    edges = lambda *rows: spark.createDataFrame(rows, "src string, dst string")
    G.pagerank_ranks(edges(("a", "b"), ("b", "a")), 4, state_dir=str(tmp_path), stop_after=2)
    with pytest.raises(ValueError, match="other links"):
        G.pagerank_ranks(edges(("a", "b"), ("b", "c")), 4, state_dir=str(tmp_path))
    with pytest.raises(ValueError, match="another damping"):
        G.pagerank_ranks(edges(("a", "b"), ("b", "a")), 4, damping=0.5, state_dir=str(tmp_path))
    assert G.pagerank_ranks(edges(("b", "a"), ("a", "b")), 4, state_dir=str(tmp_path)).count() == 2
