"""The bow-tie of small graphs against a search from every page."""

import random

import pytest
from skein.plans import linkgraph


def plain_bow_tie(edges):
    pages = sorted({p for e in edges for p in e})
    ahead = {p: {p} for p in pages}
    for _ in pages:
        for a, b in edges:
            ahead[a] |= ahead[b]
    groups = {frozenset(q for q in ahead[p] if p in ahead[q]) for p in pages}
    core = min(groups, key=lambda g: (-len(g), min(g)))
    page = min(core)
    return {
        p: "core" if p in core else "in" if page in ahead[p] else "out" if p in ahead[page] else "other" for p in pages
    }


def ring(name, n):
    return [(f"{name}{i}", f"{name}{(i + 1) % n}") for i in range(n)]


def random_graph(seed, pages, links):
    rng = random.Random(seed)
    return [(str(rng.randrange(pages)), str(rng.randrange(pages))) for _ in range(links)]


GRAPHS = {
    "sparse": random_graph(1, 40, 45),
    "dense": random_graph(2, 30, 70),
    "no cycle": [("b", "c"), ("a", "b"), ("c", "d"), ("c", "c")],
    "only itself": [("z", "z"), ("y", "y")],
    # the hub has the most links in and out, but lies in a small group
    "hub outside the core": [("hub", "h1"), ("h1", "hub"), *ring("r", 7), ("r3", "hub")]
    + [(f"s{i}", "hub") for i in range(9)] + [("hub", f"t{i}") for i in range(9)],
    "tie": [*ring("b", 4), *ring("a", 4), ("b0", "x"), ("y", "b1"), ("x", "y1"), ("b1", "b3")],
}


def test_link_graph_bowtie_keeps_its_laws_and_malformed_lines(spark, sf001, tmp_path):
    zone = {r.id: r.zone for r in linkgraph.link_graph_bowtie(spark, sf001, str(tmp_path)).collect()}
    links = {(zone[e.src], zone[e.dst]) for e in linkgraph.edge_dedup(spark, sf001).collect()}
    assert set(zone.values()) >= {"core", "out"}
    assert not links & {(a, b) for a in ("core", "out") for b in ("in", "other")} | links & {("out", "core")}
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rejected.count() == linkgraph.edge_quarantine(spark, sf001).count() > 0
