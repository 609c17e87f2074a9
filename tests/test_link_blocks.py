import pytest

from skein.operators import graph as G


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


@pytest.mark.parametrize("partitions,per_block", [(1, None), (3, 2), (7, None)])
def test_ranks_do_not_depend_on_the_split(spark, partitions, per_block):
    links = edges(spark, [(-5, 2), (2, -5), (2, 9), (9, 2), (9, 9), (9, 9), (4, 9)])
    ranks = {r.id: r.rank for r in G.pagerank_ranks(links, 2, partitions=partitions, edges_per_task=per_block).collect()}
    # after one round: -5 and 2 get halves and wholes of rank 1.0, 9 gets 1/2 + 1/2 + 1
    one = {-5: 0.15 + 0.85 / 2, 2: 0.15 + 0.85 * 1.5, 9: 0.15 + 0.85 * 2}
    assert ranks == pytest.approx({-5: 0.15 + 0.85 * one[2] / 2, 2: 0.15 + 0.85 * (one[-5] + one[9] / 2), 9: 0.15 + 0.85 * (one[2] / 2 + one[9] / 2)}, rel=1e-12)


def test_no_links_give_no_ranks(spark):
    assert G.pagerank_ranks(edges(spark, []), 3).count() == 0


def test_resumed_run_accepts_repeated_links(spark, tmp_path):
    G.pagerank_ranks(edges(spark, [(1, 2), (2, 1)]), 4, state_dir=str(tmp_path), stop_after=2)
    assert G.pagerank_ranks(edges(spark, [(1, 2), (2, 1), (1, 2)]), 4, partitions=2, state_dir=str(tmp_path)).count() == 2
