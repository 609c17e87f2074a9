import pytest

from skein.plans import keyed_table as KT
from skein.plans import linkgraph as L
from skein.plans import ratings as RP
from tests.oracle import assert_same_rows, duck

CASES = [
    (L.edge_quarantine, L.EDGE_QUARANTINE_SQL),
    (KT.ngram_quarantine, KT.NGRAM_QUARANTINE_SQL),
    (KT.put_quarantine, KT.PUT_QUARANTINE_SQL),
    (RP.rating_quarantine, RP.RATING_QUARANTINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same_rows(fn(spark, root), duck(root, sql))


def test_quarantine_plus_accepted_is_everything(spark, sf001):
    from skein.plans.linkgraph import classified_lines

    c = classified_lines(spark, sf001)
    summary = L.link_graph_summary(spark, sf001).first()
    assert summary["lines"] == summary["comment_lines"] + summary["rejected_lines"] + summary["edges"]
    assert L.edge_quarantine(spark, sf001).count() == summary["rejected_lines"]
    assert c.count() == summary["lines"]
