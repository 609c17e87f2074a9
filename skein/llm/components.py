"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a and b) except the smallest of its
    component: ``a``, the node, and ``b``, that smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour, until only stars are left.  The number of
    links never grows, and minima are partly aggregated before the shuffle,
    so a node with very many links is no bottleneck."""
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        seen = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if seen == state or not seen[0]:
            return links
        state = seen
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        pairs = hung.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("p"))
        links = staged(pairs.select("p.*").where("a <> b").distinct(), "links")
