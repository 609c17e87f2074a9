"""Placing rows in shards by a weighted tree of regions, racks and shards.

Every level draws one hash value per child and takes the smallest
``-ln(draw) / weight``, so a child receives rows in proportion to its weight.
A draw depends on the row's key and the child alone: changing a weight moves
rows only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.sources.tables import load_table

ROWS_PER_RUN = 20_000


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, rack_size: int = 4, region_racks: int = 2) -> list[Shard]:
    """Equal shards, ``rack_size`` to a rack and ``region_racks`` racks to a region."""
    return [Shard(s // (rack_size * region_racks), s // rack_size, s) for s in range(shards)]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region and rack of its own.  No existing subtree
    changes its weight, so rows move only into the new shard."""
    region, rack, shard = (max(s[k] for s in tree) + 1 for k in range(3))
    return [*tree, Shard(region, rack, shard, weight)]


def _draw(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest weighted draw."""
    def race(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level} {child}"), key), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"), F.lit(child).alias("child"))

    if len(children) == 1:
        return F.lit(next(iter(children)))
    return F.array_min(F.array(*(race(c, w) for c, w in children.items())))["child"]


def _weights(tree: Sequence[Shard], child: Callable[[Shard], int]) -> dict[int, float]:
    total: dict[int, float] = {}
    for s in tree:
        if s.weight > 0:
            total[child(s)] = total.get(child(s), 0.0) + s.weight
    return total


def _choose(parent: Column, options: dict[int, Column]) -> Column:
    """The option that belongs to the parent chosen one level up."""
    (_, chosen), *rest = options.items()
    for value, option in rest:
        chosen = F.when(parent == value, option).otherwise(chosen)
    return chosen


def place(df: DataFrame, key: Column, tree: Sequence[Shard], column: str = "shard") -> DataFrame:
    """Add the shard of every row as ``column``.  Equal keys meet in one
    shard; NULL counts as one key.  Shards of weight 0 receive nothing."""
    region, rack = f"_{column}_region", f"_{column}_rack"
    regions = _weights(tree, lambda s: s.region)
    racks = {r: _weights([s for s in tree if s.region == r], lambda s: s.rack) for r in regions}
    shards = {k: _weights([s for s in tree if s.rack == k], lambda s: s.shard) for r in racks for k in racks[r]}
    return (
        df.withColumn(region, _draw(key, "region", regions))
        .withColumn(rack, _choose(F.col(region), {r: _draw(key, "rack", c) for r, c in racks.items()}))
        .withColumn(column, _choose(F.col(rack), {k: _draw(key, "shard", c) for k, c in shards.items()}))
        .drop(region, rack)
    )


def number_slots(df: DataFrame, shard: str, key: str, rows: int) -> DataFrame:
    """Add ``slot``: a gapless position from 0 within each shard.

    A shard's rows are numbered in many runs, cut by a hash of the key; only
    the run lengths meet in one window, so no task holds a whole shard.
    ``rows`` is the table's row count, from which the number of runs follows."""
    runs = max(1, -(-rows // ROWS_PER_RUN))
    dealt = df.withColumn("_run", F.pmod(F.xxhash64(F.lit("run"), key), F.lit(runs)))
    lengths = dealt.groupBy(shard, "_run").agg(F.count(F.lit(1)).alias("_length"))
    before = F.sum("_length").over(Window.partitionBy(shard).orderBy("_run")) - F.col("_length")
    within = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(key)) - 1
    return (
        dealt.withColumn("_within", within)
        .join(lengths.withColumn("_before", before).drop("_length"), [shard, "_run"])
        .withColumn("slot", (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_run", "_within", "_before")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Where every document is stored among ``shards`` equal shards, and where
    it would be with one more.

    The document id and the shard count decide.  A NULL text has size 1 and
    the checksum of the empty text; an empty table gives no rows."""
    documents = load_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = even_tree(shards)
    placed = place(rows, F.col("doc_id"), tree)
    slotted = number_slots(placed, "shard", "doc_id", documents.count())
    grown = place(slotted, F.col("doc_id"), add_shard(tree), "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
