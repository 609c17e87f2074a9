"""Near-duplicate documents by MinHash with tensored banding.

Texts are compared as sets of five-word shingles; two documents are linked if
their sets have a Jaccard similarity of at least 0.85.

A table key usually needs hash functions of its own.  Here 12 small
collections of three minima each are computed once, and every pair of
collections forms the key of one of 66 tables of six minima, so 36 minima do
the work of 396.  Two sets at the threshold share no key with a probability
of about 2 in 10,000, and far less above it.

Documents that share keys form clusters.  All links inside a cluster are
confirmed on the full sets; a large cluster is cut into blocks, and a pair of
blocks is one task of bounded size.  Its members are first compared with a few
pivots among them.  What a pivot links is connected already, so afterwards only
blocks that may still be apart meet, and a group of near copies of one text
costs in proportion to its size.  Tasks return only as many links as are needed
to connect what is linked, never all pairs.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.staging import broadcast_if_small, staged
from skein.llm.words import mix, shingle_sets
from skein.sources.tables import load_table

SIMILAR_PERCENT = 85
COLLECTIONS, MINIMA = 12, 3
#: Shingles of all documents of a block together.
BLOCK_SHINGLES = 200_000
#: Members of a large cluster that all others are compared with first.
PIVOTS = 4

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COLLECTIONS * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "n_shingles long, fingerprint binary, collections array<long>"


def _sketch(column: pa.Array) -> pa.Array:
    """Size, digest and collection hashes of every text's shingle set."""
    sizes, digests = [], []
    minima = np.zeros((len(column), len(_FACTORS)), np.uint64)
    for row, shingles in enumerate(shingle_sets(column)):
        sizes.append(len(shingles))
        digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        if len(shingles):
            parts = np.array_split(shingles, len(shingles) // 8192 + 1)
            minima[row] = np.min([(p[None, :] * _FACTORS[:, None]).min(axis=1) for p in parts], axis=0)
    hashes = np.zeros((len(column), COLLECTIONS), np.uint64)
    for k in range(MINIMA):
        hashes = mix(hashes + minima[:, k::MINIMA])
    offsets = pa.array(np.arange(0, hashes.size + 1, COLLECTIONS, dtype=np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
         pa.ListArray.from_arrays(offsets, pa.array(hashes.ravel().view(np.int64)))],
        ["n_shingles", "fingerprint", "collections"],
    )


def _links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are linked, directly or not.

    With one block, compares all sets; with two, those of different blocks.
    Walks the sets that hold each shingle instead of comparing pairs."""
    sizes = np.array([len(s) for s in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    begin = np.cumsum(count) - count
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found, across = [], blocks.min() != blocks.max()
    for x, own in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        if across and blocks[x] != blocks.min():
            continue
        own = own[count[own] > 1]
        n = count[own]
        at = np.repeat(begin[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[x] - shared)
        near &= (blocks != blocks[x]) if across else (np.arange(len(sets)) > x)
        for y in np.flatnonzero(near).tolist():
            if (a := root(x)) != (b := root(y)):
                parent[a] = b
                found.append((x, y))
    return found


def _confirmed(documents: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) of ``rows`` (cluster, node, block, low, high):
    each cluster's blocks ``low`` and ``high`` are compared by one task."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        nodes, text = group["node"].to_numpy(), group["text"].combine_chunks()
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        found = _links(list(shingle_sets(text)), group["block"].to_numpy(), percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    texts = documents.select(F.col("doc_id").alias("node"), "text").join(broadcast_if_small(staged(rows, "near-blocks")), "node")
    return texts.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _with_pivots(large: DataFrame) -> DataFrame:
    """Rows that compare every block with the pivots of its cluster, block -1."""
    draws = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), "node"))["node"] for k in range(PIVOTS)]
    pivots = large.groupBy("cluster", "blocks").agg(F.array_distinct(F.array(*draws)).alias("pivots"))
    blocks = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    copies = pivots.select("cluster", "blocks", F.explode("pivots").alias("node")).select("cluster", "node", F.explode(blocks).alias("high"))
    own = large.select("cluster", "node", _block("blocks").alias("block"), F.lit(-1).alias("low"), _block("blocks").alias("high"))
    return own.unionByName(copies.withColumns({"block": F.lit(-1), "low": F.lit(-1)}))


def _still_apart(large: DataFrame, known: DataFrame) -> DataFrame:
    """Rows that compare all blocks of a cluster, but for pairs of blocks whose
    members ``known`` links connect already."""
    stars = connected_components(known)
    labels = stars.toDF("node", "label").union(stars.select("b", "b").distinct())
    labelled = staged(large.select("cluster", "node", "size").join(labels, "node", "left"), "near-labels")
    # a connected group that fills a block gets blocks of its own; part 0 holds the rest
    full = labelled.where("label is not null").groupBy("label").agg(F.sum("size").alias("n")).where(F.col("n") >= BLOCK_SHINGLES)
    full = staged(full.select("label", F.xxhash64("label").alias("part")), "near-connected")
    parted = labelled.join(broadcast_if_small(full), "label", "left").select("cluster", "node", "size", F.coalesce("part", F.lit(0)).alias("part"))
    parts = parted.groupBy("cluster", "part").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    before = F.sum("blocks").over(Window.partitionBy("cluster").orderBy("part")) - F.col("blocks")
    parts = staged(parts.withColumn("first", before.cast("int")), "near-parts")
    others = parts.toDF("cluster", "other_part", "other_blocks", "other_first")
    pairs = staged(parts.join(others, "cluster").where("part <> other_part or part = 0"), "near-part-pairs")
    other = F.explode(F.sequence(F.col("other_first"), F.col("other_first") + F.col("other_blocks") - 1))
    return (
        parted.join(broadcast_if_small(pairs), ["cluster", "part"])
        .select("cluster", "node", (F.col("first") + _block("blocks")).alias("block"), other.alias("other"))
        .select("cluster", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _all_links(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is linked in clusters (cluster, node, size, blocks)."""
    one = F.lit(0)
    rows = members.where("blocks = 1").select("cluster", "node", one.alias("block"), one.alias("low"), one.alias("high"))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return _confirmed(documents, rows, percent)
    known = staged(_confirmed(documents, _with_pivots(large), percent), "near-pivot-links")
    return known.union(_confirmed(documents, rows.unionByName(_still_apart(large, known)), percent))


def group_near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id
    that links lead to, its own included) and kept (whether that is itself).

    Needs doc_id (integer) and text.  A text without words is linked with
    nothing; one of fewer than five words has its whole sequence as its only
    shingle.  Rows without an id are kept and linked with nothing; rows that
    share an id count as one document."""
    sketches = staged(
        documents.select("doc_id", F.arrow_udf(_sketch, _SKETCH)("text").alias("s")).select("doc_id", "s.*"), "sketches"
    )
    sets = staged(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("collections").alias("c")),
        "shingle-sets",
    )
    tables = [F.xxhash64(F.lit(t), F.col("c")[i], F.col("c")[j]) for t, (i, j) in enumerate(combinations(range(COLLECTIONS), 2))]
    keyed = sets.select("node", F.explode(F.array(*tables)).alias("key"))
    together = keyed.select("node", F.min("node").over(Window.partitionBy("key")).alias("first"))
    stars = connected_components(together.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("cluster")).union(stars.select("b", "b").distinct())
    members = members.join(sets.select("node", "size"), "node")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).alias("blocks"))
    members = staged(members.join(blocks, "cluster").select("cluster", "node", "size", "blocks"), "near-clusters")
    linked = connected_components(_all_links(documents, members, percent))

    of_set = sets.select("fingerprint", "node").join(
        linked.select(F.col("a").alias("node"), F.col("b").alias("lowest")), "node", "left"
    ).select("fingerprint", F.coalesce("lowest", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "fingerprint").join(of_set, "fingerprint", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(load_table(spark, tables_dir, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller id, all columns kept.

    Rows are told apart by id and text together, so different texts may share
    an id or have none; an id goes before none.  Of equal rows, one stays."""
    keyed = documents.withColumn("row_key_", F.xxhash64("doc_id", "text"))
    groups = staged(group_near_duplicates(keyed.select(F.col("row_key_").alias("doc_id"), "text")), "near-groups")
    linked = staged(groups.where(~F.col("kept")).select("doc_id", "component_id").distinct(), "near-linked")
    members = staged(
        linked.union(linked.select("component_id", "component_id").distinct()).toDF("row_key_", "component"), "near-members"
    )
    first = staged(
        keyed.select("row_key_", "doc_id").join(broadcast_if_small(members), "row_key_")
        .groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key_")).alias("first"))
        .select("first.row_key_"),
        "near-first",
    )
    dropped = staged(members.select("row_key_").join(broadcast_if_small(first), "row_key_", "left_anti"), "near-dropped")
    left = keyed.join(broadcast_if_small(dropped), "row_key_", "left_anti")
    if not groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["row_key_"])
    return left.select(documents.columns)
