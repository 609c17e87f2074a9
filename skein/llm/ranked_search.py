"""Ranked search of many queries over all documents.

The vocabulary of the queries is dealt to a few owners, rare terms first.  A
bundle of queries visits one owner after another and carries, for every query,
an accumulator of partial scores per document.  Each owner adds the integer
contributions of its own terms and passes the bundle on; after the last one
the highest scores are selected.

Owners work on blocks of documents in parallel, so a term that stands in most
documents is no hot key.  An accumulator is dropped only when the terms still
to come can't lift its document into the block's best, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import staged
from skein.llm.words import span_hashes, text_parts, word_spans
from skein.operators.tabular import top_k_per_group
from skein.sources.tables import load_table

#: Queries that travel together; more are searched bundle by bundle.
BUNDLE = 500
#: Documents per block, on average: with a full bundle, 32 MB of scores.
BLOCK = 8192
OWNERS = 4

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_NO_ID = -(1 << 63)
_COUNTS = "struct<n: bigint, terms: array<int>, counts: array<int>>"
_BUNDLE = "block int, query int, open boolean, rows array<bigint>, ids array<bigint>, scores array<bigint>"


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, index of each row's first term)."""
    for row, data, offsets in text_parts(column, _BETWEEN):
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        yield row, span_hashes(data, starts, ends, lower=True), first


def count_terms(column: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """For every text, the number of its terms, and which entries of the
    vocabulary (sorted hashes) occur in it how often."""
    totals, keys = np.zeros(len(column), np.int64), []
    for row, hashes, first in _term_hashes(column):
        totals[row : row + len(first) - 1] += np.diff(first)
        term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[term] == hashes)
        owner = row + np.searchsorted(first, known, "right") - 1
        keys.append(np.stack(np.unique(owner * len(vocabulary) + term[known], return_counts=True)))
    keys, parts = np.concatenate(keys, axis=1) if keys else np.zeros((2, 0), np.int64)
    keys, where = np.unique(keys, return_inverse=True)
    counts = np.bincount(where, weights=parts, minlength=len(keys)).astype(np.int32)
    cuts = pa.array(np.searchsorted(keys, np.arange(len(column) + 1) * len(vocabulary)), pa.int32())
    lists = [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in ((keys % len(vocabulary)).astype(np.int32), counts)]
    return pa.StructArray.from_arrays([pa.array(totals), *lists], ["n", "terms", "counts"])


def _owner_step(
    queries: int, k: int, wanted: dict[int, tuple[np.ndarray, np.ndarray]], rest: np.ndarray, last: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one owner does to the bundle of a block.  ``wanted`` has the queries
    and weights of each of its terms, ``rest`` the most that later owners can
    add to a document for each query."""
    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        column = lambda name: postings[name].to_numpy()
        carried = {name: bundle[name].combine_chunks().flatten().to_numpy() for name in ("rows", "ids", "scores")}
        rows, at = np.unique(np.concatenate((carried["rows"], column("row"))), return_index=True)
        ids = np.concatenate((carried["ids"], column("doc_id")))[at]
        scores = np.zeros((queries, len(rows)), np.int64)
        opened = np.ones(queries, bool)
        opened[bundle["query"].to_numpy()] = bundle["open"].to_numpy(zero_copy_only=False)
        lengths = bundle["rows"].combine_chunks().value_lengths().to_numpy()
        query = np.repeat(bundle["query"].to_numpy(), lengths)
        scores[query, np.searchsorted(rows, carried["rows"])] = carried["scores"]
        shut = scores[~opened] == 0
        order = np.argsort(column("term"), kind="stable")
        terms, first = np.unique(column("term")[order], return_index=True)
        where, part = np.searchsorted(rows, column("row")[order]), column("part")[order]
        for term, a, b in zip(terms.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]):
            of, weight = wanted[term]
            scores[of[:, None], where[a:b]] += weight[:, None] * part[a:b]
        scores[~opened] = np.where(shut, 0, scores[~opened])
        kept = []
        for q, score in enumerate(scores):
            tenth = np.partition(score, -k)[-k] if len(score) >= k else 0
            keep = np.flatnonzero((score > 0) & (score + rest[q] >= tenth))
            if last:
                keep = keep[np.lexsort((ids[keep], -score[keep]))][:k]
            kept.append((q, bool(opened[q] and rest[q] >= tenth), rows[keep], ids[keep], score[keep]))
        block = (bundle if len(bundle) else postings)["block"][0].as_py()
        query, opened, *lists = zip(*kept)
        return pa.table({
            "block": pa.array([block] * queries, pa.int32()), "query": pa.array(query, pa.int32()), "open": pa.array(opened),
            **{name: pa.array(v, pa.list_(pa.int64())) for name, v in zip(("rows", "ids", "scores"), lists)},
        })

    return visit


def _search_bundle(documents: DataFrame, texts: list[str], k: int) -> DataFrame:
    """Columns query (position in ``texts``), rank, doc_id and score."""
    spark = documents.sparkSession
    found = [(row + np.searchsorted(first, np.arange(len(h)), "right") - 1, h) for row, h, first in _term_hashes(pa.array(texts, pa.string()))]
    query, hashes = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return spark.createDataFrame([], "query int, rank int, doc_id bigint, score bigint")
    known = spark.sparkContext.broadcast(vocabulary)
    index = staged(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"),
            F.arrow_udf(lambda texts: count_terms(texts, known.value), _COUNTS)("text").alias("found"),
        ).select("row", "doc_id", "found.*").where("n > 0"),
        "search-index",
    )
    total = index.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    blocks = -(-total.documents // BLOCK)
    long = lambda x: F.lit(x).cast("bigint")
    length = F.call_function("div", F.col("n") * long(75) * long(total.documents), long(total.terms or 1)) + 25
    postings = index.withColumn("m", length).select(
        F.pmod(F.xxhash64("row"), long(max(blocks, 1))).cast("int").alias("block"), "row", "doc_id", "m",
        F.explode(F.arrays_zip("terms", "counts")).alias("p"),
    ).select(
        "block", "row", "doc_id", F.col("p.terms").alias("term"),
        F.expr("(1000000000L * p.counts) div (1000L * p.counts + 8L * m)").alias("part"),
    )
    weight = F.floor(1000 * F.log((long(2) * total.documents + 2).cast("double") / (2 * F.count("*") + 1).cast("double")))
    terms = postings.groupBy("term").agg(F.count("*").alias("df"), weight.alias("weight"), F.max("part").alias("most")).orderBy("df", "term").collect()
    if not terms:
        return spark.createDataFrame([], "query int, rank int, doc_id bigint, score bigint")

    load = np.cumsum([t.df for t in terms])
    owner = np.minimum(OWNERS * (load - 1) // load[-1], OWNERS - 1)
    pairs, repeats = np.unique(query * len(vocabulary) + np.searchsorted(vocabulary, hashes), return_counts=True)
    of = {t.term: np.flatnonzero(pairs % len(vocabulary) == t.term) for t in terms}
    wanted = {t.term: (pairs[of[t.term]] // len(vocabulary), repeats[of[t.term]] * t.weight) for t in terms}
    owned = postings.join(F.broadcast(spark.createDataFrame([(t.term, int(o)) for t, o in zip(terms, owner)], "term int, owner int")), "term")
    bundle = spark.createDataFrame([], _BUNDLE)
    for o in range(OWNERS):
        rest = np.zeros(len(texts), np.int64)
        for t in (t for t, at in zip(terms, owner) if at > o):
            np.add.at(rest, wanted[t.term][0], wanted[t.term][1] * t.most)
        own = {t.term: wanted[t.term] for t, at in zip(terms, owner) if at == o}
        step = _owner_step(len(texts), k, own, rest, o == OWNERS - 1)
        bundle = bundle.groupBy("block").cogroup(owned.where(F.col("owner") == o).groupBy("block")).applyInArrow(step, _BUNDLE)
    scored = bundle.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("d")).select(
        "query", F.col("d.ids").alias("doc_id"), F.col("d.scores").alias("score")
    )
    best = top_k_per_group(scored, "query", [F.desc("score"), F.asc("doc_id")], k)
    return best.select("query", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every query: item_id, rank,
    doc_id and score, equal scores by ascending doc_id.

    ``documents`` has doc_id (a whole number) and text, ``queries`` item_id and
    text.  Only scores above 0 count, so a query without known terms gives no
    row.  Repeated query rows are searched once; different texts under one
    item_id are ranked apart, as are documents that share an id.  Terms are
    told apart by 64-bit hashes."""
    queries = staged(queries.select("item_id", "text").where("text is not null").distinct(), "search-queries")
    bundles = -(-queries.count() // BUNDLE)
    results = []
    for b in range(bundles):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)) == b).collect()
        names = documents.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(part)], _names(queries))
        found = _search_bundle(documents, [q.text for q in part], k)
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return documents.sparkSession.createDataFrame([], f"{_names(queries)[11:]}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, results)


def _names(queries: DataFrame) -> str:
    return f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}"


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
