"""Removing long byte strings that occur more than once in a corpus.

Counting every 200-byte string of every text would move each byte many times.
Of the 64-byte strings inside any 200 bytes, the one with the smallest hash is
their anchor, so equal strings have equal anchors.  The strings of 200 bytes
that share an anchor start next to each other and form a stretch, and only one
row per stretch is dealt out.

Stretches whose anchor occurs once can't repeat.  If an anchor always stands
in the same stretch, all of it repeats.  For the others, Spark counts the
hashes of all their 200-byte strings, and those that occur once are taken out
again.  Counts are added up before they are dealt, so a passage that stands in
any number of different surroundings never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import broadcast_if_small, staged
from skein.llm.words import span_hashes, text_slices
from skein.sources.tables import load_table

LENGTH, ANCHOR = 200, 64


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """The stretches of some texts: row, first start in ``data``, number of
    starts, and the hashes of the anchor and of all bytes involved."""
    anchor = min(ANCHOR, length)
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 5
    at = np.arange(len(data) - anchor + 1)
    values = span_hashes(data, at, at + anchor)
    lowest = _lowest(values, length - anchor + 1)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = rows[: len(lowest)] == rows[length - 1 :]
    # The anchor changes with the lowest value, and after it stood first itself.
    changed = (lowest[1:] != lowest[:-1]) | (values[: len(lowest) - 1] == lowest[:-1])
    first = np.flatnonzero(inside & np.concatenate(([True], changed | ~inside[:-1])))
    last = np.flatnonzero(inside & np.concatenate((changed | ~inside[1:], [True])))
    return [
        rows[first], first, last - first + 1,
        lowest[first].view(np.int64), span_hashes(data, first, last + length).view(np.int64),
    ]


def _all_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Rows (row_key, start, starts, anchor, stretch) of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for top, data, offsets in text_slices(batch.column(1)):
                row, start, *rest = stretches(data, offsets, length)
                columns = [keys[top + row], start - offsets[row], *rest]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["row_key", "start", "starts", "anchor", "stretch"]
    return texts.mapInArrow(find, ", ".join(f"{n} long" for n in names))


def _single_strings(texts: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """Rows (row_key, start) of the strings that occur once, among stretches
    that share an anchor with different ones."""
    wanted = staged(
        mixed.groupBy("stretch").agg(F.count("*").alias("places"), F.min(F.struct("row_key", "start", "starts")).alias("p"))
        .groupBy("p.row_key").agg(F.collect_list(F.struct("p.start", "p.starts", "places")).alias("wanted")),
        "stretches-wanted",
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for top, data, offsets in text_slices(batch.column(1)):
                lists = batch.column(2).slice(top, len(offsets) - 1)
                row = pc.list_parent_indices(lists).to_numpy()
                start, starts, places = (pc.struct_field(pc.list_flatten(lists), k).to_numpy() for k in range(3))
                owner = np.repeat(np.arange(len(row)), starts)
                at = start[owner] + np.arange(len(owner)) - (np.cumsum(starts) - starts)[owner]
                begin = at + offsets[row[owner]]
                columns = [span_hashes(data, begin, begin + length).view(np.int64), places[owner], keys[top + row[owner]], at]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["string", "places", "row_key", "start"]
    strings = (
        texts.dropDuplicates(["row_key"]).join(broadcast_if_small(wanted, 200_000), "row_key")
        .select("row_key", "text", "wanted").mapInArrow(find, ", ".join(f"{n} long" for n in names))
    )
    return (
        strings.groupBy("string").agg(F.sum("places").alias("places"), F.min("row_key").alias("row_key"), F.min("start").alias("start"))
        .where("places = 1").select("row_key", "start")
    )


def _merge(runs: pa.Array, single: pa.Array, length: int) -> pa.Array:
    """Sorted, disjoint spans with a gap between any two, which cover the
    strings that start in the runs, except the single ones."""
    results = []
    for found, without in zip(runs, single):
        first, starts = found.values.flatten().to_numpy().reshape(-1, 2).T
        at = np.repeat(first - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
        at = np.setdiff1d(at, without.values.to_numpy())
        cut = np.flatnonzero(np.diff(at) > length)
        begin, end = at[np.concatenate(([0], cut + 1))[: len(at)]], at[np.concatenate((cut, [-1]))[: len(at)]] + length
        results.append([{"begin": b, "end": e} for b, e in zip(begin.tolist(), end.tolist())])
    return pa.array(results, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """row_key and ``spans`` (begin, end; in bytes) of every text with a part
    that is covered by strings of ``length`` bytes which start at two or more
    places of the table.  ``texts`` has the columns row_key and text."""
    found = _all_stretches(texts, length)
    shared = staged(
        found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
        .where("n > 1").select("anchor", "mixed"),
        "anchors-shared",
    )
    located = staged(found.join(broadcast_if_small(shared, 4_000_000), "anchor").drop("anchor"), "stretches-shared")
    single = _single_strings(texts, located.where("mixed"), length)
    no = F.lit(None).cast("long")
    spans = (
        located.select("row_key", F.array("start", "starts").alias("run"), no.alias("single"))
        .union(single.select("row_key", F.lit(None).cast("array<long>"), "start"))
        .groupBy("row_key").agg(F.collect_list("run").alias("runs"), F.collect_list("single").alias("single"))
    )
    merge = F.arrow_udf(lambda runs, single: _merge(runs, single, length), "array<struct<begin: long, end: long>>")
    return staged(spans.select("row_key", merge("runs", "single").alias("spans")), "repeated-spans").where(F.size("spans") > 0)


def _remove(column: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(column, spans.to_pylist()):
        raw, at, parts = (text.as_py() or "").encode(), 0, []
        for s in found or ():
            parts.append(raw[at : s["begin"]])
            at = s["end"]
        kept.append(b"".join(parts) + raw[at:])
    return pa.array(kept, pa.binary())


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows with their columns, plus ``spans`` (what repeats, in bytes) and
    ``kept_bytes``, the UTF-8 bytes that remain; columns of these names are
    replaced.  Every copy of a repeated string goes.  A cut may fall inside a
    character, so the result is binary.  NULL counts as the empty text; equal
    rows count as separate places."""
    keyed = documents.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = repeated_spans(keyed.select("row_key", "text"), length)
    joined = keyed.drop("spans", "kept_bytes").join(broadcast_if_small(found, 400_000), "row_key", "left").drop("row_key")
    return joined.withColumn("kept_bytes", F.arrow_udf(_remove, "binary")("text", "spans"))


def unique_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeats in every document, and a digest of what is left of it."""
    cleaned = remove_repeats(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
