"""Mining phrases whose words occur together more often than apart.

Texts are cut into overlapping chunks where their own words trigger it, so the
same passage gives the same chunks wherever it stands.  Spark counts how often
each distinct chunk occurs in the parse; phrases are then counted inside the
distinct chunks only, weighted by these frequencies.  Neighbouring chunks share
as many words as a phrase can reach over the border, and a phrase belongs to
the chunk in which it starts before the shared words, so it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import broadcast_if_light, staged
from skein.llm.words import span_hashes, text_parts, window_hashes, word_spans
from skein.operators.tabular import top_k_per_group
from skein.sources.tables import load_table

#: On average every so many words trigger a new chunk, and so many at most.
CHUNK_WORDS, MOST_CHUNK_WORDS = 12, 256
#: Size of the bitmap of frequent phrases.
BITS = 1 << 27

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = True
_BREAKS = _ENDS.copy()
_BREAKS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings of these byte ranges, which may overlap."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    source = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[source]))


def text_chunks(column: pa.Array, overlap: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Chunks of a slice of texts: their rows, their words in lower case with
    single spaces between, and how many of these words don't belong to the next
    chunk.  No chunk reaches over a punctuation mark or line end."""
    for row, data, offsets in text_parts(column, _ENDS):
        starts, ends, first = word_spans(data, offsets, _BREAKS)
        n = len(starts)
        if not n:
            continue
        stops = np.cumsum(_ENDS[data])[starts]
        begins = np.concatenate(([True], stops[1:] != stops[:-1]))
        begins[first[first < n]] = True
        piece_end = np.append(np.flatnonzero(begins)[1:], n)[np.cumsum(begins) - 1]
        word, cuts = np.arange(n), begins.copy()
        windows = window_hashes(span_hashes(data, starts, ends, lower=True), overlap)
        cuts[: len(windows)] |= (windows % np.uint64(CHUNK_WORDS) == 0) & (word[: len(windows)] + overlap <= piece_end[: len(windows)])
        cuts |= (word - np.maximum.accumulate(np.where(cuts, word, 0))) % MOST_CHUNK_WORDS == 0

        spaced = np.cumsum(ends - starts + 1) - (ends - starts + 1)
        source = np.repeat(starts - spaced, ends - starts + 1) + np.arange(spaced[-1] + ends[-1] - starts[-1] + 1)
        plain = _LOWER[data[np.minimum(source, len(data) - 1)]]
        plain[spaced[1:] - 1] = 32
        a = np.flatnonzero(cuts)
        b = np.append(a[1:], n)
        last = np.minimum(b + overlap, piece_end[a]) - 1
        chunks = _cut_out(plain, spaced[a], spaced[last] + (ends - starts)[last])
        yield row + np.searchsorted(first, a, "right") - 1, chunks, b - a


def chunk_phrases(
    batch: pa.RecordBatch, size: int, frequent: np.ndarray | None
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Phrases of ``size`` words that start in the owned words of dictionary
    rows: for each distinct one in a slice, a row that has its language, the
    phrase, and its weight.  Leaves out phrases that hold a shorter one
    without a bit in ``frequent``."""
    languages, owned = batch["lang"].dictionary_encode().indices.to_numpy(), batch["owned"].to_numpy()
    times = batch["times"].to_numpy()
    for row, data, offsets in text_parts(batch["chunk"], np.zeros(256, bool)):
        starts, ends, first = word_spans(data, offsets, _BREAKS)
        of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        word = np.arange(len(starts))
        words = span_hashes(data, starts, ends)
        wanted = (word - first[of] < owned[row + of]) & (word + size <= first[of + 1])
        if frequent is not None:
            bit = window_hashes(words, size - 1) % np.uint64(BITS)
            known = np.append(frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1, np.zeros(size, np.uint8)).astype(bool)
            wanted &= known[word] & known[word + 1]
        at = np.flatnonzero(wanted)
        key = window_hashes(words, size)[at] + languages[row + of[at]].astype(np.uint64)
        _, one, same = np.unique(key, return_index=True, return_inverse=True)
        weight = np.bincount(same, times[row + of[at]], len(one)).astype(np.int64)
        at = at[one]
        yield row + of[at], _cut_out(data, starts[at], ends[at + size - 1]), weight


def _parse(documents: DataFrame, longest: int) -> DataFrame:
    """The dictionary of distinct chunks per language with their frequencies."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunks, owned in text_chunks(batch["text"], longest - 1):
                yield pa.record_batch([batch["lang"].take(pa.array(row)), chunks.cast(pa.string()), pa.array(owned, pa.int32())], ["lang", "chunk", "owned"])

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    return texts.mapInArrow(parse, "lang string, chunk string, owned int").groupBy("lang", "chunk", "owned").agg(F.count("*").alias("times"))


def _phrase_bits(phrases: DataFrame, words: int) -> np.ndarray:
    """A bitmap with the bit ``hash % BITS`` of each of these phrases set."""
    def bit(column: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.uint64)]
        for _, data, offsets in text_parts(column, np.zeros(256, bool)):
            starts, ends, _ = word_spans(data, offsets, _BREAKS)
            found.append(window_hashes(span_hashes(data, starts, ends), words)[::words] % np.uint64(BITS))
        return pa.array(np.concatenate(found).astype(np.int64) + 1)

    bits = phrases.select(F.arrow_udf(bit, "bigint")("phrase").alias("bit"))
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    packed = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in maps.toLocalIterator():
        packed[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return packed.reshape(-1)


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """How often every phrase of 1 to ``longest`` words occurs per language, if
    at least ``least`` times: lang, phrase, words and times.  The empty phrase,
    with 0 words, stands for every word and so counts all of the language.

    Counts short phrases first.  A phrase can't be frequent unless the shorter
    ones in it are; a bitmap of fixed size recalls their hashes, and spares most
    rare phrases the shuffle.  Equal hashes only let a rare phrase through.

    Needs the columns lang and text; a NULL language is ``und``, a NULL text has
    no words."""
    dictionary = staged(_parse(documents, longest), "phrase-chunks")
    all_words = dictionary.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("times"))
    counts, frequent = [all_words.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("words"), "times")], None
    for words in range(1, longest + 1):
        bits = documents.sparkSession.sparkContext.broadcast(frequent)

        def expand(batches: Iterator[pa.RecordBatch], words: int = words, bits=bits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, phrases, weight in chunk_phrases(batch, words, bits.value):
                    yield pa.record_batch([batch["lang"].take(pa.array(row)), phrases.cast(pa.string()), pa.array(weight)], ["lang", "phrase", "times"])

        found = dictionary.mapInArrow(expand, "lang string, phrase string, times bigint")
        found = staged(
            found.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
            .select("lang", "phrase", F.lit(words).alias("words"), "times"),
            "frequent-phrases",
        )
        counts.append(found)
        if words < longest:
            frequent = _phrase_bits(found, words)
    return reduce(DataFrame.unionAll, counts)


def _inner(phrase: Column, words: Column, longest: int) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    parts = [
        F.when((words >= start + size) & (words > size), F.substring_index(F.substring_index(phrase, " ", start + size), " ", -size))
        for size in range(2, longest) for start in range(longest - size + 1)
    ]
    return F.array_compact(F.array(*parts)) if parts else F.array().cast("array<string>")


def mine_phrases(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of every language: lang, rank, phrase, a, l, r, n and
    score.

    A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut
    where its parts, occurring l and r times, attract each other least; its
    score there is a * a / (l * r) in millionths, rounded down.  A phrase is left
    out if a longer one around it occurs at least ``covered`` percent as often.
    Equal scores rank by a, then by phrase.  n counts all words of the language."""
    counts = count_phrases(documents, longest, least)
    known = broadcast_if_light(counts.select("lang", "phrase", "times"), "phrase")
    phrases = counts.where("words > 1")
    part = lambda name, times: known.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = (
        phrases.select("lang", "phrase", "words", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .withColumn("left", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k")))
        .withColumn("right", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("words")))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r")))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = (
        phrases.where("words > 2").select("lang", F.explode(_inner(F.col("phrase"), F.col("words"), longest)).alias("phrase"), "times")
        .groupBy("lang", "phrase").agg(F.max("times").alias("around"))
    )
    kept = staged(
        scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"),
        "phrases",
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for parts in (1024, 32):
        kept = top_k_per_group(kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts))), ["lang", "part"], order, best).drop("part", "rank")
    words = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    ranked = top_k_per_group(kept, "lang", order, best).withColumn("rank", F.col("rank").cast("bigint"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return mine_phrases(load_table(spark, tables_dir, "documents"))
