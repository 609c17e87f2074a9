"""Scoring documents with a subword language model that sums over all
segmentations.

A text is a series of words and one end.  The model draws pieces of an
existing subword vocabulary independently; the probability of a word is the
sum over all ways to put it together from pieces, worked out by a forward
recursion in log space.  The vocabulary's own ranking gives every piece a
first weight, and the pieces counted in the training documents sharpen it.

Words of the training documents are pieces too: the lattice of such a word has
one more edge that spans all of it, weighted by the word's count.  The share
of training tokens that occur once estimates how often a text brings a new
word, and is what the edges of the vocabulary get.

As a yardstick the same pass scores texts with add-one smoothed word counts.
The counts of the most frequent words travel to the tasks; those of the many
rare words are joined to the documents by Spark, so neither side is cut.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import staged
from skein.llm.words import span_hashes, text_slices, word_spans
from skein.sources.tables import load_table

#: Words whose counts are sent to every task: 16 bytes each.
FREQUENT_WORDS = 300_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: How many counted pieces the vocabulary's own ranking weighs as much as.
RANK_WEIGHT = 1_000
SLICE = 2 << 20


class Pieces(NamedTuple):
    """Natural log probabilities of the pieces, and of the end of a text.  A
    space stands for the start of a word."""

    weights: dict[bytes, float]
    longest: int
    end: float


def read_pieces(model: bytes) -> list[bytes]:
    """The bytes of every piece of a vocabulary, by id; empty for control pieces."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for i in range(vocabulary.get_piece_size()):
        name = vocabulary.id_to_piece(i)
        if vocabulary.is_control(i) or vocabulary.is_unknown(i):
            pieces.append(b"")
        elif vocabulary.is_byte(i):
            pieces.append(bytes([int(name[3:5], 16)]))
        else:
            pieces.append(name.replace("▁", " ").encode())
    return pieces


def weigh_pieces(model: bytes, counts: dict[int, int], ends: int) -> Pieces:
    """Piece probabilities from the vocabulary's scores and the counts.  The
    scores order the pieces; the r-th best gets a weight of 1/r."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = read_pieces(model)
    scores = np.array([vocabulary.get_score(i) for i in range(len(names))])
    prior = np.zeros(len(names))
    prior[np.argsort(-scores, kind="stable")] = 1 / np.arange(1, len(names) + 1)
    weight = prior / prior.sum() * RANK_WEIGHT
    for i, n in counts.items():
        weight[i] += n
    total = weight.sum() + ends + 1
    merged: dict[bytes, float] = {}
    for name, w in zip(names, weight):
        if name:
            merged[name] = merged.get(name, 0.0) + w
    return Pieces({p: log(w / total) for p, w in merged.items()}, max(map(len, merged)), log((ends + 1) / total))


def lattice_scores(words: list[bytes], pieces: Pieces) -> Iterator[float]:
    """Log probability of each word of a sorted list, over all segmentations.
    What a word shares with the one before it is not worked out again."""
    weight, longest = pieces.weights.get, pieces.longest
    before, forward = b" ", [0.0, weight(b" ", -50.0)]
    for word in words:
        word, shared = b" " + word, 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del forward[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            ways = [
                forward[start] + w
                for start in range(max(0, end - longest), end)
                if (w := weight(word[start:end])) is not None
            ]
            top = max(ways)
            forward.append(top if len(ways) == 1 else top + log(sum([exp(x - top) for x in ways])))
        before = word
        yield forward[len(word)]


def _hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    return span_hashes(np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])), ends).view(np.int64)


def count_training(documents: DataFrame, model: bytes) -> DataFrame:
    """Counts over all texts as (kind, key, count): ``word`` by its hash,
    ``piece`` by its id, and ``end`` once for each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        words: Counter[bytes] = Counter()

        def handed_on() -> Iterator[pa.RecordBatch]:
            names, n = list(words), np.fromiter(words.values(), np.int64, len(words))
            pieces = np.zeros(vocabulary.get_piece_size(), np.int64)
            for k in range(0, len(names), 50_000):
                ids = vocabulary.encode([w.decode("utf-8", "replace") for w in names[k : k + 50_000]], num_threads=1)
                repeats = np.repeat(n[k : k + 50_000], [len(i) for i in ids])
                np.add.at(pieces, np.fromiter((i for word in ids for i in word), np.int64, len(repeats)), repeats)
            used = np.flatnonzero(pieces)
            for kind, keys, counts in (("word", _hashes(names), n), ("piece", used, pieces[used])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(keys)), pa.array(keys, pa.int64()), pa.array(counts)], ["kind", "key", "count"]
                )
            words.clear()

        texts = 0
        for batch in batches:
            texts += batch.num_rows
            for _, data, offsets in text_slices(batch.column(0)):
                raw, cuts = data.tobytes().lower(), offsets.tolist()
                for a, b in zip(cuts, cuts[1:]):
                    words.update(raw[a:b].split())
                if len(words) > COUNTED_WORDS:
                    yield from handed_on()
        if words:
            yield from handed_on()
        yield pa.RecordBatch.from_pydict({"kind": ["end"], "key": [0], "count": [texts]})

    counted = documents.select("text").mapInArrow(count, "kind string, key long, count long")
    return counted.groupBy("kind", "key").agg(F.sum("count").alias("count")).where("count > 0")


def frequent_from(words: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` words reach, found from the number of words
    per eighth of a doubling of the count, so that no task sorts words."""
    step = F.floor(F.log2("count") * 8)
    steps = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("count").alias("least")).collect()
    reached, least = 0, None
    for s in sorted(steps, key=lambda s: -s["step"]):
        reached += s["words"]
        if reached > limit:
            break
        least = s["least"]
    return least or 2**63 - 1


def score_documents(documents: DataFrame, training: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every
    document; both scores are log10 probabilities.

    Words are lower-cased in A-Z; the end counts as one token.  An empty or
    NULL text is its end alone.  Without training texts every count is 0.
    Repeated rows are scored each."""
    spark = documents.sparkSession
    counts = staged(count_training(training, model), "word-counts")
    words = counts.where("kind = 'word'").select("key", "count")
    per_kind = counts.groupBy("kind").agg(
        F.sum("count").alias("n"), F.count("*").alias("v"), F.count_if(F.col("count") == 1).alias("once")
    )
    totals = {r["kind"]: r for r in per_kind.collect()}
    ends = totals["end"]["n"] if "end" in totals else 0
    n = ends + (totals["word"]["n"] if "word" in totals else 0)
    v = (ends > 0) + (totals["word"]["v"] if "word" in totals else 0)
    pieces = weigh_pieces(model, {r["key"]: r["count"] for r in counts.where("kind = 'piece'").collect()}, ends)
    unseen = ((totals["word"]["once"] if "word" in totals else 0) + 1) / (n + 1)
    per_count = (1 - unseen) / max(n, 1)
    top = words.where(F.col("count") >= frequent_from(words, FREQUENT_WORDS)).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((pieces, top["key"].to_numpy(), top["count"].to_numpy()))

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, frequent, frequent_counts = shared.value
        known: dict[bytes, float] = {}
        for column in batches:
            results = []
            for _, data, offsets in text_slices(column, SLICE):
                raw = data.tobytes().lower()
                starts, ends_, first = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends_, lower=True).view(np.int64)
                keys, example, place = np.unique(hashes, return_index=True, return_inverse=True)
                names = [raw[a:b] for a, b in zip(starts[example].tolist(), ends_[example].tolist())]
                if len(known) > COUNTED_WORDS:
                    known.clear()
                new = sorted(set(names).difference(known))
                known.update(zip(new, lattice_scores(new, pieces)))
                lattice = np.fromiter(map(known.__getitem__, names), float, len(names))
                at = np.minimum(np.searchsorted(frequent, keys), max(0, len(frequent) - 1))
                hit = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
                trained = np.where(hit, frequent_counts[at] if len(frequent) else 0, 0)
                smooth = np.log10(trained + 1)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                total = lambda x: np.bincount(rows, x, minlength=len(offsets) - 1)
                with np.errstate(divide="ignore"):
                    weight = np.logaddexp(np.log(trained * per_count), lattice + log(unseen))
                rare = ~hit[place]
                rare_cuts = np.concatenate(([0], np.cumsum(np.bincount(rows[rare], minlength=len(offsets) - 1))))
                results.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(first)), pa.array(total(hit[place]).astype(np.int64)),
                     pa.array(total(smooth[place])), pa.array(total(weight[place])),
                     pa.ListArray.from_arrays(
                         pa.array(rare_cuts, pa.int32()),
                         pa.StructArray.from_arrays([pa.array(hashes[rare]), pa.array(weight[place][rare])], ["key", "weight"]),
                     )],
                    ["words", "known", "smooth", "weight", "rare"],
                ))
            yield pa.concat_arrays(results)

    kinds = "words long, known long, smooth double, weight double, rare array<struct<key: long, weight: double>>"
    measured = staged(
        documents.select("doc_id", F.monotonically_increasing_id().alias("row_key"), F.arrow_udf(measure, kinds)("text").alias("m"))
        .select("doc_id", "row_key", "m.*"),
        "word-scores",
    )
    # What a counted word adds to a logarithm w: log(exp(w) + exp(c)) - w, without leaving the range of doubles.
    gap = F.log(F.col("count") * per_count) - F.col("weight")
    rare = (
        measured.select("row_key", F.explode("rare").alias("r")).select("row_key", "r.*").join(words, "key")
        .groupBy("row_key").agg(
            F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_smooth"),
            F.sum(F.greatest(gap, F.lit(0.0)) + F.log1p(F.exp(-F.abs(gap)))).alias("rare_weight"),
        )
    )
    end = log(per_count * ends + unseen * exp(pieces.end))
    filled = lambda c: F.coalesce(c, F.lit(0))
    tokens = F.col("words") + 1
    smooth = F.col("smooth") + filled("rare_smooth") + F.lit(float(np.log10(ends + 1)))
    return measured.drop("rare").join(rare, "row_key", "left").select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("known") + filled("rare_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (smooth - tokens * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
        ((F.col("weight") + filled("rare_weight") + F.lit(end)) / F.lit(log(10))).alias("score"),
    )


def language_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Both scores of every document; a seventh of all ids is held out from
    training, so that the models can be compared on them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(documents, documents.where(~held_out), model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
