"""A quality classifier: logistic regression on hashed word n-grams, trained
with follow-the-regularised-leader updates and scored as sparse dot products.

Words keep their case.  Every word and every pair of neighbouring words falls
into one of 2**20 buckets; a text is the set of its buckets, scaled to length 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import span_hashes, text_slices, window_hashes, word_spans
from skein.sources.tables import load_table

BUCKETS = 1 << 20
#: Training texts, picked by a hash of their id; bounds the driver's memory.
TRAINING_ROWS = 12_000


def text_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct buckets of every text; none for an empty or NULL one."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        pairs = window_hashes(words, 2)
        words, pairs = ((h % np.uint64(BUCKETS)).astype(np.uint32) for h in (words, pairs))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(np.concatenate((words[a:b], pairs[a : max(a, b - 1)])))


def train(
    examples: Iterable[tuple[np.ndarray, int]],
    passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Weights and bias from (buckets, label 0 or 1) pairs, by per-coordinate
    follow-the-regularised-leader steps.  The last coordinate is the bias,
    which isn't regularised.  Without examples all weights are 0."""
    examples = list(examples)
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for buckets, label in examples:
            at = np.append(buckets, BUCKETS)
            value = np.full(len(at), 1 / np.sqrt(max(1, len(buckets))))
            value[-1] = 1
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    w = weights(slice(None))
    return w[:-1].astype(np.float32), float(w[-1])


def fit(texts: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """A model from ``texts`` (doc_id, text) and ``labels`` (doc_id, label).

    Takes at most ``rows`` labelled texts; rows with a NULL label or id are
    left out.  Repeated labels of an id each count."""
    order = F.xxhash64("doc_id")
    chosen = labels.where("doc_id is not null and label is not null").orderBy(order, "doc_id").limit(rows)

    @F.arrow_udf("binary")
    def buckets(column: pa.Array) -> pa.Array:
        return pa.array([b.tobytes() for b in text_buckets(column)], pa.binary())

    rows_found = (
        texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(order.alias("order"), "doc_id", buckets("text").alias("buckets"), "label")
        .collect()
    )
    rows_found.sort(key=lambda r: (r["order"], r["doc_id"], r["label"]))
    return train((np.frombuffer(r["buckets"], np.uint32), r["label"]) for r in rows_found)


def score(spark: SparkSession, text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability of label 1 for a text column; an empty or NULL text gets
    the model's bias alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for column in batches:
            sums = [weights[b].sum() / max(1, len(b)) ** 0.5 for b in text_buckets(column)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -35, 35))))

    return probability(text)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document.  A quarter of all ids is held out from
    training, so that the scores can be tested on them."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = load_table(spark, tables_dir, "labels").where(~held_out)
    model = fit(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return documents.select("doc_id", held_out.alias("held_out"), score(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
