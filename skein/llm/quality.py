"""Quality rules for documents: repetition limits and distribution divergence.

A document is compared with what is usual in its language in two histograms:
its characters by class, and how often it uses the language's most common
words.  The measure is the Jensen-Shannon distance (base 2, from 0 for equal
histograms to 1 for disjoint ones).  What is usual is counted over all
documents that pass the base rules, for every language that occurs; common
words are only known for some languages, and the others are judged by their
characters alone.  Short documents give noisy histograms, so each comparison
has a minimum length below which it doesn't judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import mix, span_hashes, text_slices, window_hashes, word_spans
from skein.sources.tables import load_table

#: Common function words by language; their usual shares are counted in the corpus.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was as with be by are this at from or an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MIN_CHARACTERS_JUDGED = 100
#: Documents that a language needs before its texts are compared with what is usual in it.
MIN_REFERENCE_DOCUMENTS = 20
MIN_WORDS_JUDGED = 100
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.27

_CLASSES = 9
_CLASS = np.full(256, 7, np.uint8)  # bytes from 0xCB lead characters beyond the Latin and accent blocks
_CLASS[:128] = 5  # other signs
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASS[0xC2:0xCB] = 6
_CLASS[128:0xC0] = 8  # continuation bytes, not counted
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]), lower=True)[0])


def _listed_words() -> list[str]:
    return sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged items each row owns."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Per row, lines that hold a word and equal an earlier line."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.concatenate((starts[1:], [len(data)])), len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 10))
    written = np.searchsorted(first_word, ends) > np.searchsorted(first_word, starts)
    starts, ends = starts[written], ends[written]
    rows = np.searchsorted(offsets, starts, "right") - 1
    keys = span_hashes(data, starts, ends) ^ mix(rows.astype(np.uint64) + np.uint64(1))
    _, kept = np.unique(keys, return_index=True)
    n = len(offsets) - 1
    return np.bincount(rows, minlength=n) - np.bincount(rows[kept], minlength=n)


def _repeated_words(words: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, words inside windows of eight words that occur twice or more."""
    windows = window_hashes(words, WINDOW_WORDS)
    at = np.flatnonzero(rows[: len(windows)] == rows[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[at] ^ mix(rows[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW_WORDS, -1)
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=n)


def _measure(column: pa.Array, listed: np.ndarray, order: np.ndarray) -> Iterator[list[np.ndarray]]:
    for _, data, offsets in text_slices(column):
        n = len(offsets) - 1
        starts, ends, first = word_spans(data, offsets)
        rows = np.repeat(np.arange(n), np.diff(first))
        words = span_hashes(data, starts, ends)
        classes = _CLASS[data]
        rows_of_bytes = np.repeat(np.arange(n) * _CLASSES, np.diff(offsets))
        characters = np.bincount(rows_of_bytes + classes, minlength=n * _CLASSES).reshape(n, _CLASSES)[:, :8]
        folded = span_hashes(data, starts, ends, lower=True)
        place = np.minimum(np.searchsorted(listed, folded), len(listed) - 1)
        hit = listed[place] == folded
        common = np.bincount(rows[hit] * len(listed) + order[place[hit]], minlength=n * len(listed))
        yield [
            np.diff(first),
            characters.sum(axis=1) - characters[:, 3],
            _per_row(_SYMBOL[data], offsets),
            _repeated_lines(data, offsets, starts),
            _repeated_words(words, rows, n),
            characters,
            common.reshape(n, len(listed)),
        ]


def measure(
    text: Column, lang: Column | None = None, references: dict[str, tuple[np.ndarray, np.ndarray]] | None = None
) -> Column:
    """Counts of a text column as one struct: n_words, word_chars (code points
    in words), n_symbols (of ``#*$%&|<>``), n_dup_lines and n_repeat_words.
    NULL counts as empty.

    With ``lang`` and ``references`` it adds the distances to what is usual,
    character_distance and word_distance, and without them the histograms
    ``characters`` and ``common``."""
    hashes = np.array([_word_hash(w) for w in _listed_words()], np.uint64)
    order = np.argsort(hashes)
    further, kind = (("characters", "common"), "array<int>") if references is None else (("character_distance", "word_distance"), "double")

    @F.arrow_udf(", ".join([f"{c} long" for c in _COUNTS] + [f"{c} {kind}" for c in further]))
    def counts(column: pa.Array, *langs: pa.Array) -> pa.Array:
        parts = [np.concatenate(p) for p in zip(*_measure(column, hashes[order], order))]
        if references is None:
            last = [
                pa.FixedSizeListArray.from_arrays(pa.array(p.ravel(), pa.int32()), p.shape[1]).cast(pa.list_(pa.int32()))
                for p in parts[5:]
            ]
        else:
            last = _divergence(np.array(langs[0].to_pylist(), object), parts[0], *parts[5:], references)
        return pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts[:5]] + last, [*_COUNTS, *further])

    return counts(text) if references is None else counts(text, lang)


def _base_failed(counts: Column) -> Column:
    """Too short, or too much of it in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (
        counts["n_repeat_words"] * 100 > counts["n_words"] * MAX_REPEATED_PERCENT
    )


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The usual character and common-word histograms of each language: mean
    shares over its documents that pass the base rules, if there are at least
    MIN_REFERENCE_DOCUMENTS.  One row per language reaches the driver."""
    counts = F.col("counts")
    share = lambda column, k, total: F.avg(counts[column][k] / total)
    rows = (
        documents.where(F.col("lang").isNotNull())
        .select("lang", measure(F.col("text")).alias("counts"))
        .where(~_base_failed(counts))
        .withColumn("n_characters", F.aggregate("counts.characters", F.lit(0), lambda a, b: a + b))
        .groupBy("lang")
        .agg(
            F.array(*(share("characters", k, F.col("n_characters")) for k in range(8))).alias("characters"),
            F.array(*(share("common", k, counts["n_words"]) for k in range(len(_listed_words())))).alias("common"),
            F.count("*").alias("documents"),
        )
        .where(F.col("documents") >= MIN_REFERENCE_DOCUMENTS)
        .collect()
    )
    return {r["lang"]: (np.array(r["characters"]), np.array(r["common"])) for r in rows}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of every row of counts to one distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1e-300)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _rest(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The common-word histogram completed by all other words."""
    return np.column_stack((common, np.maximum(total - common.sum(axis=1), 0)))


def _divergence(
    langs: np.ndarray, total: np.ndarray, characters: np.ndarray, common: np.ndarray,
    references: dict[str, tuple[np.ndarray, np.ndarray]],
) -> list[pa.Array]:
    """Distances of measured texts to what is usual, by characters and by
    common words: to the text's own language or a closer one of those with
    common words.  NULL where a text is too short to judge or its language has
    no reference."""
    listed = [lang for lang in references if lang in COMMON_WORDS]
    words = _rest(common, total)
    by_characters, by_words = np.full((2, len(total)), np.inf)
    for lang in listed:
        usual, usual_words = references[lang]
        by_characters = np.minimum(by_characters, js_distance(characters, usual))
        by_words = np.minimum(by_words, js_distance(words, _rest(usual_words[None], np.ones(1))[0]))
    for lang in set(langs) & set(references) - set(listed):
        own = np.flatnonzero(langs == lang)
        by_characters[own] = np.minimum(by_characters[own], js_distance(characters[own], references[lang][0]))
    known, spelled = (np.array([lang in r for lang in langs], bool) for r in (references, listed))
    return [
        pa.array(by_characters, mask=~known | (characters.sum(axis=1) < MIN_CHARACTERS_JUDGED)),
        pa.array(by_words, mask=~spelled | (total < MIN_WORDS_JUDGED)),
    ]


def judge(documents: DataFrame) -> DataFrame:
    """The documents with a struct ``quality`` of counts, distances,
    ``base_failed`` and the verdict ``kept``, which is false if a base rule
    fails or a distance exceeds its limit.

    Needs the columns text and lang and passes all others through; a column
    named ``quality`` is replaced.  A distance is NULL, and doesn't count,
    where the text's language is NULL or has no reference."""
    references = language_references(documents)
    counts = F.col("_counts")
    within = lambda name, limit: F.coalesce(counts[name] <= limit, F.lit(True))
    usual = within("character_distance", MAX_CHARACTER_DISTANCE) & within("word_distance", MAX_WORD_DISTANCE)
    return (
        documents.withColumn("_counts", measure(F.col("text"), F.col("lang"), references))
        .withColumn(
            "quality",
            F.struct(
                *(counts[c].alias(c) for c in _COUNTS),
                _base_failed(counts).alias("base_failed"),
                (~_base_failed(counts) & usual).alias("kept"),
                counts["character_distance"].alias("character_distance"),
                counts["word_distance"].alias("word_distance"),
            ),
        )
        .drop("_counts")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = load_table(spark, tables_dir, "documents")
    return judge(documents.select("doc_id", "text", "lang")).select("doc_id", "quality.*")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with their own columns."""
    return judge(documents).where("quality.kept").select(documents.columns)
