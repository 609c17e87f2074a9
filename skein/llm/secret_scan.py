"""Finding secrets in texts: fixed formats plus strings that are too random to
be ordinary writing.

Every long run of letters, digits and ``+/_-`` is read in the smallest encoding
that can spell it: hexadecimal, one case with digits, or base64.  A string without
digits counts as words.  Three tests compare its characters with an even draw from that alphabet:

* chi-squared uniformity, through the number of equal character pairs, of
  which the chi-squared statistic is a linear function;
* runs: how often neighbours lie in different halves of the alphabet;
* serial correlation of neighbours.

A secret passes all three as random, and is more even than ordinary names,
paths and words of its length are.  The second condition is tested with false
discovery control among the different strings of each length class, as short
strings look random by chance far more often than long ones.

All of this runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.staging import staged
from skein.sources.tables import load_table

#: Pattern of every fixed format, and the group and least length that count.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = {"assign": (ASSIGN, 1, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]{32,}", 0, 32)}
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

#: Share of reported random strings that may be ordinary ones.
FALSE_DISCOVERIES = 0.01
#: Standard deviations from an even draw beyond which a string isn't random.
MOST_DEVIATION = 3.3
_BLOCK = 512


class Encoding(NamedTuple):
    """An alphabet, with the averages of ordinary strings of at least 20 of its
    characters: share of equal character pairs, share of neighbours in
    different halves of the alphabet, and correlation of neighbours."""

    name: str
    spelled: str
    alphabet: str
    equal_pairs: float
    changes: float
    correlation: float


_LOWER = "abcdefghijklmnopqrstuvwxyz"
#: The averages were measured on names and paths in Python's standard library.
ENCODINGS = (
    Encoding("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.23, 0.08, 1.0),
    Encoding("base36", r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", "0123456789" + _LOWER, 0.12, 0.12, 0.9),
    Encoding("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", _LOWER.upper() + _LOWER + "0123456789+/", 0.061, 0.43, 0.2),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """Sum of all numbers before each one, and of all as the last entry.  Adds
    up blocks first, so that long arrays aren't copied for every entry."""
    last = lambda a: F.element_at(a, -1)
    add = lambda sums, x: F.concat(sums, F.array(last(sums) + x))
    zero = F.array(F.lit(0).cast("bigint"))

    def of_blocks(n: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(n) - 1, F.lit(0)), F.lit(_BLOCK))
        block = lambda at: F.transform(F.sequence(at, F.least(at + _BLOCK, F.size(n)) - 1), lambda i: F.get(n, i))
        return F.transform(starts, lambda at: F.aggregate(block(at), zero, add))

    def joined(inner: Column) -> Column:
        before = F.aggregate(inner, zero, lambda sums, block: add(sums, last(block)))
        shifted = lambda b: F.flatten(F.zip_with(
            inner, F.slice(b, F.lit(1), F.size(inner)),
            lambda block, base: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x + base),
        ))
        return _let(before, lambda b: F.concat(shifted(b), F.array(last(b))))

    return _let(numbers, lambda n: _let(of_blocks(n), joined))


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match of a pattern as (start, end, value): code points, end
    exclusive, and the text of a group.  The pattern must not match nothing."""
    def place(found: Column) -> Column:
        long = lambda s: F.char_length(s).cast("bigint")
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        lengths = F.flatten(F.zip_with(gaps, found, lambda gap, match: F.array(long(gap), long(match))))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        return _let(_running_sums(lengths), lambda sums: F.transform(values, lambda value, i: F.struct(
            F.get(sums, 2 * i + 1).alias("start"), F.get(sums, 2 * i + 2).alias("end"), value.alias("value")
        )))

    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda f: F.when(F.size(f) > 0, place(f)).otherwise(none))


def evenness(value: Column) -> Column:
    """How much more even than ordinary strings a string's characters are, in
    standard deviations; NULL for strings that are plain words or numbers, or
    that fail a test for randomness."""
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")

    def score(v: Column, e: Encoding) -> Column:
        k = len(e.alphabet)
        n = F.char_length(v).cast("double")
        half = "0" * (k // 2) + "1" * (k - k // 2)
        count = lambda s, part: (F.char_length(s) - F.char_length(F.replace(s, F.lit(part), F.lit("")))).cast("double") / len(part)
        pairs = sum((count(v, c) * (count(v, c) - 1) for c in e.alphabet), F.lit(0.0)) / 2
        changes = _let(F.translate(v, e.alphabet, half), lambda h: count(h, "01") + count(h, "10"))
        codes = lambda part: F.transform(
            F.split(part, ""), lambda c: F.position(c, F.lit(e.alphabet)).cast("double") - (k + 1) / 2
        )
        products = lambda x: F.aggregate(
            F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: a * b),
            F.lit(0.0), lambda total, p: total + p,
        )
        lagged = F.aggregate(
            F.regexp_extract_all(v, F.lit(".{2,4096}"), F.lit(0)), F.lit(0.0),
            lambda total, part: total + _let(codes(part), products),
        ) / ((k * k - 1) / 12)

        def judge(t: Column) -> Column:
            m, all_pairs = n - 1, n * (n - 1) / 2
            uniformity = (t["pairs"] - all_pairs / k) / F.sqrt(all_pairs * (k - 1) / k**2)
            runs = (t["changes"] - m / 2) / F.sqrt(m / 4)
            correlation = t["lagged"] / F.sqrt(m)
            random = F.greatest(F.abs(uniformity), F.abs(runs), F.abs(correlation)) <= MOST_DEVIATION
            above = (
                2 * (F.sqrt(all_pairs * e.equal_pairs) - F.sqrt(t["pairs"]))
                + 2 * F.sqrt(m) * (F.asin(F.sqrt(t["changes"] / m)) - F.asin(F.sqrt(F.lit(e.changes))))
                + F.sqrt(m) * (e.correlation - t["lagged"] / m)
            ) / F.sqrt(F.lit(3.0))
            return F.when(random, above)

        return _let(F.struct(pairs.alias("pairs"), changes.alias("changes"), lagged.alias("lagged")), judge)

    def by_encoding(v: Column) -> Column:
        choice = F
        for e in ENCODINGS:
            choice = choice.when(v.rlike(e.spelled), score(v if e.name == "base64" else F.lower(v), e))
        return choice

    return _let(plain, by_encoding)


def _length_class(value: Column) -> Column:
    """Lengths that double from class to class."""
    return F.floor(F.log2(F.char_length(value))).cast("int")


def discovery_limits(strings: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """The least evenness that counts as a secret in every length class with
    discoveries: columns ``length_class`` and ``limit``.

    ``strings`` has length_class, value (or a hash of it) and evenness, and
    repeats count once.  Follows Benjamini and Hochberg: among n strings, r of
    them at or above a limit, the chance of an ordinary string to reach the
    limit is at most rate * r / n.  Works on tenths of a standard deviation, so
    it gathers a few hundred counts per class, however many strings there are."""
    tenth = F.floor(F.least(F.greatest(F.coalesce("evenness", F.lit(0.0)), F.lit(0.0)), F.lit(37.0)) * 10)
    counts = (
        strings.select("length_class", "value", tenth.alias("tenth")).distinct().groupBy("length_class", "tenth").count()
    )
    group = Window.partitionBy("length_class")
    reached = F.sum("count").over(group.orderBy(F.desc("tenth")))
    limit = F.col("tenth") / 10
    chance = F.exp(-limit * limit / 2) / 2
    return (
        counts.select("length_class", limit.alias("limit"), chance.alias("chance"), reached.alias("reached"), F.sum("count").over(group).alias("n"))
        .where((F.col("limit") > 0) & (F.col("chance") * F.col("n") <= rate * F.col("reached")))
        .groupBy("length_class").agg(F.min("limit").alias("limit"))
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """All columns of the documents, plus ``spans``: (start, end, kind) of every
    secret in code points, by start, then in the order assign, access, hex,
    random.  Kinds may overlap.  A column named spans is replaced; a NULL or
    empty text has none; repeated rows are each searched."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def fixed(rank: int, pattern: str, group: int, least: int) -> Column:
        found = F.filter(located(text, pattern, group), lambda m: F.char_length(m["value"]) >= least)
        return F.transform(found, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"]))

    formats = F.concat(*(fixed(rank, *f) for rank, f in enumerate(FORMATS.values())))
    strings = F.transform(located(text, LONG_STRING), lambda m: F.struct(
        m["start"], m["end"], _length_class(m["value"]).alias("length_class"),
        F.xxhash64(m["value"]).alias("value"), evenness(m["value"]).alias("evenness"),
    ))
    found = staged(documents.withColumns({"spans": formats, "strings_": strings}), "secrets-found")
    limits = discovery_limits(found.select(F.explode("strings_").alias("s")).select("s.*")).collect()
    of_class = F.create_map(F.lit(-1), F.lit(0.0), *(F.lit(x) for row in limits for x in row))
    random = F.transform(
        F.filter("strings_", lambda s: s["evenness"] >= F.element_at(of_class, s["length_class"])),
        lambda s: F.struct(s["start"], F.lit(len(FORMATS)).alias("rank"), s["end"]),
    )
    kinds = F.array(*map(F.lit, (*FORMATS, "random")))
    spans = F.transform(F.array_sort(F.concat("spans", random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind")
    ))
    return found.withColumn("spans", spans).drop("strings_")


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the fixed formats, and
    all spans."""
    found = find_secrets(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, FORMATS),
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
    )
