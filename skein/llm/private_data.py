"""Finding and masking personal data: fixed formats plus identifiers that are
recognised by the words before them.

Emails, network addresses, payment cards, phone numbers and hexadecimal keys
are found by format.  These seeds then teach the corpus's own phrases: the two
or three words before a seed form patterns such as ``token = "``, Spark scores
every pattern by the share of its distinct strings that are known identifiers,
and strings that follow a trusted pattern become known in turn, until no new
pattern is found.  Patterns that mostly stand before ordinary words are given
up.  Then every value behind a remaining pattern is reported as ``identifier``,
also one without digits or in spaced groups, unless ordinary words outweigh the
identifiers behind that pattern.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import broadcast_if_small, staged
from skein.llm.words import span_hashes, text_slices, window_hashes, word_spans
from skein.sources.tables import load_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: A pattern is trusted if this many distinct known identifiers, and this
#: share of all distinct strings behind it, speak for it.
MIN_KNOWN, MIN_SHARE = 5, 0.6

# A run that could begin an email or address is read once, whatever follows it.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})(?![0-9A-Za-z])")
_OTHER = re.compile(r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]*[0-9])[0-9A-Za-z_-]{6,}")
_START = re.compile(r"(?<![0-9A-Za-z_\x80-\U0010ffff-])[0-9A-Za-z_\x80-\U0010ffff-]|(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")
_GROUPS = re.compile(r"[A-Za-z]{0,2}[0-9]{2,}(?:[ -][0-9]{2,})+(?![\w-])")
_QUOTED = {q: re.compile(f"[^{q}\\n]++(?={q})") for q in "\"'`"}
_PLAIN = re.compile(r"[^\s\"'`<>]+")
_DIGIT = re.compile(r"[0-9]")
_SPACE = frozenset(" \t\n\v\f\r")
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[45, 95, *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_VALUES = "array<struct<start: int, end: int, value: string, shaped: boolean, fixed: boolean, patterns: array<string>>>"
_FOUND = "array<struct<kind: string, start: int, end: int, value: string, contexts: array<string>>>"


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed formats, in code points, by start and
    then in the order of BASE_KINDS.  Kinds may overlap each other."""
    found = []
    if "@" in text:
        found += [(*m.span(), 0) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        small = lambda part: len(part := part.lstrip("0")) < 3 or len(part) == 3 and part <= "255"
        found += [(*m.span(), 1) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(a, b, BASE_KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2], s[1]))]


def _contexts(text: str, start: int) -> list[str]:
    """The last two and three words before a position, in lower case, as far as
    they stand whole within 60 characters."""
    at = max(0, start - 60)
    before = text[at:start].encode("utf-8", "replace").lower().split()
    if at and _SPACE.isdisjoint(text[at - 1 : at + 1]):
        before = before[1:]
    return [b" ".join(before[-n:]).decode() for n in (2, 3) if len(before) >= n]


def _apart(matches: Iterator[re.Match], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of the matches that overlap none of the taken ones."""
    ends, starts = [], []
    for a, b in sorted(taken):
        if ends and a <= ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    free = lambda a, b: (i := bisect_left(ends, a + 1)) == len(ends) or starts[i] >= b
    return [m.span() for m in matches if free(*m.span())]


def candidates(text: str) -> list[dict]:
    """Fixed formats, keys, and other strings that may be identifiers (kind
    None): six or more letters, digits, hyphens or underscores with a digit."""
    spans = base_spans(text)
    if _DIGIT.search(text):
        for pattern, kind in ((_KEY, "key"), (_OTHER, None)):
            spans += [(a, b, kind) for a, b in _apart(pattern.finditer(text), [s[:2] for s in spans])]
    return [
        {"kind": k, "start": a, "end": b, "value": text[a:b].lower(), "contexts": _contexts(text, a)}
        for a, b, k in spans
    ]


def _find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()),
        ("contexts", pa.list_(pa.string())),
    ]))
    for column in batches:
        yield pa.array([candidates(t.as_py() or "") for t in column], kind)


def _value_end(text: str, start: int) -> int:
    """Where the value that starts here ends: at its closing quote, after its
    last group of digits, or before white space and closing signs."""
    if start and (quoted := _QUOTED.get(text[start - 1])) and (m := quoted.match(text, start)):
        return m.end()
    if m := _GROUPS.match(text, start):
        return m.end()
    m = _PLAIN.match(text, start)
    return start + len(m[0].rstrip(".,;:!?)]}")) if m else start


def values_behind(text: str, patterns: set[str], inner: set[str]) -> list[dict]:
    """Every value that directly follows one of the patterns.  ``inner`` has
    the last word but one of each pattern."""
    if inner.isdisjoint(text.lower().split()):
        return []
    values, at, known = [], 0, None
    for m in _START.finditer(text):
        start = m.start()
        if start < at or not (behind := [c for c in _contexts(text, start) if c in patterns]):
            continue
        if known is None:
            known, reach = sorted(((c["start"], c["end"]) for c in candidates(text) if c["kind"]), reverse=True), 0
        while known and known[-1][0] <= start:
            reach = max(reach, known.pop()[1])
        fixed = reach > start
        at = reach if fixed else _value_end(text, start)
        if at > start:
            value = text[start:at].lower()
            shaped = bool(fixed or _OTHER.fullmatch(text[start:at]) or _GROUPS.fullmatch(text[start:at]))
            values.append({"start": start, "end": at, "value": value, "shaped": shaped, "fixed": fixed, "patterns": behind})
    return values


def count_behind(column: pa.Array, wanted: np.ndarray) -> np.ndarray:
    """How often anything at all follows each pattern in these texts.
    ``wanted`` has the sorted hashes of the patterns' words."""
    counts = np.zeros(len(wanted), np.int64)
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        begins = np.flatnonzero(_IN_WORD[data] & ~np.concatenate(([False], _IN_WORD[data[:-1]])))
        begins = np.union1d(begins, starts)
        word = np.searchsorted(starts, begins, "right") - 1
        whole = span_hashes(data, starts, ends, lower=True)
        inside = begins > starts[word]
        cut = np.where(inside, span_hashes(data, starts[word], begins, lower=True), whole[word - 1])
        row_start = first[np.searchsorted(first, word, "right") - 1]
        for size in (2, 3):
            enough = word - row_start + inside >= size
            parts = [whole[word[enough] - k - 1 + inside[enough]] for k in range(size - 1, 0, -1)]
            words = np.stack([*parts, cut[enough]], axis=1).reshape(-1)
            hashes = window_hashes(words, size)[::size]
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            counts += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
    return counts


def _pattern_hash(pattern: str) -> int:
    data = np.frombuffer(pattern.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return int(window_hashes(span_hashes(data, starts, ends, lower=True), len(starts))[0])


def telling_patterns(documents: DataFrame, found: DataFrame, trusted: DataFrame) -> set[str]:
    """The trusted patterns that mostly introduce identifiers: of all that
    follows them anywhere, ordinary words included, at least MIN_SHARE has the
    form of one.  Counts are summed within every task before they are sent."""
    shaped = found.select(F.explode("contexts").alias("pattern")).join(broadcast_if_small(trusted), "pattern", "left_semi")
    patterns = {_pattern_hash(r.pattern): (r.pattern, r["count"]) for r in shaped.groupBy("pattern").count().toLocalIterator()}
    if not patterns:
        return set()
    wanted = documents.sparkSession.sparkContext.broadcast(np.array(sorted(patterns), np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count_behind(b["text"], wanted.value) for b in batches), np.zeros(len(wanted.value), np.int64))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["pattern", "n"])

    behind = documents.select("text").mapInArrow(count, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    by_place = [patterns[h] for h in sorted(patterns)]
    return {by_place[r.pattern][0] for r in behind.toLocalIterator() if by_place[r.pattern][1] >= MIN_SHARE * r.n}


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Patterns worth trusting, from rows (kind, value, contexts).

    Works on the graph of distinct (pattern, string) pairs, so a string that
    is copied into many documents counts once per pattern."""
    graph = staged(
        found.select(F.explode("contexts").alias("pattern"), "value", F.col("kind").isNotNull().alias("seed"))
        .groupBy("pattern", "value").agg(F.max("seed").alias("known")),
        "private-graph",
    )
    trusted, size = None, -1
    while True:
        trusted = staged(
            graph.groupBy("pattern").agg(F.sum(F.col("known").cast("int")).alias("known"), F.count("*").alias("strings"))
            .where((F.col("known") >= MIN_KNOWN) & (F.col("known") >= MIN_SHARE * F.col("strings"))).select("pattern"),
            "private-patterns",
        )
        before, size = size, trusted.count()
        if size == before:
            return trusted
        learned = staged(
            graph.join(broadcast_if_small(trusted), "pattern", "left_semi").where(~F.col("known")).select("value").distinct(),
            "private-learned",
        ).withColumn("learned", F.lit(True))
        graph = staged(
            graph.join(broadcast_if_small(learned), "value", "left")
            .select("pattern", "value", (F.col("known") | F.col("learned").isNotNull()).alias("known")),
            "private-graph",
        )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_private(documents: DataFrame) -> DataFrame:
    """One row per document with its ``row_key`` (a hash of id and text) and
    ``spans``: (start, end, kind) in code points, by start, then by
    kind as in BASE_KINDS, keys and identifiers last.  Needs doc_id and text;
    a NULL text has no spans."""
    found = staged(
        documents.select("doc_id", _row_key().alias("row_key"), F.arrow_udf(_find, _FOUND)("text").alias("found")),
        "private-found",
    )
    each = found.select("row_key", F.explode("found").alias("f")).select("row_key", "f.*")
    patterns = telling_patterns(documents, each, trusted_patterns(each))
    inner = {p.split()[-2] for p in patterns}

    def find(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("shaped", pa.bool_()), ("fixed", pa.bool_()),
            ("patterns", pa.list_(pa.string())),
        ]))
        return pa.array([values_behind(t.as_py() or "", patterns, inner) for t in column], kind)

    behind = staged(
        documents.select(_row_key().alias("row_key"), F.explode(F.arrow_udf(find, _VALUES)("text")).alias("v"))
        .select("row_key", "v.*").withColumn("pattern", F.explode("patterns")).drop("patterns"),
        "private-values",
    )
    plain = staged(
        behind.groupBy("pattern", "value").agg(F.max("shaped").alias("shaped"))
        .groupBy("pattern").agg(F.avg(F.col("shaped").cast("int")).alias("share")).where(F.col("share") >= MIN_SHARE).select("pattern"),
        "private-plain",
    )
    learned = (
        behind.where("shaped").union(behind.where("not shaped").join(broadcast_if_small(plain), "pattern", "left_semi").select(behind.columns))
        .where("not fixed").groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("learned"))
    )
    span = lambda s, rank, kind: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), kind.alias("kind"))
    ranks = F.array(*(F.lit(k) for k in (*BASE_KINDS, "key")))
    fixed = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()), lambda s: span(s, F.array_position(ranks, s["kind"]), s["kind"]))
    further = F.transform("learned", lambda s: span(s, F.lit(9).cast("bigint"), F.lit("identifier")))
    spans = F.array_sort(F.when(F.col("learned").isNull(), fixed).otherwise(F.concat(fixed, further)))
    return found.join(learned, "row_key", "left").select(
        "doc_id", "row_key",
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"),
    )


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text is not None and found:
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"<{s['kind']}>"]
                at = max(at, s["end"])
            text = "".join(parts) + text[at:]
        masked.append(text)
    return pa.array(masked, pa.string())


def mask_private(documents: DataFrame) -> DataFrame:
    """The documents with every private span replaced by its kind, as in
    ``<email>``; overlapping spans take the name of the first.  All columns
    and rows stay; a NULL text stays NULL."""
    spans = staged(
        find_private(documents).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"]), "private-spans"
    )
    joined = documents.withColumn("row_key_", _row_key()).join(
        broadcast_if_small(spans.withColumnsRenamed({"row_key": "row_key_", "spans": "spans_"}), 200_000), "row_key_", "left"
    )
    return joined.withColumn(
        "text", F.when(F.col("spans_").isNull(), F.col("text")).otherwise(F.arrow_udf(_mask, "string")("text", "spans_"))
    ).select(documents.columns)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed
    formats, and all spans."""
    found = find_private(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
    )
