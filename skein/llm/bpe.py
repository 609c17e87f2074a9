"""Byte-level BPE encoding and decoding of text columns.

The words of a text are encoded through the trie of their prefixes.  Every
prefix has exactly one possible last token: the vocabulary entry that ends
there and that BPE keeps apart from the last token of what stands before it.
A depth-first walk hands these last tokens down, so that a prefix shared by
many words is worked out once, and the tokens of a word are read off by
following last tokens back from its end.

Token ids are kept as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import text_slices
from skein.sources.tables import load_table

#: How byte-level BPE cuts text into words: English contractions, then runs of
#: letters, numbers or other signs with at most one space before, then space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Memory that one encoder keeps for words it has met, and token pairs it keeps.
WORD_CACHE_BYTES, KNOWN_PAIRS = 24 << 20, 200_000
#: Longer texts are encoded piece by piece.  No word reaches over the place
#: between a visible character and a single space before another one.
PIECE_LENGTH = 1 << 18
_PIECE_END = regex.compile(r"(?<=\S)(?= \S)")
_NEVER = 1 << 32


class Vocabulary(NamedTuple):
    ids: dict[bytes, int]
    halves: dict[int, tuple[int, int]]
    joined: dict[tuple[int, int], int]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file.  Ids must
    follow the order of the merges, as they do in files of this kind."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    names = stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = {bytes(byte_of[c] for c in name): i for name, i in names.items() if name not in special}
    halves, joined = {}, {}
    for merge in stored["model"]["merges"]:
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        pair, whole = (names[left], names[right]), names[left + right]
        halves[whole] = pair
        joined[pair] = whole
    if list(halves) != sorted(halves) or len(halves) != len(joined):
        raise ValueError(f"{path}: token ids don't follow the order of the merges")
    built = {b: i for b, i in ids.items() if _merge_all([ids[b[k : k + 1]] for k in range(len(b))], joined) == [i]}
    return Vocabulary(built, halves, joined, special)


def _merge_all(tokens: list[int], joined: dict[tuple[int, int], int]) -> list[int]:
    """Plain BPE on a short token list; finds the entries that BPE never builds."""
    while len(tokens) > 1:
        whole, at = min((joined.get(pair, _NEVER), k) for k, pair in enumerate(zip(tokens, tokens[1:])))
        if whole == _NEVER:
            break
        tokens = [*tokens[:at], whole, *tokens[at + 2 :]]
    return tokens


class TrieEncoder:
    """Encodes words; one instance serves all batches of a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.halves, self.joined, self.special = vocabulary
        self.longest = max(map(len, self.ids))
        # when the newer half of the cache is full, the older one goes; words met again stay
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0
        # a pair is one number, which takes less memory than a tuple
        self.apart: dict[int, bool] = {}
        marks = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.split = regex.compile(WORD_PATTERN).findall

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours as two tokens.

        Undoes the merges next to the border, latest first; the tokens would
        have grown together if a merge across the border came before them.
        Of equal merges the left one comes first."""
        pair, before, result = left << 32 | right, _NEVER, None
        while result is None:
            if self.joined.get((left, right), _NEVER) < before:
                result = False
            elif left > right and left in self.halves:
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]
            elif left in self.halves:
                before, left = left, self.halves[left][1]
            else:
                result = True
        if len(self.apart) >= KNOWN_PAIRS:
            self.apart.clear()
        self.apart[pair] = result
        return result

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its packed ids.  Sorted order is the trie's
        depth-first order; ``last`` holds the states from the root to here."""
        ids, longest, known, stay_apart = self.ids.get, self.longest, self.apart.get, self.stay_apart
        before, last = b"", [(0, 0)]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    if (token := ids(word[start:end])) is None:
                        continue
                    if start and (apart := known(last[start][0] << 32 | token)) is None:
                        apart = stay_apart(last[start][0], token)
                    if not start or apart:
                        last.append((token, start))
                        break
            before, at, tokens = word, len(word), []
            while at:
                token, at = last[at]
                tokens.append(token)
            yield word, np.array(tokens[::-1], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        parts = [self._parts(t) for t in texts]
        if self.known_bytes > WORD_CACHE_BYTES // 2:
            self.known, self.older, self.known_bytes = {}, self.known, 0
        new = set().union(*parts).difference(self.known)
        for word in new & self.older.keys():
            self._keep(word, self.older.pop(word))
            new.remove(word)
        for mark in new & self.special.keys():
            self._keep(mark, np.array([self.special[mark]], "<u4").tobytes())
        plain = {w.encode(): w for w in new - self.special.keys()}
        for word, packed in self.encode_words(plain):
            self._keep(plain[word], packed)
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]

    def _keep(self, word: str, packed: bytes) -> None:
        self.known[word] = packed
        self.known_bytes += 150 + len(word) + len(packed)

    def _parts(self, text: str) -> list[str]:
        if self.marks is None or not any(s in text for s in self.special):
            return self.split(text)
        pieces = self.marks.split(text)
        return [w for k, p in enumerate(pieces) for w in ([p] if k % 2 else self.split(p))]


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about PIECE_LENGTH that cut no word."""
    start = 0
    while len(text) - start > PIECE_LENGTH and (end := _PIECE_END.search(text, start + PIECE_LENGTH)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def encode_column(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The packed token ids of a text column.  Special tokens written out in a
    text become their own ids.  NULL and the empty text have no tokens."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TrieEncoder(vocabulary.value)
        for column in batches:
            packed = []
            for _, data, offsets in text_slices(column):
                raw, cuts = data.tobytes(), offsets.tolist()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                packed += encoder.encode(texts) if len(texts) > 1 else [b"".join(encoder.encode([p])[0] for p in pieces(texts[0]))]
            yield pa.array(packed, pa.binary())
        del encoder
        pa.default_memory_pool().release_unused()

    return encode(text)


def decode_column(spark: SparkSession, packed: Column, tokenizer_path: str) -> Column:
    """The text of packed token ids, special tokens written out.  NULL gives
    the empty text; an unknown id fails."""
    vocabulary = read_vocabulary(tokenizer_path)
    entries = {i: b for b, i in vocabulary.ids.items()} | {i: s.encode() for s, i in vocabulary.special.items()}
    table = spark.sparkContext.broadcast(entries)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = table.value.__getitem__
        for column in batches:
            texts = (b"".join(map(of, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in column)
            yield pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())

    return decode(packed)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """All columns, plus ``token_ids`` (packed) and ``n_tokens``; columns of
    these names are replaced."""
    return documents.withColumn(
        "token_ids", encode_column(documents.sparkSession, F.col("text"), tokenizer_path)
    ).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path or default_tokenizer()
    encoded = encode_documents(load_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    decoded = encoded.withColumn("decoded", decode_column(spark, F.col("token_ids"), path))
    return decoded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
