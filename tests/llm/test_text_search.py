"""Phrase mining, ranked search and the secret scan against plain versions, on
small rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skein.llm import phrases, ranked_search, secret_scan

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, n long, rank int, spans string, times string"


def table(spark, rows):
    """Rows with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, 7, 8, "own", "own") for i, t, lang in rows], SCHEMA)


def prose(seed, n, pool=30):
    rng = random.Random(seed)
    return "".join(f"W{rng.randrange(pool)}" + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n"]) for _ in range(n))


ODD = [None, "", " \t ", "...", "one", "é É", "a  b\tc", "W1 W2. W1", "x" * 5000]


def plain_phrases(rows, longest, least, covered, best):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    result = []
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        ranked = []
        for p, a in found.items():
            if not around[p] or 100 * around[p] < covered * a:
                score, cut = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            result.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_match_plain_counting(spark, longest):
    rows = [(i, t, "en") for i, t in enumerate(ODD)]
    rows += [(100 + i, prose(i % 40, 400), ["en", None, "de"][i % 3]) for i in range(60)]
    rows.append((200, "la " * 3000, "de"))
    got = phrases.mine_phrases(table(spark, rows), longest=longest, least=3, best=150)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, longest, 3, 50, 150)


def test_equal_passages_share_chunks():
    passage = " ".join(f"p{i}" for i in range(200))
    texts = pa.array([passage, "other words before " + passage])
    (rows, chunks, owned), = phrases.text_chunks(texts, 2)
    alone, within = (Counter(c for r, c in zip(rows, chunks.to_pylist()) if r == k) for k in (0, 1))
    assert owned.sum() == 403 and sum((alone & within).values()) >= len(alone) - 1


def test_no_phrases_without_documents(spark):
    assert phrases.mine_phrases(table(spark, [])).count() == 0
    assert phrases.mine_phrases(table(spark, [(1, None, "en")])).count() == 0


def plain_search(documents, queries, k=10):
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))
    docs = [(i, c) for i, t, _ in documents if (c := terms(t))]
    total, df = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    result = []
    for item, text in set(queries):
        scores = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * len(docs) // total
            score = sum(
                q * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, q in terms(text).items() if t in c
            )
            if score:
                scores.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("block, bundle", [(8192, 500), (20, 4)])
def test_search_matches_plain_scoring(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    rows = [(i, t, "en") for i, t in enumerate(ODD)] + [(100 + i, prose(i % 50, 3 + i % 90, 300), None) for i in range(120)]
    queries = [(i, prose(i, 25, 300)) for i in range(9)] + [(0, prose(0, 25, 300)), (0, "w1 w1 w2"), (10, None), (11, "?"), (12, "unseen")]
    got = ranked_search.search(table(spark, rows), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(rows, queries)


def test_search_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.search(table(spark, []), queries).count() == 0
    assert ranked_search.search(table(spark, [(1, "one", None)]), queries.limit(0)).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "ab cd " * 200_000
    found = ranked_search.count_terms(pa.array(["ab", text, None]), ranked_search.np.unique(next(ranked_search._term_hashes(pa.array(["ab cd"])))[1]))
    assert [r["n"] for r in found.to_pylist()] == [1, 400_000, 0]
    assert found.to_pylist()[1]["counts"] == [200_000, 200_000]


# The credentials below are random strings made up for these tests.
def hex_string(seed, n=40):
    return "".join(random.Random(seed).choices("0123456789abcdef", k=n))


PLAIN_FORMATS = [
    ("assign", re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                          r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]


def fixed_formats(text):
    found = [(m.start(), k, m.end(), name) for k, (name, p, ok) in enumerate(PLAIN_FORMATS) for m in p.finditer(text or "") if ok(m)]
    return [(a, b, name) for a, _, b, name in sorted(found)]


def test_fixed_secret_formats_match_a_plain_scan(spark):
    rng = random.Random(2)
    parts = ["token", "Secret", "API_KEY", "apikey", "=", ":", " ", '"', "'", "é😀", "AKIA", "ABCDEFGH1234", "abc", "12345678", "\n", hex_string(1, 33)]
    texts = ODD + ["token = short", "PASSWORD:" + "p" * 8, 'token="api_key: abcdefgh12', "ſecret=12345678"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = secret_scan.find_secrets(table(spark, [(i, t, None) for i, t in enumerate(texts)])).select("doc_id", "spans", "times").collect()
    assert len(rows) == len(texts) and {r.times for r in rows} == {"own"}
    for r in rows:
        assert [tuple(s) for s in r.spans if s.kind != "random"] == fixed_formats(texts[r.doc_id]), texts[r.doc_id]


def test_random_strings_are_found_and_names_are_not(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = [hex_string(k).upper() for k in range(30)] + ["".join(rng.choice(letters) for _ in range(48)) for _ in range(30)]
    names = ["getElementsByClassName2", "2024-01-01T00-00-00-backup", "00000000000000000000001", "abcdefghijklmnopqrstuvwxyz0123456789",
             "src/main/resources/Messages2", "wordwordwordwordwordword", "12345678901234567890", "A1A1A1A1A1A1A1A1A1A1A1A1"]
    docs = table(spark, [(i, f"é {s}, end", None) for i, s in enumerate(secrets + names)])
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    assert [tuple(found[0][0])] == [(2, 42, "random")]
    assert sum(bool(found[i]) for i in range(60)) >= 57
    assert not [names[i] for i in range(len(names)) if found[60 + i]]


def test_many_secrets_in_one_text(spark):
    text = " ".join(f"token={hex_string(k)}" for k in range(2000))
    spans = secret_scan.find_secrets(table(spark, [(1, text, None)])).select(F.explode("spans").alias("s")).select("s.*")
    assert [tuple(r) for r in spans.where("kind <> 'random'").collect()] == fixed_formats(text)
