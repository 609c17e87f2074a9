"""The corpus operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from skein.llm import (
    bpe, classifier, decontaminate, html_text, lattice_lm, near_duplicates, private_data, quality, repeated_spans, sharding,
)

SCHEMA = "doc_id long, text string, lang string, n_words long, span string"


def word_list(seed, n, pool=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def table(spark, texts):
    """Rows with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, None if i % 3 else "en", 1, "x") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


ODD = [None, "", " \n\t ", "one", "One", "a b c d e", "A  b\nc d\te", "x" * 3000]


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(5), list(ODD)
    for seed in range(12):
        base = word_list(seed, 90)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(90)] = "changed"
            texts.append(" ".join(copy))
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    rows = near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), p, p == i) for i, p in enumerate(parent)
    }


def test_large_clusters_are_compared_through_pivots(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(300)]

    def copy(words, changes):
        words = list(words)
        for k in rng.sample(range(len(words)), changes):
            words[k] = f"x{rng.random()}"
        return " ".join(words)

    other = copy(base, 7).split()  # near both groups
    texts = [copy(base, rng.choice([1, 2, 3, 9])) for _ in range(60)] + [copy(other, rng.choice([1, 2, 9])) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = sorted(map(tuple, near_duplicates.group_near_duplicates(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    assert sorted(map(tuple, near_duplicates.group_near_duplicates(docs).collect())) == expected
    assert len({r[2] for r in expected}) > 1

    members = spark.range(90).selectExpr("0L as cluster", "id as node", "296L as size", "14L as blocks")
    linked = spark.range(1, 90).selectExpr("id as a", "0L as b")
    assert near_duplicates._still_apart(members, linked).isEmpty()
    left = near_duplicates._still_apart(members, linked.where("a < 80"))
    assert left.where("low = high").select("node").distinct().count() == 10
    assert left.select("node").distinct().count() == 90


def test_blocks_of_a_cluster_find_the_same_links():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 60, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate((base[k:], base[:0]))) for k in range(0, 30, 3)]
    alone = near_duplicates._links(sets, np.zeros(10, int), 85)
    blocks = np.arange(10) % 2
    parts = [near_duplicates._links(sets, blocks, 85)] + [
        near_duplicates._links([s for s, b in zip(sets, blocks) if b == k], np.zeros(5, int), 85) for k in (0, 1)
    ]
    assert len(alone) == 9 and sum(map(len, parts)) >= 9


def test_one_of_each_group_keeps_columns_and_one_of_repeated_rows(spark):
    text = " ".join(word_list(1, 50))
    docs = table(spark, [text, text, None, None]).union(table(spark, [text]))
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_a_phrase_shared_by_many_items_finds_no_candidates(spark):
    stock = "choose the one right answer to this question "
    items = spark.createDataFrame([(i, stock + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(30)], "item_id long, text string")
    hashes = decontaminate.shingle_hashes(F.col("text"))
    picks = decontaminate.item_picks(items.select(F.col("item_id").alias("item_key"), hashes.alias("shingles")))
    assert picks.groupBy("shingle").count().where("count > 1").count() == 0
    assert picks.select("item_key").distinct().count() == 30
    docs = spark.createDataFrame([(1, "so " + stock + "and no more"), (2, "so " + items.collect()[7].text + " end")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()] == [(2, 7)]


def test_leaks_match_set_containment(spark):
    items = [" ".join(word_list(s, n)) for s, n in ((1, 12), (2, 30), (3, 60))] + [None, "", "one"]
    long_text = " ".join(word_list(9, 4000, 9000))
    texts = [*ODD, long_text + " " + items[0] + " " + long_text, items[1].upper(), items[2][: len(items[2]) // 2], items[2][9:]]
    found = decontaminate.find_leaks(
        table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    ).collect()
    expected = {
        (i, k) for i, t in enumerate(texts) for k, item in enumerate(items)
        if shingles(item) and len(shingles(t) & shingles(item)) >= 0.8 * len(shingles(item))
    }
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) >= 5


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    a, b, c, d = (" ".join(word_list(seed, 60)) for seed in (21, 22, 23, 24))
    docs = spark.createDataFrame([(1, a), (1, b), (None, c), (None, d), (2, d), (3, a), (1, b)], "doc_id long, text string")
    items = spark.createDataFrame([(7, a), (7, b), (None, c)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 7), (None, None), (3, 7)}
    assert {tuple(r) for r in decontaminate.clean_documents(docs, items).collect()} == {(None, d), (2, d)}
    kept = [tuple(r) for r in near_duplicates.one_of_each_group(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, a), (1, b), (None, c), (2, d)}


@pytest.mark.parametrize("length", [30, 80])
def test_repeats_match_a_scan_of_all_strings(spark, length):
    rng = random.Random(3)
    parts = ["".join(rng.choices("ab ü", k=rng.randrange(60))) for _ in range(20)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(80)] + ["a" * 300, *ODD]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    expected = {}
    for i, r in enumerate(raw):
        gone = {k + j for k in range(len(r) - length + 1) if seen[r[k : k + length]] > 1 for j in range(length)}
        expected[i] = bytes(b for k, b in enumerate(r) if k not in gone)
    rows = repeated_spans.remove_repeats(table(spark, texts), length).collect()
    assert {r.doc_id: bytes(r.kept_bytes) for r in rows} == expected


def test_a_passage_in_many_surroundings_is_not_gathered(spark, monkeypatch):
    plans, write = [], repeated_spans.staged

    def staged(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(repeated_spans, "staged", staged)
    around = [hashlib.sha512(str(k).encode()).hexdigest() for k in range(300)]
    shared = "one passage that stands in many documents, " * 2
    texts = [a + shared + a[::-1] for a in around] + [around[0][-60:] + shared + around[0][::-1][:60]]
    removed = {r.doc_id: len(texts[r.doc_id]) - len(r.kept_bytes) for r in repeated_spans.remove_repeats(table(spark, texts)).collect()}
    assert removed == {k: 0 for k in range(300)} | {0: 206, 300: 206}
    assert not any("rangepartitioning" in p for p in plans)
    assert any("partial_sum(places" in p and "hashpartitioning(string" in p for p in plans)


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark):
    from tokenizers import Tokenizer

    path = bpe.default_tokenizer()
    rng = random.Random(1)
    signs = [chr(c) for c in [*range(300), 0x2028, 0x3000, 0x1F600, 0x4E2D]] + [" "] * 40 + ["'ll", " the", "<|endoftext|>"] * 5
    texts = [*ODD, "a" * 5000, " " * 300 + "x", *("".join(rng.choices(signs, k=50)) for _ in range(300))]
    encoded = bpe.encode_documents(table(spark, texts), path)
    rows = encoded.withColumn("back", bpe.decode_column(spark, F.col("token_ids"), path)).collect()
    reference = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference[r.doc_id].ids
        assert r.back == (texts[r.doc_id] or "") and r.n_tokens == len(reference[r.doc_id].ids)


def test_quality_counts_match_a_plain_count(spark):
    run = " ".join(word_list(1, 30))
    texts = [*ODD, run, f"{run}\n{run}\n\n{run[:40]}\n{run}", "## a | b\n## a | b\n", " ".join(["la"] * 50)]
    for r in quality.judge(table(spark, texts)).collect():
        text, q = texts[r.doc_id] or "", r.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert q.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_clean_texts_of_any_language_are_kept(spark):
    rng = random.Random(2)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(120))
    latin, cyrillic = "abcdefghilmnoprstu", "абвгдежзиклмнопрст"
    rows = [(k, write(latin), "en") for k in range(50)] + [(k, write(cyrillic), "ru") for k in range(50, 100)]
    rows += [(100, write("0123456789#"), "en"), (101, write("0123456789#"), "ru"), (102, write(cyrillic), None)]
    rows += [(103 + k, write("αβγδεζηθικλμ"), "el") for k in range(3)]
    judged = {r.doc_id: r.quality for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [k for k, q in judged.items() if not q.kept] == [100, 101]
    assert all(judged[k].word_distance is None and judged[k].character_distance < 0.2 for k in range(50, 100))
    assert judged[102].character_distance is None and judged[0].word_distance is not None
    assert all(judged[k].character_distance is None for k in range(103, 106))


def test_frequent_words_stay_within_their_limit(spark):
    counts = [1] * 50 + [2] * 20 + [40, 41, 700]
    words = spark.createDataFrame([(c,) for c in counts], "count long")
    for limit in (0, 1, 3, 25, 73):
        least = lattice_lm.frequent_from(words, limit)
        chosen = sum(c >= least for c in counts)
        assert chosen <= limit and (chosen or limit < 1)


def test_js_distance_bounds():
    counts = np.array([[5, 5, 0], [0, 0, 7], [1, 1, 0]])
    assert np.allclose(quality.js_distance(counts, np.array([1.0, 1.0, 0.0])), [0, 1, 0])


def test_private_data_by_format_and_context(spark):
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    texts = [f'set access code = "{key(k)}" now' for k in range(8)] + [
        'set access code = "Zx81-Unseen-Value" now', "mail a.b@c-d.example.org, 10.0.0.255 and 10.0.0.256",
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (609) 555-7932", "ü +49 30 1234567", *ODD,
    ]
    rows = private_data.find_private(table(spark, texts)).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows}
    assert found[0] == [("key", key(0))] and found[8] == [("identifier", "Zx81-Unseen-Value")]
    assert found[9] == [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255")]
    assert found[10] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (609) 555-7932")]
    assert found[11] == [("phone", "+49 30 1234567")] and not any(found[i] for i in range(12, len(texts)))
    masked = {r.doc_id: r.text for r in private_data.mask_private(table(spark, texts)).collect()}
    assert masked[11] == "ü <phone>" and masked[12] is None and len(masked) == len(texts)
    twice = table(spark, texts).union(table(spark, texts))
    assert private_data.find_private(twice).count() == private_data.mask_private(twice).count() == 2 * len(texts)


def test_values_of_any_form_behind_learned_phrases(spark):
    # All keys, passwords and account numbers here are made up for this test.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    chain = [[f"id{step}x{k}value" for k in range(6)] for step in range(7)]
    texts = [f"phrase0 is: {key(k)} ok" for k in range(12)] + [f"phrase0 is: {v} ok" for v in chain[0]]
    for step in range(1, 7):
        texts += [f"phrase{step} is: {v} ok" for v in chain[step - 1] + chain[step][:3]]
        chain[step] = chain[step][:3] + chain[step - 1][:3]
    n = len(texts)
    texts += ["phrase0 is: swordfish, ok", "phrase0 is: 1234 5678 9012 ok", "phrase0 is: a7 ok", "phrase6 is: id6x0value ok"]
    rows = private_data.find_private(table(spark, texts)).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows}
    assert [found[n + k] for k in range(4)] == [[("identifier", v)] for v in ("swordfish", "1234 5678 9012", "a7", "id6x0value")]


def test_classifier_learns_and_scores_empty_texts(spark):
    good, bad = ["the calm sea and sky"] * 30, ["buy ### now ### cheap"] * 30
    texts = table(spark, good + bad + ODD)
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") < 30).cast("int").alias("label"))
    scored = texts.withColumn("score", classifier.score(spark, F.col("text"), classifier.fit(texts, labels))).collect()
    assert all((r.score > 0.7) == (r.doc_id < 30) for r in scored if r.doc_id < 60)
    assert all(0 <= r.score <= 1 for r in scored)


def test_lattice_sums_over_all_segmentations():
    weights = {b" ": -3.0, b"a": -2.0, b"b": -2.5, b" a": -1.0, b"ab": -1.5, b" ab": -2.0}

    def total(word):
        return 1.0 if not word else sum(np.exp(w) * total(word[len(p) :]) for p, w in weights.items() if word.startswith(p))

    words = sorted([b"a", b"ab", b"abab", b"b", b"ba"])
    scores = lattice_lm.lattice_scores(words, lattice_lm.Pieces(weights, 3, -1.0))
    assert np.allclose(list(scores), [np.log(total(b" " + w)) for w in words])


def test_word_counts_join_exactly(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", 3)
    texts = [" ".join(word_list(s, 40, 30)) for s in range(10)] + ODD
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = table(spark, texts)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for t in tokens[:8] for w in t)
    n, v = sum(counts.values()), len(counts)
    pieces = Counter(i for w in counts.elements() if w for i in sentencepiece.SentencePieceProcessor(model_proto=model).encode(w))
    pieces = lattice_lm.weigh_pieces(model, pieces, 8)
    new = (sum(c == 1 for c in counts.values()) + 1) / (n + 1)
    spelled = lambda w: next(lattice_lm.lattice_scores([w.encode()], pieces)) if w else pieces.end
    log = lambda w: np.logaddexp(np.log((1 - new) * counts[w] / n) if counts[w] else -np.inf, np.log(new) + spelled(w))
    for r in lattice_lm.score_documents(docs, docs.where("doc_id < 8"), model).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert np.isclose(r.base_score, sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert np.isclose(r.score, sum(map(log, own)) / np.log(10))


def test_template_goes_and_articles_stay(spark):
    page = lambda k, body: (
        k, f"https://site.example/{k}",
        f"<html><body><div>Our slogan</div><section><p>Text &amp; {k}<p>of <b>pa</b>ge {k}{body}</section>"
        "<div class='cookie-notice'>Accept</div><script>var a='</p>'</script></body></html>",
    )
    rows = [page(k, "") for k in range(6)] + [
        (6, None, "<article><h1>Title</h1> a&nbsp;b<br>c</article><aside>x</aside>"), (7, "bad url", None), (8, "", "<p>cut <b"),
    ]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"Text & {k} of page {k}" for k in range(6)} | {6: "Title a b c", 7: "", 8: "cut"}


def test_names_made_from_headings_stay_in_articles():
    text = lambda page: html_text.main_text(html_text.parse(page), set())
    assert text(
        "<article><h2 id='search'>Search</h2><section id='related-work' class='notice'>Earlier <math><mi>x</mi><mo>=</mo><mn>1</mn>"
        "<annotation>x=1</annotation></math> work</section><div class='ad'>Buy</div><div class='share-buttons'>Share</div>"
        "<div role='navigation'>Next</div></article>"
    ) == "Search Earlier x=1 work"
    assert text("<div id='search'>Find</div><p>Body") == "Body"


def test_template_of_one_section_goes(spark):
    rows = [
        (k, f"https://site.example/{part}/{k}", f"<body><div>Menu of {part}</div><p>Text {k}</p></body>")
        for k, part in enumerate(["en", "de", "fr"] * 6)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {k: f"Text {k}" for k in range(18)}


def test_shared_paragraphs_of_articles_stay(spark):
    page = "<nav>Menu</nav><article><div>Subscribe</div><p>Text {}</p><p class=it's>Thanks</p></article><p>Footer</p>"
    rows = [(k, f"https://site.example/{k}", page.format(k)) for k in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_text(pages).collect()} == {f"Text {k} Thanks" for k in range(8)}


def test_private_data_in_extreme_texts():
    rng, parts = random.Random(3), ["a", "@", ".", "b1", "_", "%", "1", "255", "256", ".", "-", "@", "0001", " "]
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        expected = [(*m.span(), "email") for m in re.finditer(email, text)]
        expected += [(*m.span(), "ip") for m in re.finditer(ip, text) if all(int(p) < 256 for p in m[0].split("."))]
        assert sorted(expected) == sorted(s for s in private_data.base_spans(text) if s[2] in ("email", "ip")), text
    assert private_data.base_spans("1" * 5000 + ".1.1.1") == []
    assert len(private_data.candidates(" ".join(f"id{k:07d}" for k in range(20_000)))) == 20_000


def test_prose_before_identifiers_is_no_pattern(spark):
    # made-up keys; "of the" stands before keys now and then, "key is" always
    rng = random.Random(5)
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(40)]
    texts = [f"of the {k} and of the house, of the tree, the key is {k}" for k in keys] + ["the key is swordfish7, of the sea"]
    found = private_data.find_private(table(spark, texts)).collect()
    last = next(r for r in found if r.doc_id == 40)
    assert [(texts[40][s.start : s.end], s.kind) for s in last.spans] == [("swordfish7", "identifier")]


def test_pieces_of_long_texts_cut_no_token(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_LENGTH", 10)
    text = "It's  a test,\nwith 123 \t words  and é " * 20
    encoder = bpe.TrieEncoder(bpe.read_vocabulary(bpe.default_tokenizer()))
    parts = list(bpe.pieces(text))
    assert len(parts) > 20 and "".join(parts) == text
    assert b"".join(encoder.encode([p])[0] for p in parts) == encoder.encode([text])[0]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(16)
    rows = sharding.place(spark.range(5000), F.col("id"), tree)
    rows = sharding.place(sharding.number_slots(rows, "shard", "id", 200_000), F.col("id"), sharding.add_shard(tree), "grown").collect()
    assert all(r.grown in (r.shard, 16) for r in rows) and 200 < sum(r.grown == 16 for r in rows) < 400
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 230 < len(slots) < 400


def test_empty_tables(spark):
    empty, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert quality.good_documents(empty).count() == near_duplicates.one_of_each_group(empty).count() == 0
    assert decontaminate.clean_documents(table(spark, ODD), items).count() == len(ODD)
    assert private_data.mask_private(empty).count() == repeated_spans.remove_repeats(empty).count() == 0
    assert classifier.train([])[1] == 0


def test_words_in_use_stay_known_when_the_cache_is_full(monkeypatch):
    encoder = bpe.TrieEncoder(bpe.read_vocabulary(bpe.default_tokenizer()))
    monkeypatch.setattr(bpe, "WORD_CACHE_BYTES", 10_000)
    encoded, encode_words = [], encoder.encode_words
    monkeypatch.setattr(encoder, "encode_words", lambda words: encode_words(encoded.extend(words) or words))
    # the same two words in every text, beside 20 that are new each time
    texts = ["often used" + "".join(f" new{chr(97 + n % 26)}{chr(97 + n // 26)}{chr(97 + k)}" for k in range(20)) for n in range(50)]
    packed = [encoder.encode([text])[0] for text in texts]
    assert encoded.count(b"often") == encoded.count(b" used") == 1 and len(encoder.known) + len(encoder.older) < 150
    monkeypatch.undo()
    assert packed == bpe.TrieEncoder(bpe.read_vocabulary(bpe.default_tokenizer())).encode(texts)
