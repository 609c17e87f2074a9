"""Finding benchmark items inside documents.

Texts are compared as sets of five-word shingles.  An item counts as leaked
into a document that contains at least 80 % of the item's shingles.

The search is a MinHash containment search.  Each of k hash functions picks
one shingle of an item, its minimum, from the half of its shingles that the
fewest items share; a stock phrase common to many items so leads nowhere.  A
document that holds 80 % of an item holds at least 60 % of that half, however
long the document is, and misses all 16 picks with a probability below one in
a million.  Items are partitioned by size: a document is only searched for the
size classes that it is long enough to contain.  Candidates are confirmed on
all shingles of both sides; those of a document are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.staging import broadcast_if_small, staged
from skein.sources.tables import load_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
PICKS = 16


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the lower-cased ``size``-word windows of a text, in order and
    with repeats.  A shorter text has one: its whole word sequence.  A text
    without words, or NULL, has none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\t-\r]", " ")), " +")

    def windows(w: Column) -> Column:
        of = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        return F.when(F.get(w, F.lit(0)) == "", F.array().cast("array<bigint>")).otherwise(F.transform(starts, of))

    return F.transform(F.array(words), windows)[0]


def _size_class(n: Column) -> Column:
    """Sizes that double from class to class."""
    return F.floor(F.log2(n)).cast("int")


def document_key() -> Column:
    """A hash of a document's id and text."""
    return F.xxhash64("doc_id", "text")


def item_picks(wanted: DataFrame, picks: int = PICKS) -> DataFrame:
    """The minima of ``picks`` hash functions over the rarer half of every
    item's shingles, one row each: item_key, size_class and shingle."""
    held = wanted.select("item_key", F.explode("shingles").alias("shingle"))
    shared = staged(held.groupBy("shingle").agg(F.count("*").alias("items")).where("items > 1"), "leak-shared-shingles")
    by_items = F.sort_array(F.collect_list(F.struct(F.coalesce("items", F.lit(1)).alias("items"), "shingle")))
    ranked = held.join(broadcast_if_small(shared), "shingle", "left").groupBy("item_key").agg(by_items["shingle"].alias("all"))
    n = F.size("all")
    rare = ranked.select("item_key", _size_class(n).alias("size_class"), F.slice("all", F.lit(1), F.ceil(n / 2).cast("int")).alias("rare"))
    pick = lambda k: F.array_min(F.transform("rare", lambda s: F.struct(F.xxhash64(s, k).alias("rank"), s.alias("s"))))["s"]
    chosen = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(picks)), pick))
    return rare.select("item_key", "size_class", F.explode(chosen).alias("shingle"))


def _leaks(documents: DataFrame, items: DataFrame, containment: float, picks: int) -> DataFrame:
    """Every leak with the ``doc_key`` of its document.  Rows are told apart by
    id and text together, so ids may repeat or be NULL."""
    documents = documents.select(document_key().alias("doc_key"), "doc_id", "text")
    wanted = staged(
        items.select(
            F.xxhash64("item_id", "text").alias("item_key"), "item_id",
            F.array_distinct(shingle_hashes(F.col("text"))).alias("shingles"),
        )
        .where(F.size("shingles") > 0).dropDuplicates(["item_key"])
        .withColumn("item_shingles", F.size("shingles")),
        "leak-items",
    )
    sketches = staged(item_picks(wanted, picks), "leak-sketches")
    hashed = documents.select("doc_key", shingle_hashes(F.col("text")).alias("hashes"))
    longest = _size_class(F.greatest(F.size("hashes"), F.lit(1)) / F.lit(containment))
    candidates = staged(
        hashed.select("doc_key", longest.alias("longest"), F.explode("hashes").alias("shingle"))
        .join(broadcast_if_small(sketches), "shingle")
        .where(F.col("size_class") <= F.col("longest"))
        .select("doc_key", "item_key").distinct(),
        "leak-candidates",
    )
    matched = staged(
        documents.join(broadcast_if_small(candidates), "doc_key", "left_semi")
        .select("doc_key", "doc_id", shingle_hashes(F.col("text")).alias("hashes")),
        "leak-documents",
    )
    return (
        matched.join(broadcast_if_small(candidates), "doc_key")
        .join(broadcast_if_small(wanted, 10_000), "item_key")
        .select(
            "doc_key", "doc_id", "item_id", "item_shingles",
            F.size(F.array_intersect("shingles", "hashes")).alias("shared_shingles"),
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= containment)
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, picks: int = PICKS
) -> DataFrame:
    """Pairs (doc_id, item_id) where the document contains the item.

    ``documents`` has doc_id and text, ``items`` has item_id and text; other
    columns are ignored.  Adds item_shingles, shared_shingles and containment.
    Items without words match nothing; an item of fewer than five words only
    matches a document that consists of the same words.  Rows of either table
    that share an id are each searched and give one pair, with the figures of
    the fullest match."""
    best = F.max(F.struct("containment", "item_shingles", "shared_shingles")).alias("best")
    return _leaks(documents, items, containment, picks).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.item_shingles", "best.shared_shingles", "best.containment"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document, one row per pair."""
    return find_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def clean_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = staged(_leaks(documents, items, CONTAINMENT, PICKS).select("doc_key").distinct(), "leaked-documents")
    keyed = documents.withColumn("doc_key_", document_key())
    return keyed.join(broadcast_if_small(leaked.withColumnRenamed("doc_key", "doc_key_")), "doc_key_", "left_anti").select(documents.columns)
