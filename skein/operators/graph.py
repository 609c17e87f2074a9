"""Link-graph operators: parsing raw edge lines, distinct edges, adjacency
lists, out-degrees and the fixed-round PageRank of the link-analysis job.

PageRank semantics (kept on purpose, they are not textbook PageRank):

* every distinct source starts with rank 1.0;
* a round gives vertex v the rank 0.15 + 0.85 * sum(rank(u) / out_degree(u))
  over distinct edges u -> v whose u held a rank in the previous round;
* a vertex that receives nothing in a round has no rank afterwards, vertices
  without out-links keep their rank but pass nothing on, and ranks are never
  normalised;
* a fixed number of rounds (29 by default) with no convergence test.

Execution plan.  The links are packed once by blocks of pages and stay in place
for all rounds; a round moves only the sums that one block gives to another (see
``link_blocks``).  A page with very many links out has its links spread over the
cells of its block while they are packed, and takes four bytes per link after that.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import java_trim, split_all
from skein.operators.link_blocks import LINKS_PER_BLOCK, blocks_for, first_ranks, pack_links, ranked_pages, send, settle, split_links
from skein.sources.storage import stored

EDGE_KIND = "edge"
COMMENT_KIND = "comment"
REJECTED_KIND = "rejected"


def classify_edge_lines(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Tag every raw line as a comment, an accepted edge or a rejected line.

    A line starting with '#' is a comment.  Other lines are split on ``sep``;
    fields after the second are ignored; both ids are trimmed Java-style.  A
    line without a separator or with an empty id after trimming is rejected,
    with the reason.  Adds ``kind``, ``src``, ``dst`` and ``reason``."""
    line = F.col(line_col)
    parts = split_all(line, sep)
    # fields are computed once in their own projection, then classified
    fields = lines.select(
        "*",
        F.size(parts).alias("_nf"),
        java_trim(F.get(parts, 0)).alias("_src"),
        java_trim(F.get(parts, 1)).alias("_dst"),
    )
    nf, src, dst = F.col("_nf"), F.col("_src"), F.col("_dst")
    reason = (
        F.when(line.startswith("#"), F.lit(None).cast("string"))
        .when(line.isNull(), F.lit("null line"))
        .when(nf < 2, F.lit("no separator"))
        .when(src == "", F.lit("empty source"))
        .when(dst == "", F.lit("empty target"))
    )
    kind = (
        F.when(line.startswith("#"), F.lit(COMMENT_KIND))
        .when(reason.isNotNull(), F.lit(REJECTED_KIND))
        .otherwise(F.lit(EDGE_KIND))
    )
    edge = kind == EDGE_KIND
    return fields.select(
        *[F.col(c) for c in lines.columns],
        kind.alias("kind"),
        F.when(edge, src).alias("src"),
        F.when(edge, dst).alias("dst"),
        reason.alias("reason"),
    )


def accepted_edges(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == EDGE_KIND)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == REJECTED_KIND)


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs; self-loops stay."""
    return edges.select("src", "dst").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct targets per source."""
    return distinct_edges(edges).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Sorted distinct targets per source, one row per source.

    The distinct step runs first, partially aggregated, so the collect only
    sees each edge once; a hub's list is one row by definition."""
    return (
        distinct_edges(edges)
        .groupBy("src")
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    )


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every distinct source."""
    return edges.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """rank(src) / out_degree(src) along each distinct edge whose source holds a rank."""
    e = distinct_edges(edges)
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return (
        e.join(deg, "src")
        .join(ranks.withColumnRenamed("id", "src"), "src")
        .select("src", "dst", (F.col("rank") / F.col("_deg")).alias("contribution"))
    )


def damped(col, damping: float = 0.85):
    """(1 - damping) + damping * col, written as the job's 0.15 + 0.85 * x."""
    return F.lit(1.0 - damping) + F.lit(damping) * col


def encode_vertex_ids(edges: DataFrame, force_dense: bool = False) -> tuple[DataFrame, DataFrame]:
    """Replace text vertex ids by 64-bit numbers for the iteration.

    The number is a 64-bit hash of the id when no two distinct ids of the
    graph share a hash (checked on the data, one aggregation over the
    vertices); otherwise it is the id's dense position, which is always
    exact.  Returns (edges with numeric src/dst, vertices ``id, vid``)."""
    e = edges.select("src", "dst")
    vertices = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    hashed = stored(vertices.withColumn("vid", F.xxhash64("id")), "vertices")
    collision = force_dense or (
        hashed.groupBy("vid").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).limit(1).count() > 0
    )
    if not collision:
        return e.select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")), hashed
    from skein.operators.keyed import dense_positions

    mapping = dense_positions(hashed.select("id"), ["id"], "vid")
    enc = (
        e.join(mapping.select(F.col("id").alias("src"), F.col("vid").alias("_s")), "src")
        .join(mapping.select(F.col("id").alias("dst"), F.col("vid").alias("_d")), "dst")
        .select(F.col("_s").alias("src"), F.col("_d").alias("dst"))
    )
    return enc, mapping


def with_text_ids(ranks: DataFrame, vertices: DataFrame) -> DataFrame:
    """Ranks (id, rank) of numbered pages under their text ids."""
    return ranks.withColumnRenamed("id", "vid").join(vertices, "vid").select("id", "rank")


def _round_dir(state_dir: str, i: int) -> str:
    return f"{state_dir.rstrip('/')}/round={i:04d}"


def latest_saved_round(spark: SparkSession, state_dir: str) -> int | None:
    """The highest round whose saved ranks were committed under ``state_dir``."""
    from skein.sources.storage import is_committed, list_subdirs

    rounds = []
    for name in list_subdirs(spark, state_dir):
        if name.startswith("round=") and name[6:].isdigit():
            i = int(name[6:])
            if is_committed(spark, _round_dir(state_dir, i)):
                rounds.append(i)
    return max(rounds) if rounds else None


_RUN_SCHEMA = "given decimal(38,0), hash bigint, blocks int, damping double"


def _saved_cells(edges: DataFrame, damping: float, state_dir: str, resumed: bool, blocks: int) -> DataFrame:
    """The packed links, stored in ``state_dir`` with a note on what they and the
    damping are.  A resumed run reads them again; if its edges aren't the same
    rows, they must at least be the same links."""
    spark, path = edges.sparkSession, state_dir.rstrip("/")
    given = edges.agg(F.coalesce(F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")).first()[0]
    saved = spark.read.schema(_RUN_SCHEMA).parquet(f"{path}/run").first() if resumed else None
    if saved and (saved.given, saved.damping) == (given, damping):
        return spark.read.parquet(f"{path}/links")
    cells = pack_links(edges, saved.blocks if saved else blocks)
    if saved is None:
        cells.write.mode("overwrite").parquet(f"{path}/links")
        cells = spark.read.parquet(f"{path}/links")
    found = cells.agg(F.bit_xor(F.xxhash64("block", "other", "kind", "first", "second"))).first()[0]
    if saved is None:
        spark.createDataFrame([(given, found, blocks, damping)], _RUN_SCHEMA).write.mode("overwrite").parquet(f"{path}/run")
    elif (saved.hash, saved.damping) != (found, damping):
        raise ValueError(f"the ranks saved in {state_dir} belong to other links or another damping")
    return cells


def pagerank_ranks(
    edges: DataFrame,
    iterations: int = 29,
    damping: float = 0.85,
    partitions: int | None = None,
    state_dir: str | None = None,
    save_every: int = 5,
    resume: bool = True,
    stop_after: int | None = None,
    edges_per_task: int | None = None,
    dense_ids: bool = False,
    seconds: list[float] | None = None,
) -> DataFrame:
    """Ranks of every vertex that holds one after ``iterations`` rounds.

    Ranks are saved as a Parquet table under ``state_dir`` (a fresh folder in
    the checkpoint root when omitted) every ``save_every`` rounds and after the
    last round; each save records its round in the folder name and cuts the
    lineage, so a lost executor never recomputes more than ``save_every``
    rounds.  With ``resume`` the run continues from the latest committed round
    of ``state_dir`` instead of round 0, and fails if that was saved for other
    links or another damping.  ``stop_after`` ends the run after
    that round (saving it), as a stop that a later call resumes; the returned
    frame then holds that round's ranks.  Text ids are numbered for the
    iteration (``dense_ids`` forces positions instead of hashes) and the
    result carries the original ids.  The time from each save to the next is
    added to ``seconds``.
    """
    from skein.session import scratch_path

    from pyspark.sql.types import StringType

    spark = edges.sparkSession
    state = state_dir or scratch_path(spark, "pagerank")
    vertices = None
    if isinstance(edges.schema["src"].dataType, StringType):
        edges, vertices = encode_vertex_ids(edges, force_dense=dense_ids)
    start = latest_saved_round(spark, state) if resume else None
    if start is not None and start > iterations:
        raise ValueError(f"saved round {start} is past the requested {iterations} rounds")
    parts = partitions or spark.sparkContext.defaultParallelism
    blocks = blocks_for(edges.count(), parts, edges_per_task or LINKS_PER_BLOCK)
    # only a caller who names the folder can resume the run
    cells = _saved_cells(edges, damping, state, start is not None, blocks) if state_dir else pack_links(edges, blocks)
    packed = split_links(cells, parts)
    try:
        done = start or 0
        last = max(done, iterations if stop_after is None else min(stop_after, iterations))
        if start is None:
            ranks = first_ranks(packed)
            if last == 0:
                ranks.write.mode("overwrite").parquet(_round_dir(state, 0))
        else:
            ranks = spark.read.parquet(_round_dir(state, start))
        began = time.perf_counter()
        for i in range(done + 1, last + 1):
            # rounds between saves are planned as one job without caching
            saved = i % save_every == 0 or i == last
            ranks = send(packed, ranks, damping, everywhere=saved)
            if saved:
                settle(packed, ranks, damping).write.mode("overwrite").parquet(_round_dir(state, i))
                ranks = spark.read.parquet(_round_dir(state, i))
                if seconds is not None:
                    seconds.append(time.perf_counter() - began)
                    began = time.perf_counter()
        pages = ranked_pages(packed, spark.read.parquet(_round_dir(state, last)))
        if vertices is not None:
            pages = with_text_ids(pages, vertices)
        out = f"{state.rstrip('/')}/pages={last:04d}"
        pages.write.mode("overwrite").parquet(out)
    finally:
        packed.links.unpersist()
    return spark.read.parquet(out)


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, ties by id ascending, with 1-based position."""
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("position"), "id", "rank")
