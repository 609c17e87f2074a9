"""Link analysis over crawled web-graph lines.

The raw input is one row per line of the tab-separated link files
(``crawl_file, line_no, line``).  Comment lines start with '#'; malformed
lines (no tab, or an empty id after trimming) are quarantined rather than
failing the job.  Ids stay text, so '01' and '1' are different pages.

Every function here takes ``(spark, root)`` and returns a DataFrame; the
``run_*`` functions are the batch jobs that also write their outputs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import graph as G
from skein.operators.connectivity import bow_tie
from skein.operators.distances import distances
from skein.operators.layout import spread_small_scan
from skein.session import scratch_path
from skein.sources.files import write_delimited
from skein.sources.storage import stored
from skein.sources.tables import load_table

ITERATIONS = 29
DAMPING = 0.85
TOP = 100
# partition counts of the published PageRank timing sweep
SWEEP_PARTITIONS = (1, 3, 6, 9, 12, 24, 36, 72)


def link_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = load_table(spark, root, "link_lines").select("crawl_file", "line_no", "line")
    return spread_small_scan(lines, ["crawl_file", "line_no"])


def read_edge_files(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Raw tab-separated link files (local, HDFS, gzip) classified line by line:
    file, line number, the line, kind, src, dst and rejection reason."""
    from skein.sources.files import read_numbered_lines

    lines = read_numbered_lines(spark, paths, file_col="crawl_file")
    return G.classify_edge_lines(lines, sep=sep)


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    return G.classify_edge_lines(link_lines(spark, root))


def parsed_edges(spark: SparkSession, root: str) -> DataFrame:
    """Accepted edges: crawl_file, line_no, src, dst (duplicates and self-loops kept)."""
    return G.accepted_edges(classified_lines(spark, root)).select("crawl_file", "line_no", "src", "dst")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return G.rejected_lines(classified_lines(spark, root)).select("crawl_file", "line_no", "line", "reason")


def edge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed (non-comment) lines with file, line number, text and reason."""
    return quarantined_lines(spark, root)


def edge_list_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted edges; the malformed lines go to ``out_dir``/quarantine."""
    return checked_edges(spark, root, out_dir or scratch_path(spark, "edge-list"))


def edge_dedup(spark: SparkSession, root: str) -> DataFrame:
    return G.distinct_edges(parsed_edges(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    return G.adjacency_lists(parsed_edges(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.out_degrees(parsed_edges(spark, root))


def initial_ranks(spark: SparkSession, root: str) -> DataFrame:
    return G.initial_ranks(parsed_edges(spark, root))


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    edges = parsed_edges(spark, root)
    return G.rank_contributions(edges, G.initial_ranks(edges))


def checked_edges(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Accepted edges (crawl_file, line_no, src, dst), parsed once and stored; the malformed lines go
    to ``out_dir``/quarantine."""
    lines = classified_lines(spark, root).where(F.col("kind") != G.COMMENT_KIND)
    # an accepted line is stored as its two ids, not as text besides
    lines = stored(lines.withColumn("line", F.when(F.col("kind") == G.REJECTED_KIND, F.col("line"))), "link-lines")
    rejected = G.rejected_lines(lines).select("crawl_file", "line_no", "line", "reason")
    rejected.write.parquet(f"{out_dir}/quarantine")
    return G.accepted_edges(lines).select("crawl_file", "line_no", "src", "dst")


def link_graph_bowtie(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The zone of every page around the largest group of pages that all reach
    each other.  Writes the malformed lines to ``out_dir``/quarantine, by
    default in a new folder in the checkpoint folder."""
    return bow_tie(checked_edges(spark, root, out_dir or scratch_path(spark, "bowtie")))


def link_graph_distances(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How many links apart the pages are, in one row; malformed lines as in
    ``link_graph_bowtie``."""
    return distances(checked_edges(spark, root, out_dir or scratch_path(spark, "distances")))


def pagerank_one_step(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank_ranks(parsed_edges(spark, root), iterations=1, damping=DAMPING)


def pagerank_all_ranks(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    edges = stored(parsed_edges(spark, root).select("src", "dst"), "links")
    return G.pagerank_ranks(edges, iterations=ITERATIONS, damping=DAMPING, partitions=partitions)


def pagerank_top100(spark: SparkSession, root: str, partitions: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The 100 pages with the highest rank.  Also writes them as tab-separated
    text to ``out_dir``/top100 and the malformed lines to ``out_dir``/quarantine,
    by default in a new folder in the checkpoint folder."""
    return _ranked_report(spark, root, partitions, out_dir)


def pagerank_partitioned_top100(spark: SparkSession, root: str, partitions: int = 3, out_dir: str | None = None) -> DataFrame:
    """The top 100 with the links split by source hash into ``partitions`` parts
    for every round; the rows do not depend on ``partitions``."""
    return _ranked_report(spark, root, partitions, out_dir)


def pagerank_top100_timed(spark: SparkSession, root: str, partitions: int = 3, out_dir: str | None = None) -> DataFrame:
    """The partitioned top 100 with the seconds that each round took.  Every
    round is saved before the next begins, so no work moves between rounds."""
    seconds: list[float] = []
    top = _ranked_report(spark, root, partitions, out_dir, save_every=1, seconds=seconds)
    return top.withColumn("round_seconds", F.array(*map(F.lit, seconds)))


def _ranked_report(spark: SparkSession, root: str, partitions: int | None, out_dir: str | None, **how) -> DataFrame:
    out = out_dir or scratch_path(spark, "pagerank-report")
    edges = checked_edges(spark, root, out)
    top = G.top_ranked(G.pagerank_ranks(edges, iterations=ITERATIONS, damping=DAMPING, partitions=partitions, **how), TOP)
    write_delimited(top, f"{out}/top100")
    return top


def _numbered_edges(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The accepted edges, stored for several runs and with numbers for ids, and the ids."""
    return G.encode_vertex_ids(stored(parsed_edges(spark, root).select("src", "dst"), "links"))


def pagerank_resumed(spark: SparkSession, root: str, stops: tuple[int, ...] = (7, 18)) -> DataFrame:
    """Runs the 29 rounds as several calls that stop after the rounds in
    ``stops`` and resume from the saved ranks, ending as one uninterrupted run."""
    edges, vertices = _numbered_edges(spark, root)
    state = scratch_path(spark, "pagerank-resume")
    for stop in stops:
        G.pagerank_ranks(edges, iterations=ITERATIONS, damping=DAMPING, state_dir=state, stop_after=stop)
    return G.with_text_ids(G.pagerank_ranks(edges, iterations=ITERATIONS, damping=DAMPING, state_dir=state), vertices)


def pagerank_partition_sweep(
    spark: SparkSession, root: str, partitions: tuple[int, ...] = SWEEP_PARTITIONS
) -> DataFrame:
    """Wall time of the partitioned top-100 PageRank for each partition count,
    with the leading page, to confirm every run gives the same answer."""
    rows = []
    edges, vertices = _numbered_edges(spark, root)
    for p in partitions:
        t0 = time.perf_counter()
        ranks = G.pagerank_ranks(edges, iterations=ITERATIONS, damping=DAMPING, partitions=p)
        first = G.top_ranked(G.with_text_ids(ranks, vertices), TOP).where(F.col("position") == 1).first()
        rows.append((p, round(time.perf_counter() - t0, 3), first["id"] if first else None,
                     float(first["rank"]) if first else None))
    return spark.createDataFrame(rows, "partitions INT, seconds DOUBLE, top_id STRING, top_rank DOUBLE")


def link_graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of counts over the raw lines and the graph they define."""
    classified = classified_lines(spark, root)
    line_stats = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == G.COMMENT_KIND, 1)).alias("comment_lines"),
        F.count(F.when(F.col("kind") == G.REJECTED_KIND, 1)).alias("rejected_lines"),
        F.count(F.when(F.col("kind") == G.EDGE_KIND, 1)).alias("edges"),
    )
    edges = G.accepted_edges(classified)
    distinct = G.distinct_edges(edges)
    edge_stats = distinct.agg(
        F.count(F.lit(1)).alias("distinct_edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    # per-vertex in/out flags in one aggregation over both ends of each edge; repeated
    # edges don't change them, so no task holds distinct edges and vertices at once
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("is_src"), F.lit(0).alias("is_dst")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("is_src"), F.lit(1).alias("is_dst")),
            )
        ).alias("e")
    ).select("e.*")
    vertex = ends.groupBy("id").agg(F.max("is_src").alias("has_out"), F.max("is_dst").alias("has_in"))
    vertex_stats = vertex.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("has_in") == 0, 1)).alias("no_in_link"),
        F.count(F.when(F.col("has_out") == 0, 1)).alias("no_out_link"),
    )
    # each stats frame is one scalar subquery returning a struct of its counts
    e_row = edge_stats.select(F.struct(*[F.col(c).cast("bigint").alias(c) for c in edge_stats.columns])).scalar()
    v_row = vertex_stats.select(F.struct(*[F.col(c).cast("bigint").alias(c) for c in vertex_stats.columns])).scalar()
    return line_stats.select(
        *[F.col(c).cast("bigint") for c in line_stats.columns],
        *[e_row.getField(c).alias(c) for c in edge_stats.columns],
        *[v_row.getField(c).alias(c) for c in vertex_stats.columns],
    )


# ---- reference SQL (DuckDB) over the stored tables -------------------------

_EDGES_SQL = r"""
WITH parsed AS (
  SELECT crawl_file, line_no, string_split(line, chr(9)) AS parts
  FROM link_lines WHERE NOT starts_with(line, '#')
), fields AS (
  SELECT crawl_file, line_no, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
         regexp_replace(coalesce(parts[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
  FROM parsed
), edges AS (
  SELECT crawl_file, line_no, src, dst FROM fields WHERE nf >= 2 AND src <> '' AND dst <> ''
)"""

EDGE_LIST_PARSE_SQL = _EDGES_SQL + "\nSELECT crawl_file, line_no, src, dst FROM edges"

EDGE_DEDUP_SQL = _EDGES_SQL + "\nSELECT DISTINCT src, dst FROM edges"

OUT_DEGREES_SQL = _EDGES_SQL + "\nSELECT src, CAST(count(DISTINCT dst) AS BIGINT) AS out_degree FROM edges GROUP BY src"

INITIAL_RANKS_SQL = _EDGES_SQL + "\nSELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM edges"

ADJACENCY_LISTS_SQL = _EDGES_SQL + "\nSELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM edges GROUP BY src"

RANK_CONTRIBUTIONS_SQL = _EDGES_SQL + """,
d AS (SELECT DISTINCT src, dst FROM edges)
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS contribution FROM d"""

_PAGERANK_SQL = _EDGES_SQL + """,
e AS (SELECT DISTINCT src, dst FROM edges),
links AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM e),
r(i, id, rank) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM e
  UNION ALL
  SELECT i + 1, dst, 0.15 + 0.85 * sum(rank / out_degree)
  FROM r JOIN links ON id = src WHERE i < {rounds} GROUP BY i, dst
)"""

PAGERANK_ALL_RANKS_SQL = "WITH RECURSIVE" + _PAGERANK_SQL.format(rounds=ITERATIONS).replace("WITH", "", 1) + (
    "\nSELECT id, rank FROM r WHERE i = 29"
)

PAGERANK_ONE_STEP_SQL = "WITH RECURSIVE" + _PAGERANK_SQL.format(rounds=1).replace("WITH", "", 1) + (
    "\nSELECT id, rank FROM r WHERE i = 1"
)

PAGERANK_TOP100_SQL = PAGERANK_ALL_RANKS_SQL.replace(
    "\nSELECT id, rank FROM r WHERE i = 29",
    """,
final AS (SELECT id, rank FROM r WHERE i = 29)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank
FROM final ORDER BY rank DESC, id LIMIT 100""",
)

LINK_GRAPH_SUMMARY_SQL = r"""
WITH parsed AS (
  SELECT line, string_split(line, chr(9)) AS parts FROM link_lines
), fields AS (
  SELECT line, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
         regexp_replace(coalesce(parts[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
  FROM parsed
), kinds AS (
  SELECT *, CASE WHEN starts_with(line, '#') THEN 'comment'
                 WHEN nf < 2 OR src = '' OR dst = '' THEN 'rejected' ELSE 'edge' END AS kind
  FROM fields
), d AS (SELECT DISTINCT src, dst FROM kinds WHERE kind = 'edge'),
v AS (SELECT id, max(o) AS has_out, max(i) AS has_in FROM (
        SELECT src AS id, 1 AS o, 0 AS i FROM d UNION ALL SELECT dst, 0, 1 FROM d) GROUP BY id)
SELECT
  (SELECT count(*) FROM kinds)::BIGINT AS lines,
  (SELECT count(*) FROM kinds WHERE kind = 'comment')::BIGINT AS comment_lines,
  (SELECT count(*) FROM kinds WHERE kind = 'rejected')::BIGINT AS rejected_lines,
  (SELECT count(*) FROM kinds WHERE kind = 'edge')::BIGINT AS edges,
  (SELECT count(*) FROM d)::BIGINT AS distinct_edges,
  (SELECT count(*) FROM d WHERE src = dst)::BIGINT AS self_loops,
  (SELECT count(*) FROM v)::BIGINT AS vertices,
  (SELECT count(*) FROM v WHERE has_in = 0)::BIGINT AS no_in_link,
  (SELECT count(*) FROM v WHERE has_out = 0)::BIGINT AS no_out_link
"""

EDGE_QUARANTINE_SQL = r"""
WITH parsed AS (
  SELECT crawl_file, line_no, line, string_split(line, chr(9)) AS parts FROM link_lines
  WHERE NOT starts_with(line, '#')
), fields AS (
  SELECT crawl_file, line_no, line, len(parts) AS nf,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
         regexp_replace(coalesce(parts[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
  FROM parsed
)
SELECT crawl_file, line_no, line,
       CASE WHEN nf < 2 THEN 'no separator' WHEN src = '' THEN 'empty source' ELSE 'empty target' END AS reason
FROM fields WHERE nf < 2 OR src = '' OR dst = ''"""
