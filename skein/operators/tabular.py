"""Relational building blocks: frequency tables, per-group modes, shares of a
total and top-k.

All of them are aggregations that Spark runs with a partial (map-side)
aggregate before the shuffle, so the shuffled data is one row per group and
map task, whatever the skew of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.sources.storage import stored


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_keys(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key combination; NULL is a value of every key."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per value of ``col``, largest first, ties by value with NULL last."""
    return count_by_keys(df, col, name).orderBy(F.col(name).desc(), F.col(col).asc_nulls_last())


def most_frequent(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """The single most frequent value and its count; ties go to the smallest
    value, and NULL loses to any value. Planned as a top-1 without a full sort."""
    return (
        count_by_keys(df, col, name)
        .orderBy(F.col(name).desc(), F.col(col).asc_nulls_last())
        .limit(1)
    )


def max_by_key(df: DataFrame, keys: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Largest ``col`` per key."""
    return df.groupBy(*_cols(keys)).agg(F.max(col).alias(name))


def group_modes(df: DataFrame, group: str, value: str, name: str = "n") -> DataFrame:
    """For each non-NULL ``group``, every ``value`` whose row count equals the
    group's largest count (all ties kept). NULL values count as a value.

    The window runs over the already aggregated counts, one row per
    (group, value), so a hot group costs one row per distinct value."""
    counts = count_by_keys(df.where(F.col(group).isNotNull()), [group, value], name)
    best = F.max(name).over(Window.partitionBy(group))
    return (
        counts.withColumn("_best", best)
        .where(F.col(name) == F.col("_best"))
        .drop("_best")
    )


def share_of_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds ``col`` divided by the sum of ``col`` over the whole frame.

    The total is a scalar subquery, computed once as its own small job, so no
    single-partition window or join is needed."""
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(name, F.col(col).cast("double") / total)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    Spark plans the ``row_number() <= k`` filter as a group limit before the
    shuffle, so each task keeps at most ``k`` rows per group."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def yearly_changes(df: DataFrame, year: str, item: str, groups: Sequence[str]) -> DataFrame:
    """Different ``item`` values per year for every combination of ``groups`` and
    all its subtotals, with the year before and the relative change.

    ``level`` names the columns that a row is grouped by, joined by '_', or is
    'all'.  NULL is a value of every group column.  One scan serves all levels,
    and items are told apart before the rows of a group meet in one task."""
    unique = df.select(year, item, *groups).distinct()
    level = F.concat_ws("_", *[F.when(F.grouping(g) == 0, F.lit(g)) for g in groups])
    counts = stored(
        unique.groupingSets([[year, *kept] for kept in _subsets(groups)], year, *groups)
        .agg(F.count_distinct(item).alias("n"), F.when(level == "", "all").otherwise(level).alias("level")),
        "yearly-counts",
    )
    first, last = counts.agg(F.min(year), F.max(year)).first()
    keys = ["level", *groups]
    # a zero for every year of every group, added to the counts: no join needed
    years = F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<int>"))
    zeros = counts.select(*keys).distinct().select(years.alias(year), *keys, F.lit(0).cast("bigint").alias("n"))
    filled = counts.select(year, *keys, "n").unionByName(zeros).groupBy(year, *keys).agg(F.sum("n").alias("n"))
    before = F.lag("n").over(Window.partitionBy(*keys).orderBy(year))
    change = F.when(F.col("n_before") > 0, (F.col("n") - F.col("n_before")) / F.col("n_before"))
    return filled.withColumn("n_before", before).withColumn("change", change)


def _subsets(names: Sequence[str]) -> list[list[str]]:
    return [list(kept) for size in range(len(names) + 1) for kept in combinations(names, size)]
