"""Keyed-table operators: a table of text cells addressed by a unique
``row_key``, loaded in bulk, edited cell by cell, fetched by key, scanned
with per-column conditions and trimmed by deleting whole rows.

Every edit returns a new DataFrame; callers write it as a new version and
never overwrite the version they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import numeral_value
from skein.sources.storage import per_file

_IDX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def file_positions(lines: DataFrame, file: str, line: str, name: str = "pos") -> DataFrame:
    """Adds each line's 0-based position over all files in name order: the
    lines of earlier files plus its own number less one.

    Only one row per file is sorted.  Fails if a file's lines aren't numbered
    from 1 without gaps or repeats."""
    files = lines.groupBy(file).agg(
        F.count(F.lit(1)).alias("_lines"), F.min(line).alias("_first"), F.max(line).alias("_last"),
        F.sum(F.col(line).cast("decimal(38,0)")).alias("_sum"))
    n = F.col("_lines")
    dense = (F.col("_first") == 1) & (F.col("_last") == n) & (2 * F.col("_sum") == n.cast("decimal(19,0)") * (n + 1))
    failure = F.raise_error(F.concat(F.lit("lines aren't numbered from 1 without gaps: "), F.col(file)))
    before = F.sum("_lines").over(Window.orderBy(file)) - n
    offsets = files.select(file, F.when(dense, before).otherwise(failure.cast("bigint")).alias("_before"))
    return lines.join(per_file(offsets, "file-offsets"), file).withColumn(name, F.col("_before") + F.col(line) - 1).drop("_before")


def dense_positions(df: DataFrame, order: Sequence[str], name: str = "pos", parts: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in ``order`` (a total order).

    Rows are range-partitioned on ``order`` (boundaries sampled from the data)
    and sorted inside each range; a row's position is its index in its range
    plus the row count of all earlier ranges.  Only the per-range counts, one
    row per range, are combined, so no task sees more than one range.  The
    numbered rows are checkpointed so the positions never change on recompute."""
    spark = df.sparkSession
    n = parts or spark.sparkContext.defaultParallelism
    mono = F.monotonically_increasing_id()
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", mono)
        .withColumn("_part", F.shiftright(F.col("_mono"), _IDX_BITS))
        .withColumn("_idx", F.col("_mono").bitwiseAND(F.lit((1 << _IDX_BITS) - 1)))
        .drop("_mono")
    )
    from skein.session import checkpoint_root

    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    # offsets has one row per range, a bound set by ``n``
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_idx"))
        .drop("_part", "_idx", "_off")
    )


def latest_cells(
    frames: Sequence[DataFrame], columns: Sequence[str], key: str = "row_key", parts: int | None = None
) -> DataFrame:
    """Combine keyed frames, later frames winning each non-NULL cell.

    Each frame gives cells with a load order; per key and column the non-NULL
    value with the highest order wins, and a key absent from later frames keeps
    its cells.  The frames are range-partitioned by key, so the per-key
    reduction needs no further shuffle and the output lies in key ranges."""
    tagged = None
    for i, f in enumerate(frames):
        t = f.select(key, *columns, F.lit(i).cast("bigint").alias("_order"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return reduce_cells(tagged, columns, key, "_order", parts)


def reduce_cells(cells: DataFrame, columns: Sequence[str], key: str, order_col: str, parts: int | None) -> DataFrame:
    """Per key, each column's non-NULL value with the largest ``order_col``."""
    if parts:
        cells = cells.repartitionByRange(parts, key)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in columns]
    out = cells.groupBy(key).agg(*aggs)
    return out.sortWithinPartitions(key) if parts else out


def valid_puts(puts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return puts.where(F.col("column_name").isin(list(columns)) & F.col("value").isNotNull())


def invalid_puts(puts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return puts.where(~F.coalesce(F.col("column_name").isin(list(columns)), F.lit(False)) | F.col("value").isNull())


def upsert_cells(
    table: DataFrame, puts: DataFrame, columns: Sequence[str], key: str = "row_key", parts: int | None = None
) -> DataFrame:
    """Apply cell edits ``(row_key, column_name, value, seq)``.

    Per (key, column) the valid put with the largest ``seq`` sets the cell; a
    put on an absent key creates the row.  Existing cells rank below every
    put.  Instead of a full outer join, the table's cells and the puts are
    unioned and reduced per key in one shuffle, which is also idempotent."""
    good = valid_puts(puts, columns).select(
        key, *[F.when(F.col("column_name") == c, F.col("value")).alias(c) for c in columns],
        F.col("seq").cast("bigint").alias("_order"),
    )
    base = table.select(key, *columns, F.lit(None).cast("bigint").alias("_order"))
    # existing cells must lose to any put, so they take the smallest order
    base = base.withColumn("_order", F.lit(-(2 ** 62)).cast("bigint"))
    return reduce_cells(base.unionByName(good), columns, key, "_order", parts)


def get_rows(table: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """Rows whose key is among ``keys`` (a semi join; absent keys give nothing)."""
    return table.join(keys.select(key).distinct(), key, "left_semi")


def scan_numeric(table: DataFrame, equals: dict[str, float], greater: dict[str, float]) -> DataFrame:
    """Rows whose cells, read as decimal numerals, equal / exceed the given values.
    A NULL, empty or non-numeric cell fails its condition."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & F.coalesce(numeral_value(F.col(c)) == F.lit(float(v)), F.lit(False))
    for c, v in greater.items():
        cond = cond & F.coalesce(numeral_value(F.col(c)) > F.lit(float(v)), F.lit(False))
    return table.where(cond)


def scan_binary(table: DataFrame, equals: dict[str, str], greater: dict[str, str]) -> DataFrame:
    """Rows whose cells equal / sort after the given bytes; a row lacking the
    cell (NULL) passes, as a byte-comparing filter that skips missing cells."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c).isNull() | (F.col(c) == F.lit(v)))
    for c, v in greater.items():
        cond = cond & (F.col(c).isNull() | (F.col(c) > F.lit(v)))
    return table.where(cond)


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "row_key") -> DataFrame:
    """The table without the rows whose key is among ``keys``."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


def changed_cells(before: DataFrame, after: DataFrame, columns: Sequence[str], key: str = "row_key") -> DataFrame:
    """One row per cell that differs between two versions of a table: key,
    column_name, old_value and new_value.  A row that one version lacks has
    NULL cells there; NULL differs from every text."""
    old, new = (t.select(key, F.struct(*columns).alias(side)) for t, side in ((before, "old"), (after, "new")))
    # unchanged rows, nearly all of them, leave before their cells are spread over rows
    pairs = old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in columns
    ])
    return pairs.select(key, F.inline(cells)).where("not (old_value <=> new_value)")


def apply_changes(
    table: DataFrame, changes: DataFrame, columns: Sequence[str], undo: bool = False, key: str = "row_key"
) -> DataFrame:
    """The table after the changes of ``changed_cells``, or with ``undo`` the
    table before them.  Rows left without any cell are removed."""
    value = "old_value" if undo else "new_value"
    edits = changes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", value))).alias("_edits"))
    edited = lambda c: F.coalesce(F.map_contains_key("_edits", c), F.lit(False))
    cells = [F.when(edited(c), F.col("_edits")[c]).otherwise(F.col(c)).alias(c) for c in columns]
    return table.join(edits, key, "full").select(key, *cells).dropna("all", subset=list(columns))


def store_key_ranges(table: DataFrame, path: str, ranges: int, key: str = "row_key") -> DataFrame:
    """Write a table that lies in many key ranges, as ``reduce_cells`` leaves
    it, as ``ranges`` wider ones: folders ``part=0`` and up in key order, their
    files and rows sorted by key.  Returns the stored table.

    A table with fewer keys than tasks fills only the first tasks, so the ones
    in use are counted first."""
    used = (table.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0) + 1
    part = F.least(F.floor(F.spark_partition_id() * ranges / used), F.lit(ranges - 1)).cast("int")
    ranged = table.withColumn("part", part).sortWithinPartitions("part", key)
    ranged.write.partitionBy("part").parquet(path)
    return table.sparkSession.read.schema(ranged.schema).parquet(path)


def describe_key_ranges(stored: DataFrame, key: str = "row_key") -> DataFrame:
    """Smallest key, largest key and rows of every stored range."""
    return stored.groupBy("part").agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("rows")
    )
