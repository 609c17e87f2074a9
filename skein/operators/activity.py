"""Active users per day and per span of days, from a store that grows file by file.

The store keeps the different (day, user) pairs of each addition.  A pair that
several additions hold counts once, so files may come in any order, overlap or
be added again after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STORE_SCHEMA = "day date, user_id bigint"


def add_active_days(events: DataFrame, store: str, user: str = "user_id", seconds: str = "rated_at") -> None:
    """Add the UTC days on which each user has an event (Unix seconds) to the
    store.  Nothing that the store holds is read.  Rows with a NULL are left out."""
    day = F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))
    pairs = events.select(day.alias("day"), F.col(user).cast("bigint").alias("user_id"))
    pairs.dropna().distinct().write.mode("append").parquet(store)


def active_users(spark: SparkSession, store: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per day with an event: the different users in the last 1, 7 and 30 days,
    that day included (columns users_1d and so on).

    A user's day counts from then on until the span ends or the user's next day
    takes over, so each user is counted once at any time and no pair is copied
    to the days of its spans.  Only sums per day are added up over time."""
    pairs = spark.read.schema(STORE_SCHEMA).parquet(store).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    pairs = pairs.withColumn("following", following)
    steps = [F.struct(F.col("day"), *[F.lit(1).alias(f"users_{s}d") for s in spans], F.lit(1).alias("events"))]
    for s in spans:
        end = F.least(F.date_add("day", s), F.col("following"))
        steps.append(F.struct(end.alias("day"), *[F.lit(-1 if s == t else 0).alias(f"users_{t}d") for t in spans], F.lit(0).alias("events")))
    daily = pairs.select(F.inline(F.array(*steps))).groupBy("day").agg(
        *[F.sum(f"users_{s}d").alias(f"users_{s}d") for s in spans], F.sum("events").alias("events"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("day", *[F.sum(f"users_{s}d").over(so_far).alias(f"users_{s}d") for s in spans], "events")
    return totals.where("events > 0").drop("events")
