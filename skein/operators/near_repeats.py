"""Near repeats: for every event, the cases of the same kind that began close by
shortly before.

Places are compared, not events, so any number of events may share a place.
Each place then has a timeline of the events around it, cut into spans as long
as the time looked back.  On it a case counts from its event until the span has
passed or its next event takes over, which turns the number of different cases
into a running sum.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.sources.storage import stored

EARTH_METRES = 6_371_000
_CELL_METRES = 1_000
#: Events on the timelines that one task sorts, about; they fit in its memory.
_TASK_EVENTS = 1_000_000
_CELL = ("kind", "span", "cube_x", "cube_y", "cube_z")
#: All rows of a part of a cell stay in one task from the first comparison on.
_PLACE = (*_CELL, "part", "latitude", "longitude")


def _timelines(events: DataFrame, metres: float) -> DataFrame:
    """Every place and span with the events near it in the same span or the one
    before: ``_PLACE``, case, at, and whether the event is the place's ``own``.

    Points in space need no care at the poles or the date line.  A place is
    looked up in its own cube and an event is entered in all cubes within reach.
    Only events are moved, never the pairs found; a crowded cell has its places
    dealt into parts, each of which gets all events near the cell."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = events.withColumns({a: v * EARTH_METRES for a, v in point.items()})
    cube = lambda metre: F.floor(metre / _CELL_METRES)
    places = placed.groupBy("kind", "span", "latitude", "longitude", *point).agg(F.count("*").alias("events"))
    places = places.withColumns({f"cube_{a}": cube(F.col(a)) for a in point})
    cells = stored(places.groupBy(*_CELL).agg((F.count("*").cast("double") * F.sum("events")).alias("size")), "cells")
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, math.ceil((cells.agg(F.sum("size")).first()[0] or 0) / _TASK_EVENTS))
    crowded = F.broadcast(cells.where(F.col("size") > _TASK_EVENTS).select(*_CELL, F.ceil(F.col("size") / _TASK_EVENTS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))

    near = placed.withColumnsRenamed({c: f"near_{c}" for c in ("latitude", "longitude", "span", *point)})
    for axis in point:
        near = near.withColumn(f"cube_{axis}", F.explode(F.sequence(cube(F.col(f"near_{axis}") - metres), cube(F.col(f"near_{axis}") + metres))))
    near = near.withColumn("span", F.explode(F.array("near_span", F.col("near_span") + 1)))
    near = near.join(crowded, list(_CELL), "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    places = places.join(crowded, list(_CELL), "left").withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), parts).cast("int")).drop("parts", "events")
    keys = [*_CELL, "part"]
    straight = 2 * EARTH_METRES * math.sin(metres / (2 * EARTH_METRES))
    apart = sum((F.col(a) - F.col(f"near_{a}")) ** 2 for a in point)
    own = F.struct("latitude", "longitude", "span") == F.struct("near_latitude", "near_longitude", "near_span")
    found = places.repartition(tasks, *keys).join(near.repartition(tasks, *keys), keys).where(apart <= straight**2).select(*_PLACE, "case", "at", own.alias("own"))
    # a case entered at several places near by at the same time counts once
    entries = Window.partitionBy(*_PLACE).orderBy("at", "case", F.desc("own"))
    again = (F.lag("at").over(entries) == F.col("at")) & (F.lag("case").over(entries) == F.col("case"))
    return found.withColumn("entered", F.coalesce(again, F.lit(False))).where("not entered").drop("entered")


def near_repeats(events: DataFrame, metres: float, days: int) -> DataFrame:
    """The different rows of ``events`` (case, kind, began, latitude, longitude;
    none NULL, in range) with ``nearby_before``, the number of other cases of
    the same kind that began at most ``days`` earlier, but not at the same
    time, within ``metres``; and ``last_before``, when the latest of them began."""
    look_back = days * 86_400_000_000
    at = F.unix_micros("began")
    events = events.select("case", "kind", "latitude", "longitude", at.alias("at"), F.floor(at / look_back).alias("span")).distinct()
    timeline = _timelines(stored(events, "events"), metres)
    # the latest event of another case, seen from each event in order of time
    in_order = Window.partitionBy(*_PLACE).orderBy("at", "case")
    changed = F.when(F.lag("case").over(in_order) != F.col("case"), F.lag("at").over(in_order))
    of_case = Window.partitionBy(*_PLACE, "case").orderBy("at")
    timeline = (
        timeline.withColumn("changed", changed).withColumn("other_at", F.last("changed", ignorenulls=True).over(in_order))
        .withColumn("again", F.coalesce(F.lag("at").over(of_case) >= F.col("at") - look_back, F.lit(False)))
        .withColumn("until", F.least(F.col("at") + look_back, F.lead("at").over(of_case)))
    )
    # each event begins to count at its time and stops at the end of its stretch
    event = F.struct("at", "case", "other_at")
    step = lambda time, change, begins: F.struct(
        F.col(time).alias("at"), F.lit(change).alias("step"), F.when(F.lit(begins), event).alias("event"),
        (F.col("own") & begins).alias("own"), "again")
    steps = timeline.select(*_PLACE, "case", F.inline(F.array(step("at", 1, True), step("until", -1, False))))
    earlier = Window.partitionBy(*_PLACE).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.when(F.col("latest.case") != F.col("case"), F.col("latest.at")).otherwise(F.col("latest.other_at"))
    return (
        steps.withColumn("cases", F.coalesce(F.sum("step").over(earlier), F.lit(0))).withColumn("latest", F.max("event").over(earlier))
        .where("own")
        .select(
            "case", "kind", F.timestamp_micros("at").alias("began"), "latitude", "longitude",
            (F.col("cases") - F.col("again").cast("int")).alias("nearby_before"),
            F.timestamp_micros(F.when(latest >= F.col("at") - look_back, latest)).alias("last_before"),
        )
    )
