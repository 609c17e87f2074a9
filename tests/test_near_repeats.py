"""Near repeats against a comparison of all pairs in SQL."""

import datetime as dt
import os
import random

import pytest

from skein.operators import near_repeats
from skein.plans import incidents
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_near_repeats_match_sql(spark, data_root, size):
    root = os.path.join(data_root, size)
    assert_same_rows(incidents.near_repeat_incidents(spark, root), duck(root, incidents.NEAR_REPEAT_INCIDENTS_SQL))


def test_pairs_are_not_moved(spark, data_root):
    plan = incidents.near_repeat_incidents(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    after_comparison = plan[:plan.index("Join")]
    assert "Window" in after_comparison and "Exchange" not in after_comparison


@pytest.mark.parametrize("task_events", [1_000_000, 40])
def test_busy_places_repeated_cases_and_edges_of_the_map(spark, tmp_path, monkeypatch, task_events):
    monkeypatch.setattr(near_repeats, "_TASK_EVENTS", task_events)
    rng = random.Random(4)
    day = lambda: dt.datetime(2015, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 45, 6))
    # made-up incidents: one busy place, places around it, the date line, a pole, and cases filed again elsewhere
    places = [(38.9, -77.0)] * 6 + [(38.9 + i / 500, -77.0 - i / 700) for i in range(4)]
    places += [(10.0, 180.0), (10.0, -179.999), (90.0, 0.0), (89.999, 170.0), (float("nan"), 1.0), (91.0, 1.0), (None, 1.0)]
    rows = [(rng.randrange(150), rng.choice("ab"), day(), *rng.choice(places)) for _ in range(600)]
    frame = spark.createDataFrame(rows + rows[:50], "ccn long, offense string, start_date timestamp, latitude double, longitude double")
    frame.coalesce(1).write.parquet(f"{tmp_path}/spark")
    file = next(f for f in os.listdir(f"{tmp_path}/spark") if f.endswith(".parquet"))
    os.link(f"{tmp_path}/spark/{file}", f"{tmp_path}/incidents.parquet")
    got = incidents.near_repeat_incidents(spark, str(tmp_path))
    assert_same_rows(got, duck(str(tmp_path), incidents.NEAR_REPEAT_INCIDENTS_SQL))
    assert got.where("(nearby_before = 0) <> (last_before is null)").isEmpty()
