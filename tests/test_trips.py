"""Trips followed live, and trips summed up for outsiders."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trackwise.functions.timeutil import epoch_seconds
from trackwise.operators import publish
from trackwise.session import new_work_dir
from trackwise.sources.tables import read_store
from trackwise.streaming import trips

START = dt.datetime(2024, 3, 9, 23, 50)
POINT_DDL = "id long, activity_id long, lat double, lon double, altitude int, date_days double, date_time timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_match_sql_although_writes_fail(spark, folder, monkeypatch):
    """The stream stops at a failure of each kind of write, and goes on with the next slice."""
    root = os.path.join(data_dir(), folder)
    store, landing, out = read_store(spark, root), new_work_dir(spark, "landing"), new_work_dir(spark, "trips")
    points = store.trackpoints.withColumn("s", epoch_seconds("date_time"))
    middle = points.approxQuantile("s", [0.3, 0.6], 0.0)
    write = trips.write_batch
    for low, high, broken in zip([0] + middle, middle + [1e12], ["trips", "open", "_commits"]):
        points.where((points.s >= low) & (points.s < high)).drop("s").write.mode("append").parquet(landing)

        def fail(df, out, table, *rest):
            if table == broken:
                raise OSError("made up for the test")
            write(df, out, table, *rest)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="made up for the test"):
            patch.setattr(trips, "write_batch", fail)
            trips.follow_trips(spark, landing, store.activities, out)
        trips.follow_trips(spark, landing, store.activities, out)
    assert assert_same(trips.read_trips(spark, out), root, trips.TRIPS_SQL, 1e-6) > 0


def test_a_trip_is_written_once_it_is_over(spark):
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "trips")
    activities = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, user_id string")

    def land(*points):
        rows = [(i, activity, 0.0, 0.0, 0, 0.0, START + dt.timedelta(seconds=s)) for i, activity, s in points]
        spark.createDataFrame(rows, POINT_DDL).coalesce(1).write.mode("append").parquet(landing)
        trips.follow_trips(spark, landing, activities, out)
        return sorted((r.user_id, r.n_points, r.n_activities) for r in trips.read_trips(spark, out, with_open=False).collect())
    assert land((1, 1, 0), (2, 1, 300), (3, 9, 301)) == []
    assert land((4, 2, 600), (5, 3, 900)) == []                     # exactly 300 seconds later runs on
    assert land((6, 3, 901)) == [("a", 3, 2)]
    assert land((7, 1, 1000)) == [("a", 3, 2)]
    assert len(trips.read_trips(spark, out).collect()) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_trips_match_a_plain_version(spark, folder):
    store = read_store(spark, os.path.join(data_dir(), folder))
    trips_left = [(tuple(r[c] for c in publish.CELLS), r.user_id, r.n_trips)
                  for r in publish.trip_cells(store.activities, store.trackpoints).collect()]
    assert sum(n for *_, n in trips_left) == store.trackpoints.join(
        store.activities.selectExpr("id AS activity_id"), "activity_id").select("activity_id").distinct().count()
    want = set()
    for level in range(4):
        groups = defaultdict(list)
        for cells, user, n in trips_left:
            groups[tuple(c // 10 ** level for c in cells)].append((user, n))
        out = {g for g, rows in groups.items() if len({u for u, _ in rows}) >= 3}
        want |= {(level, *g, sum(n for _, n in groups[g]), len({u for u, _ in groups[g]})) for g in out}
        trips_left = [t for t in trips_left if tuple(c // 10 ** level for c in t[0]) not in out]
    got = publish.publish_trips(store.activities, store.trackpoints)
    assert got.columns == ["level", *publish.CELLS, "n_trips", "n_users"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert min(r.n_users for r in got.collect()) >= 3
