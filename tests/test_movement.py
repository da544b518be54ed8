"""Thinned tracks, changes of mode, last known positions and labelled points."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trackwise.operators import last_seen, mode_changes, simplify
from trackwise.plans import jobs, label_points

FOLDERS = ["sf0.01", "odd"]
START = dt.datetime(2024, 3, 9, 23, 50)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [
    (jobs.mode_change_points, mode_changes.MODE_CHANGE_POINTS_SQL),
    (jobs.unrecorded_moves, last_seen.UNRECORDED_MOVES_SQL),
    (jobs.label_points, label_points.LABEL_POINTS_SQL)])
def test_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_dir(), folder)
    assert assert_same(job(spark, root), root, sql, 1e-6) > 0


def plain_choice(points, limit):
    """Indexes kept of positions on a plane, by plain recursion."""
    def off(p, a, b):
        square = math.dist(a, b) ** 2
        t = max(0.0, min(1.0, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / square)) if square else 0.0
        return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))

    def between(i, j):
        if j - i < 2:
            return set()
        far, k = max(((off(points[m], points[i], points[j]), -m) for m in range(i + 1, j)))
        return {-k} | between(i, -k) | between(-k, j) if far > limit else set()
    return {0, len(points) - 1} | between(0, len(points) - 1)


def test_simplified_tracks_match_a_plain_version(spark, sf001):
    tracks = defaultdict(list)
    for r in jobs.read_table(spark, sf001, "trackpoint").orderBy("id").collect():
        tracks[r.activity_id].append(r)
    want = set()
    for track in tracks.values():
        east = lambda r: (r.lon - track[0].lon + 540) % 360 - 180
        plane = [(simplify.EARTH_RADIUS_M * math.radians(east(r)) * math.cos(math.radians(track[0].lat)),
                  simplify.EARTH_RADIUS_M * math.radians(r.lat - track[0].lat)) for r in track]
        want |= {track[i].id for i in plain_choice(plane, 10)}
    got = jobs.simplify_tracks(spark, sf001).collect()
    rows = {r.id: r for track in tracks.values() for r in track}
    assert len(got) == len({r.id for r in got}) and {r.id for r in got} == want
    assert 0 < len(want) < len(rows)
    assert all(r == tuple(rows[r.id][c] for c in r.__fields__) for r in got)


@pytest.mark.parametrize("track, keep", [
    ([(0, 0)], [0]),
    ([(0, 0), (0, 0)], [0, 1]),
    ([(0, 0), (0, 0.001), (0, 0.002)], [0, 2]),
    ([(0, 0), (0.001, 0), (0, 0)], [0, 1, 2]),                        # out and back: a closed loop
    ([(0, 0), (0.001, 0), (0.001, 0), (0, 0)], [0, 1, 3]),            # equally far: the first one
    ([(0, 179.999), (0, -179.999), (0, -179.998)], [0, 2]),           # straight across the 180 degree line
    ([(0, 0), (0, 0.003), (0, 0.001)], [0, 1, 2])])                   # beyond the end of the segment
def test_points_that_a_shape_needs(track, keep):
    lat, lon = np.array(track, float).T
    assert np.flatnonzero(simplify.needed_points(lat, lon, 10)).tolist() == keep


def test_changes_of_mode_on_a_made_up_trip(spark):
    """Four minutes on foot, a minute's dash, two on foot, then riding; a step back in time is left out."""
    metres_per_minute = [60] * 4 + [600] + [60] * 2 + [600] * 3
    rows, lat, at = [(0, 1, 0.0, 0.0, START)], 0.0, START
    for minute, metres in enumerate(metres_per_minute):
        for _ in range(6):
            lat, at = lat + metres / 6 / 111_195, at + dt.timedelta(seconds=10)
            rows.append((len(rows), 1, lat, 0.0, at))
    rows.append((len(rows), 1, lat + 5, 0.0, START))
    points = spark.createDataFrame(rows, "id long, activity_id long, lat double, lon double, date_time timestamp_ntz")
    got = mode_changes.mode_change_points(points).collect()
    assert [tuple(r) for r in got] == [(1, 42, START + dt.timedelta(minutes=7), "walk", "ride")]


def test_last_seen_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    at = lambda: START + dt.timedelta(minutes=int(rng.integers(0, 6000)) // 7 * 7)
    positions = [(f"u{int(rng.integers(0, 3))}", at(), i, float(i), 0.0) for i in range(150)]
    moments = [(f"u{int(rng.integers(0, 4))}", at(), i % 40) for i in range(120)] + [("u1", None, 7), (None, START, 8)]
    got = last_seen.last_seen(spark.createDataFrame(moments, "user_id string, at timestamp_ntz, day int"),
                              spark.createDataFrame(positions, "user_id string, date_time timestamp_ntz, id long, lat double, lon double"))
    want = []
    for user, when, day in moments:
        earlier = [(p[1], p[2]) for p in positions if when and p[0] == user and p[1] < when]
        want.append((user, when, day, max(earlier)[1] if earlier else None))
    assert sorted(((r.user_id, r.at, r.day, r.seen and r.seen.id) for r in got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    none = lambda ddl: spark.createDataFrame([], ddl)
    points = none("id long, activity_id long, lat double, lon double, altitude int, date_time timestamp_ntz")
    assert simplify.simplify_tracks(points).count() == mode_changes.mode_change_points(points).count() == 0
    assert last_seen.unrecorded_moves(none("id long, user_id string"), points).count() == 0
