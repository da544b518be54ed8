"""Trip hubs and travel times against plain calculations."""

from __future__ import annotations

import heapq
import math
import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from trackwise.operators import hubs, travel_time
from trackwise.sources.tables import read_store


def metres(a, b):
    p, q = math.radians(a.lat), math.radians(b.lat)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("folder, near_m, min_ends", [("sf0.01", 200, 5), ("sf0.01", 2000, 4), ("odd", 200, 3)])
def test_hubs_match_brute_force(spark, folder, near_m, min_ends):
    store = read_store(spark, os.path.join(data_dir(), folder))
    ends = hubs.trip_ends(store.activities, store.trackpoints).collect()
    near = [[j for j, b in enumerate(ends) if metres(a, b) <= near_m] for a in ends]
    dense = {i for i, n in enumerate(near) if len(n) >= min_ends}
    want = set()
    while dense:
        hub, todo = set(), [dense.pop()]
        while todo:
            i = todo.pop()
            hub.add(i)
            todo += (found := dense & set(near[i]))
            dense -= found
        around = [ends[j] for j in {j for i in hub for j in near[i]}]
        middle = ends[min(hub, key=lambda i: (-len(near[i]), ends[i].id))]
        starts = sum(e.is_start for e in around)
        want.add((min(ends[i].id for i in hub), middle.lat, middle.lon, starts, len(around) - starts, len({e.user_id for e in around})))
    got = hubs.trip_hubs(store.activities, store.trackpoints, near_m, min_ends)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert want or folder == "odd"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_travel_times_match_a_plain_search(spark, folder):
    points = read_store(spark, os.path.join(data_dir(), folder)).trackpoints
    tracks, starts, moves = defaultdict(list), Counter(), defaultdict(list)
    for r in points.orderBy("id").collect():
        tracks[r.activity_id].append(((math.floor(r.lat * 100), math.floor(r.lon * 100)), r.date_time))
    for track in tracks.values():
        starts[track[0][0]] += 1
        first = 0
        for i in range(1, len(track)):
            if track[i][0] != track[i - 1][0]:
                seconds = (track[i][1] - track[first][1]).total_seconds()
                if seconds > 0 and all(track[k][1] <= track[k + 1][1] for k in range(first, i)):
                    moves[track[first][0]].append((track[i][0], int(seconds)))
                first = i
    best, todo = {}, [(0, min(starts, key=lambda c: (-starts[c], c)))]
    while todo:
        total, cell = heapq.heappop(todo)
        if cell not in best:
            best[cell] = total
            for other, seconds in moves[cell]:
                heapq.heappush(todo, (total + seconds, other))
    got = travel_time.travel_time_map(points).collect()
    assert {(r.lat_cell, r.lon_cell): r.seconds for r in got} == best and len(got) == len(best)


def test_empty_tables(spark):
    points = spark.createDataFrame([], "id long, activity_id long, lat double, lon double, date_time timestamp_ntz")
    assert hubs.trip_hubs(spark.createDataFrame([], "id long, user_id string"), points).count() == 0
    assert travel_time.travel_time_map(points).count() == 0
