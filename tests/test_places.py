"""Shared places, their scores and shared routes against plain calculations."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trackwise.operators import places, routes
from trackwise.sources.tables import read_store

# Made-up visits: all users know the cell (0, 0), most share a few others.
VISITS = [(f"{u:03d}", c % 5, c, 1 + (u * c) % 3) for u in range(40) for c in range(12) if c == 0 or (u * 7 + c * c) % 5 == 0]


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame(VISITS, "user_id string, lat_cell int, lon_cell int, n_visits long").repartition(3)


def test_visits_count_every_stay(spark, sf001):
    from trackwise.operators.stays import stay_points
    s = read_store(spark, sf001)
    stays, visits = stay_points(s.activities, s.trackpoints).count(), places.place_visits(s.activities, s.trackpoints)
    assert visits.groupBy().sum("n_visits").first()[0] == stays > 0


def test_user_similarity(visits):
    cells = defaultdict(set)
    for user, a, b, _ in VISITS:
        cells[a, b].add(user)
    want = defaultdict(lambda: [0, 0.0])
    for users in cells.values():
        for pair in combinations(sorted(users), 2):
            want[pair][0] += 1
            want[pair][1] += math.log(40 / len(users))
    got = places.user_similarity(visits).collect()
    assert {(r.user_a, r.user_b): r.n_shared_cells for r in got} == {p: n for p, (n, _) in want.items()}
    assert all(math.isclose(r.score, want[r.user_a, r.user_b][1], abs_tol=1e-9) for r in got)
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"])] == list(range(1, len(want) + 1))
    scores = [r.score for r in sorted(got, key=lambda r: r["rank"])]
    assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_interesting_places_match_a_dense_calculation(visits):
    users, cells = sorted({v[0] for v in VISITS}), sorted({v[1:3] for v in VISITS})
    matrix = np.zeros((len(users), len(cells)))
    for user, a, b, n in VISITS:
        matrix[users.index(user), cells.index((a, b))] = n
    experience = np.full(len(users), 1 / len(users))
    for _ in range(6):
        interest = matrix.T @ experience
        gathered = matrix @ interest
        experience = 0.15 / len(users) + 0.85 * gathered / gathered.sum()
    scored, after = places.interesting_places(visits, rounds=6)
    got = {(r.lat_cell, r.lon_cell): r for r in scored.collect()}
    assert set(got) == set(cells)
    for i, c in enumerate(cells):
        assert math.isclose(got[c].interest, interest[i] / interest.sum(), rel_tol=1e-9)
        assert (got[c].n_visits, got[c].n_users) == (matrix[:, i].sum(), (matrix[:, i] > 0).sum())
    assert all(math.isclose(r.experience, experience[users.index(r.user_id)], rel_tol=1e-9) for r in after.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_routes_match_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    assert assert_same(routes.same_route_pairs(read_store(spark, root).trackpoints), root, routes.SAME_ROUTE_PAIRS_SQL, 1e-6) > 0


def test_same_routes_on_made_up_tracks(spark):
    line = [(69.5, 179.999 + 0.001 * i) for i in range(40)]
    line = [(lat, lon - 360 if lon > 180 else lon) for lat, lon in line]
    tracks = {1: line, 2: line[::-1] + line[:5], 3: line[:20], 4: [(lat + 0.0005, lon) for lat, lon in line],
              5: [(lat + 0.002, lon) for lat, lon in line], 6: [line[0]], 7: [line[0], line[0]]}
    points = spark.createDataFrame([(a, lat, lon) for a, t in tracks.items() for lat, lon in t], "activity_id long, lat double, lon double")
    got = {(r.activity_a, r.activity_b): r.apart_m for r in routes.same_route_pairs(points).collect()}
    assert set(got) == {(1, 2), (1, 4), (2, 4), (6, 7)}
    assert got[1, 2] == got[6, 7] == 0 and 55 < got[1, 4] < 56
