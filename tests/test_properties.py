"""Rewritten plans equal their naive forms on generated inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import Window

from trackwise.functions.ordered import ffill_over_ranges, lag_over_ranges
from trackwise.operators.graph import connected_components, earliest_reach
from trackwise.operators.proximity import close_point_pairs

R_M = 6371008.8
T0 = dt.datetime(2024, 1, 31, 23, 59, 0)


def _hav_m(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    l1, l2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) * 0.5) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) * 0.5) ** 2
    return 2 * R_M * math.asin(math.sqrt(min(h, 1.0)))


def _points(seed: int, n: int):
    """Clustered points near the equator/antimeridian, a pole and an ordinary city."""
    rnd = random.Random(seed)
    centres = [(0.0, 179.9998), (89.9999, 10.0), (-89.9999, -70.0), (69.7, 18.9), (46.95, 7.44)]
    rows = []
    for i in range(n):
        c = rnd.choice(centres)
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.0008, 0.0008)))
        lon = c[1] + rnd.uniform(-0.0008, 0.0008)
        lon = (lon + 180.0) % 360.0 - 180.0
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 200))
        rows.append((i, f"u{rnd.randint(0, 6)}", round(lat, 6), round(lon, 6), t))
    rows.append((n, "u0", 0.0, 179.9999, T0))           # antimeridian pair
    rows.append((n + 1, "u1", 0.0, -179.9999, T0 + dt.timedelta(seconds=30)))
    rows.append((n + 2, "u2", 0.0, -179.9999, T0 + dt.timedelta(seconds=31)))
    rows.append((n + 3, "u3", 0.0, 179.9999, T0))       # repeated position, other user
    return rows


def test_close_pairs_match_brute_force(spark):
    rows = _points(7, 400)
    df = spark.createDataFrame(rows, "id long, user_id string, lat double, lon double, date_time timestamp_ntz")
    got = {(r.id_a, r.id_b) for r in close_point_pairs(df).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] < b[1] and abs((a[4] - b[4]).total_seconds()) <= 30 and _hav_m(a[2:4], b[2:4]) <= 50:
                want.add((a[0], b[0]))
    assert got == want
    assert (400, 401) in got and (400, 402) not in got


def test_close_pairs_with_salted_hot_keys(spark):
    rows = _points(9, 300)
    df = spark.createDataFrame(rows, "id long, user_id string, lat double, lon double, date_time timestamp_ntz")
    plain = {(r.id_a, r.id_b) for r in close_point_pairs(df).collect()}
    salted = {(r.id_a, r.id_b) for r in close_point_pairs(df, hot_key_rows=3).collect()}
    assert salted == plain and plain


def test_close_pairs_bounds_inclusive(spark):
    # Along a meridian 0.0004 degrees is 44.5 m and 0.0005 degrees is 55.6 m.
    rows = [(1, "a", 10.0, 20.0, T0), (2, "b", 10.0004, 20.0, T0 + dt.timedelta(seconds=30)),
            (3, "c", 10.0005, 20.0, T0), (4, "a", 10.0, 20.0, T0 + dt.timedelta(seconds=5))]
    df = spark.createDataFrame(rows, "id long, user_id string, lat double, lon double, date_time timestamp_ntz")
    got = {(r.id_a, r.id_b) for r in close_point_pairs(df).collect()}
    assert got == {(1, 2), (4, 2), (2, 3)}


def _sequence_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(0, 20)}"
        value = None if rnd.random() < 0.3 else rnd.randint(0, 5)
        rows.append((user, rnd.randint(0, 10_000), i, value))
    return rows


def test_lag_over_ranges_equals_window(spark):
    df = spark.createDataFrame(_sequence_rows(3), "user_id string, k long, j int, v int")
    got = lag_over_ranges(df, ["k", "j"], ["v"], ["user_id"], n_ranges=16)
    w = Window.partitionBy("user_id").orderBy("k", "j")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(got.select("user_id", "k", "j", "prev_v").collect()) == \
        sorted(want.select("user_id", "k", "j", "prev_v").collect())
    glob = lag_over_ranges(df, ["k", "j"], ["v"], None, n_ranges=16)
    want_g = df.withColumn("prev_v", F.lag("v").over(Window.orderBy("k", "j")))
    assert sorted(glob.select("k", "j", "prev_v").collect()) == sorted(want_g.select("k", "j", "prev_v").collect())


def test_ffill_over_ranges_equals_window(spark):
    df = spark.createDataFrame(_sequence_rows(5), "user_id string, k long, j int, v int")
    got = ffill_over_ranges(df, ["k", "j"], "v", "filled", ["user_id"], n_ranges=16)
    w = Window.partitionBy("user_id").orderBy("k", "j").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("filled", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.select("user_id", "k", "j", "filled").collect()) == \
        sorted(want.select("user_id", "k", "j", "filled").collect())


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(70)]
    edges = [(a, b) for a, b in edges if a != b] + [("z1", "z2"), ("z2", "z3"), ("z3", "z1")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {x for e in edges for x in e}:
        members.setdefault(find(node), []).append(node)
    want = {n: min(ms) for ms in members.values() for n in ms}
    got = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert {r.node: r.label for r in got.collect()} == want


def test_earliest_reach_matches_event_replay(spark):
    rnd = random.Random(5)
    users = [f"u{i}" for i in range(12)]
    enc = []
    for _ in range(60):
        u, v = rnd.sample(users, 2)
        enc.append((u, v, T0 + dt.timedelta(minutes=rnd.randint(0, 50))))
    # Replay encounters in time order; equal times are repeated until stable.
    reached = {"u0": None}
    for t in sorted({e for _, _, e in enc}):
        changed = True
        while changed:
            changed = False
            for u, v, e in enc:
                if e != t:
                    continue
                for a, b in ((u, v), (v, u)):
                    if a in reached and b not in reached:
                        reached[b] = e
                        changed = True
    want = {u: t for u, t in reached.items() if u != "u0"}
    got = earliest_reach(spark.createDataFrame(enc, "u string, v string, e timestamp_ntz"), "u0")
    assert {r.user_id: r.reached_at for r in got.collect()} == want


def test_distinct_estimates_stay_close(spark):
    """Small groups are exact, large ones within 5%."""
    from trackwise.operators.density import _distinct_estimate
    sizes = {1: 1, 2: 7, 3: 120, 4: 5000}
    df = spark.createDataFrame([(g, f"{g}-{i}") for g, n in sizes.items() for i in range(n)], "g int, user_id string")
    got = {r.g: r.n for r in df.groupBy("g").agg(_distinct_estimate("user_id").alias("n")).collect()}
    assert [got[1], got[2], got[3]] == [1, 7, 120] and abs(got[4] - 5000) <= 250
