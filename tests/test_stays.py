"""Stay points against a plain-Python scan; speed outliers against SQL."""

from __future__ import annotations

import datetime as dt
import math

from tests.compare import assert_same
from trackwise.operators import stays
from trackwise.plans import jobs
from trackwise.sources.tables import read_store


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(h, 1.0)))


def _scan(points, dist_m=200.0, min_seconds=1200):
    """Anchor rule over one activity's (lat, lon, time) points in id order."""
    out, i, n = [], 0, len(points)
    while i < n:
        j = i + 1
        while j < n and _hav(points[i][:2], points[j][:2]) <= dist_m:
            j += 1
        if j - 1 > i and (points[j - 1][2] - points[i][2]).total_seconds() >= min_seconds:
            out.append((points[i][2], points[j - 1][2], j - i))
            i = j
        else:
            i += 1
    return out


def test_stay_points_match_scan(spark, sf001):
    s = read_store(spark, sf001)
    got = {}
    for r in stays.stay_points(s.activities, s.trackpoints).collect():
        got.setdefault(r.activity_id, []).append((r.stay_no, r.arrival_time, r.leave_time, r.n_points))
    pts = {}
    for r in s.trackpoints.orderBy("activity_id", "id").collect():
        pts.setdefault(r.activity_id, []).append((r.lat, r.lon, r.date_time))
    want = {a: [(k, *x) for k, x in enumerate(_scan(p))] for a, p in pts.items()}
    want = {a: v for a, v in want.items() if v}
    assert {a: sorted(v) for a, v in got.items()} == want


def test_stay_on_hand_made_track(spark):
    t0 = dt.datetime(2024, 5, 1, 8, 0, 0)
    # Made up for the test: walk, stop 25 minutes within 30 m, walk on.
    rows = [(1, 1, 10.0, 20.0, 0, 0.0, t0), (2, 1, 10.01, 20.0, 0, 0.0, t0 + dt.timedelta(minutes=5))]
    rows += [(3 + k, 1, 10.01 + 0.0001 * (k % 2), 20.0, 0, 0.0, t0 + dt.timedelta(minutes=6 + 5 * k))
             for k in range(6)]
    rows += [(20, 1, 10.05, 20.0, 0, 0.0, t0 + dt.timedelta(minutes=40))]
    tps = spark.createDataFrame(rows, "id long, activity_id long, lat double, lon double, altitude int, "
                                      "date_days double, date_time timestamp_ntz")
    acts = spark.createDataFrame([(1, "u", "walk", t0, t0)], "id long, user_id string, transportation_mode string, "
                                 "start_date_time timestamp_ntz, end_date_time timestamp_ntz")
    (r,) = stays.stay_points(acts, tps).collect()
    assert (r.arrival_time, r.leave_time, r.n_points) == (t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=31), 7)


def test_speed_outliers_match_sql(spark, sf001):
    assert_same(jobs.speed_outliers(spark, sf001), sf001, stays.SPEED_OUTLIERS_SQL)


def test_mode_speed_profile_ranks(spark):
    import os
    import duckdb
    from tests.conftest import data_dir
    root = os.path.join(data_dir(), "sf0.1")
    con = duckdb.connect()
    for t in ("activity", "trackpoint"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    speeds = {}
    sql = stays.SPEED_OUTLIERS_SQL.split("WHERE s.step_seconds > 0")[0] + "WHERE s.step_seconds > 0"
    for mode, kmh in con.execute(f"SELECT lower(transportation_mode), speed_kmh FROM ({sql})").fetchall():
        speeds.setdefault(mode, []).append(kmh)
    got = {r.transportation_mode: r for r in jobs.mode_speed_profile(spark, root).collect()}
    assert set(got) == set(speeds)
    for mode, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[mode].n_segments == n
        for q, v in ((0.5, got[mode].p50_kmh), (0.9, got[mode].p90_kmh)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-9 * max(1.0, abs(x))]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1
