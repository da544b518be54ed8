"""Hand-computed cases for the analyses and the raw-delivery ingest."""

from __future__ import annotations

import datetime as dt

import pytest

from trackwise.operators import motion, quality, usage
from trackwise.plans import ingest
from trackwise.sources.tables import Delivery

ACT = ("id long, user_id string, transportation_mode string, start_date_time timestamp_ntz, "
       "end_date_time timestamp_ntz")
TP = "id long, activity_id long, lat double, lon double, altitude int, date_days double, date_time timestamp_ntz"
D = dt.datetime


def _acts(spark, rows):
    return spark.createDataFrame(rows, ACT)


def _tps(spark, rows):
    return spark.createDataFrame([(i, a, float(la), float(lo), al, 0.0, t) for i, a, la, lo, al, t in rows], TP)


def test_altitude_gain_and_cross_activity_variant(spark):
    t = D(2024, 1, 1, 10, 0, 0)
    acts = _acts(spark, [(1, "A", None, t, t), (2, "B", None, t, t)])
    tps = _tps(spark, [(1, 1, 0.0, 0.0, 100, t), (2, 1, 0.0, 0.0, -777, t), (3, 1, 0.0, 0.0, 150, t),
                       (4, 1, 0.0, 0.0, 120, t), (5, 2, 0.0, 0.0, 500, t), (6, 2, 0.0, 0.0, 510, t)])
    got = {r.user_id: round(r.meters_gained, 6) for r in motion.top_altitude_gain(acts, tps).collect()}
    assert got == {"A": 15.24, "B": 3.048}
    got = {r.user_id: round(r.meters_gained, 6) for r in motion.top_altitude_gain_compat(acts, tps).collect()}
    assert got == {"A": 15.24, "B": 118.872}


def _walk(spark):
    """One user walking 0.01 degree steps; activities on days 1, 2, 1, 3 with 1, 1, 1, 3 segments."""
    days = [(1, 1), (2, 2), (3, 1), (4, 3)]
    segs = {1: 1, 2: 1, 3: 1, 4: 3}
    acts, tps, pid = [], [], 0
    for aid, day in days:
        t = D(2024, 3, day, 8, 0, 0)
        acts.append((aid, "w", "walk", t, t))
        for k in range(segs[aid] + 1):
            pid += 1
            tps.append((pid, aid, 10.0 + 0.01 * k, 20.0, 0, t + dt.timedelta(seconds=k)))
    return _acts(spark, acts), _tps(spark, tps)


def test_longest_daily_distance_calendar_days_and_runs(spark):
    acts, tps = _walk(spark)
    (row,) = motion.longest_daily_distance(acts, tps).collect()
    assert (row.transportation_mode, row.top_user, round(row.distance_km, 6)) == ("walk", "w", 3.335852)
    (row,) = motion.longest_daily_distance_compat(acts, tps).collect()
    assert round(row.distance_km, 6) == 1.111951


def test_single_day_user_disappears_in_run_variant(spark):
    t = D(2024, 3, 1, 8, 0, 0)
    acts = _acts(spark, [(1, "s", "bus", t, t)])
    tps = _tps(spark, [(1, 1, 10.0, 20.0, 0, t), (2, 1, 10.01, 20.0, 0, t)])
    assert motion.longest_daily_distance(acts, tps).count() == 1
    assert motion.longest_daily_distance_compat(acts, tps).count() == 0


def test_invalid_activities_threshold(spark):
    t = D(2024, 1, 1, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    acts = _acts(spark, [(1, "u", None, t, t), (2, "u", None, t, t), (3, "u", None, t, t)])
    tps = _tps(spark, [(1, 1, 0, 0, 0, t), (2, 1, 0, 0, 0, t + 300 * s),
                       (3, 2, 0, 0, 0, t), (4, 2, 0, 0, 0, t + 301 * s), (5, 2, 0, 0, 0, t + 701 * s),
                       (6, 3, 0, 0, 0, t), (7, 3, 0, 0, 0, t - 600 * s)])
    assert [tuple(r) for r in quality.invalid_activities(acts, tps).collect()] == [("u", 1)]


def test_activity_level_rules(spark):
    t1, t2 = D(2024, 1, 30, 23, 0, 0), D(2024, 1, 31, 1, 0, 0)
    t3, t4 = D(2024, 1, 31, 23, 0, 0), D(2024, 2, 1, 1, 0, 0)
    users = spark.createDataFrame([("001", True), ("002", True), ("003", False)], "id string, has_labels boolean")
    acts = _acts(spark, [(1, "001", "walk", t1, t2), (2, "001", "bus", t3, t4), (3, "001", None, t1, t1),
                         (4, "001", None, t1, t1), (5, "002", "Bus", t1, t1), (6, "002", "walk", t1, t1),
                         (7, "003", None, t1, t1)])
    assert sorted(r.activity_id for r in usage.overnight_activities(acts).collect()) == [1, 2]
    assert sorted(r.activity_id for r in usage.overnight_activities(acts, compat=True).collect()) == [1]
    assert sorted(r.user_id for r in usage.users_by_mode(acts).collect()) == ["001", "002"]
    variety = {r.user_id: r.n_modes for r in usage.top_users_by_mode_variety(acts).collect()}
    assert variety == {"001": 2, "002": 2, "003": 0}
    dups = quality.duplicate_activities(acts).collect()
    assert [(r.user_id, r.transportation_mode, r.n) for r in dups] == [("001", None, 2)]
    top = usage.top_users_by_activities(acts, n=1).collect()
    assert [(r.user_id, r.n_activities) for r in top] == [("001", 4)]
    modes = {r.user_id: r.most_used_transportation_mode for r in usage.most_used_mode(users, acts).collect()}
    assert modes == {"001": "bus", "002": "Bus"}


def test_points_per_user_leave_out_users_without_points(spark):
    t = D(2024, 1, 1)
    acts = _acts(spark, [(1, "a", None, t, t), (2, "b", None, t, t), (3, "c", None, t, t)])
    tps = _tps(spark, [(i, 1, 0, 0, 0, t) for i in range(2)] + [(10 + i, 2, 0, 0, 0, t) for i in range(5)])
    (row,) = usage.trackpoints_per_user_stats(acts, tps).collect()
    assert (row.min_points, row.max_points, row.avg_points) == (2, 5, 3.5)


HEADER = ["Track log", "Datum WGS84", "Altitude is in feet", "Reserved 3", "0,2,255,Track,0,0,2,8421376", "0"]


def _file(user, path, points, received=D(2024, 6, 1), crlf=False):
    end = "\r" if crlf else ""
    lines = HEADER + points
    return [(user, path, i + 1, line + end, received) for i, line in enumerate(lines)]


def _pt(t: str, alt="100", lat="39.9", lon="116.3"):
    d, h = t.split(" ")
    return f"{lat},{lon},0,{alt},45322.5,{d},{h}"


def _delivery(spark, files, labels, listed, folders):
    return Delivery(
        spark.createDataFrame([(f,) for f in folders], "user_dir string"),
        spark.createDataFrame([(x,) for x in listed], "line string"),
        spark.createDataFrame(labels, "user_dir string, line_no int, line string"),
        spark.createDataFrame([r for f in files for r in f],
                              "user_dir string, file_path string, line_no int, line string, received_at timestamp_ntz"))


@pytest.fixture(scope="module")
def delivery_plan(spark):
    big = [_pt(f"2024-01-01 10:{i // 60:02d}:{i % 60:02d}") for i in range(2500)]
    files = [
        _file("000", "Trajectory/a.plt", [_pt("2024-01-31 10:05:00", "12.5"), _pt("2024-01-31 10:00:00", "-12.5"),
                                          _pt("2024-01-31 10:03:00")]),
        _file("000", "Trajectory/b.plt", [_pt("2024-01-31 11:00:00"), _pt("2024-01-31 11:10:00")], crlf=True),
        _file("000", "Trajectory/c.PLT", [_pt("2024-01-31 12:00:00")]),
        _file("000", "Trajectory/d_plt", [_pt("2024-01-31 13:00:00"), _pt("2024-01-31 13:10:01")]),
        _file("000", "Trajectory/full.plt", big),
        _file("000", "Trajectory/over.plt", big + [_pt("2024-01-01 11:00:00")]),
        _file("000", "Trajectory/header.plt", []),
        _file("000", "Trajectory/six.plt", [_pt("2024-01-31 14:00:00"), "39.9,116.3,0,100,45322.5,2024-01-31"]),
        _file("001", "Trajectory/e.plt", [_pt("2024-02-01 09:00:00"), _pt("2024-02-01 09:30:00")]),
    ]
    # Label files: line 1 is a header; "walk" and "bus" both match b.plt exactly.
    labels = [("000", 1, "Start Time\tEnd Time\tTransportation Mode"),
              ("000", 2, "2024/01/31 11:00:00\t2024/01/31 11:10:00\twalk"),
              ("000", 3, " 2024/01/31 11:00:00   2024/01/31 11:10:00   bus\r"),
              ("000", 4, "2024/01/31 13:00:00\t2024/01/31 13:10:00\tcar"),
              ("001", 1, "Start Time\tEnd Time\tTransportation Mode"),
              ("001", 2, "2024/02/01 09:00:00\t2024/02/01 09:30:00\ttrain")]
    d = _delivery(spark, files, labels, ["000\r", "", "000", "009"], ["000", "001", "empty"])
    return ingest.plan_ingest(d)


def test_file_statuses(delivery_plan):
    got = {r.file_path.split("/")[-1]: (r.status, r.n_data_lines, r.first_bad_line)
           for r in delivery_plan.files.collect()}
    assert got == {"a.plt": ("kept", 3, None), "b.plt": ("kept", 2, None), "c.PLT": ("not_plt", 1, None),
                   "d_plt": ("kept", 2, None), "full.plt": ("kept", 2500, None),
                   "over.plt": ("too_many_points", 2501, None), "header.plt": ("no_points", 0, None),
                   "six.plt": ("bad_line", 2, 8), "e.plt": ("kept", 2, None)}


def test_bounds_altitude_and_labels(delivery_plan):
    acts = {r.file_path.split("/")[-1]: r for r in delivery_plan.activities.collect()}
    a = acts["a.plt"]
    assert (a.start_date_time, a.end_date_time) == (D(2024, 1, 31, 10, 5), D(2024, 1, 31, 10, 3))
    assert acts["b.plt"].transportation_mode == "walk"
    assert acts["d_plt"].transportation_mode is None          # label ends one second early
    assert acts["e.plt"].transportation_mode is None          # user 001 is not listed
    pts = delivery_plan.points.filter("file_path = 'Trajectory/a.plt'").orderBy("seq").collect()
    assert [p.altitude for p in pts] == [13, -13, 100]
    assert [p.seq for p in pts] == [0, 1, 2]
    ids = {r.activity_id for r in delivery_plan.activities.collect()}
    assert len(ids) == len(acts) == 5


def test_users_from_folders(delivery_plan):
    got = {r.user_id: r.has_labels for r in delivery_plan.users.collect()}
    assert got == {"000": True, "001": False, "empty": False}
