"""Points with nobody else near them are left out before points are compared."""

from __future__ import annotations

import datetime as dt

from trackwise.operators import proximity


def _points(spark):
    start = dt.datetime(2024, 5, 1, 8, 0)
    # One user walks alone; two others stand 20 m and 10 s apart at each of many places and times.
    alone = [(i, "a", 10.0 + i * 1e-4, 20.0, start + dt.timedelta(seconds=i)) for i in range(500)]
    met = [(1000 + 2 * i + k, "bc"[k], 40.0 + i * 1.3e-3 + k * 1.8e-4, -0.002 * i, start + dt.timedelta(seconds=97 * i + 10 * k))
           for i in range(100) for k in (0, 1)]
    return spark.createDataFrame(alone + met, "id long, user_id string, lat double, lon double, date_time timestamp_ntz")


def test_lone_points_are_not_compared(spark, monkeypatch):
    compared, salted = [], proximity._salted

    def count(home, probe, hot_key_rows):
        compared.append(home.where("owner = 'a'").count() + probe.where("owner = 'a'").count())
        return salted(home, probe, hot_key_rows)

    monkeypatch.setattr(proximity, "_salted", count)
    points = _points(spark)
    expected = [(1000 + 2 * i, 1001 + 2 * i) for i in range(100)]
    assert sorted(tuple(r) for r in proximity.close_point_pairs(points).select("id_a", "id_b").collect()) == expected
    assert compared == [0]
    # The same pairs with points given as probes, and where owners meet at too many keys to leave any out.
    probes = points.where("user_id = 'b'")
    assert sorted(tuple(r) for r in proximity.close_point_pairs(points, probes=probes).select("id_a", "id_b").collect()) == expected
    monkeypatch.setattr(proximity, "BROADCAST_SHARED_KEYS", 0)
    assert sorted(tuple(r) for r in proximity.close_point_pairs(points).select("id_a", "id_b").collect()) == expected
