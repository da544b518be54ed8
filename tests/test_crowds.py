"""Close users in made-up crowds, against comparing all points."""

from __future__ import annotations

import datetime as dt
import math
import random
import time

from trackwise.operators import proximity

START = dt.datetime(2024, 3, 1, 12)


def tables(spark, rows):
    points = spark.createDataFrame([(i, i, la, lo, START + dt.timedelta(seconds=s)) for i, (_, la, lo, s) in enumerate(rows)],
                                   "id long, activity_id long, lat double, lon double, date_time timestamp_ntz")
    return spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "id long, user_id string"), points


def distance(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def test_close_users_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(f"{rng.randrange(150):03d}", 60 + rng.random() * 0.012, 10 + rng.random() * 0.02, rng.randrange(600)) for _ in range(400)]
    rows += [(f"c{u % 30}", 60.02, 10.0, u % 40) for u in range(60)] + [("alone", 61.0, 10.0, 5), ("alone", 61.0, 10.0, 6)]
    want = {a[0] for a in rows for b in rows if a[0] != b[0] and abs(a[3] - b[3]) <= 30 and distance(a, b) <= 50}
    got = [r.user_id for r in proximity.close_users(*tables(spark, rows)).collect()]
    assert set(got) == want and len(got) == len(want) and "alone" not in want and len(want) < 181


def test_crowd_is_not_compared_point_by_point(spark):
    rows = [(f"{u:05d}", 60.0, 10.0, 3) for u in range(30_000)]
    crowd = tables(spark, rows)
    began = time.monotonic()
    assert proximity.close_user_count(*crowd).first().n_users == 30_000
    assert time.monotonic() - began < 60  # comparing 450 million pairs takes many minutes
