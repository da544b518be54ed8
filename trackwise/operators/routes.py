"""Activities that follow the same route.

One activity strays from another by the largest distance from any of its
points to the nearest point of the other.  Two share a route if neither strays
too far.  Their outermost positions along every axis then lie as close
together, so tracks are first matched by the corners of their bounding boxes in
Earth-centred coordinates: an equi-join on small cells, which leaves tracks
that merely share a busy road apart.  Only the pairs that remain are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import EARTH_RADIUS_M, ecef
from trackwise.session import ensure_checkpoint_dir

MAX_APART_M = 100.0
ROWS_AT_ONCE = 256


def _positions(track: bytes) -> tuple[np.ndarray, np.ndarray]:
    lat, lon = np.radians(np.array(track, np.float64)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]).T, np.stack([lat, lon]).T


def _haversine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = np.sin((b[:, 0] - a[:, 0]) / 2) ** 2 + np.cos(a[:, 0]) * np.cos(b[:, 0]) * np.sin((b[:, 1] - a[:, 1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def stray(track: list, other: list, limit: float) -> float:
    """The largest distance in metres from a position of ``track`` to ``other``; stops beyond ``limit``."""
    (points, angles), (others, other_angles) = _positions(track), _positions(other)
    farthest = 0.0
    for start in range(0, len(points), ROWS_AT_ONCE):
        part = points[start:start + ROWS_AT_ONCE]
        square = sum((part[:, None, axis] - others[None, :, axis]) ** 2 for axis in range(3))
        nearest = square.argmin(axis=1)
        farthest = max(farthest, _haversine(angles[start:start + ROWS_AT_ONCE], other_angles[nearest]).max())
        if farthest > limit:
            break
    return farthest


def _measure(batches: Iterator[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apart = []
        for a, b in zip(batch.column("track_a"), batch.column("track_b")):
            a, b = ([(p["lat"], p["lon"]) for p in t.as_py()] for t in (a, b))
            there = 0.0 if a == b else stray(a, b, limit)
            apart.append(there if a == b or there > limit else max(there, stray(b, a, limit)))
        yield pa.RecordBatch.from_arrays([batch.column("activity_a"), batch.column("activity_b"), pa.array(apart, pa.float64())],
                                         ["activity_a", "activity_b", "apart_m"])


def same_route_pairs(trackpoints: DataFrame, max_apart_m: float = MAX_APART_M) -> DataFrame:
    """``(activity_a, activity_b, apart_m)`` for all pairs of which neither strays more than ``max_apart_m``.

    Only positions count: time, order, direction and repeats change nothing.
    """
    ensure_checkpoint_dir(trackpoints.sparkSession)
    axes = ("x", "y", "z")
    points = trackpoints.select("activity_id", "lat", "lon", *(c.alias(a) for a, c in zip(axes, ecef("lat", "lon"))))
    tracks = (points.groupBy("activity_id").agg(
        F.sort_array(F.collect_set(F.struct("lat", "lon"))).alias("track"),
        *(f(a).alias(f"{n}_{a}") for a in axes for n, f in (("min", F.min), ("max", F.max)))).checkpoint())
    corners = [f"{n}_{a}" for a in axes for n in ("min", "max")]
    boxes = tracks.select("activity_id", *corners)
    # A cell is twice as wide as corners may differ, so a partner's corner lies in one of two cells on each axis.
    reach, width = max_apart_m + 0.01, 2 * (max_apart_m + 0.01)
    cell = lambda value: F.floor(value / width)
    near = lambda c: F.array_distinct(F.array(cell(F.col(c) - reach), cell(F.col(c) + reach)))
    home = boxes.select(F.struct(*(cell(F.col(f"min_{a}")).alias(a) for a in axes)).alias("cell"), F.struct("*").alias("a"))
    around = boxes.withColumn("b", F.struct("*"))
    for a in axes:
        around = around.withColumn(a, F.explode(near(f"min_{a}")))
    around = around.select(F.struct(*axes).alias("cell"), "b")
    fits = F.col("a.activity_id") < F.col("b.activity_id")
    for c in corners:
        fits &= F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= reach
    pairs = home.join(around, "cell").where(fits).select(
        F.col("a.activity_id").alias("activity_a"), F.col("b.activity_id").alias("activity_b"))
    side = lambda end: tracks.select(F.col("activity_id").alias(f"activity_{end}"), F.col("track").alias(f"track_{end}"))
    return (pairs.join(side("a"), "activity_a").join(side("b"), "activity_b")
            .mapInArrow(lambda batches: _measure(batches, max_apart_m), "activity_a long, activity_b long, apart_m double")
            .where(F.col("apart_m") <= max_apart_m))


SAME_ROUTE_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT activity_id AS a, lat, lon, radians(lat) AS f, radians(lon) AS l FROM trackpoint),
box AS (SELECT a, min(lat) AS s, max(lat) AS n FROM p GROUP BY a),
pairs AS (SELECT x.a AS a, y.a AS b FROM box x JOIN box y ON x.a <> y.a AND abs(x.s - y.s) < 0.01 AND abs(x.n - y.n) < 0.01),
near AS (
  SELECT pairs.a, pairs.b, p.lat, p.lon,
         min(least(1, pow(sin((q.f - p.f) / 2), 2) + cos(p.f) * cos(q.f) * pow(sin((q.l - p.l) / 2), 2))) AS h
  FROM pairs JOIN p ON p.a = pairs.a JOIN p AS q ON q.a = pairs.b GROUP BY ALL),
strays AS (SELECT a, b, 2 * {EARTH_RADIUS_M} * asin(sqrt(max(h))) AS m FROM near GROUP BY a, b)
SELECT x.a AS activity_a, x.b AS activity_b, greatest(x.m, y.m) AS apart_m
FROM strays x JOIN strays y ON x.a = y.b AND x.b = y.a AND x.a < x.b WHERE greatest(x.m, y.m) <= {MAX_APART_M}
"""
