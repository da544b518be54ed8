"""Tracks thinned to the points that their shape needs.

A track starts as the straight line between its ends.  Wherever the points left
out stray too far from it, the farthest one is put back, which splits the line
in two.  That depends on what was kept before, so each activity (a few thousand
points at most) is thinned in one call; Spark spreads the activities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trackwise.functions.geo import EARTH_RADIUS_M

MAX_OFF_M = 10.0
SIMPLIFIED_SCHEMA = "id long, activity_id long, lat double, lon double, altitude int, date_time timestamp_ntz"


def plane_positions(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Metres east and north of the first position, also across the 180 degree line."""
    turn = lon - lon[0]
    turn = np.where(turn > 180, turn - 360, np.where(turn < -180, turn + 360, turn))
    return np.stack([EARTH_RADIUS_M * np.radians(turn) * np.cos(np.radians(lat[0])),
                     EARTH_RADIUS_M * np.radians(lat - lat[0])], axis=1)


def off_segment(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of each point to the segment, or to its place if both ends coincide."""
    along, rest = end - start, points - start
    square = along @ along
    share = np.clip(rest @ along / square, 0, 1) if square > 0 else np.zeros(len(points))
    return np.hypot(*(rest - share[:, None] * along).T)


def needed_points(lat: np.ndarray, lon: np.ndarray, max_off_m: float) -> np.ndarray:
    """Mask of the points to keep; of equally far points the first is kept."""
    points = plane_positions(lat, lon)
    keep = np.zeros(len(points), bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(points) - 1)]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < 2:
            continue
        off = off_segment(points[start + 1:end], points[start], points[end])
        farthest = int(off.argmax())
        if off[farthest] > max_off_m:
            middle = start + 1 + farthest
            keep[middle] = True
            open_parts += [(start, middle), (middle, end)]
    return keep


def _simplify(track: pd.DataFrame, max_off_m: float) -> pd.DataFrame:
    track = track.sort_values("id")
    return track[needed_points(track["lat"].to_numpy(), track["lon"].to_numpy(), max_off_m)]


def simplify_tracks(trackpoints: DataFrame, max_off_m: float = MAX_OFF_M) -> DataFrame:
    """The track points without those at most ``max_off_m`` metres off the lines between the points kept.

    Points go by id.  The ends of an activity are always kept; time and altitude
    play no part in the choice.
    """
    return (trackpoints.select("id", "activity_id", "lat", "lon", "altitude", "date_time")
            .groupBy("activity_id").applyInPandas(lambda track: _simplify(track, max_off_m), SIMPLIFIED_SCHEMA))
