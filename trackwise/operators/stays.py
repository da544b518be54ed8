"""Places where people stopped, and points that imply impossible speeds.

Stay points follow the usual anchor rule for GPS trajectories: starting from
an anchor point, extend while the next points stay within ``dist_m`` of the
anchor; if the extended stretch lasts at least ``min_seconds`` it is a stay
(mean position, arrival and leave times) and the scan continues after it,
otherwise the anchor moves one point on.  The rule is sequential, so it runs
per activity with ``applyInPandas``: Spark shuffles points by activity, and
each Python call sees one activity (a few thousand points at most), never a
whole user or table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import EARTH_RADIUS_M
from trackwise.functions.timeutil import epoch_seconds
from trackwise.operators.motion import point_steps

STAY_SCHEMA = ("activity_id long, stay_no int, lat double, lon double, arrival_time timestamp_ntz, "
               "leave_time timestamp_ntz, n_points long, duration_seconds long, start_lat double, start_lon double")
LOOK_AHEAD = 64


def _haversine_m(lat0: float, lon0: float, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p0, p = np.radians(lat0), np.radians(lat)
    h = np.sin((p - p0) * 0.5) ** 2 + np.cos(p0) * np.cos(p) * np.sin((np.radians(lon) - np.radians(lon0)) * 0.5) ** 2
    return 2.0 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _stretch_end(lat: np.ndarray, lon: np.ndarray, start: int, dist_m: float) -> int:
    """One past the last point of the unbroken stretch within ``dist_m`` of ``start``.

    Looks ahead in steps that double, so the work follows the stretch's length
    and not the rest of the track.
    """
    at, step = start + 1, LOOK_AHEAD
    while at < len(lat):
        beyond = np.flatnonzero(_haversine_m(lat[start], lon[start], lat[at:at + step], lon[at:at + step]) > dist_m)
        if len(beyond):
            return at + int(beyond[0])
        at, step = at + step, 2 * step
    return len(lat)


def detect_stays(pdf: pd.DataFrame, dist_m: float, min_seconds: int) -> pd.DataFrame:
    """Stays of one activity's points (ordered by id) under the anchor rule."""
    pdf = pdf.sort_values("id", kind="stable")
    lat, lon = pdf["lat"].to_numpy(), pdf["lon"].to_numpy()
    secs = pdf["s"].to_numpy()
    times = pdf["date_time"].to_numpy()
    n, i, out = len(pdf), 0, []
    while i < n:
        j = _stretch_end(lat, lon, i, dist_m)
        if j - 1 > i and secs[j - 1] - secs[i] >= min_seconds:
            out.append((int(pdf["activity_id"].iloc[0]), len(out), float(lat[i:j].mean()), float(lon[i:j].mean()),
                        times[i], times[j - 1], j - i, int(secs[j - 1] - secs[i]), lat[i], lon[i]))
            i = j
        else:
            i += 1
    return pd.DataFrame(out, columns=["activity_id", "stay_no", "lat", "lon", "arrival_time", "leave_time",
                                      "n_points", "duration_seconds", "start_lat", "start_lon"])


def activity_stays(trackpoints: DataFrame, dist_m: float = 200.0, min_seconds: int = 1200) -> DataFrame:
    """Stays of every activity that has points, without the activity's user."""
    pts = trackpoints.select("id", "activity_id", "lat", "lon", "date_time",
                             epoch_seconds("date_time").alias("s"))
    return pts.groupBy("activity_id").applyInPandas(
        lambda pdf: detect_stays(pdf, dist_m, min_seconds), STAY_SCHEMA)


def stay_points(activities: DataFrame, trackpoints: DataFrame, dist_m: float = 200.0,
                min_seconds: int = 1200) -> DataFrame:
    """Stays of every activity with the activity's user and mode."""
    stays = activity_stays(trackpoints, dist_m, min_seconds)
    owner = activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")
    return stays.join(owner, "activity_id").select(
        "user_id", "activity_id", "transportation_mode", F.col("stay_no").cast("int"), "lat", "lon",
        "arrival_time", "leave_time", "n_points", "duration_seconds")


def speed_outliers(activities: DataFrame, trackpoints: DataFrame, max_kmh: float = 300.0,
                   max_kmh_airplane: float = 1200.0) -> DataFrame:
    """Points whose step from the previous point implies more than the speed limit.

    The limit is ``max_kmh_airplane`` for airplane activities and ``max_kmh``
    otherwise; steps of zero or negative seconds are not judged.
    """
    steps = (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
             .filter(F.col("step_seconds") > 0)
             .withColumn("speed_kmh", F.col("distance_km") / F.col("step_seconds") * 3600.0))
    owner = activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")
    limit = F.when(F.lower("transportation_mode") == "airplane", F.lit(max_kmh_airplane)).otherwise(F.lit(max_kmh))
    return (steps.join(owner, "activity_id").filter(F.col("speed_kmh") > limit)
            .select("activity_id", "id", "user_id", "transportation_mode", "prev_time", "date_time",
                    "distance_km", "step_seconds", "speed_kmh"))


SPEED_OUTLIERS_SQL = """
WITH p AS (
  SELECT id, activity_id, date_time, lag(date_time) OVER w AS prev_time,
         2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(lag(lat) OVER w)) * 0.5), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
             * pow(sin((radians(lon) - radians(lag(lon) OVER w)) * 0.5), 2)))) AS distance_km
  FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
s AS (SELECT *, date_diff('second', prev_time, date_time) AS step_seconds FROM p)
SELECT s.activity_id, s.id, a.user_id, a.transportation_mode, s.prev_time, s.date_time, s.distance_km,
       s.step_seconds, s.distance_km / s.step_seconds * 3600.0 AS speed_kmh
FROM s JOIN activity a ON a.id = s.activity_id
WHERE s.step_seconds > 0
  AND s.distance_km / s.step_seconds * 3600.0 >
      CASE WHEN lower(a.transportation_mode) = 'airplane' THEN 1200.0 ELSE 300.0 END
"""


def mode_speed_profile(activities: DataFrame, trackpoints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per lower-cased mode: segments with a forward step, and their median and p90 speed.

    Speeds are km/h of steps with a positive duration; NULL modes form their
    own group.  Percentiles are approximate (rank error about 1/``accuracy``)
    with fixed-size state per mode.
    """
    steps = (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
             .filter(F.col("step_seconds") > 0)
             .select("activity_id", (F.col("distance_km") / F.col("step_seconds") * 3600.0).alias("kmh")))
    owner = activities.select(F.col("id").alias("activity_id"),
                              F.lower("transportation_mode").alias("transportation_mode"))
    return (steps.join(owner, "activity_id")
            .groupBy("transportation_mode")
            .agg(F.count(F.lit(1)).alias("n_segments"),
                 F.percentile_approx("kmh", [0.5, 0.9], accuracy).alias("q"))
            .select("transportation_mode", "n_segments", F.col("q")[0].alias("p50_kmh"),
                    F.col("q")[1].alias("p90_kmh")))
