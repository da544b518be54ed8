"""Distances, steps and altitude along trajectories.

Every sequence question is a window ``partitionBy("activity_id")
.orderBy("id")``.  Activities hold at most a few thousand points, so these
windows never meet a skewed partition, and a later join to the activity table
on ``activity_id`` reuses the window's hash partitioning instead of shuffling
the points again.  Per-activity (or per activity and day) partial results are
computed before joining to activities so the join sees one row per activity,
not one per point.

The ``*_SQL`` constants state results in plain SQL for the DuckDB tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackwise.functions.geo import haversine_km
from trackwise.functions.ordered import ffill_over_ranges, lag_over_ranges, range_bounds
from trackwise.functions.timeutil import seconds_between
from trackwise.session import ensure_checkpoint_dir

UNKNOWN_ALTITUDE = -777
FEET_TO_METERS = 0.3048



def _by_activity():
    """Points of one activity in id order (built lazily: needs an active session)."""
    return Window.partitionBy("activity_id").orderBy("id")


def point_steps(trackpoints: DataFrame) -> DataFrame:
    """Track points with the previous point of the same activity (by id).

    Adds ``prev_time``, ``step_seconds`` (NULL on the first point) and
    ``distance_km`` (NULL on the first point).
    """
    return (trackpoints
            .withColumn("prev_lat", F.lag("lat").over(_by_activity()))
            .withColumn("prev_lon", F.lag("lon").over(_by_activity()))
            .withColumn("prev_time", F.lag("date_time").over(_by_activity()))
            .withColumn("step_seconds", seconds_between("prev_time", "date_time"))
            .withColumn("distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon")))


def segment_distances(trackpoints: DataFrame) -> DataFrame:
    """Great-circle km of each step between consecutive points of an activity."""
    return (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
            .filter(F.col("prev_time").isNotNull())
            .select("activity_id", "id", "date_time", "distance_km"))


# DuckDB SQL for the haversine distance between (lat1, lon1) and (lat, lon).
_HAV_SQL = ("2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(plat)) * 0.5), 2)"
            " + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) * 0.5), 2))))")

SEGMENTS_CTE = f"""
seg AS (
  SELECT activity_id, id, date_time, {_HAV_SQL} AS distance_km
  FROM (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(date_time) OVER w AS ptime
        FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id))
  WHERE ptime IS NOT NULL)
"""

SEGMENT_DISTANCES_SQL = f"WITH {SEGMENTS_CTE} SELECT * FROM seg"


def _activity_owner(activities: DataFrame) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")


def _daily_by_activity(trackpoints: DataFrame) -> DataFrame:
    """``(activity_id, day, km, n_segments)``: segments summed per activity and day."""
    return (segment_distances(trackpoints)
            .groupBy("activity_id", F.to_date("date_time").alias("day"))
            .agg(F.sum("distance_km").alias("km"), F.count(F.lit(1)).alias("n_segments")))


def daily_distance(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Kilometres and segments per (user, calendar day, mode); NULL mode kept."""
    return (_daily_by_activity(trackpoints).join(_activity_owner(activities), "activity_id")
            .groupBy("user_id", "day", "transportation_mode")
            .agg(F.sum("km").cast("double").alias("distance_km"),
                 F.sum("n_segments").cast("long").alias("n_segments")))


DAILY_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT a.user_id, CAST(s.date_time AS DATE) AS day, a.transportation_mode,
       sum(s.distance_km) AS distance_km, count(*) AS n_segments
FROM seg s JOIN activity a ON a.id = s.activity_id GROUP BY 1, 2, 3
"""


def _user_mode_day(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Daily km per (user, exact non-NULL mode, day)."""
    labelled = _activity_owner(activities).filter(F.col("transportation_mode").isNotNull())
    # Points of unlabelled activities go before the window shuffles and sorts them.
    points = trackpoints.join(labelled.select("activity_id"), "activity_id", "left_semi")
    return (_daily_by_activity(points).join(labelled, "activity_id")
            .groupBy("user_id", "transportation_mode", "day")
            .agg(F.sum("km").alias("km")))


def _top_per_mode(df: DataFrame, value: str) -> DataFrame:
    """Per mode, the largest ``value`` and its user; ties to the smaller user.

    ``min(struct(-value, user_id))`` is an ordinary aggregate with partial
    aggregation, so a mode used by many users is not funnelled into one task.
    """
    best = df.groupBy("transportation_mode").agg(
        F.min(F.struct((-F.col(value)).alias("neg"), F.col("user_id"))).alias("b"))
    return best.select("transportation_mode", F.col("b.user_id").alias("top_user"),
                       (-F.col("b.neg")).cast("double").alias("distance_km"))


def longest_daily_distance(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """For each mode, the user with the largest one-day distance in that mode."""
    return _top_per_mode(_user_mode_day(activities, trackpoints), "km")


LONGEST_DAILY_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTE},
d AS (SELECT a.user_id, a.transportation_mode, CAST(s.date_time AS DATE) AS day,
             sum(s.distance_km) AS km
      FROM seg s JOIN activity a ON a.id = s.activity_id
      WHERE a.transportation_mode IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY transportation_mode ORDER BY km DESC, user_id) AS rk FROM d)
SELECT transportation_mode, user_id AS top_user, km AS distance_km FROM r WHERE rk = 1
"""


def user_mode_distance(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per (user, exact mode): total km, active days and best one-day km."""
    return (_user_mode_day(activities, trackpoints)
            .groupBy("user_id", "transportation_mode")
            .agg(F.sum("km").cast("double").alias("distance_km"),
                 F.count(F.lit(1)).cast("long").alias("n_days"),
                 F.max("km").cast("double").alias("best_day_km")))


USER_MODE_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTE},
d AS (SELECT a.user_id, a.transportation_mode, CAST(s.date_time AS DATE) AS day,
             sum(s.distance_km) AS km
      FROM seg s JOIN activity a ON a.id = s.activity_id
      WHERE a.transportation_mode IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, transportation_mode, sum(km) AS distance_km, count(*) AS n_days,
       max(km) AS best_day_km FROM d GROUP BY 1, 2
"""


def longest_daily_distance_compat(activities: DataFrame, trackpoints: DataFrame,
                                  n_ranges: int = 256, min_rows_per_range: int = 100_000) -> DataFrame:
    """Longest daily distance with days taken as runs of equal dates.

    Each user's segments are read in (activity_id, id) order across
    activities and modes; a run is a maximal stretch of one date, a date seen
    again starts a new run, and each user's last run is dropped.

    Plan: runs inside an activity come from the per-activity window; the
    activity-level pieces are then linked across each user's activities with
    range-split lag and forward fill, so a heavy user's sequence is processed
    by many tasks rather than one.
    """
    labelled = _activity_owner(activities).filter(F.col("transportation_mode").isNotNull())
    seg = (segment_distances(trackpoints)
           .join(labelled.select("activity_id"), "activity_id", "left_semi")
           .withColumn("day", F.to_date("date_time")))
    w = Window.partitionBy("activity_id").orderBy("id")
    seg = (seg.withColumn("prev_day", F.lag("day").over(w))
           .withColumn("new_piece", F.when(F.col("prev_day").isNull() | (F.col("prev_day") != F.col("day")), 1)
                       .otherwise(0))
           .withColumn("piece", F.sum("new_piece").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    # One row per (activity, run of a date): far smaller than the points.  It
    # feeds several stitching steps, so it is checkpointed once to the shared
    # folder instead of being recomputed from the points by each of them.
    ensure_checkpoint_dir(activities.sparkSession)
    pieces = (seg.groupBy("activity_id", "piece")
              .agg(F.first("day").alias("day"), F.sum("distance_km").alias("km"))
              .join(labelled, "activity_id")
              .checkpoint())
    bounds = range_bounds(labelled.select("activity_id"), "activity_id", n_ranges,
                          min_rows_per_range=min_rows_per_range)
    linked = lag_over_ranges(pieces, ["activity_id", "piece"], ["day"], ["user_id"], bounds=bounds)
    starts = linked.withColumn(
        "run_start", F.when(F.col("prev_day").isNull() | (F.col("prev_day") != F.col("day")),
                            F.struct("activity_id", "piece")))
    runs = ffill_over_ranges(starts, ["activity_id", "piece"], "run_start", "run", ["user_id"], bounds=bounds)
    last_run = runs.groupBy("user_id").agg(F.max("run").alias("last_run"))
    kept = (runs.join(last_run, "user_id").filter(F.col("run") != F.col("last_run"))
            .groupBy("user_id", "run", "transportation_mode").agg(F.sum("km").alias("km")))
    return _top_per_mode(kept, "km")


LONGEST_DAILY_DISTANCE_COMPAT_SQL = f"""
WITH {SEGMENTS_CTE},
s AS (SELECT a.user_id, s.activity_id, s.id, a.transportation_mode, CAST(s.date_time AS DATE) AS day,
             s.distance_km
      FROM seg s JOIN activity a ON a.id = s.activity_id WHERE a.transportation_mode IS NOT NULL),
r AS (SELECT *, CASE WHEN lag(day) OVER (PARTITION BY user_id ORDER BY activity_id, id) = day
                     THEN 0 ELSE 1 END AS st FROM s),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY activity_id, id ROWS UNBOUNDED PRECEDING) AS run
      FROM r),
m AS (SELECT user_id, max(run) AS last_run FROM g GROUP BY 1),
k AS (SELECT g.user_id, g.run, g.transportation_mode, sum(g.distance_km) AS km
      FROM g JOIN m ON m.user_id = g.user_id WHERE g.run < m.last_run GROUP BY 1, 2, 3),
x AS (SELECT *, row_number() OVER (PARTITION BY transportation_mode ORDER BY km DESC, user_id) AS rk FROM k)
SELECT transportation_mode, user_id AS top_user, km AS distance_km FROM x WHERE rk = 1
"""


def top_users_by_distance(activities: DataFrame, trackpoints: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` users with the largest total segment length."""
    per_act = segment_distances(trackpoints).groupBy("activity_id").agg(F.sum("distance_km").alias("km"))
    return (per_act.join(_activity_owner(activities), "activity_id")
            .groupBy("user_id").agg(F.sum("km").cast("double").alias("distance_km"))
            .orderBy(F.col("distance_km").desc(), F.col("user_id").asc()).limit(n))


TOP_USERS_BY_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT a.user_id, sum(s.distance_km) AS distance_km FROM seg s JOIN activity a ON a.id = s.activity_id
GROUP BY a.user_id ORDER BY distance_km DESC, user_id LIMIT 15
"""


def _altitude_rises(trackpoints: DataFrame) -> DataFrame:
    """Known-altitude points with ``rise``: altitude minus the previous known one."""
    known = trackpoints.filter(F.col("altitude") != UNKNOWN_ALTITUDE) \
        .select("id", "activity_id", "altitude")
    return known.withColumn("rise", F.col("altitude") - F.lag("altitude").over(_by_activity()))


def _rank_gain(per_user: DataFrame, n: int) -> DataFrame:
    return (per_user.filter(F.col("feet") > 0)
            .select("user_id", (F.col("feet") * F.lit(FEET_TO_METERS)).cast("double").alias("meters_gained"))
            .orderBy(F.col("meters_gained").desc(), F.col("user_id").asc()).limit(n))


def top_altitude_gain(activities: DataFrame, trackpoints: DataFrame, n: int = 15) -> DataFrame:
    """Users ranked by summed altitude rises within their activities, in metres."""
    owned = trackpoints.join(_activity_owner(activities).select("activity_id"), "activity_id", "left_semi")
    per_act = (_altitude_rises(owned).filter(F.col("rise") > 0)
               .groupBy("activity_id").agg(F.sum("rise").alias("feet")))
    per_user = (per_act.join(_activity_owner(activities), "activity_id")
                .groupBy("user_id").agg(F.sum("feet").alias("feet")))
    return _rank_gain(per_user, n)


TOP_ALTITUDE_GAIN_SQL = """
WITH k AS (SELECT t.id, t.activity_id, t.altitude, a.user_id FROM trackpoint t
           JOIN activity a ON a.id = t.activity_id WHERE t.altitude <> -777),
r AS (SELECT user_id, altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id) AS rise FROM k)
SELECT user_id, sum(rise) * 0.3048 AS meters_gained FROM r WHERE rise > 0
GROUP BY user_id ORDER BY meters_gained DESC, user_id LIMIT 15
"""


def top_altitude_gain_compat(activities: DataFrame, trackpoints: DataFrame, n: int = 15,
                             n_ranges: int = 256, min_rows_per_range: int = 100_000) -> DataFrame:
    """Altitude ranking whose previous point runs across activities and users.

    Known-altitude points of matching activities form one sequence ordered by
    (activity_id, id).  Inside an activity this is the ordinary lag; at each
    activity boundary the rise from the previous activity's last known
    altitude is credited to the later activity's user.  The boundary lag runs
    over one row per activity, split into quantile ranges of activity_id.
    """
    owner = _activity_owner(activities)
    owned = trackpoints.join(owner.select("activity_id"), "activity_id", "left_semi")
    per_act = (_altitude_rises(owned)
               .groupBy("activity_id")
               .agg(F.sum(F.when(F.col("rise") > 0, F.col("rise")).otherwise(0)).alias("inner_feet"),
                    F.min_by("altitude", "id").alias("first_alt"),
                    F.max_by("altitude", "id").alias("last_alt")))
    ensure_checkpoint_dir(activities.sparkSession)
    per_act = per_act.checkpoint()
    bounds = range_bounds(owner.select("activity_id"), "activity_id", n_ranges,
                          min_rows_per_range=min_rows_per_range)
    linked = lag_over_ranges(per_act, ["activity_id"], ["last_alt"], None, bounds=bounds)
    boundary = F.col("first_alt") - F.col("prev_last_alt")
    per_act = linked.withColumn(
        "feet", F.col("inner_feet") + F.when(boundary > 0, boundary).otherwise(0))
    per_user = (per_act.join(owner, "activity_id")
                .groupBy("user_id").agg(F.sum("feet").alias("feet")))
    return _rank_gain(per_user, n)


TOP_ALTITUDE_GAIN_COMPAT_SQL = """
WITH k AS (SELECT t.id, t.activity_id, t.altitude, a.user_id FROM trackpoint t
           JOIN activity a ON a.id = t.activity_id WHERE t.altitude <> -777),
r AS (SELECT user_id, altitude - lag(altitude) OVER (ORDER BY activity_id, id) AS rise FROM k)
SELECT user_id, sum(rise) * 0.3048 AS meters_gained FROM r WHERE rise > 0
GROUP BY user_id ORDER BY meters_gained DESC, user_id LIMIT 15
"""


def activity_point_stats(trackpoints: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Per activity with points: count, first/last time, km, largest step, gain, gap."""
    w_prev_known = _by_activity().rowsBetween(Window.unboundedPreceding, -1)
    known_alt = F.when(F.col("altitude") != UNKNOWN_ALTITUDE, F.col("altitude"))
    steps = (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "altitude", "date_time"))
             .withColumn("prev_known", F.last(known_alt, ignorenulls=True).over(w_prev_known))
             .withColumn("rise", known_alt - F.col("prev_known")))
    return steps.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("date_time", "id").alias("first_point_time"),
        F.max_by("date_time", "id").alias("last_point_time"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.max("step_seconds").alias("max_step_seconds"),
        F.sum(F.when(F.col("step_seconds") > 0, F.col("step_seconds")).otherwise(0)).alias("moving_seconds"),
        (F.coalesce(F.sum(F.when(F.col("rise") > 0, F.col("rise"))), F.lit(0)) * F.lit(FEET_TO_METERS))
        .alias("gain_m"),
        F.coalesce(F.max(F.col("step_seconds") > gap_seconds), F.lit(False)).alias("has_gap"))


def activity_summary(activities: DataFrame, trackpoints: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """One row per activity: points, time span, km, largest step, gain, gap flag."""
    stats = activity_point_stats(trackpoints, gap_seconds)
    return (activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")
            .join(stats, "activity_id", "left")
            .select("activity_id", "user_id", "transportation_mode",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    "first_point_time", "last_point_time",
                    F.coalesce("distance_km", F.lit(0.0)).cast("double").alias("distance_km"),
                    F.col("max_step_seconds").cast("long").alias("max_step_seconds"),
                    F.coalesce("gain_m", F.lit(0.0)).cast("double").alias("gain_m"),
                    F.coalesce("has_gap", F.lit(False)).alias("has_gap")))


ACTIVITY_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(date_time) OVER w AS ptime
  FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
s AS (
  SELECT activity_id, count(*) AS n_points, arg_min(date_time, id) AS first_point_time,
         arg_max(date_time, id) AS last_point_time,
         coalesce(sum(CASE WHEN ptime IS NOT NULL THEN {_HAV_SQL} END), 0) AS distance_km,
         max(date_diff('second', ptime, date_time)) AS max_step_seconds,
         coalesce(bool_or(date_diff('second', ptime, date_time) > 300), false) AS has_gap
  FROM p GROUP BY activity_id),
g AS (
  SELECT activity_id, sum(CASE WHEN rise > 0 THEN rise ELSE 0 END) * 0.3048 AS gain_m
  FROM (SELECT activity_id, altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id) AS rise
        FROM trackpoint WHERE altitude <> -777) GROUP BY activity_id)
SELECT a.id AS activity_id, a.user_id, a.transportation_mode, coalesce(s.n_points, 0) AS n_points,
       s.first_point_time, s.last_point_time, coalesce(s.distance_km, 0.0) AS distance_km,
       s.max_step_seconds, coalesce(g.gain_m, 0.0)::DOUBLE AS gain_m, coalesce(s.has_gap, false) AS has_gap
FROM activity a LEFT JOIN s ON s.activity_id = a.id LEFT JOIN g ON g.activity_id = a.id
"""


def user_summary(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """One row per user with activity, point and distance totals and time range."""
    per_act = activity_point_stats(trackpoints).select(
        "activity_id", F.col("n_points").alias("n"), F.col("distance_km").alias("km"))
    acts = (activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode",
                              "start_date_time", "end_date_time")
            .join(per_act, "activity_id", "left"))
    per_user = acts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.sum("n").alias("n_points"),
        F.sum("km").alias("distance_km"),
        F.count_distinct(F.lower("transportation_mode")).alias("n_modes"),
        F.min("start_date_time").alias("first_start"),
        F.max("end_date_time").alias("last_end"))
    return (users.select(F.col("id").alias("user_id"), "has_labels")
            .join(per_user, "user_id", "left")
            .select("user_id", "has_labels",
                    F.coalesce("n_activities", F.lit(0)).cast("long").alias("n_activities"),
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("distance_km", F.lit(0.0)).cast("double").alias("distance_km"),
                    F.coalesce("n_modes", F.lit(0)).cast("long").alias("n_modes"),
                    "first_start", "last_end"))


USER_SUMMARY_SQL = f"""
WITH {SEGMENTS_CTE},
km AS (SELECT activity_id, sum(distance_km) AS km FROM seg GROUP BY 1),
np AS (SELECT activity_id, count(*) AS n FROM trackpoint GROUP BY 1),
pu AS (SELECT a.user_id, count(*) AS n_activities, coalesce(sum(np.n), 0) AS n_points,
              coalesce(sum(km.km), 0.0) AS distance_km,
              count(DISTINCT lower(a.transportation_mode)) AS n_modes,
              min(a.start_date_time) AS first_start, max(a.end_date_time) AS last_end
       FROM activity a LEFT JOIN km ON km.activity_id = a.id LEFT JOIN np ON np.activity_id = a.id
       GROUP BY a.user_id)
SELECT u.id AS user_id, u.has_labels, coalesce(pu.n_activities, 0) AS n_activities,
       coalesce(pu.n_points, 0) AS n_points, coalesce(pu.distance_km, 0.0) AS distance_km,
       coalesce(pu.n_modes, 0) AS n_modes, pu.first_start, pu.last_end
FROM gps_user u LEFT JOIN pu ON pu.user_id = u.id
"""


def mode_distance_totals(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per lower-cased mode: km, activities, users, moving hours and mean speed."""
    stats = activity_point_stats(trackpoints).select("activity_id", "distance_km", "moving_seconds")
    acts = (activities.select(F.col("id").alias("activity_id"), "user_id",
                              F.lower("transportation_mode").alias("transportation_mode"))
            .join(stats, "activity_id", "left"))
    out = acts.groupBy("transportation_mode").agg(
        F.count(F.lit(1)).cast("long").alias("n_activities"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).cast("double").alias("distance_km"),
        (F.coalesce(F.sum("moving_seconds"), F.lit(0)) / F.lit(3600.0)).cast("double").alias("moving_hours"))
    return out.withColumn("mean_speed_kmh", F.when(F.col("moving_hours") > 0,
                                                   F.col("distance_km") / F.col("moving_hours")))


MODE_DISTANCE_TOTALS_SQL = f"""
WITH p AS (
  SELECT activity_id, date_diff('second', ptime, date_time) AS step,
         CASE WHEN ptime IS NOT NULL THEN {_HAV_SQL} END AS km
  FROM (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(date_time) OVER w AS ptime
        FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id))),
s AS (SELECT activity_id, sum(km) AS km, sum(CASE WHEN step > 0 THEN step ELSE 0 END) AS mv
      FROM p GROUP BY 1)
SELECT lower(a.transportation_mode) AS transportation_mode, count(*) AS n_activities,
       count(DISTINCT a.user_id) AS n_users, coalesce(sum(s.km), 0.0) AS distance_km,
       coalesce(sum(s.mv), 0) / 3600.0 AS moving_hours,
       CASE WHEN coalesce(sum(s.mv), 0) > 0 THEN coalesce(sum(s.km), 0.0) / (sum(s.mv) / 3600.0) END
         AS mean_speed_kmh
FROM activity a LEFT JOIN s ON s.activity_id = a.id GROUP BY 1
"""
