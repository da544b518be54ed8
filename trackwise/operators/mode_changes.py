"""Points inside a recording where someone starts or stops riding.

Each minute of movement is judged by its speed and by how unsteady that speed
is.  A single odd minute, such as a stop at a light, is no change of mode.  All
steps work within an activity, so its points are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.geo import haversine_km
from trackwise.functions.timeutil import seconds_between

WALK_SPEED = 1.8          # metres a second
WALK_ACCELERATION = 0.6   # metres a second, each second


def minute_profiles(trackpoints: DataFrame, walk_speed: float = WALK_SPEED,
                    walk_acceleration: float = WALK_ACCELERATION) -> DataFrame:
    """``(activity_id, minute, profile, id, date_time)``: 'walk' or 'ride', and the point where the minute begins.

    Minutes count the time of steps that go forward in time; other steps are
    left out, and minutes without steps have no row.
    """
    by_id = Window.partitionBy("activity_id").orderBy("id")
    steps = (trackpoints.select("activity_id", "id", F.lag(F.struct("id", "date_time", "lat", "lon")).over(by_id).alias("start"),
                                "date_time", "lat", "lon")
             .select("activity_id", "id", "start", seconds_between("start.date_time", "date_time").alias("seconds"),
                     (haversine_km("start.lat", "start.lon", "lat", "lon") * 1000).alias("metres"))
             .where("seconds > 0")
             .withColumn("speed", F.col("metres") / F.col("seconds")))
    earlier = F.sum("seconds").over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    change = F.abs(F.col("speed") - F.lag("speed").over(by_id)) / F.col("seconds")
    slow = F.sum("metres") / F.sum("seconds") < walk_speed
    return (steps.select("activity_id", "start", "seconds", "metres", F.coalesce(change, F.lit(0.0)).alias("acceleration"),
                         F.floor(F.coalesce(earlier, F.lit(0)) / 60).alias("minute"))
            .groupBy("activity_id", "minute")
            .agg(F.when(slow & (F.avg("acceleration") < walk_acceleration), "walk").otherwise("ride").alias("profile"),
                 F.min("start.id").alias("id"), F.min_by("start.date_time", "start.id").alias("date_time")))


def mode_change_points(trackpoints: DataFrame, walk_speed: float = WALK_SPEED,
                       walk_acceleration: float = WALK_ACCELERATION) -> DataFrame:
    """The points at which an activity turns from walking to riding or back, for at least two minutes."""
    by_minute = Window.partitionBy("activity_id").orderBy("minute")
    new_run = F.coalesce((F.col("profile") != F.lag("profile").over(by_minute)).cast("int"), F.lit(0))
    runs = (minute_profiles(trackpoints, walk_speed, walk_acceleration)
            .withColumn("new_run", new_run)
            .withColumn("run", F.sum("new_run").over(by_minute))
            .groupBy("activity_id", "run")
            .agg(F.count(F.lit(1)).alias("minutes"), F.min("profile").alias("to_profile"), F.min("id").alias("id"),
                 F.min_by("date_time", "id").alias("date_time"))
            .where("minutes > 1"))
    before = F.lag("to_profile").over(Window.partitionBy("activity_id").orderBy("run"))
    return (runs.withColumn("from_profile", before).where("from_profile != to_profile")
            .select("activity_id", "id", "date_time", "from_profile", "to_profile"))


MODE_CHANGE_POINTS_SQL = f"""
WITH p AS (
  SELECT activity_id, id, date_time, lag(id) OVER w AS pid, lag(date_time) OVER w AS ptime,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(lag(lat) OVER w)) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
             * pow(sin((radians(lon) - radians(lag(lon) OVER w)) / 2), 2)))) AS m
  FROM mixed_trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
s AS (SELECT *, date_diff('second', ptime, date_time) AS t FROM p WHERE date_diff('second', ptime, date_time) > 0),
a AS (SELECT *, coalesce(abs(m / t - lag(m / t) OVER w) / t, 0) AS acc, (sum(t) OVER w - t) // 60 AS minute
      FROM s WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
q AS (SELECT activity_id, minute, min(pid) AS pid, arg_min(ptime, pid) AS ptime,
             CASE WHEN sum(m) / sum(t) < {WALK_SPEED} AND avg(acc) < {WALK_ACCELERATION} THEN 'walk' ELSE 'ride' END AS profile
      FROM a GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY minute)
              - row_number() OVER (PARTITION BY activity_id, profile ORDER BY minute) AS island FROM q),
r AS (SELECT activity_id, profile, min(pid) AS id, arg_min(ptime, pid) AS date_time
      FROM n GROUP BY activity_id, profile, island HAVING count(*) > 1),
c AS (SELECT *, lag(profile) OVER (PARTITION BY activity_id ORDER BY id) AS from_profile FROM r)
SELECT activity_id, id, date_time, from_profile, profile AS to_profile FROM c WHERE from_profile <> profile
"""
