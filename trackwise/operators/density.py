"""Where and when points are recorded: map cells, hours, origins and destinations.

Counting questions aggregate per activity first (points of one activity share
a user) and join that partial result to the activity table, then finish with a
second aggregate.  Distinct-user counts that only need an estimate use
a HyperLogLog sketch (``hll_sketch_agg``), and quantiles use ``percentile_approx``; both sketches keep fixed-size state
per group whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import grid_cell
from trackwise.functions.timeutil import hour_start, seconds_between
from trackwise.operators.usage import points_per_user

FINE_CELLS_PER_DEGREE = 100
COARSE_CELLS_PER_DEGREE = 10


def _owner(activities: DataFrame) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"), "user_id")


def grid_density(activities: DataFrame, trackpoints: DataFrame,
                 cells_per_degree: int = FINE_CELLS_PER_DEGREE) -> DataFrame:
    """Points and distinct users per (lat cell, lon cell, hour)."""
    keys = [grid_cell("lat", cells_per_degree).alias("lat_cell"),
            grid_cell("lon", cells_per_degree).alias("lon_cell"),
            hour_start("date_time").alias("hour")]
    per_act = trackpoints.groupBy("activity_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    return (per_act.join(_owner(activities), "activity_id")
            .groupBy("lat_cell", "lon_cell", "hour")
            .agg(F.sum("n").cast("long").alias("n_points"),
                 F.count_distinct("user_id").alias("n_users")))


GRID_DENSITY_SQL = """
SELECT CAST(floor(t.lat * 100) AS INTEGER) AS lat_cell, CAST(floor(t.lon * 100) AS INTEGER) AS lon_cell,
       date_trunc('hour', t.date_time) AS hour, count(*) AS n_points, count(DISTINCT a.user_id) AS n_users
FROM trackpoint t JOIN activity a ON a.id = t.activity_id GROUP BY 1, 2, 3
"""


def hourly_point_counts(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Points and distinct users per hour of the day (0-23)."""
    per_act = trackpoints.groupBy("activity_id", F.hour("date_time").alias("hour_of_day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_act.join(_owner(activities), "activity_id")
            .groupBy("hour_of_day")
            .agg(F.sum("n").cast("long").alias("n_points"),
                 F.count_distinct("user_id").alias("n_users")))


HOURLY_POINT_COUNTS_SQL = """
SELECT CAST(hour(t.date_time) AS INTEGER) AS hour_of_day, count(*) AS n_points,
       count(DISTINCT a.user_id) AS n_users
FROM trackpoint t JOIN activity a ON a.id = t.activity_id GROUP BY 1
"""


def origin_destination_counts(activities: DataFrame, trackpoints: DataFrame,
                              cells_per_degree: int = COARSE_CELLS_PER_DEGREE) -> DataFrame:
    """Activities and users per (origin cell, destination cell)."""
    ends = trackpoints.groupBy("activity_id").agg(
        F.min_by(F.struct("lat", "lon"), "id").alias("o"),
        F.max_by(F.struct("lat", "lon"), "id").alias("d"))
    cells = ends.select(
        "activity_id",
        grid_cell("o.lat", cells_per_degree).alias("o_lat_cell"),
        grid_cell("o.lon", cells_per_degree).alias("o_lon_cell"),
        grid_cell("d.lat", cells_per_degree).alias("d_lat_cell"),
        grid_cell("d.lon", cells_per_degree).alias("d_lon_cell"))
    return (cells.join(_owner(activities), "activity_id")
            .groupBy("o_lat_cell", "o_lon_cell", "d_lat_cell", "d_lon_cell")
            .agg(F.count(F.lit(1)).alias("n_activities"),
                 F.count_distinct("user_id").alias("n_users")))


ORIGIN_DESTINATION_COUNTS_SQL = """
WITH e AS (SELECT activity_id, arg_min(lat, id) AS olat, arg_min(lon, id) AS olon,
                  arg_max(lat, id) AS dlat, arg_max(lon, id) AS dlon FROM trackpoint GROUP BY 1)
SELECT CAST(floor(olat * 10) AS INTEGER) AS o_lat_cell, CAST(floor(olon * 10) AS INTEGER) AS o_lon_cell,
       CAST(floor(dlat * 10) AS INTEGER) AS d_lat_cell, CAST(floor(dlon * 10) AS INTEGER) AS d_lon_cell,
       count(*) AS n_activities, count(DISTINCT a.user_id) AS n_users
FROM e JOIN activity a ON a.id = e.activity_id GROUP BY 1, 2, 3, 4
"""


# log2 of the sketch's buckets: a state of at most 4 KB a group.  Groups of up to
# a few hundred users are counted exactly, larger ones to within about 3%.
SKETCH_BITS = 12


def _distinct_estimate(value: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))


def approx_daily_active_users(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Estimated distinct users with a point on each calendar date."""
    days = trackpoints.select("activity_id", F.to_date("date_time").alias("day")).distinct()
    return (days.join(_owner(activities), "activity_id")
            .groupBy("day").agg(_distinct_estimate("user_id").alias("n_users_approx")))


def approx_distinct_users_per_cell(activities: DataFrame, trackpoints: DataFrame,
                                   cells_per_degree: int = FINE_CELLS_PER_DEGREE) -> DataFrame:
    """Estimated distinct users per map cell over all times (never above its points)."""
    per_act = trackpoints.groupBy("activity_id", grid_cell("lat", cells_per_degree).alias("lat_cell"),
                                  grid_cell("lon", cells_per_degree).alias("lon_cell")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_act.join(_owner(activities), "activity_id").groupBy("lat_cell", "lon_cell")
            .agg(F.least(_distinct_estimate("user_id"), F.sum("n")).cast("long").alias("n_users_approx")))



def approx_points_per_user_quantiles(activities: DataFrame, trackpoints: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of points per user."""
    q = F.percentile_approx("n_points", [0.5, 0.9, 0.99], accuracy)
    return points_per_user(activities, trackpoints).agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def approx_activity_duration_quantiles(activities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per lower-cased mode: activity count and approximate median and p90 duration."""
    dur = activities.select(F.lower("transportation_mode").alias("transportation_mode"),
                            seconds_between("start_date_time", "end_date_time").alias("d"))
    return dur.groupBy("transportation_mode").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("q")).select(
        "transportation_mode", "n_activities", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"))
