"""Usage statistics and rankings over users and activities.

Every function takes store DataFrames and returns a lazy DataFrame with the
documented columns.  Per-user questions aggregate per activity first (map-side
partial aggregation) and join the much smaller per-activity result to the
activity table, so track points never cross the network more than once.

The ``*_SQL`` constants state the same results in plain SQL over views named
``gps_user``, ``activity`` and ``trackpoint``; the tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _activity_owner(activities: DataFrame) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode")


def points_per_activity(trackpoints: DataFrame) -> DataFrame:
    """``(activity_id, n_points)``; partial aggregation before any shuffle."""
    return trackpoints.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_points"))


def points_per_user(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """``(user_id, n_points)`` over users that own at least one track point."""
    return (points_per_activity(trackpoints)
            .join(_activity_owner(activities), "activity_id")
            .groupBy("user_id").agg(F.sum("n_points").cast("long").alias("n_points")))


def table_counts(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """One row with the row counts of the three tables.

    The three scans are unioned under a tag and counted in a single aggregate,
    so the result needs no join and each scan reads no data column.
    """
    tagged = (users.select(F.lit(0).alias("t"))
              .unionByName(activities.select(F.lit(1).alias("t")))
              .unionByName(trackpoints.select(F.lit(2).alias("t"))))
    return tagged.agg(
        F.count_if(F.col("t") == 0).cast("long").alias("n_users"),
        F.count_if(F.col("t") == 1).cast("long").alias("n_activities"),
        F.count_if(F.col("t") == 2).cast("long").alias("n_trackpoints"))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM gps_user) AS n_users,
       (SELECT count(*) FROM activity) AS n_activities,
       (SELECT count(*) FROM trackpoint) AS n_trackpoints
"""


def trackpoints_per_user_stats(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Min, max and mean points per user, over users that have any point."""
    return points_per_user(activities, trackpoints).agg(
        F.min("n_points").cast("long").alias("min_points"),
        F.max("n_points").cast("long").alias("max_points"),
        F.avg("n_points").cast("double").alias("avg_points"))


TRACKPOINTS_PER_USER_STATS_SQL = """
WITH c AS (SELECT a.user_id, count(*) AS n FROM activity a JOIN trackpoint t ON t.activity_id = a.id
           GROUP BY a.user_id)
SELECT min(n) AS min_points, max(n) AS max_points, avg(n)::DOUBLE AS avg_points FROM c
"""


def top_users_by_activities(activities: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` users with most activity rows; ties go to the smaller user id."""
    return (activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_activities"))
            .orderBy(F.col("n_activities").desc(), F.col("user_id").asc()).limit(n))


TOP_USERS_BY_ACTIVITIES_SQL = """
SELECT user_id, count(*) AS n_activities FROM activity GROUP BY user_id
ORDER BY n_activities DESC, user_id LIMIT 15
"""


def users_by_mode(activities: DataFrame, mode: str = "bus") -> DataFrame:
    """Distinct users with an activity of ``mode``, compared ignoring case."""
    return (activities.filter(F.lower("transportation_mode") == mode.lower())
            .select("user_id").distinct())


USERS_BY_MODE_SQL = """
SELECT DISTINCT user_id FROM activity WHERE lower(transportation_mode) = 'bus'
"""


def top_users_by_mode_variety(activities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most distinct modes (case-insensitive, NULL is none)."""
    return (activities.groupBy("user_id")
            .agg(F.count_distinct(F.lower("transportation_mode")).alias("n_modes"))
            .orderBy(F.col("n_modes").desc(), F.col("user_id").asc()).limit(n))


TOP_USERS_BY_MODE_VARIETY_SQL = """
SELECT user_id, count(DISTINCT lower(transportation_mode)) AS n_modes FROM activity
GROUP BY user_id ORDER BY n_modes DESC, user_id LIMIT 10
"""


def _overnight(activities: DataFrame, compat: bool) -> DataFrame:
    if compat:
        # Day-of-month comparison: 31 Jan -> 1 Feb does not count.
        cond = F.dayofmonth("start_date_time") < F.dayofmonth("end_date_time")
    else:
        cond = F.to_date("start_date_time") < F.to_date("end_date_time")
    return activities.filter(cond)


def overnight_activities(activities: DataFrame, compat: bool = False) -> DataFrame:
    """Activities starting on an earlier calendar date than they end."""
    return _overnight(activities, compat).select(
        F.col("id").alias("activity_id"), "user_id", "transportation_mode",
        "start_date_time", "end_date_time")


def overnight_user_count(activities: DataFrame, compat: bool = False) -> DataFrame:
    """One row: distinct users with an overnight activity."""
    return _overnight(activities, compat).agg(
        F.count_distinct("user_id").cast("long").alias("n_users"))


OVERNIGHT_ACTIVITIES_SQL = """
SELECT id AS activity_id, user_id, transportation_mode, start_date_time, end_date_time
FROM activity WHERE CAST(start_date_time AS DATE) < CAST(end_date_time AS DATE)
"""
OVERNIGHT_ACTIVITIES_COMPAT_SQL = """
SELECT id AS activity_id, user_id, transportation_mode, start_date_time, end_date_time
FROM activity WHERE day(start_date_time) < day(end_date_time)
"""
OVERNIGHT_USER_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS n_users FROM activity
WHERE CAST(start_date_time AS DATE) < CAST(end_date_time AS DATE)
"""
OVERNIGHT_USER_COUNT_COMPAT_SQL = """
SELECT count(DISTINCT user_id) AS n_users FROM activity
WHERE day(start_date_time) < day(end_date_time)
"""


def most_used_mode(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Most frequent non-NULL mode of each labelled user (exact case).

    Counts are taken per (user, mode) first, so the ranking window sees at most
    one row per mode of a user, whatever the user's activity count.
    """
    labelled = users.filter(F.col("has_labels")).select(F.col("id").alias("user_id"))
    counts = (activities.filter(F.col("transportation_mode").isNotNull())
              .join(labelled, "user_id", "left_semi")
              .groupBy("user_id", "transportation_mode").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("transportation_mode").asc())
    return (counts.withColumn("rk", F.row_number().over(w)).filter("rk = 1")
            .select("user_id", F.col("transportation_mode").alias("most_used_transportation_mode")))


MOST_USED_MODE_SQL = """
WITH c AS (
  SELECT a.user_id, a.transportation_mode, count(*) AS n
  FROM activity a JOIN gps_user u ON u.id = a.user_id
  WHERE u.has_labels AND a.transportation_mode IS NOT NULL
  GROUP BY a.user_id, a.transportation_mode),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, transportation_mode) AS rk FROM c)
SELECT user_id, transportation_mode AS most_used_transportation_mode FROM r WHERE rk = 1
"""


def label_coverage(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Share of each labelled user's activities that carry a mode."""
    per_user = activities.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.count("transportation_mode").alias("n_labelled"))
    return (users.filter(F.col("has_labels")).select(F.col("id").alias("user_id"))
            .join(per_user, "user_id", "left")
            .select("user_id",
                    F.coalesce("n_activities", F.lit(0)).cast("long").alias("n_activities"),
                    F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"),
                    (F.col("n_labelled") / F.col("n_activities")).cast("double").alias("share")))


LABEL_COVERAGE_SQL = """
SELECT u.id AS user_id, count(a.id) AS n_activities, count(a.transportation_mode) AS n_labelled,
       CASE WHEN count(a.id) = 0 THEN NULL
            ELSE count(a.transportation_mode)::DOUBLE / count(a.id) END AS share
FROM gps_user u LEFT JOIN activity a ON a.user_id = u.id
WHERE u.has_labels GROUP BY u.id
"""


def mode_usage_by_month(activities: DataFrame) -> DataFrame:
    """Activities and distinct users per start month and lower-cased mode."""
    return (activities
            .groupBy(F.trunc("start_date_time", "month").alias("month"),
                     F.lower("transportation_mode").alias("transportation_mode"))
            .agg(F.count(F.lit(1)).alias("n_activities"),
                 F.count_distinct("user_id").alias("n_users")))


MODE_USAGE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', start_date_time) AS DATE) AS month,
       lower(transportation_mode) AS transportation_mode,
       count(*) AS n_activities, count(DISTINCT user_id) AS n_users
FROM activity GROUP BY 1, 2
"""


def users_without_points(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Users none of whose activities has a track point, with their activity count."""
    with_points = (activities.select(F.col("id").alias("activity_id"), "user_id")
                   .join(trackpoints.select("activity_id"), "activity_id", "left_semi")
                   .select("user_id").distinct())
    n_acts = activities.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_activities"))
    return (users.select(F.col("id").alias("user_id"), "has_labels")
            .join(with_points, "user_id", "left_anti")
            .join(n_acts, "user_id", "left")
            .select("user_id", "has_labels",
                    F.coalesce("n_activities", F.lit(0)).cast("long").alias("n_activities")))


USERS_WITHOUT_POINTS_SQL = """
SELECT u.id AS user_id, u.has_labels,
       (SELECT count(*) FROM activity a WHERE a.user_id = u.id) AS n_activities
FROM gps_user u
WHERE NOT EXISTS (SELECT 1 FROM activity a JOIN trackpoint t ON t.activity_id = a.id
                  WHERE a.user_id = u.id)
"""


def enrich_points(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Every track point with the user and mode of its activity (inner join)."""
    return (trackpoints.join(_activity_owner(activities), "activity_id")
            .select("id", "activity_id", "user_id", "transportation_mode", "lat", "lon",
                    "altitude", "date_days", "date_time"))


ENRICH_POINTS_SQL = """
SELECT t.id, t.activity_id, a.user_id, a.transportation_mode, t.lat, t.lon, t.altitude,
       t.date_days, t.date_time
FROM trackpoint t JOIN activity a ON a.id = t.activity_id
"""


def unknown_altitude_share(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per user: points, points with altitude -777, and their share."""
    per_act = trackpoints.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("altitude") == -777).alias("u"))
    return (per_act.join(_activity_owner(activities), "activity_id")
            .groupBy("user_id")
            .agg(F.sum("n").cast("long").alias("n_points"), F.sum("u").cast("long").alias("n_unknown"))
            .withColumn("share", (F.col("n_unknown") / F.col("n_points")).cast("double")))


UNKNOWN_ALTITUDE_SHARE_SQL = """
SELECT a.user_id, count(*) AS n_points, count(*) FILTER (WHERE t.altitude = -777) AS n_unknown,
       (count(*) FILTER (WHERE t.altitude = -777))::DOUBLE / count(*) AS share
FROM trackpoint t JOIN activity a ON a.id = t.activity_id GROUP BY a.user_id
"""
