"""Data-quality checks and repairs on the store.

Primary-key, not-null and foreign-key rules, duplicate registrations, recording gaps, clock jumps
and overlapping activities.  Sequence checks reuse the per-activity window of
``motion.point_steps``; the overlap check is an interval join bucketed by
calendar day so a user with very many activities is not compared all-to-all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackwise.functions.timeutil import seconds_between
from trackwise.operators.motion import point_steps

GAP_SECONDS = 300

_NOT_NULL_RULES = {
    "gps_user": ["id", "has_labels"],
    "activity": ["id", "user_id", "start_date_time", "end_date_time"],
    "trackpoint": ["id", "activity_id", "lat", "lon", "altitude", "date_days", "date_time"],
}


def _pk_violations(df: DataFrame, table: str) -> DataFrame:
    dup = (df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
    return dup.select(F.lit(table).alias("table_name"), F.lit("pk:id").alias("rule"),
                      F.col("violations").cast("long"))


def _not_null_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"not_null:{c}") for c in cols])
    return (counts.unpivot([], [f"`not_null:{c}`" for c in cols], "rule", "violations")
            .select(F.lit(table).alias("table_name"), "rule", "violations"))


def _fk_violations(child: DataFrame, col: str, parent: DataFrame, table: str) -> DataFrame:
    keys = parent.select(F.col("id").alias(col)).filter(F.col(col).isNotNull())
    orphans = child.select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations")


def check_integrity(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Violations per (table, rule) for primary-key, not-null and foreign-key rules."""
    tables = {"gps_user": users, "activity": activities, "trackpoint": trackpoints}
    parts = [_pk_violations(df, name) for name, df in tables.items()]
    parts += [_not_null_violations(tables[name], name, cols) for name, cols in _NOT_NULL_RULES.items()]
    parts.append(_fk_violations(activities, "user_id", users, "activity"))
    parts.append(_fk_violations(trackpoints, "activity_id", activities, "trackpoint"))
    return reduce(DataFrame.unionByName, parts)


CHECK_INTEGRITY_SQL = """
SELECT 'gps_user' AS table_name, 'pk:id' AS rule,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM gps_user WHERE id IS NOT NULL
        GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'activity', 'pk:id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM activity
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'trackpoint', 'pk:id', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM trackpoint
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'gps_user', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM gps_user
UNION ALL SELECT 'gps_user', 'not_null:has_labels', count(*) FILTER (WHERE has_labels IS NULL) FROM gps_user
UNION ALL SELECT 'activity', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM activity
UNION ALL SELECT 'activity', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM activity
UNION ALL SELECT 'activity', 'not_null:start_date_time', count(*) FILTER (WHERE start_date_time IS NULL) FROM activity
UNION ALL SELECT 'activity', 'not_null:end_date_time', count(*) FILTER (WHERE end_date_time IS NULL) FROM activity
UNION ALL SELECT 'trackpoint', 'not_null:id', count(*) FILTER (WHERE id IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:activity_id', count(*) FILTER (WHERE activity_id IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:lat', count(*) FILTER (WHERE lat IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:lon', count(*) FILTER (WHERE lon IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:altitude', count(*) FILTER (WHERE altitude IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:date_days', count(*) FILTER (WHERE date_days IS NULL) FROM trackpoint
UNION ALL SELECT 'trackpoint', 'not_null:date_time', count(*) FILTER (WHERE date_time IS NULL) FROM trackpoint
UNION ALL SELECT 'activity', 'fk:user_id', count(*) FROM activity
        WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM gps_user WHERE id IS NOT NULL)
UNION ALL SELECT 'trackpoint', 'fk:activity_id', count(*) FROM trackpoint
        WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT id FROM activity WHERE id IS NOT NULL)
"""


def duplicate_activities(activities: DataFrame) -> DataFrame:
    """Groups of activities with equal user, lower-cased mode, start and end."""
    return (activities
            .groupBy("user_id", F.lower("transportation_mode").alias("transportation_mode"),
                     "start_date_time", "end_date_time")
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


DUPLICATE_ACTIVITIES_SQL = """
SELECT user_id, lower(transportation_mode) AS transportation_mode, start_date_time, end_date_time,
       count(*) AS n
FROM activity GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

_DUP_KEY = ["user_id", "transportation_mode", "start_date_time", "end_date_time"]


def kept_activity_ids(activities: DataFrame) -> DataFrame:
    """``(id)`` of the lowest-id activity of each group of exact duplicates.

    Grouping treats NULL modes as equal and compares modes with their case.
    """
    return activities.groupBy(*_DUP_KEY).agg(F.min("id").alias("id")).select("id")


def dedupe_activities(activities: DataFrame, trackpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept activities (with ``n_points``) and the track points they own."""
    kept = activities.join(kept_activity_ids(activities), "id", "left_semi")
    points = trackpoints.join(kept.select(F.col("id").alias("activity_id")), "activity_id", "left_semi")
    n_points = points.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_points"))
    kept = (kept.join(n_points.withColumnRenamed("activity_id", "id"), "id", "left")
            .select("id", "user_id", "transportation_mode", "start_date_time", "end_date_time",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))
    return kept, points


DEDUPE_ACTIVITIES_SQL = """
WITH k AS (SELECT min(id) AS id FROM activity
           GROUP BY user_id, transportation_mode, start_date_time, end_date_time)
SELECT a.id, a.user_id, a.transportation_mode, a.start_date_time, a.end_date_time,
       (SELECT count(*) FROM trackpoint t WHERE t.activity_id = a.id) AS n_points
FROM activity a JOIN k ON k.id = a.id
"""


def invalid_activities(activities: DataFrame, trackpoints: DataFrame,
                       gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per user, activities with a forward step strictly over ``gap_seconds``."""
    gappy = (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
             .filter(F.col("step_seconds") > gap_seconds)
             .select("activity_id").distinct())
    return (gappy.join(activities.select(F.col("id").alias("activity_id"), "user_id"), "activity_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("invalid_activities")))


INVALID_ACTIVITIES_SQL = """
WITH s AS (SELECT activity_id,
                  date_diff('second', lag(date_time) OVER (PARTITION BY activity_id ORDER BY id), date_time) AS step
           FROM trackpoint),
g AS (SELECT DISTINCT activity_id FROM s WHERE step > 300)
SELECT a.user_id, count(*) AS invalid_activities FROM g JOIN activity a ON a.id = g.activity_id
GROUP BY a.user_id
"""


def backward_time_steps(trackpoints: DataFrame) -> DataFrame:
    """Points recorded earlier than the previous point of their activity."""
    return (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
            .filter(F.col("step_seconds") < 0)
            .select("activity_id", "id", "prev_time", "date_time", "step_seconds"))


BACKWARD_TIME_STEPS_SQL = """
SELECT * FROM (
  SELECT activity_id, id, lag(date_time) OVER w AS prev_time, date_time,
         date_diff('second', lag(date_time) OVER w, date_time) AS step_seconds
  FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id))
WHERE step_seconds < 0
"""


def activity_bounds_mismatch(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Activities whose stored bounds differ from their first/last point, or without points."""
    bounds = trackpoints.groupBy("activity_id").agg(
        F.min_by("date_time", "id").alias("first_point_time"),
        F.max_by("date_time", "id").alias("last_point_time"),
        F.count(F.lit(1)).alias("n_points"))
    joined = (activities.select(F.col("id").alias("activity_id"), "start_date_time", "end_date_time")
              .join(bounds, "activity_id", "left"))
    bad = (F.col("first_point_time").isNull() | F.col("last_point_time").isNull()
           | (F.col("start_date_time") != F.col("first_point_time"))
           | (F.col("end_date_time") != F.col("last_point_time")))
    return joined.filter(bad).select(
        "activity_id", "start_date_time", "end_date_time", "first_point_time", "last_point_time",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))


ACTIVITY_BOUNDS_MISMATCH_SQL = """
WITH b AS (SELECT activity_id, arg_min(date_time, id) AS f, arg_max(date_time, id) AS l, count(*) AS n
           FROM trackpoint GROUP BY activity_id)
SELECT a.id AS activity_id, a.start_date_time, a.end_date_time, b.f AS first_point_time,
       b.l AS last_point_time, coalesce(b.n, 0) AS n_points
FROM activity a LEFT JOIN b ON b.activity_id = a.id
WHERE b.f IS NULL OR b.l IS NULL OR a.start_date_time <> b.f OR a.end_date_time <> b.l
"""


def split_at_gaps(trackpoints: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Trips of each activity, cut where a forward step exceeds ``gap_seconds``."""
    w = Window.partitionBy("activity_id").orderBy("id")
    steps = (point_steps(trackpoints.select("id", "activity_id", "lat", "lon", "date_time"))
             .withColumn("cut", F.when(F.col("prev_time").isNull() | (F.col("step_seconds") > gap_seconds), 1)
                         .otherwise(0))
             .withColumn("trip_no", (F.sum("cut").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
                         .cast("int")))
    return steps.groupBy("activity_id", "trip_no").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("date_time", "id").alias("start_time"),
        F.max_by("date_time", "id").alias("end_time"))


SPLIT_AT_GAPS_SQL = """
WITH s AS (SELECT *, date_diff('second', lag(date_time) OVER w, date_time) AS step,
                  row_number() OVER w AS rn
           FROM trackpoint WINDOW w AS (PARTITION BY activity_id ORDER BY id)),
c AS (SELECT *, (sum(CASE WHEN rn = 1 OR step > 300 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY activity_id ORDER BY id ROWS UNBOUNDED PRECEDING) - 1)::INTEGER AS trip_no
      FROM s)
SELECT activity_id, trip_no, min(id) AS first_id, max(id) AS last_id, count(*) AS n_points,
       arg_min(date_time, id) AS start_time, arg_max(date_time, id) AS end_time
FROM c GROUP BY activity_id, trip_no
"""


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Pairs of one user's activities whose closed time spans share an instant.

    Each span is copied to the calendar days it covers and pairs are joined on
    (user, day).  A pair is reported only on the day holding the start of its
    shared part, so it appears once; the work per key is the activities of one
    user on one day rather than all of the user's activities.
    """
    spans = activities.select(
        "user_id", F.col("id").alias("aid"),
        F.least("start_date_time", "end_date_time").alias("lo"),
        F.greatest("start_date_time", "end_date_time").alias("hi"))
    by_day = spans.withColumn(
        "day", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))))
    a, b = by_day.alias("a"), by_day.alias("b")
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.day") == F.col("b.day"))
                   & (F.col("a.aid") < F.col("b.aid"))
                   & (F.col("a.lo") <= F.col("b.hi")) & (F.col("b.lo") <= F.col("a.hi")))
    shared_lo = F.greatest(F.col("a.lo"), F.col("b.lo"))
    shared_hi = F.least(F.col("a.hi"), F.col("b.hi"))
    return (pairs.filter(F.to_date(shared_lo) == F.col("a.day"))
            .select(F.col("a.user_id").alias("user_id"), F.col("a.aid").alias("activity_a"),
                    F.col("b.aid").alias("activity_b"),
                    seconds_between(shared_lo, shared_hi).alias("overlap_seconds")))


OVERLAPPING_ACTIVITIES_SQL = """
WITH s AS (SELECT user_id, id, least(start_date_time, end_date_time) AS lo,
                  greatest(start_date_time, end_date_time) AS hi FROM activity)
SELECT a.user_id, a.id AS activity_a, b.id AS activity_b,
       date_diff('second', greatest(a.lo, b.lo), least(a.hi, b.hi)) AS overlap_seconds
FROM s a JOIN s b ON a.user_id = b.user_id AND a.id < b.id AND a.lo <= b.hi AND b.lo <= a.hi
"""
