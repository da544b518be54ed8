"""Where someone was last seen before a given moment.

Positions and moments of one user and day are sorted together, and each moment
takes the position before it.  Days without an earlier position take the last
one of the days before, from a table with one row per user and day.  No pair of
moment and position is ever compared, and a heavy user spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.geo import haversine_km
from trackwise.functions.timeutil import seconds_between
from trackwise.session import ensure_checkpoint_dir


def last_seen(moments: DataFrame, positions: DataFrame) -> DataFrame:
    """``moments`` (``user_id``, ``at``, any others) with ``seen``, the user's latest position before ``at``.

    ``positions`` has ``user_id, date_time, id, lat, lon``; of several at the
    same time the highest id counts.  ``seen`` holds ``date_time, id, lat, lon``,
    and is null if the user was not seen before.  Moments without a user or time
    have no earlier position.
    """
    known = positions.where(F.col("user_id").isNotNull() & F.col("date_time").isNotNull()).select(
        "user_id", F.to_date("date_time").alias("day"), F.struct("date_time", "id", "lat", "lon").alias("seen"))
    asked = moments.select("user_id", F.to_date("at").alias("day"), F.struct("*").alias("moment"))
    both = known.unionByName(asked, allowMissingColumns=True)
    # At the same time moments come first, so that only earlier positions count.
    order = [F.coalesce("seen.date_time", "moment.at"), F.col("seen").isNotNull(), F.col("seen.id")]
    same_day = F.last("seen", ignorenulls=True).over(Window.partitionBy("user_id", "day").orderBy(*order))
    found = both.withColumn("same_day", same_day).where("moment IS NOT NULL").select("user_id", "day", "moment", "same_day")
    # The last position of each day, also for days on which there are only moments.
    days = known.unionByName(asked.select("user_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("user_id", "day").agg(F.max("seen").alias("seen"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.last("seen", ignorenulls=True).over(before).alias("days_before"))
    return (found.join(days, ["user_id", "day"], "left")
            .select("moment.*", F.coalesce("same_day", "days_before").alias("seen")))


def unrecorded_moves(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per activity with points: where its user was last seen before it began, how long ago and how far away."""
    ensure_checkpoint_dir(trackpoints.sparkSession)
    points = trackpoints.select("activity_id", "date_time", "id", "lat", "lon")
    owner = activities.select(F.col("id").alias("activity_id"), "user_id")
    begins = (points.groupBy("activity_id").agg(F.min(F.struct("date_time", "id", "lat", "lon")).alias("begin"))
              .join(owner, "activity_id").withColumn("at", F.col("begin.date_time")).checkpoint())
    return last_seen(begins, points.join(owner, "activity_id")).select(
        "activity_id", "user_id", F.col("begin.id").alias("begin_id"), F.col("seen.id").alias("seen_id"),
        F.col("seen.date_time").alias("seen_at"), seconds_between("seen.date_time", "at").alias("away_seconds"),
        haversine_km("seen.lat", "seen.lon", "begin.lat", "begin.lon").alias("moved_km"))


UNRECORDED_MOVES_SQL = """
WITH p AS (SELECT t.*, a.user_id FROM trackpoint t JOIN activity a ON a.id = t.activity_id),
b AS (SELECT DISTINCT ON (activity_id) * FROM p ORDER BY activity_id, date_time, id),
s AS (SELECT DISTINCT ON (user_id, date_time) * FROM p ORDER BY user_id, date_time, id DESC)
SELECT b.activity_id, b.user_id, b.id AS begin_id, s.id AS seen_id, s.date_time AS seen_at,
       date_diff('second', s.date_time, b.date_time) AS away_seconds,
       CASE WHEN s.id IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(s.lat)) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(s.lon)) / 2), 2)))) END AS moved_km
FROM b ASOF LEFT JOIN s ON b.user_id = s.user_id AND b.date_time > s.date_time
"""
