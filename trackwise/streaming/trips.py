"""Trips of users, written live as soon as each one is over.

Track points arrive in order of time.  A trip is over once its user has been
silent for longer than the gap.  Points are first joined to pieces of trips
within an hour, and those to whole trips, so a busy user's points spread over
tasks.  Between micro-batches only the open trips are kept, which are those of
users seen within the last few minutes.

Each attempt at a batch writes folders of its own, and a marker written last
makes them count, so a stop at any moment loses and doubles nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise import schema
from trackwise.functions.geo import haversine_km
from trackwise.functions.timeutil import hour_start, seconds_between
from trackwise.streaming.landing import committed, read_output, write_batch

GAP_SECONDS = 300
_PLACE = "struct<date_time: timestamp_ntz, id: long, lat: double, lon: double>"
PIECE_DDL = f"user_id string, first {_PLACE}, last {_PLACE}, n_points long, activities array<long>, km double"


def join_pieces(pieces: DataFrame, by: list[str], gap_seconds: int) -> DataFrame:
    """Pieces joined to the piece before wherever no more than the gap lies between them."""
    in_order = Window.partitionBy(*by).orderBy("first.date_time", "first.id")
    runs_on = F.coalesce(seconds_between("before.date_time", "first.date_time") <= gap_seconds, F.lit(False))
    hop = haversine_km("before.lat", "before.lon", "first.lat", "first.lon")
    return (pieces.withColumn("before", F.lag("last").over(in_order)).withColumn("runs_on", runs_on)
            .withColumn("trip", F.count_if(~F.col("runs_on")).over(in_order))
            .groupBy(*by, "trip")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_points").alias("n_points"),
                 F.array_distinct(F.flatten(F.collect_set("activities"))).alias("activities"),
                 F.sum(F.col("km") + F.when(F.col("runs_on"), hop).otherwise(0.0)).alias("km"))
            .select("user_id", "first", "last", "n_points", "activities", "km"))


def point_pieces(trackpoints: DataFrame, activities: DataFrame, gap_seconds: int) -> DataFrame:
    """The points of each user and hour as pieces of trips; points without an activity are left out."""
    place = F.struct("date_time", trackpoints["id"], "lat", "lon")
    owner = activities.select(F.col("id").alias("activity_id"), "user_id")
    single = trackpoints.withColumn("first", place).join(owner, "activity_id").select(
        "user_id", hour_start("date_time").alias("hour"), "first", F.col("first").alias("last"),
        F.lit(1).cast("long").alias("n_points"), F.array("activity_id").alias("activities"), F.lit(0.0).alias("km"))
    return join_pieces(single, ["user_id", "hour"], gap_seconds)


class _TripWriter:
    def __init__(self, activities: DataFrame, out: str, gap_seconds: int):
        self.activities, self.out, self.gap_seconds = activities, out, gap_seconds

    def __call__(self, points: DataFrame, batch_id: int) -> None:
        spark = points.sparkSession
        still_open = read_output(spark, self.out, "open", PIECE_DDL, before_batch=batch_id,
                                 where=F.col("batch_id") == batch_id - 1).drop("batch_id", "attempt")
        pieces = point_pieces(points, self.activities, self.gap_seconds).unionByName(still_open)
        trips = join_pieces(pieces, ["user_id"], self.gap_seconds).persist()
        now = F.lit(trips.agg(F.max("last.date_time")).first()[0]).cast("timestamp_ntz")
        # Later points are no earlier than now.
        over = F.coalesce(seconds_between("last.date_time", now) > self.gap_seconds, F.lit(False))
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_batch(trips.where(over), self.out, "trips", batch_id, attempt)
        write_batch(trips.where(~over), self.out, "open", batch_id, attempt)
        write_batch(spark.createDataFrame([(True,)], "done boolean"), self.out, "_commits", batch_id, attempt)
        trips.unpersist()


def follow_trips(spark: SparkSession, landing: str, activities: DataFrame, out: str, gap_seconds: int = GAP_SECONDS,
                 available_now: bool = True):
    """Write trips below ``out`` from track points landing in ``landing``; run again to go on.

    With ``available_now`` the query ends once all landed points are read;
    otherwise it keeps running.
    """
    writer = (spark.readStream.schema(schema.TRACKPOINT).parquet(landing).writeStream
              .option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(_TripWriter(activities, out, gap_seconds)))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_trips(spark: SparkSession, out: str, with_open: bool = True) -> DataFrame:
    """Trips written so far, by default with those still open, as if the stream had ended."""
    trips = read_output(spark, out, "trips", PIECE_DDL)
    if with_open:
        last = committed(spark, out).agg(F.max("batch_id")).first()[0]
        trips = trips.unionByName(read_output(spark, out, "open", PIECE_DDL, where=F.col("batch_id") == F.lit(last)))
    return trips.select("user_id", F.col("first.date_time").alias("start_time"), F.col("last.date_time").alias("end_time"),
                        "n_points", F.size("activities").cast("long").alias("n_activities"), F.col("km").alias("distance_km"))


TRIPS_SQL = f"""
WITH p AS (SELECT a.user_id, t.* FROM trackpoint t JOIN activity a ON a.id = t.activity_id),
s AS (SELECT *, date_diff('second', lag(date_time) OVER w, date_time) AS pause,
             2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(lag(lat) OVER w)) / 2), 2)
               + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
                 * pow(sin((radians(lon) - radians(lag(lon) OVER w)) / 2), 2)))) AS km
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY date_time, id)),
n AS (SELECT *, coalesce(pause, {GAP_SECONDS + 1}) > {GAP_SECONDS} AS begins FROM s),
r AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY date_time, id) AS trip FROM n)
SELECT user_id, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS n_points,
       count(DISTINCT activity_id) AS n_activities, sum(CASE WHEN begins THEN 0 ELSE km END) AS distance_km
FROM r GROUP BY user_id, trip
"""
