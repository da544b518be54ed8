"""Places where many trips begin or end, whatever their shape and size.

An end with enough others around it is dense, and dense ends near each other form
one hub.  Ends at the same position are compared as one.  Dense ends are grouped
into cubes so small that all ends in one are near each other, so hubs are found
by linking cubes, and no table holds the pairs of a busy place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import ecef, haversine_m
from trackwise.operators.graph import connected_components
from trackwise.session import ensure_checkpoint_dir

NEAR_M, MIN_ENDS = 200.0, 5


def trip_ends(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """``(id, lat, lon, user_id, is_start)``: the first and the last point of every activity."""
    point = F.struct("id", "lat", "lon")
    ends = trackpoints.groupBy("activity_id").agg(F.min_by(point, "id").alias("start"), F.max_by(point, "id").alias("finish"))
    return (ends.join(activities.select(F.col("id").alias("activity_id"), "user_id"), "activity_id")
            .select("user_id", F.explode(F.create_map(F.lit(True), "start", F.lit(False), "finish")).alias("is_start", "point"))
            .select("point.*", "user_id", "is_start"))


def _near(spots: DataFrame, others: DataFrame, near_m: float) -> DataFrame:
    """Pairs ``a`` of ``spots`` and ``b`` of ``others`` at most ``near_m`` apart, each spot with itself included."""
    reach = near_m + 1.0  # a metre of slack for rounding; the exact distance decides
    cell = lambda value: F.floor(value / (2 * reach))
    home = spots.select(F.struct(*(cell(c).alias(n) for n, c in zip("xyz", ecef("lat", "lon")))).alias("cell"), F.struct("*").alias("a"))
    around = others.select("*", F.struct("*").alias("b"))
    for name, c in zip("xyz", ecef("lat", "lon")):
        around = around.withColumn(name, F.explode(F.sequence(cell(c - reach), cell(c + reach))))
    return (home.join(around.select(F.struct(*"xyz").alias("cell"), "b"), "cell")
            .where(haversine_m("a.lat", "a.lon", "b.lat", "b.lon") <= near_m))


def trip_hubs(activities: DataFrame, trackpoints: DataFrame, near_m: float = NEAR_M, min_ends: int = MIN_ENDS) -> DataFrame:
    """One row per hub with the starts, finishes and users near any of its dense ends.

    An end near two hubs counts in both.  A hub lies where most ends are near.
    """
    ensure_checkpoint_dir(trackpoints.sparkSession)
    ends = trip_ends(activities, trackpoints).withColumn("at", F.struct("lat", "lon")).checkpoint()
    spots = ends.groupBy("at").agg(F.min("id").alias("spot"), F.count(F.lit(1)).alias("n")).select("spot", "at.*", "n").checkpoint()
    side = near_m * 0.57  # the diagonal of the cube is then just below the distance
    cube = F.struct(*(F.floor(c / side).alias(n) for n, c in zip("xyz", ecef("a.lat", "a.lon"))))
    dense = (_near(spots, spots, near_m).groupBy("a").agg(F.sum("b.n").alias("n_near")).where(F.col("n_near") >= min_ends)
             .select("a.spot", "a.lat", "a.lon", "n_near", cube.alias("cube")).checkpoint())
    # A cube goes by its lowest point id, and so does the hub.
    cubes = dense.join(dense.groupBy("cube").agg(F.min("spot").alias("cube_id")), "cube").drop("cube").checkpoint()
    around = _near(cubes, spots, near_m).select("a.cube_id", "b.spot").distinct().checkpoint()
    links = around.join(cubes.select("spot", F.col("cube_id").alias("other")), "spot").select("cube_id", "other").distinct()
    hubs = connected_components(links).select(F.col("node").alias("cube_id"), F.col("label"))
    named = lambda table: table.join(hubs, "cube_id", "left").withColumn("hub_id", F.coalesce("label", "cube_id"))
    places = named(cubes).groupBy("hub_id").agg(
        F.max_by(F.struct("lat", "lon"), F.struct("n_near", -F.col("spot"))).alias("place"))
    visits = (ends.groupBy("at", "user_id").agg(F.count_if("is_start").alias("starts"), F.count_if(~F.col("is_start")).alias("finishes"))
              .join(spots.select("spot", F.struct("lat", "lon").alias("at")), "at"))
    counts = (named(around).select("hub_id", "spot").distinct().join(visits, "spot").groupBy("hub_id")
              .agg(F.sum("starts").alias("n_starts"), F.sum("finishes").alias("n_finishes"), F.count_distinct("user_id").alias("n_users")))
    return places.join(counts, "hub_id").select("hub_id", "place.*", "n_starts", "n_finishes", "n_users")
