"""Trips summed up for outsiders, so that no row stands for only a few people.

Origins and destinations are published as precisely as enough people share
them: trips that too few share in small cells are summed up in larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import grid_cell
from trackwise.operators.density import FINE_CELLS_PER_DEGREE
from trackwise.session import ensure_checkpoint_dir

MIN_USERS, LEVELS = 3, 4
CELLS = ["o_lat_cell", "o_lon_cell", "d_lat_cell", "d_lon_cell"]


def trip_cells(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """``CELLS, user_id, n_trips``: trips of each user between the cells of their first and last points."""
    ends = trackpoints.groupBy("activity_id").agg(F.min_by(F.struct("lat", "lon"), "id").alias("o"),
                                                  F.max_by(F.struct("lat", "lon"), "id").alias("d"))
    cells = [grid_cell(f"{end}.{axis}", FINE_CELLS_PER_DEGREE).alias(f"{end}_{axis}_cell")
             for end in ("o", "d") for axis in ("lat", "lon")]
    return (ends.join(activities.select(F.col("id").alias("activity_id"), "user_id"), "activity_id")
            .groupBy(*cells, "user_id").agg(F.count(F.lit(1)).alias("n_trips")))


def publish_trips(activities: DataFrame, trackpoints: DataFrame, min_users: int = MIN_USERS,
                  levels: int = LEVELS) -> DataFrame:
    """Trips and users between cells, for groups of at least ``min_users`` users.

    Every level's cells are ten times as wide as those before and take the trips
    that are not published yet.  What is left after the last level is withheld.
    """
    ensure_checkpoint_dir(trackpoints.sparkSession)
    rest, published = trip_cells(activities, trackpoints).checkpoint(), []
    for level in range(levels):
        if level:
            rest = (rest.groupBy(*(F.floor(F.col(c) / 10).cast("int").alias(c) for c in CELLS), "user_id")
                    .agg(F.sum("n_trips").alias("n_trips")).checkpoint())
        # Users are rows of their own here, so counting rows counts them.
        groups = (rest.groupBy(*CELLS).agg(F.sum("n_trips").alias("n_trips"), F.count(F.lit(1)).alias("n_users"))
                  .where(F.col("n_users") >= min_users).checkpoint())
        published.append(groups.select(F.lit(level).alias("level"), *CELLS, "n_trips", "n_users"))
        rest = rest.join(groups, CELLS, "left_anti")
    return reduce(DataFrame.unionByName, published)
