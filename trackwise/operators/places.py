"""Places where users stay: which users share them, and how interesting they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.geo import grid_cell
from trackwise.operators.density import FINE_CELLS_PER_DEGREE
from trackwise.operators.stays import activity_stays
from trackwise.session import ensure_checkpoint_dir

CELL = ("lat_cell", "lon_cell")
ROUNDS, DAMPING = 30, 0.85


def place_visits(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """``(user_id, lat_cell, lon_cell, n_visits)``: how often each user stayed in each map cell.

    A stay counts for the cell in which it begins.
    """
    owner = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (activity_stays(trackpoints).join(owner, "activity_id")
            .groupBy("user_id", grid_cell("start_lat", FINE_CELLS_PER_DEGREE).alias("lat_cell"),
                     grid_cell("start_lon", FINE_CELLS_PER_DEGREE).alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_visits")))


def number_rows(rows: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in ``order``, without sending them all to one task.

    Each task sorts and numbers one range; the sizes of the ranges before it,
    one row for each task, give where it starts.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_row", within).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start"))


def user_similarity(visits: DataFrame) -> DataFrame:
    """Every pair of users with a visited cell in common, ranked by how rare their shared cells are.

    A cell that n of all N visiting users know weighs ln(N / n).  Pairs meet in
    a join on the cell, whose derived key on both sides lets a cell that most
    users visit be split among tasks.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    known = visits.select("user_id", F.struct(*CELL).alias("cell")).distinct().checkpoint()
    n_users = known.agg(F.count_distinct("user_id")).first()[0]
    weights = known.groupBy("cell").agg(F.log(F.lit(float(n_users)) / F.count(F.lit(1))).alias("weight"))
    # Cells of one user make no pair.
    places = known.join(weights, "cell").select("cell", "user_id", "weight").checkpoint()
    pairs = (places.withColumnRenamed("user_id", "user_a")
             .join(places.select("cell", F.col("user_id").alias("user_b")), "cell").where("user_a < user_b")
             .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_shared_cells"), F.sum("weight").alias("score")))
    return number_rows(pairs, [F.desc("score"), F.col("user_a"), F.col("user_b")]).select(
        "user_a", "user_b", "n_shared_cells", "score", "rank")


def interesting_places(visits: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> tuple[DataFrame, DataFrame]:
    """Cells scored by their visitors' experience, and the users' experience after the last round.

    A cell's interest is the sum of its visitors' experience, and a user's
    experience the sum of the interest of the cells visited, both taken once
    per visit.  After each round experience is scaled to a total of
    ``damping``, and the rest is shared out evenly, so that remote places keep a
    score.  Only the total reaches the driver.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    cell = F.struct(*CELL).alias("cell")
    edges = visits.select("user_id", cell, "n_visits").checkpoint()
    users = edges.select("user_id").distinct().checkpoint()
    n_users = max(users.count(), 1)
    experience = users.withColumn("experience", F.lit(1.0 / n_users))
    for _ in range(rounds):
        interest = (edges.join(experience, "user_id").groupBy("cell")
                    .agg(F.sum(F.col("n_visits") * F.col("experience")).alias("interest")))
        gathered = (edges.join(interest, "cell").groupBy("user_id")
                    .agg(F.sum(F.col("n_visits") * F.col("interest")).alias("gathered")).checkpoint())
        total = gathered.agg(F.sum("gathered")).first()[0] or 1.0
        last, experience = experience, gathered.select(
            "user_id", (F.lit((1 - damping) / n_users) + F.col("gathered") * F.lit(damping / total)).alias("experience"))
    scored = (edges.join(last, "user_id").groupBy("cell")
              .agg(F.sum("n_visits").alias("n_visits"), F.count(F.lit(1)).alias("n_users"),
                   F.sum(F.col("n_visits") * F.col("experience")).alias("interest")).checkpoint())
    total = scored.agg(F.sum("interest")).first()[0] or 1.0
    return scored.select("cell.*", "n_visits", "n_users", (F.col("interest") / F.lit(total)).alias("interest")), experience
