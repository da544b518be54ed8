"""How quickly every place can be reached, by the fastest recorded movements chained together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.geo import grid_cell
from trackwise.functions.timeutil import epoch_seconds
from trackwise.operators.density import FINE_CELLS_PER_DEGREE
from trackwise.session import ensure_checkpoint_dir

MOVES_A_ROUND = 8


def cell_passages(trackpoints: DataFrame) -> DataFrame:
    """``(cell, is_first, next_cell, seconds)``: each stretch of an activity within one map cell.

    ``seconds`` lead from its first point to the first in the next cell, and
    are null if there is none or the clock went back on the way.
    """
    by_id = Window.partitionBy("activity_id").orderBy("id")
    cell = F.struct(*(grid_cell(a, FINE_CELLS_PER_DEGREE).alias(f"{a}_cell") for a in ("lat", "lon")))
    entries = (trackpoints.select("activity_id", "id", cell.alias("cell"), epoch_seconds("date_time").alias("s"))
               .withColumn("before", F.lag(F.struct("cell", "s")).over(by_id))
               .withColumn("setbacks", F.count_if(F.col("s") < F.col("before.s")).over(by_id))
               .where("before IS NULL OR cell != before.cell")
               .withColumn("next", F.lead(F.struct("cell", "s", "setbacks")).over(by_id)))
    return entries.select("cell", F.col("before").isNull().alias("is_first"), F.col("next.cell").alias("next_cell"),
                          F.when(F.col("next.setbacks") == F.col("setbacks"), F.col("next.s") - F.col("s")).alias("seconds"))


def travel_time_map(trackpoints: DataFrame) -> DataFrame:
    """Cells that can be reached from the one in which most activities start, with the least seconds it takes.

    Moves of all users are chained, in their own direction only.  Every round
    adds several moves to the chains, and a count and a sum tell when nothing
    gets faster.  The tables of the rounds have one row per cell.
    """
    ensure_checkpoint_dir(trackpoints.sparkSession)
    passages = cell_passages(trackpoints)
    summed = (passages.groupBy("cell", "next_cell")
              .agg(F.min(F.when(F.col("seconds") > 0, F.col("seconds"))).alias("seconds"), F.count_if("is_first").alias("starts"))
              .checkpoint())
    start = (summed.groupBy("cell").agg(F.sum("starts").alias("starts")).orderBy(F.desc("starts"), "cell").limit(1)
             .select("cell", F.lit(0).cast("long").alias("total")))
    # Staying where one is takes no time, which keeps the cells reached before.
    stay = summed.select("cell", F.col("cell").alias("next_cell"), F.lit(0).cast("long").alias("seconds")).unionByName(
        summed.select(F.col("next_cell").alias("cell"), "next_cell", F.lit(0).cast("long").alias("seconds")))
    moves = (summed.where("seconds IS NOT NULL").select("cell", "next_cell", "seconds")
             .unionByName(stay.where("cell IS NOT NULL").distinct()).checkpoint())
    reached, before, now = start.checkpoint(), None, ()
    while before != now:
        for _ in range(MOVES_A_ROUND):
            reached = (moves.join(reached, "cell").groupBy(F.col("next_cell").alias("cell"))
                       .agg(F.min(F.col("total") + F.col("seconds")).alias("total")))
        reached = reached.checkpoint()
        before, now = now, tuple(reached.agg(F.count(F.lit(1)), F.sum("total")).first())
    return reached.select("cell.*", F.col("total").alias("seconds"))
