"""Writing store data as partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_points_by_day(spark: SparkSession, points: DataFrame, target: str,
                        files_per_day_hint: int | None = None) -> DataFrame:
    """Write points into ``target/day=YYYY-MM-DD/`` folders; report each day read back.

    The folder is replaced on every run, as asked of this job.  The rows of a
    day are written by one task, or by several if the day is large, so the
    number of files follows the days and the data, not the number of tasks
    times days (``files_per_day_hint`` spreads each day over up to so many
    files).  Each file holds its rows sorted by activity and id, so reading a
    day back by id keeps every activity's point order and row-group statistics
    prune by activity.
    """
    dated = points.withColumn("day", F.to_date("date_time"))
    if files_per_day_hint:
        spread = dated.repartition("day", F.pmod(F.xxhash64("activity_id"), F.lit(files_per_day_hint)))
    else:
        spread = dated.hint("rebalance", "day")
    (spread.sortWithinPartitions("day", "activity_id", "id")
     .write.mode("overwrite").partitionBy("day").parquet(target))
    back = spark.read.parquet(target)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("n_points"),
                                   F.count_distinct("activity_id").alias("n_activities"))
