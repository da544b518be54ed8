"""Merge an ingested delivery into an existing store.

The store is never rewritten.  A merge appends three delta tables under a
target folder (new users, new activities, their points); the merged store is
the base tables plus every delta.  Store rows keep their ids and values.

A delivered file becomes a new activity unless the store already holds an
activity of the same user with equal start, end and number of points, so a
rerun with the same delivery against the merged store appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise import schema
from trackwise.plans import ingest
from trackwise.sources.tables import Delivery, Store

_TABLES = ("gps_user", "activity", "trackpoint")


def _max_id(df: DataFrame) -> int:
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def new_activities(store: Store, delivery: Delivery, act_offset: int) -> tuple[DataFrame, DataFrame]:
    """Kept delivered files that the store does not hold yet, with fresh ids, and their points."""
    parsed = ingest.parse_trajectory_lines(delivery.trajectory_lines)
    files = ingest.classify_files(parsed)
    labels = ingest.parse_label_lines(delivery.label_lines, delivery.labeled_ids)
    kept = ingest.kept_activities(files, labels)
    # Points are only counted for activities that have a delivered file's user and bounds.
    held = (store.activities.select(F.col("id").alias("activity_id"), F.col("user_id").alias("user_dir"),
                                    "start_date_time", "end_date_time")
            .join(kept, ["user_dir", "start_date_time", "end_date_time"], "left_semi"))
    counts = (store.trackpoints.join(held, "activity_id", "left_semi")
              .groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_points")))
    signature = (held.join(counts, "activity_id", "left")
                 .select("user_dir", "start_date_time", "end_date_time",
                         F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))
    fresh = kept.join(signature, ["user_dir", "start_date_time", "end_date_time", "n_points"], "left_anti")
    acts = ingest.assign_ids(fresh, act_offset)
    return acts, ingest.file_points(parsed, acts)


def merge_into_store(spark: SparkSession, store: Store, delivery: Delivery, target: str) -> None:
    """Append new users, activities and points of ``delivery`` under ``target``.

    What earlier merges put there counts as part of the store, so merging a
    delivery again adds nothing.  Each merge writes a folder of its own and
    is listed in ``merges`` last; one that was interrupted is never read.
    Read the merged store with :func:`read_merged`.
    """
    store = read_merged(spark, store, target)
    act_offset = _max_id(store.activities)
    point_offset = _max_id(store.trackpoints)
    acts, points = new_activities(store, delivery, act_offset)
    users = (ingest.discover_users(delivery.user_folders, delivery.labeled_ids)
             .join(store.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
             .select(F.col("user_id").alias("id"), "has_labels"))
    part = f"merge-{uuid.uuid4().hex[:12]}"
    paths = {t: f"{target}/{part}/{t}" for t in _TABLES}
    users.write.parquet(paths["gps_user"])
    acts = acts.persist()
    (acts.select(F.col("activity_id").alias("id"), F.col("user_dir").alias("user_id"), "transportation_mode",
                 "start_date_time", "end_date_time")
     .write.parquet(paths["activity"]))
    local = F.col("activity_id") - F.lit(act_offset) - 1
    (points.select((F.lit(point_offset) + local * ingest.POINT_ID_STRIDE + F.col("seq") + 1).alias("id"),
                   "activity_id", "lat", "lon", "altitude", "date_days", "date_time")
     .repartition("activity_id").sortWithinPartitions("activity_id", "id")
     .write.parquet(paths["trackpoint"]))
    acts.unpersist()
    spark.createDataFrame([(part,)], "part string").write.mode("append").parquet(f"{target}/merges")


def read_merged(spark: SparkSession, base: Store, target: str) -> Store:
    """The merged store: base tables plus what all finished merges under ``target`` added."""
    if not ingest.path_exists(spark, f"{target}/merges"):
        return base
    parts = [r.part for r in spark.read.schema("part string").parquet(f"{target}/merges").collect()]
    users, activities, trackpoints = (
        spark.read.schema(schema.TABLES[t]).parquet(*(f"{target}/{part}/{t}" for part in parts)) for t in _TABLES)
    return Store(base.users.unionByName(users), base.activities.unionByName(activities),
                 base.trackpoints.unionByName(trackpoints))


def merged_activity_report(merged: Store, base: Store) -> DataFrame:
    """One row per activity of the merged store with its point count; ``is_new`` if ``base`` lacks it."""
    counts = merged.trackpoints.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_points"))
    held = base.activities.select(F.col("id").alias("activity_id"), F.lit(False).alias("is_new"))
    return (merged.activities.select(F.col("id").alias("activity_id"), "user_id", "transportation_mode",
                                     "start_date_time", "end_date_time")
            .join(counts, "activity_id", "left").join(held, "activity_id", "left")
            .select("activity_id", "user_id", "transportation_mode", "start_date_time", "end_date_time",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("is_new", F.lit(True)).alias("is_new")))
