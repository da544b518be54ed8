"""Read the store and delivery tables with declared schemas.

Tables are Parquet datasets named ``<root>/<table>.parquet``.  Reading with a
schema keeps the scan cheap (no inference pass) and lets Catalyst prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackwise import schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root`` read with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Store:
    """The three store tables: users, activities and track points."""

    users: DataFrame
    activities: DataFrame
    trackpoints: DataFrame


@dataclass(frozen=True)
class Delivery:
    """A raw delivery landed as text lines."""

    user_folders: DataFrame
    labeled_ids: DataFrame
    label_lines: DataFrame
    trajectory_lines: DataFrame


def read_store(spark: SparkSession, root: str) -> Store:
    return Store(read_table(spark, root, "gps_user"),
                 read_table(spark, root, "activity"),
                 read_table(spark, root, "trackpoint"))


def read_delivery(spark: SparkSession, root: str) -> Delivery:
    return Delivery(read_table(spark, root, "user_folders"),
                    read_table(spark, root, "labeled_ids"),
                    read_table(spark, root, "label_lines"),
                    read_table(spark, root, "trajectory_lines"))
