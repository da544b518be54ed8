"""Ad hoc SQL over the store tables in Spark's dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.sources.tables import Store


def register_store(store: Store, prefix: str = "") -> None:
    """Expose the tables as temporary views ``gps_user``, ``activity``, ``trackpoint``."""
    store.users.createOrReplaceTempView(f"{prefix}gps_user")
    store.activities.createOrReplaceTempView(f"{prefix}activity")
    store.trackpoints.createOrReplaceTempView(f"{prefix}trackpoint")


def run_sql(spark: SparkSession, store: Store, query: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL text (with optional named parameters) over the store."""
    register_store(store)
    return spark.sql(query, args=args) if args else spark.sql(query)


# Default question for the ad hoc entry point: per mode, activities, users and
# track points, so the statement touches all three tables.
POINTS_PER_MODE_SQL = """
SELECT lower(a.transportation_mode) AS transportation_mode,
       count(DISTINCT a.id) AS n_activities,
       count(DISTINCT a.user_id) AS n_users,
       count(t.id) AS n_trackpoints,
       count(DISTINCT u.id) FILTER (WHERE u.has_labels) AS n_labelled_users
FROM activity a
JOIN gps_user u ON u.id = a.user_id
LEFT JOIN trackpoint t ON t.activity_id = a.id
GROUP BY lower(a.transportation_mode)
"""
