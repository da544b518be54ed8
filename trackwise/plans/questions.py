"""Answer the twelve standard questions about a store in one run.

Every answer is written to its own Parquet folder under a target folder, so
each is kept whatever its size, and the run returns all answers as JSON rows
``(question, answer)`` read back from those folders.  The store tables are
read straight from Parquet by each question; only the columns a question needs
are scanned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.operators import motion, proximity, quality, usage
from trackwise.session import ensure_checkpoint_dir
from trackwise.sources.tables import Store

QUESTIONS = [
    "table_counts", "trackpoints_per_user_stats", "top_users_by_activities", "users_by_mode",
    "top_users_by_mode_variety", "duplicate_activities", "overnight_user_count", "overnight_activities",
    "close_user_count", "top_altitude_gain", "longest_daily_distance", "invalid_activities",
    "most_used_mode",
]


def answers(store: Store) -> dict[str, DataFrame]:
    """The lazy answer of each question."""
    u, a, t = store.users, store.activities, store.trackpoints
    return {
        "table_counts": usage.table_counts(u, a, t),
        "trackpoints_per_user_stats": usage.trackpoints_per_user_stats(a, t),
        "top_users_by_activities": usage.top_users_by_activities(a),
        "users_by_mode": usage.users_by_mode(a),
        "top_users_by_mode_variety": usage.top_users_by_mode_variety(a),
        "duplicate_activities": quality.duplicate_activities(a),
        "overnight_user_count": usage.overnight_user_count(a),
        "overnight_activities": usage.overnight_activities(a),
        "close_user_count": proximity.close_user_count(a, t),
        "top_altitude_gain": motion.top_altitude_gain(a, t),
        "longest_daily_distance": motion.longest_daily_distance(a, t),
        "invalid_activities": quality.invalid_activities(a, t),
        "most_used_mode": usage.most_used_mode(u, a),
    }


def answer_all_questions(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Write every answer under ``target/<question>`` and return them as JSON rows."""
    ensure_checkpoint_dir(spark)
    for name, df in answers(store).items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    parts = []
    for name in QUESTIONS:
        back = spark.read.parquet(f"{target}/{name}")
        parts.append(back.select(F.lit(name).alias("question"),
                                 F.to_json(F.struct(*[F.col(c) for c in back.columns])).alias("answer")))
    return reduce(DataFrame.unionByName, parts)
