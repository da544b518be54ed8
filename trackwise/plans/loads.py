"""Load deliveries of new users into one set of tables, one after another.

Each load writes its rows below folders of its own (``users/load=<id>`` and so
on) and then adds one line to the ``loads`` table.  Readers only look at loads
with such a line, so the tables of a load appear together.  A load that stopped
half-way was never listed: it can simply be repeated, and what it left behind
is never read.

    target/users, activities, trackpoints, quarantine, loads
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.plans import ingest
from trackwise.session import ensure_checkpoint_dir, new_work_dir
from trackwise.sources.tables import Delivery

LOAD_SCHEMA = ("load string, delivery_month date, n_users long, n_activities long, n_points long, n_skipped long, "
               "n_quarantined long, last_activity_id long")
# A row group is read by one task.  Groups of this size let a load of one month
# use all cores; the usual 128 MB would hold over a million lines.
ROW_GROUP_BYTES = 8 << 20
REPORT_COLUMNS = ("delivery_month", "n_users", "n_activities", "n_points", "n_skipped", "n_quarantined")


class AlreadyLoaded(ValueError):
    """A delivery holds users that an earlier load has brought in."""


def finished_loads(spark: SparkSession, target: str) -> DataFrame:
    """One row for each finished load below ``target`` with the rows it added."""
    if not ingest.path_exists(spark, f"{target}/loads"):
        return spark.createDataFrame([], LOAD_SCHEMA)
    return spark.read.schema(LOAD_SCHEMA).parquet(f"{target}/loads")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rows that all finished loads have added to ``table``."""
    loads = sorted(r.load for r in finished_loads(spark, target).select("load").collect())
    if not loads:
        raise ValueError(f"{target} has no finished load")
    return spark.read.parquet(*(f"{target}/{table}/load={load}" for load in loads))


def append_delivery(spark: SparkSession, delivery: Delivery, target: str, month: dt.date | None = None) -> None:
    """Add the users, activities and track points of ``delivery`` to the tables below ``target``.

    The delivery is refused with :class:`AlreadyLoaded`, before anything is
    written, if one of its users is there already.  Activity ids continue after
    the last finished load.  Files that can't be loaded are written to
    ``quarantine`` with the reason.  Loads into one target must not overlap in
    time.
    """
    earlier = finished_loads(spark, target)
    last_id = earlier.agg(F.coalesce(F.max("last_activity_id"), F.lit(0))).first()[0]
    plan = ingest.plan_ingest(delivery, id_offset=last_id)
    if not earlier.isEmpty():
        held = read_loaded(spark, target, "users").select(F.col("id").alias("user_id"))
        if not plan.users.join(held, "user_id", "left_semi").isEmpty():
            raise AlreadyLoaded(f"{target} already holds users of this delivery")

    load = uuid.uuid4().hex
    path = lambda table: f"{target}/{table}/load={load}"
    files, activities = plan.files.persist(), plan.activities.persist()
    plan.users.select(F.col("user_id").alias("id"), "has_labels").write.parquet(path("users"))
    (activities.select(F.col("activity_id").alias("id"), "user_id", "transportation_mode", "start_date_time",
                       "end_date_time", "file_path", F.col("n_points").cast("long"))
     .write.parquet(path("activities")))
    # In id order, so that row-group statistics prune scans by activity.
    (plan.points.select((F.col("activity_id") * ingest.POINT_ID_STRIDE + F.col("seq")).alias("id"), "activity_id",
                        "lat", "lon", "altitude", "date_days", "date_time", "seq")
     .repartition("activity_id").sortWithinPartitions("activity_id", "id")
     .write.parquet(path("trackpoints")))
    ingest.quarantined_files(files).write.parquet(path("quarantine"))

    n_activities, n_points, last = activities.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n_points"), F.lit(0)), F.coalesce(F.max("activity_id"), F.lit(last_id))).first()
    n_skipped, n_quarantined = files.agg(
        F.count_if(F.col("status") == "too_many_points"), F.count_if(F.col("status").isin("no_points", "bad_line"))).first()
    n_users = spark.read.parquet(path("users")).count()
    activities.unpersist()
    files.unpersist()
    row = (load, month, n_users, n_activities, int(n_points), n_skipped, n_quarantined, last)
    spark.createDataFrame([row], LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/loads")


def read_loaded_points(spark: SparkSession, target: str) -> DataFrame:
    """Point rows of all finished loads, joined back to their activities."""
    activities = read_loaded(spark, target, "activities")
    return read_loaded(spark, target, "trackpoints").join(
        activities.select(F.col("id").alias("activity_id"), "user_id", "file_path", "start_date_time", "end_date_time",
                          "transportation_mode"), "activity_id").select(*ingest.INGESTED_POINT_COLUMNS)


def monthly_deliveries(spark: SparkSession, delivery: Delivery) -> list[tuple[dt.date, Delivery]]:
    """``delivery`` as one delivery a month, in order.

    A user's folder belongs to the month in which its last file landed, and one
    without files to the earliest month.  The lines are written out by month
    first, so that each load only reads its own.
    """
    ensure_checkpoint_dir(spark)
    landed = delivery.trajectory_lines.groupBy("user_dir").agg(
        F.trunc(F.max("received_at").cast("date"), "month").alias("month"))
    first = landed.agg(F.min("month")).first()[0]
    if first is None:
        return []
    months = (delivery.user_folders.select("user_dir").distinct().join(landed, "user_dir", "left")
              .select("user_dir", F.coalesce("month", F.lit(first)).alias("delivery_month")).checkpoint())
    work = new_work_dir(spark, "monthly-deliveries")
    for name in ("trajectory_lines", "label_lines", "user_folders"):
        (getattr(delivery, name).join(months, "user_dir").hint("rebalance", "delivery_month")
         .write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("delivery_month").parquet(f"{work}/{name}"))

    def part(name: str, month: dt.date) -> DataFrame:
        rows = getattr(delivery, name)
        return (spark.read.schema(f"{rows._jdf.schema().toDDL()}, delivery_month date").parquet(f"{work}/{name}")
                .where(F.col("delivery_month") == F.lit(month)).drop("delivery_month"))

    return [(m, Delivery(part("user_folders", m), delivery.labeled_ids, part("label_lines", m), part("trajectory_lines", m)))
            for m in sorted(r[0] for r in months.select("delivery_month").distinct().collect())]


def append_monthly(spark: SparkSession, delivery: Delivery, target: str) -> DataFrame:
    """Load ``delivery`` month by month and return what each load added.

    Months whose users are already there are left alone, so a run that stopped
    can be repeated and goes on where it was.
    """
    for month, part in monthly_deliveries(spark, delivery):
        try:
            append_delivery(spark, part, target, month)
        except AlreadyLoaded:
            continue
    return finished_loads(spark, target).select(*REPORT_COLUMNS)


APPENDED_DELIVERIES_SQL = f"""
WITH files AS ({ingest.VALIDATE_TRAJECTORY_FILES_SQL}),
landed AS (SELECT user_dir, CAST(date_trunc('month', max(received_at)) AS DATE) AS m FROM trajectory_lines GROUP BY 1),
months AS (
  SELECT user_dir, coalesce(m, (SELECT min(m) FROM landed)) AS delivery_month
  FROM (SELECT DISTINCT user_dir FROM user_folders) LEFT JOIN landed USING (user_dir))
SELECT delivery_month, count(DISTINCT user_dir) AS n_users,
       count(*) FILTER (WHERE status = 'kept') AS n_activities,
       CAST(coalesce(sum(n_data_lines) FILTER (WHERE status = 'kept'), 0) AS BIGINT) AS n_points,
       count(*) FILTER (WHERE status = 'too_many_points') AS n_skipped,
       count(*) FILTER (WHERE status IN ('no_points', 'bad_line')) AS n_quarantined
FROM months LEFT JOIN files USING (user_dir) GROUP BY delivery_month
"""
