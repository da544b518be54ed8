"""Streaming jobs over landing trajectory files.

Each job is a :class:`~trackwise.streaming.landing.LandingJob`: it writes the
contribution of every micro-batch (new rows, or per-key deltas that add up)
and reads its current answer by combining all batches.  Per-key deltas keep
the per-batch work proportional to the batch, not to everything landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackwise.functions.geo import haversine_km
from trackwise.functions.timeutil import epoch_seconds, hour_start, seconds_between
from trackwise.operators.proximity import METERS, SECONDS, close_point_pairs
from trackwise.plans.ingest import (INGESTED_POINT_COLUMNS, POINT_ID_STRIDE, assign_ids, discover_users, file_points,
                                    kept_activities, parse_label_lines, quarantined_files)
from trackwise.sources.tables import read_delivery
from trackwise.streaming.landing import Batch, LandingJob, _exists, read_output, run_landing_job

GAP_SECONDS = 300
LATE_SECONDS = 86_400


def _kept_points(batch: Batch) -> DataFrame:
    """Data lines of the batch's kept files, owned by their user folder."""
    kept = batch.files.filter(F.col("status") == "kept").select("user_dir", "file_path")
    return batch.parsed.filter(F.col("is_data")).join(kept, ["user_dir", "file_path"], "left_semi")


def _file_steps(points: DataFrame) -> DataFrame:
    """Points with the previous data line of the same file (by line number)."""
    w = Window.partitionBy("user_dir", "file_path").orderBy("line_no")
    return (points.withColumn("prev_time", F.lag("date_time").over(w))
            .withColumn("prev_lat", F.lag("lat").over(w))
            .withColumn("prev_lon", F.lag("lon").over(w)))


class IngestStream(LandingJob):
    """Append activities and points as files land; same rows as the batch ingest."""

    name = "ingest_stream"
    ACT_DDL = ("id long, user_id string, file_path string, start_date_time timestamp_ntz, "
               "end_date_time timestamp_ntz, n_points long, transportation_mode string")
    POINT_DDL = ("id long, activity_id long, lat double, lon double, altitude int, date_days double, "
                 "date_time timestamp_ntz, seq int")

    def __init__(self, labels: DataFrame):
        self.labels = labels

    def process(self, batch: Batch) -> None:
        marks = read_output(batch.spark, batch.out, "id_mark", "max_id long", before_batch=batch.batch_id)
        offset = marks.agg(F.max("max_id")).first()[0] or 0
        acts = assign_ids(kept_activities(batch.files, self.labels), offset).persist()
        points = file_points(batch.parsed, acts)
        batch.write(acts.select(F.col("activity_id").alias("id"), F.col("user_dir").alias("user_id"), "file_path",
                                "start_date_time", "end_date_time", F.col("n_points").cast("long"),
                                "transportation_mode"), "activities")
        batch.write(points.select((F.col("activity_id") * POINT_ID_STRIDE + F.col("seq")).alias("id"), "activity_id",
                                  "lat", "lon", "altitude", "date_days", "date_time", "seq"), "trackpoints")
        batch.write(quarantined_files(batch.files), "quarantine")
        batch.write(acts.agg(F.coalesce(F.max("activity_id"), F.lit(offset)).cast("long").alias("max_id")),
                    "id_mark")
        acts.unpersist()

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        acts = read_output(spark, out, "activities", self.ACT_DDL).drop("batch_id", "attempt")
        pts = read_output(spark, out, "trackpoints", self.POINT_DDL).drop("batch_id", "attempt", "id")
        return pts.join(acts.withColumnRenamed("id", "activity_id"), "activity_id").select(*INGESTED_POINT_COLUMNS)


class InvalidActivitiesStream(LandingJob):
    """Per user, kept files with a forward step over ``gap_seconds``."""

    name = "invalid_stream"

    def __init__(self, gap_seconds: int = GAP_SECONDS):
        self.gap_seconds = gap_seconds

    def process(self, batch: Batch) -> None:
        steps = _file_steps(_kept_points(batch))
        gappy = (steps.filter(seconds_between("prev_time", "date_time") > self.gap_seconds)
                 .select("user_dir", "file_path").distinct())
        delta = gappy.groupBy(F.col("user_dir").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
        batch.write(delta, "user_counts")

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        deltas = read_output(spark, out, "user_counts", "user_id string, n long")
        return deltas.groupBy("user_id").agg(F.sum("n").cast("long").alias("invalid_activities"))


class DailyDistanceStream(LandingJob):
    """Kilometres and segments per (user, day, mode) of kept files."""

    name = "daily_distance_stream"

    def __init__(self, labels: DataFrame):
        self.labels = labels

    def process(self, batch: Batch) -> None:
        modes = kept_activities(batch.files, self.labels).select("user_dir", "file_path", "transportation_mode")
        seg = (_file_steps(_kept_points(batch)).filter(F.col("prev_time").isNotNull())
               .withColumn("km", haversine_km("prev_lat", "prev_lon", "lat", "lon"))
               .join(modes, ["user_dir", "file_path"]))
        delta = seg.groupBy(F.col("user_dir").alias("user_id"), F.to_date("date_time").alias("day"),
                            "transportation_mode").agg(F.sum("km").alias("km"), F.count(F.lit(1)).alias("n"))
        batch.write(delta, "daily")

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        deltas = read_output(spark, out, "daily",
                             "user_id string, day date, transportation_mode string, km double, n long")
        return deltas.groupBy("user_id", "day", "transportation_mode").agg(
            F.sum("km").cast("double").alias("distance_km"), F.sum("n").cast("long").alias("n_segments"))


class LastPositionStream(LandingJob):
    """Each user's point with the greatest time (ties: smallest file, then last line)."""

    name = "last_position_stream"

    @staticmethod
    def _best(df: DataFrame) -> DataFrame:
        # min of (-time, file_path, -line_no) picks the latest time, then the
        # smallest file path, then the greatest line number.
        return df.groupBy("user_id").agg(F.min("k").alias("k"))

    def process(self, batch: Batch) -> None:
        pts = _kept_points(batch).select(
            F.col("user_dir").alias("user_id"),
            F.struct((-epoch_seconds("date_time")).alias("neg_t"), F.col("file_path"),
                     (-F.col("line_no")).alias("neg_line"), "date_time", "lat", "lon", "altitude").alias("k"))
        batch.write(self._best(pts), "candidates")

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        ddl = ("user_id string, k struct<neg_t: long, file_path: string, neg_line: int, "
               "date_time: timestamp_ntz, lat: double, lon: double, altitude: int>")
        best = self._best(read_output(spark, out, "candidates", ddl))
        return best.select("user_id", "k.date_time", "k.lat", "k.lon", "k.altitude", "k.file_path")


class CloseEncountersStream(LandingJob):
    """User pairs with close points; each batch compares its points with earlier ones."""

    name = "close_encounters_stream"
    POINT_DDL = "id long, user_id string, lat double, lon double, date_time timestamp_ntz, day date"
    PAIR_DDL = "user_a string, user_b string, first_met timestamp_ntz"

    def __init__(self, seconds: int = SECONDS, meters: float = METERS):
        self.seconds, self.meters = seconds, meters

    def process(self, batch: Batch) -> None:
        # A user's points of one hour stay together, so that they shrink to a few places where they lie.
        new = (_kept_points(batch).withColumn("hour", hour_start("date_time")).repartition("user_dir", "hour")
               .groupBy("user_dir", "hour", "date_time", "lat", "lon")
               .agg(F.min(F.xxhash64("user_dir", "file_path", "line_no")).alias("id"))
               .select("id", F.col("user_dir").alias("user_id"), "lat", "lon", "date_time",
                       F.to_date("date_time").alias("day"))).persist()
        # One file per day of the batch keeps later batches' day lookups cheap.
        new.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(batch.path("points"))
        # Earlier points can only meet this batch's points on the same or an
        # adjacent day; the day filter prunes the stored day partitions.
        days = new.select(F.explode(F.array(F.date_sub("day", 1), F.col("day"), F.date_add("day", 1)))
                          .alias("day")).distinct()
        old = (read_output(batch.spark, batch.out, "points", self.POINT_DDL, before_batch=batch.batch_id)
               .join(days, "day", "left_semi").drop("batch_id", "attempt"))
        pairs = close_point_pairs(new.unionByName(old), self.seconds, self.meters, owner_col="user_id", probes=new)
        found = (pairs.groupBy(F.least("owner_a", "owner_b").alias("user_a"), F.greatest("owner_a", "owner_b").alias("user_b"))
                 .agg(F.min("met_at").alias("first_met")))
        # A pair is written again only if the batch shows that it met earlier.
        known = (read_output(batch.spark, batch.out, "pairs", self.PAIR_DDL, before_batch=batch.batch_id)
                 .groupBy("user_a", "user_b").agg(F.min("first_met").alias("known")))
        found = (found.join(known, ["user_a", "user_b"], "left")
                 .where("known IS NULL OR first_met < known").drop("known"))
        batch.write(found, "pairs")
        new.unpersist()

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        pairs = read_output(spark, out, "pairs", self.PAIR_DDL)
        return pairs.groupBy("user_a", "user_b").agg(F.min("first_met").alias("first_met"))


class HourlyArrivalsStream(LandingJob):
    """Files, lines and late kept files per hour of arrival.

    Each batch adds its counts per hour.  An hour is closed once the latest
    arrival seen is more than ``allowed_lateness_s`` past its end; its totals
    are then written once to the ``closed`` table, which consumers can read
    as final.  The full answer sums every batch, closed or not.
    """

    name = "hourly_arrivals_stream"
    DELTA_DDL = "hour timestamp_ntz, n_files long, n_lines long, n_late long, max_received timestamp_ntz"

    def __init__(self, late_seconds: int = LATE_SECONDS, allowed_lateness_s: int = 3600):
        self.late_seconds = late_seconds
        self.allowed_lateness_s = allowed_lateness_s

    def _close_hours(self, batch: Batch) -> None:
        deltas = read_output(batch.spark, batch.out, "hourly", self.DELTA_DDL,
                             before_batch=batch.batch_id + 1, current=(batch.batch_id, batch.attempt))
        mark = deltas.agg(F.max("max_received")).first()[0]
        if mark is None:
            return
        closed_before = read_output(batch.spark, batch.out, "closed", "hour timestamp_ntz",
                                    before_batch=batch.batch_id).select("hour")
        ends = F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {self.allowed_lateness_s} SECOND")
        totals = (deltas.groupBy("hour")
                  .agg(*[F.sum(c).cast("long").alias(c) for c in ("n_files", "n_lines", "n_late")])
                  .filter(ends <= F.lit(mark))
                  .join(closed_before, "hour", "left_anti"))
        batch.write(totals, "closed")

    def process(self, batch: Batch) -> None:
        late = ((F.col("status") == "kept")
                & (seconds_between("last_point_time", "received_at") > self.late_seconds))
        files = batch.files.select(hour_start("received_at").alias("hour"), "received_at", F.col("line_count").alias("n_lines"),
                                   F.coalesce(late, F.lit(False)).alias("late"))
        delta = files.groupBy("hour").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"),
                                          F.count_if("late").alias("n_late"),
                                          F.max("received_at").alias("max_received"))
        batch.write(delta, "hourly")
        self._close_hours(batch)

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        deltas = read_output(spark, out, "hourly", self.DELTA_DDL)
        return deltas.groupBy("hour").agg(*[F.sum(c).cast("long").alias(c) for c in ("n_files", "n_lines", "n_late")])


def _labels(spark: SparkSession, delivery_root: str) -> DataFrame:
    d = read_delivery(spark, delivery_root)
    return parse_label_lines(d.label_lines, d.labeled_ids)


def ingest_trajectory_stream(spark: SparkSession, landing: str, delivery_root: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed files into ``out``; labels and folders come from ``delivery_root``."""
    d = read_delivery(spark, delivery_root)
    if not _exists(spark, f"{out}/users"):
        discover_users(d.user_folders, d.labeled_ids).write.mode("errorifexists").parquet(f"{out}/users")
    job = IngestStream(_labels(spark, delivery_root))
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)


def stream_invalid_activities(spark: SparkSession, landing: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    job = InvalidActivitiesStream()
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)


def stream_daily_distance(spark: SparkSession, landing: str, delivery_root: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    job = DailyDistanceStream(_labels(spark, delivery_root))
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)


def stream_last_position(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = LastPositionStream()
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)


def stream_close_encounters(spark: SparkSession, landing: str, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    job = CloseEncountersStream()
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)


def stream_hourly_arrivals(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    job = HourlyArrivalsStream()
    run_landing_job(spark, job, landing, out, max_files_per_trigger)
    return job.result(spark, out)
