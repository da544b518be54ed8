"""Training data for mode prediction: points with the mode that a label gives to their time.

Ingest attaches a mode only where a label matches a whole file.  Here a label
counts for all points between its start and end, so one file can carry several
modes.  Files of users without labels are left out before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.plans.ingest import (INGEST_CTES, classify_files, file_points, kept_activities, label_modes,
                                    parse_label_lines, parse_trajectory_lines)
from trackwise.sources.tables import Delivery


def labels_by_day(labels: DataFrame, files: DataFrame) -> DataFrame:
    """``(user_id, day, labels)``: the labels that touch each day, lowest line first.

    A label's days are cut to those between the user's first and last point, so
    a mistyped year adds no days.
    """
    days = files.groupBy("user_dir").agg(F.to_date(F.min("first_time")).alias("first_day"),
                                         F.to_date(F.max("last_time")).alias("last_day"))
    start = F.greatest(F.to_date("start_date_time"), "first_day")
    end = F.least(F.to_date("end_date_time"), "last_day")
    return (label_modes(labels).where("start_date_time <= end_date_time").join(days, "user_dir")
            .where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
            .groupBy(F.col("user_dir").alias("user_id"), "day")
            .agg(F.sort_array(F.collect_list(F.struct("label_line_no", "start_date_time", "end_date_time",
                                                      F.col("transportation_mode").alias("mode")))).alias("labels")))


def label_points(delivery: Delivery) -> DataFrame:
    """Every point of a kept file that a label of its user covers, with the mode of the lowest such label line."""
    labels = parse_label_lines(delivery.label_lines, delivery.labeled_ids)
    lines = delivery.trajectory_lines.join(labels.select("user_dir").distinct(), "user_dir", "left_semi")
    parsed = parse_trajectory_lines(lines)
    kept = kept_activities(classify_files(parsed), labels).withColumn("activity_id", F.lit(None).cast("long"))
    times = parsed.where("is_data").groupBy("user_dir").agg(F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time"))
    points = file_points(parsed, kept).select("user_id", "file_path", "seq", "date_time", "lat", "lon",
                                              F.to_date("date_time").alias("day"))
    covers = lambda label: F.col("date_time").between(label.start_date_time, label.end_date_time)
    return (points.join(labels_by_day(labels, times), ["user_id", "day"])
            .withColumn("label", F.get(F.filter("labels", covers), F.lit(0))).where("label IS NOT NULL")
            .select("user_id", "file_path", "seq", "date_time", "lat", "lon", "label.mode", "label.label_line_no"))


LABEL_POINTS_SQL = f"""
WITH {INGEST_CTES}
SELECT DISTINCT ON (p.user_dir, p.file_path, p.seq) p.user_dir AS user_id, p.file_path, p.seq, p.date_time, p.lat, p.lon,
       l.mode, l.line_no AS label_line_no
FROM pts p JOIN labv l ON l.user_dir = p.user_dir AND p.date_time BETWEEN l.st AND l.en
ORDER BY p.user_dir, p.file_path, p.seq, l.line_no
"""
