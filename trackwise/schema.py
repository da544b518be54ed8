"""Declared schemas of the store and of the raw delivery.

Every reader passes one of these to ``spark.read.schema`` so no job depends on
schema inference, and a file with a drifted type fails at the scan.
"""

from pyspark.sql import types as T

# Store: users, activities (one per loaded trajectory file), track points.
GPS_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("has_labels", T.BooleanType()),
])

ACTIVITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("transportation_mode", T.StringType()),
    T.StructField("start_date_time", T.TimestampNTZType()),
    T.StructField("end_date_time", T.TimestampNTZType()),
])

TRACKPOINT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("date_days", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType()),
])

# Delivery: folder listing, labelled-id list, label files and trajectory files,
# each landed one text line per row.
USER_FOLDERS = T.StructType([T.StructField("user_dir", T.StringType())])

LABELED_IDS = T.StructType([T.StructField("line", T.StringType())])

LABEL_LINES = T.StructType([
    T.StructField("user_dir", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRAJECTORY_LINES = T.StructType([
    T.StructField("user_dir", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TABLES = {
    "gps_user": GPS_USER,
    "activity": ACTIVITY,
    "trackpoint": TRACKPOINT,
    "mixed_trackpoint": TRACKPOINT,
    "user_folders": USER_FOLDERS,
    "labeled_ids": LABELED_IDS,
    "label_lines": LABEL_LINES,
    "trajectory_lines": TRAJECTORY_LINES,
}

# Rows produced by ingest: one per data line of a kept trajectory file.
INGESTED_POINT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("date_days", T.DoubleType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("start_date_time", T.TimestampNTZType()),
    T.StructField("end_date_time", T.TimestampNTZType()),
    T.StructField("transportation_mode", T.StringType()),
])
