"""Load a raw delivery into user, activity and track-point tables.

A delivery arrives as text lines: the folder listing, the labelled-id list,
the label files of labelled users and every line of every trajectory file.
Ingest runs as one lazy plan:

1. Lines are de-duplicated (a line delivered twice counts once) and parsed
   into typed fields with JVM-side string functions.
2. Lines are grouped by file.  Each file gets its data-line count, its first
   invalid line and the times of its first and last data lines, and a status:
   ``not_plt`` (name does not end in ``plt``), ``too_many_points`` (over
   ``max_points`` data lines), ``no_points``, ``bad_line`` or ``kept``.
3. Label lines of listed users are parsed; for each (user, start, end) the
   lowest-numbered line gives the mode of files whose bounds equal it exactly.
4. Kept files get dense activity ids and their data lines become points.

Kept files are small (at most a few thousand lines) and user folders are not used as
partition keys, so a heavy user spreads over many tasks.  Activity ids are
assigned without a global sort: files are spread over hash chunks, numbered
inside each chunk, and offset by the running total of chunk sizes, which is a
table with one row per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackwise.sources.tables import Delivery

MAX_POINTS = 2500
HEADER_LINES = 6
ID_CHUNKS = 1024
# Each activity's points get ids activity_id * POINT_ID_STRIDE + seq, so point
# ids are unique and follow file order; seq is an INT, so it always fits.
POINT_ID_STRIDE = 1 << 32

# Columns of the point rows an ingest returns.
INGESTED_POINT_COLUMNS = ["user_id", "file_path", "seq", "activity_id", "lat", "lon", "altitude", "date_days",
                          "date_time", "start_date_time", "end_date_time", "transportation_mode"]

_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
# A whole data line: seven fields, numbers in fields 1, 2, 4 and 5, a date, a time, and at most one carriage return.
# White space may surround a number, and one Unicode line end may follow it.
_FIELD = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*[\x{85}\x{2028}\x{2029}]?"
_DATA_LINE = (f"^{_FIELD},{_FIELD},[^,]*,{_FIELD},{_FIELD}," r"[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]{2}:[0-9]{2}:[0-9]{2}\r?\z")


def strip_one_cr(col) -> F.Column:
    """The text with one trailing carriage return removed."""
    return F.regexp_replace(col, r"\r\z", "")


def listed_user_ids(labeled_ids: DataFrame) -> DataFrame:
    """Distinct non-empty ids of the labelled-id list, one trailing CR removed."""
    ids = labeled_ids.select(strip_one_cr(F.col("line")).alias("user_id"))
    return ids.filter(F.col("user_id") != "").distinct()


def discover_users(user_folders: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """One row per user folder, empty folders included, flagged when listed."""
    listed = listed_user_ids(labeled_ids).withColumn("has_labels", F.lit(True))
    return (user_folders.select(F.col("user_dir").alias("user_id"))
            .join(listed, "user_id", "left")
            .select("user_id", F.coalesce("has_labels", F.lit(False)).alias("has_labels")))


DISCOVER_USERS_SQL = """
SELECT f.user_dir AS user_id,
       EXISTS (SELECT 1 FROM labeled_ids l
               WHERE regexp_replace(l.line, '\\r$', '') = f.user_dir) AS has_labels
FROM user_folders f
"""


def labeled_ids_audit(labeled_ids: DataFrame, user_folders: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Per listed id: lines naming it, and whether a folder and a labels file exist."""
    ids = (labeled_ids.select(strip_one_cr(F.col("line")).alias("user_id"))
           .filter(F.col("user_id") != "")
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines")))
    folders = user_folders.select(F.col("user_dir").alias("user_id"), F.lit(True).alias("has_folder")).distinct()
    files = label_lines.select(F.col("user_dir").alias("user_id")).distinct() \
        .withColumn("has_labels_file", F.lit(True))
    return (ids.join(folders, "user_id", "left").join(files, "user_id", "left")
            .select("user_id", "n_lines",
                    F.coalesce("has_folder", F.lit(False)).alias("has_folder"),
                    F.coalesce("has_labels_file", F.lit(False)).alias("has_labels_file")))


LABELED_IDS_AUDIT_SQL = """
WITH i AS (SELECT regexp_replace(line, '\\r$', '') AS user_id FROM labeled_ids)
SELECT user_id, count(*) AS n_lines,
       EXISTS (SELECT 1 FROM user_folders f WHERE f.user_dir = i.user_id) AS has_folder,
       EXISTS (SELECT 1 FROM label_lines l WHERE l.user_dir = i.user_id) AS has_labels_file
FROM i WHERE user_id <> '' GROUP BY user_id
"""


def parse_trajectory_lines(trajectory_lines: DataFrame) -> DataFrame:
    """De-duplicated lines with data fields parsed.

    Adds ``is_data`` (after the header), ``valid`` (exactly seven fields,
    numbers in fields 1, 2, 4, 5, an altitude that fits an INT, a valid date
    and time), and typed ``lat``,
    ``lon``, ``altitude`` (rounded half away from zero), ``date_days`` and
    ``date_time``.
    """
    # One pattern checks the whole line, and only lines that fit it are split.  Separate
    # projections keep the split from being repeated inside every typed field.
    keys = ["user_dir", "file_path", "line_no", "received_at"]
    line, f = F.col("line"), F.col("f")
    split = trajectory_lines.select(*keys, F.when(line.rlike(_DATA_LINE), F.split(line, ",", -1)).alias("f"))
    typed = split.select(
        *keys, F.get(f, 0).try_cast("double").alias("lat"), F.get(f, 1).try_cast("double").alias("lon"),
        F.round(F.get(f, 3).try_cast("double"), 0).try_cast("int").alias("altitude"),
        F.get(f, 4).try_cast("double").alias("date_days"),
        F.concat(F.get(f, 5), F.lit(" "), F.substring(F.get(f, 6), 1, 8)).try_cast("timestamp_ntz").alias("date_time"))
    fields = ["lat", "lon", "altitude", "date_days", "date_time"]
    valid = F.col("date_time").isNotNull() & F.col("altitude").isNotNull()
    # Repeated rows are exact copies, so a plain distinct removes them.  It works
    # on parsed rows, which are short whatever the line was.  Its map-side
    # partial aggregation collapses copies before the shuffle, and the shuffle is
    # keyed by the whole row, so a file delivered many times is neither sent
    # whole to one task nor shuffled once per copy.
    rows = typed.select(*keys, *[F.when(valid, F.col(c)).alias(c) for c in fields]).distinct()
    return rows.select(*keys, (F.col("line_no") > HEADER_LINES).alias("is_data"),
                       F.col("date_time").isNotNull().alias("valid"), *fields)


def classify_files(parsed: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """One row per (user_dir, file_path) with its data-line count and status.

    Columns: ``user_dir, file_path, n_data_lines, status, first_bad_line,
    first_point_time, last_point_time, received_at, line_count``.
    """
    data = F.col("is_data")
    facts = parsed.groupBy("user_dir", "file_path").agg(
        F.count_if(data).cast("long").alias("n_data_lines"),
        F.min(F.when(data & ~F.col("valid"), F.col("line_no"))).alias("bad_line"),
        F.min_by(F.when(data, F.col("date_time")), F.when(data, F.col("line_no"))).alias("first_point_time"),
        F.max_by(F.when(data, F.col("date_time")), F.when(data, F.col("line_no"))).alias("last_point_time"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"))
    status = (F.when(~F.col("file_path").endswith("plt"), "not_plt")
              .when(F.col("n_data_lines") > max_points, "too_many_points")
              .when(F.col("n_data_lines") == 0, "no_points")
              .when(F.col("bad_line").isNotNull(), "bad_line")
              .otherwise("kept"))
    return facts.select(
        "user_dir", "file_path", "n_data_lines", status.alias("status"),
        F.when(status == "bad_line", F.col("bad_line")).cast("int").alias("first_bad_line"),
        "first_point_time", "last_point_time", "received_at", "line_count")


VALIDATE_TRAJECTORY_FILES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (user_dir, file_path, line_no) * FROM trajectory_lines),
p AS (
  SELECT user_dir, file_path, line_no, line_no > 6 AS is_data,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM l),
v AS (
  SELECT *, len(f) = 7
          AND regexp_matches(f[1], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
          AND regexp_matches(f[2], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
          AND regexp_matches(f[4], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
          AND regexp_matches(f[5], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
          AND regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          AND regexp_matches(f[7], '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
          AND try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid
  FROM p),
g AS (
  SELECT user_dir, file_path, count(*) FILTER (WHERE is_data) AS n_data_lines,
         min(line_no) FILTER (WHERE is_data AND NOT coalesce(valid, false)) AS bad_line
  FROM v GROUP BY 1, 2)
SELECT user_dir, file_path, n_data_lines,
       CASE WHEN NOT suffix(file_path, 'plt') THEN 'not_plt'
            WHEN n_data_lines > 2500 THEN 'too_many_points'
            WHEN n_data_lines = 0 THEN 'no_points'
            WHEN bad_line IS NOT NULL THEN 'bad_line' ELSE 'kept' END AS status,
       CASE WHEN suffix(file_path, 'plt') AND n_data_lines BETWEEN 1 AND 2500
            THEN bad_line END::INTEGER AS first_bad_line
FROM g
"""


# Plain-SQL statement of the kept files, their points and label modes, shared
# by the DuckDB tests of ingest, label matching and lateness.
_NUM_RE = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
INGEST_CTES = rf"""
l AS (SELECT DISTINCT ON (user_dir, file_path, line_no) * FROM trajectory_lines),
p AS (SELECT user_dir, file_path, line_no, received_at, line_no > 6 AS is_data,
             string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM l),
v AS (SELECT *, coalesce(len(f) = 7 AND regexp_matches(f[1], {_NUM_RE}) AND regexp_matches(f[2], {_NUM_RE})
                AND regexp_matches(f[4], {_NUM_RE}) AND regexp_matches(f[5], {_NUM_RE})
                AND regexp_matches(f[6], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                AND regexp_matches(f[7], '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                AND try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid
      FROM p),
fs AS (SELECT user_dir, file_path, count(*) FILTER (WHERE is_data) AS n,
              min(line_no) FILTER (WHERE is_data AND NOT valid) AS bad, max(received_at) AS received_at
       FROM v GROUP BY 1, 2),
kept AS (SELECT * FROM fs WHERE suffix(file_path, 'plt') AND n BETWEEN 1 AND 2500 AND bad IS NULL),
pts AS (SELECT v.user_dir, v.file_path, v.line_no,
               (row_number() OVER (PARTITION BY v.user_dir, v.file_path ORDER BY v.line_no) - 1)::INTEGER AS seq,
               f[1]::DOUBLE AS lat, f[2]::DOUBLE AS lon, round(f[4]::DOUBLE)::INTEGER AS altitude,
               f[5]::DOUBLE AS date_days, strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') AS date_time
        FROM v JOIN kept k ON k.user_dir = v.user_dir AND k.file_path = v.file_path WHERE v.is_data),
bounds AS (SELECT user_dir, file_path, arg_min(date_time, line_no) AS s, arg_max(date_time, line_no) AS e,
                  count(*) AS n FROM pts GROUP BY 1, 2),
listed AS (SELECT DISTINCT regexp_replace(line, '\r$', '') AS user_dir FROM labeled_ids),
tok AS (SELECT user_dir, line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t
        FROM label_lines WHERE line_no <> 1 AND user_dir IN (SELECT user_dir FROM listed)),
lab AS (SELECT user_dir, line_no,
               try_strptime(replace(t[1], '/', '-') || ' ' || t[2], '%Y-%m-%d %H:%M:%S') AS st,
               try_strptime(replace(t[3], '/', '-') || ' ' || t[4], '%Y-%m-%d %H:%M:%S') AS en, t[5] AS mode
        FROM tok WHERE len(t) = 5 AND regexp_matches(t[1], '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
          AND regexp_matches(t[3], '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
          AND regexp_matches(t[2], '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
          AND regexp_matches(t[4], '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')),
labv AS (SELECT * FROM lab WHERE st IS NOT NULL AND en IS NOT NULL),
m AS (SELECT user_dir, st, en, arg_min(mode, line_no) AS mode, min(line_no) AS first_line
      FROM labv GROUP BY 1, 2, 3)
"""

INGESTED_POINTS_SQL = f"""
WITH {INGEST_CTES}
SELECT p.user_dir AS user_id, p.file_path, p.seq, p.lat, p.lon, p.altitude, p.date_days, p.date_time,
       b.s AS start_date_time, b.e AS end_date_time, m.mode AS transportation_mode
FROM pts p JOIN bounds b ON b.user_dir = p.user_dir AND b.file_path = p.file_path
LEFT JOIN m ON m.user_dir = p.user_dir AND m.st = b.s AND m.en = b.e
"""

INGESTED_ACTIVITIES_SQL = f"""
WITH {INGEST_CTES}
SELECT b.user_dir AS user_id, b.file_path, b.s AS start_date_time, b.e AS end_date_time, b.n AS n_points,
       m.mode AS transportation_mode
FROM bounds b LEFT JOIN m ON m.user_dir = b.user_dir AND m.st = b.s AND m.en = b.e
"""

LABEL_MATCHES_SQL = f"""
WITH {INGEST_CTES},
c AS (SELECT user_dir, s, e, count(*) AS k FROM bounds GROUP BY 1, 2, 3)
SELECT l.user_dir, l.line_no, l.st AS start_date_time, l.en AS end_date_time, l.mode,
       coalesce(c.k, 0) AS n_matches,
       coalesce(c.k, 0) > 0 AND l.line_no = m.first_line AS used
FROM labv l LEFT JOIN c ON c.user_dir = l.user_dir AND c.s = l.st AND c.e = l.en
LEFT JOIN m ON m.user_dir = l.user_dir AND m.st = l.st AND m.en = l.en
"""

LATE_FILE_REPORT_SQL = f"""
WITH {INGEST_CTES}
SELECT b.user_dir, b.file_path, b.e AS last_point_time, k.received_at,
       date_diff('second', b.e, k.received_at) AS delay_seconds
FROM bounds b JOIN kept k ON k.user_dir = b.user_dir AND k.file_path = b.file_path
"""


def parse_label_lines(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Valid label lines of listed users: ``user_dir, line_no, start, end, mode``.

    Line 1 is a header.  A line is trimmed of surrounding white space and
    split on runs of white space; lines that do not give five tokens with
    valid ``yyyy/MM/dd HH:mm:ss`` times are left out.  The mode is kept as
    written.
    """
    listed = listed_user_ids(labeled_ids).withColumnRenamed("user_id", "user_dir")
    body = (label_lines.filter(F.col("line_no") != 1)
            .join(listed, "user_dir", "left_semi"))
    tok = F.split(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""), r"\s+", -1)

    def stamp(d, t):
        ok = F.get(tok, d).rlike(_SLASH_DATE) & F.get(tok, t).rlike(_TIME)
        text = F.concat(F.regexp_replace(F.get(tok, d), "/", "-"), F.lit(" "), F.get(tok, t))
        return F.when(ok, text.try_cast("timestamp_ntz"))

    parsed = body.select("user_dir", "line_no", F.size(tok).alias("n_tok"),
                         stamp(0, 1).alias("start_date_time"), stamp(2, 3).alias("end_date_time"),
                         F.get(tok, 4).alias("mode"))
    return (parsed.filter((F.col("n_tok") == 5) & F.col("start_date_time").isNotNull()
                          & F.col("end_date_time").isNotNull())
            .drop("n_tok"))


def label_modes(labels: DataFrame) -> DataFrame:
    """Per (user_dir, start, end): the mode of the lowest-numbered label line."""
    return labels.groupBy("user_dir", "start_date_time", "end_date_time").agg(
        F.min_by("mode", "line_no").alias("transportation_mode"),
        F.min("line_no").alias("label_line_no"))


def assign_ids(files: DataFrame, offset: int | F.Column = 0, n_chunks: int = ID_CHUNKS,
               id_col: str = "activity_id") -> DataFrame:
    """Give each (user_dir, file_path) a dense id starting at ``offset + 1``.

    Files are hashed into ``n_chunks`` chunks and numbered inside each chunk
    in (user_dir, file_path) order; each chunk starts after the running total
    of the chunks before it.  The result depends only on the set of files, so
    a recomputed partition gets the same ids.
    """
    chunked = files.withColumn("_chunk", F.pmod(F.xxhash64("user_dir", "file_path"), F.lit(n_chunks)))
    numbered = chunked.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_chunk").orderBy("user_dir", "file_path")))
    sizes = chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0))).drop("_n")
    base = offset if isinstance(offset, F.Column) else F.lit(offset)
    return (numbered.join(starts, "_chunk")
            .withColumn(id_col, (base + F.col("_start") + F.col("_rn")).cast("long"))
            .drop("_chunk", "_rn", "_start"))


@dataclass
class IngestPlan:
    """Lazy results of ingesting one delivery."""

    users: DataFrame          # user_id, has_labels
    files: DataFrame          # every file with its status
    activities: DataFrame     # kept files: user_id, file_path, activity_id, bounds, n_points, mode
    points: DataFrame         # one row per data line of a kept file
    labels: DataFrame         # valid label lines of listed users


def kept_activities(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Kept files with their exactly matching label's mode (ids not yet assigned)."""
    modes = label_modes(labels).drop("label_line_no")
    kept = files.filter(F.col("status") == "kept")
    return (kept.join(modes, (kept.user_dir == modes.user_dir)
                      & (kept.first_point_time == modes.start_date_time)
                      & (kept.last_point_time == modes.end_date_time), "left")
            .select(kept.user_dir, kept.file_path, kept.first_point_time.alias("start_date_time"),
                    kept.last_point_time.alias("end_date_time"),
                    kept.n_data_lines.alias("n_points"), modes.transportation_mode))


def file_points(parsed: DataFrame, activities: DataFrame) -> DataFrame:
    """Data lines of the given activities' files as point rows, ``seq`` from 0."""
    data = parsed.filter(F.col("is_data")).join(
        activities.select("user_dir", "file_path", "activity_id", "start_date_time", "end_date_time",
                          "transportation_mode"), ["user_dir", "file_path"])
    w = Window.partitionBy("user_dir", "file_path").orderBy("line_no")
    return data.select(
        F.col("user_dir").alias("user_id"), "file_path",
        (F.row_number().over(w) - 1).cast("int").alias("seq"),
        "activity_id", "lat", "lon", "altitude", "date_days", "date_time",
        "start_date_time", "end_date_time", "transportation_mode")


def plan_ingest(delivery: Delivery, max_points: int = MAX_POINTS, id_offset: int | F.Column = 0) -> IngestPlan:
    """The lazy ingest plan of a delivery (nothing runs until it is written)."""
    parsed = parse_trajectory_lines(delivery.trajectory_lines)
    files = classify_files(parsed, max_points)
    labels = parse_label_lines(delivery.label_lines, delivery.labeled_ids)
    acts = assign_ids(kept_activities(files, labels), id_offset)
    points = file_points(parsed, acts)
    users = discover_users(delivery.user_folders, delivery.labeled_ids)
    return IngestPlan(users, files, acts.withColumnRenamed("user_dir", "user_id"), points, labels)


def label_matches(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Each valid label line with the number of kept files it matches exactly."""
    kept = files.filter(F.col("status") == "kept").select(
        "user_dir", F.col("first_point_time").alias("start_date_time"),
        F.col("last_point_time").alias("end_date_time"))
    n = kept.groupBy("user_dir", "start_date_time", "end_date_time").agg(F.count(F.lit(1)).alias("n_matches"))
    first_line = label_modes(labels).select("user_dir", "start_date_time", "end_date_time", "label_line_no")
    key = ["user_dir", "start_date_time", "end_date_time"]
    return (labels.join(n, key, "left").join(first_line, key, "left")
            .select("user_dir", "line_no", "start_date_time", "end_date_time", "mode",
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    ((F.coalesce("n_matches", F.lit(0)) > 0)
                     & (F.col("line_no") == F.col("label_line_no"))).alias("used")))


def late_file_report(files: DataFrame) -> DataFrame:
    """Kept files with how long after their last point they landed."""
    from trackwise.functions.timeutil import seconds_between
    return (files.filter(F.col("status") == "kept")
            .select("user_dir", "file_path", "last_point_time", "received_at",
                    seconds_between("last_point_time", "received_at").alias("delay_seconds")))


def ingest_activities(plan: IngestPlan) -> DataFrame:
    """The activity table of an ingest, one row per kept file."""
    return plan.activities.select("user_id", "file_path", "activity_id", "start_date_time", "end_date_time",
                                  F.col("n_points").cast("long"), "transportation_mode")


def quarantined_files(files: DataFrame) -> DataFrame:
    """Files that ingest refuses to load, with the reason."""
    return files.filter(F.col("status").isin("no_points", "bad_line")).select(
        "user_dir", "file_path", F.col("status").alias("reason"), "first_bad_line", "n_data_lines")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
