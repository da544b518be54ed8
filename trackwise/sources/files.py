"""Read a raw delivery folder tree into the delivery line tables.

Layout::

    <root>/labeled_ids.txt                 one user id per line
    <root>/Data/<user>/                    one folder per user, possibly empty
    <root>/Data/<user>/labels.txt          header line, then label intervals
    <root>/Data/<user>/<any path>          trajectory files at any depth

Files are read whole with the text source (one row per file, split into
numbered lines with ``posexplode``), so every line keeps its number and the
reading is spread over tasks by file.  The only driver-side work is listing
the immediate subfolders of ``Data``, which the file sources cannot see when
they are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.sources.tables import Delivery


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def _numbered_lines(whole: DataFrame) -> DataFrame:
    """``(path, line_no, line, received_at)`` from whole-file rows.

    Lines split on LF; a carriage return before it stays in the line, as it
    does in the landed tables.  The empty piece after a final newline is not
    a line.
    """
    # File paths come URI-encoded; '+' is protected so decoding keeps it.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    pieces = whole.select(path.alias("path"),
                          F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                          F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
                          F.size(F.split(F.col("value"), "\n", -1)).alias("n"))
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return pieces.filter(~last_empty).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
                                             "received_at")


def read_delivery_tree(spark: SparkSession, root: str) -> Delivery:
    """The four delivery tables of a raw folder tree."""
    root = root.rstrip("/")
    data = f"{root}/Data"
    users = _list_dirs(spark, data)
    folders = spark.createDataFrame([(u,) for u in users], "user_dir string")
    labeled = spark.read.text(f"{root}/labeled_ids.txt", lineSep="\n").select(F.col("value").alias("line"))
    whole = spark.read.text(data, wholetext=True, recursiveFileLookup=True)
    lines = _numbered_lines(whole)
    # Listed paths are absolute; a folder above may be called Data too, so cut after the root itself.
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(data)
    folder = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath()
    below = F.regexp_replace(F.col("path"), r"^[a-zA-Z0-9+.-]+:(//[^/]*)?(?=/)", "")
    inner = F.substr(below, F.lit(len(folder) + 2))
    located = lines.select(
        F.regexp_extract(inner, r"^([^/]+)/", 1).alias("user_dir"),
        F.regexp_extract(inner, r"^[^/]+/(.+)$", 1).alias("file_path"),
        "line_no", "line", "received_at").filter(F.col("file_path") != "")
    is_labels = F.col("file_path") == "labels.txt"
    label_lines = located.filter(is_labels).select("user_dir", "line_no", "line")
    trajectory_lines = located.filter(~is_labels).select("user_dir", "file_path", "line_no", "line", "received_at")
    return Delivery(folders, labeled, label_lines, trajectory_lines)
