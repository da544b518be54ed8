"""Exactly-once processing of trajectory files as their lines land.

Trajectory lines arrive as Parquet files in a landing folder; all lines of one
trajectory file land together.  A Structured Streaming query reads the folder
and hands each micro-batch to a :class:`LandingJob` through ``foreachBatch``:

* the batch's lines are de-duplicated and grouped into files, each with the
  same status the batch ingest gives it (kept, skipped or quarantined);
* files already recorded in the job's registry by an earlier batch are
  dropped, so a file delivered again adds nothing;
* the job writes its outputs for the batch into
  ``<table>/batch_id=<n>/attempt=<id>`` folders, the registry records the
  batch's files, and a marker in ``_commits`` records the attempt last.

Readers only see committed attempts, taking the smallest attempt of a batch
when a replay committed twice (replays see the same input, so attempts are
equal).  The streaming checkpoint replays an unfinished batch with the same
input, so a stop at any moment followed by a restart gives the same final
tables, and nothing written earlier is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise import schema
from trackwise.plans.ingest import classify_files, parse_trajectory_lines


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed trajectory lines (declared schema), by default all that wait in one batch."""
    reader = spark.readStream.schema(schema.TRAJECTORY_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def table_path(out: str, table: str) -> str:
    return f"{out}/{table}"


def attempt_path(out: str, table: str, batch_id: int, attempt: str) -> str:
    return f"{table_path(out, table)}/batch_id={batch_id}/attempt={attempt}"


def write_batch(df: DataFrame, out: str, table: str, batch_id: int, attempt: str,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as this attempt's part of ``table`` (never over existing files)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt_path(out, table, batch_id, attempt))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed(spark: SparkSession, out: str) -> DataFrame:
    """``(batch_id, attempt)``: the attempt whose output counts for each batch."""
    path = table_path(out, "_commits")
    if not _exists(spark, path):
        return spark.createDataFrame([], "batch_id long, attempt string")
    marks = spark.read.schema("done boolean, batch_id long, attempt string").parquet(path)
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def read_output(spark: SparkSession, out: str, table: str, ddl: str, before_batch: int | None = None,
                current: tuple[int, str] | None = None, where=None) -> DataFrame:
    """Committed batches of an output table, plus the ``current`` (batch, attempt).

    With ``before_batch`` only batches before it are read; ``where`` is a
    filter applied at the scan (on partition columns it prunes folders).
    """
    schema = ddl + ", batch_id long, attempt string"
    path = table_path(out, table)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.filter(where)
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    keep = committed(spark, out)
    if current is not None:
        keep = keep.filter(F.col("batch_id") != current[0]).unionByName(
            spark.createDataFrame([current], "batch_id long, attempt string"))
    return df.join(keep, ["batch_id", "attempt"], "left_semi")


REGISTRY_DDL = "user_dir string, file_path string, status string, bucket int"
# The registry is partitioned by a hash bucket of the file key, so a batch
# reads only the buckets its files fall in.
REGISTRY_BUCKETS = 256


def _bucket():
    return F.pmod(F.xxhash64("user_dir", "file_path"), F.lit(REGISTRY_BUCKETS)).cast("int")


@dataclass
class Batch:
    """What a job sees of one micro-batch."""

    spark: SparkSession
    batch_id: int
    attempt: str
    out: str
    parsed: DataFrame       # de-duplicated, parsed lines of all its files, also of those seen before
    files: DataFrame        # the batch's new files with their status

    def write(self, df: DataFrame, table: str) -> None:
        write_batch(df, self.out, table, self.batch_id, self.attempt)

    def path(self, table: str) -> str:
        return attempt_path(self.out, table, self.batch_id, self.attempt)


class LandingJob:
    """A job over landing files; subclasses write per-batch outputs and read results."""

    name = "landing"

    def process(self, batch: Batch) -> None:
        raise NotImplementedError

    def result(self, spark: SparkSession, out: str) -> DataFrame:
        raise NotImplementedError


class _Processor:
    def __init__(self, job: LandingJob, out: str):
        self.job, self.out = job, out

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Parsing costs more than all that follows, so it runs once for the whole batch.
        # A file's lines stay in one partition, so that jobs group, join and order them without another shuffle.
        parsed = parse_trajectory_lines(batch_df).repartition("user_dir", "file_path").persist()
        files_all = classify_files(parsed).withColumn("bucket", _bucket()).persist()
        buckets = [r.bucket for r in files_all.select("bucket").distinct().collect()]
        seen = read_output(spark, self.out, "registry", REGISTRY_DDL, before_batch=batch_id,
                           where=F.col("bucket").isin(buckets))
        files = files_all.join(seen.select("user_dir", "file_path", "bucket"),
                               ["user_dir", "file_path", "bucket"], "left_anti").drop("bucket").persist()
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch = Batch(spark, batch_id, attempt, self.out, parsed, files)
        self.job.process(batch)
        # Rows of a bucket come together first: one small file a bucket, not one for each task and bucket.
        write_batch(files.select("user_dir", "file_path", "status", _bucket().alias("bucket")).repartition("bucket"), self.out,
                    "registry", batch_id, attempt, partition_by=["bucket"])
        batch.write(spark.createDataFrame([(True,)], "done boolean"), "_commits")
        files.unpersist()
        files_all.unpersist()
        parsed.unpersist()


def run_landing_job(spark: SparkSession, job: LandingJob, landing: str, out: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    timeout_s: float | None = None):
    """Run ``job`` over the landing folder, keeping progress under ``out/_checkpoint``.

    With ``available_now`` the query processes everything landed so far in
    micro-batches and stops; run it again later to pick up new files.
    Otherwise it keeps running and the started query is returned.
    """
    writer = (landing_stream(spark, landing, max_files_per_trigger).writeStream
              .queryName(f"{job.name}_{abs(hash(out)) % 10**8}")
              .option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(_Processor(job, out)))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
        if query.exception():
            raise query.exception()
        return query
    return writer.start()
