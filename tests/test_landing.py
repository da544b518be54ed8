"""What a job over landing files is given."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from trackwise import schema
from trackwise.streaming.landing import LandingJob, run_landing_job


class _PartitionsPerFile(LandingJob):
    """Notes over how many partitions the lines of one file are spread."""

    name = "partitions_per_file"

    def process(self, batch):
        spread = batch.parsed.select("user_dir", "file_path", F.spark_partition_id().alias("p")).distinct()
        self.most = spread.groupBy("user_dir", "file_path").count().agg(F.max("count")).first()[0]
        self.files = batch.files.count()


def test_lines_of_a_file_stay_together(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    # Made up for the test: five files of 40 lines.
    (spark.range(200).selectExpr("'u' AS user_dir", "concat(id % 5, '.plt') AS file_path", "CAST(id DIV 5 + 1 AS INT) AS line_no",
                                 "'39.9,116.3,0,100,39000,2020-01-05,10:00:00' AS line",
                                 "TIMESTAMP_NTZ '2020-01-05 12:00:00' AS received_at")
     .select(*schema.TRAJECTORY_LINES.names).write.parquet(f"{folder}/in"))
    job = _PartitionsPerFile()
    changed = {"spark.sql.shuffle.partitions": "4", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        run_landing_job(spark, job, f"{folder}/in", f"{folder}/out")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert (job.files, job.most) == (5, 1)
