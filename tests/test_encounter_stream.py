"""Close encounters found while files land: each written when first found, and again only if it was earlier."""

from __future__ import annotations

import datetime as dt

from trackwise.session import new_work_dir
from trackwise.streaming import jobs
from trackwise.streaming.landing import read_output

NOON = dt.datetime(2024, 3, 9, 12)


def test_encounters_across_batches(spark):
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "encounters")

    def land(*files):
        rows = []
        for user, path, seconds in files:
            lines = ["header"] * 6 + [f"{NOON + dt.timedelta(seconds=s):10.5,20.5,0,100,45360.5,%Y-%m-%d,%H:%M:%S}" for s in seconds]
            rows += [(user, path, i + 1, line, NOON) for i, line in enumerate(lines)]
        ddl = "user_dir string, file_path string, line_no int, line string, received_at timestamp_ntz"
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(landing)
        got = jobs.stream_close_encounters(spark, landing, out)
        written = read_output(spark, out, "pairs", jobs.CloseEncountersStream.PAIR_DDL)
        return {(r.user_a, r.user_b): (r.first_met - NOON).seconds for r in got.collect()}, written.count()
    assert land(("b", "b/1.plt", [100, 400]), ("c", "c/1.plt", [110])) == ({("b", "c"): 110}, 1)
    assert land(("a", "a/1.plt", [420, 431])) == ({("b", "c"): 110, ("a", "b"): 420}, 2)
    # Later meetings of known pairs add nothing, also when a file lands twice.
    assert land(("a", "a/2.plt", [430]), ("a", "a/1.plt", [420, 431])) == ({("b", "c"): 110, ("a", "b"): 420}, 2)
    assert land(("a", "a/3.plt", [90, 141])) == ({("b", "c"): 110, ("a", "b"): 100, ("a", "c"): 110}, 4)
