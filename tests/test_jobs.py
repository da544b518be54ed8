"""Jobs that write or estimate: merge, de-duplication, partitioned output, estimates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackwise.operators import quality
from trackwise.plans import jobs, merge
from trackwise.sources.tables import read_store


def _root(sf="sf0.01"):
    return os.path.join(data_dir(), sf)


def test_merge_adds_delivery_once(spark):
    root = _root()
    base = read_store(spark, root)
    target = tempfile.mkdtemp(prefix="merge-") + "/store"
    report = jobs.merge_delivery_into_store(spark, root, target)
    n_store = base.activities.count()
    assert report.filter(~F.col("is_new")).count() == n_store
    n_new = report.filter("is_new").count()
    assert n_new > 0
    assert report.select("activity_id").distinct().count() == report.count()
    kept = jobs.ingest_activities(spark, root).count()
    assert n_new <= kept
    # Merging the same delivery into the same target again changes nothing.
    again = jobs.merge_delivery_into_store(spark, root, target)
    assert sorted(again.collect()) == sorted(report.collect())
    merged = merge.read_merged(spark, base, target)
    assert merged.users.count() == merged.users.select("id").distinct().count()
    assert merged.trackpoints.count() == merged.trackpoints.select("id").distinct().count()


def test_dedupe_keeps_lowest_id_and_its_points(spark):
    root = _root()
    target = tempfile.mkdtemp(prefix="dedupe-") + "/out"
    kept = jobs.dedupe_activities(spark, root, target)
    store = read_store(spark, root)
    groups = store.activities.groupBy("user_id", "transportation_mode", "start_date_time", "end_date_time").count()
    assert kept.count() == groups.count()
    points = spark.read.parquet(f"{target}/trackpoint")
    assert points.join(kept.select(F.col("id").alias("activity_id")), "activity_id", "left_anti").count() == 0
    assert points.count() == kept.agg(F.sum("n_points")).first()[0]


def test_points_by_day_replaced_on_rerun(spark):
    root = _root()
    target = tempfile.mkdtemp(prefix="byday-") + "/points"
    first = {r.day: (r.n_points, r.n_activities) for r in jobs.write_points_by_day(spark, root, target).collect()}
    second = {r.day: (r.n_points, r.n_activities) for r in jobs.write_points_by_day(spark, root, target).collect()}
    assert first == second
    assert sum(v[0] for v in first.values()) == jobs.enrich_points(spark, root).count()
    back = spark.read.parquet(target).filter(F.col("day") == min(first))
    assert back.select("day").distinct().count() == 1


def test_integrity_counts_injected_faults(spark):
    store = read_store(spark, _root("sf0.001"))
    users = store.users.unionByName(spark.createDataFrame([("00000", None)], "id string, has_labels boolean"))
    acts = store.activities.unionByName(store.activities.limit(1).withColumn("user_id", F.lit("nobody")))
    tps = store.trackpoints.unionByName(store.trackpoints.limit(1).withColumn("activity_id", F.lit(-5)))
    got = {(r.table_name, r.rule): r.violations for r in quality.check_integrity(users, acts, tps).collect()}
    assert got[("gps_user", "pk:id")] == 2
    assert got[("gps_user", "not_null:has_labels")] == 1
    assert got[("activity", "pk:id")] == 2
    assert got[("activity", "fk:user_id")] == 1
    assert got[("trackpoint", "fk:activity_id")] == 1
    assert len(got) == 18


def _exact(root: str, sql: str) -> dict:
    con = duckdb.connect()
    for t in ("activity", "trackpoint"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


def test_distinct_user_estimates_within_bounds(spark):
    root = _root("sf0.1")
    exact = _exact(root, "SELECT CAST(t.date_time AS DATE), count(DISTINCT a.user_id) FROM trackpoint t "
                         "JOIN activity a ON a.id = t.activity_id GROUP BY 1")
    got = {(r.day,): r.n_users_approx for r in jobs.approx_daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[k] == 1 for k, v in exact.items() if v == 1)


def test_cell_estimates_within_bounds(spark):
    root = _root("sf0.1")
    exact = _exact(root, "SELECT CAST(floor(t.lat * 100) AS INTEGER), CAST(floor(t.lon * 100) AS INTEGER), "
                         "count(*), count(DISTINCT a.user_id) FROM trackpoint t JOIN activity a "
                         "ON a.id = t.activity_id GROUP BY 1, 2")
    got = {(r.lat_cell, r.lon_cell): r.n_users_approx for r in jobs.approx_distinct_users_per_cell(spark, root).collect()}
    assert set(got) == {k[:2] for k in exact}
    errs = [abs(got[k[:2]] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[k[:2]] <= k[2] for k in exact)


def test_quantile_estimates_within_rank_bounds(spark):
    root = _root("sf0.1")
    counts = sorted(_exact(root, "SELECT a.user_id, count(*) FROM trackpoint t JOIN activity a "
                                 "ON a.id = t.activity_id GROUP BY 1").values())
    (row,) = jobs.approx_points_per_user_quantiles(spark, root).collect()
    n = len(counts)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_classifier_beats_majority_on_held_out(spark):
    root = _root("sf0.1")
    pred = jobs.transport_mode_classifier(spark, root)
    acts = read_store(spark, root).activities
    assert pred.count() == acts.count()
    held = (pred.join(acts.select(F.col("id").alias("activity_id"), F.lower("transportation_mode").alias("m")),
                      "activity_id")
            .filter(F.col("m").isNotNull() & (F.col("activity_id") % 5 == 0)))
    n = held.count()
    acc = held.filter(F.col("m") == F.col("predicted_mode")).count() / n
    majority = held.groupBy("m").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority + 0.10
    again = jobs.transport_mode_classifier(spark, root)
    assert pred.exceptAll(again).count() == 0


def test_crowd_at_one_place_and_time(spark):
    """A thousand made-up users at one spot, and one a street further."""
    from trackwise.operators import graph, proximity

    n, t = 1000, dt.datetime(2024, 5, 1, 8, 0, 0)
    acts = spark.range(n + 1).selectExpr("id", "format_string('%05d', id) AS user_id")
    points = spark.createDataFrame([(i, i, 10.0 if i < n else 10.01, 20.0, t) for i in range(n + 1)],
                                   "id long, activity_id long, lat double, lon double, date_time timestamp_ntz")
    assert proximity.close_user_count(acts, points).first().n_users == n
    assert {r.n_contacts for r in proximity.encounter_counts_per_user(acts, points).collect()} == {n - 1}
    groups = graph.encounter_groups(acts, points)
    assert groups.count() == n and groups.select("group_id", "group_size").distinct().collect() == [("00000", n)]
