"""Entry points: one function per query, taking ``(spark, root)``.

``root`` is the folder holding the tables as ``<root>/<table>.parquet``.  Each
function reads what it needs with declared schemas and returns a lazy
DataFrame; nothing is collected here.  Jobs that must write (ingest, merge,
partitioned output, streaming) write below a fresh folder under the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import density, graph, motion, proximity, quality, usage
from trackwise.operators import classify, hubs, last_seen, mode_changes, places, publish, routes, simplify, stays, travel_time
from trackwise.plans import ingest, label_points as training, loads, merge, questions, store
from trackwise.sources import jdbc, sql
from trackwise.session import new_work_dir
from trackwise.sources.tables import read_delivery, read_store, read_table


def _store(spark: SparkSession, root: str):
    return read_store(spark, root)


# Counts and rankings over users and activities.

def table_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.table_counts(s.users, s.activities, s.trackpoints)


def trackpoints_per_user_stats(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.trackpoints_per_user_stats(s.activities, s.trackpoints)


def top_users_by_activities(spark: SparkSession, root: str) -> DataFrame:
    return usage.top_users_by_activities(read_table(spark, root, "activity"))


def users_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return usage.users_by_mode(read_table(spark, root, "activity"))


def top_users_by_mode_variety(spark: SparkSession, root: str) -> DataFrame:
    return usage.top_users_by_mode_variety(read_table(spark, root, "activity"))


def duplicate_activities(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_activities(read_table(spark, root, "activity"))


def overnight_user_count(spark: SparkSession, root: str) -> DataFrame:
    return usage.overnight_user_count(read_table(spark, root, "activity"))


def overnight_user_count_compat(spark: SparkSession, root: str) -> DataFrame:
    return usage.overnight_user_count(read_table(spark, root, "activity"), compat=True)


def overnight_activities(spark: SparkSession, root: str) -> DataFrame:
    return usage.overnight_activities(read_table(spark, root, "activity"))


def overnight_activities_compat(spark: SparkSession, root: str) -> DataFrame:
    return usage.overnight_activities(read_table(spark, root, "activity"), compat=True)


def most_used_mode(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.most_used_mode(s.users, s.activities)


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.label_coverage(s.users, s.activities)


def mode_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return usage.mode_usage_by_month(read_table(spark, root, "activity"))


def users_without_points(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.users_without_points(s.users, s.activities, s.trackpoints)


def enrich_points(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.enrich_points(s.activities, s.trackpoints)


def unknown_altitude_share(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return usage.unknown_altitude_share(s.activities, s.trackpoints)


# Sequences, distances and altitude.

def segment_distances(spark: SparkSession, root: str) -> DataFrame:
    return motion.segment_distances(read_table(spark, root, "trackpoint"))


def daily_distance(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.daily_distance(s.activities, s.trackpoints)


def longest_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.longest_daily_distance(s.activities, s.trackpoints)


def longest_daily_distance_compat(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.longest_daily_distance_compat(s.activities, s.trackpoints)


def user_mode_distance(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.user_mode_distance(s.activities, s.trackpoints)


def top_users_by_distance(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.top_users_by_distance(s.activities, s.trackpoints)


def top_altitude_gain(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.top_altitude_gain(s.activities, s.trackpoints)


def top_altitude_gain_compat(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.top_altitude_gain_compat(s.activities, s.trackpoints)


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.activity_summary(s.activities, s.trackpoints)


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.user_summary(s.users, s.activities, s.trackpoints)


def mode_distance_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return motion.mode_distance_totals(s.activities, s.trackpoints)


# Quality checks.

def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return quality.check_integrity(s.users, s.activities, s.trackpoints)


def invalid_activities(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return quality.invalid_activities(s.activities, s.trackpoints)


def backward_time_steps(spark: SparkSession, root: str) -> DataFrame:
    return quality.backward_time_steps(read_table(spark, root, "trackpoint"))


def activity_bounds_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return quality.activity_bounds_mismatch(s.activities, s.trackpoints)


def split_at_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.split_at_gaps(read_table(spark, root, "trackpoint"))


def overlapping_activities(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_activities(read_table(spark, root, "activity"))


# Proximity and encounter graphs.

def close_user_count(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.close_user_count(s.activities, s.trackpoints)


def close_users(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.close_users(s.activities, s.trackpoints)


def close_user_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.close_user_pairs(s.activities, s.trackpoints)


def encounter_counts_per_user(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.encounter_counts_per_user(s.activities, s.trackpoints)


def daily_close_user_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.daily_close_user_counts(s.activities, s.trackpoints)


def close_activity_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return proximity.close_activity_pairs(s.activities, s.trackpoints)


def encounter_groups(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return graph.encounter_groups(s.activities, s.trackpoints)


def contact_chain_reach(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return graph.contact_chain_reach(s.activities, s.trackpoints)


# Density and estimates.

def grid_density(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.grid_density(s.activities, s.trackpoints)


def hourly_point_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.hourly_point_counts(s.activities, s.trackpoints)


def origin_destination_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.origin_destination_counts(s.activities, s.trackpoints)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.approx_daily_active_users(s.activities, s.trackpoints)


def approx_distinct_users_per_cell(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.approx_distinct_users_per_cell(s.activities, s.trackpoints)


def approx_points_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return density.approx_points_per_user_quantiles(s.activities, s.trackpoints)


def approx_activity_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return density.approx_activity_duration_quantiles(read_table(spark, root, "activity"))


# Raw delivery: users, files, labels and the ingest itself.

def discover_users(spark: SparkSession, root: str) -> DataFrame:
    d = read_delivery(spark, root)
    return ingest.discover_users(d.user_folders, d.labeled_ids)


def labeled_ids_audit(spark: SparkSession, root: str) -> DataFrame:
    d = read_delivery(spark, root)
    return ingest.labeled_ids_audit(d.labeled_ids, d.user_folders, d.label_lines)


def validate_trajectory_files(spark: SparkSession, root: str) -> DataFrame:
    files = ingest.classify_files(ingest.parse_trajectory_lines(read_table(spark, root, "trajectory_lines")))
    return files.select("user_dir", "file_path", "n_data_lines", "status", "first_bad_line")


def label_matches(spark: SparkSession, root: str) -> DataFrame:
    d = read_delivery(spark, root)
    files = ingest.classify_files(ingest.parse_trajectory_lines(d.trajectory_lines))
    return ingest.label_matches(files, ingest.parse_label_lines(d.label_lines, d.labeled_ids))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    files = ingest.classify_files(ingest.parse_trajectory_lines(read_table(spark, root, "trajectory_lines")))
    return ingest.late_file_report(files)


def ingest_activities(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_activities(ingest.plan_ingest(read_delivery(spark, root)))


def ingest_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest the delivery under ``root`` into ``target`` and return its point rows.

    ``target`` defaults to a fresh folder below ``spark.checkpoint.dir``.
    """
    target = target or new_work_dir(spark, "ingest")
    loads.append_delivery(spark, read_delivery(spark, root), target)
    return loads.read_loaded_points(spark, target)


def append_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the delivery under ``root`` into ``target`` month by month; what each load added."""
    return loads.append_monthly(spark, read_delivery(spark, root), target or new_work_dir(spark, "monthly-loads"))


# Store maintenance.

def dedupe_activities(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the de-duplicated activities and their points; return the activities."""
    s = _store(spark, root)
    target = target or new_work_dir(spark, "dedupe")
    kept, points = quality.dedupe_activities(s.activities, s.trackpoints)
    kept.write.mode("errorifexists").parquet(f"{target}/activity")
    points.write.mode("errorifexists").parquet(f"{target}/trackpoint")
    return spark.read.parquet(f"{target}/activity")


def merge_delivery_into_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the delivery under ``root`` into the store under ``root``; return merged activities."""
    target = target or new_work_dir(spark, "merged-store")
    base = read_store(spark, root)
    merge.merge_into_store(spark, base, read_delivery(spark, root), target)
    return merge.merged_activity_report(merge.read_merged(spark, base, target), base)


def write_points_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    s = _store(spark, root)
    target = target or new_work_dir(spark, "points-by-day")
    return store.write_points_by_day(spark, usage.enrich_points(s.activities, s.trackpoints), target)


# Transfer, ad hoc SQL, the standard questions and mode prediction.

def jdbc_table_io(spark: SparkSession, root: str, url: str | None = None,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Round-trip the store over JDBC; defaults to an in-process embedded Derby database."""
    if url is None:
        # Embedded in-memory Derby, visible only inside this process.
        url = f"jdbc:derby:memory:trackwise-{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return jdbc.round_trip(spark, _store(spark, root), url, properties)


def sql_query(spark: SparkSession, root: str, query: str = sql.POINTS_PER_MODE_SQL,
              args: dict | None = None) -> DataFrame:
    return sql.run_sql(spark, _store(spark, root), query, args)


def answer_all_questions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or new_work_dir(spark, "answers")
    return questions.answer_all_questions(spark, _store(spark, root), target)


def transport_mode_classifier(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return classify.transport_mode_classifier(s.activities, s.trackpoints)


def ingest_folder_tree(spark: SparkSession, dataset_root: str, target: str | None = None) -> DataFrame:
    """Ingest a raw delivery folder tree (``labeled_ids.txt`` and ``Data/``) into ``target``."""
    from trackwise.sources.files import read_delivery_tree
    target = target or new_work_dir(spark, "ingest")
    loads.append_delivery(spark, read_delivery_tree(spark, dataset_root), target)
    return loads.read_loaded_points(spark, target)


# Stops and implausible speeds.

def stay_points(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return stays.stay_points(s.activities, s.trackpoints)


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return stays.speed_outliers(s.activities, s.trackpoints)


def mode_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return stays.mode_speed_profile(s.activities, s.trackpoints)


# Places and routes that users have in common.

def user_similarity(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return places.user_similarity(places.place_visits(s.activities, s.trackpoints))


def interesting_places(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Scored places; the users' experience is written to ``target``."""
    s = _store(spark, root)
    scored, experience = places.interesting_places(places.place_visits(s.activities, s.trackpoints))
    experience.write.parquet(f"{target or new_work_dir(spark, 'interesting-places')}/experience")
    return scored


def same_route_pairs(spark: SparkSession, root: str) -> DataFrame:
    return routes.same_route_pairs(_store(spark, root).trackpoints)


# Shapes, changes of mode and travel between recordings.

def _written(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def simplify_tracks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the thinned tracks to ``target`` and return them."""
    thinned = simplify.simplify_tracks(read_table(spark, root, "trackpoint"))
    return _written(spark, thinned, target or new_work_dir(spark, "simplified-tracks"))


def mode_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Changes between walking and riding in the recordings of trips made with several modes."""
    return mode_changes.mode_change_points(read_table(spark, root, "mixed_trackpoint"))


def unrecorded_moves(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return last_seen.unrecorded_moves(s.activities, s.trackpoints)


def label_points(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the labelled points of the delivery under ``root`` to ``target`` and return them."""
    return _written(spark, training.label_points(read_delivery(spark, root)), target or new_work_dir(spark, "labelled-points"))


def publish_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table of trips for outsiders to ``target`` and return it."""
    s = _store(spark, root)
    return _written(spark, publish.publish_trips(s.activities, s.trackpoints), target or new_work_dir(spark, "published-trips"))


def trip_hubs(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return hubs.trip_hubs(s.activities, s.trackpoints)


def travel_time_map(spark: SparkSession, root: str) -> DataFrame:
    return travel_time.travel_time_map(read_table(spark, root, "trackpoint"))
