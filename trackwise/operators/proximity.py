"""Users who came close in space and time.

Two points are *close* when their users differ, their times differ by at most
``seconds`` and their great-circle distance is at most ``meters`` (both bounds
inclusive).

A pure range condition plans as a nested-loop join, so the search is turned
into an equi-join.  Each point gets a home key: its time bucket and its cell
in an Earth-centred Cartesian grid (metres).  The probe copy of every point is
replicated to each key its +/-``seconds`` by +/-``meters`` box can reach; since
a chord is never longer than its arc, a close partner always sits in one of
those keys.  A pair (p, q) is found exactly once, where p's probe copy meets
q's home key, and is kept only when ``user(p) < user(q)``, so every unordered
pair appears once and no de-duplication shuffle is needed.  The 3-D grid is
exact at the poles and across the 180 degree line.

For the store, the join runs on track points keyed by activity.  Point pairs are
summed up per pair of activities where they are found, and users are attached to
these sums, so points are never joined to activities.  A crowded key (many points at one place and time) is split into
salted sub-keys (see ``_salted``), and adaptive execution's skew-join
splitting divides any remaining oversized partition over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.geo import ecef, haversine_m
from trackwise.functions.timeutil import epoch_seconds
from trackwise.session import ensure_checkpoint_dir

SECONDS = 30
METERS = 50.0


def _cells(coord: str, lo_off: float, hi_off: float, size: float):
    return F.sequence(F.floor((F.col(coord) - lo_off) / size).cast("long"),
                      F.floor((F.col(coord) + hi_off) / size).cast("long"))


HOT_KEY_ROWS = 5_000
BROADCAST_HOT_KEYS = 200_000
_KEYS = ["kt", "kx", "ky", "kz"]


def _salted(home: DataFrame, probe: DataFrame, hot_key_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split crowded keys over several tasks.

    A key whose home side holds more than ``hot_key_rows`` rows gets
    ``ceil(rows / hot_key_rows)`` salt values: its home rows are spread over
    them by a hash of the point id and its probe rows are copied to each, so
    no (key, salt) group holds more than about ``hot_key_rows`` home rows.
    Other keys keep salt 0.  The hot-key table has at most
    ``rows / hot_key_rows`` entries; it is broadcast only when its counted
    size is small, and joined normally otherwise.
    """
    hot = (home.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > hot_key_rows)
           .select(*_KEYS, F.ceil(F.col("n") / hot_key_rows).cast("int").alias("n_salt")))
    n_hot = hot.count()
    if n_hot == 0:
        return home.withColumn("salt", F.lit(0)), probe.withColumn("salt", F.lit(0))
    hot_side = F.broadcast(hot) if n_hot <= BROADCAST_HOT_KEYS else hot
    home = (home.join(hot_side, _KEYS, "left")
            .withColumn("salt", F.when(F.col("n_salt").isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64("id"), F.col("n_salt")).cast("int")))
            .drop("n_salt"))
    probe = (probe.join(hot_side, _KEYS, "left")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salt") - 1, F.lit(0)))))
             .drop("n_salt"))
    return home, probe


def _at_home(points: DataFrame, cell_m: float, bucket_s: int) -> DataFrame:
    """``points`` with the key of the time bucket and cell that each lies in."""
    return points.select("*", F.floor(F.col("s") / bucket_s).alias("kt"),
                         *(F.floor(F.col(c) / cell_m).alias(f"k{c}") for c in "xyz"))


def _within_reach(points: DataFrame, seconds: int, slack: float, cell_m: float, bucket_s: int) -> DataFrame:
    """``points`` once for each key that a close partner can lie in."""
    reach = points.withColumn("kt", F.explode(F.sequence(F.floor((F.col("s") - seconds) / bucket_s).cast("long"),
                                                         F.floor((F.col("s") + seconds) / bucket_s).cast("long"))))
    for c in "xyz":
        reach = reach.withColumn(f"k{c}", F.explode(_cells(c, slack, slack, cell_m)))
    return reach


# Wide keys take in 2 ** WIDE_BITS keys along each axis.
WIDE_BITS = 2
BROADCAST_SHARED_KEYS = 1_000_000


def _shared_keys(home: DataFrame, reach: DataFrame) -> DataFrame | None:
    """Hashes of the wide keys where different owners can meet; None if there are too many to broadcast.

    An owner's many points at one key shrink to one row before anything is
    shuffled.  Two keys with the same hash are at worst both kept.
    """
    ensure_checkpoint_dir(home.sparkSession)
    at = F.xxhash64(*_KEYS).alias("at")
    shared = (home.select(at, "owner").union(reach.select(at, "owner")).distinct()
              .groupBy("at").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("at").checkpoint())
    return shared if shared.count() <= BROADCAST_SHARED_KEYS else None


def close_point_pairs(points: DataFrame, seconds: int = SECONDS, meters: float = METERS,
                      cell_m: float = 250.0, bucket_s: int = 120, owner_col: str = "user_id",
                      hot_key_rows: int = HOT_KEY_ROWS,
                      probes: DataFrame | None = None) -> DataFrame:
    """Every unordered close pair of points with different owners.

    With ``probes``, a table like ``points``, only pairs of one of those
    (``a``) and one of ``points`` (``b``), whichever owner comes first.

    ``points`` needs ``id, lat, lon, date_time`` and the owner column.
    Returns ``id_a, id_b, owner_a, owner_b, met_at`` with (without
    ``probes``) ``owner_a < owner_b`` and ``met_at`` the later of the two times.
    """
    x, y, z = ecef("lat", "lon")
    placed = lambda table: table.select("id", F.col(owner_col).alias("owner"), "lat", "lon", "date_time",
                                        epoch_seconds("date_time").alias("s"), x.alias("x"), y.alias("y"), z.alias("z"))
    base = placed(points)
    probed = base if probes is None else placed(probes)
    # One metre of slack absorbs rounding in the Cartesian coordinates; the
    # exact test below decides.
    slack = meters + 1.0
    near = lambda table: _within_reach(table, seconds, slack, cell_m, bucket_s)
    # Most points have nobody else near them and are left out under wide keys,
    # of which a point reaches few.
    wide = cell_m * 2 ** WIDE_BITS, bucket_s * 2 ** WIDE_BITS
    wide_home, wide_reach = _at_home(base, *wide), _within_reach(probed, seconds, slack, *wide)
    shared = _shared_keys(wide_home, wide_reach)
    if shared is None:
        home, probe = _at_home(base, cell_m, bucket_s), near(probed)
    else:
        at = F.xxhash64(*_KEYS)
        wide_home, wide_reach = (side.withColumn("at", at).join(F.broadcast(shared), "at", "left_semi")
                                 for side in (wide_home, wide_reach))
        home = _at_home(wide_home.drop("at", *_KEYS), cell_m, bucket_s)
        # Each key within reach lies under one wide key, so it stays once.
        under = F.struct(*(F.shiftright(k, WIDE_BITS) for k in _KEYS))
        probe = (near(wide_reach.withColumn("wide", F.struct(*_KEYS)).drop("at", *_KEYS))
                 .where(under == F.col("wide")).drop("wide"))
    home, probe = _salted(home, probe, hot_key_rows)
    p, q = probe.alias("p"), home.alias("q")
    cond = ((F.col("p.kt") == F.col("q.kt")) & (F.col("p.kx") == F.col("q.kx"))
            & (F.col("p.ky") == F.col("q.ky")) & (F.col("p.kz") == F.col("q.kz"))
            & (F.col("p.salt") == F.col("q.salt"))
            & (F.col("p.owner") < F.col("q.owner") if probes is None else F.col("p.owner") != F.col("q.owner"))
            & (F.abs(F.col("p.s") - F.col("q.s")) <= seconds)
            & (haversine_m("p.lat", "p.lon", "q.lat", "q.lon") <= meters))
    return p.join(q, cond).select(
        F.col("p.id").alias("id_a"), F.col("q.id").alias("id_b"),
        F.col("p.owner").alias("owner_a"), F.col("q.owner").alias("owner_b"),
        F.greatest(F.col("p.date_time"), F.col("q.date_time")).alias("met_at"))


def activity_meetings(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                      meters: float = METERS, by: dict[str, Column] | None = None) -> DataFrame:
    """Pairs of activities of different users with close points, and how often and when they met.

    The band join runs on the track points themselves, keyed by activity.  Its
    point pairs are summed up per pair of activities in the tasks that find
    them, so a crowd's pairs are never shuffled; users are attached to the
    sums, which drops pairs of one user's activities and points without an
    activity.  ``by`` names further grouping columns, computed from ``met_at``.
    Returns ``activity_a, activity_b, user_a, user_b`` with ``user_a <
    user_b``, the columns of ``by``, ``n_close_pairs``, ``first_met`` and ``last_met``.
    """
    by = by or {}
    pts = trackpoints.select("id", "activity_id", "lat", "lon", "date_time")
    met = (close_point_pairs(pts, seconds, meters, owner_col="activity_id")
           .groupBy("owner_a", "owner_b", *[c.alias(name) for name, c in by.items()])
           .agg(F.count(F.lit(1)).alias("n_close_pairs"), F.min("met_at").alias("first_met"),
                F.max("met_at").alias("last_met")))
    own = activities.select("id", "user_id")
    joined = (met.join(own.toDF("owner_a", "own_a"), "owner_a").join(own.toDF("owner_b", "own_b"), "owner_b")
              .filter(F.col("own_a") != F.col("own_b")))
    swap = F.col("own_a") > F.col("own_b")
    return joined.select(
        F.when(swap, F.col("owner_b")).otherwise(F.col("owner_a")).alias("activity_a"),
        F.when(swap, F.col("owner_a")).otherwise(F.col("owner_b")).alias("activity_b"),
        F.least("own_a", "own_b").alias("user_a"), F.greatest("own_a", "own_b").alias("user_b"),
        *by, "n_close_pairs", "first_met", "last_met")


def close_user_pair_times(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                          meters: float = METERS) -> DataFrame:
    """``(user_a, user_b, met_at)``: distinct encounter times per user pair."""
    met = activity_meetings(activities, trackpoints, seconds, meters, {"met_at": F.col("met_at")})
    return met.select("user_a", "user_b", "met_at").distinct()


def met_users(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
              meters: float = METERS) -> DataFrame:
    """Distinct ``(user_a, user_b)`` with close points."""
    return activity_meetings(activities, trackpoints, seconds, meters).select("user_a", "user_b").distinct()


def _crowded_users(owners: DataFrame, trackpoints: DataFrame, seconds: int, meters: float) -> DataFrame:
    """Users who share a cell so small that any two points in it are close."""
    side = meters * 0.57  # the diagonal of the cube is then just below ``meters``
    place = F.struct(F.floor(epoch_seconds("date_time") / (seconds + 1)).alias("t"),
                     *(F.floor(c / side).alias(a) for a, c in zip("xyz", ecef("lat", "lon"))))
    seen = (trackpoints.select("activity_id", place.alias("place")).distinct().join(owners, "activity_id")
            .select("place", "user_id").distinct())
    shared = seen.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return seen.join(shared, "place", "left_semi").select("user_id").distinct()


def close_users(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                meters: float = METERS) -> DataFrame:
    """Users with a point close to a point of another user.

    Crowds are settled without comparing their points: all users of a cell
    small enough are close.  Only points of users who share no such cell are
    compared with others, so the work grows with a crowd's size, not its square.
    """
    ensure_checkpoint_dir(trackpoints.sparkSession)
    owners = activities.select(F.col("id").alias("activity_id"), "user_id")
    crowded = _crowded_users(owners, trackpoints, seconds, meters).checkpoint()
    points = trackpoints.select("id", "activity_id", "lat", "lon", "date_time")
    rest = points.join(owners.join(crowded, "user_id", "left_anti"), "activity_id", "left_semi")
    met = (close_point_pairs(points, seconds, meters, owner_col="activity_id", probes=rest)
           .select("owner_a", "owner_b").distinct()
           .join(owners.toDF("owner_a", "user_a"), "owner_a").join(owners.toDF("owner_b", "user_b"), "owner_b")
           .where("user_a != user_b"))
    return (met.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).unionByName(crowded).distinct())


def close_user_count(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                     meters: float = METERS) -> DataFrame:
    """One row: the number of users with a close point of another user."""
    return close_users(activities, trackpoints, seconds, meters).agg(
        F.count(F.lit(1)).cast("long").alias("n_users"))


def close_user_pairs(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                     meters: float = METERS) -> DataFrame:
    """Unordered user pairs with close points, first meeting and pair count."""
    return activity_meetings(activities, trackpoints, seconds, meters).groupBy("user_a", "user_b").agg(
        F.min("first_met").alias("first_met"), F.sum("n_close_pairs").alias("n_close_pairs"))


def encounter_counts_per_user(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                              meters: float = METERS) -> DataFrame:
    """For each user who met anyone, the number of distinct other users met."""
    up = met_users(activities, trackpoints, seconds, meters)
    both = (up.select(F.col("user_a").alias("user_id"))
            .unionAll(up.select(F.col("user_b").alias("user_id"))))
    return both.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_contacts"))


def daily_close_user_counts(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                            meters: float = METERS) -> DataFrame:
    """Per date of meeting: users in a close pair and distinct user pairs."""
    met = activity_meetings(activities, trackpoints, seconds, meters, {"day": F.to_date("met_at")})
    daily = met.select("day", "user_a", "user_b").distinct()
    users = (daily.select("day", F.col("user_a").alias("u"))
             .unionByName(daily.select("day", F.col("user_b").alias("u")))
             .groupBy("day").agg(F.count_distinct("u").alias("n_users")))
    n_pairs = daily.groupBy("day").agg(F.count(F.lit(1)).alias("n_pairs"))
    return users.join(n_pairs, "day").select("day", "n_users", "n_pairs")


def close_activity_pairs(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                         meters: float = METERS) -> DataFrame:
    """Pairs of activities of different users sharing close points."""
    pairs = activity_meetings(activities, trackpoints, seconds, meters)
    swap = F.col("activity_a") > F.col("activity_b")
    return pairs.select(
        F.when(swap, F.col("activity_b")).otherwise(F.col("activity_a")).alias("activity_a"),
        F.when(swap, F.col("activity_a")).otherwise(F.col("activity_b")).alias("activity_b"),
        F.when(swap, F.col("user_b")).otherwise(F.col("user_a")).alias("user_a"),
        F.when(swap, F.col("user_a")).otherwise(F.col("user_b")).alias("user_b"),
        "n_close_pairs", "first_met", "last_met")


# Brute-force statement of closeness for the DuckDB tests (no bucketing).
CLOSE_PAIRS_CTE = """
pts AS (SELECT t.id, t.activity_id, a.user_id, t.lat, t.lon, t.date_time
        FROM trackpoint t JOIN activity a ON a.id = t.activity_id),
cp AS (
  SELECT p.id AS id_a, q.id AS id_b, p.user_id AS user_a, q.user_id AS user_b,
         p.activity_id AS activity_a, q.activity_id AS activity_b,
         greatest(p.date_time, q.date_time) AS met_at
  FROM pts p JOIN pts q
    ON p.user_id < q.user_id
   AND q.date_time BETWEEN p.date_time - INTERVAL 30 SECOND AND p.date_time + INTERVAL 30 SECOND
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
          pow(sin((radians(q.lat) - radians(p.lat)) * 0.5), 2)
          + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin((radians(q.lon) - radians(p.lon)) * 0.5), 2))))
        <= 50)
"""

CLOSE_USER_PAIRS_SQL = f"""
WITH {CLOSE_PAIRS_CTE}
SELECT user_a, user_b, min(met_at) AS first_met, count(*) AS n_close_pairs FROM cp GROUP BY 1, 2
"""

CLOSE_USERS_SQL = f"""
WITH {CLOSE_PAIRS_CTE}
SELECT user_a AS user_id FROM cp UNION SELECT user_b FROM cp
"""

CLOSE_USER_COUNT_SQL = f"""
WITH {CLOSE_PAIRS_CTE}
SELECT count(*) AS n_users FROM (SELECT user_a AS u FROM cp UNION SELECT user_b FROM cp)
"""

ENCOUNTER_COUNTS_PER_USER_SQL = f"""
WITH {CLOSE_PAIRS_CTE},
up AS (SELECT DISTINCT user_a, user_b FROM cp)
SELECT u AS user_id, count(*) AS n_contacts
FROM (SELECT user_a AS u FROM up UNION ALL SELECT user_b FROM up) GROUP BY u
"""

DAILY_CLOSE_USER_COUNTS_SQL = f"""
WITH {CLOSE_PAIRS_CTE},
d AS (SELECT DISTINCT CAST(met_at AS DATE) AS day, user_a, user_b FROM cp)
SELECT day, count(DISTINCT u) AS n_users,
       (SELECT count(*) FROM d d2 WHERE d2.day = x.day) AS n_pairs
FROM (SELECT day, user_a AS u FROM d UNION ALL SELECT day, user_b FROM d) x GROUP BY day
"""

CLOSE_ACTIVITY_PAIRS_SQL = f"""
WITH {CLOSE_PAIRS_CTE},
o AS (SELECT least(activity_a, activity_b) AS activity_a, greatest(activity_a, activity_b) AS activity_b,
             CASE WHEN activity_a < activity_b THEN user_a ELSE user_b END AS user_a,
             CASE WHEN activity_a < activity_b THEN user_b ELSE user_a END AS user_b, met_at FROM cp)
SELECT activity_a, activity_b, user_a, user_b, count(*) AS n_close_pairs,
       min(met_at) AS first_met, max(met_at) AS last_met FROM o GROUP BY 1, 2, 3, 4
"""
