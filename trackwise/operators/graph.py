"""Graphs of close encounters between users.

Both algorithms are iterative joins over an edge table, one Spark job per
round.  Each round's state is checkpointed to the shared checkpoint folder,
which keeps the plan short and lets a lost executor recompute only the last
round.  The driver only sees one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.operators.proximity import METERS, SECONDS, close_user_pair_times, met_users
from trackwise.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node with an edge; label is the smallest node reachable.

    ``edges`` has two columns, the ends of undirected edges.  Each round points
    first the larger and then the smaller neighbours of every node at the
    smallest one, which turns any component into a star around its smallest
    node after a number of rounds that grows with the logarithm of its size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("label")).distinct().checkpoint())
    before = None
    while before != (now := _state(links)):
        before = now
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        larger = (_with_smallest(both).where("label > node")
                  .select(F.col("label").alias("node"), F.least("node", "smallest").alias("label")))
        down = _with_smallest(larger)
        links = (down.where("label != smallest").select(F.col("label").alias("node"), F.col("smallest").alias("label"))
                 .unionByName(down.select("node", F.col("smallest").alias("label"))).distinct().checkpoint())
    roots = links.select(F.col("label").alias("node"), "label").distinct()
    return links.unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A row count and checksum that stay the same once no link changes."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first())


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest label of each node.

    The derived key makes both sides of the join shuffle, so adaptive
    execution can split a node with very many links.  It stays a merge join, as
    the driver would have to hold a broadcast side in every round.
    """
    smallest = links.groupBy("node").agg(F.min("label").alias("smallest"))
    return (links.withColumn("key", F.struct("node"))
            .join(smallest.select(F.struct("node").alias("key"), "smallest").hint("merge"), "key").drop("key"))


def encounter_groups(activities: DataFrame, trackpoints: DataFrame, seconds: int = SECONDS,
                     meters: float = METERS) -> DataFrame:
    """Users in at least one close pair, their group (smallest member) and its size."""
    edges = met_users(activities, trackpoints, seconds, meters).toDF("a", "b")
    comp = connected_components(edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("group_id"), "group_size")


def earliest_reach(encounters: DataFrame, seed: str, max_rounds: int = 10_000) -> DataFrame:
    """``(user_id, reached_at)`` for users reachable from ``seed``.

    ``encounters`` has ``u, v, e``: users u and v met at time e (undirected).
    The seed is reached before all times; a user is reached at the smallest
    encounter time e with a user reached at or before e.  Label-correcting
    rounds lower each reach time until nothing changes.
    """
    spark = encounters.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (encounters.select("u", "v", "e")
             .unionByName(encounters.select(F.col("v").alias("u"), F.col("u").alias("v"), "e"))
             .filter(F.col("u") != F.col("v")).distinct().checkpoint())
    reached = spark.createDataFrame([(seed, None)], "user_id string, t timestamp_ntz")
    for _ in range(max_rounds):
        offers = (edges.join(reached.withColumnRenamed("user_id", "u"), "u")
                  .filter(F.col("t").isNull() | (F.col("e") >= F.col("t")))
                  .groupBy(F.col("v").alias("user_id")).agg(F.min("e").alias("offer"))
                  .filter(F.col("user_id") != seed))
        merged = (reached.join(offers, "user_id", "full_outer")
                  .select("user_id",
                          F.when(F.col("user_id") == seed, F.lit(None))
                          .otherwise(F.least("t", "offer")).cast("timestamp_ntz").alias("t"),
                          ((F.col("user_id") != seed) & F.col("offer").isNotNull()
                           & (F.col("t").isNull() | (F.col("offer") < F.col("t")))).alias("changed"))
                  .checkpoint())
        n_changed = merged.filter(F.col("changed")).count()
        reached = merged.select("user_id", "t")
        if n_changed == 0:
            return reached.filter(F.col("user_id") != seed).select(
                "user_id", F.col("t").alias("reached_at"))
    raise RuntimeError(f"reachability did not converge in {max_rounds} rounds")


def contact_chain_reach(activities: DataFrame, trackpoints: DataFrame, seed: str = "00000",
                        seconds: int = SECONDS, meters: float = METERS) -> DataFrame:
    """Users reachable from ``seed`` by time-ordered chains of close encounters."""
    enc = close_user_pair_times(activities, trackpoints, seconds, meters)
    return earliest_reach(enc.select(F.col("user_a").alias("u"), F.col("user_b").alias("v"),
                                     F.col("met_at").alias("e")), seed)



# Plain-SQL statements (recursive) of the two graph answers for the DuckDB tests.
def _with_pairs(body: str) -> str:
    from trackwise.operators.proximity import CLOSE_PAIRS_CTE
    return f"WITH RECURSIVE {CLOSE_PAIRS_CTE}, {body}"


ENCOUNTER_GROUPS_SQL = _with_pairs("""
e AS (SELECT DISTINCT user_a AS a, user_b AS b FROM cp UNION SELECT DISTINCT user_b, user_a FROM cp),
r(node, reach) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.reach),
g AS (SELECT node, min(reach) AS group_id FROM r GROUP BY node)
SELECT node AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
""")

CONTACT_CHAIN_REACH_SQL = _with_pairs("""
enc AS (SELECT DISTINCT user_a AS u, user_b AS v, met_at AS e FROM cp
        UNION SELECT DISTINCT user_b, user_a, met_at FROM cp),
r(user_id, t) AS (
  SELECT '00000', CAST(NULL AS TIMESTAMP)
  UNION
  SELECT enc.v, enc.e FROM r JOIN enc ON enc.u = r.user_id WHERE r.t IS NULL OR enc.e >= r.t)
SELECT user_id, min(t) AS reached_at FROM r WHERE user_id <> '00000' GROUP BY user_id
""")
