"""trackwise: GPS trajectory analytics on Apache Spark.

The library loads raw trajectory deliveries (folders of track files and
transportation-mode labels) into user, activity and track-point tables, checks
their integrity, and answers mobility questions with DataFrame plans that run
unchanged from a laptop to a large cluster.

Subpackages:

* ``sources``   - table readers with declared schemas, raw-delivery parsing,
  JDBC transfer and ad hoc SQL.
* ``functions`` - column expressions (great-circle distance, Earth-centred
  coordinates, timestamp arithmetic) and ordered-sequence helpers.
* ``operators`` - analyses over the store: usage, quality, motion, proximity,
  encounter graphs, density and mode classification.
* ``plans``     - multi-step jobs: ingest, merge, partitioned writes and the
  per-query entry points in ``plans.jobs``.
* ``streaming`` - Structured Streaming jobs over landing trajectory lines.
"""

__version__ = "0.1.0"
