"""Multi-step jobs: ingest, merge, partitioned writes and per-query entry points."""
