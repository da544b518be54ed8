"""Run one query from the command line and write its result as Parquet.

    python -m trackwise QUERY ROOT OUTPUT [--master local[8]] [--checkpoint-dir DIR]

``QUERY`` is any function name in :mod:`trackwise.plans.jobs` (for example
``top_altitude_gain`` or ``ingest_dataset``); ``ROOT`` holds the tables as
``<table>.parquet``.
"""

from __future__ import annotations

import argparse

from trackwise.plans import jobs
from trackwise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trackwise", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.query, None)
    if fn is None or args.query.startswith("_") or not callable(fn):
        parser.error(f"unknown query {args.query!r}")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"trackwise-{args.query}", conf)
    fn(spark, args.root).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
