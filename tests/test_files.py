"""Reading a raw delivery folder tree gives the same lines as the landed tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackwise.plans import ingest
from trackwise.sources.files import read_delivery_tree
from trackwise.sources.tables import read_delivery


def _write_tree(delivery, root: str) -> None:
    os.makedirs(f"{root}/Data")
    for (user,) in delivery.user_folders.collect():
        os.makedirs(f"{root}/Data/{user}", exist_ok=True)
    with open(f"{root}/labeled_ids.txt", "w", newline="") as fh:
        fh.write("\n".join(r.line for r in delivery.labeled_ids.collect()) + "\n")
    files: dict[tuple[str, str], dict[int, str]] = {}
    for r in delivery.trajectory_lines.collect():
        files.setdefault((r.user_dir, r.file_path), {})[r.line_no] = r.line
    for r in delivery.label_lines.collect():
        files.setdefault((r.user_dir, "labels.txt"), {})[r.line_no] = r.line
    for (user, path), lines in files.items():
        full = f"{root}/Data/{user}/{path}"
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines[k] for k in sorted(lines)) + "\n")


def test_tree_round_trip(spark):
    src = read_delivery(spark, os.path.join(data_dir(), "sf0.001"))
    root = tempfile.mkdtemp(prefix="tree-")
    _write_tree(src, root)
    got = read_delivery_tree(spark, root)
    assert sorted(got.user_folders.collect()) == sorted(src.user_folders.collect())
    assert sorted(got.labeled_ids.collect()) == sorted(src.labeled_ids.collect())
    keys = ["user_dir", "file_path", "line_no", "line"]
    # Files in the tree number their lines 1..n, as the landed files do.
    assert got.trajectory_lines.select(keys).exceptAll(src.trajectory_lines.select(keys).distinct()).count() == 0
    assert src.trajectory_lines.select(keys).distinct().exceptAll(got.trajectory_lines.select(keys)).count() == 0
    w_src = src.label_lines.select("user_dir", "line").orderBy("user_dir", "line")
    w_got = got.label_lines.select("user_dir", "line").orderBy("user_dir", "line")
    assert w_src.collect() == w_got.collect()
    # The tree ingests to the same activities as the landed tables.
    a = ingest.ingest_activities(ingest.plan_ingest(src)).drop("activity_id")
    b = ingest.ingest_activities(ingest.plan_ingest(got)).drop("activity_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unicode_and_plus_in_paths(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    path = f"{root}/Data/010/Trajektorie ä+ö/2024 01.plt"
    os.makedirs(os.path.dirname(path))
    os.makedirs(f"{root}/Data/011")
    with open(f"{root}/labeled_ids.txt", "w") as fh:
        fh.write("010\r\n")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("h\r\n" * 6 + "39.9,116.3,0,100,45322.5,2024-01-31,12:00:00\r\n")
    got = read_delivery_tree(spark, root)
    rows = got.trajectory_lines.filter(F.col("line_no") == 7).collect()
    assert [(r.user_dir, r.file_path, r.line) for r in rows] == \
        [("010", "Trajektorie ä+ö/2024 01.plt", "39.9,116.3,0,100,45322.5,2024-01-31,12:00:00\r")]
    assert sorted(r.user_dir for r in got.user_folders.collect()) == ["010", "011"]
    assert [r.line for r in got.labeled_ids.collect()] == ["010\r"]
