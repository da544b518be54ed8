"""The command-line entry point writes a query's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pandas as pd

from tests.conftest import data_dir


def test_cli_writes_query_result():
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-m", "trackwise", "top_users_by_activities",
                    os.path.join(data_dir(), "sf0.001"), out, "--master", "local[2]"],
                   check=True, env=env, cwd=repo, capture_output=True, timeout=600)
    df = pd.read_parquet(out)
    assert list(df.columns) == ["user_id", "n_activities"]
    assert len(df) >= 1 and df["n_activities"].is_monotonic_decreasing
    bad = subprocess.run([sys.executable, "-m", "trackwise", "no_such_query", "x", out],
                         env=env, cwd=repo, capture_output=True, timeout=600)
    assert bad.returncode != 0
