"""The command line writes a query's result, and exits non-zero when the daily run's checks fail."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from .conftest import data_dir

ROOT = Path(__file__).resolve().parents[1]


def _run(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    return subprocess.run([sys.executable, "-m", "fundmarts", *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)


def test_cli_writes_a_query_result(tmp_path):
    out = tmp_path / "overview"
    done = _run("report_portfolio_overview", data_dir("sf0.001"), "--out", str(out))
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(out).num_rows > 0
