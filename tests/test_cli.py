"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_writes_job_result(sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "top10")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-m", "tagtide", "hashtags_top10", sf_small, "--out", out,
                    "--master", "local[2]"], check=True, env=env, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.column_names == ["hashtag", "n", "rank"]
    assert sorted(table.column("rank").to_pylist()) == list(range(1, table.num_rows + 1))
