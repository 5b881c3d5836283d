import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false pyspark-shell")
    return subprocess.run(
        [sys.executable, "-m", "tidewater", *args], cwd=REPO, env=env, capture_output=True, timeout=600
    )


def test_failed_job_reports_failure(scratch):
    result = _run("daily-sentiment", "--tables", f"{scratch}/missing", "--table", f"{scratch}/t")
    assert result.returncode != 0
    assert not os.path.exists(f"{scratch}/t")
