"""The command line entry points."""

import os
import subprocess
import sys

from cartpulse import cli
from cartpulse.streaming import jobs
from cartpulse.streaming.runner import StreamJob


def test_live_once_runs_every_job(spark, sf001):
    for query in cli.start_live(spark, sf001, once=True):
        query.awaitTermination()
    job = StreamJob(spark, "live_active_users", sf001)
    assert jobs.read_active_users(spark, job.store).count() > 0
    host = StreamJob(spark, "host_monitor", sf001)
    assert jobs.read_host_fanout(spark, host.store).count() > 0


def test_nightly_command(sf001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    out = subprocess.run([sys.executable, "-m", "cartpulse.cli", "nightly", "--data", sf001,
                          "--as-of", "2026-10-20", "--store", str(tmp_path)],
                         capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "'date': 20261019" in out.stdout
    assert {p.name for p in tmp_path.iterdir()} >= {"reg", "login", "order_count", "topn_products"}
