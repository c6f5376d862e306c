"""Session settings and shared folders.

``build_session`` gives the settings the jobs are tuned for.  ``state_root``
resolves the shared folder that holds stream checkpoints, report stores and
lineage cuts: it is always taken from ``spark.checkpoint.dir`` so that on a
cluster every executor sees the same storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the plans assume.  AQE re-plans joins and coalesces partitions at
# run time and splits skewed join partitions (one product holds a tenth of all
# order lines; one host a tenth of all metric lines).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # lineage cuts are deleted once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()




def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: stream state and report stores must live on
    storage that every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)")
    return root.rstrip("/")


# Optional session setting that separates the state of independent runs over
# the same input (for example repeated timing runs).
RUN_TAG = "cartpulse.run.tag"


def scoped_dir(spark: SparkSession, kind: str, *scope: str) -> str:
    """A folder under the state root for one job and one input.

    ``scope`` usually holds the job name and the input folder.  The input
    folder is hashed so that runs over different inputs never share state,
    while a rerun over the same input resumes from the same checkpoint.
    """
    tag = spark.conf.get(RUN_TAG, "") or ""
    digest = hashlib.sha1("\x00".join((*scope, tag)).encode()).hexdigest()[:16]
    name = scope[0] if scope else "job"
    return f"{state_root(spark)}/cartpulse/{kind}/{name}-{digest}"
