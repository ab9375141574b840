"""Spark session settings the jobs are tuned for.

On a cluster the session comes from ``spark-submit``; ``build_session`` is
for local runs and tests.  ``ensure_checkpoint_dir`` returns the shared
folder named by ``spark.checkpoint.dir``.  Only a session on one machine (a
laptop or a test) may go without: it gets a private one.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time (all timestamps are zone-less),
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings for a single-machine session only; a cluster keeps its own values.
# * Listing a date-partitioned table's few hundred folders in the driver is faster than a
#   distributed listing job when driver and executors share one disk.
# * Small tables shuffled before a partitioned write are still spread over all cores: the
#   cost of such a write is per file (one per date and task), not per byte, so adaptive
#   execution should not merge a few hundred dates into one task.
LOCAL_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "marquee",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("MARQUEE_DRIVER_MEMORY", "8g")))
    for key, value in {**RECOMMENDED_CONF, **LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for local sessions that have none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
            current = tempfile.mkdtemp(prefix="marquee-checkpoint-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current
