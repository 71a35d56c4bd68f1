"""Session construction and the shared storage folder.

Jobs that write tables (raw loads, marts, models, logs, stream state) write
under the cluster's shared folder named by ``spark.checkpoint.dir``.  The
library reads that setting from the session.  Only a session that runs on one
machine may leave it unset; it then gets a scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"

# Settings that can change in a running session.  The clickstream rollup holds two sets
# of a few hundred numbers per enrolment, about 15 kB.  A task may hold 16,384 of them
# (250 MB) before it falls back to sorting its rows; Spark's own limit is 128.
TUNING = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}


def build_session(app_name: str = "passcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce on small inputs and
    skewed join partitions are split at run time on large ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return tuned(builder.getOrCreate())


def tuned(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING`` to a session that was built elsewhere."""
    for key, value in TUNING.items():
        spark.conf.set(key, value)
    return spark


def runs_on_one_machine(master: str) -> bool:
    """Whether every task runs in this process: ``local``, ``local[8]``, but not ``local-cluster[..]``."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session (Spark also makes it the checkpoint folder).  In
    local mode, where one machine runs every task, a session without the
    setting gets a scratch checkpoint folder on that machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_DIR_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    path = sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not runs_on_one_machine(sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="passcast-"))
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, base_dir: str, job: str) -> str:
    """Folder for one job's outputs over one input folder.

    Outputs are keyed by a digest of the input folder so that runs over
    different inputs never read each other's tables.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/passcast/{digest}/{job}"
