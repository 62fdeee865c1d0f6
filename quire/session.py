"""Session set-up and the shared work area.

Every job that materialises data (staged extracts, results, checkpoints, stored
models) writes below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ...) so that any executor can
read what another one wrote and so that a lost executor costs a recompute, not a
failed job.  Only a local session without that setting gets a private
temporary folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "quire", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew handling splits the very large product groups that the
    review data has.  Timestamps are interpreted in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from the session.  A local session without the setting gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a folder on shared storage before running jobs")
    folder = tempfile.mkdtemp(prefix="quire-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """``df`` checkpointed in the shared folder: computed once, lineage cut.

    For results that several branches of a plan read, so the work behind them
    is not repeated and a lost executor re-reads stored data.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers, once per Spark context.

    Operators that run pandas functions on executors call this, the same as
    passing the package with ``--py-files``.
    """
    import os
    import shutil
    holder = getattr(spark, "_sc", None) or spark
    if getattr(holder, "_quire_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="quire-py-"), "quire"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    if getattr(spark, "_sc", None) is not None:
        spark.sparkContext.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    holder._quire_shipped = True
