"""Session settings and the shared folder that jobs keep their state in."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_DIR_KEY = "aerotune.state.dir"
# Version of the on-disk layout of saved state; state written in another
# layout is never read back.
STATE_LAYOUT = "state-v3"


def build_session(app: str = "aerotune", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and aggregations at run time (coalescing small shuffle
    partitions, splitting skewed ones, and turning a join into a broadcast only
    after measuring the smaller side). Timestamps are wall-clock values without
    a zone, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def state_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, saved tables and streaming progress.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    When that is unset and Spark runs in local mode (tests, a laptop), a fresh
    private folder is created once per session and also used for RDD
    checkpoints. A cluster without ``spark.checkpoint.dir`` is an error, because
    a machine-local folder would not survive the loss of that machine.
    """
    chosen = spark.conf.get(STATE_DIR_KEY, None)
    if chosen:
        return chosen
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        root = tempfile.mkdtemp(prefix="aerotune-state-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    spark.conf.set(STATE_DIR_KEY, root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs under :func:`state_dir`.

    The same job name gives the same folder, so a rerun replaces the outputs of
    the previous run and restartable jobs find their saved progress.
    """
    return "/".join([state_dir(spark).rstrip("/"), "aerotune", STATE_LAYOUT, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under :func:`job_dir` for one run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    state_dir(spark)
