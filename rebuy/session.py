"""Session settings and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write checkpoints, published artifacts and tables under it.  When the
    setting is absent and Spark runs in local mode (the machine is the whole
    cluster), a fresh folder is created and registered; on a real cluster the
    setting is required.
    """
    found = _conf(spark, "spark.checkpoint.dir")
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    found = tempfile.mkdtemp(prefix="rebuy-shared-")
    spark.sparkContext.setCheckpointDir(found)
    spark.conf.set("spark.checkpoint.dir", found)
    return found


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for job ``name`` under the shared folder; ``fresh`` adds a unique suffix."""
    base = f"{shared_dir(spark)}/rebuy/{name}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def stable(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder and cut its lineage.

    Used where a job reads the same intermediate table several times (a
    scored cohort feeding several metrics, folds feeding several fits): the
    plan runs once, and a lost executor re-reads the checkpoint instead of
    recomputing the feature build.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tuned(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings every job relies on: UTC wall-clock times and adaptive execution."""
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Iterative training runs thousands of small jobs; keep the status store small.
        .config("spark.sql.ui.retainedExecutions", "50")
        .config("spark.ui.retainedJobs", "100")
        .config("spark.ui.retainedStages", "100")
        .config("spark.ui.retainedTasks", "2000")
    )
