"""Session helpers: a tuned SparkSession and the shared folder for lineage cuts and job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC for any text/time conversion,
# adaptive execution for skewed keys and small shuffles, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "edgestream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and the state of streaming jobs go here, so
    they survive the loss of any executor.  The setting is read from the session; it is
    an error to run a job that needs it when the cluster names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/edgestream/{job}/{uuid.uuid4().hex}"
