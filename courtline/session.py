"""Session helpers: recommended settings and the shared working folder.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without one
gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall-clock dates and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The cleaning step is one wide projection; inferring constraints over its
    # aliases grows combinatorially in the optimizer, so it is switched off.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Settings a job applies to the session it is given; all are runtime SQL settings.
JOB_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    # Landed times carry no zone and mean UTC.
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to a given session."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "courtline",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new private folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="courtline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
