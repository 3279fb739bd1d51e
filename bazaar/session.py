"""Spark session settings and the shared work folder.

Every job in this package is a DataFrame plan; this module only builds a
session with the settings the plans assume (UTC, AQE, ANSI kept on) and finds
the shared folder that jobs write snapshots, checkpoints and outboxes to.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every plan relies on.  Timestamps are UTC instants, so the session
# zone is pinned; AQE coalesces small shuffles and splits skewed join keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "bazaar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


# By Spark's own limit the driver collects and sends out tables of up to 10 MB on disk, many times
# that in memory, for each of the many joins of a job.
SPARK_BROADCAST, BROADCAST = "10485760b", "100k"


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable part of DEFAULT_CONF to an existing session.

    Joins send only very small tables through the driver, unless the session has
    a limit of its own for that."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == SPARK_BROADCAST:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", BROADCAST)
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, DEFAULT_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a single-machine session (master local[...])
    without one gets a fresh folder of its own; on a cluster a missing
    setting is an error, never a machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="run-")
        if not root:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """df written below the checkpoint root and read back.

    Unlike a checkpoint, the result has the size of its files as its estimate,
    so that loops which join it again and again don't multiply estimates.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/bazaar-work/{job}-{uuid.uuid4().hex[:12]}"
