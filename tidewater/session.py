"""Session construction and scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (windows and day boundaries
# are UTC) and adaptive execution, which coalesces small shuffles and turns a
# join into a broadcast join only after measuring the small side at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  hive_support: bool = False) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults.

    ``conf`` overrides the defaults. ``hive_support`` turns on the Hive
    catalog, needed only for ``STORED AS`` tables and a shared metastore.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if hive_support:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    on the SparkContext). Only when nothing is configured, as in a local run,
    a private temporary folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table to the checkpoint folder and continue from it,
    so that it is computed once however often it is used, and a lost
    executor does not force recomputing its lineage. Runs a job."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
