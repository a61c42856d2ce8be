"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC; calendar functions must not shift them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    SparkContext checkpoint folder), which every executor can reach.  Only a
    local session without either setting gets a fresh private folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="lakeforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def build_session(app: str = "lakeforge", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
