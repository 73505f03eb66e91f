"""Session construction, table loading and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: AQE re-plans joins and partition counts at run time,
# skewed join partitions are split, and timestamps are read in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their state there. On a
    cluster the setting must name storage every executor can reach; it is never replaced.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        # Single-machine session with no setting: every task runs on this host.
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        _LOCAL_ROOTS[id(spark.sparkContext)] = root
    return root.rstrip("/")


_LOCAL_ROOTS: dict[int, str] = {}


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh path under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
