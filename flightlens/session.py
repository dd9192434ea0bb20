"""Session settings and the shared work folder.

Jobs that persist intermediate tables, models or stream progress write them
under the folder the cluster names in ``spark.checkpoint.dir``. Only when the
session has none (a laptop, a test) does :func:`work_root` create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every flightlens session should carry. Adaptive execution re-plans
# joins and coalesces shuffle partitions from runtime sizes; UTC keeps the
# LOADED_AT and RECEIVED_AT timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (request de-duplication keeps every id) lives in RocksDB
    # on local disk with checkpointed changes, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "flightlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    local master with neither set, a private folder is made and registered as
    the checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = _configured_root(spark)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="flightlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root` for one job's output."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Jobs whose plan branches several times over an expensive input (the
    de-duplicated legs) stage it here, so the de-duplication shuffle runs once
    and each branch scans only the columns it needs. The written table survives
    the loss of executors, unlike a cached block. ``compression`` names a codec
    other than the session's.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
