"""Session helpers: settings the engine relies on and a checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every feedkit job expects.  Timestamps are compared in UTC, and
# adaptive execution re-plans joins and coalesces partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(app: str = "feedkit", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.legacy.javaCharsets", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Lines compress well, so a task's sort takes many times the bytes that it
# fetches.  Shuffles are cut into many partitions, which adaptive execution
# joins up to this size; larger inputs then give more tasks, not larger ones.
TASK_BYTES = 8 << 20
LEAST_PARTITIONS = 400
# Stored text takes many times its size in a file once it is read, and a task
# that deals its rows out to others sorts them all.  So a task reads at most this
# much of the files, where Spark's own limit would let it grow with the table.
SCAN_BYTES = 16 << 20


def apply_settings(spark: SparkSession) -> None:
    """Pin the session zone (UTC), which feedkit's semantics depend on, and bound what one task reads of a shuffle or a file."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder: the session's own, else spark.checkpoint.dir.

    On a local master with neither set, a fresh temporary folder is used;
    on a cluster a missing setting is an error, since checkpoints must live
    on storage every executor shares.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="feedkit-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make feedkit importable in Python workers on a local master.

    Steps that run pandas functions on executors call this first.  On a local
    master the package is zipped once per application and added with
    ``addPyFile``; on a cluster, ship it with ``--py-files`` or install it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="feedkit-pyfiles-"), "feedkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
