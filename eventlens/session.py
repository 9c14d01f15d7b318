"""Session settings and scratch folders shared by jobs and streams."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; everything else is left to the cluster.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eventlens") -> SparkSession:
    """A single-machine session for scripts and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It comes from ``spark.checkpoint.dir``.  Only a local-mode session may run
    without it; there a folder under the system temp directory is set once.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/eventlens/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the ``eventlens`` package importable by Python workers on every executor.

    Stateful stream detectors run Python on executors.  When the package is
    not installed there, a zip of it is built once per application on the
    driver and distributed with ``addPyFile``; every session of the
    application then shares it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventlens-lib-"), "eventlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
