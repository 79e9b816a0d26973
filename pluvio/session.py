"""Spark session helpers: the shared work folder and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that setting is
    absent in a local session a fresh temporary folder is created and set.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_WORK_CONF, None) or sc.getConf().get(_WORK_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_WORK_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="pluvio-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def kept(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read from the shared work folder by every later pass."""
    work_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unique output location ``<base>/<name>-<id>`` under the work folder."""
    root = base or os.path.join(work_dir(spark), "pluvio-output")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "pluvio") -> SparkSession:
    """A local session configured as the jobs expect (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
