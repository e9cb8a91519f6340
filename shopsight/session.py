"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a local session configured like a small cluster.

    Adaptive execution stays on so joins and skewed partitions are re-planned
    at run time.  The web UI is off: batch jobs have no use for it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shopsight")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.
    When it is unset in a local session (tests, a laptop) a folder under the
    system temporary directory is chosen once and recorded in the session so
    later calls agree.  On a cluster such a folder would differ from machine
    to machine, so the setting is required there.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        current = os.path.join("/tmp", "shopsight-checkpoints")
        spark.conf.set(_CHECKPOINT_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python inside tasks (grouped pandas functions) need
    the package on every executor.  When it is not installed there, a zip
    of the package is added with ``addPyFile``, which Spark distributes to
    the executors itself.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tempfile

    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    folder = tempfile.mkdtemp(prefix="shopsight-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "shopsight"), "zip", root_dir=root, base_dir="shopsight")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path below the shared checkpoint root."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])
