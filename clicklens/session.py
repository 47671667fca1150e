"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that store tables (materialized inputs, splits, models, streaming
checkpoints) write under one shared folder. On a cluster that folder is the
one the cluster names in ``spark.checkpoint.dir``; it must be visible to every
executor. Only a local session without that setting gets a fresh private
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clicklens") -> SparkSession:
    """A local session configured like the cluster one, sized for a laptop."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: For tables partitioned by a column of few values: one open file for each, instead of a sort of all rows by it.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When that is unset and the master is
    local, a fresh private folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder is not visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="clicklens-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a reliable, shared target."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    path = os.path.join(shared_root(spark), job, uuid.uuid4().hex[:12])
    return path


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for a job whose stored state is meant to be reused."""
    return os.path.join(shared_root(spark), job)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python inside tasks (Arrow-batched network training and
    scoring) pickle functions by reference to this package. When the package
    is not installed on the executors, a zip of it is added with
    ``addPyFile``, which Spark distributes to every worker.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_clicklens_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="clicklens-pyfiles-"), "clicklens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._clicklens_shipped = True
