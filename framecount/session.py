"""Session helpers: the shared work folder and recommended settings.

Jobs that write tables (counts, quarantine, stream sinks, checkpoints) put them
under the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``
(or the context's checkpoint directory). Only a local-mode session without
that setting gets a private folder of its own, so that tests and one-machine
runs work out of the box; on a cluster an unset folder is an error, because a
machine-local path would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A compressed frame of a few KB becomes ~100 KB of pixels and a few ms of decoding:
    # smaller scan splits than the 128 MB default keep decode tasks short and even.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Streaming de-duplication keeps every seen topic position; keep that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(master: str = "local[*]", app_name: str = "framecount", shuffle_partitions: int = 8):
    """A SparkSession builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's Python modules to the executors, once per application.

    Functions that run in Python workers are pickled by name, so the workers must
    be able to import them wherever the driver found the package.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="framecount-package-")), "framecount.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    context.addPyFile(path)
    _SHIPPED.add(context.applicationId)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = opt.get() if opt.isDefined() else None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder that all executors can reach"
        )
    path = tempfile.mkdtemp(prefix="framecount-work-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, asked through the cluster's Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of the files that match a glob pattern, listed through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().getParent().toString() for f in found or [])
