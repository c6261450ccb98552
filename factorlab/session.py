"""Session-level helpers: where jobs keep durable state, and input fingerprints."""

from __future__ import annotations

import gc
import hashlib
import uuid

from pyspark.sql import SparkSession

# Optional session setting naming a shared folder for job outputs; when unset
# the folder named by spark.checkpoint.dir is used.
WORK_DIR_CONF = "factorlab.work.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for durable job state (tables, models, stream checkpoints).

    Reads ``factorlab.work.dir`` and falls back to ``spark.checkpoint.dir``.
    Both must name storage every executor can reach.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or factorlab.work.dir) on the session"
        )
    return root.rstrip("/")


def _tag(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for a job's state, keyed by the job name and its input paths.

    Rerunning the same job over the same inputs finds its earlier state there.
    """
    return f"{work_root(spark)}/factorlab/{job}/{_tag(job, *inputs)}"


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run's outputs."""
    return f"{work_root(spark)}/factorlab/runs/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a reliable checkpoint folder (used by ALS and ``checkpoint()``)."""
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/factorlab/checkpoints")


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished work that nothing refers to any more.

    Spark does so when the driver collects garbage, which a driver with little to do may put off for half an hour. Until
    then the files of many fits add up on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Size and modification time of each path (folders summed), to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        status = fs.getFileStatus(hpath)
        summary = fs.getContentSummary(hpath)
        parts.append(f"{p}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return _tag(*parts)
