"""Where jobs put the files they write.

Jobs that write (flattened tables, quarantined bodies, CSV exports, stream
checkpoints) need a folder every executor can reach.  That is the folder the
cluster names in ``spark.checkpoint.dir``; each run takes a fresh subfolder of
it, so runs never clobber each other.  On a local session with no checkpoint
folder configured, a fresh temporary folder is used instead; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session is local."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paylens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/paylens/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for listing,
    renames and deletes of folders a job made itself."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def run_concurrently(fn, items, workers: int = 3) -> list:
    """``[fn(x) for x in items]``, submitting up to ``workers`` at once.

    Spark runs jobs submitted from several driver threads side by side, so
    independent per-table jobs over small tables share the cluster instead of
    queueing; results keep the order of ``items``.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))
