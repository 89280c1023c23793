"""Session helpers: where intermediate tables live and how they are released.

Iterative jobs cut their lineage by writing each step's labels as a Parquet
table under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Those tables survive the loss of an executor, unlike cached or locally
checkpointed data, and a job deletes only the folders it created itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_together(spark: SparkSession, runs: dict[Key, Callable[[], Result]]) -> dict[Key, Result]:
    """The results of independent runs. Their jobs share the cluster, so that
    one run's small jobs do not leave it idle."""
    checkpoint_root(spark)  # set once, before several threads need it
    with ThreadPoolExecutor(max(1, len(runs))) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(run)) for name, run in runs.items()}
        return {name: run.result() for name, run in started.items()}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). A local-mode session without one gets a
    private temporary folder; a cluster session without one is an error, since
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelgraph-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "for their intermediate tables")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/labelgraph-{purpose}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder in which a job keeps what a restart continues from.

    It lies in the folder named by the session setting ``labelgraph.state.dir``,
    with one folder for each ``source`` that the job has read. Without that
    setting the folder is new, and the job starts from the beginning.
    """
    root = spark.conf.get("labelgraph.state.dir", None)
    if not root:
        return new_scratch_folder(spark, purpose)
    return f"{root.rstrip('/')}/{purpose}-{sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    This is the lineage cut used between iterations: the next step reads a
    small, fault-tolerant table instead of re-planning every earlier step.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
