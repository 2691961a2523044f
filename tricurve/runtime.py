"""Spark runtime utilities: a shared working directory, reliable checkpoints and task size limits."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Session config keys that limit per-task memory, and their defaults.
TILE_ROWS = "spark.tricurve.tileRows"
BROADCAST_BYTES = "spark.tricurve.broadcastBytes"
HOT_KEY_ROWS = "spark.tricurve.hotKeyRows"
TASK_EDGES = "spark.tricurve.taskEdges"
TASK_ROWS = "spark.tricurve.taskRows"
BUCKET_BYTES = "spark.tricurve.bucketBytes"
_DEFAULTS = {
    TILE_ROWS: 1024,
    BROADCAST_BYTES: 64 << 20,
    HOT_KEY_ROWS: 10_000,
    TASK_EDGES: 1 << 20,
    TASK_ROWS: 1 << 20,
    BUCKET_BYTES: 32 << 20,
}

_TASKS_PER_CORE = 16


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a size limit from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    Uses ``spark.checkpoint.dir``, then the context's directory. Only local sessions fall back to a temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tricurve-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's files."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation the cluster starts with few executors, so the shuffle partition count is used as a minimum.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) if dynamic_allocation else 1,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, which serves as the user's hint about data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum task count for a stage sized by compute cost rather than input bytes."""
    return _TASKS_PER_CORE * max(cores(spark), get_shuffle_partitions(spark))


def estimate_shuffle_tasks(spark: SparkSession, num_rows: int) -> int | None:
    """Return the task count to shuffle ``num_rows`` at ``TASK_ROWS`` per task, or None if Spark's default suffices.

    Spark sizes tasks by compressed bytes, but narrow rows take many times more memory in a hash table or a sort.
    """
    num_tasks = ceil(num_rows / get_setting(spark, TASK_ROWS))
    return (
        num_tasks
        if num_tasks > min(cores(spark), get_shuffle_partitions(spark))
        else None
    )


def get_sized_session(spark: SparkSession, num_rows: int) -> SparkSession:
    """Return a session with the config of ``spark`` and enough shuffle partitions for ``num_rows``."""
    num_tasks = estimate_shuffle_tasks(spark, num_rows)
    if num_tasks is None:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    num_cores = cores(df.sparkSession)
    return (
        df if df.rdd.getNumPartitions() * 2 > num_cores else df.repartition(num_cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
