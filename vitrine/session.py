"""Session helpers: local defaults for tests and a shared work folder.

Jobs never invent machine-local scratch space on a cluster. Anything a job
writes for its own use (run directories, stream checkpoints, exported files)
goes below ``spark.checkpoint.dir``, the shared folder the cluster names.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins from real
# shuffle sizes (broadcast only below the threshold, split skewed partitions)
# and coalesces small shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Environment of Python workers: allocations over 1 MB don't share the heap, and Arrow allocates like everything else.
RETURN_MEMORY = {
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20), "MALLOC_TRIM_THRESHOLD_": str(4 << 20), "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vitrine") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting unset (as in tests), a fresh folder is
    made once and kept as the context's checkpoint folder, so later calls
    agree. On a cluster the setting is required, because a local folder is
    not visible to executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
    return context.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vitrine/{purpose}/{uuid.uuid4().hex}"


def show_package_to_workers(spark: SparkSession) -> None:
    """Let Python workers on this machine import this package from where the session has it.

    On a cluster the package is installed or sent with ``--py-files``; there the added path is simply not found.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Within this, queries run with ``settings``; then the session has its own again."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this, Spark drops each query's shuffle files when the query ends, so that many rounds don't fill disks."""
    return changed_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def return_freed_memory(spark: SparkSession) -> None:
    """Python workers that start from now on give large arrays back to the system as soon as these are freed.

    Otherwise a worker, which Spark uses again for later tasks, keeps several times what its next task needs. Settings
    that the session has for its workers already stay.
    """
    for key, value in RETURN_MEMORY.items():
        spark.sparkContext.environment.setdefault(key, value)


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before. Later plans also know the table's size from its files.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
