"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ballotmill.sources.filesystem import ScratchFolder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. A one-machine session without it gets one for its lifetime."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="ballotmill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that is read after its job returns."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a context manager for a temporary directory under the shared root."""
    return ScratchFolder(spark, get_shared_root(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_most: int | None = None
) -> list:
    """Run independent Spark actions concurrently, so that small jobs use the task slots that large jobs leave idle."""
    with ThreadPoolExecutor(at_most or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
