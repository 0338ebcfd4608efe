"""Shared helpers for corpus operators: materialized intermediate tables, lookups and per-task output files."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.sources.filesystem import resolve_arrow_path, escape_glob

_STAGING_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: each batch is copied several times on its way to Python, where it is split into small blocks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_settings_lock = Lock()
_running_writes = Counter()
_earlier_settings = {}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def measure_text_bytes(docs: DataFrame, text_column: str) -> int:
    """Compute the total text size in bytes with one scan. File sizes are too unreliable a proxy for sizing tasks."""
    return docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0


@contextmanager
def _override_staging_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the staging config. Among concurrent writes in a session, the first sets it and the last reverts it."""
    with _settings_lock:
        _running_writes[spark] += 1
        if _running_writes[spark] == 1:
            _earlier_settings[spark] = {
                key: spark.conf.get(key) for key in _STAGING_CONF
            }
            for setting in _STAGING_CONF.items():
                spark.conf.set(*setting)
    try:
        yield
    finally:
        with _settings_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                for setting in _earlier_settings.pop(spark).items():
                    spark.conf.set(*setting)


def materialize(df: DataFrame, staging_dir: str) -> DataFrame:
    """Write `df` to a new Parquet table under the shared `staging_dir`, clean up its shuffle files and read it back."""
    path = f"{staging_dir}/{uuid4().hex}"
    with _override_staging_conf(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with an operator's internal columns."""
    return F.struct(df["*"]).alias("row")


def open_task_file(
    output_dir: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Open a numbered output file for the current task and return its name and output stream.

    File names are unique per task attempt. Readers use a manifest committed by Spark, so orphaned files from failed
    or speculative attempts are never read.
    """
    filename = f"{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid4().hex[:16]}{suffix}"
    filesystem, path = resolve_arrow_path(f"{output_dir}/{filename}")
    return filename, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )
