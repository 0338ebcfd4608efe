"""SparkSession setup and tuning defaults for these jobs. None of the settings affect results."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data can be heavily skewed by counting set or file name, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long repeated keys make these tables far larger in memory than on disk. Size broadcasts and splits accordingly.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # A load generates more classes than the default codegen cache holds, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STREAM_SETTINGS = {
    # Keep state off-heap, on disk with a bounded cache, and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this, an availableNow query on a Python source would stop after replaying the interrupted batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}

# Spark sizes tasks by compressed bytes. Rows with long repeated names can expand up to 100x during a sort.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 4 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}

# Broadcasts go through the driver and save little if the other side is equally small or a Bloom filter can prune it.
SMALL_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": 256 << 10}

# Spark's default bypass-merge threshold. With more shuffle partitions, a task buffers rows instead of streaming them.
STREAMED_PARTITIONS = 200

_sizes_lock = Lock()
_open_blocks = Counter()
_own_sizes = {}


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config such as "64m" in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def get_streaming_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle bypass-merge threshold, defaulting to `STREAMED_PARTITIONS`."""
    return int(
        spark.conf.get(
            "spark.shuffle.sort.bypassMergeThreshold", str(STREAMED_PARTITIONS)
        )
    )


@contextmanager
def sizes_at_most(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Temporarily cap the given size configs. If contexts overlap, the last to exit restores the original values."""
    with _sizes_lock:
        for name, limit in limits.items():
            _own_sizes.setdefault((spark, name), spark.conf.get(name, None))
            _open_blocks[spark, name] += 1
            spark.conf.set(name, min(get_conf_bytes(spark, name), limit))
    try:
        yield
    finally:
        with _sizes_lock:
            for name in limits:
                _open_blocks[spark, name] -= 1
                if _open_blocks[spark, name]:
                    continue
                del _open_blocks[spark, name]
                if (original_value := _own_sizes.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings to the session without overriding any that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ballotmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
