"""Python data sources for directory trees. Call `register` to add them to a session.

`folder_tree` returns one row (file_path, modified_at, size) per file, without content, so paths can be filtered and
joined before anything is fetched. Unlike Spark's file sources, it lists on the executors and includes empty files and
names that start with "_" or ".". Options:

    path         root directory of the tree
    tasks        number of listing tasks
    split_depth  depth at which directories are partitioned across tasks; every task lists the few directories above it
    levels       JSON object mapping a column name for each directory level to the label to strip from its values.
                 Filters on these columns are pushed down, so non-matching directories are never opened
    state        streaming only: shared state directory, tied to the stream's checkpoint
    settle       streaming only: seconds a file must go unmodified before it is emitted, so that a file still being
                 copied is not mistaken for a truncated one. Clock skew must be well below this value

Spark 4.1 retains pushed filters on the loaded DataFrame and also applies them to other queries on it. With `levels`,
reload the tree for each filter, or use `FileTree.scan`, whose result is safe to reuse.

`file_delivery` atomically writes files, as rows, into an empty directory.
"""

import json
import posixpath
import time
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import batched, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ballotmill.functions.text import WHITE_SPACE
from ballotmill.sources.tree_access import FileStatus, FileTreeClient

Batches = Iterator[pa.RecordBatch]

SPLIT_DEPTH = 3
MANIFEST = "_manifest.json"

_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_VERSION_BYTES = 16
_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class _Shares:
    """Hash-partitions a tree by path prefix down to `split_depth`, so a file always maps to the same task."""

    tasks: int
    split_depth: int

    @classmethod
    def of(cls, options: Mapping[str, str]) -> "_Shares":
        return cls(
            int(options.get("tasks", 1)),
            max(int(options.get("split_depth", SPLIT_DEPTH)), 1),
        )

    def walk(
        self,
        root: str,
        task_id: int,
        should_descend: Callable[[str], bool] = lambda _: True,
    ) -> Iterator[tuple[str, FileStatus]]:
        """Yield one task's files depth-first. Directories rejected by `should_descend` are not opened."""
        client = FileTreeClient(root)
        stack = [client.entries("")]
        while stack:
            entry, depth = next(stack[-1], None), len(stack)
            if entry is None:
                stack.pop()
                continue
            is_split_point = depth == self.split_depth or (
                depth < self.split_depth and not entry.is_folder
            )
            if (
                is_split_point
                and zlib.crc32(entry.path.encode()) % self.tasks != task_id
            ):
                continue
            if entry.is_folder and should_descend(entry.path):
                stack.append(client.entries(entry.path))
            elif not entry.is_folder and (status := entry.status()):
                yield entry.path, status


def _to_file_batch(files: Sequence[tuple[str, FileStatus]]) -> pa.RecordBatch:
    columns = zip(*((path, status.modified_at, status.size) for path, status in files))
    return pa.record_batch(list(map(list, columns)), schema=_FILE_SCHEMA)


def _matches_filter(condition: Filter, value: str) -> bool:
    match condition:
        case EqualTo():
            return value == condition.value
        case In():
            return value in condition.value
        case StringStartsWith():
            return value.startswith(condition.value)
    return True


class _FolderTreeReader(DataSourceReader):
    """Batch reader that lists the current files. A level column is null for files above that directory level."""

    def __init__(self, root: str, shares: _Shares, level_labels: Mapping[str, str]):
        self._root = root
        self._shares = shares
        self._captions = level_labels
        self._conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        levels = {(level,) for level in self._captions}
        supported_types = (EqualTo, In, StringStartsWith, IsNotNull)
        self._conditions = [
            f
            for f in filters
            if isinstance(f, supported_types) and tuple(f.attribute) in levels
        ]
        return [f for f in filters if f not in self._conditions]

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, range(self._shares.tasks)))

    def read(self, partition: InputPartition) -> Batches:
        for files in batched(
            self._shares.walk(self._root, partition.value, self._may_match),
            _FILES_PER_BATCH,
        ):
            batch, file_levels = _to_file_batch(files), [
                self._levels(posixpath.dirname(path)) for path, _ in files
            ]
            for level in self._captions:
                batch = batch.append_column(
                    level,
                    pa.array(
                        [values.get(level) for values in file_levels], pa.string()
                    ),
                )
            yield batch.filter(
                [
                    all(f.attribute[0] in values for f in self._conditions)
                    for values in file_levels
                ]
            )

    def _levels(self, folder: str) -> dict[str, str]:
        segments = zip(self._captions.items(), folder.split("/") if folder else ())
        return {
            level: name.replace(label, "").strip(WHITE_SPACE)
            for (level, label), name in segments
        }

    def _may_match(self, folder: str) -> bool:
        values = self._levels(folder)
        return all(
            _matches_filter(f, values[f.attribute[0]])
            for f in self._conditions
            if f.attribute[0] in values
        )


@dataclass
class _ListingPass(InputPartition):
    task: int
    earlier: int
    number: int


class _FolderTreeStreamReader(DataSourceStreamReader):
    """Stream reader that emits new or rewritten files, regardless of how old their timestamps are.

    An offset (`sweep`) is the timestamp of a listing pass. In each pass, every task lists its partition and writes a
    state file with a digest of each file's version, plus the rows for versions absent from the previous pass. Those rows
    form the micro-batch. They are always read back from the state file, so task retries and batch replays return the
    same files.
    """

    def __init__(
        self, root: str, shares: _Shares, state_dir: str, settle_seconds: float
    ):
        self._root = root
        self._state_dir = state_dir
        self._settle_ns = int(settle_seconds * 1e9)
        self._own_sweeps: list[int] = []

        # State files are per task, so persist the initial partitioning and reuse it regardless of cluster size.
        state = FileTreeClient(state_dir)
        if state.read("shares.json")[0] is None:
            with state.creating("shares.json") as stream:
                stream.write(json.dumps(asdict(shares)).encode())
        self._shares = _Shares(**json.loads(state.read("shares.json")[0]))

    def initialOffset(self) -> dict:
        return {"sweep": 0}

    def latestOffset(self) -> dict:
        self._own_sweeps.append(time.time_ns())
        return {"sweep": self._own_sweeps[-1]}

    def partitions(self, start: dict, end: dict) -> list[_ListingPass]:
        return [
            _ListingPass(task_id, start["sweep"], end["sweep"])
            for task_id in range(self._shares.tasks)
        ]

    def read(self, partition: _ListingPass) -> Batches:
        state = FileTreeClient(self._state_dir)
        if not self._records(state, partition.number, partition.task):
            self._record(state, partition)
        with pq.ParquetFile(
            self._records(state, partition.number, partition.task)[0],
            filesystem=state.system,
        ) as file:
            yield from (
                batch.drop_null()
                for batch in file.iter_batches(
                    _FILES_PER_BATCH, columns=_FILE_SCHEMA.names
                )
            )

    def commit(self, end: dict) -> None:
        """Delete the state files this run wrote before the committed offset, since no batch can need them again."""
        state = FileTreeClient(self._state_dir)
        while end["sweep"] in self._own_sweeps[1:]:
            with suppress(FileNotFoundError):
                state.system.delete_dir(f"{state.base}{self._own_sweeps.pop(0)}")

    @staticmethod
    def _records(state: FileTreeClient, offset: int, task_id: int) -> list[str]:
        """List a task's state files for an offset: usually one, or more if task attempts ran concurrently."""
        return sorted(
            state.base + path
            for path, *_ in state.entries(f"{offset}/{task_id}")
            if path.endswith(".parquet")
        )

    def _seen(self, state: FileTreeClient, partition: _ListingPass) -> np.ndarray:
        """Return the sorted digests common to all attempts of the previous pass, which were definitely emitted."""

        def read_digests(path: str) -> np.ndarray:
            with pq.ParquetFile(path, filesystem=state.system) as file:
                digests = file.read(["version"])["version"].combine_chunks()
            return np.sort(
                np.frombuffer(
                    digests.buffers()[1] or b"", f"S{_VERSION_BYTES}", len(digests)
                )
            )

        attempt_digests = list(
            map(read_digests, self._records(state, partition.earlier, partition.task))
        )
        return (
            reduce(np.intersect1d, attempt_digests)
            if attempt_digests
            else np.array([], f"S{_VERSION_BYTES}")
        )

    def _settled(self, partition: _ListingPass) -> Iterator[tuple[str, FileStatus]]:
        """List the task's files, skipping those written within the settle period. A later pass picks them up as new."""
        files = self._shares.walk(self._root, partition.task)
        cutoff_ns = partition.number - self._settle_ns
        return (
            (path, status)
            for path, status in files
            if not self._settle_ns or status.written_ns <= cutoff_ns
        )

    def _record(self, state: FileTreeClient, partition: _ListingPass) -> None:
        seen = self._seen(state, partition)
        version_field = pa.field("version", pa.binary(_VERSION_BYTES))
        state_path = f"{partition.number}/{partition.task}/{uuid4().hex}.parquet"
        with (
            state.creating(state_path) as stream,
            pq.ParquetWriter(stream, _FILE_SCHEMA.append(version_field)) as writer,
        ):
            for files in batched(self._settled(partition), _FILES_PER_BATCH):
                payloads = (
                    json.dumps([path, *status]).encode() for path, status in files
                )
                digests = [
                    blake2b(payload, digest_size=_VERSION_BYTES).digest()
                    for payload in payloads
                ]
                is_new = np.searchsorted(seen, digests, "left") == np.searchsorted(
                    seen, digests, "right"
                )
                batch = _to_file_batch(files).append_column(
                    version_field, pa.array(digests, version_field.type)
                )
                writer.write(
                    batch.set_column(
                        0, "file_path", pc.if_else(is_new, batch["file_path"], None)
                    )
                )


class FolderTreeDataSource(DataSource):
    """Batch and streaming source that lists the files in a directory tree."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> StructType:
        types = dict(
            zip(_FILE_SCHEMA.names, (StringType(), TimestampType(), LongType()))
        )
        types |= dict.fromkeys(self._captions(), StringType())
        return StructType([StructField(*column) for column in types.items()])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FolderTreeReader(
            self.options["path"], _Shares.of(self.options), self._captions()
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if self._captions() or "state" not in self.options:
            raise ValueError(
                "a stream of files needs the option `state`, and takes no `levels`"
            )
        options = self.options
        return _FolderTreeStreamReader(
            options["path"],
            _Shares.of(options),
            options["state"],
            float(options.get("settle", 0)),
        )

    def _captions(self) -> dict[str, str]:
        return json.loads(self.options.get("levels", "{}"))


@dataclass
class _PartCommitMessage(WriterCommitMessage):
    path: str | None


class _DeliveryWriter(DataSourceArrowWriter):
    """Writes one Parquet part file per task attempt. The manifest lists only the parts from committed attempts."""

    def __init__(self, folder: str):
        self._folder = folder
        self._parts = f"parts-{uuid4().hex}"

    def write(self, iterator: Batches) -> _PartCommitMessage:
        if (first_batch := next(iterator, None)) is None:
            return _PartCommitMessage(None)
        path = f"{self._parts}/{uuid4().hex}.parquet"
        with (
            FileTreeClient(self._folder).creating(path) as stream,
            pq.ParquetWriter(stream, first_batch.schema) as writer,
        ):
            for batch in chain([first_batch], iterator):
                writer.write(batch)
        return _PartCommitMessage(path)

    def commit(self, messages: list[_PartCommitMessage]) -> None:
        with FileTreeClient(self._folder).creating(MANIFEST) as stream:
            stream.write(
                json.dumps(
                    [message.path for message in messages if message.path]
                ).encode()
            )

    def abort(self, messages: list[_PartCommitMessage | None]) -> None:
        client = FileTreeClient(self._folder)
        with suppress(OSError):
            client.system.delete_dir(client.base + self._parts)


class FileDeliveryDataSource(DataSource):
    """Atomic sink. Readers locate its output through `MANIFEST`, which is written only after every task succeeds."""

    @classmethod
    def name(cls) -> str:
        return "file_delivery"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _DeliveryWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Register both data sources for the session and the calling thread, and enable filter pushdown."""
    # Spark resolves Python data sources through the thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    _ensure_registered(spark)


@lru_cache(maxsize=4)
def _ensure_registered(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FolderTreeDataSource)
    spark.dataSource.register(FileDeliveryDataSource)
