"""Distributed listing, reading and writing of directory trees with many small files.

Spark's binaryFile source holds the whole listing in one process, reads files before a join can filter them
out, and skips empty files and names that start with "_" or "."; Spark's writers cannot set output file names.
Tasks here use Arrow file systems, so the tree can be on a shared mount, HDFS, S3 or GCS.

Thai characters take three bytes each, so an ordinary tally file name can exceed the file system's length limit. Such
files are stored as rows of a table in the tree's `_packed` directory, and are listed and read like any other file.

File systems cannot rename multiple files atomically. A write therefore first commits all its files as rows of a staging
dataset (a *delivery*), which immediately shadows existing files at those paths, and then unpacks them into the tree.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial, reduce
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.schemas import SCHEMAS
from ballotmill.session import sizes_at_most
from ballotmill.sources.connectors import (
    MANIFEST,
    SPLIT_DEPTH,
    Batches,
    FileDeliveryDataSource,
    FolderTreeDataSource,
    register,
)
from ballotmill.sources.filesystem import Folder, ScratchFolder, escape_glob
from ballotmill.sources.table_set import TableSet
from ballotmill.sources.tables import empty_table, ensure_parallelism
from ballotmill.sources.tree_access import (
    DELIVERIES_FOLDER,
    PACKED_FOLDER,
    FileTreeClient,
)
from ballotmill.sources.workspace import checkpoint, new_output_path

_ENTRY_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
# Keep batches small: a Python worker holds several copies of each batch's content and retains that memory while idle.
_BATCH_BYTES = 2 << 20
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
_BATCH_ENTRIES = 10_000
_UNPACKED_MARKER = "_unpacked"


class FileSource(Protocol):
    """A source of files whose paths can be filtered and joined before any content is fetched."""

    def listing(self) -> DataFrame:
        """Return one row per file, with at least its relative file_path and modified_at."""

    def with_content(self, files: DataFrame) -> DataFrame:
        """Return the listing rows with the file bytes in `content`, which is null if a file cannot be opened."""


class PackedFiles:
    """Files stored as table rows (file_path, modified_at, content), which scales cheaply to billions of files."""

    def __init__(self, files: DataFrame):
        self._files = ensure_parallelism(files, "file_path")

    def listing(self) -> DataFrame:
        return self._files

    def with_content(self, files: DataFrame) -> DataFrame:
        return files


class FileTree:
    """All files under `root`, at any depth. `tasks` sets the parallelism and defaults to one task per cluster core.

    `scan` and `arrivals` assign whole directories at `split_depth` to tasks, so choose a depth with many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tasks: int | None = None,
        split_depth: int = SPLIT_DEPTH,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._tasks = tasks or spark.sparkContext.defaultParallelism
        self._split_depth = split_depth
        self.packed = TableSet(
            spark,
            f"{self._folder.path}/{PACKED_FOLDER}",
            {"files": SCHEMAS["tally_files"]},
        )

    def listing(self) -> DataFrame:
        """List the tree breadth-first, distributing each level's directories across all tasks.

        Each level is materialized to a new shared directory, so the listing stays stable while files keep arriving.
        """
        root = self._existing_root()
        listing_dir = new_output_path(self._spark, "listing")
        levels = []
        folders = self._spark.range(1, numPartitions=1).select(
            F.lit("").alias("file_path")
        )
        while not levels or not levels[-1].where(F.col("is_folder")).isEmpty():
            entries = folders.mapInArrow(partial(_list_folders, root), _ENTRY_SCHEMA)
            level_dir = f"{listing_dir}/{len(levels)}"
            entries.write.parquet(level_dir)
            levels.append(
                self._spark.read.schema(entries.schema).parquet(escape_glob(level_dir))
            )
            folders = (
                levels[-1]
                .where(F.col("is_folder"))
                .repartition(self._tasks, "file_path")
            )
        files = (
            reduce(lambda acc, df: acc.union(df), levels)
            .where(~F.col("is_folder"))
            .drop("is_folder")
        )
        pending_dfs = [
            _with_modified_at(self._delivered(delivery, SCHEMAS["tally_files"]))
            for delivery in self._waiting_deliveries()
        ]
        for overlay_df in (self.packed.read("files"), *pending_dfs):
            files = files.join(overlay_df, "file_path", "left_anti").unionByName(
                overlay_df, allowMissingColumns=True
            )
        return files

    def scan(self, level_labels: Mapping[str, str], condition: Column) -> DataFrame:
        """List the physical files matching `condition`, with a column for each directory level in `level_labels`.

        Filters on those columns prune directories without opening them. The tree is listed once, eagerly.
        """
        reader = self._spark.read.format(FolderTreeDataSource.name()).options(
            **self._walk_options()
        )
        return checkpoint(
            reader.option("levels", json.dumps(level_labels)).load().where(condition)
        )

    def arrivals(self, state_dir: str, settle_seconds: float = 0) -> DataFrame:
        """Return a stream of new or rewritten physical files. `state_dir` must be kept with the stream's checkpoint.

        A file is emitted only after it has gone unmodified for `settle_seconds`.
        """
        reader = self._spark.readStream.format(FolderTreeDataSource.name()).options(
            **self._walk_options()
        )
        return reader.options(
            state=Folder(self._spark, state_dir).path, settle=settle_seconds
        ).load()

    def with_content(self, files: DataFrame) -> DataFrame:
        """Fetch file contents. Missing or unreadable files are reported in `open_error` instead of failing the job."""
        schema = files.withColumn("open_error", F.lit(None).cast("string")).schema
        return files.repartition(self._tasks, "file_path").mapInArrow(
            partial(_fetch_contents, self._folder.path), schema
        )

    def write(self, files: DataFrame) -> DataFrame:
        """Atomically write every row's content to its file_path, overwriting existing files.

        If computing or staging any row fails, the tree is unchanged. If the job stops after the commit, listings still
        include all new files, and the next write or `unpack_deliveries` call finishes unpacking them.

        Returns the rows without content, with `packed` set where the file system cannot create a file at that path.
        """
        register(files.sparkSession)
        self.unpack_deliveries()
        delivery = ScratchFolder(
            self._spark, f"{self._folder.path}/{DELIVERIES_FOLDER}"
        )
        try:
            with sizes_at_most(files.sparkSession, _SMALL_BATCH_SETTINGS):
                files.write.format(FileDeliveryDataSource.name()).mode("append").save(
                    delivery.path
                )
            return self._unpack(delivery, files.schema.toNullable()).drop("content")
        finally:
            if not _is_pending(delivery):
                delivery.remove()

    def unpack_deliveries(self) -> None:
        """Complete any write that was interrupted after its commit."""
        for delivery in self._waiting_deliveries():
            self._unpack(delivery, SCHEMAS["tally_files"])

    def place(self, files: DataFrame) -> DataFrame:
        """Write the files individually. On a mounted file system, preserve their modified_at if provided.

        Returns the rows, with content retained only where the file system cannot create a file at that path.
        """
        self._folder.make()
        files = files.repartition(self._tasks, "file_path")
        with sizes_at_most(files.sparkSession, _SMALL_BATCH_SETTINGS):
            return checkpoint(
                files.mapInArrow(
                    partial(_place, self._folder.path), files.schema.toNullable()
                )
            )

    def _existing_root(self) -> str:
        if not self._folder.exists():
            raise FileNotFoundError(f"the folder {self._folder.path} does not exist")
        return self._folder.path

    def _walk_options(self) -> dict[str, object]:
        register(self._spark)
        return {
            "path": self._existing_root(),
            "tasks": self._tasks,
            "split_depth": self._split_depth,
        }

    def _waiting_deliveries(self) -> list[Folder]:
        """Return the pending deliveries. There is at most one, since each write first unpacks any previous one."""
        names = (
            self._folder.names_in(DELIVERIES_FOLDER)
            if self._folder.exists(DELIVERIES_FOLDER)
            else ()
        )
        deliveries = (
            Folder(self._spark, f"{self._folder.path}/{DELIVERIES_FOLDER}/{name}")
            for name in names
        )
        return list(filter(_is_pending, deliveries))

    def _delivered(self, delivery: Folder, schema: StructType) -> DataFrame:
        parts = [
            escape_glob(f"{delivery.path}/{part}")
            for part in json.loads(delivery.read_text(MANIFEST))
        ]
        return (
            self._spark.read.schema(schema).parquet(*parts)
            if parts
            else empty_table(self._spark, schema)
        )

    def _unpack(self, delivery: Folder, schema: StructType) -> DataFrame:
        files = self.place(self._delivered(delivery, schema)).withColumn(
            "packed", F.isnotnull("content")
        )
        if (
            has_packed_files := not files.where(F.col("packed")).isEmpty()
        ) or self.packed.exists():
            txn = self.packed.begin()
            txn.remove("files", "file_path", files.select("file_path"))
            if has_packed_files:
                txn.append("files", _with_modified_at(files.where(F.col("packed"))))
            txn.commit()
        delivery.create_text(_UNPACKED_MARKER, "")
        return files


def open_file_source(spark: SparkSession, location: str) -> FileSource:
    """Open `location` as a table of packed files if it ends in .parquet, otherwise as a directory tree."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"the data folder {folder.path} does not exist")
    if folder.path.endswith(".parquet"):
        return PackedFiles(
            spark.read.schema(SCHEMAS["tally_files"]).parquet(escape_glob(folder.path))
        )
    return FileTree(spark, location)


def _is_pending(delivery: Folder) -> bool:
    return delivery.exists(MANIFEST) and not delivery.exists(_UNPACKED_MARKER)


def _with_modified_at(files: DataFrame) -> DataFrame:
    existing_cols = ["modified_at"] if "modified_at" in files.columns else []
    return files.withColumn("modified_at", F.coalesce(*existing_cols, F.now()))


def _list_folders(root: str, batches: Batches) -> Batches:
    client = FileTreeClient(root)
    entries = (
        (entry.path, status.modified_at, entry.is_folder)
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for entry in client.entries(folder)
        if (status := entry.status())
    )
    for chunk in batched(entries, _BATCH_ENTRIES):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ARROW_ENTRY_SCHEMA)


def _fetch_contents(root: str, batches: Batches) -> Batches:
    client = FileTreeClient(root)
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for rows_read, (path, packed_content) in enumerate(
            zip(batch["file_path"].to_pylist(), batch["content"]), start=1
        ):
            buffer.append(
                (packed_content.as_py(), None)
                if packed_content.is_valid
                else client.read(path)
            )
            buffered_bytes += len(buffer[-1][0] or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                contents, errors = zip(*buffer)
                chunk = batch.slice(rows_read - len(buffer), len(buffer))
                chunk = chunk.set_column(
                    chunk.column_names.index("content"),
                    "content",
                    pa.array(contents, pa.binary()),
                )
                yield chunk.append_column("open_error", pa.array(errors, pa.string()))
                buffer, buffered_bytes = [], 0


def _place(root: str, batches: Batches) -> Batches:
    """Write the files and yield their rows, retaining content only for files that could not be written."""
    client = FileTreeClient(root)
    for batch in batches:
        mtimes = (
            batch["modified_at"].cast(pa.int64())
            if "modified_at" in batch.column_names
            else pa.nulls(len(batch))
        )
        files = zip(
            batch["file_path"].to_pylist(),
            batch["content"].to_pylist(),
            mtimes.to_pylist(),
        )
        unwritten_contents = [
            None if client.place(path, content, mtime) else content
            for path, content, mtime in files
        ]
        yield batch.set_column(
            batch.column_names.index("content"),
            "content",
            pa.array(unwritten_contents, pa.binary()),
        )
