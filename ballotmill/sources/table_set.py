"""Parquet tables with atomic multi-table commits.

A transaction writes new Parquet directories (parts), then one small commit file that lists every table's parts and
the few data files in them that have since been rewritten. Readers use the latest commit file, so they never see
uncommitted data. Nothing is overwritten or deleted. Only one writer may be active at a time.

    <root>/<table>/<id>/part-*.parquet
    <root>/_commits/<version>.json
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.operators.bloom import anti_join, semi_join
from ballotmill.sources.filesystem import Folder, escape_glob, uri_to_path
from ballotmill.sources.tables import empty_table
from ballotmill.sources.workspace import run_concurrently

_RELATIVE_PREFIX = "./"

# In larger row groups, long names overflow the dictionary and fall back to plain encoding. Row groups are also unsplittable.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 200_000}


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def data_file_id() -> Column:
    """Identify a row's data file by the last two segments of its URI, which stay the same if the table is moved."""
    return F.substring_index("_metadata.file_path", "/", -2)


class TableSet:
    """The tables under `root`. Tables listed in `schemas` have a fixed schema and read as empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, StructType] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schemas = schemas or {}

    def exists(self) -> bool:
        return self.folder.exists(_commit_path(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, by default the latest. Later commits do not affect it."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, parts=self.first_parts(), schemas=self.schemas)
        commit = json.loads(self.folder.read_text(_commit_path(version)))
        schemas = self.schemas | {
            name: StructType.fromJson(schema)
            for name, schema in commit["schemas"].items()
        }
        return Snapshot(
            self,
            version,
            commit["parts"],
            schemas,
            commit["notes"],
            commit.get("removed", {}),
        )

    def first_parts(self) -> dict[str, list[str]]:
        """Return the parts used before the first commit: any plain `<name>.parquet` tables in the root directory."""
        return {
            name: [f"{_RELATIVE_PREFIX}{name}.parquet"]
            for name in self.schemas
            if self.folder.exists(f"{name}.parquet")
        }

    def write_part(self, name: str, df: DataFrame, path: str) -> None:
        """Write a new part of the named table."""
        df.write.parquet(path)

    def rewrite_part(self, name: str, df: DataFrame, path: str) -> None:
        """Write a new part containing the rows retained from some of the table's existing data files."""
        self.write_part(name, df, path)

    def reader(self, name: str, schema: StructType) -> DataFrameReader:
        """Return the reader for the named table's parts."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", True)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a listing. Versions are consecutive from 1."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a table set. `notes` holds small metadata values that are committed together with the data.

    `removed` maps each part to the `data_file_id` values of its logically deleted files.
    """

    tables: TableSet
    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    removed: dict[str, list[str]] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.schemas:
            raise KeyError(f"{self.tables.folder.path} has no table {name!r}")
        return self.read_parts(name, self.parts.get(name, []))

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        if not parts:
            return empty_table(self.tables.spark, self.schemas[name])
        reader = self.tables.reader(name, self.schemas[name])
        df = reader.parquet(*(escape_glob(self.path_of(part)) for part in parts))
        removed_ids = [
            file_id for part in parts for file_id in self.removed.get(part, ())
        ]
        return df.where(~data_file_id().isin(removed_ids)) if removed_ids else df

    def path_of(self, part: str) -> str:
        return (
            f"{self.tables.folder.path}/{part.removeprefix(_RELATIVE_PREFIX)}"
            if part.startswith(_RELATIVE_PREFIX)
            else part
        )

    def unused_parts(self) -> list[str]:
        """List the data directories this version does not reference, left by older versions or uncommitted writes."""
        folder = self.tables.folder
        referenced = {
            tuple(part.split("/")[1:3])
            for parts in self.parts.values()
            for part in parts
            if part.startswith(_RELATIVE_PREFIX)
        }
        existing = {
            (name, part)
            for name in self.schemas
            if folder.exists(name)
            for part in folder.names_in(name)
        }
        return [
            f"{folder.path}/{name}/{part}"
            for name, part in sorted(existing - referenced)
        ]


class Transaction:
    """Writes staged on top of the `base` snapshot, visible to readers only after `commit`.

    Operations on different tables may run concurrently, as may an append and a removal on the same table.
    """

    def __init__(self, base: Snapshot):
        self.base = self._committed = base
        self.spark = base.tables.spark
        self.notes = dict(base.notes)
        self._folder = base.tables.folder
        self.schemas = dict(base.schemas)
        self._kept = dict(base.parts)
        self._removed = deepcopy(base.removed)
        self._written_files = cache(self._count_written_files)
        self._added: dict[str, list[str]] = {}

    def append(self, name: str, df: DataFrame, *, rewritten: bool = False) -> DataFrame:
        """Append new or `rewritten` rows to a table. Returns them read back from storage for downstream steps."""
        if name in self.base.tables.schemas:
            schema = self.schemas[name]
            df = df.select(
                *(
                    F.col(column.name).cast(column.dataType.simpleString())
                    for column in schema
                )
            )
        part = f"{_RELATIVE_PREFIX}{name}/{uuid4().hex}"
        write = (
            self.base.tables.rewrite_part if rewritten else self.base.tables.write_part
        )
        write(name, df, self.base.path_of(part))
        df = Snapshot(self.base.tables, schemas={name: df.schema}).read_parts(
            name, [part]
        )
        self.schemas[name] = df.schema
        self._added.setdefault(name, []).append(part)
        return df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`. Returns the rows read back from storage."""
        self._kept[name], self._added[name] = [], []
        return self.append(name, df)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several tables concurrently. Returns each one read back from storage."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def replace_by_merging(
        self, name: str, file_groups: Iterable[Sequence[str]]
    ) -> None:
        """Replace the table with one data file per group, concatenating the group's files without a shuffle or sort.

        All files in a group must be in the same partition directory, whose name is preserved in the output.
        """

        def merge_files(files: Sequence[str]) -> str:
            part = f"{_RELATIVE_PREFIX}{name}/{uuid4().hex}"
            partition_dir = PurePosixPath(files[0]).parent.name
            reader = self.spark.read.schema(self.base.tables.schemas[name])
            df = reduce(
                DataFrame.union, (reader.parquet(escape_glob(file)) for file in files)
            )
            df.coalesce(1).write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{self.base.path_of(part)}/{partition_dir}"
            )
            return part

        num_cores = self.spark.sparkContext.defaultParallelism
        parts = run_concurrently(
            self.spark,
            *(partial(merge_files, files) for files in file_groups),
            at_most=2 * num_cores,
        )
        self._kept[name], self._added[name] = [], parts

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet data in place as a part of the table. The data is never modified."""
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(f"{source.path} does not exist")
        self._added.setdefault(name, []).append(source.path)

    def remove(
        self,
        name: str,
        column: str,
        values: DataFrame | list,
        within: Column | None = None,
    ) -> None:
        """Delete the rows of `base` whose `column` is in `values`, rewriting only the data files that contain a match.

        A list of values is pushed down to the scan, as is the partition filter `within`.
        Only the names of the rewritten files are collected to the driver.
        """
        if not (parts := self.base.parts.get(name)):
            return
        if not isinstance(values, list):
            # Cast to the column's type, because Bloom filter hashes are type-dependent.
            keys_df = (
                values.toDF(column)
                .select(
                    F.col(column).try_cast(self.base.schemas[name][column].dataType)
                )
                .dropna()
            )

        def filter_by_values(df: DataFrame, keep_matches: bool) -> DataFrame:
            if isinstance(values, list):
                is_match = F.col(column).isin(values)
                return df.where(
                    is_match if keep_matches else F.isnull(column) | ~is_match
                )
            return (semi_join if keep_matches else anti_join)(df, keys_df)

        candidates_df = (
            self.base.read(name)
            if within is None
            else self.base.read(name).where(within)
        )
        file_keys_df = candidates_df.select(
            column, "_metadata.file_path", data_file_id().alias("data_file")
        )
        matched_files = (
            filter_by_values(file_keys_df.toDF(column, "data_uri", "data_file"), True)
            .drop(column)
            .distinct()
            .collect()
        )
        file_ids_by_path = {
            uri_to_path(uri): file_id for uri, file_id in sorted(matched_files)
        }
        if file_ids_by_path:
            self.append(
                name,
                filter_by_values(
                    self.base.read_parts(name, list(file_ids_by_path)), False
                ),
                rewritten=True,
            )
        parts_by_path = {PurePosixPath(self.base.path_of(part)): part for part in parts}
        obsolete_parts = set()
        for path, file_id in zip(
            map(PurePosixPath, file_ids_by_path), file_ids_by_path.values()
        ):
            part = next(
                parts_by_path[prefix]
                for prefix in (path, *path.parents)
                if prefix in parts_by_path
            )
            self._removed.setdefault(part, []).append(file_id)
            if path in parts_by_path or len(self._removed[part]) == self._written_files(
                name, part
            ):
                obsolete_parts.add(part)
        self._kept[name] = [
            part for part in self._kept[name] if part not in obsolete_parts
        ]

    def upsert(self, name: str, df: DataFrame, key: str) -> None:
        """Append `df` and delete the rows of `base` that have a matching key."""
        self.remove(name, key, self.append(name, df).select(key))

    def advance(self) -> None:
        """Make the staged changes the `base` for subsequent operations, without committing them."""
        self.base = self._outcome(self.base.version)
        self._kept, self._added = dict(self.base.parts), {}

    def commit(self) -> Snapshot:
        """Commit all staged changes atomically. Raises FileExistsError if another transaction committed first."""
        before = self._committed
        after = self._outcome(self.base.version + 1)
        if before.version and (after.parts, after.notes) == (
            before.parts,
            before.notes,
        ):
            return before
        schemas = {name: after.schemas[name].jsonValue() for name in after.parts}
        commit = {
            "parts": after.parts,
            "removed": after.removed,
            "schemas": schemas,
            "notes": after.notes,
        }
        self._folder.create_text(_commit_path(after.version), json.dumps(commit))
        return after

    def _outcome(self, version: int) -> Snapshot:
        names = sorted({*self._kept, *self._added})
        parts = {
            name: self._kept.get(name, []) + self._added.get(name, []) for name in names
        }
        removed = {
            part: [*self._removed[part]]
            for table_parts in parts.values()
            for part in table_parts
            if part in self._removed
        }
        return Snapshot(
            self.base.tables,
            version,
            parts,
            dict(self.schemas),
            dict(self.notes),
            removed,
        )

    def _count_written_files(self, name: str, part: str) -> int | None:
        """Count the data files originally written for a part. Returns None for an adopted (external) part."""
        if not part.startswith(f"{_RELATIVE_PREFIX}{name}/"):
            return None
        return self._folder.count_matches(
            f"{part.removeprefix(_RELATIVE_PREFIX)}/{{part-*,*/part-*}}"
        )
