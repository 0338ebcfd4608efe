"""The election store: three dimension tables, two fact tables, the ledger of loaded files, and failure and load logs.

A store can be partitioned by province. Its fact tables then have an extra partition column, `PROVINCE_KEY`, which is
null for rows without a location. All later transactions preserve this partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from pathlib import PurePosixPath

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.election import SELECT_ALL, Election, Selection
from ballotmill.schemas import (
    FACT_TABLES,
    LOAD_LOG_TABLES,
    PROVINCE_KEY,
    SCHEMAS,
    STORE_TABLES,
)
from ballotmill.session import SMALL_TASK_SETTINGS, sizes_at_most
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.filesystem import escape_glob, uri_to_path
from ballotmill.sources.table_set import SMALL_ROW_GROUP_OPTIONS, Snapshot, TableSet
from ballotmill.sources.tables import empty_table
from ballotmill.vocabulary import BALLOTS

# Keep the range-partitioning sample small: it is collected to the driver, and runs only need to be roughly balanced.
_RANGE_SAMPLING_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": 20
}


def is_partitioned_by_province(store: Snapshot) -> bool:
    """Return whether the fact tables in this snapshot are partitioned by province."""
    return PROVINCE_KEY in store.schemas["votes"].names


def ballot_partition_id() -> Column:
    """Return the 1-based index of the row's ballot type, or 0 for an unknown election_type."""
    return F.array_position(F.lit(list(BALLOTS)), F.col("election_type"))


def _sorted_writer(facts: DataFrame) -> DataFrameWriter:
    if PROVINCE_KEY in facts.columns:
        return facts.sortWithinPartitions(
            PROVINCE_KEY, "election_type", "source_file"
        ).write.partitionBy(PROVINCE_KEY)
    sorted_df = facts.withColumn("shelf", ballot_partition_id()).sortWithinPartitions(
        "shelf", "source_file"
    )
    return sorted_df.write.partitionBy("shelf")


class Store(TableSet):
    """The tables of one election, stored under `root`. Each job updates them in a single commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            {name: SCHEMAS[name] for name in (*STORE_TABLES, *LOAD_LOG_TABLES)},
        )

    def write_part(self, name: str, df: DataFrame, path: str) -> None:
        """Write a part. Fact tables get one data file per task and ballot type (or province), sorted by source file.

        Parquet statistics then let single-ballot queries skip the other ballot, and corrections read only a few pages.
        """
        if name not in FACT_TABLES:
            return super().write_part(name, df, path)
        with sizes_at_most(df.sparkSession, SMALL_TASK_SETTINGS):
            return _sorted_writer(df).parquet(path)

    def write_runs(
        self, facts: DataFrame, sort_keys: list[Column | str], num_runs: int, path: str
    ) -> list[tuple[int, str]]:
        """Write facts as range-partitioned runs with the layout of a part. Returns sorted (run number, file) pairs."""
        with sizes_at_most(self.spark, SMALL_TASK_SETTINGS | _RANGE_SAMPLING_SETTINGS):
            writer = _sorted_writer(facts.repartitionByRange(num_runs, *sort_keys))
            writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
        written_df = self.spark.read.schema(facts.schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )
        return sorted(
            (int(PurePosixPath(uri).name.split("-")[1]), uri_to_path(uri))
            for uri in written_df.inputFiles()
        )

    def reader(self, name: str, schema: StructType) -> DataFrameReader:
        """Return a reader that treats the province directories of all parts as partitions of one table."""
        if PROVINCE_KEY not in schema.names:
            return super().reader(name, schema)
        options = {
            "basePath": f"{self.folder.path}/{name}",
            "ignoreInvalidPartitionPaths": True,
        }
        return self.spark.read.schema(schema).options(**options)

    def initialise(self) -> list[str]:
        """Create any missing tables as empty tables and return their names.

        Existing tables are left unchanged, including plain `<name>.parquet` tables already in the root directory.
        """
        txn = self.begin()
        missing_tables = [name for name in STORE_TABLES if name not in txn.base.parts]
        txn.replace_all(
            **{name: empty_table(self.spark, SCHEMAS[name]) for name in missing_tables}
        )
        txn.commit()
        return missing_tables

    def adopt(self, data_dir: str, names: Sequence[str] = STORE_TABLES) -> Store:
        """Register `<data_dir>/<name>.parquet` as each table's initial data. The files are never copied or modified."""
        txn = self.begin()
        for name in names:
            if name in txn.base.parts:
                raise FileExistsError(
                    f"the store at {self.folder.path} already has a table {name}"
                )
            txn.adopt(name, f"{data_dir}/{name}.parquet")
        txn.commit()
        return self

    def election(self) -> Election:
        """Return a consistent view of all tables for results and audits."""
        if not self.exists():
            raise FileNotFoundError(f"there is no store at {self.folder.path}")
        return Election(cache(self.snapshot().read))


def open_election(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> Election:
    """Open `data_dir` as a store, a bucketed copy or plain Parquet tables (tried in that order) and apply `selection`."""
    sources = [
        source
        for source in (Store(spark, data_dir), BucketedCopy(spark, data_dir))
        if source.exists()
    ]
    election = (
        sources[0].election() if sources else Election.from_folder(spark, data_dir)
    )
    return election.where(selection.ballot, **selection.filters)
