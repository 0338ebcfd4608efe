"""A bucketed copy of an election, so result queries can join facts to any number of locations without a shuffle.

The locations table and both fact tables are bucketed identically by location, so each task joins one bucket of each.
A hot location with a large share of the facts, such as a central counting set, would skew its bucket. The few hot
locations are stored separately and broadcast, and their facts are distributed evenly.

The copy can be synced incrementally from a store. New rows are appended to their buckets as extra files, and a correction
rewrites only the affected files. The copy is fully rewritten when its bucket count and hot keys no longer fit the data.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.election import BucketedTables, Election
from ballotmill.operators.joining import fits_broadcast
from ballotmill.schemas import FACT_TABLES, SCHEMAS, STORE_TABLES
from ballotmill.session import SMALL_TASK_SETTINGS, sizes_at_most
from ballotmill.sources.changes import RowChanges, row_changes
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.table_set import Transaction, Snapshot, TableSet, data_file_id
from ballotmill.sources.workspace import run_concurrently

# Each bucket is sorted by a single task, at about 400 bytes per fact; larger buckets would spill to disk.
FACTS_PER_BUCKET = 1_000_000
LOCATIONS_PER_BUCKET = 250_000

# A location is hot if it has more than 1/N of an average bucket's facts, which allows at most N hot keys per bucket.
HOT_KEYS_PER_BUCKET = 4

# Each incremental update adds up to one file per bucket, so the copy is fully rewritten after this many updates.
UPDATES_PER_REWRITE = 16

_BUCKET_KEYS = {"locations": "lid", **dict.fromkeys(FACT_TABLES, "location_key")}


class BucketedCopy(TableSet):
    """The bucketed copy under `root`. `refresh` and `follow` update it in one commit; loads write only to the store."""

    def __init__(self, spark: SparkSession, root: str):
        schemas = {name: SCHEMAS[name] for name in STORE_TABLES}
        super().__init__(
            spark,
            f"{root}/bucketed",
            schemas | {f"hot_{name}": SCHEMAS[name] for name in _BUCKET_KEYS},
        )
        self._buckets = 0

    def refresh(self, election: Election, buckets: int | None = None) -> Snapshot:
        """Run a full refresh from the election's tables. The default bucket count depends on data and cluster size."""
        txn = self.begin()
        self._rewrite(txn, election, buckets)
        return txn.commit()

    def follow(self, store: TableSet, buckets: int | None = None) -> Snapshot:
        """Sync the copy to the latest version of a store by applying the rows added or removed since the last call.

        Does a full rewrite on the first call, when the store or bucket count changes, or when an incremental update is
        not viable; this resets `updates` in the commit notes to 0. Rows are keyed by their table's first column, which
        is unique within a store.
        """
        txn, latest = self.begin(), store.snapshot()
        previous = store.snapshot(
            min(txn.notes.get("store_version", 0), latest.version)
        )
        is_compatible = txn.notes.get("store_mark") == _snapshot_fingerprint(
            previous
        ) and buckets in (None, txn.notes["buckets"])
        if is_compatible and previous.version == latest.version:
            return txn.base
        if not (is_compatible and self._update(txn, previous, latest)):
            self._rewrite(txn, Election(cache(latest.read)), buckets)
        txn.notes |= {
            "store_version": latest.version,
            "store_mark": _snapshot_fingerprint(latest),
        }
        return txn.commit()

    def election(self) -> Election:
        """Return the latest version of the copy as an `Election`, usable for any result query or audit."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"there is no bucketed copy at {self.folder.path}")
        bucketed_tables = {
            name: self._read_bucketed(snapshot, name) for name in _BUCKET_KEYS
        }
        hot_tables = {name: snapshot.read(f"hot_{name}") for name in _BUCKET_KEYS}

        def read_table(name: str) -> DataFrame:
            return (
                bucketed_tables[name].union(hot_tables[name])
                if name in _BUCKET_KEYS
                else snapshot.read(name)
            )

        return Election(
            cache(read_table), buckets=BucketedTables(bucketed_tables, hot_tables)
        )

    def write_part(self, name: str, rows: DataFrame, path: str) -> None:
        """Repartition by bucket key and write. Shuffles and bucketing hash alike, so each task writes one bucket file."""
        key = _BUCKET_KEYS.get(name)
        self.rewrite_part(
            name, rows.repartition(self._buckets, key) if key else rows, path
        )

    def rewrite_part(self, name: str, rows: DataFrame, path: str) -> None:
        """Write rows that are already partitioned by bucket, without a shuffle."""
        if (key := _BUCKET_KEYS.get(name)) is None:
            return super().write_part(name, rows, path)
        with self._catalog_name() as table, sizes_at_most(
            self.spark, SMALL_TASK_SETTINGS
        ):
            return (
                rows.write.bucketBy(self._buckets, key)
                .sortBy(key)
                .saveAsTable(table, "parquet", path=path)
            )

    def _rewrite(
        self, txn: Transaction, election: Election, buckets: int | None
    ) -> None:
        if escape_glob(self.folder.path) != self.folder.path:
            raise ValueError(
                f"Spark's catalog would read {self.folder.path} as a pattern; choose another folder"
            )
        num_facts = sum(election.table(name).count() for name in FACT_TABLES)
        num_locations = election.table("locations").count()
        min_buckets = (
            max(num_facts // FACTS_PER_BUCKET, num_locations // LOCATIONS_PER_BUCKET)
            + 1
        )
        self._buckets = buckets or max(
            min_buckets, self.spark.sparkContext.defaultParallelism
        )
        hot_threshold = num_facts // (HOT_KEYS_PER_BUCKET * self._buckets)

        fact_counts = _count_facts_per_location(map(election.table, FACT_TABLES))
        hot_keys = txn.replace(
            "hot_keys",
            fact_counts.where(F.col("count") > hot_threshold).toDF("hot_key", "count"),
        )
        routed_tables = (
            _route_to_tables(name, election.table(name), hot_keys)
            for name in STORE_TABLES
        )
        txn.replace_all(
            **{
                target_table: rows
                for tables in routed_tables
                for target_table, rows in tables.items()
            }
        )
        txn.notes = {
            "buckets": self._buckets,
            "hot_above": hot_threshold,
            "room": num_facts,
            "updates": 0,
        }

    def _update(self, txn: Transaction, previous: Snapshot, latest: Snapshot) -> bool:
        """Apply the changes between two store versions. Return False, changing nothing, if a full rewrite is needed.

        That is the case when the update limit is reached, the fact count would more than double, another location would
        become hot, or the removed rows are too many to broadcast and so would touch most files anyway.
        """
        notes = txn.notes
        hot_keys = txn.base.read("hot_keys")
        if notes["updates"] >= UPDATES_PER_REWRITE:
            return False
        diffs = run_concurrently(
            self.spark,
            *(partial(row_changes, previous, latest, name) for name in STORE_TABLES),
        )
        changes = dict(zip(STORE_TABLES, diffs))
        num_added, max_per_location = _measure_growth(changes, hot_keys)
        removed_ids = {
            name: removed_df.select(removed_df.columns[0])
            for name, (_, removed_df) in changes.items()
            if removed_df
        }
        if (
            num_added > notes["room"]
            or max_per_location > notes["hot_above"]
            or not all(map(fits_broadcast, removed_ids.values()))
        ):
            return False

        self._buckets, operations = notes["buckets"], []
        for name, (added_df, removed_df) in changes.items():
            for target_table in (
                _route_to_tables(name, removed_df, hot_keys) if removed_df else ()
            ):
                operations.append(
                    partial(
                        txn.remove,
                        target_table,
                        removed_df.columns[0],
                        F.broadcast(removed_ids[name]),
                    )
                )
            for target_table, rows in (
                _route_to_tables(name, added_df, hot_keys).items() if added_df else ()
            ):
                operations.append(partial(txn.append, target_table, rows))
        run_concurrently(self.spark, *operations)
        notes.update(room=notes["room"] - num_added, updates=notes["updates"] + 1)
        return True

    def _read_bucketed(self, snapshot: Snapshot, name: str) -> DataFrame:
        """Read all parts as one bucketed table, using a glob of the part directories as the table location."""
        parts = snapshot.parts[name]
        part_names = ",".join(part.rpartition("/")[2] for part in parts)
        location = f"{self.folder.path}/{name}/{{{part_names}}}".replace("'", "\\'")
        removed_files = [
            file for part in parts for file in snapshot.removed.get(part, ())
        ]
        with self._catalog_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({SCHEMAS[name].toDDL()}) USING parquet "
                f"CLUSTERED BY ({_BUCKET_KEYS[name]}) INTO {snapshot.notes['buckets']} BUCKETS LOCATION '{location}'"
            )
            rows = self.spark.table(table)
            return (
                rows.where(~data_file_id().isin(removed_files))
                if removed_files
                else rows
            ).select("*")

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, dropped on exit. Spark supports bucketing only via the catalog."""
        table = f"ballotmill_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _snapshot_fingerprint(store: Snapshot) -> int:
    """Hash the snapshot's part names. They are random, so this distinguishes equal version numbers across stores."""
    return zlib.crc32(json.dumps(store.parts, sort_keys=True).encode())


def _route_to_tables(
    name: str, rows: DataFrame, hot_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return a store table's rows keyed by target table in the copy, splitting out hot keys for bucketed tables."""
    if name not in _BUCKET_KEYS:
        return {name: rows}
    is_hot = F.col(_BUCKET_KEYS[name]).eqNullSafe(F.col("hot_key"))
    hot_keys = F.broadcast(hot_keys.select("hot_key"))
    return {
        name: rows.join(hot_keys, is_hot, "left_anti"),
        f"hot_{name}": rows.join(hot_keys, is_hot, "left_semi"),
    }


def _count_facts_per_location(facts: Iterable[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, (rows.select("location_key") for rows in facts))
        .groupBy("location_key")
        .count()
    )


def _measure_growth(
    changes: Mapping[str, RowChanges], hot_keys: DataFrame
) -> tuple[int, int]:
    """Return the total number of added facts and the largest number added at any one non-hot location."""
    if not (
        added_dfs := [changes[name].come for name in FACT_TABLES if changes[name].come]
    ):
        return 0, 0
    hot_flags = F.broadcast(hot_keys.select("hot_key", F.lit(True).alias("is_hot")))
    fact_counts = _count_facts_per_location(added_dfs).join(
        hot_flags, F.col("location_key").eqNullSafe(F.col("hot_key")), "left"
    )
    return tuple(
        fact_counts.agg(
            F.sum("count"), F.max(F.when(F.col("is_hot"), 0).otherwise(F.col("count")))
        ).first()
    )
