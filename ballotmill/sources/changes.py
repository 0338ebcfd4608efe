"""Row-level diffs between two versions of a table set, reading only the data files that differ."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.bloom import semi_join
from ballotmill.operators.grouping import fingerprint, sum_by_key
from ballotmill.schemas import SCHEMAS
from ballotmill.session import SMALL_TASK_SETTINGS, sizes_at_most
from ballotmill.sources.table_set import Snapshot, TableSet, data_file_id
from ballotmill.sources.workspace import checkpoint, new_output_path


class RowChanges(NamedTuple):
    """A table's added (`come`) and removed (`gone`) rows, each None if empty. An updated row appears in both."""

    come: DataFrame | None
    gone: DataFrame | None


def read_exclusive_files(snapshot: Snapshot, other: Snapshot, name: str) -> DataFrame:
    """Read the table's data files that are in `snapshot` but not in `other`."""
    parts = snapshot.parts.get(name, [])
    other_parts = set(other.parts.get(name, []))
    df = snapshot.read_parts(name, [part for part in parts if part not in other_parts])
    changed_parts = [
        part
        for part in parts
        if part in other_parts and other.removed.get(part) != snapshot.removed.get(part)
    ]
    files = [
        file
        for part in changed_parts
        for file in set(other.removed.get(part, ()))
        - set(snapshot.removed.get(part, ()))
    ]
    return (
        df.union(
            snapshot.read_parts(name, changed_parts).where(data_file_id().isin(files))
        )
        if files
        else df
    )


def row_changes(then: Snapshot, now: Snapshot, name: str) -> RowChanges:
    """Diff two versions of a store table. Rows rewritten unchanged, such as those in a corrected file, cancel out."""

    def none_if_empty(df: DataFrame) -> DataFrame | None:
        return None if df.isEmpty() else df

    added_df = none_if_empty(
        read_exclusive_files(now, then, name).select(SCHEMAS[name].names)
    )
    removed_df = none_if_empty(
        read_exclusive_files(then, now, name).select(SCHEMAS[name].names)
    )
    if added_df is None or removed_df is None:
        return RowChanges(added_df, removed_df)
    scratch_txn = TableSet(
        added_df.sparkSession, new_output_path(added_df.sparkSession, "changes")
    ).begin()
    with sizes_at_most(added_df.sparkSession, SMALL_TASK_SETTINGS):
        net_counts = scratch_txn.append(
            name, _net_row_counts(*_filter_changed_groups(added_df, removed_df))
        )
    explode_exprs = (
        F.explode(F.array_repeat(F.lit(0), (sign * F.col("copies")).cast("int")))
        for sign in (1, -1)
    )
    return RowChanges(
        *(
            none_if_empty(net_counts.select("*", expr).select(added_df.columns))
            for expr in explode_exprs
        )
    )


def _group_hash(df: DataFrame) -> Column:
    return F.xxhash64(
        "source_file" if "source_file" in df.columns else df.columns[0]
    ).alias("group")


def _net_row_counts(added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Return each distinct row with its net count (added minus removed) in `copies`, dropping rows that net to 0.

    Adjacent rows from one source file are shuffled to the same partition, so their names compress well and only very
    large files are split across tasks.
    """
    signed_df = added_df.withColumn("copies", F.lit(1)).union(
        removed_df.withColumn("copies", F.lit(-1))
    )
    block = (
        F.shiftright(added_df.columns[0], 10)
        if "source_file" in added_df.columns
        else F.lit(0)
    )
    signed_df = signed_df.select(
        "*", F.xxhash64(_group_hash(added_df), block).alias("block")
    ).repartition("block")
    return (
        sum_by_key(signed_df, ["block", *added_df.columns], ["copies"])
        .where(F.col("copies") != 0)
        .drop("block")
    )


def _filter_changed_groups(
    added_df: DataFrame, removed_df: DataFrame
) -> list[DataFrame]:
    """Filter both sides to the groups whose rows differ, grouping by source file if present and by id otherwise.

    A single correction rewrites whole data files. To avoid shuffling the rows of unchanged groups, only a count and a
    128-bit checksum per group are shuffled to find the differences.
    """
    group = _group_hash(added_df)
    hash_halves = fingerprint(*added_df.columns)

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(group, F.lit(sign).alias("sign"), *hash_halves)

    # Split the hashes into 32-bit chunks, which can be summed over billions of rows without overflow.
    signed_df = select_signed_hashes(added_df, 1).union(
        select_signed_hashes(removed_df, -1)
    )
    chunks = [
        F.shiftright(F.shiftleft(hash_col, bits), 32)
        for hash_col in signed_df.columns[2:]
        for bits in (0, 32)
    ]
    differs = F.greatest(
        *(F.sum(F.col("sign") * chunk) != 0 for chunk in (F.lit(1), *chunks))
    )
    changed_groups = checkpoint(
        signed_df.groupBy("group")
        .agg(differs.alias("differs"))
        .where(F.col("differs"))
        .select("group")
    )
    return [
        semi_join(df.select("*", group), changed_groups).select(df.columns)
        for df in (added_df, removed_df)
    ]
