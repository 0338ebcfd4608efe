"""Joins that broadcast only tables known to be small, and otherwise tolerate skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.grouping import salt_column, sum_by_key
from ballotmill.session import get_conf_bytes

# Spark's broadcast threshold is meant for compressed sizes. Measured sizes may reach this multiple of it, up to a cap.
THRESHOLD_MULTIPLE = 16
MAX_BROADCAST_BYTES = 256 << 20

# Skip measuring a table if its size estimate still fits after being multiplied by this factor.
_SAFETY_FACTOR = 300
_FIELD_BYTES = 16


def _broadcast_threshold(table: DataFrame) -> int:
    return get_conf_bytes(table.sparkSession, "spark.sql.autoBroadcastJoinThreshold")


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@dataclass(frozen=True)
class _TableCacheKey:
    """Cache key for a table, compared by its query plan and the size of its underlying files."""

    plan: int
    estimated_bytes: int
    table: DataFrame = field(compare=False)


def _field_bytes(value: Column, data_type: str) -> Column:
    """Estimate a value's in-memory size. Nested types use their JSON length, at two or more bytes per element."""
    if data_type.startswith(("array", "map", "struct")):
        return F.coalesce(F.octet_length(F.to_json(value)), F.lit(2)).cast("long") * (
            _FIELD_BYTES // 2
        )
    if data_type.startswith(("string", "binary")):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + _FIELD_BYTES
    return F.lit(_FIELD_BYTES)


@lru_cache(maxsize=64)
def _measure_size_bytes(contents: _TableCacheKey) -> int:
    table = contents.table
    row_bytes = sum(
        _field_bytes(F.col(f"`{name}`"), data_type) for name, data_type in table.dtypes
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Always False if the session disables broadcast joins.

    The optimizer knows only compressed file sizes and ignores filters, so its estimate can be far too high or too
    low. The rows are measured instead, which costs one scan but avoids shuffling the facts when only a few locations
    are selected. The measurement is cached for later joins and streaming micro-batches.
    """
    limit = min(THRESHOLD_MULTIPLE * _broadcast_threshold(table), MAX_BROADCAST_BYTES)
    if limit <= 0:
        return False
    cache_key = _TableCacheKey(table.semanticHash(), _estimate_size_bytes(table), table)
    return (
        _SAFETY_FACTOR * cache_key.estimated_bytes <= limit
        or _measure_size_bytes(cache_key) <= limit
    )


def join_additive_facts(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join additive facts to a dimension, for callers that sum the result.

    The dimension is broadcast if it is small enough. Otherwise the facts must be shuffled, so they are first
    pre-aggregated by their non-measure columns, which removes key skew.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    group_keys = [name for name in facts.columns if name not in measures]
    return sum_by_key(facts, group_keys, measures).join(
        dimension.hint("merge"), list(on), how
    )


def join_facts(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts that pre-aggregation would barely reduce, such as the votes of a unit, to a much smaller dimension.

    The dimension is broadcast if it is small enough. Otherwise a shuffle hash join shuffles the facts once, unsorted
    and by the join key alone, so repeated long keys stay adjacent and compress well. AQE splits skewed partitions.
    """
    return facts.join(
        dimension.hint("broadcast" if fits_broadcast(dimension) else "shuffle_hash"),
        list(on),
        how,
    )


def join_in_tasks(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    tasks: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle hash join in `tasks` partitions, with the dimension as the build side and the rows unsorted.

    AQE neither coalesces nor splits these partitions, so the join keys must not be skewed.
    """
    rows, dimension = (side.repartition(tasks, *on) for side in (rows, dimension))

    # A join directly on two shuffles uses at least the session's shuffle partitions. Renaming the keys keeps our count.
    renames = {name: f"dimension_{name}" for name in on}
    join_condition = [F.col(name) == F.col(alias) for name, alias in renames.items()]
    return rows.join(
        dimension.withColumnsRenamed(renames).hint("shuffle_hash"), join_condition, how
    ).drop(*renames.values())


def join_with_salted_keys(
    rows: DataFrame, dimension: DataFrame, key: str, tasks: int, hot_keys: DataFrame
) -> DataFrame:
    """Run `join_in_tasks`, salting the rows of a few `hot_keys` by row hash into each key's number of `slices`."""

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), key, "left")
            .withColumn("slice", salt)
            .drop("slices")
        )

    default_salt = F.lit(0).cast("bigint")
    row_salt = F.coalesce(
        F.pmod(F.xxhash64(*rows.drop(key).columns), "slices"), default_salt
    )
    all_salts = F.explode(
        F.sequence(default_salt, F.coalesce(F.col("slices") - 1, default_salt))
    )
    return join_in_tasks(
        add_salt(rows, row_salt), add_salt(dimension, all_salts), [key, "slice"], tasks
    ).drop("slice")


def join_skewed_rows(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows that cannot be pre-aggregated to a dimension with unique keys.

    The dimension is broadcast if it is small enough. Otherwise the rows are salted on `salt_by`, the distinct
    (key, salt) pairs are joined to the dimension, and the result is joined back to the rows.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    salted = rows.withColumn("salt", salt_column(rows, salt_by))
    salted_lookup = (
        salted.select(key, "salt").distinct().join(dimension.hint("merge"), key)
    )
    return join_aggregated_lookup(
        salted, salted_lookup.hint("merge"), [key, "salt"], how
    ).drop("salt")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table by the keys of a small batch, so that joining the two does not shuffle the whole table.

    An anti or outer join cannot broadcast the batch. If the batch's keys are small enough to broadcast, they filter
    the table during the scan; otherwise, or if the table itself is small, the table is returned unchanged.
    """
    if _estimate_size_bytes(table) <= _broadcast_threshold(table) or not fits_broadcast(
        keys
    ):
        return table
    return table.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")


def join_aggregated_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that was just aggregated on the join keys.

    A plain join would reuse the aggregation's partitioning, but AQE splits a skewed join only if both sides come
    directly from a shuffle. Joining on a struct of the keys forces that shuffle.
    """
    struct_key = F.struct(*keys).alias("lookup_key")
    return (
        rows.select("*", struct_key)
        .join(lookup.select("*", struct_key).drop(*keys), "lookup_key", how)
        .drop("lookup_key")
    )
