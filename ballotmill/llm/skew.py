"""Salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.staging import get_shuffle_partitions
from ballotmill.operators.joining import fits_broadcast, join_aggregated_lookup
from ballotmill.sources.workspace import checkpoint

ROWS_PER_SALT = 200
HOT_KEYS_PER_PARTITION = 4


class HotKeys:
    """Detects the most frequent join keys and assigns each a number of salt buckets.

    At most `HOT_KEYS_PER_PARTITION` keys are tracked per shuffle partition. This bounds the broadcast size and leaves
    any other key with less than a quarter of a partition's rows. For pre-aggregated `rows`, `size` names the row count
    column.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: str | None = None):
        num_partitions = get_shuffle_partitions(rows)
        self._keys = list(keys)
        key_counts_df = rows.groupBy(self._key_hash()).agg(
            F.sum(size or F.lit(1)).alias("size")
        )
        hot_keys_df = key_counts_df.where(F.col("size") > ROWS_PER_SALT).orderBy(
            F.desc("size")
        )
        num_salts = F.least(
            F.ceil(F.col("size") / ROWS_PER_SALT),
            F.lit(HOT_KEYS_PER_PARTITION * num_partitions),
        )
        hot_keys_df = checkpoint(
            hot_keys_df.limit(HOT_KEYS_PER_PARTITION * num_partitions).select(
                "key_hash", num_salts.alias("salts")
            )
        )
        self._hot = None if hot_keys_df.isEmpty() else F.broadcast(hot_keys_df)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        salt_by: Column | str,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Run a null-safe join, salting hot keys by `salt_by` and replicating their lookup rows for each salt."""
        join_keys = [*self._keys, *also_on]
        if self._hot is not None:
            rows, lookup_df = (self._with_salts(df) for df in (rows, lookup_df))
            rows = rows.withColumn(
                "salt", F.pmod(F.xxhash64(salt_by), F.col("salts"))
            ).drop("salts")
            lookup_df = lookup_df.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
            ).drop("salts")
            join_keys.append("salt")
        return join_aggregated_lookup(
            rows, lookup_df.hint("merge"), join_keys, how
        ).drop("salt")

    def _key_hash(self) -> Column:
        return F.xxhash64(*self._keys).alias("key_hash")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        joined_df = df.select("*", self._key_hash()).join(self._hot, "key_hash", "left")
        return joined_df.drop("key_hash").withColumn(
            "salts", F.coalesce("salts", F.lit(1))
        )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a large DataFrame to a materialized lookup table with a flat schema, using null-safe key equality.

    The lookup table is broadcast if it is small enough, which avoids shuffling `rows`. Otherwise, a salted join is used.
    """
    if fits_broadcast(lookup_df):
        return join_aggregated_lookup(rows, F.broadcast(lookup_df), keys)
    return HotKeys(rows, keys).join(rows, lookup_df, salt_by)


def with_group_minimum(
    rows: DataFrame,
    key: str,
    output_column: str,
    value: Column | str,
    salt_by: Column | str,
) -> DataFrame:
    """Add each group's minimum `value` to its rows, without shuffling a skewed group into a single partition."""
    return HotKeys(rows, [key]).join(
        rows, rows.groupBy(key).agg(F.min(value).alias(output_column)), salt_by, "inner"
    )
