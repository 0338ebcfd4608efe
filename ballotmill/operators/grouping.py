"""Grouping and ranking operators that tolerate heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.sources.workspace import checkpoint

SLICES_PER_PARTITION = 16

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key, preserving its column name."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top k rows of each group with their `position`. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. `order_by` must break all ties between distinct rows."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def salt_column(df: DataFrame, salt_by: Column | str) -> Column:
    """Return a salt that splits a large group into a few buckets per shuffle partition."""
    num_salts = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return F.pmod(F.xxhash64(salt_by), F.lit(num_salts))


def fingerprint(*columns: str) -> list[Column]:
    """Return two 64-bit hashes of the columns. Spark's hash skips nulls, so null indicators are hashed too."""
    return [
        F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns).alias(
            f"print_{seed}"
        )
        for seed in range(2)
    ]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a whole group to one task.

    `aggregates` maps each new column to (function, input), where the function is F.sum, F.min or F.max. Groups are
    salted on `salt_by`, and only one partial aggregate per salt is merged. Keys must not be null.
    """
    salted_keys = [*keys, "salt"]
    salted = df.withColumn("salt", salt_column(df, salt_by))
    partials = salted.groupBy(*salted_keys).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    combined = partials.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )

    # Force a sort-merge join: both sides grow with the input, and well-compressed data can wrongly look broadcastable.
    return salted.join(combined.hint("merge"), salted_keys).drop("salt")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as `position`, supporting groups too large for one task.

    The rows are range-partitioned, sorted and checkpointed, which fixes the sampled range boundaries. A row's position
    is its offset within its group in that partition plus the group's row count in all earlier partitions.
    """
    group_partition = F.struct(*keys, F.spark_partition_id().alias("task"))
    sorted_df = df.orderBy(*keys, *order_by).withColumns(
        {"run": group_partition, "offset": F.monotonically_increasing_id()}
    )
    sorted_df = checkpoint(sorted_df)
    partition_stats = sorted_df.groupBy("run").agg(
        F.count("*").alias("size"), F.max("offset").alias("last_offset")
    )
    cumulative_window = Window.partitionBy(*(f"run.{key}" for key in keys)).orderBy(
        "run.task"
    )
    shifts = partition_stats.select(
        "run",
        (F.sum("size").over(cumulative_window) - F.col("last_offset")).alias("shift"),
    )
    return sorted_df.join(shifts, "run").select(
        *df.columns, (F.col("offset") + F.col("shift")).alias("position")
    )
