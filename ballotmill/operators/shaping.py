"""Reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.text import string_array_literal


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that emits each row once per variant, a mapping of new columns to expressions or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def cross_join_labels(rows: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Repeat every row for each combination of a few constant labels."""
    for name, values in labels.items():
        rows = rows.withColumn(
            name, F.explode(F.slice(string_array_literal(values), 1, len(values)))
        )
    return rows


def label_combinations(spark: SparkSession, **labels: Sequence[str]) -> DataFrame:
    """Return one row per combination of labels. Union it with facts before aggregating to preserve empty groups."""
    return cross_join_labels(spark.range(1, numPartitions=1), **labels).drop("id")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent predicate pushdown from re-evaluating expensive columns.

    The optimizer pushes a filter below a projection by inlining the projected expressions into it, once per
    reference. The output of a generator cannot be inlined, and adding a generator requires no shuffle.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*columns))))
