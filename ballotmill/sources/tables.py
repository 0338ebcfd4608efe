"""Helpers for working with Parquet tables that have explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotmill.schemas import SCHEMAS
from ballotmill.sources.filesystem import escape_glob


def ensure_parallelism(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a freshly read table across all cores if it has too few input splits for expensive processing.

    Text and images compress so well that a single split can take minutes to parse. A table with enough splits,
    which includes any large table, is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_coordinate_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained sheet from CSV or Parquet. Its five columns are mapped by position, not by header."""
    schema = SCHEMAS["coordinates"]
    if path.lower().endswith(".csv"):
        sheet_df = spark.read.csv(escape_glob(path), header=True, escape='"')
    else:
        sheet_df = spark.read.parquet(escape_glob(path))
    if len(sheet_df.columns) != len(schema):
        raise ValueError(
            f"{path} has {len(sheet_df.columns)} columns; expected {', '.join(schema.names)}"
        )
    casts = (
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    )
    return sheet_df.toDF(*schema.names).select(*casts)
