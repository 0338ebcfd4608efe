"""Skew-safe exact deduplication using salted aggregation and only DataFrame operations.

Duplicates are aggregated in three stages: within each task, within each salted digest group, and across salts. A task
therefore receives few rows for any text, however often it is duplicated. The full text is part of the grouping key at
every stage; the digest only partitions rows, so hash collisions never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.llm.skew import HotKeys
from ballotmill.llm.staging import materialize, row_struct
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.workspace import new_output_path

NUM_SALTS = 256

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lower-case hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: TextFunction | None = None,
    digest: TextFunction = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return one row per input row: its id, `keep_id`, `group_size`, `kept` and the `digest` of its normalised text.

    Among identical texts, the largest id is kept; a null id ranks lowest. A null text is treated as empty, and no
    normalisation is applied by default. Rows with the same id and text all count towards `group_size` and get the same
    `kept` value; `drop_exact_duplicates` keeps only one of them. Texts are compared in full, regardless of length.
    Other columns are ignored, and empty input gives empty output.
    """
    content = _normalized_content(text_column, normalise)
    df = docs.select(F.col(id_column).alias("id"), content).withColumn(
        "digest", digest(F.col("content"))
    )
    groups_df = _aggregate_duplicates(df.withColumnRenamed("id", "winner"), salts)

    # Detect digest collisions from the groups. If there are none, join on the digest alone to avoid a third text shuffle.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups_df = groups_df.withColumn("content", F.when(has_collision, F.col("content")))
    groups_df = materialize(groups_df, new_output_path(docs.sparkSession, "copies"))
    hot_keys = HotKeys(groups_df, ["digest"], "group_size")
    members_df = hot_keys.join(
        df.drop("content"),
        groups_df.where(F.col("content").isNull()).drop("content"),
        "id",
        "inner",
    )
    if not (collisions_df := groups_df.where(F.col("content").isNotNull())).isEmpty():
        members_df = members_df.unionByName(
            hot_keys.join(df, collisions_df, "id", "inner", also_on=["content"]).drop(
                "content"
            )
        )
    is_kept = F.col("id").eqNullSafe(F.col("winner"))
    return members_df.select(
        F.col("id").alias(id_column),
        F.col("winner").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: TextFunction | None = None,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    df = docs.select(
        F.col(id_column).alias("winner"),
        _normalized_content(text_column, normalise),
        row_struct(docs),
    )
    max_id_row = F.max_by("row", F.struct("winner")).alias("row")
    return _aggregate_duplicates(
        df.withColumn("digest", F.xxhash64("content")), salts, max_id_row
    ).select("row.*")


def _normalized_content(text_column: str, normalise: TextFunction | None) -> Column:
    text = F.coalesce(text_column, F.lit(""))
    return (F.coalesce(normalise(text), F.lit("")) if normalise else text).alias(
        "content"
    )


def _aggregate_duplicates(df: DataFrame, salts: int, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per (digest, content), with the maximum `winner` and the `group_size`.

    All rows in a partition share a salt, so the partial aggregation before the first shuffle deduplicates map-side.
    """
    agg_exprs = [
        F.max("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        *extra_aggs,
    ]
    salted_df = df.withColumns(
        {"salt": F.spark_partition_id() % salts, "group_size": F.lit(1)}
    )
    partial_agg_df = salted_df.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return (
        partial_agg_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(*agg_exprs)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id that is kept among the documents with identical text."""
    docs = spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))
    return find_exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


# Equivalent DuckDB query. Expects views named after the tables.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
