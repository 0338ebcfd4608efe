from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import _override_staging_conf
from tests.support import assert_same_rows, collect_sorted


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions_without_aqe_or_auto_broadcast(
    spark, settings, hot_key
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    )
    lookup = (
        df.where(F.col("key").isNull() | (F.col("key") % 2 == 1))
        .groupBy("key")
        .agg(F.min("id").alias("first"))
    )
    joined = join_lookup(df, lookup, ["key"], "id")
    assert_same_rows(
        joined,
        df.select(
            "*",
            F.when(F.col("key").eqNullSafe(hot_key), 0)
            .otherwise(F.when(F.col("key") % 2 == 1, F.col("id")))
            .alias("first"),
        ),
    )
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("first")
    )
    assert max(collect_sorted(partition_stats, "rows")) < 6000


def test_overlapping_staging_writes_restore_spark_conf(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_write = ExitStack()
    second_write = ExitStack()
    for stack in (first_write, second_write):
        stack.enter_context(_override_staging_conf(spark))
    first_write.close()
    assert spark.conf.get(conf_key) == "8m"
    second_write.close()
    assert spark.conf.get(conf_key) == original_value
