"""Test the skew-resistant operators with their work distributed across many tasks."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotmill.operators import grouping, joining
from ballotmill.operators.components import connected_components
from ballotmill.operators.proximity import with_chain
from tests.support import assert_same_rows, df_from_columns, rows_of, collect_sorted


@pytest.fixture(autouse=True)
def many_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(6000).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key"),
        (F.col("id") * 7919 % 13).alias("amount"),
    )


def largest_task_share(df):
    sizes = Counter(
        collect_sorted(df.select(F.spark_partition_id().alias("task")), "task")
    )
    return max(sizes.values()) / sizes.total()


def groups_from_pairs(pairs):
    members = defaultdict(set)
    for member, group in pairs:
        members[group].add(member)
    return set(map(frozenset, members.values()))


def connected_groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def test_row_number_matches_window_function(skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    order = [F.desc("amount"), "id"]
    expected = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(grouping.with_row_number(df, ["key"], order), rows_of(expected))


def test_group_aggregates_match_window_functions_and_split_hot_key(skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = grouping.with_group_aggregates(
        skewed, ["key"], "id", {"total": (F.sum, "amount"), "first": (F.min, "id")}
    )
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {"total": F.sum("amount").over(window), "first": F.min("id").over(window)}
    )
    assert_same_rows(result, rows_of(expected))
    assert largest_task_share(result) < 0.2


def test_facts_are_preaggregated_only_when_dimension_is_too_large_to_broadcast(
    spark, skewed, settings
):
    facts = skewed.drop("id")
    dimension = spark.range(500).toDF("key")
    assert (
        joining.join_additive_facts(facts, dimension, ["key"], ["amount"]).count()
        == 6000
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    aggregated = joining.join_additive_facts(facts, dimension, ["key"], ["amount"])
    assert_same_rows(
        aggregated, rows_of(grouping.sum_by_key(facts, ["key"], ["amount"]))
    )


def test_fits_broadcast_accounts_for_filters_and_compression(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert joining.fits_broadcast(spark.range(10**6).where(F.col("id") < 10))
    assert not joining.fits_broadcast(
        spark.range(20).select(
            F.repeat(F.col("id").cast("string"), F.lit(10000)).alias("text")
        )
    )


@pytest.mark.parametrize(
    "value",
    ["binary(repeat('x', {}))", "sequence(0, {})", "struct(id, repeat('x', {}))"],
)
def test_fits_broadcast_measures_binary_and_nested_values(spark, settings, value):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small, large = (
        spark.range(20).select(F.expr(value.format(size)).alias("value"))
        for size in (3, 10_000)
    )
    assert joining.fits_broadcast(small) and not joining.fits_broadcast(large)


def test_small_batch_prefilters_large_table_before_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    stored = spark.range(10_000)
    small = spark.range(9_998, 10_002)
    large = spark.range(5_000, 10_002)
    assert collect_sorted(joining.prefilter_by_keys(stored, small), "id") == [
        9_998,
        9_999,
    ]
    assert joining.prefilter_by_keys(stored, large) is stored
    for batch in (small, large):
        existing_keys = joining.prefilter_by_keys(
            stored.select("id"), batch.select("id")
        )
        assert collect_sorted(batch.join(existing_keys, "id", "left_anti"), "id") == [
            10_000,
            10_001,
        ]


def test_aggregated_lookup_join_lets_aqe_split_hot_key(skewed, settings):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "100" for name in size_configs})
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = skewed.repartition(8, "id")
    totals = skewed.groupBy("key").count()
    assert (
        largest_task_share(
            df.join(totals, "key", "left").where(
                (F.col("count") > 0) | (F.col("id") < 0)
            )
        )
        > 0.33
    )
    assert (
        largest_task_share(
            joining.join_aggregated_lookup(df, totals, ["key"]).where(
                (F.col("count") > 0) | (F.col("id") < 0)
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("links_per_task", [400, 1_000_000])
def test_connected_components_on_long_path_star_and_random_edges(
    spark, settings, links_per_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(1500)]
        + [(2000, n) for n in range(2001, 3500)]
        + [(7, 7), (1, 0)]
    )
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(450)]
    result = connected_components(
        df_from_columns(spark, **dict(zip("ab", zip(*edges)))), links_per_task
    )
    assert groups_from_pairs(
        collect_sorted(result, "node", "component")
    ) == connected_groups({n for edge in edges for n in edge}, edges)


def test_proximity_chains_are_exact_in_dense_clusters_near_pole_and_across_date_line(
    spark, monkeypatch
):
    monkeypatch.setattr("ballotmill.operators.proximity.DIRECT_COMPARISONS", 30)
    rng = random.Random(5)

    def sample_points(lat, lon, lat_spread, lon_spread, size):
        return [
            (lat + rng.uniform(0, lat_spread), lon + rng.uniform(0, lon_spread))
            for _ in range(size)
        ]

    coords = (
        sample_points(89.8, -180, 0.2, 360, 60)
        + sample_points(0, 179.9, 0.3, 0.1, 20)
        + sample_points(0, -180, 0.3, 0.1, 20)
    )
    for step, degrees in enumerate((0.0455, 0.046, 0.0465, 0.047, 0.0475, 0.048)):
        coords += sample_points(step, 100, 0.008, 0.008, 70) + sample_points(
            step + degrees, 100 + degrees - 0.002, 0.008, 0.008, 70
        )
    coords += [(50.0, 50.0)] * 40
    kinds = [n % 2 if lat == 50 else 0 for n, (lat, _) in enumerate(coords)]

    def haversine_km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*coords[a], *coords[b]))
        sin_half_dlat = math.sin((lat_a - lat_b) / 2)
        sin_half_dlon = math.sin((lon_a - lon_b) / 2)
        haversine = (
            sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    ids = range(len(coords))
    edges = [
        (a, b)
        for a in ids
        for b in range(a)
        if kinds[a] == kinds[b] and haversine_km(a, b) <= 6
    ]
    points = df_from_columns(
        spark, id=ids, kind=kinds, **dict(zip(("lat", "lon"), zip(*coords)))
    )
    assert groups_from_pairs(
        collect_sorted(with_chain(points, "kind", 6), "id", "chain")
    ) == connected_groups(ids, edges)
