import math

import numpy as np
import pytest

from ballotmill.llm.embedding_dedup import (
    VECTORS_PER_CELL,
    NUM_PROJECTIONS,
    Calibration,
    VectorDistribution,
    count_collisions,
    embedding_groups,
    find_near_duplicate_vectors,
    find_pairs_in_windows,
)
from tests.llm.corpus import components, read_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    for vec_id, component in enumerate(
        components(len(vectors), np.argwhere(adjacency).tolist())
    ):
        n_links = int(adjacency[vec_id].sum()) - 1
        yield {
            "vec_id": vec_id,
            "n_links": n_links,
            "component_id": min(component),
            "kept": vec_id == min(component),
        }


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force(np.array([row["embedding"] for row in rows]))
    assert_same_rows(embedding_groups(spark, sample_dir), list(expected))


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        }
    )
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((400, 24))
    cluster = random_vectors[0] + 0.22 * rng.standard_normal((300, 24))
    chain = np.zeros((12, 24))
    chain[:, 0], chain[:, 1] = np.cos(0.25 * np.arange(12)), np.sin(
        0.25 * np.arange(12)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                cluster,
                chain,
                [cluster[0]] * 200,
                3 * random_vectors[:20],
            ]
        )
    )
    vectors_df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=1 - 1e-9, cell_vectors=64, tile_vectors=100
    )
    assert_same_rows(result_df, list(brute_force(vectors)))


def random_biased_vectors(rng, count, mean_cosine):
    """Generate independent random unit vectors biased toward a common direction."""
    return normalize(
        math.sqrt(1 - mean_cosine) * normalize(rng.standard_normal((count, 64)))
        + math.sqrt(mean_cosine) / 8
    )


@pytest.mark.parametrize(("recall", "mean_cosine"), [(0.9, 0), (0.999, 0), (0.95, 0.7)])
def test_meets_target_recall_at_threshold_without_false_positives(
    spark, recall, mean_cosine
):
    rng = np.random.default_rng(3)
    base = random_biased_vectors(rng, 3000, mean_cosine)
    orthogonal = rng.standard_normal((3000, 64))
    orthogonal = normalize(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(3000) < 2000, 0.950001, 0.949999)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA), recall=recall
    )
    link_counts = [
        n_links for _, n_links in collect_sorted(result_df, "vec_id", "n_links")
    ]
    assert np.mean(link_counts[:2000]) >= recall - 3 * math.sqrt(
        recall * (1 - recall) / 2000
    )
    assert not any(link_counts[2000:3000])


def test_collision_counts_are_correct_and_prune_most_pairs():
    calibration = Calibration.of(10**6, 0.95, 0.999, 512, 32, seed=0)
    vectors = normalize(np.random.default_rng(4).standard_normal((300, 64)))
    projections = vectors @ calibration.directions(64, 1, count=32)
    sketches = calibration.sketches(vectors)
    counts = count_collisions(sketches[:40, None], sketches)
    quantized = np.floor(projections * 16 / calibration.half_window)
    assert np.array_equal(
        counts, (np.abs(quantized[:40, None] - quantized) <= 16).sum(axis=2)
    )
    assert (
        counts
        >= (
            np.abs(projections[:40, None] - projections) <= calibration.half_window
        ).sum(axis=2)
    ).all()
    assert np.mean(counts >= calibration.least_collisions) < 0.01


def test_finds_exactly_the_pairs_within_each_window():
    rng = np.random.default_rng(5)
    tiles, positions = np.array(
        sorted(zip(rng.integers(0, 9, 400), rng.integers(0, 30, 400)))
    ).T
    in_window = (tiles[:, None] == tiles) & (
        np.abs(positions[:, None] - positions) <= 4
    )
    actual = sorted(
        pair
        for pairs in find_pairs_in_windows(tiles, positions, 4)
        for pair in zip(*pairs)
    )
    assert actual == list(zip(*np.nonzero(np.triu(in_window, 1))))


@pytest.mark.parametrize(("mean_cosine", "most"), [(0, 0.01), (0.7, 0.08)])
def test_candidate_pairs_are_small_fraction_of_all_pairs(mean_cosine, most):
    vectors = random_biased_vectors(np.random.default_rng(6), 100_000, mean_cosine)
    bias_histogram = np.unique(
        np.round(vectors @ vectors.mean(axis=0), 2), return_counts=True
    )
    distribution = VectorDistribution(
        tuple(vectors.mean(axis=0)), tuple(zip(*bias_histogram))
    )
    calibration = Calibration.of(
        len(vectors), 0.95, 0.999, VECTORS_PER_CELL, NUM_PROJECTIONS, 0, distribution
    )
    num_candidates = 0
    for cells, projections in (
        calibration.places(vectors, table) for table in range(calibration.tables)
    ):
        positions = np.sort(
            100.0 * np.unique(cells, return_inverse=True)[1] + projections
        )
        num_candidates += np.sum(
            np.searchsorted(positions, positions + calibration.half_window, "right")
            - np.arange(1, len(positions) + 1)
        )
    assert num_candidates / math.comb(len(vectors), 2) < most


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2)) + [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (30, [0.0, -1.0]),
        (30, [-0.0, -1.0]),
        (None, [0.0, -2.0]),
        (None, [-1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (None, 0, None, True),
        (None, 2, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(30, 2, 30, True)] * 2,
    ]


def test_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
