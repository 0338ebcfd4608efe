"""Near-duplicate vector detection by collision counting on sorted random projections (Huang et al., "Query-aware
locality-sensitive hashing", VLDB 2015).

Similar unit vectors stay close under a random projection. Each hash *table* sorts the vectors along its own projection,
and only pairs within each other's window are considered. For these pairs, window collisions are counted over many more
projections, and cosine similarity is computed only for those with enough collisions. The collision threshold and the
number of tables are calibrated so that pairs exactly at the similarity threshold are found with the target recall;
more similar pairs have higher recall.

A window holds a fixed fraction of all vectors, so windowing alone would be quadratic. Each table is therefore split
into cells (LSH buckets) by random hyperplanes, whose number grows with the data. The hyperplanes pass through a point
shifted towards the mean, so that vectors with a common direction are still well distributed. The search shuffles a
sketch of one byte per projection; the full vector is joined in only for cells where it has a candidate pair. Identical
vectors are deduplicated first, oversized cells are split into tiles, and pairs are never shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ballotmill.llm.blocks import Batches, find_run_starts
from ballotmill.llm.skew import HotKeys, with_group_minimum, join_lookup
from ballotmill.llm.staging import get_shuffle_partitions, materialize
from ballotmill.operators.bloom import semi_join
from ballotmill.operators.components import connected_components, find_component_roots
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.workspace import new_output_path, scratch_folder

Pairs = tuple[np.ndarray, np.ndarray]

VECTORS_PER_CELL = 256
VECTORS_PER_TILE = 2048
NUM_PROJECTIONS = 64

# Window half-width, as a multiple of the distance between two unit vectors at the cosine threshold, and in sketch
# quantisation steps. Sketch bytes wrap around on overflow, which can add a false collision but never lose a true one.
_WINDOW_RADII, _WINDOW_STEPS = 2.0, 16
_CENTERING_FRACTIONS = (0, 0.25, 0.5, 0.75, 0.9, 1)
_MEAN_PROJECTION_BINS = 200
_TABLES_PER_PASS = 8


@dataclass(frozen=True)
class VectorDistribution:
    """The `mean` of the unit vectors of the most common dimension, and a histogram (`leans`) of dot products with it."""

    mean: tuple[float, ...] = ()
    leans: tuple[tuple[float, int], ...] = ((0.0, 1),)


@dataclass(frozen=True)
class Calibration:
    """LSH parameters calibrated to find pairs at `threshold` with at least the target recall."""

    threshold: float
    tables: int
    planes: int
    centre: tuple[float, ...]
    projections: int
    half_window: float
    least_collisions: int
    seed: int

    @classmethod
    def of(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        cell_vectors: int,
        projections: int,
        seed: int,
        distribution: VectorDistribution = VectorDistribution(),
    ) -> "Calibration":
        """Choose the lowest-cost hyperplanes, splitting the miss rate evenly between tables and collision counting.

        The cost model assumes that inserting a vector into a table costs as much as `cell_vectors` comparisons.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "the threshold and the recall must lie between 0 and 1, the projections in 1 to 255"
            )
        max_miss_rate = (1 - recall) / 2
        distance = math.sqrt(2 - 2 * threshold)
        p_collision = math.erf(_WINDOW_RADII / math.sqrt(2))
        min_collisions = 0
        cdf = 0.0
        while (
            cdf := cdf + _binomial_pmf(projections, min_collisions, p_collision)
        ) <= max_miss_rate:
            min_collisions += 1

        (mean_dots, weights), mean_norm_sq = np.array(distribution.leans).T, float(
            np.dot(distribution.mean, distribution.mean)
        )

        def enumerate_configs(shift: float) -> Iterator[tuple[float, int, int, float]]:
            """Yield (cost, tables, planes, shift). Pairs nearer the centre span a wider angle and are split more often."""
            radii = np.sqrt(
                np.clip(1 - 2 * shift * mean_dots + shift**2 * mean_norm_sq, 1e-12, 1)
            )
            angles = np.where(
                radii > distance, np.arcsin(np.minimum(distance / radii, 1)), math.pi
            )
            p_similar = (
                1
                - (angles if shift else np.full(len(mean_dots), math.acos(threshold)))
                / math.pi
            )
            typical_cosine = (
                (1 - shift) ** 2
                * mean_norm_sq
                / max(1 - (2 - shift) * shift * mean_norm_sq, 1e-12)
            )
            p_unrelated = 1 - math.acos(min(typical_cosine, 1)) / math.pi
            for num_planes in range(63):
                if num_tables := _min_hash_tables(
                    p_collision * p_similar**num_planes, weights, max_miss_rate
                ):
                    yield num_tables * (
                        cell_vectors + num_vectors * p_unrelated**num_planes
                    ), num_tables, num_planes, shift

        _, num_tables, num_planes, shift = min(
            chain.from_iterable(map(enumerate_configs, _CENTERING_FRACTIONS))
        )
        centre = tuple(shift * x for x in distribution.mean)
        return cls(
            threshold,
            num_tables,
            num_planes,
            centre,
            projections,
            _WINDOW_RADII * distance + 1e-5,
            min_collisions,
            seed,
        )

    def directions(self, dimensions: int, *seed_keys: int, count: int) -> np.ndarray:
        """Return Gaussian random directions as columns, identical across tasks for the same `seed_keys`."""
        return np.random.default_rng(
            [self.seed, dimensions, *seed_keys]
        ).standard_normal((dimensions, count))

    def places(
        self, unit_vectors: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell (its hyperplane sign bits) and its position on the projection of the given table."""
        dimensions = unit_vectors.shape[1]
        centred = (
            unit_vectors - self.centre
            if dimensions == len(self.centre)
            else unit_vectors
        )
        projected = centred @ self.directions(
            dimensions, 0, table, count=self.planes + 1
        )
        return (projected[:, 1:] > 0) @ (1 << np.arange(self.planes)), projected[
            :, 0
        ].astype(np.float32)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one sketch per vector: its projections for collision counting, each quantised to one byte."""
        projected = unit_vectors @ self.directions(
            unit_vectors.shape[1], 1, count=self.projections
        )
        return (
            np.floor(projected * (_WINDOW_STEPS / self.half_window))
            .astype(np.int64)
            .astype(np.uint8)
        )


def _min_hash_tables(
    hit_probs: np.ndarray, weights: np.ndarray, max_miss_rate: float
) -> int | None:
    """Return the fewest tables that meet `max_miss_rate` given per-table hit probabilities, or None if too many."""
    table_counts = range(1, 1 << 14)
    idx = bisect_left(
        table_counts,
        True,
        key=lambda n: np.average((1 - hit_probs) ** n, weights=weights)
        <= max_miss_rate,
    )
    return table_counts[idx] if idx < len(table_counts) else None


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    projections: int = NUM_PROJECTIONS,
    cell_vectors: int = VECTORS_PER_CELL,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return one row per input row: its id, `n_links`, `component_id` (its connected component's min id) and `kept`.

    Every link has a double-precision cosine similarity of at least `threshold`, and identical vectors are always
    linked. Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Every row counts as a vector, even if its id is null or duplicated; `kept`
    is true when the id equals `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    spark = df.sparkSession
    df = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    (_, id_type), (_, vector_type) = df.dtypes
    df = df.mapInArrow(
        _with_node_ids, f"id {id_type}, vector {vector_type}, node binary"
    )
    with scratch_folder(spark) as scratch_dir:
        agg_exprs = (
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("least"),
        )
        distinct_df = materialize(
            df.where(F.col("node").isNotNull()).groupBy("node").agg(*agg_exprs),
            scratch_dir,
        )
        plan = Calibration.of(
            distinct_df.count(),
            threshold,
            recall,
            cell_vectors,
            projections,
            seed,
            _compute_distribution(distinct_df),
        )
        links_df = _find_vector_links(distinct_df, plan, tile_vectors, scratch_dir)

        nodes_df = distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        components_df = connected_components(
            links_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        nodes_df = nodes_df.join(components_df, "node", "left").select(
            "node",
            "least",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        nodes_df = with_group_minimum(
            materialize(nodes_df, scratch_dir), "component", "first", "least", "node"
        )
        members_df = materialize(df.drop("vector"), scratch_dir)
        component_id = F.when(F.isnull("node"), F.col("id")).otherwise(F.col("first"))
        result_df = (
            HotKeys(members_df, ["node"])
            .join(members_df, nodes_df, "id")
            .select(
                F.col("id").alias(id_column),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )
        return materialize(result_df, new_output_path(spark, "vector-groups"))


def count_collisions(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each pair of sketches, count the projections in which the point is in the window centred on the query."""
    return (points - queries + np.uint8(_WINDOW_STEPS) <= 2 * _WINDOW_STEPS).sum(
        axis=-1, dtype=np.uint8
    )


def find_pairs_in_windows(
    tiles: np.ndarray, positions: np.ndarray, half_window: float
) -> Iterator[Pairs]:
    """Yield same-tile index pairs within `half_window`, closest in rank first. Rows must be sorted by tile and position."""
    queries = np.arange(len(positions))
    for offset in count(1):
        queries = queries[queries + offset < len(positions)]
        points = queries + offset
        queries = queries[
            (tiles[points] == tiles[queries])
            & (positions[points] - positions[queries] <= half_window)
        ]
        if not len(queries):
            return
        yield queries, queries + offset


def _binomial_pmf(trials: int, successes: int, p: float) -> float:
    return math.comb(trials, successes) * p**successes * (1 - p) ** (trials - successes)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to the rows of a float64 matrix. Null elements become NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Return unit vectors. Scaling by the largest magnitude first prevents overflow and underflow when squaring."""
    matrix = _to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        for dim in np.unique(dims).tolist():
            yield dim, batch.filter(dims == dim)


def _with_node_ids(batches: Batches) -> Batches:
    """Add a `node` column with a hash of each vector's values, or null if the vector is invalid."""
    for dim, batch in _group_by_dimension(batches):
        matrix = (
            _to_matrix(batch["vector"]) + 0.0 if dim else np.zeros((batch.num_rows, 1))
        )
        valid_mask = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        node_ids = [
            xxh3_128_digest(vector) if is_valid else None
            for vector, is_valid in zip(matrix, valid_mask)
        ]
        yield batch.append_column("node", pa.array(node_ids, pa.binary()))


def _compute_distribution(distinct_df: DataFrame) -> VectorDistribution:
    """Compute the mean and histogram in two passes. Integer sums keep the result independent of row order."""
    top_dim = (
        distinct_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if top_dim is None:
        return VectorDistribution()
    vectors_df = distinct_df.where(F.size("vector") == top_dim["length"]).select(
        "vector"
    )
    scale = 1 << 20

    def compute_sums(batches: Batches) -> Batches:
        for dim, batch in _group_by_dimension(batches):
            totals = (
                np.rint(_l2_normalize(batch["vector"]) * scale)
                .astype(np.int64)
                .sum(axis=0)
            )
            yield pa.record_batch([np.arange(dim), totals], ["key", "amount"])

    def compute_histogram(batches: Batches) -> Batches:
        for _, batch in _group_by_dimension(batches):
            bins = np.ceil(
                _l2_normalize(batch["vector"]) @ mean * _MEAN_PROJECTION_BINS
            ).astype(np.int64)
            yield pa.record_batch(
                list(np.unique(bins, return_counts=True)), ["key", "amount"]
            )

    def sum_by_key(map_fn: Callable[[Batches], Batches]) -> list[tuple[int, int]]:
        return sorted(
            vectors_df.mapInArrow(map_fn, "key long, amount long")
            .groupBy("key")
            .sum("amount")
            .collect()
        )

    mean = tuple(
        total / scale / top_dim["count"] for _, total in sum_by_key(compute_sums)
    )
    return VectorDistribution(
        mean,
        tuple(
            (bin_idx / _MEAN_PROJECTION_BINS, n)
            for bin_idx, n in sum_by_key(compute_histogram)
        ),
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _compute_sketches(plan: Calibration, batches: Batches) -> Batches:
    """Replace each vector with its `length`, its `sketch`, and its `cells` and positions (`places`) in all tables."""
    for dim, batch in _group_by_dimension(batches):
        unit_vectors = _l2_normalize(batch["vector"])
        cells, positions = zip(
            *(plan.places(unit_vectors, table) for table in range(plan.tables))
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "length": np.full(len(unit_vectors), dim),
                "sketch": pa.array(
                    map(bytes, plan.sketches(unit_vectors)), pa.binary()
                ),
                "cells": _to_list_array(np.stack(cells, axis=1)),
                "places": _to_list_array(np.stack(positions, axis=1)),
            }
        )


def _find_vector_links(
    distinct_df: DataFrame, plan: Calibration, tile_vectors: int, scratch_dir: str
) -> DataFrame:
    """Find links in all tiles. Every table shuffles every sketch, so tables run a few at a time to limit disk usage."""
    schema = "node binary, length long, sketch binary, cells array<long>, places array<float>"
    sketches_df = materialize(
        distinct_df.select("node", "vector").mapInArrow(
            partial(_compute_sketches, plan), schema
        ),
        scratch_dir,
    )
    cells_df = sketches_df.select("*", F.posexplode("cells").alias("table", "cell"))
    cell_keys = ["table", "cell", "length"]
    cells_df = cells_df.select(
        *cell_keys, "node", "sketch", F.col("places")[F.col("table")].alias("place")
    )
    part_counts_df = cells_df.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / tile_vectors).cast("int").alias("parts")
    )
    oversized_df = part_counts_df.where(F.col("parts") > 1)
    cells_df = join_lookup(
        cells_df, materialize(oversized_df, scratch_dir), cell_keys, "node"
    ).fillna({"parts": 1})

    def find_candidates(tables: tuple[int, ...]) -> DataFrame:
        tiles_df = _sort_within_tiles(
            _assign_tiles(cells_df.where(F.col("table").isin(*tables)))
        )
        return materialize(
            tiles_df.mapInArrow(partial(_filter_candidate_rows, plan), tiles_df.schema),
            scratch_dir,
        )

    candidates_df = reduce(
        DataFrame.union,
        map(find_candidates, batched(range(plan.tables), _TABLES_PER_PASS)),
    )
    nodes_df = materialize(candidates_df.select("node").distinct(), scratch_dir)
    for lookup_df in (
        sketches_df.select("node", "cells", "places"),
        distinct_df.select("node", "copies", "vector"),
    ):
        candidates_df = candidates_df.join(
            semi_join(lookup_df, nodes_df).hint("merge"), "node"
        )
    links_df = _sort_within_tiles(candidates_df).mapInArrow(
        partial(_verify_links, plan), "node binary, links long, root binary"
    )
    return materialize(links_df, scratch_dir)


def _assign_tiles(df: DataFrame) -> DataFrame:
    """Assign sketches to tiles. A tile is a whole cell, or a pair of parts (its two sides) of an oversized cell."""
    df = df.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.concat_ws(
        " ",
        "table",
        "cell",
        "length",
        F.least("part", "other"),
        F.greatest("part", "other"),
    )
    side = F.sign(F.col("part") - F.col("other")).cast("byte")
    return df.select(
        tile.alias("tile"), "table", side.alias("side"), "place", "node", "sketch"
    )


def _sort_within_tiles(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "place"
    )


def _tile_indices(batch: pa.RecordBatch) -> np.ndarray:
    return batch["tile"].dictionary_encode().indices.to_numpy()


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(_tile_indices(combined))[-1]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_candidate_pairs(plan: Calibration, batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield the pairs within each other's window that have enough collisions, at most one per row in each chunk."""
    sketches = np.frombuffer(
        b"".join(batch["sketch"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(batch), -1)
    sides = batch["side"].to_numpy()
    for a, b in find_pairs_in_windows(
        _tile_indices(batch), batch["place"].to_numpy(), plan.half_window
    ):
        collisions = count_collisions(
            sketches.take(a, axis=0), sketches.take(b, axis=0)
        )
        if (
            is_candidate := (collisions >= plan.least_collisions)
            & (sides[a] == -sides[b])
        ).any():
            yield a[is_candidate], b[is_candidate]


def _filter_candidate_rows(plan: Calibration, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        has_pair = np.zeros(len(batch), bool)
        for a, b in _find_candidate_pairs(plan, batch):
            has_pair[a] = has_pair[b] = True
        yield batch.filter(has_pair)


def _verify_links(plan: Calibration, batches: Batches) -> Batches:
    """Verify candidates by exact cosine, and yield each linked vector's link count and component root per tile.

    The output has one row per vector and tile, regardless of the number of pairs. A pair is attributed to the first
    table in which it shares a cell and window, so no link is counted twice.
    """
    for _, batch in _group_by_dimension(_rebatch_by_tile(batches)):
        unit_vectors = _l2_normalize(batch["vector"])
        copies = batch["copies"].to_numpy()
        links = np.zeros(len(batch), np.int64)
        cells, positions = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("cells", "places")
        )
        is_earlier_table = np.arange(plan.tables) < batch["table"].to_numpy()[:, None]
        edges = []
        for a, b in _find_candidate_pairs(plan, batch):
            seen = (
                (cells[a] == cells[b])
                & (np.abs(positions[b] - positions[a]) <= plan.half_window)
                & is_earlier_table[a]
            )
            is_new = ~seen.any(axis=1)
            a, b = a[is_new], b[is_new]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b])
                >= plan.threshold
            )
            a, b = a[is_similar], b[is_similar]
            links[a] += copies[b]
            links[b] += copies[a]
            edges.append(np.stack([a, b]).astype(np.int32))
        if links.any():
            roots = batch["node"].take(
                find_component_roots(*np.hstack(edges), len(batch))
            )
            yield pa.record_batch(
                {"node": batch["node"], "links": links, "root": roots}
            ).filter(links > 0)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    embeddings = spark.read.parquet(escape_glob(f"{data_dir}/embeddings.parquet"))
    return find_near_duplicate_vectors(embeddings, threshold=0.95)
