"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Each iteration maps every node to the lowest-ranked node it is known to be connected to, contracts the
graph to those representatives and draws new ranks. The expected number of iterations is logarithmic. Each task first
contracts its own edges, so an iteration covers much more than one hop, and the edges of a high-degree node are never
collected in a single task.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.sources.workspace import checkpoint

LINKS_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 200


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node that `edges` (a, b) connect to another node.

    A component is identified by one of its nodes. Each iteration uses one task per `edges_per_task` edges, since
    larger partitions allow more local contraction.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    for iteration in count():
        edges = checkpoint(
            edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()
        )
        edges = edges.coalesce(edges.count() // edges_per_task + 1)
        ranked = edges.select(
            "a",
            "b",
            F.xxhash64(F.lit(iteration), "a").alias("a_rank"),
            F.xxhash64(F.lit(iteration), "b").alias("b_rank"),
        )
        local_roots = checkpoint(
            ranked.mapInArrow(
                _contract_local_components,
                f"node {node_type}, root {node_type}, root_rank bigint",
            )
        )
        representatives = local_roots.groupBy("node").agg(
            F.min(F.struct("root_rank", "root"))["root"].alias("component"),
            (F.min("root") != F.max("root")).alias("is_bridge"),
        )
        representatives = checkpoint(representatives)
        mappings.append(representatives.drop("is_bridge"))
        if representatives.where(F.col("is_bridge")).isEmpty():
            break
        edges = local_roots.join(mappings[-1].toDF("node", "a"), "node").join(
            mappings[-1].toDF("root", "b"), "root"
        )

    components = mappings.pop()
    for representatives in reversed(mappings):
        resolved = representatives.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each bounded chunk of edges, map every node to the lowest-ranked node connected to it within the chunk."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        inverse_order = np.argsort(rank_order)
        roots = rank_order[
            find_component_roots(*inverse_order[codes].reshape(2, -1), len(nodes))[
                inverse_order
            ]
        ]
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(roots), "root_rank": ranks[roots]}
        )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node in the component of each node 0, 1, ..., using union-find with pointer jumping."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent
