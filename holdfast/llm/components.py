"""Connected components of a graph with 64-bit node ids, computed by repeated graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from holdfast.llm.tasks import Batches, map_batches
from holdfast.operators.joins import salted_join
from holdfast.session import stage_as_parquet

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Return ``node, root`` for every node in the edge list ``node, other``; ``root`` identifies its component.

    Each round merges every node into the node with the smallest hash among itself and its neighbours.
    This shrinks both chains and stars by a constant factor, so the number of rounds is logarithmic.
    Each round is staged as Parquet, and once at most ``links_per_task`` edges remain they are resolved in memory.
    """
    edges = stage_as_parquet(
        edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        ).distinct()
    )
    if edges.count() <= links_per_task:
        return stage_as_parquet(
            map_batches(
                edges.coalesce(1), _resolve_local_components, "node long, root long"
            )
        )

    neighbours = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (node, near)"
    )
    hubs = stage_as_parquet(
        neighbours.groupBy("node").agg(
            min_by("near", xxhash64("near", lit(seed))).alias("hub")
        )
    )
    contracted = edges
    for endpoint in edges.columns:
        contracted = stage_as_parquet(
            salted_join(contracted, hubs.toDF(endpoint, "hub"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    roots = connected_components(
        contracted.filter("node != other"), links_per_task, seed + 1
    )
    with_root = salted_join(hubs, roots.toDF("hub", "root"), "hub")
    return stage_as_parquet(
        with_root.select("node", coalesce("root", "hub").alias("root"))
    )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per node, pointing to the smallest node in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return node_ids, node_ids[parents]


def _resolve_local_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        yield pa.record_batch(
            list(
                contract_to_stars(edges["node"].to_numpy(), edges["other"].to_numpy())
            ),
            ["node", "root"],
        )
