"""Connected components: contract each block of edges locally, then merge across blocks with star steps.

The alternating large-star and small-star steps follow Kiveris et al. (2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from marketlens.operators.joins import lookup_join
from marketlens.sources.storage import materialize

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component. Roots get no row.

    A high-degree node can span several blocks. The number of steps is logarithmic in the component
    size, and each step is materialized.
    """
    oriented_edges = materialize(
        edge_list.select(
            greatest(*edge_list.columns).alias("node"),
            least(*edge_list.columns).alias("root"),
        )
    )
    blocks = oriented_edges.repartitionByRange(
        max(1, math.ceil(oriented_edges.count() / edges_per_block)), "root", "node"
    )
    edges = materialize(blocks.mapInArrow(_contract_block, "node long, root long"))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a block's edges with one edge from each node to the smallest node reachable within the block."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points_down) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    joined = lookup_join(edges, min_neighbours, "root", spread_by="node")
    return materialize(
        joined.select("node", coalesce("smallest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    joined = lookup_join(edges, min_neighbours, "node", spread_by="root")
    return materialize(
        joined.selectExpr(
            "if(root = smallest, node, root) AS node", "smallest AS root"
        ).distinct()
    )
