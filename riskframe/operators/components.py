"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically, the edge count never grows, and a node's neighbours are only aggregated, never
collected. In each iteration, tasks also contract their local edges, which solves small graphs
immediately and shrinks large ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import skew
from riskframe.session import materialize

EDGE_SCHEMA = "node long, neighbour long"
_ARROW_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "neighbour": pa.int64()})


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each non-root node in a two-column edge list.

    A component's root is its smallest node.
    """
    # Sort so a retried task contracts the same batches; otherwise a shuffle could mix stars from
    # different attempts.
    sorted_edges = pairs.toDF("node", "neighbour").sortWithinPartitions(
        "neighbour", "node"
    )
    edges = _small_star(sorted_edges.mapInArrow(_contract_batches, EDGE_SCHEMA))
    while (
        not (nodes := _aggregate_neighbourhoods(edges))
        .filter("smallest < other_root")
        .isEmpty()
    ):
        edges = _small_star(_large_star(edges, nodes))
    return nodes.filter("smallest < node").selectExpr("node", "smallest AS root")


def contract_to_stars(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    """Reduce local edges to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.table({"node": nodes[is_leaf], "neighbour": nodes[root][is_leaf]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from contract_to_stars(batch).to_batches()


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and its minimum and maximum candidate roots.

    A node with incoming edges counts as its own candidate root, so the minimum (``smallest``) equals
    the maximum (``other_root``) for every node if and only if the edges form stars.
    """
    candidates = edges.union(edges.select("neighbour", "neighbour")).groupBy("node")
    root_bounds = F.min("neighbour").alias("smallest"), F.max("neighbour").alias(
        "other_root"
    )
    return materialize(candidates.agg(*root_bounds, F.count("*").alias("degree")))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    centres = nodes.selectExpr("node AS neighbour", "smallest", "degree")
    shards = skew.Shards(centres, ["neighbour"], skew.THIN_SHARD_ROWS, counted="degree")
    return shards.join(edges, centres, "node").selectExpr(
        "node", "smallest AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    Edges point from the larger node to the smaller, and an earlier contraction left each node with
    at most one outgoing edge per batch, so there are no hot keys here.
    """
    partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
    return materialize(
        partitioned_edges.mapInArrow(_contract_sorted_batches, EDGE_SCHEMA)
    )


def _contract_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract sorted batches, carrying over the edge of a node that may span a batch boundary."""
    carryover = []
    for batch in batches:
        stars = contract_to_stars(
            pa.Table.from_batches([*carryover, batch.cast(_ARROW_EDGE_SCHEMA)])
        )
        is_last_node = pc.equal(stars["node"], batch["node"][-1])
        carryover = stars.filter(is_last_node).to_batches()
        yield from stars.filter(pc.invert(is_last_node)).to_batches()
    yield from carryover
