"""Graph traversal to any depth, in a number of iterations logarithmic in the depth."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, register_pickle_by_value, stage

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each connected `node` with the minimum node ID in its `component`.

    `edges` has two bigint columns; direction, duplicates and self-loops are ignored. Large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) reduce
    each component to a star without increasing the edge count. Between rounds, each task locally
    contracts its partition of about `edges_per_task` edges, which eliminates most iterations.
    """
    edges_df = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        while True:
            edges_df = scratch.stage(
                edges_df.filter(col("node") != col("component")), "links"
            )
            num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
            partitioned_df = (
                edges_df.repartitionByRange(num_partitions, "component", "node")
                if num_partitions > 1
                else edges_df.coalesce(1)
            )
            edges_df = scratch.stage(
                partitioned_df.mapInArrow(
                    _contract_local_components, "node long, component long"
                ),
                "stars",
            )
            if num_partitions == 1 or _is_star_forest(edges_df):
                roots_df = edges_df.select(
                    "component", col("component").alias("node")
                ).distinct()
                return stage(edges_df.unionByName(roots_df), "components")
            edges_df = _small_star(_large_star(edges_df)).distinct()


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for each node whose ancestor chain ends at a null parent.

    `nodes` has a unique bigint `node` and its `parent`. Nodes whose chain reaches a missing parent
    or a cycle are dropped. Chains are first resolved within each Arrow batch, so co-locating related
    nodes improves performance. Each later iteration uses pointer jumping to double the distance
    covered by unresolved pointers.
    """
    schema = "node long, root long, depth long, settled boolean"
    current_df = stage(
        nodes.select("node", "parent").mapInArrow(_resolve_local_ancestors, schema),
        "ancestors",
    )
    resolved_df = current_df.filter("settled")
    # The topmost unresolved node under a root always resolves in the next iteration, so stop once one resolves nothing.
    while all(current_df.agg(count_if("settled"), count_if(~col("settled"))).first()):
        unresolved_df = current_df.filter(~col("settled"))
        ancestors_df = resolved_df.union(unresolved_df).toDF(
            "root", "next_root", "more_depth", "next_settled"
        )
        next_df = lookup(unresolved_df, ancestors_df, ["root"], "inner")
        next_df = next_df.select(
            "node", "next_root", col("depth") + col("more_depth"), "next_settled"
        )
        current_df = stage(next_df.toDF(*current_df.columns), "ancestors")
        resolved_df = resolved_df.union(current_df.filter("settled"))
    return resolved_df.drop("settled")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "least")
    )
    return lookup(edges, min_neighbours_df, ["component"]).select(
        "node", coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup(
        edges, edges.groupBy("node").agg(F.min("component").alias("least")), ["node"]
    )
    source_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    return joined_df.select(source_node.alias("node"), col("least").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("node", "component")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("side") == 0).alias("points")
    )
    return degrees_df.filter(col("points") & (col("links") > 1)).isEmpty()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each connected component within a partition into a star centred on its minimum node."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    is_leaf = labels != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "component": nodes[labels[is_leaf]]})


def _resolve_local_ancestors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the furthest ancestor reachable within its batch; set `settled` if that is a root."""
    for batch in batches:
        node = batch["node"].to_numpy()
        is_resolved = batch["parent"].is_null().to_numpy(zero_copy_only=False)
        root = batch["parent"].fill_null(batch["node"]).to_numpy()
        depth = (~is_resolved).astype(np.int64)
        sort_order = np.argsort(node)
        for _ in range(len(node).bit_length()):
            ancestor_idx = sort_order.take(
                np.searchsorted(node, root, sorter=sort_order), mode="clip"
            )
            can_advance = ~is_resolved & (node[ancestor_idx] == root)
            if not can_advance.any():
                break
            root = np.where(can_advance, root[ancestor_idx], root)
            depth = np.where(can_advance, depth + depth[ancestor_idx], depth)
            is_resolved = is_resolved | (can_advance & is_resolved[ancestor_idx])
        yield pa.record_batch(
            {"node": node, "root": root, "depth": depth, "settled": is_resolved}
        )
