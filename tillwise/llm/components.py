"""Connected components of a graph with long node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import look_up
from tillwise.llm.tasks import Batches, map_batches
from tillwise.operators.bounded import is_small
from tillwise.sources.tables import staged

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``node``, ``other``) with the ``root`` of its component.

    Each contraction round merges every node into its lowest-hash neighbour, unless its own hash is lower. This removes
    a constant fraction of the nodes regardless of graph shape, so even long chains need only a logarithmic number of
    rounds. The last ``links_per_task`` edges are resolved by union-find. Every round is staged to the shared folder,
    so losing an executor only reruns its own tasks.
    """
    edges = staged(edges.select(*EDGE_SCHEMA.names), "links")
    leaders_by_round = []
    while not is_small(edges, links_per_task):
        leaders = staged(_select_leaders(edges, seed=len(leaders_by_round)), "leaders")
        edges = staged(_contract_edges(edges, leaders), "links")
        leaders_by_round.append(leaders)

    roots = staged(
        map_batches(edges.repartition(1), _resolve_local_components, EDGE_SCHEMA).toDF(
            "node", "root"
        ),
        "roots",
    )
    for leaders in reversed(leaders_by_round):
        nodes_with_roots = look_up(
            leaders, roots.toDF("leader", "root"), "leader", spread_by="node"
        )
        roots = staged(
            nodes_with_roots.select("node", F.coalesce("root", "leader").alias("root")),
            "roots",
        )
    return roots


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the indices in ``left`` and ``right`` pairwise, and return the smallest index in each element's set."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_has_lower_hash = F.xxhash64(F.lit(seed), "node") < F.xxhash64(
        F.lit(seed), "other"
    )
    lower_hash_node = F.when(node_has_lower_hash, F.col("node")).otherwise(
        F.col("other")
    )
    endpoints = edges.select(
        lower_hash_node.alias("lower"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lower", F.xxhash64(F.lit(seed), "lower")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_left_leader = look_up(
        edges, leaders.toDF("node", "left"), "node", spread_by="other"
    )
    with_both_leaders = look_up(
        with_left_leader, leaders.toDF("other", "right"), "other", spread_by="node"
    )
    cross_edges = with_both_leaders.filter(F.col("left") != F.col("right"))
    return cross_edges.select(
        F.least("left", "right").alias("node"),
        F.greatest("left", "right").alias("other"),
    ).distinct()


def _resolve_local_components(batches: Batches) -> Batches:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoint_idx = np.unique(np.hstack(edges), return_inverse=True)
        yield pa.record_batch(
            [
                nodes,
                nodes[union_find(np.arange(len(nodes)), *endpoint_idx.reshape(2, -1))],
            ],
            schema=EDGE_SCHEMA,
        )
