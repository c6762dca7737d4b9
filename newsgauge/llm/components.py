"""Distributed connected components, computed without collecting the graph.

Alternates the large-star and small-star steps of Kiveris et al. (2014). The small-star step
is extended so that each task fully contracts the components within each bounded batch of edges.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from newsgauge.llm.batches import map_batches
from newsgauge.operators.reuse import materialise

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1 << 19


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, returning an edge from every other node to its minimum node."""
    nodes, node_indices = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(edges: DataFrame, task_links: int) -> DataFrame:
    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * task_links:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def contract(batch: pa.RecordBatch) -> tuple:
        return compute_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    return materialise(map_batches(edges, contract, EDGE_SCHEMA, rebatch), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def find_component_roots(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has non-null endpoints ``node`` and ``parent``, in either order. Each task holds about
    ``task_links`` edges regardless of component size: high-degree roots are only used as keys in
    partial aggregates and in a join whose skew is handled by adaptive query execution.
    """
    edges = _contract_edges(edges.select("node", "parent"), task_links)
    num_partitions = max(1, math.ceil(edges.count() / task_links))
    while True:
        edges = _contract_edges(
            edges.repartition(num_partitions, "node").sortWithinPartitions("node"),
            task_links,
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        grandparents = materialise(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above"),
            "parents",
        )
        edges = edges.join(grandparents, "parent", "left").select(
            "node", coalesce("above", "parent").alias("parent")
        )
