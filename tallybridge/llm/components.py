"""Distributed connected components using iterative local contraction.

Each task contracts the edges in its partition into stars. A node that belongs to several stars
connects their centres, and that much smaller graph is contracted in turn. Centres are chosen with a
different hash at each level, so even a long chain needs only a logarithmic number of levels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybridge.llm.arrays import mix64
from tallybridge.llm.documents import stored
from tallybridge.llm.tasks import buffer_batches
from tallybridge.operators.groups import aggregate, join_group_summary

_LINKS_PER_TASK = 500_000
_EDGE_BYTES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between integer ids ``a`` and ``b``.

    A component's id is an arbitrary one of its nodes. Self-loops and edges with a null endpoint
    are ignored.
    """
    levels: list[DataFrame] = []
    links = stored(_partition_edges_by_node(links))
    while n_links := links.count():
        # The graph shrinks quickly, so scale the number of tasks and files down with it.
        n_tasks = n_links // _LINKS_PER_TASK + 1
        contract = partial(_contract_to_stars, level=len(levels))
        stars = stored(
            links.coalesce(n_tasks).mapInArrow(contract, "node long, centre long")
        )
        levels.append(aggregate(stars, ["node"], component="min(centre)"))
        centre_links = join_group_summary(
            stars, levels[-1], ["node"], "inner"
        ).selectExpr("centre a", "component b")
        links = stored(_partition_edges_by_node(centre_links).coalesce(n_tasks))

    components = levels.pop() if levels else links.toDF("node", "component")
    for level_df in reversed(levels):
        joined = join_group_summary(
            level_df, components.toDF("component", "merged"), ["component"]
        )
        components = joined.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _partition_edges_by_node(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions and partition by source node, splitting skewed nodes."""
    symmetric = (
        links.filter("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )
    return symmetric.hint("rebalance", "a").sortWithinPartitions("a")


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for buffered in buffer_batches(batches, _LINKS_PER_TASK * _EDGE_BYTES):
        links = pa.Table.from_batches(buffered)
        endpoints = np.concatenate(
            [links["a"].to_numpy(), links["b"].to_numpy()]
        ).astype(np.int64)
        ranks = mix64(mix64(endpoints) + np.uint64(level))
        _, first_index, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        centres = nodes[_label_local_components(*local_ids.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "centre": centres})


def _label_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    parent = np.arange(n_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
