"""Connected components of a graph with 64-bit integer node ids.

Each iteration contracts bounded chunks of edges into stars within each task, then applies pointer
jumping to redirect edges to their target's parent. Both steps preserve connectivity and never
increase the edge count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod

from shortlist.operators.skew import HotKeys
from shortlist.session import ship_package, stored

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    ship_package(edge_list.sparkSession)
    contract = partial(_contract_edges, edges_per_task)
    edges = stored(
        edge_list.toDF("node", "root").mapInArrow(contract, _EDGE_SCHEMA), "edges"
    )
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / edges_per_task)
        # Co-locate each node's edges in one partition; contraction leaves at most one per chunk.
        partitioned = edges.repartitionById(
            num_partitions, pmod(F.hash("node"), lit(num_partitions))
        )
        edges = stored(partitioned.mapInArrow(contract, _EDGE_SCHEMA), "edges")
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )

        root_parents = parents.withColumnRenamed("node", "root")
        joined = HotKeys.find(edges, "root").join(edges, root_parents, "left", ["node"])
        joined = stored(joined, "edges")
        num_joined, num_unresolved = joined.agg(count("*"), count("parent")).first()
        if not num_unresolved and num_joined == parents.count():
            break
        edges = joined.select("node", coalesce("parent", "root").alias("root"))
    return edges


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(edges.shape[1] for edges in chunk) >= 2 * limit:
            yield _to_star_edges(np.hstack(chunk))
            chunk = []
    if chunk:
        yield _to_star_edges(np.hstack(chunk))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_root_idx], "root": nodes[roots[non_root_idx]]}
    )
