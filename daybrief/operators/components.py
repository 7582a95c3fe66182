"""Connected components using randomized contraction.

Each iteration merges every node into the node with the smallest hash in its neighbourhood. This
removes a constant fraction of the nodes on average, so iterations get cheaper and their number is
logarithmic in the graph size, even for a long path (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Before each iteration, every task also rewrites its local
edges as star graphs, which that iteration then contracts completely.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.operators.skew import Salting
from daybrief.sources.scratch import Scratch

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers in memory.
BATCHES_IN_MEMORY = 100
EDGES_PER_TASK = 500_000


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Emit each ``low``-``high`` edge both ways as ``node``, ``neighbour`` and its other columns."""
    stack_expr = "stack(2, low, high, high, low) AS (node, neighbour)"
    return pairs.selectExpr(stack_expr, *pairs.drop("low", "high").columns)


def connected_components(
    pairs: DataFrame, scratch: Scratch, iteration: int = 0
) -> DataFrame:
    """Label each ``node`` in the ``low``-``high`` edge list with its connected ``component``.

    The component label is the ID of one of its nodes.
    """
    pairs = scratch.save(pairs.select("low", "high"))
    edge_count = pairs.count()
    if edge_count == 0:
        return pairs.selectExpr("low AS node", "low AS component").limit(0)
    star_edges = scratch.save(
        _contract_to_stars(
            pairs.repartition(edge_count // EDGES_PER_TASK + 1), iteration
        )
    )
    bidirectional_edges = to_bidirectional_edges(star_edges)
    salting = Salting.measure(bidirectional_edges, "node")

    leader_expr = f"if({_rank('best', iteration)} < {_rank('node', iteration)}, best, node) AS leader"
    leaders = scratch.save(
        bidirectional_edges.groupBy("node")
        .agg(F.expr(f"min_by(neighbour, {_rank('neighbour', iteration)}) AS best"))
        .selectExpr("node", leader_expr)
    )
    for endpoint in ("low", "high"):
        star_edges = replace(salting, key=endpoint).join(
            star_edges, leaders.toDF(endpoint, f"{endpoint}_leader")
        )
    leader_edges = (
        star_edges.filter("low_leader <> high_leader")
        .selectExpr(
            "least(low_leader, high_leader) AS low",
            "greatest(low_leader, high_leader) AS high",
        )
        .distinct()
    )
    leader_components = connected_components(leader_edges, scratch, iteration + 1)
    return (
        replace(salting, key="leader")
        .join(leaders, leader_components.toDF("leader", "component"), "left")
        .selectExpr("node", "coalesce(component, leader) AS component")
    )


def _rank(node: str, iteration: int) -> str:
    return f"xxhash64({iteration}, {node})"


def _contract_to_stars(pairs: DataFrame, iteration: int) -> DataFrame:
    """Rewrite edges as stars around low-rank nodes, with the same connectivity and no extra edges."""
    max_batches = BATCHES_IN_MEMORY

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, max_batches)):
            edges = pa.Table.from_batches(buffered)
            nodes = pa.chunked_array(edges["low"].chunks + edges["high"].chunks)
            ranks = np.concatenate([edges["low_rank"], edges["high_rank"]])
            _, node_indices, endpoints = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(node_indices))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            leaves = np.flatnonzero(parent != np.arange(len(parent)))
            stars = {"low": node_indices[parent[leaves]], "high": node_indices[leaves]}
            yield from pa.table(
                {endpoint: nodes.take(indices) for endpoint, indices in stars.items()}
            ).to_batches()

    ranked = pairs.withColumns(
        {
            f"{endpoint}_rank": F.expr(_rank(endpoint, iteration))
            for endpoint in ("low", "high")
        }
    )
    return ranked.mapInArrow(contract_partition, pairs.schema)
