"""Connected components by iterative graph contraction.

Each task finds the local components of its own edges and picks a root for each. A node that appears in
several tasks links their roots, and those links form the next, smaller graph. Roots are picked at
random, so the number of passes is logarithmic in the graph's size rather than growing with its diameter.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.operators.skew import task_rows
from reelwright.session import register_pickle_by_value
from reelwright.workspace import Staged

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given an edge list with two columns of non-null ids.

    Use a self-loop to include an isolated node. A component's id is one of its node ids and may vary between runs.
    """
    chunk_rows = task_rows(edges.sparkSession)
    is_link = F.col("root") != F.col("component")
    levels = []
    while True:
        # A node has one row per chunk that contains it, regardless of its degree.
        roots = _contract_edge_chunks(edges, chunk_rows, seed=len(levels))
        level = Staged(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            ),
            links=F.count_if(is_link),
        )
        levels.append(level.rows.filter(~is_link).select("node", "component"))
        if not level.metrics["links"]:
            break
        num_partitions = ceil(level.metrics["links"] / chunk_rows)
        edges = (
            level.rows.filter(is_link)
            .repartition(num_partitions, "node")
            .select("component", "root")
        )

    components = levels.pop()
    for finer_level in reversed(levels):
        merged = finer_level.join(
            components.toDF("component", "whole"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("whole", "component").alias("component")
        )
    return components


def _contract_edge_chunks(edges: DataFrame, chunk_rows: int, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, chunk_rows):
            endpoints = np.stack([column.to_numpy() for column in chunk])
            yield pa.record_batch(
                find_component_roots(endpoints, seed), ["node", "root"]
            )

    # Sort so that a retried task produces the same chunks, keeping its output consistent with earlier attempts.
    sorted_edges = edges.toDF("a", "b").sortWithinPartitions("a", "b")
    return (
        sorted_edges.mapInArrow(contract_partition, "node long, root long")
        .repartition("node")
        .distinct()
    )


def _rebatch(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``chunk_rows`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= chunk_rows:
            yield buffer.slice(0, chunk_rows)
            buffer = buffer.slice(chunk_rows)
    if buffer:
        yield buffer


def find_component_roots(endpoints: np.ndarray, seed: int) -> list[np.ndarray]:
    """Return the nodes of a 2 x n edge array and their component roots, using union-find.

    A component's root is its first node in a pseudorandom order determined by ``seed``.
    """
    # Multiplying by an odd number permutes the 64-bit integers without collisions, identically in every task.
    permuted_ids = endpoints.ravel() * (np.random.default_rng(seed).integers(2**63) | 1)
    _, first_idx, node_idx = np.unique(
        permuted_ids, return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints.ravel()[first_idx], node_idx.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return [nodes, nodes[parent]]
