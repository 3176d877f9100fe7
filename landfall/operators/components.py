"""Connected components by randomized contraction.

Each iteration assigns every node a leader, the lowest-ranked node it is known to reach, and rebuilds the edges
between the resulting groups. New random ranks shrink any graph by a constant fraction per iteration, so even a long
path needs only O(log n) iterations, each smaller than the last. See Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020. In addition to that algorithm, each task fully resolves the components of
its local edges, which avoids a long tail of small iterations.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from landfall.operators.skew import SkewAwareLookup
from landfall.runtime.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the edges, starting from `roots`, and return the lowest index in each node's component."""
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _local_leader_candidates(edges: pa.Table) -> pa.RecordBatch:
    """Return each node in a chunk of ranked edges with its degree and the lowest-ranked node it can reach."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes, first_index, inverse, degrees = np.unique(
        endpoints, return_index=True, return_inverse=True, return_counts=True
    )
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])[first_index]
    rank_order = np.argsort(ranks)
    sorted_positions = np.argsort(rank_order)
    left, right = sorted_positions[inverse].reshape(2, -1)
    nodes = nodes[rank_order]
    degrees = degrees[rank_order]
    roots = merge_roots(np.arange(len(nodes)), left, right)
    return pa.record_batch(
        {"node": nodes, "candidate": nodes[roots], "degree": degrees}
    )


def _compute_leader_candidates(
    edges: DataFrame, edge_count: int, seed: int, chunk_size: int
) -> DataFrame:
    """Apply `_local_leader_candidates` to each chunk of edges.

    Partitions are coalesced first because fuller chunks resolve longer paths locally.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield _local_leader_candidates(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _local_leader_candidates(pa.Table.from_batches(buffer))

    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    coalesced = ranked.coalesce(math.ceil(edge_count / chunk_size) or 1)
    return coalesced.mapInArrow(
        find_candidates, "node long, candidate long, degree long"
    )


def _select_leaders(candidates: DataFrame, seed: int) -> SkewAwareLookup:
    leader = min_by("candidate", xxhash64(lit(seed), "candidate")).alias("leader")
    return SkewAwareLookup(
        candidates.groupBy("node").agg(leader, F.sum("degree").alias("degree")),
        "node",
        "degree",
    )


def _contract_edges(edges: DataFrame, leaders: SkewAwareLookup) -> DataFrame:
    for endpoint in ("a", "b"):
        with_leader = leaders.attach(
            edges.withColumn("node", col(endpoint)), spread=struct("a", "b")
        )
        edges = with_leader.withColumnRenamed("leader", f"{endpoint}_leader").drop(
            "node"
        )
    cross_group_edges = edges.filter(col("a_leader") != col("b_leader"))
    endpoints = least("a_leader", "b_leader").alias("a"), greatest(
        "a_leader", "b_leader"
    ).alias("b")
    return cross_group_edges.select(*endpoints).distinct()


def _label_components(
    edges: DataFrame, edge_count: int, seed: int, chunk_size: int
) -> DataFrame:
    candidates = _compute_leader_candidates(edges, edge_count, seed, chunk_size)
    if edge_count <= chunk_size:
        # All remaining edges fit in one chunk, so its local components are final.
        return materialize(
            candidates.selectExpr("node", "candidate AS component"), "components"
        )[0]
    leaders = _select_leaders(candidates, seed)
    node_leaders = leaders.table.select("node", "leader")
    contracted, edge_count = materialize(_contract_edges(edges, leaders), "edges")
    if edge_count == 0:
        return node_leaders.withColumnRenamed("leader", "component")
    leader_labels = _label_components(
        contracted, edge_count, seed + 1, chunk_size
    ).withColumnRenamed("node", "leader")
    groups = (
        node_leaders.groupBy("leader").count().join(leader_labels, "leader", "left")
    )
    labels = SkewAwareLookup(
        groups.withColumn("component", coalesce("component", "leader")),
        "leader",
        "count",
    )
    return labels.attach(node_leaders, spread=col("node")).select("node", "component")


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in the edges (integer columns `a`, `b`) with a `component`, identified by one of its nodes."""
    valid_edges, edge_count = materialize(
        edges.select(col("a").cast("long"), col("b").cast("long")).dropna(), "edges"
    )
    return _label_components(valid_edges, edge_count, 0, chunk_size)
