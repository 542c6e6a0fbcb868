"""Connected components by randomised contraction, based on Bögeholz, Brand and Todor (2020).

In each iteration, tasks contract the nodes connected within their edge partition, and the edges are relabelled
with the resulting leaders. Every node sees its neighbours and leaders are chosen at random, so the graph shrinks
by a constant factor per iteration, even for a path graph. Range partitioning also spreads the edges of
high-degree nodes across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.operators.hashing import splitmix64
from searchlake.operators.joins import lookup_join
from searchlake.workspace import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    create_local_df,
)

# Maximum number of Arrow edge batches a task holds in memory at once.
BATCHES_PER_MERGE = 128


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node with an edge to another node.

    `edges` must have two bigint columns. `component` is the ID of a representative node in the component.
    """
    spark = edges.sparkSession
    component_checkpoint = IterationCheckpoint(edges.sparkSession)
    components = create_local_df(spark, [], "node bigint, leader bigint")
    with scratch_scope():
        edge_checkpoint = IterationCheckpoint(spark)
        leader_history = []
        edges = edge_checkpoint.store(lambda: _distinct_edges(edges.toDF("a", "b")))
        while not edges.isEmpty():
            leader_history.append(
                leaders := materialize(_elect_leaders(edges, seed=len(leader_history)))
            )
            edges = edge_checkpoint.store(
                lambda: _distinct_edges(
                    _replace_with_leaders(
                        _replace_with_leaders(edges, "a", leaders), "b", leaders
                    )
                )
            )
        for leaders in reversed(leader_history):
            components = component_checkpoint.store(
                lambda: _replace_with_leaders(leaders, "leader", components)
            )
    return components.select("node", F.col("leader").alias("component"))


def local_components(
    src: np.ndarray, dst: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and each node's component leader, chosen randomly using `seed`."""
    endpoints = np.concatenate([src, dst])
    _, first_seen, ranks = np.unique(
        splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (src, dst) = endpoints[first_seen], np.split(ranks, 2)
    leader = np.arange(len(nodes))
    while (leader[src] != leader[dst]).any():
        np.minimum.at(
            leader,
            np.maximum(leader[src], leader[dst]),
            np.minimum(leader[src], leader[dst]),
        )
        while (leader[leader] != leader).any():
            leader = leader[leader]
    return nodes, nodes[leader]


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = (
        edges.union(edges.select("b", "a"))
        .repartitionByRange("a", "b")
        .sortWithinPartitions("a")
    )
    proposed = symmetric_edges.mapInArrow(
        partial(_propose_leaders, seed), "node bigint, leader bigint"
    )
    return proposed.groupBy("node").agg(F.min("leader").alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_moved")
    )
    return (
        lookup_join(df, leader_lookup, [column], "left")
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )


def _propose_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_MERGE):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, leaders = local_components(src, dst, seed)
        is_source = np.isin(nodes, src)
        yield pa.record_batch({"node": nodes[is_source], "leader": leaders[is_source]})
