"""Pivot translation into Spanish through chains of known translations.

Runs a multi-source shortest-path search backwards from all Spanish texts, with texts as nodes and translations as
edges. A node is settled and its outgoing edges are dropped once no other path can be as short, so the search
terminates on cycles and the data shrinks every iteration. Nodes with a single outgoing edge are contracted, which
halves a long chain each iteration without adding edges.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.search import REPORT_LANGUAGE
from searchlake.operators.joins import lookup_join
from searchlake.workspace import IterationCheckpoint, materialize

SOURCE_NODE_KEY = ["text", "source_lang"]
TARGET_NODE_KEY = ["translated", "target_lang"]
# Contracting a cycle with no exit doubles an edge's length indefinitely. Cap it at the largest int `hops` can hold.
MAX_HOPS = (1 << 31) - 1


def find_shortest_paths(translations: DataFrame) -> DataFrame:
    """Return each text's shortest path to Spanish as (source_lang, text, hops, spanish); ties take max `spanish`."""
    edges = (
        translations.select(*SOURCE_NODE_KEY, *TARGET_NODE_KEY)
        .dropna()
        .filter(F.col("source_lang") != REPORT_LANGUAGE)
    )
    edge_checkpoint = IterationCheckpoint(edges.sparkSession)
    node_checkpoint = IterationCheckpoint(edges.sparkSession)
    edges = edge_checkpoint.store(
        lambda: edges.distinct().withColumn("hops", F.lit(1).cast("bigint"))
    )
    reaches_spanish = F.col("target_lang") == REPORT_LANGUAGE
    hops = F.col("hops")
    pivot_count = F.col("detours")

    def contract_graph() -> DataFrame:
        active_edges = lookup_join(
            edges, settled.select(*SOURCE_NODE_KEY), SOURCE_NODE_KEY, "left_anti"
        )
        # Contract settled nodes last, because contracting another node may redirect an edge to a settled one.
        contracted = _contract_nodes(
            _contract_nodes(
                active_edges, nodes.filter(~reaches_spanish & (pivot_count == 1))
            ),
            settled,
        )
        valid_edges = contracted.filter(
            (F.array(*SOURCE_NODE_KEY) != F.array(*TARGET_NODE_KEY))
            & (hops <= MAX_HOPS)
        )
        return valid_edges.groupBy(*SOURCE_NODE_KEY, *TARGET_NODE_KEY).agg(
            F.min(hops).alias("hops")
        )

    paths = []
    while True:
        nodes = node_checkpoint.store(lambda: _best_edges(edges))
        min_hops = nodes.filter(reaches_spanish).agg(F.min(hops)).first()[0]
        settled = materialize(
            nodes.filter(
                reaches_spanish & ((pivot_count == 0) | (hops == F.lit(min_hops)))
            )
        )
        paths.append(
            settled.select(
                "source_lang",
                "text",
                hops.cast("int"),
                F.col("translated").alias("spanish"),
            )
        )
        if min_hops is None:
            return reduce(DataFrame.union, paths)
        edges = edge_checkpoint.store(contract_graph)


def _best_edges(edges: DataFrame) -> DataFrame:
    """Return each node's best outgoing edge, preferring Spanish targets, and its count of edges to other languages."""
    reaches_spanish = F.col("target_lang") == REPORT_LANGUAGE
    best_edge = F.max(
        F.struct(reaches_spanish, -F.col("hops"), *TARGET_NODE_KEY, "hops")
    ).alias("best")
    nodes = edges.groupBy(*SOURCE_NODE_KEY).agg(
        best_edge, F.count_if(~reaches_spanish).alias("detours")
    )
    return nodes.select(
        *SOURCE_NODE_KEY, "best.translated", "best.target_lang", "best.hops", "detours"
    )


def _contract_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extend each edge that ends at one of `nodes` along that node's outgoing edge, summing the hops."""
    next_edges = nodes.select(
        *SOURCE_NODE_KEY, F.struct(*TARGET_NODE_KEY, "hops")
    ).toDF(*TARGET_NODE_KEY, "onward")
    target_cols = {name: F.coalesce(f"onward.{name}", name) for name in TARGET_NODE_KEY}
    hops = F.col("hops") + F.coalesce("onward.hops", F.lit(0))
    return (
        lookup_join(edges, next_edges, TARGET_NODE_KEY, "left")
        .withColumns({**target_cols, "hops": hops})
        .drop("onward")
    )
