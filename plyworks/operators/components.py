"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.lineage import (
    as_lookup,
    materialize,
    observe_metrics,
    coalesce_for_row_count,
)

# Number of Arrow batches a task processes at a time: 500,000 edges at the default batch size.
_BATCHES_PER_CHUNK = 50


def _materialize_edges(
    edges: DataFrame, max_edges: int | None
) -> tuple[DataFrame, int]:
    """Drop self-loops, deduplicate and materialize the edges; return them with their count."""
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    distinct_edges = (
        distinct_edges
        if max_edges is None
        else coalesce_for_row_count(distinct_edges, max_edges)
    )
    observed_df, metrics = observe_metrics(distinct_edges, links=F.count("*"))
    return materialize(observed_df), metrics.get["links"]


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return, for each zero-based node index, the smallest index reachable via edges (a, b)."""
    labels = np.arange(node_count)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node in a chunk of edges, yield the lowest-ranked node reachable in that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [batch[f"rank_{end}"] for end in "ab" for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        ranks = ranks[rank_order]
        leaders = _min_reachable_nodes(
            *np.split(np.argsort(rank_order)[codes], 2), len(nodes)
        )
        yield pa.record_batch(
            {"a": nodes, "rank_b": ranks[leaders], "b": nodes.take(leaders)}
        )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Pick each node's lowest-ranked candidate leader across tasks, seeding ranks with `step`."""
    ranked_edges = edges.withColumns(
        {f"rank_{end}": F.xxhash64(F.lit(step), end) for end in "ab"}
    )
    candidates = ranked_edges.mapInArrow(
        _propose_leaders, ranked_edges.select("a", "rank_b", "b").schema
    )
    return (
        candidates.groupBy("a")
        .agg(F.min(F.struct("rank_b", "b"))["b"])
        .toDF("node", "leader")
    )


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Return (node, component) for every node that edges (a, b) connect to another node.

    A component is labelled with an arbitrary member. Each iteration contracts every node into a
    leader chosen from the nodes reachable through a task's local edges. Even if those are only its
    direct neighbours, this removes a constant fraction of the nodes for any graph topology. Long
    paths therefore need at most a logarithmic number of iterations, and a high-degree node's edges
    never have to be in one partition. Iterations use fewer partitions as the graph shrinks; pass
    `max_edges`, an upper bound on the edge count, to size the first one as well.
    """
    edges, edge_count = _materialize_edges(edges, max_edges)
    leader_mappings = []
    while edge_count:
        leaders = _choose_leaders(
            coalesce_for_row_count(edges, edge_count), step=len(leader_mappings)
        )
        leaders = as_lookup(coalesce_for_row_count(leaders, edge_count))
        leader_mappings.append(leaders)
        contracted_edges = edges.join(leaders.toDF("a", "new_a"), "a").join(
            leaders.toDF("b", "new_b"), "b"
        )
        edges, edge_count = _materialize_edges(
            contracted_edges.select("new_a", "new_b").toDF("a", "b"), edge_count
        )

    components = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.toDF("leader", "component")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
