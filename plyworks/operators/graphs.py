"""Iterative message passing over a graph whose edges are partitioned once and cached."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.operators.lineage import (
    LoopState,
    as_lookup,
    materialize,
    observe_metrics,
)

# Bounds on the number of edges a task processes in each iteration.
_MIN_EDGES_PER_TASK = 25_000
_MAX_EDGES_PER_TASK = 4_000_000

# A high-degree node's edges are salted into buckets, sized so that this many fill one task.
_PARTS_PER_TASK = 10


def _endpoint_keys(endpoint: str) -> list[str]:
    return [f"{endpoint}_id", f"{endpoint}_part"]


class Graph:
    """A graph of edges (node, other, ...), listed in both directions, with a number per node.

    The edges are partitioned once, with high-degree nodes salted, and cached until the `with` block
    exits. If the node values are small enough to broadcast, edges are partitioned by `node` so they
    can be partially aggregated before the shuffle. Otherwise they are partitioned by `other`, and
    the values are shuffled to the matching edge partitions.

    `node_aggs` are named aggregates over each node's edges. Every edge gets the aggregates of its
    `other` endpoint as `other_<name>`.
    """

    def __init__(self, links: DataFrame, initial_value: float, **node_aggs: Column):
        observed_df, metrics = observe_metrics(links, links=F.count("*"))
        links = materialize(observed_df)
        edge_count = metrics.get["links"]
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        edges_per_task = min(
            max(edge_count / parallelism, _MIN_EDGES_PER_TASK), _MAX_EDGES_PER_TASK
        )

        node_aggs = {
            **node_aggs,
            "parts": F.ceil(F.count("*") * _PARTS_PER_TASK / edges_per_task),
        }
        nodes = links.groupBy("node").agg(
            *(agg.alias(name) for name, agg in node_aggs.items())
        )
        self._nodes = as_lookup(nodes.withColumn("id", F.monotonically_increasing_id()))
        initial_state = self._nodes.select(
            "id", "parts", F.lit(initial_value).alias("value")
        )
        self._state = LoopState(initial_state)
        self.node_count = self._state.row_count

        own_nodes = self._nodes.select("node", F.col("id").alias("own_id"), "parts")
        other_nodes = self._nodes.toDF(
            "other", *(f"other_{name}" for name in (*node_aggs, "id"))
        )
        partition_keys = _endpoint_keys("own" if self._state.is_broadcast else "other")
        self._links = (
            links.join(own_nodes, "node")
            .join(other_nodes, "other")
            .withColumn("own_part", F.pmod(F.xxhash64("other_id"), "parts"))
            .withColumn("other_part", F.pmod(F.xxhash64("own_id"), "other_parts"))
            .drop("node", "other", "other_parts")
            .repartition(
                max(math.ceil(edge_count / edges_per_task), 1), *partition_keys
            )
            .sortWithinPartitions(*partition_keys)
            .cache()
        )

    def __enter__(self) -> "Graph":
        return self

    def __exit__(self, *error) -> None:
        self._links.unpersist()

    def links(
        self, value: Column | str = "value", both_ends: bool = False
    ) -> DataFrame:
        """Return the edges with the current `other_value`, plus `own_value` if `both_ends` is set.

        The `value` expression is evaluated once per node rather than once per edge.
        """
        node_values = self._state.lookup(
            "id", F.expr("explode(sequence(0, parts - 1))"), value
        )
        edges = self._links
        for end in ("other", "own") if both_ends else ("other",):
            edges = edges.join(
                node_values.toDF(*_endpoint_keys(end), f"{end}_value"),
                _endpoint_keys(end),
            )
        return edges

    def update(self, links: DataFrame, value: Column) -> float:
        """Set each node's value to an aggregate over its `links()`; return the sum over nodes."""
        node_values = (
            links.groupBy("own_id")
            .agg(F.max("parts"), value)
            .toDF("id", "parts", "value")
        )
        observed_df, metrics = observe_metrics(node_values, total=F.sum("value"))
        self._state.replace(observed_df)
        return metrics.get["total"] or 0.0

    def nodes(self) -> DataFrame:
        """Return each `node` with its aggregates and current `value`."""
        return self._state.rows.join(self._nodes, ["id", "parts"]).drop("id", "parts")
