"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing.

Like differencing itself, the job processes groups from largest to smallest, in a few waves. The
groups in a wave are distributed across tasks. Each task runs differencing on its groups plus its
share of the imbalance left by earlier waves, so small groups in every task offset the large ones.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.llm.arrays import find_roots
from plyworks.llm.frames import (
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from plyworks.operators.lineage import as_lookup, materialize, materialized
from plyworks.operators.sequences import BLOCK, with_balanced_blocks

# Storage overhead per record in a shard, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Below this many groups per shard, differencing has too few options to balance well.
_MIN_GROUPS_PER_SHARD = 100

# The largest group a task can balance, as a fraction of the task's contribution to one shard.
_MAX_PART_FRACTION = 0.25


def difference(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard index for each size, given the current shard loads.

    The loads form one partial partition, and each size forms its own. The two partitions with the
    largest spread between their largest and smallest subsets are merged, pairing largest with
    smallest, until only one remains.
    """
    num_shards = len(loads)
    parents = list(range(num_shards + len(sizes)))

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        """Build a partition's heap entry from each non-empty subset's (total, first member)."""
        subsets.sort(reverse=True)
        min_total = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_total - subsets[0][0], subsets[0][1], subsets

    heap = [
        make_heap_entry([(size, member)])
        for member, size in enumerate(sizes, start=num_shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        descending = heapq.heappop(heap)[2]
        ascending = heapq.heappop(heap)[2][::-1]
        overlap = max(len(descending) + len(ascending) - num_shards, 0)
        combined = descending[: len(descending) - overlap] + ascending[overlap:]
        for (total, root), (other_total, other_root) in zip(
            descending[len(descending) - overlap :], ascending
        ):
            parents[max(root, other_root)] = min(root, other_root)
            combined.append((total + other_total, min(root, other_root)))
        heapq.heappush(heap, make_heap_entry(combined))
    return find_roots(np.array(parents, np.int32))[num_shards:]


class _Wave(NamedTuple):
    """Summary statistics for the groups in a size range."""

    smallest: int
    largest: int
    groups: int
    size: int

    def tasks(self, groups_per_task: int) -> int:
        return math.ceil(self.groups / groups_per_task)

    def extended(self, lower: "_Wave") -> "_Wave":
        groups = self.groups + lower.groups
        size = self.size + lower.size
        return _Wave(lower.smallest, self.largest, groups, size)


def _plan_waves(
    size_buckets: list[_Wave], shards: int, groups_per_task: int
) -> list[_Wave]:
    """Merge descending size buckets into waves while each task can balance its largest group."""
    waves = size_buckets[:1]
    for bucket in size_buckets[1:]:
        merged = waves[-1].extended(bucket)
        tasks = merged.tasks(groups_per_task)
        if (
            tasks == 1
            or merged.largest <= _MAX_PART_FRACTION * merged.size / tasks / shards
        ):
            waves[-1] = merged
        else:
            waves.append(bucket)
    return waves


def _assign_partition_groups(
    loads: list[int], tasks: int, groups: pa.Table
) -> pa.Table:
    groups = groups.sort_by("group")
    task_id = groups["task"][0].as_py()
    shard_ids = difference(
        groups["size"].to_pylist(), [(load + task_id) // tasks for load in loads]
    )
    return groups.select(["group", "size"]).append_column("shard", [shard_ids])


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, groups_per_task: int
) -> DataFrame:
    """Add a `shard` column to a DataFrame that has one row per `group` with its `size`."""
    aggregates = F.min("size"), F.max("size"), F.count("*"), F.sum("size")
    bucket_stats = groups.groupBy(F.length(F.bin("size"))).agg(*aggregates).collect()
    size_buckets = sorted((_Wave(*row[1:]) for row in bucket_stats), reverse=True)
    loads = [0] * shards
    assignments = [groups.limit(0).withColumn("shard", F.lit(0))]
    for wave in _plan_waves(size_buckets, shards, groups_per_task):
        for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
        tasks = wave.tasks(groups_per_task)
        by_task = (
            groups.filter(F.col("size").between(wave.smallest, wave.largest))
            .withColumn("task", F.pmod("group", F.lit(tasks)))
            .repartition(min(tasks, shuffle_partitions(groups)), "task")
            .groupBy("task")
        )
        assign_groups = partial(_assign_partition_groups, list(loads), tasks)
        schema = "group long, size long, shard int"
        assignments.append(
            materialize(
                by_task.applyInArrow(lambda table: assign_groups(table), schema)
            )
        )
    return reduce(DataFrame.unionByName, assignments)


def _assign_slots(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `slot`, the row index within each shard by `order`. A shard may span many tasks."""
    blocks = with_balanced_blocks(df, ["shard", *order]).sortWithinPartitions(
        "shard", *order
    )
    blocks = materialize(blocks.withColumn("position", F.monotonically_increasing_id()))
    block_stats = blocks.groupBy("shard", BLOCK).agg(
        F.count("*").alias("rows"), F.max("position").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy(BLOCK))
    offsets = block_stats.select(
        "shard", BLOCK, (cumulative_rows - 1 - F.col("last")).alias("shift")
    )
    joined = blocks.join(as_lookup(offsets), ["shard", BLOCK])
    return joined.withColumn("slot", F.col("position") + F.col("shift"))


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    order: Column,
    groups_per_task: int = 10_000,
) -> DataFrame:
    """Add a zero-based `shard` per `group` and a consecutive zero-based `slot` sorted by `order`.

    Total `size` is balanced across shards as far as possible without splitting groups; a group
    larger than an even share gets its own shard. Each task processes about `groups_per_task`
    groups, or more when there are many shards.

    Null sizes count as 0, null group keys form one group, and nulls sort first. Ties and duplicate
    rows get adjacent slots. Existing `shard` and `slot` columns are replaced and all others are
    preserved. With fewer groups than shards, some shards are empty. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    groups_per_task = max(groups_per_task, _MIN_GROUPS_PER_SHARD * shards)
    keyed = df.select(
        F.struct("*").alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(group).alias("group"),
        order.alias("order"),
        F.monotonically_increasing_id().alias("serial"),
    )
    with (
        materialized(keyed) as keyed,
        materialized(keyed.groupBy("group").agg(F.sum("size").alias("size"))) as groups,
    ):
        assignments = _assign_groups_to_shards(groups, shards, groups_per_task).drop(
            "size"
        )
        numbered = _assign_slots(
            keyed.join(assignments, "group"), ["order", "group", "serial"]
        )
    assignment_col = unused_column_name(df)
    unpacked = numbered.select("row.*", F.struct("shard", "slot").alias(assignment_col))
    return with_struct_fields(unpacked, F.col(assignment_col)).drop(assignment_col)


def record_size(text: str = "text") -> Column:
    """Return a document's size in bytes including record overhead. Null text counts as empty."""
    return F.octet_length(text_or_empty(text)).cast("long") + RECORD_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame, path: str, shards: int, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Write size-balanced Parquet shards to a new directory, co-locating identical texts."""
    assigned = assign_shards(
        docs, shards, record_size(text), text_or_empty(text), F.col(doc_id)
    )
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
