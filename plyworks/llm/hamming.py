"""Exact clustering of 64-bit fingerprints by Hamming distance, using pivot distance tables.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any pivot. Each task therefore computes every fingerprint's distance to all
pivots, prunes the pairs whose distances to some pivot differ by too much, and computes the exact
Hamming distance only for the remaining candidates.

Candidate pairs come from hash buckets called cells. If the bits are split into more blocks than the
maximum distance, near-duplicate fingerprints must match exactly on the leftover blocks. Each
combination of such blocks defines one grid of cells.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import find_roots
from plyworks.operators.components import connected_components
from plyworks.operators.lineage import as_lookup, materialize, coalesce_for_row_count

BITS = 64

# Walsh codewords. Any two differ in half their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(16, 48)
    ],
    np.uint64,
)

# Grids are refined until a cell holds at most this many unrelated fingerprints on average.
_FALSE_CANDIDATES_PER_CELL = 32


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each pivot (rows) to each fingerprint (columns)."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)


def grid_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any pair within `max_distance` is equal under some mask."""
    for n_matching in count(2):
        n_blocks = max_distance + n_matching
        if n_fingerprints <= _FALSE_CANDIDATES_PER_CELL * 2 ** (
            BITS * n_matching / n_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    combined_masks = [
        sum(combination) for combination in combinations(block_masks, n_matching)
    ]
    return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `tile` so that no tile spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield label edges (a, b) spanning each tile's near-duplicate pairs, at most one per row."""
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        unique_labels, label_indices = np.unique(
            batch["label"].to_numpy(), return_inverse=True
        )
        fingerprints = fingerprints.view(np.uint64)
        roots = np.arange(len(unique_labels))
        pivot_dists = pivot_distances(fingerprints)
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        rows = np.arange(len(tiles))
        for offset in count(1):
            rows = rows[rows + offset < tile_ends[rows]]
            if not len(rows):
                break
            left = rows[
                roots[label_indices[rows]] != roots[label_indices[rows + offset]]
            ]
            left = left[
                np.abs(pivot_dists[:, left] - pivot_dists[:, left + offset]).max(axis=0)
                <= max_distance
            ]
            distances = np.bitwise_count(
                fingerprints[left] ^ fingerprints[left + offset]
            )
            left = left[distances <= max_distance]
            a = roots[label_indices[left]]
            b = roots[label_indices[left + offset]]
            while (a != b).any():
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                roots = find_roots(roots)
                a, b = roots[a], roots[b]
        is_merged = roots != np.arange(len(unique_labels))
        yield pa.record_batch(
            {"a": unique_labels[is_merged], "b": unique_labels[roots[is_merged]]}
        )


def _partition_by_tile(members: DataFrame, *tile_cols: str) -> DataFrame:
    tiled = members.select(F.xxhash64(*tile_cols).alias("tile"), "fingerprint", "label")
    return tiled.repartition("tile")


def _links(tiled: DataFrame, max_distance: int) -> DataFrame:
    sorted_df = tiled.sortWithinPartitions("tile")
    return sorted_df.mapInArrow(partial(_link_tiles, max_distance), "a long, b long")


def _relabel(labels: DataFrame, components: DataFrame, n_rows: int) -> DataFrame:
    label_mapping = as_lookup(coalesce_for_row_count(components, n_rows)).toDF(
        "label", "merged"
    )
    joined = labels.join(label_mapping, "label", "left")
    merged = joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    return materialize(coalesce_for_row_count(merged, n_rows))


def label_components(
    df: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Add a connected-component `label`, linking fingerprints at most `max_distance` bits apart.

    `df` must be materialized and unique on `fingerprint`. A cell with more than about `tile_size`
    rows is salted into tiles, which are first searched independently. That gives most rows of a
    skewed cell the same label, so only the remaining rows need to be compared with every tile.
    """
    n_rows = df.count()
    masks = grid_masks(max_distance, n_rows)
    fingerprint = F.col("fingerprint")
    n_memberships = n_rows * len(masks)
    cells = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    salt = F.pmod(F.xxhash64("cell", fingerprint), F.coalesce("parts", F.lit(1)))

    def explode_cells(labels: DataFrame) -> DataFrame:
        return labels.select(fingerprint, "label", F.explode(cells).alias("cell"))

    labels = df.withColumn("label", fingerprint)
    tile_counts = (
        explode_cells(labels)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_size).alias("parts"))
    )
    skewed_cells = as_lookup(
        coalesce_for_row_count(tile_counts.filter(F.col("parts") > 1), n_memberships)
    )
    members = (
        explode_cells(labels)
        .join(skewed_cells, "cell", "left")
        .withColumn("part", salt)
    )
    edges = _links(
        coalesce_for_row_count(
            _partition_by_tile(members, "cell", "part"), n_memberships
        ),
        max_distance,
    )
    labels = _relabel(labels, connected_components(edges, n_memberships), n_rows)
    if skewed_cells.isEmpty():
        return labels

    members = materialize(
        explode_cells(labels).join(skewed_cells, "cell").withColumn("part", salt)
    )
    majority_labels = (
        members.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("majority"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("visits"),
        )
    )
    members = members.join(
        as_lookup(majority_labels.filter(F.col("visits") > 0)), "cell"
    )
    replicated_members = members.withColumn(
        "visit", F.expr("explode(sequence(0, visits - 1))")
    )
    minority_members = (
        members.filter(F.col("label") != F.col("majority"))
        .withColumn("visit", F.pmod(F.xxhash64(fingerprint), "visits"))
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
    )
    tiled = _partition_by_tile(
        replicated_members.unionByName(minority_members), "cell", "part", "visit"
    )
    return _relabel(labels, connected_components(_links(tiled, max_distance)), n_rows)
