"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree partitions the space into cells with similar numbers of points. Searching a point's own
cell gives an upper bound on the distance to its neighbours, and the point is then sent only to the
cells within that radius.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.groups import top_per_group
from plyworks.operators.lineage import as_lookup, materialize, observe_metrics

_SAMPLE_PER_CELL = 24
_MAX_DEPTH = 16
_MIN_CELL_SIZE = 64
_DISTANCES_PER_BATCH = 2_000_000

# Allows for floating-point error when a distance is compared with a search radius.
_RADIUS_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class _Cells:
    """A k-d tree of median splits: node 1 is the root and node n has children 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> "_Cells":
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                values, counts_below = np.unique(
                    np.sort(points[:, axes[node]]), return_index=True
                )
                cuts[node] = values[np.abs(counts_below - len(points) / 2).argmin()]
            is_right = points[:, axes[node]] >= cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, axes, cuts)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf cell containing each vector."""
        row_indices = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                vectors[row_indices, self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, cell IDs) for every cell within each vector's search radius."""
        row_indices = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=int)
        cell_offsets = np.zeros_like(vectors)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offsets = vectors[row_indices, axes] - self.cuts[nodes]
            near_children = 2 * nodes + (split_offsets >= 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(row_indices)), axes] = split_offsets
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radii[row_indices]
            row_indices = np.concatenate([row_indices, row_indices[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return row_indices, nodes


def _find_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's `k` nearest targets and the distances to them."""
    k = min(k, len(targets))
    squared_norms = (targets**2).sum(axis=1)
    chunks = np.array_split(
        queries, 1 + len(queries) * len(targets) // _DISTANCES_PER_BATCH
    )
    indices = np.concatenate(
        [
            np.argpartition(squared_norms - 2 * q @ targets.T, k - 1)[:, :k].copy()
            for q in chunks
        ]
    )
    return indices, np.linalg.norm(queries[:, None] - targets[indices], axis=2)


def _plan_cells(targets: DataFrame, row_count: int, cell_size: int) -> _Cells:
    """Build the k-d tree from a sample of at most about 1.6 million vectors."""
    parallelism = targets.sparkSession.sparkContext.defaultParallelism
    desired_cells = max(
        row_count / cell_size, min(parallelism, row_count / _MIN_CELL_SIZE), 1
    )
    depth = min(math.ceil(math.log2(desired_cells)), _MAX_DEPTH)
    if depth == 0:
        return _Cells.from_sample(np.empty((0, 0)), depth)
    fraction = min(1.0, _SAMPLE_PER_CELL * 2**depth / row_count)
    sample = targets.select("vector").sample(fraction=fraction, seed=1).toArrow()
    return _Cells.from_sample(np.stack(sample["vector"].to_numpy()), depth)


def _search(targets: DataFrame, cells: _Cells, k: int) -> DataFrame:
    """Return (vector, nearest): each distinct vector's `k` nearest targets, sorted by distance."""

    @F.pandas_udf("long")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(cells.home(np.stack(vectors)))

    def build_probes(targets_pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(targets_pdf["vector"])
        queries = vectors[targets_pdf["place"] == 1]
        radii = np.full(len(queries), np.inf)
        if len(vectors) >= k:
            radii = _find_nearest(queries, vectors, k)[1].max(axis=1) * _RADIUS_MARGIN
        row_indices, cell_ids = cells.within(queries, radii)
        return pd.DataFrame(
            {
                "cell": cell_ids,
                "vector": list(queries[row_indices]),
                "radius": radii[row_indices],
            }
        )

    def find_candidates(
        probes_pdf: pd.DataFrame, targets_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probes_pdf.empty or targets_pdf.empty:
            return pd.DataFrame()
        queries = np.stack(probes_pdf["vector"])
        indices, distances = _find_nearest(queries, np.stack(targets_pdf["vector"]), k)
        in_radius = distances <= probes_pdf["radius"].to_numpy()[:, None]
        return pd.DataFrame(
            {
                "vector": probes_pdf["vector"].to_numpy()[in_radius.nonzero()[0]],
                "distance": distances[in_radius],
                "neighbour": targets_pdf["name"].to_numpy()[indices[in_radius]],
            }
        )

    targets_by_cell = materialize(
        targets.withColumn("cell", assign_cell("vector"))
    ).groupBy("cell")
    probes = targets_by_cell.applyInPandas(
        build_probes, "cell long, vector array<double>, radius double"
    )
    candidates = (
        probes.groupBy("cell")
        .cogroup(targets_by_cell)
        .applyInPandas(
            find_candidates, "vector array<double>, distance double, neighbour string"
        )
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("distance", "neighbour")))
    return candidates.groupBy("vector").agg(
        F.slice(sorted_candidates, 1, k).alias("nearest")
    )


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 1000) -> DataFrame:
    """Return (name, place, neighbour, distance) for the k nearest neighbours of each point.

    `points` has columns (name, vector), and names must be unique. Distances are Euclidean, and a
    point is not its own neighbour. Identical vectors are queried once and at most k + 1 of their
    points are kept as candidates, so heavily duplicated vectors do not skew the search.
    """
    points = materialize(points.select("name", "vector"))
    observed_df, metrics = observe_metrics(
        top_per_group(points, ["vector"], ["name"], k + 1), rows=F.count("*")
    )
    targets = materialize(observed_df)
    nearest_df = _search(
        targets, _plan_cells(targets, metrics.get["rows"], cell_size), k + 1
    )

    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("name")),
        1,
        k,
    )
    return (
        points.join(as_lookup(nearest_df), "vector")
        .select("name", F.posexplode(neighbours).alias("index", "found"))
        .select(
            "name",
            (F.col("index") + 1).alias("place"),
            "found.neighbour",
            "found.distance",
        )
    )
