"""Single-node reference implementation of k-means, used as a baseline."""

import numpy as np


def squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point (rows) to each centroid (columns)."""
    return sum(
        (points[:, [axis]] - centroids[:, axis]) ** 2
        for axis in range(centroids.shape[1])
    )


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest sum of squared distances across runs initialized with k-means++."""
    points, counts = np.unique(points, axis=0, return_counts=True)
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids, sampling_weights = points[:0], counts
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = counts * squared_distances(centroids, points).min(axis=1)
        for _ in range(30):
            labels = squared_distances(centroids, points).argmin(axis=1)
            for label in np.unique(labels):
                mask = labels == label
                centroids[label] = np.average(
                    points[mask], axis=0, weights=counts[mask]
                )
        costs.append(counts @ squared_distances(centroids, points).min(axis=1))
    return min(costs)
